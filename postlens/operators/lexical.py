"""Lexical diversity of users' stored posts, vocabularies, histograms and a term index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import post_terms, tokens
from postlens.operators.posts import first_texts


def user_tokens(store: DataFrame) -> DataFrame:
    """(user_id, token) per token of each stored post; NULL text gives none."""
    return store.select("user_id", F.explode(tokens(F.col("text"))).alias("token"))


def user_vocabulary(store: DataFrame) -> DataFrame:
    """Distinct tokens per user with their number of occurrences."""
    return (user_tokens(store).groupBy("user_id", "token")
            .agg(F.count("*").alias("occurrences")))


def lexical_diversity(users: DataFrame, store: DataFrame) -> DataFrame:
    """Per user: unique_words, total_words, their ratio and the number of stored posts.

    Tokens are counted per (user, token) first, so a user with many posts is
    spread over many tasks; users without stored posts get 0, 0, NULL, 0.
    """
    vocab = user_vocabulary(store)
    words = vocab.groupBy("user_id").agg(F.count("*").alias("unique_words"),
                                         F.sum("occurrences").alias("total_words"))
    posts_n = store.groupBy("user_id").agg(F.count("*").alias("tweet_count"))
    joined = users.join(words, "user_id", "left").join(posts_n, "user_id", "left")
    unique = F.coalesce("unique_words", F.lit(0)).cast("bigint")
    total = F.coalesce("total_words", F.lit(0)).cast("bigint")
    return joined.select(
        "user_id", "name", unique.alias("unique_words"), total.alias("total_words"),
        F.try_divide(unique.cast("double"), total.cast("double")).alias("lexical_diversity"),
        F.coalesce("tweet_count", F.lit(0)).cast("bigint").alias("tweet_count"))


def histogram(spark: SparkSession, values: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the non-NULL values, the top edge falling in the last bin.

    Only the two range ends reach the driver; the bin counts are a grouped
    aggregate, and the empty bins come from a ``bins``-row range.
    """
    x = F.col(column)
    vals = values.where(x.isNotNull() & ~F.isnan(x))
    lo, hi = vals.agg(F.min(x), F.max(x)).first()
    if lo is None:
        return spark.createDataFrame([], "bin bigint, lower_edge double, upper_edge double, users bigint")
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    idx = F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)), F.lit(bins - 1))
    counts = vals.groupBy(idx.cast("bigint").alias("bin")).agg(F.count("*").alias("users"))
    frame = spark.range(bins).withColumnRenamed("id", "bin")
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower_edge"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper_edge"),
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))


def term_postings(posts: DataFrame) -> DataFrame:
    """(term, id, tf) over lower-cased non-empty tokens, each post id indexed once."""
    return post_terms(first_texts(posts, "text"), "id").groupBy("term", "id").agg(F.count("*").alias("tf"))
