"""Word search over posts, the most relevant first, from a stored term index.

The index folder holds three tables: the ``documents`` (one text per post id),
their ``postings`` sorted by term, and last the ``statistics``, which make it
complete. A search reads only the postings of its words, since the sorted files
let the scan skip all others, and never the archive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import index_terms, post_terms
from postlens.operators.ordering import task_count
from postlens.operators.posts import POSTS_PER_TASK
from postlens.sinks.tables import materialize, read_versioned, replace_table

SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # how soon repeats of a word stop counting, and how much long texts lose
POSTINGS_PER_TASK = 1_000_000


def build_index(posts: DataFrame, index_dir: str) -> None:
    """Index each post id once, by its copy with the earliest ``ingested_at``, then the smallest source and text."""
    spark = posts.sparkSession
    copies = posts.select("id", "ingested_at", "source", "text").repartition(task_count(posts, POSTS_PER_TASK), "id")
    first = copies.groupBy("id").agg(F.min(F.struct("ingested_at", "source", "text")).alias("first")).select("id", "first.text")
    words = F.coalesce(F.size(index_terms(F.col("text"))), F.lit(0))
    replace_table(first.withColumn("words", F.greatest(words, F.lit(0)).cast("bigint")), f"{index_dir}/documents")
    docs = read_versioned(spark, f"{index_dir}/documents").where("words > 0")
    size = docs.agg(F.count("*").alias("posts"), F.avg("words").alias("mean_words"), F.sum("words").alias("words")).first()
    # Each task counts the words of a bounded number of posts, and sorts a bounded number of postings.
    least = spark.sparkContext.defaultParallelism
    dealt = docs.repartition(max(size.posts // POSTS_PER_TASK + 1, least), "id")
    postings = post_terms(dealt, "id", "words").groupBy("term", "id", "words").agg(F.count("*").alias("uses"))
    postings = materialize(postings, "postings")  # sorting by ranges reads them twice
    ranges = max((size.words or 0) // POSTINGS_PER_TASK + 1, least)
    replace_table(postings.repartitionByRange(ranges, "term", "id").sortWithinPartitions("term", "id"), f"{index_dir}/postings")
    replace_table(docs.agg(F.count("*").alias("posts"), F.avg("words").alias("mean_words")), f"{index_dir}/statistics")


def _rarity(posts: int, holding: Column) -> Column:
    return F.log(1 + (posts - holding + 0.5) / (holding + 0.5))


def search_index(spark: SparkSession, index_dir: str, words: Iterable[str], limit: int = 100) -> DataFrame:
    """``rank``, ``id``, ``score`` and ``text`` of the ``limit`` most relevant posts with any of the words.

    Rare words count more, repeats of a word less and less, and long texts less
    than short ones. Case and order of ``words`` do not matter. Ties go to the higher id.
    """
    size = read_versioned(spark, f"{index_dir}/statistics").first()
    hits = read_versioned(spark, f"{index_dir}/postings").where(F.col("term").isin(sorted({w.lower() for w in words})))
    holding = hits.groupBy("term").agg(F.count("*").alias("holding"))
    k, b = SATURATION, LENGTH_WEIGHT
    damped = (k + 1) * F.col("uses") / (F.col("uses") + k * (1 - b) + k * b * F.col("words") / F.lit(size.mean_words))
    scores = hits.join(holding, "term").groupBy("id").agg(F.round(F.sum(_rarity(size.posts, F.col("holding")) * damped), 6).alias("score"))
    order = [F.desc("score"), F.desc("id")]
    best = scores.orderBy(*order).limit(limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return best.join(read_versioned(spark, f"{index_dir}/documents").select("id", "text"), "id").select("rank", "id", "score", "text")
