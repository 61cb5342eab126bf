"""Retweet counting and ranking.

A retweet is a post whose ``retweeted_status.id`` is not NULL; a status with
a NULL id is not one. Counts are of collected retweet rows (repeats counted),
never a counter field of the post.

The heavy aggregate is a hash aggregate of two longs per original (count and
lowest retweet id), partially aggregated before the shuffle so the viral
original costs one row per task. The text details of a ranked original are
fetched afterwards for the ``k`` winners only, by a join within the range of
their retweet ids, on which Parquet row-group statistics can prune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.ordering import with_global_position

RT = "retweeted_status"


def rt_id():
    return F.col(f"{RT}.id")


def retweets(posts: DataFrame) -> DataFrame:
    return posts.where(rt_id().isNotNull())


def filter_retweets(posts: DataFrame) -> DataFrame:
    """Retweet rows, repeats kept: id, rt_id, rt_user_id."""
    return retweets(posts).select(
        "id", rt_id().alias("rt_id"), F.col(f"{RT}.user.id").alias("rt_user_id"))


def retweet_counts(posts: DataFrame) -> DataFrame:
    """One row per retweeted original: post_id, retweets, first_retweet_id."""
    return (retweets(posts)
            .groupBy(rt_id().alias("post_id"))
            .agg(F.count("*").alias("retweets"), F.min("id").alias("first_retweet_id")))


def _detail_struct():
    return F.struct(
        F.col(f"{RT}.user.screen_name").alias("screen_name"),
        F.col(f"{RT}.user.location").alias("location"),
        F.col(f"{RT}.text").alias("text"),
        F.col(f"{RT}.user.id").alias("user_id"),
        F.col(f"{RT}.user.followers_count").alias("followers_count"),
    )


def first_per_group(posts: DataFrame) -> DataFrame:
    """Per original, the author and text carried by its earliest retweet.

    Earliest is the lowest retweet id; among copies of that row, the smallest
    (screen_name, location, text) with NULLs first.
    """
    first = F.min(F.struct(F.col("id").alias("id"), _detail_struct().alias("d"))).alias("f")
    return (retweets(posts).groupBy(rt_id().alias("post_id")).agg(first)
            .select("post_id", F.col("f.d.user_id").alias("user_id"),
                    F.col("f.d.screen_name").alias("screen_name"),
                    F.col("f.d.location").alias("location"),
                    F.col("f.d.followers_count").alias("followers_count"),
                    F.col("f.d.text").alias("text")))


def top_counts(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` originals with most retweets (ties: lower post_id), ranked from 1."""
    top = counts.orderBy(F.desc("retweets"), F.asc("post_id")).limit(k)
    # At most k rows remain, so this window runs on a bounded input.
    rank = F.row_number().over(Window.orderBy(F.desc("retweets"), F.asc("post_id")))
    return top.withColumn("rank", rank.cast("bigint"))


def details_for(posts: DataFrame, top: DataFrame) -> DataFrame:
    """Detail fields of each ranked original, from its lowest-id retweet row."""
    low, high = top.agg(F.min("first_retweet_id"), F.max("first_retweet_id")).first()
    wanted = top.select(F.col("post_id").alias("_pid"), F.col("first_retweet_id").alias("_rid"))
    rows = (posts.where(F.col("id").between(F.lit(low).cast("bigint"), F.lit(high).cast("bigint")))
            .join(wanted, (rt_id() == F.col("_pid")) & (F.col("id") == F.col("_rid"))))
    return rows.groupBy(F.col("_pid").alias("post_id")).agg(F.min(_detail_struct()).alias("d"))


def top_retweets_detailed(posts: DataFrame, counts: DataFrame, k: int = 30) -> DataFrame:
    """Ranked top-k originals with their retweet count and all detail fields."""
    top = top_counts(counts, k)
    detailed = top.join(details_for(posts, top), "post_id", "left")
    return detailed.select(
        "rank", "post_id", "retweets",
        F.col("d.screen_name").alias("screen_name"), F.col("d.location").alias("location"),
        F.col("d.text").alias("text"), F.col("d.user_id").alias("user_id"),
        F.col("d.followers_count").alias("followers_count"))


def top_retweets(posts: DataFrame, counts: DataFrame | None = None, k: int = 30) -> DataFrame:
    """rank, post_id, retweets, screen_name, location, text of the top-k originals."""
    counts = counts if counts is not None else retweet_counts(posts)
    return (top_retweets_detailed(posts, counts, k)
            .select("rank", "post_id", "retweets", "screen_name", "location", "text"))


def sorted_scan(counts: DataFrame) -> DataFrame:
    """Every retweeted original, ranked by retweets descending then post_id."""
    ranked = with_global_position(
        counts.select("post_id", "retweets"), [F.desc("retweets"), F.asc("post_id")], "_pos")
    return ranked.select((F.col("_pos") + 1).alias("rank"), "post_id", "retweets")


def top_rt_authors(detailed_top: DataFrame) -> DataFrame:
    """Distinct authors of the ranked originals, with the values of their best-ranked post."""
    best = F.min(F.struct("rank", F.col("screen_name").alias("name"),
                          F.col("followers_count").alias("initial_count"))).alias("b")
    return (detailed_top.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(best)
            .select("user_id", F.col("b.name").alias("name"),
                    F.col("b.initial_count").alias("initial_count")))


def top_authors_by_followers(authors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the highest initial_count (NULLs last, ties by user_id)."""
    order = [F.desc_nulls_last("initial_count"), F.asc("user_id")]
    top = authors.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "user_id", "name", "initial_count")
