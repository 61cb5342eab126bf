"""Row filters over the post archive and removal of repeated copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import ts_lit
from postlens.operators.ordering import task_count

POSTS_PER_TASK = 50_000


def rt_id() -> Column:
    return F.col("retweeted_status.id")


def originals(posts: DataFrame) -> DataFrame:
    """Original posts: no retweeted status, or one with a NULL id."""
    return posts.where(rt_id().isNull())


def filter_originals(posts: DataFrame) -> DataFrame:
    return originals(posts).select("id", F.col("user.id").alias("user_id"), "text")


def in_language(posts: DataFrame, lang: str) -> DataFrame:
    """Rows whose ``lang`` equals ``lang`` exactly; NULL lang is dropped."""
    return posts.where(F.col("lang") == F.lit(lang))


def in_date_range(posts: DataFrame, since=None, until=None, column: str = "created_at") -> DataFrame:
    """Rows with ``since <= column < until`` (UTC instants; either bound optional)."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col(column) >= ts_lit(since))
    if until is not None:
        cond = cond & (F.col(column) < ts_lit(until))
    return posts.where(cond)


def private_users(posts: DataFrame) -> DataFrame:
    """Users with any row marked protected; NULL alone does not make a user private."""
    return posts.where(F.col("user.protected")).select(F.col("user.id").alias("user_id")).distinct()


def skip_protected(posts: DataFrame) -> DataFrame:
    """Rows of users that are not private (left anti join on the private set)."""
    return (posts.withColumn("_uid", F.col("user.id"))
                 .join(private_users(posts).withColumnRenamed("user_id", "_uid"), "_uid", "left_anti")
                 .drop("_uid"))


def earliest_copies(posts: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per post id: the copy landed first.

    Ties on ``ingested_at`` go to the smallest ``source``, then the smallest
    ``user.followers_count``, then the smallest ``text``, then the remaining
    columns in their order (NULL first throughout), so the choice never
    depends on task order. An aggregate of one struct per id lets
    partial aggregation fold the copies of a hot id inside each task before the
    shuffle.
    """
    rest = [c for c in posts.columns if c not in ("id", "text")]
    if "text" in posts.columns:
        rest = ["text"] + rest
    first = F.min(F.struct(F.col("ingested_at").alias("_k1"), F.col("source").alias("_k2"),
                           F.col("user.followers_count").alias("_k3"),
                           *[F.col(c) for c in rest])).alias("_first")
    aggs = [first] + ([F.count("*").alias("copies")] if with_copies else [])
    out = posts.groupBy("id").agg(*aggs)
    cols = ["id"] + [F.col(f"_first.{c}").alias(c) for c in rest]
    return out.select(*cols, *(["copies"] if with_copies else []))


def copy_keys(posts: DataFrame, *columns: str) -> DataFrame:
    """``columns`` plus only what ``earliest_copies`` needs to choose a copy.

    The ``user`` struct is cut down to its follower count, so the sort-based
    choice does not carry the author's strings when the caller needs none.
    """
    return posts.select(*columns, "ingested_at", "source",
                        F.struct(F.col("user.followers_count").alias("followers_count")).alias("user"))


def first_texts(posts: DataFrame, *columns: str) -> DataFrame:
    """``id`` and ``columns`` of each post's earliest copy, with few enough posts in a task to count their words there.

    All copies of a post meet in one task, and later groupings that include
    ``id`` need no further shuffle.
    """
    return earliest_copies(copy_keys(posts, "id", *columns).repartition(task_count(posts, POSTS_PER_TASK), "id")).select("id", *columns)


def dedup_posts(posts: DataFrame) -> DataFrame:
    """id, created_at, text, user_id, followers_count, rt_id, source, ingested_at, copies."""
    first = earliest_copies(posts, with_copies=True)
    return first.select("id", "created_at", "text", F.col("user.id").alias("user_id"),
                        F.col("user.followers_count").alias("followers_count"),
                        F.col("retweeted_status.id").alias("rt_id"),
                        "source", "ingested_at", "copies")
