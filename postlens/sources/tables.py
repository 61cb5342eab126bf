"""Read the stored tables of a collection database folder.

A database is a folder holding one Parquet table per collection
(``posts``, ``follower_edges``, ``snapshots``, ``tracked_terms``,
``landed_objects``, ``timeline_store``, ``polarity_corpus``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("protected", T.BooleanType()),
])

RT_USER = T.StructType([f for f in USER.fields if f.name != "protected"])

RETWEETED_STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", RT_USER),
])

# The modelled part of a post; anything else a source carries stays in raw JSON.
POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", USER),
    T.StructField("retweeted_status", RETWEETED_STATUS),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TABLES = ("posts", "follower_edges", "snapshots", "tracked_terms",
          "landed_objects", "timeline_store", "polarity_corpus")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the database folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def follower_edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "follower_edges")


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def tracked_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_terms")


def timeline_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "timeline_store")


def landed_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_objects")


def polarity_corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "polarity_corpus")
