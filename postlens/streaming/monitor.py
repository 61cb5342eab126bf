"""Live counts of routed posts per facet and landing hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.terms import TermSet, facet_key
from postlens.operators.collect import keep_keyed
from postlens.sinks.tables import read_versioned, replace_table, table_exists
from postlens.streaming.collect import start_batches

STATE_STORES = 4
COUNTS = "facet string, hour timestamp, posts bigint"


def start_facet_counts(feed: DataFrame, terms: TermSet, table: str, checkpoint: str, lateness: str = "1 hour",
                       trigger: str | None = None) -> StreamingQuery:
    """Keep the counts per facet and UTC hour of landing in the versioned table ``table``.

    A post counts in the hour it landed, however old it is. Each micro-batch
    commits the new totals of the hours it touched, so the table is current
    while the collection runs and the last hour is never held back. Totals only
    grow: a batch that is replayed after a crash changes nothing.

    Once posts have landed for ``lateness`` after the end of an hour, its state
    is dropped; posts that land out of order by more than that are not counted.
    """
    keyed = keep_keyed(feed.withWatermark("ingested_at", lateness).select("ingested_at", "text"), facet_key(F.col("text"), terms))
    hour = F.window("ingested_at", "1 hour")
    counts = keyed.groupBy(hour, "facet").agg(F.count("*").alias("posts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("facet", F.col("window.start").alias("hour"), "posts")
        if table_exists(batch.sparkSession, table):
            batch = batch.unionAll(read_versioned(batch.sparkSession, table))
        replace_table(batch.groupBy("facet", "hour").agg(F.max("posts").alias("posts")).coalesce(1), table)

    # The few groups of the open hours need few state stores; the query keeps the setting that it starts with.
    conf = feed.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(STATE_STORES))
    try:
        return start_batches(counts, publish, checkpoint, trigger, mode="update")
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def read_facet_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts up to the latest complete micro-batch."""
    return read_versioned(spark, table) if table_exists(spark, table) else spark.createDataFrame([], COUNTS)
