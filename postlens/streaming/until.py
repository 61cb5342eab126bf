"""Collect from a feed until a post meets a condition, cutting at that very post."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sinks.tables import latest_version_path, list_dir, read_marker, replace_table, write_marker
from postlens.streaming.collect import start_batches, wait


class UntilCondition:
    """A ``foreachBatch`` function that receives posts up to the first one that meets ``condition``.

    Arrival order is (ingested_at, id, source). The batch with the stopping post
    takes the rows up to it and those that equal it in all three; later batches
    take nothing. Where to cut is stored before any row of that batch, so a replay
    cuts at the same post. Of the rows received, those that meet ``keep`` are
    written, each batch into its own folder, which counts once it is complete.

    NULL conditions are false. Batches must follow the arrival order, and rows
    equal in it must land in one file.
    """

    def __init__(self, condition: Column, keep: Column, columns: list[str], out_dir: str):
        self.condition, self.keep, self.columns, self.out_dir = condition, keep, columns, out_dir

    def stopped_at(self, spark: SparkSession) -> dict | None:
        """The batch and the place in the arrival order where the collection stopped."""
        text = read_marker(spark, f"{self.out_dir}/stop.json")
        return None if text is None else json.loads(text)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{self.out_dir}/batches/{batch_id:012d}"
        stop = self.stopped_at(spark)
        if latest_version_path(spark, folder) or (stop and stop["batch"] < batch_id):
            return
        place = F.struct(F.unix_micros("ingested_at").alias("at"), F.col("id").alias("id"), F.col("source").alias("source"))
        if stop is None:
            first = batch.where(self.condition).agg(F.min(place)).first()[0]
            if first is not None:
                stop = {"batch": batch_id, **first.asDict()}
                write_marker(spark, f"{self.out_dir}/stop.json", json.dumps(stop))
        if stop is not None:
            last = F.struct(F.lit(stop["at"]).cast("bigint").alias("at"), F.lit(stop["id"]).cast("bigint").alias("id"), F.lit(stop["source"]).alias("source"))
            batch = batch.where(place <= last)
        replace_table(batch.where(self.keep).select(*self.columns), folder)

    def finished(self, spark: SparkSession) -> bool:
        """Whether the batch with the stopping post is complete."""
        stop = self.stopped_at(spark)
        return stop is not None and latest_version_path(spark, f"{self.out_dir}/batches/{stop['batch']:012d}") is not None

    def output(self, spark: SparkSession) -> DataFrame:
        """The rows of all complete batches; at least one must be complete."""
        folders = [latest_version_path(spark, f"{self.out_dir}/batches/{name}") for name in list_dir(spark, f"{self.out_dir}/batches")]
        return spark.read.parquet(*filter(None, folders))


def run_until_condition(feed: DataFrame, collect: UntilCondition, checkpoint: str, trigger: str | None = None,
                        poll_seconds: float = 0.5) -> None:
    """Run the collection and end the query once a post meets the condition."""
    query = start_batches(feed, collect, checkpoint, trigger)
    while query.isActive:
        query.awaitTermination(poll_seconds)
        if collect.finished(feed.sparkSession):
            query.stop()  # a later batch may be under way; it would add nothing
            return
    wait(query)
