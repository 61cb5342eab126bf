"""Structured Streaming collection over a landing folder of post files.

The feed is a folder (or glob) that receives Parquet files of posts in
arrival order. Every query keeps its position in a checkpoint folder, and
its output is written either by Spark's file sink (which commits each
micro-batch exactly once through its metadata log) or by a ``foreachBatch``
function that writes each batch into a fresh folder and commits it with a
marker naming that folder, so a restarted query neither loses nor repeats
rows and never has to remove what an earlier attempt wrote.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.jsonfmt import post_record
from postlens.functions.terms import TermSet, facet_key, matches_terms
from postlens.functions.dates import ts_lit, utc_instant
from postlens.operators.collect import keep_keyed
from postlens.sinks.tables import (list_dir, path_exists, read_marker, read_versioned,
                                   replace_table, write_marker)
from postlens.sources.tables import POST_SCHEMA


def read_feed(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
              schema=POST_SCHEMA, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the post files landing under ``landing``.

    A micro-batch takes files up to the number or the size given (one of the two).
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(landing)


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def append_to_files(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None, trigger: str | None = None) -> StreamingQuery:
    """Start an append-mode file sink with its position kept in ``checkpoint``."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start()


def start_batches(df: DataFrame, act: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None = None,
                  mode: str = "append") -> StreamingQuery:
    """Start a query that hands each micro-batch and its number to ``act``."""
    writer = df.writeStream.outputMode(mode).foreachBatch(act).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def track_terms(feed: DataFrame, terms: TermSet) -> DataFrame:
    """Posts of the feed whose text matches a tracked term."""
    return feed.where(matches_terms(F.col("text"), terms))


def route_feed(feed: DataFrame, terms: TermSet,
               classify: Callable[[Column], Column] | None = None) -> DataFrame:
    """Whole posts as JSON (``value``) with their facet key; posts without a key are dropped.

    ``classify`` maps the text column to a key column (NULL for no key) in
    place of the tracked-term facet key.
    """
    key = classify(F.col("text")) if classify is not None else facet_key(F.col("text"), terms)
    return keep_keyed(feed, key).select(post_record(feed).alias("value"), "facet")


def until_date(feed: DataFrame, terms: TermSet, until) -> DataFrame:
    """Tracked posts created before ``until``; the feed clock is observed as ``feed_clock``."""
    clocked = feed.observe("feed_clock", F.max(F.unix_micros("ingested_at")).alias("max_ingested_us"))
    return track_terms(clocked, terms).where(F.col("created_at") < ts_lit(until))


def _observed(query: StreamingQuery, name: str):
    progress = query.lastProgress
    if not progress:
        return None
    metrics = progress["observedMetrics"] if "observedMetrics" in progress else None
    if not metrics or name not in metrics:
        return None
    return metrics[name]


def run_until(query: StreamingQuery, until, lateness_seconds: float | None,
              poll_seconds: float = 1.0) -> None:
    """Wait for the query; stop it once the feed clock passes ``until`` plus the lateness.

    After that point no arriving row can be created before ``until`` under the
    stated lateness bound. Without a bound the query runs until it ends itself
    (an ``availableNow`` run ends when the landed files are processed).
    """
    limit = None
    if lateness_seconds is not None:
        limit = utc_instant(until).timestamp() + lateness_seconds
    while query.isActive:
        query.awaitTermination(poll_seconds)
        if limit is None:
            continue
        clock = _observed(query, "feed_clock")
        seen = None if clock is None else clock["max_ingested_us"]
        if seen is not None and seen >= limit * 1_000_000:
            query.stop()


def watch(feed: DataFrame, condition: Column) -> DataFrame:
    """The feed unchanged; whether a row of a batch meets ``condition`` is observed for ``run_until_met``."""
    met = F.coalesce(F.max(condition.cast("boolean")), F.lit(False))
    return feed.observe("stop_condition", met.alias("met"))


def run_until_met(query: StreamingQuery, poll_seconds: float = 1.0) -> None:
    """Wait for the query; stop it after a batch with a row that meets the watched condition."""
    while query.isActive:
        query.awaitTermination(poll_seconds)
        seen = [p["observedMetrics"].get("stop_condition") for p in query.recentProgress]
        if any(s is not None and s["met"] for s in seen):
            query.stop()


# ---------------------------------------------------------------- first N

class FirstN:
    """A ``foreachBatch`` function that receives the first ``n`` rows of the feed.

    Arrival order is (ingested_at, id, source). Each batch's marker stores the
    rows received before it and the running total through it, so a batch reads
    one earlier marker (not all of them) and a replayed batch takes exactly the
    same rows. Kept rows go to a new folder per attempt; the
    batch's marker, written last, names the committed folder, and ``output``
    reads only committed folders. A replay of a committed batch writes nothing.
    """

    def __init__(self, n: int, keep, out_dir: str, state_dir: str):
        self.n, self.keep, self.out_dir, self.state_dir = n, keep, out_dir, state_dir

    def _batch_ids(self, spark: SparkSession) -> list[int]:
        return sorted(int(name[6:-5]) for name in list_dir(spark, self.state_dir)
                      if name.startswith("batch-") and name.endswith(".json"))

    def _state(self, spark: SparkSession, batch_id: int) -> dict | None:
        text = read_marker(spark, f"{self.state_dir}/batch-{batch_id}.json")
        return None if text is None else json.loads(text)

    def _total_before(self, spark: SparkSession, batch_id: int) -> int:
        """Rows received by the batches before ``batch_id``, from the latest of their markers."""
        earlier = [b for b in self._batch_ids(spark) if b < batch_id]
        return self._state(spark, earlier[-1])["total"] if earlier else 0

    def received(self, spark: SparkSession) -> int:
        ids = self._batch_ids(spark)
        return self._state(spark, ids[-1])["total"] if ids else 0

    def output(self, spark: SparkSession) -> DataFrame:
        """The kept rows of every committed batch: id, ingested_at."""
        states = [self._state(spark, b) for b in self._batch_ids(spark)]
        folders = [s["folder"] for s in states if s.get("folder")]
        if not folders:
            return spark.createDataFrame([], "id bigint, ingested_at timestamp")
        return spark.read.parquet(*folders)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = self._state(spark, batch_id)
        if state is not None and (state.get("folder") is None
                                  or path_exists(spark, f"{state['folder']}/_SUCCESS")):
            return
        before = self._total_before(spark, batch_id)
        remaining = max(0, self.n - before)
        take, folder = 0, None
        if remaining:
            taken = batch.orderBy("ingested_at", "id", "source").limit(remaining).cache()
            take = taken.count()
            folder = f"{self.out_dir}/batch-{batch_id}-{uuid.uuid4().hex}"
            taken.where(self.keep).select("id", "ingested_at").write.mode("errorifexists") \
                .parquet(folder)
            taken.unpersist()
        write_marker(spark, f"{self.state_dir}/batch-{batch_id}.json",
                     json.dumps({"before": before, "received": take, "total": before + take,
                                 "folder": folder}))


def start_first_n(feed: DataFrame, terms: TermSet, n: int, out_dir: str, state_dir: str,
                  checkpoint: str, trigger: str | None = None) -> tuple[StreamingQuery, FirstN]:
    fn = FirstN(n, matches_terms(F.col("text"), terms), out_dir, state_dir)
    writer = feed.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(), fn


def run_first_n(spark: SparkSession, query: StreamingQuery, fn: FirstN,
                poll_seconds: float = 1.0) -> None:
    """Wait for the query and stop it once ``n`` rows have been received."""
    while query.isActive:
        query.awaitTermination(poll_seconds)
        if fn.received(spark) >= fn.n:
            query.stop()


# --------------------------------------------------------------- progress

def start_progress(feed: DataFrame, out_dir: str, checkpoint: str,
                   trigger: str | None = None) -> StreamingQuery:
    """Keep a running (posts, last_id) of the feed in the versioned table ``out_dir``.

    Each batch commits the one-row totals as a new version; ``read_progress``
    reads the newest.
    """
    totals = feed.agg(F.count("*").alias("posts"), F.max("id").alias("last_id"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, out_dir)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def read_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_versioned(spark, out_dir)


# ------------------------------------------------------------------ dedup

DEDUP_WINDOW_SECONDS = 24 * 3600
DAY_US = 24 * 3600 * 1_000_000


class FirstCopies:
    """A ``foreachBatch`` function that keeps the first arriving copy of each key.

    A copy is dropped if it lands within the window after the last kept one;
    files may land out of order, and a key whose only copy lands late is kept.
    Each batch's kept rows go to a new folder, named by a marker that is
    written last, so a replayed batch adds nothing. A batch looks only at
    folders whose newest row lies within the window before its own oldest row,
    which bounds what is remembered of past keys. The folders are listed by the
    day of their newest row, so older days are not even looked up.
    """

    def __init__(self, out_dir: str, state_dir: str, key: str = "id", time_col: str = "ingested_at",
                 window_seconds: int = DEDUP_WINDOW_SECONDS):
        self.out_dir, self.state_dir, self.key, self.time_col = out_dir, state_dir, key, time_col
        self.window_us = window_seconds * 1_000_000

    def _folders(self, spark: SparkSession, since_us: int = 0, but: int | None = None) -> list[str]:
        """Folders with rows at or after ``since_us``, without those of batch ``but``."""
        days = [d for d in list_dir(spark, f"{self.state_dir}/days") if int(d) >= since_us // DAY_US]
        names = [f"{self.state_dir}/days/{d}/{n}" for d in days for n in list_dir(spark, f"{self.state_dir}/days/{d}")
                 if n.startswith("batch-") and n != f"batch-{but}.json"]
        states = [json.loads(read_marker(spark, name)) for name in names]
        return [s["folder"] for s in states if s["newest_us"] >= since_us]

    def output(self, spark: SparkSession) -> DataFrame:
        """The kept rows of every committed batch: the key and its arrival time."""
        rows = spark.createDataFrame([], f"`{self.key}` bigint, at_us bigint")
        if folders := self._folders(spark):
            rows = spark.read.parquet(*folders)
        return rows.select(self.key, F.timestamp_micros("at_us").alias(self.time_col))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, done = batch.sparkSession, f"{self.state_dir}/done/batch-{batch_id}"
        if path_exists(spark, done):
            return
        rows = batch.select(self.key, F.unix_micros(self.time_col).alias("at_us"))
        oldest = rows.agg(F.min("at_us")).first()[0]
        seen = spark.createDataFrame([], rows.schema)
        if oldest is not None and (folders := self._folders(spark, oldest - self.window_us, batch_id)):
            seen = spark.read.parquet(*folders)
        folder = f"{self.out_dir}/batch-{batch_id}-{uuid.uuid4().hex}"
        self.first_copies(rows, seen).write.mode("errorifexists").parquet(folder)
        newest = spark.read.parquet(folder).agg(F.max("at_us")).first()[0]
        if newest is not None:
            write_marker(spark, f"{self.state_dir}/days/{newest // DAY_US}/batch-{batch_id}.json",
                         json.dumps({"folder": folder, "newest_us": newest}))
        write_marker(spark, done, "")

    def first_copies(self, rows: DataFrame, seen: DataFrame) -> DataFrame:
        """The ``rows`` to keep, given the rows kept before; both hold the key and ``at_us``."""
        seen = seen.groupBy(F.col(self.key).alias("seen_key")).agg(F.max("at_us").alias("last_us"))
        copies = rows.groupBy(self.key).agg(F.array_sort(F.collect_set("at_us")).alias("times"))
        kept = F.expr(f"""aggregate(times, struct(last_us AS last, cast(array() AS array<bigint>) AS kept),
            (s, t) -> if(s.last IS NULL OR t > s.last + {self.window_us}L,
                         struct(t AS last, concat(s.kept, array(t)) AS kept), s), s -> s.kept)""")
        # A sort-merge join: a broadcast would pass the kept rows through the driver in every batch.
        joined = copies.join(seen.hint("merge"), F.col(self.key).eqNullSafe(F.col("seen_key")), "left")
        return joined.select(self.key, F.explode(kept).alias("at_us"))


def start_dedup(feed: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                trigger: str | None = None, **options) -> tuple[StreamingQuery, FirstCopies]:
    """Drop repeated copies from the feed; see ``FirstCopies`` for the ``options``."""
    fn = FirstCopies(out_dir, state_dir, **options)
    writer = feed.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(), fn


def wait(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


__all__ = ["read_feed", "append_to_files", "start_batches", "track_terms", "route_feed", "until_date", "run_until",
           "FirstN", "start_first_n", "run_first_n", "start_progress", "read_progress", "FirstCopies", "start_dedup",
           "wait"]
