"""File writers: plain text, faceted JSON records and JSON-array chunk files.

A chunk file is framed as a JSON array: ``[`` and a newline, the records
joined by ``,`` and a newline, then a newline and ``]`` (Spark's text writer
ends the value with the final newline). Chunk ``k`` of a rolling write lives
in the partition folder ``chunk=k``; numbering continues after the highest
existing chunk, so reruns never touch earlier files.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.ordering import with_global_position
from postlens.sinks.tables import list_dir, path_exists, rename

_CHUNK = re.compile(r"^chunk=(\d+)$")


def write_text(lines: DataFrame, out_dir: str, column: str = "value") -> str | None:
    """Replace the text output ``out_dir`` with one line per row; missing parent folders are created.

    The lines are written beside it first and take its place when complete.
    Nothing is deleted: an earlier output moves to a folder next to the new one,
    whose path is returned.
    """
    spark, staged, earlier = lines.sparkSession, f"{out_dir}.new-{uuid.uuid4().hex}", None
    lines.select(F.col(column).alias("value")).write.text(staged)
    if path_exists(spark, out_dir):
        earlier = f"{out_dir}.old-{uuid.uuid4().hex}"
        rename(spark, out_dir, earlier)
    rename(spark, staged, out_dir)
    return earlier


def write_faceted(records: DataFrame, out_dir: str, key: str = "facet",
                  value: str = "value", mode: str = "append") -> None:
    """Write each record as one line into the partition folder of its key.

    Rows are rebalanced on the key first, so each folder gets files of about
    the advisory partition size from a few tasks, instead of one small file
    from every input task; adaptive execution splits a key holding many rows
    over several tasks and merges small keys.

    ``mode`` is ``append`` (add files beside earlier runs) or ``errorifexists``
    (refuse a folder that is already there); nothing is ever replaced.
    """
    if mode not in ("append", "errorifexists"):
        raise ValueError(f"write mode {mode!r} would remove files; use append or errorifexists")
    rows = records.select(F.col(value).alias("value"), F.col(key)).hint("rebalance", key)
    rows.write.mode(mode).partitionBy(key).text(out_dir)


def read_faceted(spark: SparkSession, out_dir: str, key: str = "facet") -> DataFrame:
    return spark.read.schema(f"value string, {key} string").text(out_dir)


def existing_chunks(spark: SparkSession, out_dir: str) -> list[int]:
    return sorted(int(m.group(1)) for m in map(_CHUNK.match, list_dir(spark, out_dir)) if m)


def frame_chunks(records: DataFrame, order: list[Column], record: Column, limit: int,
                 first_chunk: int = 0) -> DataFrame:
    """Number records in ``order`` and frame each run of ``limit`` into one body.

    ``records`` should hold only the columns that ``order`` and ``record`` use.

    Returns chunk, records, first_pos, body, plus the first/last record values.
    A chunk holds at most ``limit`` records, so collecting it is bounded.
    """
    placed = with_global_position(records.select("*", record.alias("_rec")), order, "_pos")
    placed = placed.withColumn("chunk", (F.lit(first_chunk) + F.floor(F.col("_pos") / limit))
                               .cast("bigint"))
    items = F.array_sort(F.collect_list(F.struct("_pos", "_rec")))
    grouped = placed.groupBy("chunk").agg(items.alias("_items"))
    recs = F.transform(F.col("_items"), lambda x: x["_rec"])
    return grouped.select(
        "chunk", F.size("_items").cast("bigint").alias("records"),
        F.element_at(recs, 1).alias("first_record"), F.element_at(recs, -1).alias("last_record"),
        F.concat(F.lit("[\n"), F.array_join(recs, ",\n"), F.lit("\n]")).alias("body"))


def write_chunks(chunks: DataFrame, out_dir: str) -> None:
    """One file per chunk under ``chunk=<k>``; existing chunk folders are left as they are."""
    chunks.select("body", "chunk").write.mode("append").partitionBy("chunk").text(out_dir)


def write_json_arrays(records: DataFrame, out_dir: str, order: list[Column], record: Column,
                      limit: int = 1000) -> DataFrame:
    """Rolling write of JSON-array chunk files, numbered after any chunk already there.

    Returns the chunks written (chunk, records, first_record, last_record).
    """
    spark = records.sparkSession
    taken = existing_chunks(spark, out_dir)
    start = (taken[-1] + 1) if taken else 0
    chunks = frame_chunks(records, order, record, limit, start)
    write_chunks(chunks, out_dir)
    return chunks.drop("body")


def read_chunks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each chunk file read back whole: chunk, records, body."""
    files = spark.read.schema("value string, chunk bigint").text(out_dir, wholetext=True)
    return files.select("chunk", (F.size(F.split("value", "\n", -1)) - 3).cast("bigint")
                        .alias("records"), F.col("value").alias("body"))
