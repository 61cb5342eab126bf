"""Stored tables: materialized results, versioned replaces, appends and keyed inserts.

A table is a folder of Parquet files. Replacing a table never rewrites the
folder a reader may be using: each replace writes a new ``v<N>`` version
folder, and readers take the highest version whose write committed (Spark
writes ``_SUCCESS`` last). That gives readers either the old or the new table.

Dropping a table commits a version that holds only a ``_DROPPED`` marker:
readers then find no table, a later replace brings it back, and no file is
deleted (reclaiming old versions is left to the storage's own retention).
"""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import scratch_path

log = logging.getLogger(__name__)

_VERSION = re.compile(r"^v(\d{8})$")
DROPPED = "_DROPPED"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist)."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller has written itself in this run."""
    fs, hpath = file_system(spark, path)
    fs.delete(hpath, True)


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder to a path that does not exist yet."""
    fs, hpath = file_system(spark, path)
    if not fs.rename(hpath, file_system(spark, target)[1]):
        raise OSError(f"cannot move {path} to {target}")


def write_marker(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file in one step (used for commit markers and manifests).

    The file gets its name only when it is complete, so a job that is stopped while
    writing leaves no half of a marker. An earlier marker of the name is replaced.
    """
    fs, target = file_system(spark, path)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    staged = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(staged, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    rename_option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(staged), fs.makeQualified(target), options)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared scratch area and read it back.

    Cuts lineage (executor loss then costs a re-read, not a recompute) and
    fixes the values of non-deterministic columns for every later use. A
    ``path`` that already exists is refused, never replaced.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ----------------------------------------------------------------- versions

def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version of a versioned table, looked up from the newest down."""
    names = sorted(filter(_VERSION.match, list_dir(spark, table_dir)), reverse=True)
    return next((f"{table_dir}/{name}" for name in names
                 if path_exists(spark, f"{table_dir}/{name}/_SUCCESS")), None)


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    """True when the newest committed version of the table is not a drop."""
    path = latest_version_path(spark, table_dir)
    return path is not None and not path_exists(spark, f"{path}/{DROPPED}")


def read_versioned(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    path = latest_version_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {table_dir}")
    if path_exists(spark, f"{path}/{DROPPED}"):
        raise FileNotFoundError(f"table {table_dir} was dropped")
    return spark.read.format(fmt).load(path)


def _next_version_path(spark: SparkSession, table_dir: str) -> str:
    found = [int(m.group(1)) for m in map(_VERSION.match, list_dir(spark, table_dir)) if m]
    return f"{table_dir}/v{(max(found) + 1) if found else 1:08d}"


def drop_table(spark: SparkSession, table_dir: str) -> bool:
    """Drop a versioned table if it exists; returns whether it existed."""
    if not table_exists(spark, table_dir):
        return False
    path = _next_version_path(spark, table_dir)
    write_marker(spark, f"{path}/{DROPPED}", "")
    write_marker(spark, f"{path}/_SUCCESS", "")
    return True


def drop_database(spark: SparkSession, database_dir: str) -> list[str]:
    """Drop every versioned table under ``database_dir``; returns the names dropped."""
    dropped = []
    for name in sorted(list_dir(spark, database_dir)):
        if drop_table(spark, f"{database_dir}/{name}"):
            dropped.append(name)
    return dropped


def replace_table(df: DataFrame, table_dir: str, fmt: str = "parquet") -> str:
    """Replace a versioned table in one step by committing a new version folder.

    ``df`` may read the current version: the new one goes to a fresh folder, so
    a job never overwrites its own input.
    """
    path = _next_version_path(df.sparkSession, table_dir)
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


# ----------------------------------------------------------- append / insert

def append_records(df: DataFrame, table_path: str) -> None:
    """Append rows to a stored table; earlier files are not rewritten and repeats are kept."""
    df.write.mode("append").parquet(table_path)


@dataclass(frozen=True)
class InsertReport:
    batch_rows: int
    inserted: int
    skipped_repeated: int
    skipped_existing: int


def first_per_key(df: DataFrame, key: str, order: list[Column],
                  columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` values.

    Written as an aggregate of a struct so that map-side partial aggregation
    collapses a hot key before the shuffle (a window would send every copy of
    the key to one task). Returns ``key`` and ``columns`` (default: all others).
    """
    others = columns if columns is not None else [c for c in df.columns if c != key]
    picked = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                            *[F.col(c) for c in others])).alias("_row")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def insert_unique(batch: DataFrame, table_path: str, key: str, order: list[Column],
                  columns: list[str], count: bool = True) -> InsertReport | None:
    """Insert rows under a primary key: keys already stored or repeated in the batch are skipped.

    Within the batch, a repeated key keeps its first row by ``order``; the
    other copies are skipped alone. Stored rows never change; only new keys
    are appended, with the target's ``columns``. The report is also logged.
    """
    spark = batch.sparkSession
    unique = first_per_key(batch, key, order, [c for c in columns if c != key])
    stored = spark.read.parquet(table_path).select(key)
    new_rows = unique.join(stored, key, "left_anti").select(*columns)
    staged = materialize(new_rows, "insert-staging")
    report = None
    if count:
        stats = batch.agg(F.count("*").alias("n"), F.count_distinct(key).alias("k")).first()
        inserted = staged.count()
        report = InsertReport(batch_rows=int(stats.n), inserted=int(inserted),
                              skipped_repeated=int(stats.n - stats.k),
                              skipped_existing=int(stats.k - inserted))
        log.info("%s: %s", table_path, report)
    staged.write.mode("append").parquet(table_path)
    return report


# ------------------------------------------------------------------- upsert

def upsert_columns(target: DataFrame, updates: DataFrame, key: str,
                   groups: dict[str, list[str]]) -> DataFrame:
    """Set columns from ``updates`` on the row with the same key; insert missing keys.

    ``groups`` maps a boolean flag column of ``updates`` to the columns it
    sets: where the flag is true the target takes the update's values, NULLs
    included; elsewhere it keeps its own. Columns outside every group keep
    their stored values (NULL for inserted rows).
    """
    set_columns = [c for cols in groups.values() for c in cols]
    upd = updates.select(key, *groups.keys(), *set_columns)
    keep = [c for c in target.columns if c != key and c not in set_columns]
    joined = target.alias("t").join(upd.alias("u"), key, "full_outer")
    cols = [F.col(key)] + [F.col(f"t.{c}").alias(c) for c in keep]
    for flag, names in groups.items():
        for c in names:
            old = F.col(f"t.{c}") if c in target.columns else F.lit(None)
            cols.append(F.when(F.coalesce(F.col(f"u.{flag}"), F.lit(False)), F.col(f"u.{c}"))
                        .otherwise(old).alias(c))
    return joined.select(*cols)
