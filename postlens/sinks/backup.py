"""Backup and verified restore of a collection database.

A backup holds one zstd-compressed Parquet copy per table and, written last,
a manifest with each table's schema, row count and content checksum. The
checksum is order-free (sums of two 64-bit row hashes, as decimals so they
cannot overflow), so it is computed in one distributed pass and compares
tables as multisets of rows. A backup without its manifest is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sinks.tables import path_exists, read_marker, replace_table, write_marker

MANIFEST = "_manifest.json"


class BackupError(RuntimeError):
    """A backup is incomplete or a table in it does not match its manifest."""


def fingerprint(df: DataFrame) -> dict:
    """Row count and two order-free checksums of a table's rows."""
    # Hashes skip NULLs, so the row is hashed as JSON, where each value stands beside its field.
    cols = [F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false", "timeZone": "UTC"})]
    wide = "decimal(38,0)"
    row = df.agg(F.count("*").alias("n"),
                 F.sum(F.xxhash64(*cols).cast(wide)).alias("x"),
                 F.sum(F.hash(*cols).cast(wide)).alias("m")).first()
    return {"row_count": int(row.n), "checksum": [str(row.x or 0), str(row.m or 0)]}


def backup_database(tables: dict[str, DataFrame], dest: str,
                    summarise: Callable[[dict[str, DataFrame]], dict] | None = None) -> DataFrame:
    """Copy every table to ``dest`` and write the manifest last.

    Checksums are taken from the written copies, so the manifest vouches for
    what is in the backup. ``summarise`` may add counts over the copies, to be
    compared after a restore. Returns table_name, row_count, columns per table.
    """
    spark = next(iter(tables.values())).sparkSession
    entries, copies = [], {}
    for name, df in tables.items():
        path = f"{dest}/{name}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        copy = copies[name] = spark.read.schema(df.schema).parquet(path)
        entries.append({"table_name": name, "schema": df.schema.json(),
                        "columns": len(df.columns), **fingerprint(copy)})
    write_marker(spark, f"{dest}/{MANIFEST}", json.dumps({"tables": entries, "summary": summarise(copies) if summarise else None}))
    return manifest_rows(spark, dest)


def read_manifest(spark: SparkSession, dest: str) -> dict:
    text = read_marker(spark, f"{dest}/{MANIFEST}")
    if text is None:
        raise BackupError(f"backup {dest} has no manifest: incomplete")
    return json.loads(text)


def manifest_rows(spark: SparkSession, dest: str) -> DataFrame:
    m = read_manifest(spark, dest)
    rows = [(e["table_name"], e["row_count"], e["columns"]) for e in m["tables"]]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, columns bigint")


def verify_backup(spark: SparkSession, dest: str) -> dict[str, DataFrame]:
    """Read every table with its manifest schema and check count and checksums."""
    checked = {}
    for e in read_manifest(spark, dest)["tables"]:
        name, path = e["table_name"], f"{dest}/{e['table_name']}"
        if not path_exists(spark, path):
            raise BackupError(f"table {name} is missing from backup {dest}")
        schema = T.StructType.fromJson(json.loads(e["schema"]))
        try:
            df = spark.read.schema(schema).parquet(path)
            got = fingerprint(df)
        except Exception as exc:
            raise BackupError(f"table {name} of backup {dest} cannot be read: {exc}") from exc
        if got["row_count"] != e["row_count"] or got["checksum"] != e["checksum"]:
            raise BackupError(f"table {name} of backup {dest} does not match its manifest")
        checked[name] = df
    return checked


def restore_database(spark: SparkSession, dest: str, database_dir: str) -> DataFrame:
    """Replace the live tables under ``database_dir`` from a verified backup.

    Every table is verified before any is replaced; each replace commits a new
    table version. Returns table_name, row_count, verified.
    """
    checked = verify_backup(spark, dest)
    counts = {e["table_name"]: e["row_count"] for e in read_manifest(spark, dest)["tables"]}
    for name, df in checked.items():
        replace_table(df, f"{database_dir}/{name}")
    rows = [(name, counts[name], True) for name in checked]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, verified boolean")
