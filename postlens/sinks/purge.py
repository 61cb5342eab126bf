"""Remove accounts from several stored tables, all or nothing across crashes.

The accounts to remove are stored first, together with the version that each
table then had. After that every table is replaced in one step. A run that
stopped on the way is taken up by the next one with the stored accounts: tables
still at the noted version are purged, the others are done. No other job may
write the tables while a purge is unfinished.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sinks.tables import latest_version_path, list_dir, path_exists, read_marker, replace_table, write_marker

RUNS = "_purges"


def without_accounts(table: DataFrame, accounts: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where none of ``columns`` holds one of the accounts; NULL is no account."""
    for column in columns:
        private = accounts.select(F.col("user_id").alias("_private"))
        table = table.join(private, F.col(column) == F.col("_private"), "left_anti")
    return table


def _decide(spark: SparkSession, database_dir: str, names: list[str], accounts: DataFrame) -> tuple[str, dict]:
    """The unfinished run and its decision, or a new one with ``accounts``."""
    runs = f"{database_dir}/{RUNS}"
    for name in sorted(list_dir(spark, runs), reverse=True):
        plan = read_marker(spark, f"{runs}/{name}/plan.json")
        if plan is not None:
            if not path_exists(spark, f"{runs}/{name}/done.json"):
                return f"{runs}/{name}", json.loads(plan)
            break
    run = f"{runs}/{len(list_dir(spark, runs)):08d}-{uuid.uuid4().hex[:8]}"
    accounts.select("user_id").where("user_id IS NOT NULL").distinct().write.parquet(f"{run}/accounts")
    plan = {name: latest_version_path(spark, f"{database_dir}/{name}") for name in names}
    write_marker(spark, f"{run}/plan.json", json.dumps(plan))
    return run, plan


def purge_accounts(tables: Mapping[str, DataFrame], columns: Mapping[str, list[str]], accounts: DataFrame, database_dir: str) -> DataFrame:
    """Purge ``accounts`` (``user_id``) from the versioned tables of ``database_dir``.

    ``columns`` names the account columns of each table. ``tables`` gives the rows
    of a table that the database does not hold yet. Returns ``table_name``, and
    how many rows were ``removed`` and ``kept``; other rows stay as they are.
    """
    spark = accounts.sparkSession
    run, plan = _decide(spark, database_dir, list(columns), accounts)
    accounts, report = spark.read.parquet(f"{run}/accounts"), []
    for name, before in plan.items():
        table, source = f"{database_dir}/{name}", spark.read.parquet(before) if before else tables[name]
        if latest_version_path(spark, table) == before:
            replace_table(without_accounts(source, accounts, columns[name]), table)
        kept = spark.read.parquet(latest_version_path(spark, table)).count()
        report.append((name, source.count() - kept, kept))
    write_marker(spark, f"{run}/done.json", json.dumps(report))
    return spark.createDataFrame(report, "table_name string, removed bigint, kept bigint")
