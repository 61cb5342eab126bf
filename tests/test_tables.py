"""Versioned replace, keyed insert, column upsert, backup and restore."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postlens.plans import analytics
from postlens.session import local_os_path, scratch_path
from postlens.sinks import backup, files
from postlens.sinks.database import RunDatabase
from postlens.sinks.tables import (insert_unique, latest_version_path, materialize, read_versioned,
                                   replace_table, upsert_columns)
from tests.helpers import assert_same, duck


def test_replace_reads_its_own_input(spark):
    table = scratch_path(spark, "t-versioned")
    replace_table(spark.createDataFrame([(1,), (2,)], "x long"), table)
    current = read_versioned(spark, table)
    replace_table(current.withColumn("x", F.col("x") * 10), table)
    assert sorted(r.x for r in read_versioned(spark, table).collect()) == [10, 20]
    assert latest_version_path(spark, table).endswith("v00000002")


def test_insert_unique_skips_stored_and_repeated_keys(spark):
    target = scratch_path(spark, "t-insert")
    spark.createDataFrame([(1, "old")], "k long, v string").write.parquet(target)
    batch = spark.createDataFrame([(1, "new", 1), (2, "late", 5), (2, "early", 3), (3, "x", 1)],
                                  "k long, v string, at long")
    report = insert_unique(batch, target, "k", [F.col("at")], ["k", "v"])
    got = {r.k: r.v for r in spark.read.parquet(target).collect()}
    assert got == {1: "old", 2: "early", 3: "x"}
    assert (report.inserted, report.skipped_repeated, report.skipped_existing) == (2, 1, 1)
    insert_unique(batch, target, "k", [F.col("at")], ["k", "v"])
    assert spark.read.parquet(target).count() == 3


def test_upsert_sets_nulls_keeps_other_columns_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 5, 9), (2, "b", 6, None)],
                                   "user_id long, name string, initial_count long, f long")
    updates = spark.createDataFrame([(1, True, None), (3, True, 7)], "user_id long, has boolean, f long")
    once = upsert_columns(target, updates, "user_id", {"has": ["f"]})
    twice = upsert_columns(once, updates, "user_id", {"has": ["f"]})
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [(1, "a", 5, None), (2, "b", 6, None), (3, None, None, 7)]
    assert sorted(tuple(r) for r in twice.collect()) == rows


def tables(spark):
    return {"a": spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k long, v string"),
            "b": spark.createDataFrame([(3,)], "n long")}


def test_backup_round_trip_is_exact(spark):
    dest, db = scratch_path(spark, "t-backup"), scratch_path(spark, "t-db")
    manifest = {r.table_name: r.row_count for r in backup.backup_database(tables(spark), dest).collect()}
    assert manifest == {"a": 3, "b": 1}
    restored = {r.table_name: (r.row_count, r.verified) for r in backup.restore_database(spark, dest, db).collect()}
    assert restored == {"a": (3, True), "b": (1, True)}
    back = [tuple(r) for r in read_versioned(spark, f"{db}/a").collect()]
    assert sorted(back, key=repr) == sorted([(1, "x"), (1, "x"), (2, None)], key=repr)


def test_damaged_or_incomplete_backup_is_refused(spark):
    dest, db = scratch_path(spark, "t-backup"), scratch_path(spark, "t-db")
    backup.backup_database(tables(spark), dest)
    # replace table b's copy with different rows: a damaged backup
    spark.createDataFrame([(4,)], "n long").write.mode("overwrite").parquet(f"{dest}/b")
    with pytest.raises(backup.BackupError, match="table b"):
        backup.restore_database(spark, dest, db)
    assert not os.path.exists(local_os_path(f"{db}/a"))
    with pytest.raises(backup.BackupError, match="incomplete"):
        backup.restore_database(spark, scratch_path(spark, "t-missing"), db)


def test_writers_never_remove_what_a_path_already_holds(spark):
    target = scratch_path(spark, "t-keep")
    first = spark.createDataFrame([(1,)], "x long")
    materialize(first, "unused", target)
    with pytest.raises(Exception):
        materialize(spark.createDataFrame([(2,)], "x long"), "unused", target)
    assert [r.x for r in spark.read.parquet(target).collect()] == [1]
    with pytest.raises(ValueError):
        files.write_faceted(spark.createDataFrame([("v", "k")], "value string, facet string"),
                            target, mode="overwrite")
    text_dir = scratch_path(spark, "t-text-versions")
    assert files.write_text(spark.createDataFrame([("old",)], "value string"), text_dir) is None
    old = files.write_text(spark.createDataFrame([("new",)], "value string"), text_dir)
    assert [r.value for r in spark.read.text(text_dir).collect()] == ["new"]
    assert [r.value for r in spark.read.text(old).collect()] == ["old"]


def test_drop_hides_a_table_without_deleting_files(spark):
    from postlens.sinks.tables import drop_database, drop_table, table_exists
    db = scratch_path(spark, "t-db")
    assert not table_exists(spark, f"{db}/users") and not drop_table(spark, f"{db}/users")
    first = replace_table(spark.createDataFrame([(1,)], "x long"), f"{db}/users")
    replace_table(spark.createDataFrame([(2,)], "x long"), f"{db}/posts")
    assert drop_table(spark, f"{db}/users") and not table_exists(spark, f"{db}/users")
    with pytest.raises(FileNotFoundError):
        read_versioned(spark, f"{db}/users")
    assert [r.x for r in spark.read.parquet(first).collect()] == [1]
    replace_table(spark.createDataFrame([(3,)], "x long"), f"{db}/users")
    assert [r.x for r in read_versioned(spark, f"{db}/users").collect()] == [3]
    assert drop_database(spark, db) == ["posts", "users"]
    assert not table_exists(spark, f"{db}/posts") and not table_exists(spark, f"{db}/users")


def test_fingerprint_notices_a_value_moved_to_another_column(spark):
    shape = "a string, b string, c struct<x:string,y:string>"
    rows = [("v", None, ("v", None)), (None, "v", ("v", None)), ("v", None, (None, "v"))]
    prints = [backup.fingerprint(spark.createDataFrame([r], shape))["checksum"] for r in rows]
    assert len({tuple(p) for p in prints}) == 3


def test_lifecycle_of_a_run_database(spark, sf001):
    assert_same(analytics.table_lifecycle(spark, sf001), duck(sf001, analytics.TABLE_LIFECYCLE_SQL))


def test_run_database_removes_only_its_own_tables(spark):
    database = RunDatabase(spark)
    spark.range(3).write.parquet(f"{database.folder}/other")
    database.store("mine", spark.range(2))
    assert database.drop("mine") and not database.drop("other") and not database.exists("mine")
    assert database.read("other").count() == 3


def test_markers_are_replaced_whole(spark):
    from postlens.sinks import tables
    marker = scratch_path(spark, "t-marker") + "/new/folder/_m.json"
    for text in ("é1", "2"):
        tables.write_marker(spark, marker, text)
        assert tables.read_marker(spark, marker) == text
    assert tables.list_dir(spark, marker.rsplit("/", 1)[0]) == ["_m.json"]
