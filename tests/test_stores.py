"""Purging accounts, comparing stores, open-schema records, relevance search and restoring, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re

import pytest

from postlens.operators import fields, relevance
from postlens.plans import analytics, collection
from postlens.session import scratch_path
from postlens.sinks import backup, purge
from postlens.sinks.tables import read_versioned, replace_table
from tests.helpers import assert_same, duck, make_posts, post

UTC = dt.timezone.utc
COLUMNS = {"posts": ["user.id", "retweeted_status.user.id"], "edges": ["user_id", "follower_id"], "heads": ["user_id"]}


@pytest.fixture
def tables(spark):
    posts = [post(1, user_id=1, protected=True), post(2, user_id=1), post(3, user_id=2, rt=(1, "x", 1)), post(4, user_id=2, protected=None),
             post(4, user_id=2, protected=None), post(5, user_id=None), post(6, user_id=3, rt=(9, "x", None))]
    return {"posts": make_posts(spark, posts),
            "edges": spark.createDataFrame([(1, 5), (5, 1), (5, 6), (None, 7), (5, 6)], "user_id long, follower_id long"),
            "heads": spark.createDataFrame([(1,), (2,), (None,)], "user_id long")}


WANT = [("posts", 3, 4), ("edges", 2, 3), ("heads", 1, 2)]


def private(spark):
    return spark.createDataFrame([(1,), (1,), (None,)], "user_id long")


def test_purge_keeps_all_other_rows_and_finds_nothing_twice(spark, tables):
    database = scratch_path(spark, "t-purge")
    assert_same(purge.purge_accounts(tables, COLUMNS, private(spark), database), WANT, ["table_name", "removed", "kept"])
    assert sorted(r.id for r in read_versioned(spark, f"{database}/posts").collect()) == [4, 4, 5, 6]
    assert_same(read_versioned(spark, f"{database}/edges"), [(5, 6), (None, 7), (5, 6)])
    assert_same(purge.purge_accounts({}, COLUMNS, private(spark), database), [(n, 0, kept) for n, _, kept in WANT])


@pytest.mark.parametrize("done", [0, 1, 2])
def test_purge_is_completed_after_a_crash_between_tables(spark, tables, monkeypatch, done):
    """The next run takes the stored accounts, though the rows that marked them private are gone."""
    database, replaced = scratch_path(spark, "t-purge"), []

    def replace(table, path):
        if len(replaced) == done:
            raise OSError("made-up failure")
        replaced.append(path)
        return replace_table(table, path)

    with monkeypatch.context() as broken:
        broken.setattr(purge, "replace_table", replace)
        with pytest.raises(OSError):
            purge.purge_accounts(tables, COLUMNS, private(spark), database)
    nobody = spark.createDataFrame([], "user_id long")
    assert_same(purge.purge_accounts(tables, COLUMNS, nobody, database), WANT)
    assert_same(read_versioned(spark, f"{database}/heads"), [(2,), (None,)])


RECORDS = [{"id": 1, "text": "é A", "extra": None, "user": {"id": 5, "verified": True, "Name": "x"}},
           {"id": 1, "text": "é a", "extra": 1.5, "tags": [{"t": "a"}, {"t": "b", "n": [1, [2]]}, "x", 3]},
           {"id": 2, "text": None, "tags": [], "retweeted_status": {"user": {"protected": False}}}, {"id": "3"}, {"id": 4.5}, {"id": None}, {"text": "no id"}]


@pytest.fixture
def objects(spark):
    bodies = [("l/a.jsn", json.dumps(RECORDS[:2])), ("l/b.jsn", json.dumps(RECORDS[2:] + [7, "x", None, json.dumps({"id": 9})])), ("l/c.jsn", "[]"),
              ("l/bad.jsn", '[{"id":1'), ("l/two.jsn", "[] []"), ("l/one.jsn", '{"id":1}'), ("l/_x.jsn", '[{"id":1}]'), ("l/x.json", '[{"id":1}]'), ("l/.y.jsn", "[")]
    return spark.createDataFrame(bodies, "object_key string, body string")


def walk(value, path=None):
    """Every path and type inside a record."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    if path is not None:
        yield path, kinds.get(type(value), "number")
    items = value.items() if isinstance(value, dict) else (("[]", v) for v in value) if isinstance(value, list) else ()
    for key, inner in items:
        yield from walk(inner, path + "[]" if isinstance(value, list) else key if path is None else f"{path}.{key}")


def bm25(texts: dict[int, str | None], words: list[str], limit: int) -> list[tuple]:
    docs = {i: [w.lower() for w in re.split("[^A-Za-z0-9_]+", t or "") if w] for i, t in texts.items()}
    docs = {i: d for i, d in docs.items() if d}
    mean, scores = sum(map(len, docs.values())) / len(docs), {}
    for word in {w.lower() for w in words}:
        held = [i for i, d in docs.items() if word in d]
        for i in held:
            tf = docs[i].count(word)
            rarity = math.log(1 + (len(docs) - len(held) + 0.5) / (len(held) + 0.5))
            scores[i] = scores.get(i, 0) + rarity * 2.2 * tf / (tf + 0.3 + 0.9 * len(docs[i]) / mean)
    best = sorted(((round(s, 6), i) for i, s in scores.items()), reverse=True)[:limit]
    return [(rank, i, s, texts[i]) for rank, (s, i) in enumerate(best, 1)]


def test_relevant_posts_come_first(spark, capsys):
    draw = random.Random(4)
    texts = {i: " ".join(draw.choice(["Kelp", "kelp!", "sea", "the", "The", "glow", "é"]) for _ in range(draw.randint(1, 30))) for i in range(200)}
    texts |= {500: None, 501: " ..", 502: texts[0], 503: "kelp_forest"}
    rows = [post(i, t) for i, t in texts.items()] + [post(3, "a later copy about glow glow", ingested_at=dt.datetime(2032, 1, 1, tzinfo=UTC))]
    index = scratch_path(spark, "t-index")
    relevance.build_index(make_posts(spark, rows), index)
    for words, limit in ((["KELP", "glow", "kelp"], 20), (["kelp_forest", "absent"], 5), (["the"], 1000), ([], 5)):
        found = relevance.search_index(spark, index, words, limit)
        assert_same(found, bm25(texts, words, limit), ["rank", "id", "score", "text"])
    relevance.search_index(spark, index, ["kelp", "glow"]).explain("formatted")
    assert "In(term, [glow,kelp])" in capsys.readouterr().out  # the scan can skip all other terms


def test_a_stored_index_is_reused(spark, sf001, monkeypatch):
    index = scratch_path(spark, "t-index")
    first = collection.relevance_search(spark, sf001, index_dir=index).collect()
    monkeypatch.setattr(relevance, "build_index", None)
    assert collection.relevance_search(spark, "/no/such/archive", reversed(collection.SEARCH_WORDS), index_dir=index).collect() == first


@pytest.fixture(scope="module")
def saved(spark, sf001):
    dest = scratch_path(spark, "t-backup")
    analytics.backup_database(spark, sf001, dest)
    return dest


def test_restore_without_the_live_tables_and_over_changed_ones(spark, sf001, saved):
    database = scratch_path(spark, "t-database")
    for _ in range(2):
        restored = analytics.restore_database(spark, "/no/such/archive", saved, database)
        assert {r.table_name for r in restored.collect()} == set(analytics.DATABASE)
        for name, table in analytics.database_tables(spark, sf001).items():
            assert backup.fingerprint(read_versioned(spark, f"{database}/{name}")) == backup.fingerprint(table)
            replace_table(table.limit(1), f"{database}/{name}")  # the live table changes before the next restore


def test_a_damaged_backup_changes_nothing(spark, sf001):
    dest, database = scratch_path(spark, "t-backup"), scratch_path(spark, "t-database")
    analytics.backup_database(spark, sf001, dest)
    replace_table(spark.range(3), f"{database}/posts")
    spark.read.parquet(f"{dest}/snapshots").limit(1).write.mode("append").parquet(f"{dest}/snapshots")
    with pytest.raises(backup.BackupError, match="snapshots"):
        analytics.restore_database(spark, sf001, dest, database)
    assert read_versioned(spark, f"{database}/posts").count() == 3


@pytest.mark.parametrize("job, sql", [(analytics.purge_private_accounts, analytics.PURGE_PRIVATE_ACCOUNTS_SQL),
                                      (collection.relevance_search, collection.RELEVANCE_SEARCH_SQL)])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_jobs_match_their_statements(spark, request, job, sql, folder):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root, sql))
