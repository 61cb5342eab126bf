"""Follower snapshot comparison: lost, gained, churn, caps and alignment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postlens.operators import followers as fo, ordering
from postlens.plans import followers as plans
from postlens.session import scratch_path

T0 = dt.datetime(2031, 3, 29, 6, 0, tzinfo=dt.timezone.utc)
T1 = T0 + dt.timedelta(days=7, seconds=30)


def edges(spark, lists):
    rows = []
    for user, tag, ids in lists:
        rows += [(user, tag, f, i + 1) for i, f in enumerate(ids)]
    return spark.createDataFrame(rows, "user_id long, tag string, follower_id long, pos long")


def headers(spark, rows):
    return spark.createDataFrame(rows, "user_id long, tag string, captured_at timestamp, followers_count long")


CASES = [
    (1, [1, 2, 3], [2, 3, 4, 5], (1, 2)),   # ordinary
    (2, [1, 1, 2], [2], (1, 0)),            # duplicates
    (3, [1, 2], [], (2, 0)),                # empty final snapshot
    (4, [1, 2], None, (None, None)),        # missing final snapshot
    (5, [3, 2, 1], [4, 3, 2, 1], (0, 1)),   # newcomer
]


def fixture(spark):
    lists, heads = [], []
    for user, initial, final, _ in CASES:
        lists.append((user, "initial", initial))
        heads.append((user, "initial", T0, 100))
        if final is not None:
            lists.append((user, "final", final))
            heads.append((user, "final", T1, 90))
            heads.append((user, "final", T1, 90))  # a header stored twice
    return edges(spark, lists), headers(spark, heads)


def test_churn_cases(spark):
    e, h = fixture(spark)
    authors = spark.createDataFrame([(u, f"a{u}") for u, *_ in CASES], "user_id long, name string")
    got = {r.user_id: (r.lost, r.gained, r.delta, r.elapsed_seconds)
           for r in fo.follower_churn(authors, e, h).collect()}
    for user, _, final, (lost, gained) in CASES:
        if final is None:
            assert got[user] == (None, None, None, None)
        else:
            assert got[user] == (lost, gained, -10, 7 * 86400 + 30)


def test_lost_and_gained_sets(spark):
    e, h = fixture(spark)
    lost = sorted(tuple(r) for r in fo.followers_lost(e, h).collect())
    gained = sorted(tuple(r) for r in fo.followers_gained(e, h).collect())
    assert lost == [(1, 1), (2, 1), (3, 1), (3, 2)]
    assert gained == [(1, 4), (1, 5), (5, 4)]


def test_capped_lists_change_the_answer(spark):
    e = edges(spark, [(5, "initial", [3, 2, 1]), (5, "final", [4, 3, 2, 1])])
    capped = fo.cap_followers_per_user(e, 3).drop("n")
    h = headers(spark, [(5, "initial", T0, 3), (5, "final", T1, 4)])
    authors = spark.createDataFrame([(5, "x")], "user_id long, name string")
    r = fo.follower_churn(authors, capped, h).first()
    assert (r.lost, r.gained) == (1, 1)


def test_align_and_deltas(spark):
    _, h = fixture(spark)
    a = {r.user_id: r for r in fo.align_snapshots(h).collect()}
    assert a[4].final_count is None and a[4].initial_count == 100
    d = {r.user_id: (r.delta, r.elapsed_seconds) for r in fo.snapshot_deltas(h).collect()}
    assert 4 not in d and d[1] == (-10, 7 * 86400 + 30)


def test_collect_followers_in_feed_order(spark):
    e = edges(spark, [(1, "initial", [9, 7, 9])])
    e = e.unionByName(e.where(F.col("pos") == 1))  # a row stored twice whole
    r = fo.collect_followers(e).first()
    assert r.followers == [9, 7, 9] and r.n == 3


def test_paged_lists_join_back_to_the_whole_list(spark):
    import random
    random.seed(5)
    hot = [random.randint(1, 400) for _ in range(3000)]  # one account with a third of all rows
    lists = [(1, "initial", hot), (1, "final", hot[:10])]
    lists += [(u, "initial", [random.randint(1, 50) for _ in range(random.randint(0, 40))])
              for u in range(2, 150)]
    e = edges(spark, lists).repartition(5)
    e = e.unionByName(e.where(F.col("pos") == 3))  # rows stored twice whole
    pages = fo.paged_followers(e, 250).collect()
    whole = {(r.user_id, r.tag): r.followers for r in fo.collect_followers(e).collect()}
    got = {}
    for r in sorted(pages, key=lambda r: (r.user_id, r.tag, r.page)):
        got.setdefault((r.user_id, r.tag), []).append(r)
    assert set(got) == set(whole)
    for key, ps in got.items():
        assert [p.page for p in ps] == list(range(1, len(ps) + 1))
        assert all(p.n == len(p.followers) <= 250 for p in ps)
        assert [p.first for p in ps] == [1 + 250 * i for i in range(len(ps))]
        assert [f for p in ps for f in p.followers] == whole[key]


def test_snapshot_without_a_time_is_stamped_once(spark):
    e = edges(spark, [(1, "initial", [5, 6, 7]), (2, "initial", [8])])
    authors = spark.createDataFrame([(1,)], "user_id long")
    rows = fo.follower_snapshot(e, authors, "initial", 2, None).collect()
    assert sorted(r.follower_id for r in rows) == [5, 6]
    assert len({r.captured_at for r in rows}) == 1 and rows[0].captured_at is not None


def test_capturing_a_snapshot_twice_adds_nothing(spark, sf001):
    store = scratch_path(spark, "t-captures")
    for tag in ("initial", "final", "final"):
        edges_read = plans.follower_snapshot(spark, sf001, store, tag=tag).count()
        assert edges_read == plans.follower_snapshot(spark, sf001, store, tag=tag).count()
    headers_read = spark.read.parquet(f"{store}/snapshots").select("user_id", "tag").collect()
    assert len(headers_read) == len(set(headers_read)) == 20


def test_large_account_is_capped_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    edges = spark.createDataFrame([(1, "final", 1000 - i, i) for i in range(200)] * 2, "user_id bigint, tag string, follower_id bigint, pos bigint")
    capped = fo.cap_followers_per_user(edges, 150)
    assert sorted((r.n, r.pos) for r in capped.collect()) == [(i + 1, i) for i in range(150)]
    assert len(capped.inputFiles()) > 20  # the list was placed by as many tasks


def test_pages_are_placed_in_tasks_of_few_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    edges = spark.createDataFrame([(1, i) for i in range(400)], "user_id bigint, pos bigint")
    assert ordering._ranged(edges, [F.col("user_id"), F.col("pos")], True).rdd.getNumPartitions() > 30
