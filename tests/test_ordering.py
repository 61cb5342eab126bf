"""Exact global positions, search paging with resume, and heavy hitters under skew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from postlens.operators import search
from postlens.operators.approx import heavy_hitters
from postlens.operators.ordering import first_n_per_group, with_global_position
from postlens.operators.search import lower_median, page_results, resume_from_id
from postlens.session import scratch_path
from postlens.sinks.tables import replace_table


def test_positions_equal_a_sort_in_python(spark):
    random.seed(7)
    vals = [(random.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(vals, "a long, b long").repartition(9)
    got = [(r.a, r.b) for r in with_global_position(df, [F.desc("a"), F.asc("b")], "p")
           .orderBy("p").collect()]
    assert got == sorted(vals, key=lambda t: (-t[0], t[1]))
    pos = sorted(r.p for r in with_global_position(df, [F.col("a")], "p").collect())
    assert pos == list(range(2000))


def test_lower_median(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 9, 3, 3, 7]], "id long")
    assert lower_median(df, "id") == 5  # distinct 1, 3, 5, 7, 9
    even = spark.createDataFrame([(v,) for v in [4, 1, 3, 2]], "id long")
    assert lower_median(even, "id") == 2


def test_resume_from_id_neither_repeats_nor_skips(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 2, 3, 4]], "id long")
    rows = resume_from_id(df, 3).collect()
    assert sorted(r.id for r in rows) == [1, 2] and {r.next_cursor for r in rows} == {1}


def test_pages_cover_every_id_once_and_resume(spark):
    ids = spark.createDataFrame([(i,) for i in range(1, 26)] + [(5,)], "id long")
    state = scratch_path(spark, "t-pages")
    first = spark.createDataFrame([(i,) for i in range(11, 26)], "id long")
    page_results(spark, first, state, page_size=10)
    got = {r.id: r.page for r in page_results(spark, ids, state, page_size=10).collect()}
    assert sorted(got) == list(range(1, 26))
    assert {got[i] for i in range(16, 26)} == {1} and {got[i] for i in range(11, 16)} == {2}
    assert {got[i] for i in range(1, 11)} == {3}


def test_a_stopped_run_resumes_at_the_next_page(spark, monkeypatch):
    """The third group of pages is broken off; the next run starts there and does not rank the results again."""
    ids, state, written = spark.range(1, 56), scratch_path(spark, "t-pages"), []

    def replace(table, path):
        if len(written) == 3:
            raise OSError("made-up failure")
        written.append(path.rsplit("/", 1)[1])
        return replace_table(table, path)

    with monkeypatch.context() as broken:
        broken.setattr(search, "replace_table", replace)
        with pytest.raises(OSError):
            page_results(spark, ids, state, 10, steps=6)
    assert written == ["run-1", "from-000000000001", "from-000000000002"]
    written = []
    monkeypatch.setattr(search, "replace_table", lambda table, path: (written.append(path.rsplit("/", 1)[1]), replace_table(table, path)))
    got = {r.id: r.page for r in page_results(spark, ids, state, 10, steps=2).collect()}
    assert written == ["from-000000000003", "from-000000000005"]
    assert got == {i: (55 - i) // 10 + 1 for i in range(1, 56)}
    assert page_results(spark, ids, state, 10).count() == 55
    assert page_results(spark, ids.limit(0), scratch_path(spark, "t-pages"), 10).count() == 0


def test_heavy_hitters_with_one_key_holding_a_third(spark):
    random.seed(3)
    keys = [1] * 3000 + [2] * 150 + [3] * 40 + [random.randint(10, 5000) for _ in range(5810)]
    random.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(6)
    exact = {k: keys.count(k) for k in set(keys)}
    got = {r.key: r.count_est for r in heavy_hitters(df, "k", 0.01).collect()}
    n = len(keys)
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.005 * n and abs(est - exact[k]) <= 0.001 * n


def test_first_n_per_group_with_one_group_holding_a_third(spark):
    random.seed(11)
    rows = [(1, random.randint(0, 900), i) for i in range(3000)]
    rows += [(random.randint(2, 40), random.randint(0, 900), 3000 + i) for i in range(6000)]
    rows += [(7, 5, 9000), (7, 5, 9001), (None, 3, 9002)]  # tied order values and a NULL key
    df = spark.createDataFrame(rows, "g long, v long, i long").repartition(7)
    cap = 1500
    got = first_n_per_group(df, ["g"], [F.col("v"), F.col("i")], cap, "n")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    want = []
    for g in {r[0] for r in rows}:
        grp = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))[:cap]
        want += [(*r, k + 1) for k, r in enumerate(grp)]
    def key(r):
        return (r[0] is None, r[0] or 0, r[1:])
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(want, key=key)


def test_group_positions_equal_a_sort_per_group(spark):
    from postlens.operators.ordering import with_group_position
    random.seed(13)
    rows = [(1, random.randint(0, 99), i) for i in range(3000)]  # a third of the rows in one group
    rows += [(random.randint(2, 30), random.randint(0, 99), 3000 + i) for i in range(6000)]
    rows += [(None, 4, 9000), (None, 1, 9001)]  # NULL key forms its own group
    df = spark.createDataFrame(rows, "g long, v long, i long").repartition(6)
    got = {r.i: r.k for r in with_group_position(df, ["g"], [F.col("v"), F.col("i")], "k").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        grp = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({r[2]: k for k, r in enumerate(grp)})
    assert got == want


def test_positions_over_distinct_rows(spark):
    random.seed(17)
    vals = [(random.randint(0, 30), random.randint(0, 3)) for _ in range(1500)]  # many copies
    df = spark.createDataFrame(vals, "a long, b long").repartition(5)
    got = [(r.a, r.b, r.p) for r in with_global_position(df, [F.desc("a"), F.asc("b")], "p",
                                                         distinct=True).orderBy("p").collect()]
    want = sorted(set(vals), key=lambda t: (-t[0], t[1]))
    assert got == [(a, b, i) for i, (a, b) in enumerate(want)]
