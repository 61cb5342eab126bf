"""Collections that stop, restart and crash: the same result whatever the batch sizes."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.functions.terms import TermSet, matches_terms
from postlens.operators.collect import route
from postlens.plans import streams
from postlens.session import local_os_path, scratch_path
from postlens.sinks.tables import write_marker
from postlens.streaming import collect as sc, monitor
from postlens.streaming.replay import land_wave, land_waves
from postlens.streaming.until import UntilCondition, run_until_condition
from tests.helpers import assert_same, duck, make_posts, post

UTC = dt.timezone.utc
TERMS = TermSet.of(["#alpha", "#beta"])
TEXTS = ["#alpha one", "nothing", "#BETA #alpha", None, "#alphaTeam", "#beta", "plain", "#alpha"]


def at(minutes):
    return dt.datetime(2031, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def rows():
    """Posts every 25 minutes; the third also comes as two copies, and each fourth is much older than its landing."""
    made = [post(i, TEXTS[i % 8], ingested_at=at(25 * i), created_at=at(25 * i - (9000 if i % 4 == 0 else 1))) for i in range(16)]
    return made[:3] + [made[2], post(2, "#alpha late", ingested_at=at(50), source="stream")] + made[3:]


def land(spark, parts):
    feed = scratch_path(spark, "t-feed")
    for i, part in enumerate(parts):
        land_wave(make_posts(spark, part), feed, i)
    return feed


def read(spark, feed, files=1):
    return sc.read_feed(spark, f"{feed}/wave-*", files)


CUTS = [[16 + 2], [5, 18], [1, 2, 5, 6, 9, 12, 18]]


def split(cuts):
    edges = [0, *cuts]
    return [rows()[a:b] for a, b in zip(edges, edges[1:])]


@pytest.mark.parametrize("cuts", CUTS)
def test_facet_hours_across_restarts(spark, cuts):
    feed, table, ckpt = (scratch_path(spark, n) for n in ("t-feed", "t-counts", "t-ckpt"))
    want = {}
    assert monitor.read_facet_counts(spark, table).count() == 0
    for i, part in enumerate(split(cuts)):
        land_wave(make_posts(spark, part), feed, i)
        sc.wait(monitor.start_facet_counts(read(spark, feed), TERMS, table, ckpt))
        for r in part:
            found = {"#alpha one": "#alpha", "#BETA #alpha": "#alpha_#beta", "#alphaTeam": "#alpha", "#beta": "#beta", "#alpha": "#alpha", "#alpha late": "#alpha"}.get(r[2])
            if found:
                key = found, r[7].replace(minute=0)
                want[key] = want.get(key, 0) + 1
        # The counts are complete after every run, the hour in progress included.
        assert_same(monitor.read_facet_counts(spark, table), [(f, h, n) for (f, h), n in want.items()])


def test_a_post_is_searched_once_for_its_facet(spark, monkeypatch, capsys):
    feed = read(spark, land(spark, [rows()]))
    monkeypatch.setattr(monitor, "start_batches", lambda counts, *args, **options: counts)
    for keyed in (monitor.start_facet_counts(feed, TERMS, "unused", "unused"), sc.route_feed(feed, TERMS), route(make_posts(spark, rows()), TERMS)):
        keyed.explain()
        assert capsys.readouterr().out.count("regexp_extract_all(") == 1


def test_waves_land_one_by_one_in_arrival_order(spark):
    feed, landed = scratch_path(spark, "t-feed"), []
    bounds = [at(0), at(75), at(80), at(300)]  # nothing arrives before the first, nor between the second and third
    for i in land_waves(make_posts(spark, rows()[::-1]).repartition(4), feed, bounds):
        names = [name for name in os.listdir(local_os_path(feed)) if name.startswith("wave-")]
        assert sorted(names) == [f"wave-{n:05d}" for n in range(i + 1)]
        files = [f"{local_os_path(feed)}/wave-{i:05d}/{name}" for name in os.listdir(f"{local_os_path(feed)}/wave-{i:05d}")]
        files = sorted((f for f in files if f.endswith(".parquet")), key=os.path.getmtime)
        landed.append([(r["ingested_at"], r["id"], r["source"]) for f in files for r in pq.ParquetFile(f).read().to_pylist()])
    edges = [at(-1), *bounds, at(10_000)]
    want = sorted((r[7], r[0], r[6]) for r in rows())
    assert [[(t.replace(tzinfo=UTC), *rest) for t, *rest in wave] for wave in landed] \
        == [[w for w in want if lo <= w[0] < hi] for lo, hi in zip(edges, edges[1:])]


@pytest.mark.parametrize("cuts", CUTS)
@pytest.mark.parametrize("text, last", [("#BETA #alpha", 3), ("plain", 8), ("absent", 17)])
def test_collection_ends_at_the_post_that_meets_the_condition(spark, cuts, text, last):
    collect = UntilCondition(F.col("text") == text, matches_terms(F.col("text"), TERMS), ["id", "ingested_at"], scratch_path(spark, "t-until"))
    run_until_condition(read(spark, land(spark, split(cuts))), collect, scratch_path(spark, "t-ckpt"))
    received = rows()[:last + 1]
    want = [(r[0], r[7]) for r in received if r[2] and ("#alpha" in r[2].lower() or "#beta" in r[2].lower())]
    assert_same(collect.output(spark), want)
    assert collect.finished(spark) == (last < 17)


def test_a_replayed_batch_is_cut_at_the_same_post(spark, monkeypatch):
    """The first attempt stores where it stops, then fails before its rows are complete."""
    from postlens.streaming import until
    collect = UntilCondition(F.col("text") == "plain", F.lit(True), ["id"], scratch_path(spark, "t-until"))
    first, second = make_posts(spark, rows()[:5]), make_posts(spark, rows()[5:])
    collect(first, 0)

    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(until, "replace_table", fail)
        with pytest.raises(OSError):
            collect(second, 1)
    assert collect.stopped_at(spark)["batch"] == 1 and not collect.finished(spark)
    for _ in range(2):
        collect(second, 1)
        collect(first, 2)  # a later batch adds nothing
    assert sorted(r.id for r in collect.output(spark).collect()) == [0, 1, 2, 2, 2, 3, 4, 5, 6]


def test_a_crash_in_mid_batch_repeats_and_loses_nothing(spark):
    """One of several tasks fails after the others have written their files; the restarted query writes the batch again."""
    feed, out, ckpt = land(spark, [rows()[:4], rows()[4:9], rows()[9:]]), scratch_path(spark, "t-out"), scratch_path(spark, "t-ckpt")
    sc.wait(sc.append_to_files(read(spark, f"{feed}").where("id < 3").select("id"), out, ckpt))
    land_wave(make_posts(spark, [post(100 + i, ingested_at=at(900 + i)) for i in range(40)]).repartition(4), feed, 3)
    land_wave(make_posts(spark, [post(200, ingested_at=at(990))]), feed, 4)
    failing = F.when(F.col("id") == 200, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).cast("long").alias("id")
    with pytest.raises(Exception, match="made-up failure"):
        sc.wait(sc.append_to_files(read(spark, feed, 10).select(failing), out, ckpt))
    sc.wait(sc.append_to_files(read(spark, feed, 10).select("id"), out, ckpt))
    got = sorted(r.id for r in spark.read.parquet(out).collect())
    assert got == sorted([r[0] for r in rows() if r[0] < 3] + [100 + i for i in range(40)] + [200])


@pytest.mark.parametrize("job, sql", [(streams.stream_facet_counts, streams.STREAM_FACET_COUNTS_SQL),
                                      (streams.stream_until_condition, streams.STREAM_UNTIL_CONDITION_SQL)])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_jobs_match_their_statements(spark, request, job, sql, folder):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root, sql))


def test_a_replayed_dedup_batch_does_not_see_its_own_rows(spark, monkeypatch):
    """The first attempt lists its folder, then fails before the batch counts as done."""
    first = sc.FirstCopies(scratch_path(spark, "t-dedup"), scratch_path(spark, "t-state"))
    batch = lambda *rows: spark.createDataFrame(rows, "id long, ingested_at timestamp")
    first(batch((1, at(0)), (1, at(5)), (2, at(9))), 0)

    def write(session, path, text):
        if "/done/" in path:
            raise OSError("made-up failure")
        write_marker(session, path, text)

    with monkeypatch.context() as broken:
        broken.setattr(sc, "write_marker", write)
        with pytest.raises(OSError):
            first(batch((2, at(60)), (3, at(60))), 1)
    for _ in range(2):
        first(batch((2, at(60)), (3, at(60))), 1)
    first(batch((3, at(3 * 1440)), (2, at(1450))), 2)
    assert sorted(r.id for r in first.output(spark).collect()) == [1, 2, 2, 3, 3]
