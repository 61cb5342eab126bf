"""Streaming collection: equal to the batch result across restarts, replay-safe quota, dedup."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from postlens.functions.terms import TermSet, matches_terms
from postlens.operators.collect import route
from postlens.plans import streams
from postlens.session import local_os_path, scratch_path
from postlens.sinks.files import read_faceted
from postlens.streaming import collect as sc
from postlens.streaming.replay import land_wave
from tests.helpers import make_posts, post

UTC = dt.timezone.utc
TERMS = TermSet.of(["#alpha", "#beta"])


def at(hours):
    return dt.datetime(2031, 3, 1, tzinfo=UTC) + dt.timedelta(hours=hours)


def feed_rows():
    texts = ["#alpha one", "nothing", "#BETA #alpha", None, "#alphaTeam", "#beta", "plain", "#alpha"]
    rows = [post(i, t, ingested_at=at(i), created_at=at(i - 1)) for i, t in enumerate(texts)]
    rows.append(post(2, "#BETA #alpha", ingested_at=at(30), created_at=at(1)))  # a late copy
    return rows


def land(spark, feed, index, rows):
    path = f"{feed}/wave-{index:05d}"
    make_posts(spark, rows).repartition(1).write.parquet(path)
    stamp = 1_900_000_000 + 60 * index
    for name in os.listdir(local_os_path(path)):
        os.utime(os.path.join(local_os_path(path), name), (stamp, stamp))


def test_routed_stream_equals_batch_across_restarts(spark):
    feed, out, ckpt = (scratch_path(spark, n) for n in ("t-feed", "t-out", "t-ckpt"))
    rows = feed_rows()
    for i, part in enumerate([rows[:3], rows[3:6], rows[6:]]):
        land(spark, feed, i, part)
        q = sc.append_to_files(sc.route_feed(sc.read_feed(spark, f"{feed}/wave-*", 1), TERMS),
                               out, ckpt, fmt="text", partition_by=["facet"])
        sc.wait(q)
    back = read_faceted(spark, out).select(F.get_json_object("value", "$.id").cast("long").alias("id"),
                                          "facet")
    batch = route(make_posts(spark, rows), TERMS).select("id", "facet")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, batch.collect()))


def test_first_n_replay_takes_the_same_rows(spark):
    out, state = scratch_path(spark, "t-first"), scratch_path(spark, "t-first-state")
    fn = sc.FirstN(5, matches_terms(F.col("text"), TERMS), out, state)
    rows = feed_rows()
    b0, b1 = make_posts(spark, rows[:4]), make_posts(spark, rows[4:])
    fn(b0, 0)
    fn(b1, 1)
    fn(b1, 1)  # replay of batch 1 after a crash
    assert fn.received(spark) == 5
    got = sorted(r.id for r in fn.output(spark).collect())
    assert got == [0, 2, 4]  # of ids 0..4, those matching a term (#alphaTeam by substring)


def test_until_date_keeps_only_earlier_posts(spark):
    feed, out, ckpt = (scratch_path(spark, n) for n in ("t-feed", "t-out", "t-ckpt"))
    land(spark, feed, 0, feed_rows())
    q = sc.append_to_files(sc.until_date(sc.read_feed(spark, f"{feed}/wave-*"), TERMS, at(3))
                           .select("id", "created_at"), out, ckpt)
    sc.run_until(q, at(3), 3600.0)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == [0, 2, 2]


def test_dedup_keeps_first_copy_within_a_day(spark):
    feed, out, ckpt = (scratch_path(spark, n) for n in ("t-feed", "t-out", "t-ckpt"))
    rows = [post(1, "a", ingested_at=at(0)), post(1, "a", ingested_at=at(5)),
            post(2, "b", ingested_at=at(1)), post(1, "a", ingested_at=at(80))]
    land(spark, feed, 0, rows[:2])
    land(spark, feed, 1, rows[2:])
    flat = sc.read_feed(spark, f"{feed}/wave-*", 1).select("id", "ingested_at")
    query, first = sc.start_dedup(flat, out, scratch_path(spark, "t-state"), ckpt)
    sc.wait(query)
    got = sorted((r.id, r.ingested_at.replace(tzinfo=None)) for r in first.output(spark).collect())
    assert got[0] == (1, at(0).replace(tzinfo=None)) and (2, at(1).replace(tzinfo=None)) in got
    assert all(not (i == 1 and t == at(5).replace(tzinfo=None)) for i, t in got)


def test_dedup_window_restarts_after_a_day(spark):
    feed, out, ckpt = (scratch_path(spark, n) for n in ("t-feed", "t-out", "t-ckpt"))
    waves = [[post(1, "a", ingested_at=at(0)), post(3, "c", ingested_at=at(2)),
              post(1, "a", ingested_at=at(23))],
             [post(3, "c", ingested_at=at(26)), post(3, "c", ingested_at=at(27)),
              post(1, "a", ingested_at=at(30))],
             [post(1, "a", ingested_at=at(80)), post(1, "a", ingested_at=at(81))]]
    for i, wave in enumerate(waves):  # waves land in ingested_at order
        land(spark, feed, i, wave)
    flat = sc.read_feed(spark, f"{feed}/wave-*", 1).select("id", "ingested_at")
    query, first = sc.start_dedup(flat, out, scratch_path(spark, "t-state"), ckpt)
    sc.wait(query)
    got = sorted((r.id, r.ingested_at.replace(tzinfo=None)) for r in first.output(spark).collect())
    want = [(1, at(0)), (1, at(30)), (1, at(80)), (3, at(2)), (3, at(27))]  # 26 is exactly a day
    assert got == [(i, t.replace(tzinfo=None)) for i, t in want]


def test_dedup_keeps_a_post_that_lands_out_of_order(spark):
    feed, out, state, ckpt = (scratch_path(spark, n) for n in ("t-feed", "t-out", "t-state", "t-ckpt"))
    for wave, hour in enumerate([10, 11, 12, 5, 13]):
        land(spark, feed, wave, [post(hour, "a", ingested_at=at(hour))])
    flat = sc.read_feed(spark, f"{feed}/wave-*", 1).select("id", "ingested_at")
    query, first = sc.start_dedup(flat, out, state, ckpt)
    sc.wait(query)
    assert sorted(r.id for r in first.output(spark).collect()) == [5, 10, 11, 12, 13]
    first(spark.createDataFrame([(99, at(14))], "id long, ingested_at timestamp"), 0)  # a replay of the first batch
    assert first.output(spark).count() == 5


def test_a_callers_condition_stops_a_live_stream(spark):
    feed, out, ckpt = (scratch_path(spark, n) for n in ("t-feed", "t-out", "t-ckpt"))
    land(spark, feed, 0, feed_rows())
    live = sc.watch(sc.read_feed(spark, f"{feed}/wave-*"), F.col("text") == "plain")
    query = sc.append_to_files(live.select("id"), out, ckpt, trigger="1 second")
    sc.run_until_met(query, 0.5)
    assert not query.isActive and spark.read.parquet(out).count() == len(feed_rows())


def test_kept_rows_are_joined_without_a_broadcast(spark):
    rows = spark.createDataFrame([(1, 5), (1, 6), (2, 5)], "id bigint, at_us bigint")
    kept = sc.FirstCopies("unused", "unused").first_copies(rows, rows.where("id = 2"))
    assert [tuple(r) for r in kept.collect()] == [(1, 5)]
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_a_batch_takes_many_files(spark):
    feed = scratch_path(spark, "t-feed")
    for i in range(5):
        land_wave(make_posts(spark, [post(i, "#alpha", ingested_at=at(i))]), feed, i)
    q = sc.append_to_files(streams._feed(spark, feed).select("id"), scratch_path(spark, "t-out"), scratch_path(spark, "t-ckpt"))
    sc.wait(q)
    assert [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]] == [5]
