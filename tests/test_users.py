"""Chosen users and their posts: the earliest copy decides, whoever else holds a copy."""

from __future__ import annotations

import datetime as dt

from postlens.operators import users as us
from postlens.plans import timelines
from postlens.session import scratch_path
from postlens.sources.tables import timeline_store
from tests.helpers import make_posts, post

T = dt.datetime(2031, 3, 10, tzinfo=dt.timezone.utc)


def later(hours):
    return T + dt.timedelta(hours=hours)


def test_posts_of_chosen_users_follow_the_earliest_copy(spark):
    rows = [
        post(10, "mine", user_id=1, screen_name="one", ingested_at=T),
        post(10, "copy", user_id=9, screen_name="nine", ingested_at=later(1)),  # later copy elsewhere
        post(11, "theirs", user_id=9, screen_name="nine", ingested_at=T),
        post(11, "claimed", user_id=1, screen_name="one", ingested_at=later(2)),  # not the first
        post(12, "rt", user_id=1, screen_name="one", rt=(10, "mine", 1, "one")),  # a retweet
        post(13, "two", user_id=2, screen_name="two", ingested_at=T, protected=True),
        post(14, "also two", user_id=2, screen_name="Two", ingested_at=T),
        post(15, None, user_id=None, screen_name="x"),  # no author
    ]
    p = make_posts(spark, rows)
    assert sorted(r.user_id for r in us.first_user_ids(p, 2).collect()) == [1, 2]
    got = sorted(tuple(r) for r in us.join_user_posts(p, 2).collect())
    assert got == [(10, 1, "one", "mine"), (13, 2, "two", "two"), (14, 2, "two", "also two")]
    batch, skipped = us.timeline_batch(p, 2, 1000)
    assert sorted(tuple(r) for r in batch.collect()) == [(10, 1, "one", "mine")]
    assert [tuple(r) for r in skipped.collect()] == [(2, "two")]


def test_capped_posts_belong_to_the_author_of_the_earliest_copy(spark):
    rows = [post(10, user_id=1, ingested_at=T), post(10, user_id=9, ingested_at=later(1)),
            post(11, user_id=1), post(12, user_id=1), post(12, user_id=1, ingested_at=later(3)),
            post(13, user_id=9, rt=(10, "x", 1, "one"))]
    got = sorted(tuple(r) for r in us.cap_posts_per_user(make_posts(spark, rows), 2).collect())
    assert got == [(1, 11, 2), (1, 12, 1)]


def test_merged_timelines_report_what_they_skip(spark, sf001):
    target = scratch_path(spark, "t-timelines")
    timeline_store(spark, sf001).write.parquet(target)
    first, private = timelines.merge_timelines(spark, sf001, target)
    size = spark.read.parquet(target).count()
    again, _ = timelines.merge_timelines(spark, sf001, target)
    assert first.inserted > 0 and again.inserted == 0 and again.skipped_existing == again.batch_rows
    assert spark.read.parquet(target).count() == size
    assert private.columns == ["user_id", "name"]
