"""Jobs over a small database written by hand, with every expected row stated."""

from __future__ import annotations

import datetime as dt

import pytest

from postlens.plans import collection, followers, retweets
from postlens.session import scratch_path
from postlens.sinks.tables import read_versioned
from tests.helpers import make_posts, post

UTC = dt.timezone.utc


def day(number, hour=0, minute=0):
    return dt.datetime(2031, 3, number, hour, minute, tzinfo=UTC)


POSTS = [
    post(10, "see #Kelp now", user_id=1, screen_name="ann", created_at=day(9), ingested_at=day(9, 1)),
    post(10, "see #kelp later", user_id=1, screen_name="ann2", created_at=day(9), ingested_at=day(20)),  # a copy that landed later
    post(11, "#kelpforest", user_id=2, screen_name="bob", created_at=day(8), lang="en", ingested_at=day(8)),
    post(12, "#kelp", user_id=2, screen_name="bobby", created_at=day(22), ingested_at=day(22)),  # the first day out of range
    post(13, "#kelp", user_id=3, screen_name="cid", created_at=day(10), lang="EN", ingested_at=day(10)),
    post(14, "#kelp", user_id=3, screen_name="cid", created_at=day(10), lang=None, protected=True, ingested_at=day(10)),
    post(15, None, user_id=None, screen_name=None, created_at=day(7, 23, 59), protected=None, ingested_at=day(16)),
    post(16, "RT @ann: a.b", user_id=4, screen_name="dee", created_at=day(10), ingested_at=day(16), rt=(90, "a.b", 1, "ann", None, 50)),
    post(17, "RT @ann: a.b", user_id=5, screen_name="eve", created_at=day(11), ingested_at=day(16), rt=(90, "a.b", 1, "ann", None, 70)),
    post(18, "RT @bob: axb", user_id=5, screen_name="eve", created_at=day(12), ingested_at=day(17), rt=(91, "axb", 2, "bob", None, None)),
    post(19, "RT @zed: #kelp", user_id=6, screen_name="fay", created_at=day(21, 23, 59), ingested_at=day(21, 23, 59), rt=(None, "x", 8, "zed", None, 9)),
]


@pytest.fixture(scope="module")
def root(spark):
    folder = scratch_path(spark, "t-collection")
    tables = {
        "posts": make_posts(spark, POSTS),
        "tracked_terms": spark.createDataFrame([(1, "#kelp", False, True), (2, "a.b", False, True), (3, "bob", False, False)],
                                               "term_id long, term string, is_pattern boolean, active boolean"),
        "timeline_store": spark.createDataFrame([(1, 7, "g", "one", day(1)), (2, 7, "g", None, day(1)), (3, 8, "h", "x", day(1)), (4, 8, "h", "y", day(1))],
                                                "post_id long, user_id long, name string, text string, fetched_at timestamp"),
        "follower_edges": spark.createDataFrame([(1, "initial", 5, 1), (1, "initial", 5, 1), (2, "final", 6, 9), (3, "final", 7, 1)],
                                                "user_id long, tag string, follower_id long, pos long"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_search_runs_newest_first_with_the_earliest_copy(spark, root):
    rows = [tuple(r) for r in collection.search_posts(spark, root).selectExpr("id", "user_id", "text").collect()]
    assert rows == [(19, 6, "RT @zed: #kelp"), (17, 5, "RT @ann: a.b"), (16, 4, "RT @ann: a.b"), (11, 2, "#kelpforest"), (10, 1, "see #Kelp now")]


def test_retweet_counts_stay_where_the_caller_wants_them(spark, root):
    store = scratch_path(spark, "t-counts")
    top = retweets.top_retweets(spark, root, store=store).collect()
    assert [(r.rank, r.post_id, r.retweets) for r in top] == [(1, 90, 2), (2, 91, 1)]
    assert {r.post_id: r.retweets for r in read_versioned(spark, store).collect()} == {90: 2, 91: 1}
    assert [r.post_id for r in retweets.sorted_scan(spark, "/no/such/archive", store).orderBy("rank").collect()] == [90, 91]
