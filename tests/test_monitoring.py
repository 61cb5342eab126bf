"""Gaps in the archive, hashtag suggestions, reach beyond followers and the mood about terms."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
import regex

from postlens.functions.terms import TermSet, load_terms
from postlens.operators import audiences, gaps, hashtags, sentiment
from postlens.plans import analytics, collection, followers
from postlens.sources.tables import posts, tracked_terms
from tests.helpers import assert_same, duck, make_posts, post

START = dt.datetime(2031, 3, 10, 23, 59, tzinfo=dt.timezone.utc)


def after(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_a_pause_of_exactly_six_means_is_a_gap(spark):
    # 11 pauses over 22 s: the mean is 2 s, and one pause takes 12 s.
    seconds = [*range(6), *range(17, 23)]
    rows = [post(100 + s, created_at=after(s)) for s in seconds] + [post(7, created_at=after(17)), post(300, created_at=after(5))]
    want = [(after(5), after(17), 300, 7)]
    assert_same(gaps.collection_gaps(make_posts(spark, rows + rows[:4])), want, ["gap_start", "gap_end", "after_id", "before_id"])
    longer = [r for r in rows if r[1] != after(22)] + [post(1, created_at=after(22.00001))]  # the mean is a little higher
    assert gaps.collection_gaps(make_posts(spark, longer)).count() == 0


def test_fewer_than_two_instants_have_no_gaps(spark):
    assert gaps.collection_gaps(make_posts(spark, [])).count() == 0
    assert gaps.collection_gaps(make_posts(spark, [post(1), post(2)])).count() == 0


def test_suggested_hashtags_leave_out_tracked_ones(spark):
    terms = TermSet(((1, "#kelp", False), (2, r"glow\w+", True), (3, "#night.$", True)))
    rows = [post(1, "#Kelp with #Café_9 and #café_9", user_id=5), post(1, "#Kelp with #Café_9 and #café_9", user_id=5),
            post(2, "#KELPRUN is tracked by its start, #glowfest is not: # #tide", user_id=None),
            post(3, "only #café_9 #alone", user_id=6), post(4, "cut sh", user_id=7, rt=(9, "GLOWS ##tide #nights and #nightx")),
            post(5, None), post(6, "#alone #kelp", user_id=8)]
    want = [("#café_9", 2, 1, 1), ("#glowfest", 1, 1, 0), ("#tide", 2, 2, 1), ("#nights", 1, 1, 1), ("#alone", 2, 1, 1)]
    assert_same(hashtags.suggest_hashtags(make_posts(spark, rows), terms), want, ["hashtag", "posts", "with_tracked", "accounts"])
    assert hashtags.suggest_hashtags(make_posts(spark, rows), TermSet(())).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_suggested_hashtags_match_a_scan(spark, request, folder):
    root = request.getfixturevalue(folder)
    terms = [regex.compile(t if p else regex.escape(t), regex.I) for _, t, p in load_terms(tracked_terms(spark, root)).terms]
    used, together, who = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in posts(spark, root).select("id", "text", "user.id", "retweeted_status.text").toDF("id", "text", "user", "full").collect():
        text = r.full if r.full is not None else r.text or ""
        for m in regex.finditer(r"#[\p{L}\p{M}\p{Nd}_]+", text):
            if not any(t.match(text, m.start()) for t in terms):
                used[m[0].lower()].add(r.id)
                if any(t.search(text) for t in terms):
                    together[m[0].lower()].add(r.id)
                    who[m[0].lower()].add(r.user)
    want = [(h, len(used[h]), len(ids), len(who[h] - {None})) for h, ids in together.items()]
    assert want
    assert_same(collection.suggest_hashtags(spark, root), want)


def test_retweets_by_followers_and_others(spark):
    rt = lambda i, who, author=1: post(i, user_id=who, rt=(50, "x", author))
    rows = [rt(1, 10), rt(1, 10), rt(2, 10), rt(3, 11), rt(4, 1), rt(5, None), rt(6, 10, 2), rt(7, 10, 3), rt(8, 12, None),
            post(9, user_id=10), post(10, user_id=10, rt=(None, "x", 1))]
    edges = spark.createDataFrame([(1, 10), (1, 10), (1, 99), (3, 10), (2, 11)], "user_id long, follower_id long")
    accounts = spark.createDataFrame([(1,), (1,), (2,), (4,)], "user_id long")
    want = [(1, 3, 2, 2, 1), (2, 1, 0, 1, 0)]
    assert_same(audiences.retweets_by_followers(make_posts(spark, rows), edges, accounts), want,
                ["user_id", "retweets", "follower_retweets", "retweeters", "follower_retweeters"])


def test_mood_counts_each_post_once_by_its_first_copy(spark):
    labelled = [(k, f"{'happy great' if k % 2 else 'awful sad'} day {k}", k % 2) for k in range(40)] + [(40, None, 1)]
    model = sentiment.train(spark.createDataFrame(labelled, "item_id long, text string, sentiment int"))
    terms = TermSet(((4, "#kelp", False), (7, "glow.", True), (8, "unseen", False)))
    rows = [post(1, "happy #KELP glows", created_at=after(0)), post(1, "awful #kelp", created_at=after(0), ingested_at=after(1)),
            post(2, "sad #kelp", created_at=after(59)), post(3, "great #kelp", created_at=after(60)), post(4, "happy"), post(5, None)]
    day = START.date()
    want = [(4, day, 2, 1), (7, day, 1, 1), (4, day + dt.timedelta(days=1), 1, 1)]
    assert_same(sentiment.mood_by_term(make_posts(spark, rows), terms, model), want, ["term_id", "day", "posts", "positive"])
    assert sentiment.mood_by_term(make_posts(spark, rows), TermSet(()), model).count() == 0


def test_mood_over_the_archive(spark, sf01, tmp_path):
    rows = analytics.sentiment_over_time(spark, sf01, f"{tmp_path}/report").collect()
    pairs = duck(sf01, "SELECT count(DISTINCT (term_id, day)) FROM (SELECT term_id, CAST(created_at AS DATE) AS day FROM posts, tracked_terms "
                       "WHERE active AND NOT is_pattern AND contains(lower(text), lower(term)))")[0][0]
    assert len(rows) >= pairs > 0 and all(0 <= r.positive <= r.posts for r in rows)
    report = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/report").collect()]
    assert len(report) == 1 and report[0]["share"] >= 0.8


@pytest.mark.parametrize("job, sql", [(collection.collection_gaps, collection.COLLECTION_GAPS_SQL),
                                      (followers.retweets_by_followers, followers.RETWEETS_BY_FOLLOWERS_SQL)])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_jobs_match_their_statements(spark, request, job, sql, folder):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root, sql))
