"""Influence scores, audience overlap and retweet spread on small made-up networks."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from postlens.operators import audiences, influence, spread
from postlens.plans import followers, retweets
from tests.helpers import assert_same, duck, make_posts, post

UTC = dt.timezone.utc


def exact_scores(links: dict[tuple[int, int], int], damping: float) -> dict[int, float]:
    """The stationary walk from a linear system over all accounts."""
    users = sorted({u for pair in links for u in pair})
    at = {u: i for i, u in enumerate(users)}
    step = np.zeros((len(users), len(users)))
    for (source, target), weight in links.items():
        step[at[target], at[source]] = weight
    sums = step.sum(axis=0)
    step = np.where(sums > 0, step / np.where(sums > 0, sums, 1), 1 / len(users))
    scores = np.linalg.solve(np.eye(len(users)) - damping * step, np.full(len(users), (1 - damping) / len(users)))
    return dict(zip(users, scores))


@pytest.mark.parametrize("damping", [0.85, 0.5])
def test_scores_match_an_exact_solution(spark, damping):
    draw = random.Random(5)
    links = {(draw.randrange(40), draw.randrange(12)): draw.randint(1, 9) for _ in range(120)}
    links |= {(k, 99): 1 for k in range(100, 140)} | {(200, 201): 1, (201, 200): 1}  # a star and a loop
    links = {pair: w for pair, w in links.items() if pair[0] != pair[1]}
    table = spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "retweeter long, author long, weight long")
    rows = influence.rank_accounts(table, damping).collect()
    want = exact_scores(links, damping)
    assert {r.user_id for r in rows} == set(want)
    assert all(abs(r.score - want[r.user_id]) <= 0.001 * want[r.user_id] for r in rows)
    assert all(r.retweeters == sum(b == r.user_id for _, b in links) for r in rows)
    assert math.isclose(sum(r.score for r in rows), 1, rel_tol=1e-6)


def test_links_count_each_retweet_once(spark):
    rows = [post(1, user_id=5, rt=(9, "x", 7)), post(1, user_id=5, rt=(9, "x", 7), source="bulk"), post(2, user_id=5, rt=(8, "y", 7)),
            post(3, user_id=7, rt=(9, "x", 7)), post(4, user_id=None, rt=(9, "x", 7)), post(5, user_id=6, rt=(9, "x", None)),
            post(6, user_id=6, rt=(None, "x", 7)), post(7, user_id=6)]
    assert [tuple(r) for r in influence.retweet_links(make_posts(spark, rows)).collect()] == [(5, 7, 2)]
    assert influence.rank_accounts(influence.retweet_links(make_posts(spark, rows[3:]))).count() == 0


def test_influence_over_the_archive(spark, sf001):
    rows = retweets.rank_influence(spark, sf001).collect()
    links = duck(sf001, """SELECT "user".id, retweeted_status.user.id, count(DISTINCT id) FROM posts
        WHERE retweeted_status.id IS NOT NULL AND "user".id <> retweeted_status.user.id GROUP BY 1, 2""")
    want = exact_scores({(a, b): n for a, b, n in links}, 0.85)
    assert {r.user_id for r in rows} == set(want) and all(abs(r.score / want[r.user_id] - 1) <= 0.001 for r in rows)


@pytest.mark.parametrize("block", [1000, 3])
def test_overlap_counts_every_pair(spark, block):
    draw = random.Random(2)
    lists = {(tag, u): {draw.randrange(25) for _ in range(draw.randint(0, 12))} | ({77} if u % 3 else set()) for tag in ("initial", "final") for u in range(20)}
    lists["initial", 50] = lists["initial", 51] = {500, 501}
    lists["final", 60] = {900}
    rows = [(u, tag, f, p) for (tag, u), fans in lists.items() for p, f in enumerate([*fans, *list(fans)[:2]])]
    edges = spark.createDataFrame(rows + [(None, "initial", 500, 1), (50, "initial", None, 9)], "user_id long, tag string, follower_id long, pos long")
    want = [(tag, a, b, len(x & y), len(x & y) / len(x | y)) for (tag, a), x in lists.items() for (other, b), y in lists.items()
            if tag == other and a < b and x & y]
    assert_same(audiences.audience_overlap(edges, block), want, ["tag", "user_a", "user_b", "shared", "jaccard"])


def test_half_of_the_retweets_on_even_and_odd_counts(spark):
    start = dt.datetime(2031, 3, 1, 10, 59, 59, 999_999, tzinfo=UTC)
    after = lambda seconds: start + dt.timedelta(seconds=seconds)
    rows = [post(i, user_id=i % 3 or None, rt=(1,), created_at=after(s)) for i, s in enumerate([0, 1, 2, 5000])]
    rows += [post(10 + i, user_id=4, rt=(2,), created_at=after(s)) for i, s in enumerate([7300, 0, 3600.000001])]
    rows += [post(0, user_id=9, rt=(1,), created_at=after(9000)), rows[4], post(30, rt=(3,), created_at=after(0)), post(31), post(32, rt=(None,))]
    hour = dt.datetime(2031, 3, 1, 10, tzinfo=UTC)
    want = [(1, 4, 3, after(0), after(1), after(5000), hour + dt.timedelta(hours=1), 2),
            (2, 3, 1, after(0), after(3600.000001), after(7300), hour, 1), (3, 1, 1, after(0), after(0), after(0), hour, 1)]
    assert_same(spread.retweet_spread(make_posts(spark, rows)), want)


def test_values_at_given_ranks(spark):
    draw = random.Random(1)
    values = {k: [draw.randrange(-5000, 5000) for _ in range(n)] for k, n in enumerate([1, 2, 7, 400])}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "key long, value long")
    for share in (0.0, 0.3, 1.0):
        ranks = {k: 1 + int(share * (len(vs) - 1)) for k, vs in values.items()}
        got = spread.nth_values(rows, spark.createDataFrame(list(ranks.items()), "key long, rank long"), "key", "value", (1000, 10, 1))
        assert dict(map(tuple, got.collect())) == {k: sorted(vs)[ranks[k] - 1] for k, vs in values.items()}


@pytest.mark.parametrize("job, sql", [(retweets.retweet_spread, retweets.RETWEET_SPREAD_SQL), (followers.audience_overlap, followers.AUDIENCE_OVERLAP_SQL)])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_jobs_match_their_statements(spark, request, job, sql, folder):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root, sql))


def test_scores_are_passed_on_without_a_broadcast(spark):
    shares = spark.createDataFrame([(1, 2, 1.0)], "retweeter bigint, author bigint, share double")
    scores = spark.createDataFrame([(1, 0.5, 0, True), (2, 0.5, 1, False)], "user_id bigint, score double, retweeters bigint, links_out boolean")
    step = influence._step(scores, shares, 0.85, 0.1)
    assert {r.user_id: round(r.score, 6) for r in step.collect()} == {1: 0.1, 2: 0.525}
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
