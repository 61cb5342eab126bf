"""Retweet counts, first-row details and rankings."""

from __future__ import annotations

from postlens.operators import retweets as rt
from tests.helpers import make_posts, post


def sample(spark):
    rows = [post(1, rt=(20, "t20a", 7, "n1")), post(2, rt=(10, "t10", 8, "n2")),
            post(3, rt=(20, "t20b", 7, "n3")), post(4, rt=(10, "t10x", 8, "n4")),
            post(5, rt=(30, "t30", 9, "n5")), post(6), post(7, rt=(None, "x", 1, "z"))]
    return make_posts(spark, rows)


def test_top_two_with_details_from_lowest_retweet(spark):
    got = rt.top_retweets(sample(spark), k=2).orderBy("rank").collect()
    assert [(r.rank, r.post_id, r.retweets, r.screen_name, r.text) for r in got] == [
        (1, 10, 2, "n2", "t10"), (2, 20, 2, "n1", "t20a")]


def test_null_status_id_is_not_a_retweet(spark):
    got = {r.post_id: r.retweets for r in rt.retweet_counts(sample(spark)).collect()}
    assert got == {10: 2, 20: 2, 30: 1}
    assert rt.filter_retweets(sample(spark)).count() == 5


def test_ties_on_the_lowest_id_take_smallest_details_nulls_first(spark):
    rows = [post(5, rt=(1, "b", 3, "zed")), post(5, rt=(1, "a", 3, None)), post(6, rt=(1, "c", 3, "a"))]
    got = rt.first_per_group(make_posts(spark, rows)).collect()
    assert [(r.post_id, r.screen_name, r.text) for r in got] == [(1, None, "a")]
    top = rt.top_retweets(make_posts(spark, rows), k=1).collect()
    assert [(r.retweets, r.screen_name, r.text) for r in top] == [(3, None, "a")]


def test_sorted_scan_ranks_every_original(spark):
    got = rt.sorted_scan(rt.retweet_counts(sample(spark))).orderBy("rank").collect()
    assert [(r.rank, r.post_id, r.retweets) for r in got] == [(1, 10, 2), (2, 20, 2), (3, 30, 1)]


def test_result_does_not_depend_on_partitioning(spark):
    p = sample(spark)
    one = rt.top_retweets(p.repartition(1), k=3).orderBy("rank").collect()
    many = rt.top_retweets(p.repartition(7, "id"), k=3).orderBy("rank").collect()
    assert one == many


def test_top_authors_keep_best_ranked_post(spark):
    detailed = rt.top_retweets_detailed(sample(spark), rt.retweet_counts(sample(spark)), k=3)
    authors = {r.user_id: r.name for r in rt.top_rt_authors(detailed).collect()}
    assert authors == {8: "n2", 7: "n1", 9: "n5"}


def test_all_originals_can_be_ranked_with_details(spark):
    rows = [post(20_000 + i, rt=(i, f"text {i}", i, "u")) for i in range(10_500)]
    got = rt.top_retweets(make_posts(spark, rows), k=20_000)
    assert got.where("text = concat('text ', post_id)").count() == 10_500
