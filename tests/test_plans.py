"""Physical plans: no per-row Python, filters pushed to the scan, bounded broadcasts."""

from __future__ import annotations

from postlens.plans import collection, followers, retweets, timelines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark, sf001):
    for job in (retweets.retweet_counts, collection.facet_key, collection.filter_terms,
                timelines.cap_posts_per_user, followers.followers_lost, collection.dedup_posts):
        text = plan(job(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_retweet_scan_prunes_columns_and_pushes_the_filter(spark, sf001):
    text = plan(retweets.retweet_counts(spark, sf001))
    assert "IsNotNull(retweeted_status.id)" in text
    assert "ReadSchema: struct<retweeted_status:struct<id:bigint>>" in text


def test_date_range_reaches_the_scan(spark, sf001):
    text = plan(collection.filter_date_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text


def test_changed_followers_are_filtered_before_the_headers_join(spark, sf001):
    for job in (followers.followers_lost, followers.followers_gained):
        text = plan(job(spark, sf001))
        below = text[text.index("Join"):]  # its first branch reads the edges
        assert below.index("HashAggregate") < below.index("FileScan")
