"""The command-line runner lists the jobs and writes a job's result to a new folder."""

from __future__ import annotations

import pytest

from postlens.__main__ import jobs, main
from postlens.session import scratch_path


def test_jobs_cover_the_plans():
    names = jobs()
    assert "retweets.top_retweets" in names and "followers.follower_churn" in names
    assert all("." in n for n in names)


def test_run_writes_a_new_folder_and_refuses_an_existing_one(spark, sf001):
    out = scratch_path(spark, "t-cli")
    main(["retweets.retweet_counts", sf001, "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["retweets.retweet_counts", sf001, "--out", out])
