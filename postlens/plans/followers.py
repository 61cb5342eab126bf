"""Follower-tracking jobs for the most followed authors of the top retweets.

The standard run tracks the 10 most followed authors among the authors of
the 30 top retweets, compares their ``initial`` and ``final`` snapshots with
no cap on list length, and captures lists capped at 10,000 followers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import utc_instant
from postlens.operators import audiences, followers as fo, retweets as rt
from postlens.operators.reports import churn_lines, top_retweet_lines
from postlens.plans import retweets as rp
from postlens.session import scratch_path
from postlens.sinks.tables import (append_records, materialize, path_exists, read_versioned, replace_table,
                                   upsert_columns)
from postlens.sources.tables import follower_edges, posts, snapshots

FOLLOWER_CAP = 10_000
# Follower ids per page of a paged list (the size of one follower-list fetch).
FOLLOWER_PAGE = 5_000
SNAPSHOT_TAG = "initial"
SNAPSHOT_AS_OF = "2031-03-29T06:00:00+00:00"


def top_authors(spark: SparkSession, root: str) -> DataFrame:
    """The most followed authors of the top retweets: user_id, name, initial_count."""
    return rp.top_authors_by_followers(spark, root).select("user_id", "name", "initial_count")


def align_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each account's initial and final snapshot headers side by side."""
    return fo.align_snapshots(snapshots(spark, root)).select(
        "user_id", "initial_count", "initial_at", "final_count", "final_at")


def snapshot_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Follower count change and seconds elapsed between an account's two snapshots."""
    return fo.snapshot_deltas(snapshots(spark, root))


def collect_followers(spark: SparkSession, root: str) -> DataFrame:
    """Each account's follower ids per snapshot as one list in feed order."""
    return fo.collect_followers(follower_edges(spark, root))


def collect_followers_paged(spark: SparkSession, root: str, page_size: int = FOLLOWER_PAGE) -> DataFrame:
    """Every follower list in feed order as pages of ``page_size`` ids, so no list is built whole."""
    return fo.paged_followers(follower_edges(spark, root), page_size)


def cap_followers_per_user(spark: SparkSession, root: str, n: int = FOLLOWER_CAP) -> DataFrame:
    """The first n followers per account and snapshot in feed order, numbered from 1."""
    return fo.cap_followers_per_user(follower_edges(spark, root), n)


def followers_lost(spark: SparkSession, root: str) -> DataFrame:
    """Per account, followers in the initial snapshot that are absent from the final one."""
    return fo.followers_lost(follower_edges(spark, root), snapshots(spark, root))


def followers_gained(spark: SparkSession, root: str) -> DataFrame:
    """Per account, followers in the final snapshot that were absent from the initial one."""
    return fo.followers_gained(follower_edges(spark, root), snapshots(spark, root))


def join_top_followers(spark: SparkSession, root: str) -> DataFrame:
    """Follower edges of the top authors only."""
    return fo.edges_of(follower_edges(spark, root), top_authors(spark, root)).select(
        "user_id", "tag", "follower_id", "pos")


def follower_churn(spark: SparkSession, root: str) -> DataFrame:
    """Followers lost and gained, count change and seconds elapsed for the top authors."""
    return fo.follower_churn(top_authors(spark, root), follower_edges(spark, root),
                             snapshots(spark, root))


def follower_snapshot(spark: SparkSession, root: str, store: str | None = None,
                      tag: str = SNAPSHOT_TAG, cap: int | None = FOLLOWER_CAP,
                      as_of: str | dt.datetime | None = SNAPSHOT_AS_OF) -> DataFrame:
    """Capture the top authors' ``tag`` lists and append them, with headers, to ``store``.

    ``as_of=None`` stamps the capture with the current UTC time, taken once so
    the edges and the headers carry the same instant. A capture that ``store``
    already holds is not appended again, so a rerun adds nothing. The header's
    count is the one that the ``tag`` snapshot reported, or else the author's
    own. Returns the edges of this capture.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    authors = top_authors(spark, root)
    edges = fo.follower_snapshot(follower_edges(spark, root), authors, tag, cap, as_of)
    store = store or scratch_path(spark, "follower_snapshots")
    capture = f"captured={utc_instant(as_of):%Y-%m-%dT%H%M%S.%f}-{tag}"
    reported = fo.headers(snapshots(spark, root)).where(F.col("tag") == tag).select("user_id", "followers_count")
    header = authors.join(reported, "user_id", "left").select(
        "user_id", F.lit(tag).alias("tag"), fo.ts_lit(as_of).alias("captured_at"),
        F.coalesce("followers_count", "initial_count").alias("followers_count"))
    for rows, path in ((edges, f"{store}/edges/{capture}"), (header, f"{store}/snapshots/{capture}")):
        if not path_exists(spark, f"{path}/_SUCCESS"):
            append_records(rows, path)
    return spark.read.parquet(f"{store}/edges/{capture}")


def record_snapshot_stats(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Upsert snapshot counts and times onto the stored author table, as a new version."""
    table_dir = table_dir or scratch_path(spark, "top_rt_authors")
    rp.top_rt_authors(spark, root, table_dir)
    groups = {"has_initial": ["initial_followers", "initial_date"],
              "has_final": ["final_followers", "final_date"]}
    merged = upsert_columns(read_versioned(spark, table_dir),
                            fo.snapshot_updates(snapshots(spark, root)), "user_id", groups)
    replace_table(merged, table_dir)
    return read_versioned(spark, table_dir).select(
        "user_id", "name", "initial_count", "initial_followers", "initial_date",
        "final_followers", "final_date")


def retweets_by_followers(spark: SparkSession, root: str) -> DataFrame:
    """How many retweets of each account of the initial snapshot come from its followers at that time."""
    initial = F.col("tag") == "initial"
    return audiences.retweets_by_followers(posts(spark, root), follower_edges(spark, root).where(initial), snapshots(spark, root).where(initial))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Followers shared by each pair of accounts per snapshot, and their share of both audiences."""
    return audiences.audience_overlap(follower_edges(spark, root))


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Printable lines for the top-retweets report and the churn report."""
    top = materialize(rp.top_retweets_detailed(spark, root), "top-retweets")
    authors = rt.top_authors_by_followers(rt.top_rt_authors(top), rp.TOP_AUTHORS)
    churn = fo.follower_churn(authors, follower_edges(spark, root), snapshots(spark, root))
    return top_retweet_lines(top).unionByName(churn_lines(churn))


# DuckDB statements that state the same results over the stored tables.

_HEADERS = """
h AS (SELECT DISTINCT user_id, tag, captured_at, followers_count FROM snapshots),
aligned AS (
  SELECT user_id,
         max(CASE WHEN tag = 'initial' THEN followers_count END) AS initial_count,
         max(CASE WHEN tag = 'initial' THEN captured_at END) AS initial_at,
         max(CASE WHEN tag = 'final' THEN followers_count END) AS final_count,
         max(CASE WHEN tag = 'final' THEN captured_at END) AS final_at,
         bool_or(tag = 'initial') AS has_initial, bool_or(tag = 'final') AS has_final
  FROM h GROUP BY user_id
)"""

ALIGN_SNAPSHOTS_SQL = f"""
WITH {_HEADERS}
SELECT user_id, initial_count, initial_at, final_count, final_at FROM aligned
"""

SNAPSHOT_DELTAS_SQL = f"""
WITH {_HEADERS}
SELECT user_id, final_count - initial_count AS delta,
       CAST(trunc((epoch_us(final_at) - epoch_us(initial_at)) / 1000000.0) AS BIGINT) AS elapsed_seconds
FROM aligned WHERE has_initial AND has_final
"""

COLLECT_FOLLOWERS_SQL = """
SELECT user_id, tag, list(follower_id ORDER BY pos, follower_id) AS followers, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM follower_edges) GROUP BY user_id, tag
"""

COLLECT_FOLLOWERS_PAGED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM follower_edges),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, tag ORDER BY pos, follower_id) - 1 AS k FROM d)
SELECT user_id, tag, CAST(k // {FOLLOWER_PAGE} + 1 AS BIGINT) AS page, CAST(min(k) + 1 AS BIGINT) AS first,
       list(follower_id ORDER BY k) AS followers, CAST(count(*) AS BIGINT) AS n
FROM r GROUP BY user_id, tag, k // {FOLLOWER_PAGE}
"""

CAP_FOLLOWERS_PER_USER_SQL = f"""
SELECT * FROM (
  SELECT user_id, tag, follower_id, pos,
         CAST(row_number() OVER (PARTITION BY user_id, tag ORDER BY pos, follower_id) AS BIGINT) AS n
  FROM (SELECT DISTINCT * FROM follower_edges))
WHERE n <= {FOLLOWER_CAP}
"""

_SETS = f"""
WITH {_HEADERS},
both_h AS (SELECT user_id FROM aligned WHERE has_initial AND has_final),
i AS (SELECT DISTINCT user_id, follower_id FROM follower_edges WHERE tag = 'initial'
      AND user_id IN (SELECT user_id FROM both_h)),
f AS (SELECT DISTINCT user_id, follower_id FROM follower_edges WHERE tag = 'final'
      AND user_id IN (SELECT user_id FROM both_h))"""

FOLLOWERS_LOST_SQL = f"{_SETS} SELECT * FROM i EXCEPT SELECT * FROM f"

FOLLOWERS_GAINED_SQL = f"{_SETS} SELECT * FROM f EXCEPT SELECT * FROM i"

_TOP10 = rp.TOP_AUTHORS_BY_FOLLOWERS_SQL

JOIN_TOP_FOLLOWERS_SQL = f"""
WITH top10 AS ({_TOP10})
SELECT user_id, tag, follower_id, pos FROM follower_edges WHERE user_id IN (SELECT user_id FROM top10)
"""

FOLLOWER_CHURN_SQL = f"""
WITH top10 AS ({_TOP10}),
{_HEADERS},
m AS (SELECT user_id, follower_id, bool_or(tag = 'initial') AS i, bool_or(tag = 'final') AS f
      FROM follower_edges WHERE user_id IN (SELECT user_id FROM top10) GROUP BY 1, 2),
c AS (SELECT user_id, count(*) FILTER (WHERE i AND NOT f) AS lost,
             count(*) FILTER (WHERE f AND NOT i) AS gained FROM m GROUP BY 1)
SELECT t.user_id, t.name,
       CAST(CASE WHEN a.has_initial AND a.has_final THEN coalesce(c.lost, 0) END AS BIGINT) AS lost,
       CAST(CASE WHEN a.has_initial AND a.has_final THEN coalesce(c.gained, 0) END AS BIGINT) AS gained,
       CAST(CASE WHEN a.has_initial AND a.has_final THEN a.final_count - a.initial_count END AS BIGINT) AS delta,
       CAST(CASE WHEN a.has_initial AND a.has_final
                 THEN trunc((epoch_us(a.final_at) - epoch_us(a.initial_at)) / 1000000.0) END AS BIGINT) AS elapsed_seconds
FROM top10 t LEFT JOIN aligned a USING (user_id) LEFT JOIN c USING (user_id)
"""

FOLLOWER_SNAPSHOT_SQL = f"""
WITH top10 AS ({_TOP10})
SELECT user_id, tag, follower_id, pos, TIMESTAMPTZ '2031-03-29 06:00:00+00' AS captured_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pos, follower_id) AS rn
  FROM follower_edges WHERE tag = '{SNAPSHOT_TAG}' AND user_id IN (SELECT user_id FROM top10))
WHERE rn <= {FOLLOWER_CAP}
"""

RECORD_SNAPSHOT_STATS_SQL = f"""
WITH authors AS ({rp.TOP_RT_AUTHORS_SQL}),
{_HEADERS}
SELECT coalesce(t.user_id, a.user_id) AS user_id, t.name, t.initial_count,
       a.initial_count AS initial_followers, a.initial_at AS initial_date,
       a.final_count AS final_followers, a.final_at AS final_date
FROM authors t FULL OUTER JOIN aligned a ON a.user_id = t.user_id
"""

AUDIENCE_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT tag, user_id, follower_id FROM follower_edges),
sizes AS (SELECT tag, user_id, count(*) AS n FROM e GROUP BY ALL),
pairs AS (SELECT a.tag, a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared
          FROM e a JOIN e b ON a.tag = b.tag AND a.follower_id = b.follower_id AND a.user_id < b.user_id GROUP BY ALL)
SELECT p.tag, user_a, user_b, shared, shared / CAST(a.n + b.n - shared AS DOUBLE) AS jaccard
FROM pairs p JOIN sizes a ON a.tag = p.tag AND a.user_id = user_a JOIN sizes b ON b.tag = p.tag AND b.user_id = user_b
"""

RETWEETS_BY_FOLLOWERS_SQL = """
WITH fans AS (SELECT DISTINCT user_id, follower_id FROM follower_edges WHERE tag = 'initial'),
r AS (SELECT retweeted_status.user.id AS user_id, id, "user".id AS retweeter FROM posts
      WHERE retweeted_status.id IS NOT NULL AND "user".id <> retweeted_status.user.id
        AND retweeted_status.user.id IN (SELECT user_id FROM snapshots WHERE tag = 'initial'))
SELECT r.user_id, count(DISTINCT id) AS retweets, count(DISTINCT id) FILTER (f.user_id IS NOT NULL) AS follower_retweets,
       count(DISTINCT retweeter) AS retweeters, count(DISTINCT retweeter) FILTER (f.user_id IS NOT NULL) AS follower_retweeters
FROM r LEFT JOIN fans f ON f.user_id = r.user_id AND f.follower_id = r.retweeter GROUP BY 1
"""
