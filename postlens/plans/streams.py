"""Streaming jobs over the archive, which is replayed as a feed of files in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.terms import load_terms, matches_terms
from postlens.plans.collection import COLLECT_ROUTE_SQL, FACET_HOURLY_COUNTS_SQL
from postlens.session import scratch_path
from postlens.sinks.files import read_faceted
from postlens.sources.tables import posts, tracked_terms
from postlens.streaming import collect as sc
from postlens.streaming.monitor import read_facet_counts, start_facet_counts
from postlens.streaming.replay import land_waves
from postlens.streaming.until import UntilCondition, run_until_condition

# Where the landing waves end: each wave lands after the one before.
WAVES = ["2031-03-06", "2031-03-11", "2031-03-16", "2031-03-21", "2031-03-26", "2031-03-31"]
RESUME_WAVES = ["2031-03-10", "2031-03-20"]
UNTIL = "2031-03-15"
FIRST_N = 5000
STOP_FOLLOWERS = 5_000_000
BATCH_BYTES = 256 << 20  # of files in a micro-batch, so that each has work for all cores


def waves(spark: SparkSession, root: str, feed: str, bounds=WAVES):
    """Land the archive wave by wave in the folder ``feed``; yields the number of each wave once it has landed."""
    yield from land_waves(posts(spark, root), feed, bounds)


def land_feed(spark: SparkSession, root: str, bounds=WAVES) -> str:
    """Land the whole archive and return the feed's folder."""
    feed = scratch_path(spark, "feed")
    for _ in waves(spark, root, feed, bounds):
        pass
    return feed


def _feed(spark, feed):
    return sc.read_feed(spark, f"{feed}/wave-*", max_bytes_per_trigger=BATCH_BYTES)


def stream_track_terms(spark: SparkSession, root: str) -> DataFrame:
    """Keep the posts of the feed that mention a tracked term, as they arrive."""
    feed = land_feed(spark, root)
    terms = load_terms(tracked_terms(spark, root))
    out, ckpt = scratch_path(spark, "tracked"), scratch_path(spark, "tracked-ckpt")
    q = sc.append_to_files(sc.track_terms(_feed(spark, feed), terms)
                           .select("id", "created_at", "ingested_at"), out, ckpt)
    sc.wait(q)
    return spark.read.parquet(out)


def stream_collect_route(spark: SparkSession, root: str) -> DataFrame:
    """Route the feed into facet folders, stopping and restarting the query between runs."""
    feed = scratch_path(spark, "feed")
    terms = load_terms(tracked_terms(spark, root))
    out, ckpt = scratch_path(spark, "routed"), scratch_path(spark, "routed-ckpt")
    for i in waves(spark, root, feed):
        if i % 2 == 1 or i == len(WAVES):
            q = sc.append_to_files(sc.route_feed(_feed(spark, feed), terms), out, ckpt, fmt="text",
                                   partition_by=["facet"])
            sc.wait(q)
    back = read_faceted(spark, out)
    return back.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), "facet")


def stream_until_date(spark: SparkSession, root: str) -> DataFrame:
    """Tracked posts created before a date; the query ends by itself once no more can arrive."""
    feed = land_feed(spark, root)
    terms = load_terms(tracked_terms(spark, root))
    out, ckpt = scratch_path(spark, "until"), scratch_path(spark, "until-ckpt")
    q = sc.append_to_files(sc.until_date(_feed(spark, feed), terms, UNTIL)
                           .select("id", "created_at"), out, ckpt)
    sc.run_until(q, UNTIL, None)
    return spark.read.parquet(out)


def stream_first_n(spark: SparkSession, root: str) -> DataFrame:
    """The tracked posts among the first received from the feed."""
    feed = land_feed(spark, root)
    terms = load_terms(tracked_terms(spark, root))
    out, state = scratch_path(spark, "first_n"), scratch_path(spark, "first_n-state")
    q, fn = sc.start_first_n(_feed(spark, feed), terms, FIRST_N, out, state,
                             scratch_path(spark, "first_n-ckpt"))
    sc.run_first_n(spark, q, fn)
    return fn.output(spark).select("id", "ingested_at")


def stream_resume(spark: SparkSession, root: str) -> DataFrame:
    """Land three waves; after each one the collecting query runs and is stopped."""
    feed = scratch_path(spark, "feed")
    terms = load_terms(tracked_terms(spark, root))
    out, ckpt = scratch_path(spark, "resume"), scratch_path(spark, "resume-ckpt")
    for _ in waves(spark, root, feed, RESUME_WAVES):
        q = sc.append_to_files(sc.track_terms(_feed(spark, feed), terms)
                               .select("id", "ingested_at"), out, ckpt)
        sc.wait(q)
    return spark.read.parquet(out)


def stream_progress(spark: SparkSession, root: str) -> DataFrame:
    """How many posts the feed has brought and the last id seen."""
    feed = land_feed(spark, root)
    out = scratch_path(spark, "progress")
    q = sc.start_progress(_feed(spark, feed), out, scratch_path(spark, "progress-ckpt"))
    sc.wait(q)
    return sc.read_progress(spark, out)


def stream_dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    """Drop copies of a post that arrive within a day of the last one kept."""
    feed = land_feed(spark, root)
    out, ckpt = scratch_path(spark, "dedup"), scratch_path(spark, "dedup-ckpt")
    flat = _feed(spark, feed).select("id", "ingested_at")
    q, first = sc.start_dedup(flat, out, scratch_path(spark, "dedup-state"), ckpt)
    sc.wait(q)
    return first.output(spark)


def stream_facet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Routed posts per facet and hour of landing, kept current while the query runs, stops and restarts."""
    feed, terms = scratch_path(spark, "feed"), load_terms(tracked_terms(spark, root))
    table, ckpt = scratch_path(spark, "facet-counts"), scratch_path(spark, "facet-counts-ckpt")
    for _ in waves(spark, root, feed, RESUME_WAVES):
        sc.wait(start_facet_counts(_feed(spark, feed), terms, table, ckpt))
    return read_facet_counts(spark, table)


def stream_until_condition(spark: SparkSession, root: str, condition: Column | None = None) -> DataFrame:
    """Tracked posts up to the first that meets ``condition``, by default a retweet of a very large account."""
    if condition is None:
        condition = F.col("retweeted_status.user.followers_count") >= STOP_FOLLOWERS
    feed, terms = land_feed(spark, root), load_terms(tracked_terms(spark, root))
    collect = UntilCondition(condition, matches_terms(F.col("text"), terms), ["id", "ingested_at"], scratch_path(spark, "until-met"))
    run_until_condition(_feed(spark, feed), collect, scratch_path(spark, "until-met-ckpt"))
    return collect.output(spark)


_PATTERN = r"""
pat AS (
  SELECT '(?i)(?:' || string_agg(CASE WHEN is_pattern THEN '(?:' || term || ')'
                                      ELSE '\Q' || term || '\E' END, '|' ORDER BY term_id) || ')' AS p
  FROM tracked_terms WHERE active
)"""

STREAM_TRACK_TERMS_SQL = f"""
WITH {_PATTERN}
SELECT id, created_at, ingested_at FROM posts, pat WHERE text IS NOT NULL AND regexp_matches(text, pat.p)
"""

STREAM_COLLECT_ROUTE_SQL = COLLECT_ROUTE_SQL

STREAM_UNTIL_DATE_SQL = f"""
WITH {_PATTERN}
SELECT id, created_at FROM posts, pat
WHERE text IS NOT NULL AND regexp_matches(text, pat.p) AND created_at < TIMESTAMPTZ '{UNTIL} 00:00:00+00'
"""

STREAM_FIRST_N_SQL = f"""
WITH {_PATTERN},
first_n AS (SELECT * FROM posts ORDER BY ingested_at, id, source LIMIT {FIRST_N})
SELECT id, ingested_at FROM first_n, pat WHERE text IS NOT NULL AND regexp_matches(text, pat.p)
"""

STREAM_RESUME_SQL = f"""
WITH {_PATTERN}
SELECT id, ingested_at FROM posts, pat WHERE text IS NOT NULL AND regexp_matches(text, pat.p)
"""

STREAM_PROGRESS_SQL = "SELECT CAST(count(*) AS BIGINT) AS posts, max(id) AS last_id FROM posts"

STREAM_FACET_COUNTS_SQL = FACET_HOURLY_COUNTS_SQL

STREAM_UNTIL_CONDITION_SQL = f"""
WITH {_PATTERN},
stop AS (SELECT min(row(ingested_at, id, source)) AS place FROM posts
         WHERE retweeted_status.user.followers_count >= {STOP_FOLLOWERS})
SELECT id, ingested_at FROM posts, pat, stop
WHERE text IS NOT NULL AND regexp_matches(text, pat.p) AND (place IS NULL OR row(ingested_at, id, source) <= place)
"""
