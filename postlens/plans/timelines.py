"""User-table, timeline and lexical-diversity jobs.

The standard run takes the 1,000 smallest user ids and up to 1,000 newest
original posts per user; diversity is binned into 50 equal-width bins.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import lexical, users as us
from postlens.session import scratch_path
from postlens.sinks.tables import InsertReport, insert_unique, materialize, read_versioned, replace_table
from postlens.sources.tables import posts, timeline_store

N_USERS = 1000
POSTS_PER_USER = 1000
STORE_COLUMNS = ["post_id", "user_id", "name", "text", "fetched_at"]

BINS = 50

log = logging.getLogger(__name__)


def distinct_users(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The user table (user_id, name), stored as a reusable table."""
    table_dir = table_dir or scratch_path(spark, "users")
    replace_table(us.distinct_users(posts(spark, root)), table_dir)
    return read_versioned(spark, table_dir)


def limit_users(spark: SparkSession, root: str, n: int = N_USERS) -> DataFrame:
    """The n smallest posting user ids."""
    return us.first_user_ids(posts(spark, root), n)


def join_user_posts(spark: SparkSession, root: str, n: int = N_USERS) -> DataFrame:
    """Original posts of the first n users, named from the user table."""
    p = posts(spark, root)
    return us.join_user_posts(p, n)


def cap_posts_per_user(spark: SparkSession, root: str, n: int = POSTS_PER_USER) -> DataFrame:
    """Each user's n newest original post ids, numbered from 1."""
    return us.cap_posts_per_user(posts(spark, root), n)


def busiest_stored_user(store: DataFrame):
    """The user with most stored posts, ties to the smallest id."""
    row = (store.groupBy("user_id").agg(F.count("*").alias("n"))
           .orderBy(F.desc("n"), "user_id").limit(1).first())
    return None if row is None else row.user_id


def lookup_user_posts(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """All stored timeline posts of one user (by default the busiest one)."""
    store = timeline_store(spark, root)
    if user_id is None:
        user_id = busiest_stored_user(store)
    return store.where(F.col("user_id") == F.lit(user_id)).select("post_id", "user_id", "text")


def diversity_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-user lexical diversity computed from the stored timelines."""
    p = posts(spark, root)
    return lexical.lexical_diversity(us.distinct_users(p), timeline_store(spark, root))


def lexical_diversity(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Per-user lexical diversity of stored posts, stored as a table keyed by user id."""
    table_dir = table_dir or scratch_path(spark, "diversity")
    replace_table(diversity_table(spark, root), table_dir)
    return read_versioned(spark, table_dir)


def diversity_histogram(spark: SparkSession, root: str, bins: int = BINS) -> DataFrame:
    """Equal-width bins of the stored diversity table.

    The table is computed and stored once, so the range pass and the binning
    pass both read the stored values instead of tokenizing every post twice.
    """
    stored = lexical_diversity(spark, root).select("lexical_diversity")
    return lexical.histogram(spark, stored, "lexical_diversity", bins)


def user_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Each user's distinct tokens over their stored posts, with occurrences."""
    return lexical.user_vocabulary(timeline_store(spark, root))


def term_postings(spark: SparkSession, root: str) -> DataFrame:
    """Term index over post texts: (term, id, occurrences), each post id once."""
    return lexical.term_postings(posts(spark, root))


def sanity_counts(spark: SparkSession, root: str) -> DataFrame:
    """users, user_tweets and users_with_tweets as (measure, value) rows."""
    return us.sanity_counts(posts(spark, root), timeline_store(spark, root))


def merge_timelines(spark: SparkSession, root: str, target: str, n_users: int = 1000,
                    per_user: int = POSTS_PER_USER) -> tuple[InsertReport, DataFrame]:
    """Add the first users' newest original posts to the timeline table at ``target``.

    Posts already stored stay as they are, so a rerun adds nothing. Returns how
    many rows were added and skipped, and the users skipped as private.
    """
    batch, private = us.timeline_batch(posts(spark, root), n_users, per_user)
    batch = materialize(batch.withColumn("fetched_at", F.current_timestamp()), "timeline-batch")
    report = insert_unique(batch, target, "post_id", [F.lit(0)], STORE_COLUMNS)
    log.info("%d private users skipped", private.count())
    return report, private


def _store_copy(spark: SparkSession, root: str) -> str:
    target = scratch_path(spark, "timeline_store")
    timeline_store(spark, root).write.parquet(target)
    return target


def insert_unique_posts(spark: SparkSession, root: str) -> DataFrame:
    """Insert the archive's original posts into a copy of the timeline store."""
    target = _store_copy(spark, root)
    p = posts(spark, root).where(F.col("retweeted_status.id").isNull())
    batch = p.select(F.col("id").alias("post_id"), F.col("user.id").alias("user_id"),
                     F.col("user.screen_name").alias("name"), "text", "ingested_at",
                     F.current_timestamp().alias("fetched_at"))
    insert_unique(batch, target, "post_id", [F.col("ingested_at"), F.col("name")], STORE_COLUMNS)
    return spark.read.parquet(target).select("post_id", "user_id", "name", "text")


def build_user_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Merge the first users' newest original posts into a copy of the timeline store."""
    target = _store_copy(spark, root)
    merge_timelines(spark, root, target)
    return spark.read.parquet(target).select("post_id", "user_id", "name", "text")


def users_with_posts(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct users with stored timeline posts."""
    return timeline_store(spark, root).agg(F.count_distinct("user_id").alias("users"))


# DuckDB statements that state the same results over the stored tables.

_USERS = """
users AS (
  SELECT "user".id AS user_id, first("user".screen_name ORDER BY id, "user".screen_name NULLS FIRST) AS name
  FROM posts GROUP BY 1
)"""

DISTINCT_USERS_SQL = f"WITH {_USERS} SELECT user_id, name FROM users"

LIMIT_USERS_SQL = f"""
SELECT DISTINCT "user".id AS user_id FROM posts WHERE "user".id IS NOT NULL
ORDER BY 1 LIMIT {N_USERS}
"""

JOIN_USER_POSTS_SQL = f"""
WITH {_USERS},
chosen AS (SELECT * FROM users WHERE user_id IS NOT NULL ORDER BY user_id LIMIT {N_USERS}),
orig AS (
  SELECT id AS post_id, "user".id AS user_id, text,
         row_number() OVER (PARTITION BY id ORDER BY ingested_at, source, "user".followers_count NULLS FIRST,
                            text NULLS FIRST, created_at NULLS FIRST, lang NULLS FIRST, "user".id NULLS FIRST,
                            "user".screen_name NULLS FIRST, "user".location NULLS FIRST,
                            "user".protected NULLS FIRST, retweeted_status.id NULLS FIRST) AS rn
  FROM posts WHERE retweeted_status.id IS NULL
)
SELECT o.post_id, o.user_id, c.name, o.text FROM orig o JOIN chosen c USING (user_id) WHERE o.rn = 1
"""

CAP_POSTS_PER_USER_SQL = f"""
SELECT user_id, post_id, n FROM (
  SELECT user_id, post_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY post_id DESC) AS BIGINT) AS n
  FROM (SELECT "user".id AS user_id, id AS post_id,
               row_number() OVER (PARTITION BY id ORDER BY ingested_at NULLS FIRST, source NULLS FIRST,
                                  "user".followers_count NULLS FIRST, "user".id NULLS FIRST) AS copy
        FROM posts WHERE retweeted_status.id IS NULL)
  WHERE copy = 1)
WHERE n <= {POSTS_PER_USER}
"""

LOOKUP_USER_POSTS_SQL = """
WITH u AS (SELECT user_id FROM timeline_store GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT post_id, user_id, text FROM timeline_store WHERE user_id = (SELECT user_id FROM u)
"""

_DIVERSITY = f"""
{_USERS},
toks AS (SELECT user_id, unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS token
         FROM timeline_store WHERE text IS NOT NULL),
words AS (SELECT user_id, count(DISTINCT token) AS unique_words, count(*) AS total_words
          FROM toks GROUP BY 1),
n AS (SELECT user_id, count(*) AS tweet_count FROM timeline_store GROUP BY 1),
diversity AS (
  SELECT u.user_id, u.name, CAST(coalesce(w.unique_words, 0) AS BIGINT) AS unique_words,
         CAST(coalesce(w.total_words, 0) AS BIGINT) AS total_words,
         CASE WHEN coalesce(w.total_words, 0) = 0 THEN NULL
              ELSE CAST(w.unique_words AS DOUBLE) / w.total_words END AS lexical_diversity,
         CAST(coalesce(n.tweet_count, 0) AS BIGINT) AS tweet_count
  FROM users u LEFT JOIN words w USING (user_id) LEFT JOIN n USING (user_id)
)"""

LEXICAL_DIVERSITY_SQL = f"WITH {_DIVERSITY} SELECT * FROM diversity"

DIVERSITY_HISTOGRAM_SQL = f"""
WITH {_DIVERSITY},
v AS (SELECT lexical_diversity AS x FROM diversity WHERE lexical_diversity IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT CAST(least(floor((x - lo) / (hi - lo) * {BINS}), {BINS - 1}) AS BIGINT) AS bin, count(*) AS users
      FROM v, r GROUP BY 1)
SELECT g.bin, r.lo + g.bin * ((r.hi - r.lo) / {BINS}) AS lower_edge,
       r.lo + (g.bin + 1) * ((r.hi - r.lo) / {BINS}) AS upper_edge,
       CAST(coalesce(b.users, 0) AS BIGINT) AS users
FROM r, (SELECT CAST(range AS BIGINT) AS bin FROM range({BINS})) g LEFT JOIN b USING (bin)
"""

USER_VOCABULARY_SQL = """
SELECT user_id, token, CAST(count(*) AS BIGINT) AS occurrences FROM (
  SELECT user_id, unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS token
  FROM timeline_store WHERE text IS NOT NULL)
GROUP BY 1, 2
"""

TERM_POSTINGS_SQL = """
WITH docs AS (
  SELECT id, text FROM (
    SELECT id, text, row_number() OVER (PARTITION BY id ORDER BY ingested_at, source, "user".followers_count NULLS FIRST,
                                        text NULLS FIRST, created_at NULLS FIRST, lang NULLS FIRST, "user".id NULLS FIRST,
                                        "user".screen_name NULLS FIRST, "user".location NULLS FIRST,
                                        "user".protected NULLS FIRST, retweeted_status.id NULLS FIRST) AS rn FROM posts)
  WHERE rn = 1 AND text IS NOT NULL),
t AS (SELECT id, lower(unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+'))) AS term FROM docs)
SELECT term, id, CAST(count(*) AS BIGINT) AS tf FROM t WHERE term <> '' GROUP BY 1, 2
"""

SANITY_COUNTS_SQL = """
SELECT 'users' AS measure, CAST(count(DISTINCT "user".id) AS BIGINT) AS value FROM posts
UNION ALL SELECT 'user_tweets', CAST(count(*) AS BIGINT) FROM timeline_store
UNION ALL SELECT 'users_with_tweets', CAST(count(DISTINCT user_id) AS BIGINT) FROM timeline_store
"""

USERS_WITH_POSTS_SQL = "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM timeline_store"

_BATCH = """
batch AS (
  SELECT id AS post_id, "user".id AS user_id, "user".screen_name AS name, text,
         row_number() OVER (PARTITION BY id ORDER BY ingested_at, "user".screen_name NULLS FIRST,
                            "user".id NULLS FIRST, text NULLS FIRST) AS rn
  FROM posts WHERE retweeted_status.id IS NULL)"""

INSERT_UNIQUE_SQL = f"""
WITH {_BATCH}
SELECT post_id, user_id, name, text FROM timeline_store
UNION ALL
SELECT post_id, user_id, name, text FROM batch
WHERE rn = 1 AND post_id NOT IN (SELECT post_id FROM timeline_store)
"""

BUILD_USER_TIMELINES_SQL = """
WITH users AS (
  SELECT "user".id AS user_id, first("user".screen_name ORDER BY id, "user".screen_name NULLS FIRST) AS name,
         bool_or(coalesce("user".protected, false)) AS private
  FROM posts GROUP BY 1),
chosen AS (SELECT * FROM users WHERE user_id IS NOT NULL ORDER BY user_id LIMIT 1000),
orig AS (
  SELECT id AS post_id, "user".id AS user_id, text,
         row_number() OVER (PARTITION BY id ORDER BY ingested_at, source, "user".followers_count NULLS FIRST,
                            text NULLS FIRST, created_at NULLS FIRST, lang NULLS FIRST, "user".id NULLS FIRST,
                            "user".screen_name NULLS FIRST, "user".location NULLS FIRST,
                            "user".protected NULLS FIRST, retweeted_status.id NULLS FIRST) AS rn
  FROM posts WHERE retweeted_status.id IS NULL),
capped AS (
  SELECT o.post_id, o.user_id, c.name, o.text,
         row_number() OVER (PARTITION BY o.user_id ORDER BY o.post_id DESC) AS k
  FROM orig o JOIN chosen c USING (user_id) WHERE o.rn = 1 AND NOT c.private)
SELECT post_id, user_id, name, text FROM timeline_store
UNION ALL
SELECT post_id, user_id, name, text FROM capped
WHERE k <= 1000 AND post_id NOT IN (SELECT post_id FROM timeline_store)
"""
