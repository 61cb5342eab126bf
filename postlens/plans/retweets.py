"""Jobs over the retweet graph of the post archive: counts, rankings and top authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import influence, retweets as rt, spread
from postlens.session import scratch_path
from postlens.sinks.tables import read_versioned, replace_table
from postlens.sources.tables import posts

TOP_POSTS = 30
TOP_AUTHORS = 10


def filter_retweets(spark: SparkSession, root: str) -> DataFrame:
    """Retweet rows of the archive: id, rt_id, rt_user_id."""
    return rt.filter_retweets(posts(spark, root))


def retweet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Collected retweet rows per original: post_id, retweets."""
    return rt.retweet_counts(posts(spark, root)).select("post_id", "retweets")


def first_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Author and text of each original from its earliest retweet."""
    return rt.first_per_group(posts(spark, root))


def stored_retweet_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Compute the per-original counts and keep them in the versioned table ``store`` for other jobs."""
    store = store or scratch_path(spark, "retweet_counts")
    replace_table(rt.retweet_counts(posts(spark, root)), store)
    return read_versioned(spark, store)


def top_retweets_detailed(spark: SparkSession, root: str, k: int = TOP_POSTS, store: str | None = None) -> DataFrame:
    """The k most retweeted originals with all detail fields of their earliest retweet."""
    counts = stored_retweet_counts(spark, root, store)
    return rt.top_retweets_detailed(posts(spark, root), counts, k)


def top_retweets(spark: SparkSession, root: str, k: int = TOP_POSTS, store: str | None = None) -> DataFrame:
    """The k most retweeted originals: rank, post_id, retweets, screen_name, location, text.

    The counts of all originals stay in ``store``, where ``sorted_scan`` can read them.
    """
    return (top_retweets_detailed(spark, root, k, store)
            .select("rank", "post_id", "retweets", "screen_name", "location", "text")
            .orderBy("rank"))


def sorted_scan(spark: SparkSession, root: str, counts: str | None = None) -> DataFrame:
    """All retweeted originals by retweet count, ranked without ties; ``counts`` names a table stored before."""
    return rt.sorted_scan(read_versioned(spark, counts) if counts else stored_retweet_counts(spark, root))


def top_rt_authors(spark: SparkSession, root: str, table_dir: str | None = None,
                   k: int = TOP_POSTS) -> DataFrame:
    """Distinct authors of the top-k originals, stored as the author table for follower tracking."""
    authors = rt.top_rt_authors(top_retweets_detailed(spark, root, k))
    table_dir = table_dir or scratch_path(spark, "top_rt_authors")
    replace_table(authors, table_dir)
    return read_versioned(spark, table_dir)


def top_authors_by_followers(spark: SparkSession, root: str, k: int = TOP_AUTHORS) -> DataFrame:
    """The k most followed authors among the authors of the top retweets, ranked."""
    return rt.top_authors_by_followers(top_rt_authors(spark, root), k)



def retweet_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per retweeted post: retweets, accounts, first, half-way and last time, and the busiest hour."""
    return spread.retweet_spread(posts(spark, root))


def rank_influence(spark: SparkSession, root: str) -> DataFrame:
    """Accounts scored by how often influential accounts retweet them: user_id, score, retweeters."""
    return influence.rank_accounts(influence.retweet_links(posts(spark, root)))

# DuckDB statements that state the same results over the stored tables.

RETWEET_ROWS_SQL = """
SELECT id, retweeted_status.id AS rt_id, retweeted_status."user".id AS rt_user_id
FROM posts WHERE retweeted_status.id IS NOT NULL
"""

RETWEET_COUNTS_SQL = """
SELECT retweeted_status.id AS post_id, CAST(count(*) AS BIGINT) AS retweets
FROM posts WHERE retweeted_status.id IS NOT NULL GROUP BY 1
"""

_FIRST_ROWS = """
firsts AS (
  SELECT retweeted_status.id AS post_id, retweeted_status."user".id AS user_id,
         retweeted_status."user".screen_name AS screen_name,
         retweeted_status."user".location AS location,
         retweeted_status."user".followers_count AS followers_count,
         retweeted_status.text AS text,
         row_number() OVER (PARTITION BY retweeted_status.id
                            ORDER BY id, retweeted_status."user".screen_name NULLS FIRST,
                                     retweeted_status."user".location NULLS FIRST,
                                     retweeted_status.text NULLS FIRST,
                                     retweeted_status."user".id NULLS FIRST,
                                     retweeted_status."user".followers_count NULLS FIRST) AS rn
  FROM posts WHERE retweeted_status.id IS NOT NULL
)"""

FIRST_RETWEET_DETAILS_SQL = f"""
WITH {_FIRST_ROWS}
SELECT post_id, user_id, screen_name, location, followers_count, text FROM firsts WHERE rn = 1
"""

_TOP = f"""
WITH {_FIRST_ROWS},
counts AS ({RETWEET_COUNTS_SQL}),
top AS (
  SELECT post_id, retweets,
         CAST(row_number() OVER (ORDER BY retweets DESC, post_id) AS BIGINT) AS rank
  FROM counts ORDER BY retweets DESC, post_id LIMIT {TOP_POSTS}
),
ranked AS (
  SELECT t.rank, t.post_id, t.retweets, f.screen_name, f.location, f.text,
         f.user_id, f.followers_count
  FROM top t JOIN firsts f ON f.post_id = t.post_id AND f.rn = 1
)"""

TOP_RETWEETS_SQL = f"""
{_TOP}
SELECT rank, post_id, retweets, screen_name, location, text FROM ranked
"""

RANKED_RETWEET_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY retweets DESC, post_id) AS BIGINT) AS rank,
       post_id, retweets
FROM ({RETWEET_COUNTS_SQL})
"""

_AUTHORS = f"""
{_TOP},
authors AS (
  SELECT user_id, first(screen_name ORDER BY rank) AS name,
         first(followers_count ORDER BY rank) AS initial_count
  FROM ranked WHERE user_id IS NOT NULL GROUP BY user_id
)"""

TOP_RT_AUTHORS_SQL = f"""
{_AUTHORS}
SELECT user_id, name, initial_count FROM authors
"""

TOP_AUTHORS_BY_FOLLOWERS_SQL = f"""
{_AUTHORS}
SELECT CAST(row_number() OVER (ORDER BY initial_count DESC NULLS LAST, user_id) AS BIGINT) AS rank,
       user_id, name, initial_count
FROM authors ORDER BY initial_count DESC NULLS LAST, user_id LIMIT {TOP_AUTHORS}
"""

RETWEET_SPREAD_SQL = """
WITH r AS (SELECT retweeted_status.id AS post_id, id, "user".id AS user_id, created_at FROM posts
           WHERE retweeted_status.id IS NOT NULL),
made AS (SELECT post_id, min(created_at) AS made_at FROM r GROUP BY post_id, id),
numbered AS (SELECT post_id, made_at, row_number() OVER (PARTITION BY post_id ORDER BY made_at) AS k,
                    count(*) OVER (PARTITION BY post_id) AS n FROM made),
hours AS (SELECT post_id, date_trunc('hour', made_at) AS hour, count(*) AS n FROM made GROUP BY 1, 2),
peaks AS (SELECT DISTINCT ON (post_id) post_id, hour, n FROM hours ORDER BY post_id, n DESC, hour)
SELECT post_id, max(numbered.n) AS retweets,
       (SELECT count(DISTINCT user_id) FROM r WHERE r.post_id = numbered.post_id) AS retweeters,
       min(made_at) AS first_at, max(made_at) FILTER (k = (numbered.n + 1) // 2) AS half_at, max(made_at) AS last_at,
       any_value(hour) AS peak_hour, any_value(peaks.n) AS peak_retweets
FROM numbered JOIN peaks USING (post_id) GROUP BY post_id
"""
