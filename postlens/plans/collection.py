"""Collection jobs: filters, search, paging, facet routing and monitoring counts.

The parameters of the standard collection run are module constants:
English posts, the two weeks from 2031-03-08 up to (not including)
2031-03-22, pages of 1,000 ids, and the collection range starting 2031-03-01.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions.jsonfmt import encode_row, post_record
from postlens.functions.terms import load_terms
from postlens.operators import collect, gaps, hashtags, posts as po, relevance, search
from postlens.session import scratch_path
from postlens.sinks.files import read_faceted, write_faceted
from postlens.sinks.tables import table_exists
from postlens.sources.tables import posts, tracked_terms

LANG = "en"
SINCE = "2031-03-08"
UNTIL = "2031-03-22"
PAGE_SIZE = 1000
RANGE_START = "2031-03-01"
TOP_TERMS = 20
SEARCH_WORDS = ("nightmarket", "glowfest", "kelp")
SEARCH_RESULTS = 100


def filter_terms(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose text mentions an active tracked term: id, text."""
    terms = load_terms(tracked_terms(spark, root))
    return collect.filter_terms(posts(spark, root), terms).select("id", "text")


def filter_originals(spark: SparkSession, root: str) -> DataFrame:
    """Original posts (no retweeted status): id, user_id, text."""
    return po.filter_originals(posts(spark, root))


def filter_language(spark: SparkSession, root: str, lang: str = LANG) -> DataFrame:
    """Posts in one language: id, lang."""
    return po.in_language(posts(spark, root), lang).select("id", "lang")


def filter_date_range(spark: SparkSession, root: str, since=SINCE, until=UNTIL) -> DataFrame:
    """Posts created in the half-open range [since, until): id, created_at."""
    return po.in_date_range(posts(spark, root), since, until).select("id", "created_at")


def skip_protected(spark: SparkSession, root: str) -> DataFrame:
    """Posts of users whose timelines are not private: id, user_id."""
    return po.skip_protected(posts(spark, root)).select("id", F.col("user.id").alias("user_id"))


def dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id, its earliest landed copy, with the number of copies."""
    return po.dedup_posts(posts(spark, root))


def resume_from_id(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    """Ids below a cursor; by default the cursor is the lower median of all post ids."""
    p = posts(spark, root)
    if last_id is None:
        last_id = search.lower_median(p, "id")
    return search.resume_from_id(p, last_id)


def search_posts(spark: SparkSession, root: str, page_limit: int = 0) -> DataFrame:
    """Tracked-term posts in one language and date range, one per id, newest first up to a page limit."""
    terms = load_terms(tracked_terms(spark, root))
    return search.search_posts(posts(spark, root), terms, LANG, SINCE, UNTIL,
                               PAGE_SIZE, page_limit)


def page_search_results(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Every matching id on exactly one page of 1,000, newest first."""
    terms = load_terms(tracked_terms(spark, root))
    hits = search.matching(posts(spark, root), terms)
    state_dir = state_dir or scratch_path(spark, "page_search")
    return search.page_results(spark, hits, state_dir, PAGE_SIZE)


def term_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts matched by each tracked term on its own, inactive terms included."""
    return collect.term_match_counts(posts(spark, root), tracked_terms(spark, root))


def facet_key(spark: SparkSession, root: str) -> DataFrame:
    """The facet key of every post: matched tracked terms, lower-cased, distinct, sorted, joined."""
    terms = load_terms(tracked_terms(spark, root))
    return collect.with_facet(posts(spark, root), terms).select("id", "facet")


def collect_route_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every post with a facet key, whole, as JSON into its facet folder.

    ``out_dir`` must not exist yet: each collection run writes a new folder.

    Returns what the folders hold: one row per written record, id and facet.
    """
    terms = load_terms(tracked_terms(spark, root))
    p = posts(spark, root)
    routed = collect.route(p, terms).withColumn("value", post_record(p))
    out_dir = out_dir or scratch_path(spark, "collect_route")
    write_faceted(routed, out_dir, mode="errorifexists")
    back = read_faceted(spark, out_dir)
    return back.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), "facet")


def top_terms_by_day(spark: SparkSession, root: str, k: int = TOP_TERMS) -> DataFrame:
    """The most frequent index terms per day among routed posts, for tuning the tracked list."""
    terms = load_terms(tracked_terms(spark, root))
    return collect.top_terms_by_day(posts(spark, root), terms, k)


def facet_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Routed posts per facet and UTC day, repeats counted, for monitoring the collection."""
    terms = load_terms(tracked_terms(spark, root))
    return collect.facet_daily_counts(posts(spark, root), terms)


def ingest_progress(spark: SparkSession, root: str, since: str = RANGE_START) -> DataFrame:
    """Posts per UTC day, days since the start of the collection range and the running total."""
    return collect.ingest_progress(posts(spark, root), since)


def encode_json(spark: SparkSession, root: str) -> DataFrame:
    """Each whole post as one JSON object string: id, json."""
    p = posts(spark, root)
    return p.select("id", encode_row(p).alias("json"))


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of every post and their number."""
    return posts(spark, root).select("id", tx.tokens(F.col("text")).alias("tokens"),
                                     tx.n_tokens(F.col("text")).alias("n_tokens"))


def collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Pauses of at least six times the mean, with the ids between which a new search can fill them."""
    return gaps.collection_gaps(posts(spark, root))


def suggest_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Untracked hashtags used together with active tracked terms, with the posts and accounts that do so."""
    return hashtags.suggest_hashtags(posts(spark, root), load_terms(tracked_terms(spark, root)))


def relevance_search(spark: SparkSession, root: str, words: Sequence[str] = SEARCH_WORDS, limit: int = SEARCH_RESULTS,
                     index_dir: str | None = None) -> DataFrame:
    """The most relevant posts for the searched words: rank, id, score, text.

    ``index_dir`` names a stored term index; it is built if it does not exist, and later searches reuse it.
    """
    index_dir = index_dir or scratch_path(spark, "term-index")
    if not table_exists(spark, f"{index_dir}/statistics"):
        relevance.build_index(posts(spark, root), index_dir)
    return relevance.search_index(spark, index_dir, words, limit)


# DuckDB statements that state the same results over the stored tables.

_PATTERN = r"""
pat AS (
  SELECT '(?i)(?:' || string_agg(CASE WHEN is_pattern THEN '(?:' || term || ')'
                                      ELSE '\Q' || term || '\E' END, '|' ORDER BY term_id) || ')' AS p
  FROM tracked_terms WHERE active
)"""

FILTER_TERMS_SQL = f"""
WITH {_PATTERN}
SELECT id, text FROM posts, pat WHERE text IS NOT NULL AND regexp_matches(text, pat.p)
"""

FILTER_ORIGINALS_SQL = """
SELECT id, "user".id AS user_id, text FROM posts WHERE retweeted_status.id IS NULL
"""

FILTER_LANGUAGE_SQL = f"SELECT id, lang FROM posts WHERE lang = '{LANG}'"

FILTER_DATE_RANGE_SQL = f"""
SELECT id, created_at FROM posts
WHERE created_at >= TIMESTAMPTZ '{SINCE} 00:00:00+00' AND created_at < TIMESTAMPTZ '{UNTIL} 00:00:00+00'
"""

SKIP_PROTECTED_SQL = """
SELECT id, "user".id AS user_id FROM posts
WHERE "user".id NOT IN (SELECT "user".id FROM posts WHERE "user".protected AND "user".id IS NOT NULL)
   OR "user".id IS NULL
"""

DEDUP_POSTS_SQL = """
SELECT id, created_at, text, user_id, followers_count, rt_id, source, ingested_at, copies FROM (
  SELECT id, created_at, text, "user".id AS user_id, "user".followers_count AS followers_count,
         retweeted_status.id AS rt_id, source, ingested_at,
         count(*) OVER (PARTITION BY id) AS copies,
         row_number() OVER (PARTITION BY id ORDER BY ingested_at, source, "user".followers_count NULLS FIRST,
                            text NULLS FIRST, created_at NULLS FIRST, lang NULLS FIRST, "user".id NULLS FIRST,
                            "user".screen_name NULLS FIRST, "user".location NULLS FIRST,
                            "user".protected NULLS FIRST, retweeted_status.id NULLS FIRST) AS rn
  FROM posts)
WHERE rn = 1
"""

RESUME_FROM_ID_SQL = """
WITH d AS (SELECT DISTINCT id FROM posts),
m AS (SELECT id AS last_id FROM (SELECT id, row_number() OVER (ORDER BY id) AS r,
                                        count(*) OVER () AS n FROM d) WHERE r = (n + 1) // 2),
kept AS (SELECT id FROM d, m WHERE id < m.last_id)
SELECT id, (SELECT min(id) FROM kept) AS next_cursor FROM kept
"""

SEARCH_POSTS_SQL = f"""
WITH {_PATTERN},
hits AS (
  SELECT id, created_at, "user".id AS user_id, text,
         row_number() OVER (PARTITION BY id ORDER BY ingested_at, source, "user".followers_count NULLS FIRST,
                            text NULLS FIRST, created_at NULLS FIRST, lang NULLS FIRST, "user".id NULLS FIRST,
                            "user".screen_name NULLS FIRST, "user".location NULLS FIRST,
                            "user".protected NULLS FIRST, retweeted_status.id NULLS FIRST) AS rn
  FROM posts, pat
  WHERE lang = '{LANG}' AND text IS NOT NULL AND regexp_matches(text, pat.p)
    AND created_at >= TIMESTAMPTZ '{SINCE} 00:00:00+00' AND created_at < TIMESTAMPTZ '{UNTIL} 00:00:00+00'
)
SELECT id, created_at, user_id, text FROM hits WHERE rn = 1
"""

PAGE_SEARCH_RESULTS_SQL = f"""
WITH {_PATTERN},
ids AS (SELECT DISTINCT id FROM posts, pat WHERE text IS NOT NULL AND regexp_matches(text, pat.p))
SELECT id, CAST((row_number() OVER (ORDER BY id DESC) - 1) // {PAGE_SIZE} + 1 AS BIGINT) AS page FROM ids
"""

TERM_MATCH_COUNTS_SQL = r"""
SELECT t.term_id, t.term,
       CAST((SELECT count(DISTINCT p.id) FROM posts p
             WHERE p.text IS NOT NULL AND regexp_matches(p.text,
               '(?i)' || CASE WHEN t.is_pattern THEN '(?:' || t.term || ')'
                              ELSE '\Q' || t.term || '\E' END)) AS BIGINT) AS posts
FROM tracked_terms t
"""

_FACETS = f"""
WITH {_PATTERN},
keyed AS (
  SELECT id, created_at, ingested_at,
         nullif(array_to_string(list_sort(list_distinct(list_transform(
           list_filter(regexp_extract_all(text, pat.p, 0), lambda x: length(x) > 0), lambda x: lower(x)))), '_'), '')
         AS facet
  FROM posts, pat
)"""

FACET_KEY_SQL = f"""
{_FACETS}
SELECT id, facet FROM keyed
"""

COLLECT_ROUTE_SQL = f"""
{_FACETS}
SELECT id, facet FROM keyed WHERE facet IS NOT NULL
"""

FACET_DAILY_COUNTS_SQL = f"""
{_FACETS}
SELECT facet, CAST(timezone('UTC', created_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS posts
FROM keyed WHERE facet IS NOT NULL GROUP BY 1, 2
"""

FACET_HOURLY_COUNTS_SQL = f"""
{_FACETS}
SELECT facet, date_trunc('hour', ingested_at) AS hour, count(*) AS posts FROM keyed WHERE facet IS NOT NULL GROUP BY 1, 2
"""

TOP_TERMS_BY_DAY_SQL = f"""
WITH {_PATTERN},
docs AS (
  SELECT id, created_at, text FROM (
    SELECT id, created_at, text,
           row_number() OVER (PARTITION BY id ORDER BY ingested_at, source, "user".followers_count NULLS FIRST,
                              text NULLS FIRST, created_at NULLS FIRST, lang NULLS FIRST, "user".id NULLS FIRST,
                              "user".screen_name NULLS FIRST, "user".location NULLS FIRST,
                              "user".protected NULLS FIRST, retweeted_status.id NULLS FIRST) AS rn
    FROM posts)
  WHERE rn = 1),
routed AS (
  SELECT id, created_at, text FROM docs, pat
  WHERE len(list_filter(regexp_extract_all(text, pat.p, 0), lambda x: length(x) > 0)) > 0),
words AS (
  SELECT DISTINCT day, id, term FROM (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, id,
           lower(unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+'))) AS term
    FROM routed)
  WHERE term <> ''),
counts AS (SELECT day, term, CAST(count(*) AS BIGINT) AS posts FROM words GROUP BY day, term)
SELECT day, CAST(rank AS BIGINT) AS rank, term, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, term) AS rank FROM counts)
WHERE rank <= {TOP_TERMS}
"""

INGEST_PROGRESS_SQL = f"""
WITH d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS posts FROM posts GROUP BY 1)
SELECT day, CAST(posts AS BIGINT) AS posts,
       CAST(day - DATE '{RANGE_START}' AS BIGINT) AS days_elapsed,
       CAST(sum(posts) OVER (ORDER BY day) AS BIGINT) AS cumulative
FROM d
"""

TOKENIZE_POSTS_SQL = r"""
SELECT id, regexp_split_to_array(text, '[^A-Za-z0-9_]+') AS tokens,
       CAST(coalesce(len(regexp_split_to_array(text, '[^A-Za-z0-9_]+')), 0) AS BIGINT) AS n_tokens
FROM posts
"""

RELEVANCE_SEARCH_SQL = f"""
WITH docs AS (
  SELECT id, text, list_transform(list_filter(regexp_split_to_array(text, '[^A-Za-z0-9_]+'), lambda w: w <> ''), lambda w: lower(w)) AS words FROM (
    SELECT id, text, row_number() OVER (PARTITION BY id ORDER BY ingested_at, source, text NULLS FIRST) AS rn FROM posts)
  WHERE rn = 1 AND text IS NOT NULL),
size AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM docs WHERE len(words) > 0),
hits AS (
  SELECT id, text, len(words) AS length, term, len(list_filter(words, lambda w: w = term)) AS tf
  FROM docs, (SELECT unnest({list(SEARCH_WORDS)}) AS term) WHERE list_contains(words, term)),
terms AS (SELECT term, count(*) AS held FROM hits GROUP BY term),
scores AS (
  SELECT id, any_value(text) AS text,
         round(sum(ln(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM hits JOIN terms USING (term), size GROUP BY id)
SELECT row_number() OVER (ORDER BY score DESC, id DESC) AS rank, id, score, text FROM scores
ORDER BY score DESC, id DESC LIMIT {SEARCH_RESULTS}
"""

COLLECTION_GAPS_SQL = """
WITH instants AS (SELECT created_at, max(id) AS highest, min(id) AS lowest FROM posts GROUP BY 1),
pauses AS (SELECT created_at AS gap_start, lead(created_at) OVER w AS gap_end, highest AS after_id, lead(lowest) OVER w AS before_id
           FROM instants WINDOW w AS (ORDER BY created_at)),
whole AS (SELECT epoch_us(max(created_at)) - epoch_us(min(created_at)) AS span, count(*) - 1 AS n FROM instants)
SELECT pauses.* FROM pauses, whole
WHERE (epoch_us(gap_end) - epoch_us(gap_start))::HUGEINT * n >= 6 * span::HUGEINT
"""
