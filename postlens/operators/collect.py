"""Collection: term filters, facet keys, routing, and monitoring counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import days_between, utc_date
from postlens.functions.terms import TermSet, facet_key, matches_term, matches_terms
from postlens.functions.text import index_terms
from postlens.operators.ordering import first_n_per_group
from postlens.operators.posts import copy_keys, earliest_copies


def filter_terms(posts: DataFrame, terms: TermSet) -> DataFrame:
    """Rows whose text matches any tracked term (case ignored, anywhere)."""
    return posts.where(matches_terms(F.col("text"), terms))


def with_facet(posts: DataFrame, terms: TermSet, name: str = "facet",
               classify: Callable[[Column], Column] | None = None) -> DataFrame:
    """Adds the facet key of each post; ``classify`` (text -> key or NULL) replaces the term key."""
    key = classify(F.col("text")) if classify is not None else facet_key(F.col("text"), terms)
    return posts.withColumn(name, key)


def keep_keyed(posts: DataFrame, key: Column) -> DataFrame:
    """Posts whose ``key`` is not NULL, with it in ``facet``.

    The key is taken out of an array, which computes it once per post; a filter
    on it would search the text again for each time that it names the key.
    """
    return posts.withColumn("facet", F.explode(F.filter(F.array(key), lambda k: k.isNotNull())))


def route(posts: DataFrame, terms: TermSet,
          classify: Callable[[Column], Column] | None = None) -> DataFrame:
    """Posts that have a facet key, with the key in ``facet``.

    Posts without any term are dropped by a plain match first, so that the
    costlier key is computed for the others only.
    """
    if classify is not None:
        return keep_keyed(posts, classify(F.col("text")))
    return keep_keyed(filter_terms(posts, terms), facet_key(F.col("text"), terms))


def term_match_counts(posts: DataFrame, tracked_terms: DataFrame) -> DataFrame:
    """Per tracked term (inactive ones too): the number of distinct posts it matches alone."""
    rows = tracked_terms.select("term_id", "term", "is_pattern").orderBy("term_id").collect()
    text = F.col("text")
    hits = F.array(*[F.when(matches_term(text, r.term, bool(r.is_pattern)), F.lit(int(r.term_id)))
                     for r in rows if r.term is not None] or [F.lit(None).cast("bigint")])
    matched = (posts.select("id", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("term_id"))
               .distinct()
               .groupBy("term_id").agg(F.count("*").alias("posts")))
    return (tracked_terms.select("term_id", "term")
            .join(matched, "term_id", "left")
            .select("term_id", "term", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))


def facet_daily_counts(posts: DataFrame, terms: TermSet) -> DataFrame:
    """Routed posts per (facet, UTC day), repeats counted."""
    return (route(posts, terms)
            .groupBy("facet", utc_date(F.col("created_at")).alias("day"))
            .agg(F.count("*").alias("posts")))


def ingest_progress(posts: DataFrame, since) -> DataFrame:
    """Posts per UTC day, whole days since ``since`` and the running total."""
    start = F.to_date(F.lit(str(since)[:10]))
    daily = (posts.groupBy(utc_date(F.col("created_at")).alias("day"))
             .agg(F.count("*").alias("posts")))
    # One row per calendar day remains, so an ordered window over it is small.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "posts", days_between(start, F.col("day")).alias("days_elapsed"),
                        F.sum("posts").over(running).cast("bigint").alias("cumulative"))


def top_terms_by_day(posts: DataFrame, terms: TermSet, k: int = 20) -> DataFrame:
    """Per UTC day, the ``k`` index terms found in most routed posts, ranked from 1.

    Each post id counts once (its earliest landed copy) and only if it has a
    facet key; a term counts once per post. Ties go to the smaller term. The
    (day, term) counts are partially aggregated before the shuffle and the
    per-day top-k is a partial group limit, so a busy day or a common word
    stays spread over many tasks.
    """
    docs = earliest_copies(copy_keys(posts, "id", "created_at", "text"))
    words = route(docs, terms).select(
        utc_date(F.col("created_at")).alias("day"),
        F.explode(F.array_distinct(index_terms(F.col("text")))).alias("term"))
    counts = words.groupBy("day", "term").agg(F.count("*").alias("posts"))
    ranked = first_n_per_group(counts, ["day"], [F.desc("posts"), F.asc("term")], k, "rank")
    return ranked.select("day", "rank", "term", "posts")
