"""Archive search, resumable id cursors and paging.

Search results run newest first by id (ids grow with time). Pages are exact:
page ``n`` holds the ``page_size`` highest ids below the lowest id of page
``n - 1``, computed for all pages at once from global positions instead of
one query per page.
"""

from __future__ import annotations

import json
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.terms import TermSet, matches_terms
from postlens.operators.ordering import with_global_position
from postlens.operators.posts import earliest_copies, in_date_range, in_language
from postlens.sinks.tables import latest_version_path, list_dir, read_marker, read_versioned, replace_table, write_marker


def matching(posts: DataFrame, terms: TermSet) -> DataFrame:
    return posts.where(matches_terms(F.col("text"), terms))


def search_posts(posts: DataFrame, terms: TermSet, lang: str | None = None, since=None,
                 until=None, page_size: int = 1000, page_limit: int = 0) -> DataFrame:
    """Posts with a tracked term in one language and date range, newest first.

    One row per id (the earliest landed copy): id, created_at, user_id, text.
    A page limit ``p`` keeps only the ``p * page_size`` highest ids.
    """
    hits = posts
    if lang is not None:
        hits = in_language(hits, lang)
    hits = matching(in_date_range(hits, since, until), terms)
    found = earliest_copies(hits).select("id", "created_at", F.col("user.id").alias("user_id"), "text")
    if page_limit:
        ranked = with_global_position(found, [F.desc("id")], "_pos")
        found = ranked.where(F.col("_pos") < page_limit * page_size).drop("_pos")
    return found.orderBy(F.desc("id"))


def resume_from_id(ids: DataFrame, last_id: int) -> DataFrame:
    """Distinct ids strictly below the cursor, with the next cursor (their minimum)."""
    below = ids.select("id").where(F.col("id") < F.lit(last_id)).distinct()
    nxt = below.agg(F.min("id")).first()[0]
    return below.withColumn("next_cursor", F.lit(nxt).cast("bigint"))


def lower_median(values: DataFrame, column: str):
    """The lower middle of the distinct values of ``column``.

    One distributed sort of the distinct values gives every value its
    position; the count is then read from the stored positions, so the
    input is scanned once.
    """
    present = values.select(column).where(F.col(column).isNotNull())
    ranked = with_global_position(present, [F.col(column).asc()], "_k", distinct=True)
    n = ranked.agg(F.count("*")).first()[0]
    if n == 0:
        return None
    return ranked.where(F.col("_k") == (n - 1) // 2).select(column).first()[0]


def page_results(spark: SparkSession, ids: DataFrame, state_dir: str, page_size: int = 1000, steps: int = 5) -> DataFrame:
    """Put every result id on one page, newest first; a stopped run resumes at the next page.

    The pages of all results are worked out once and stored. They are then handed
    over in at most ``steps`` groups of pages, and the cursor (last page and its lowest
    id) is stored after each group. A run that finds a finished cursor looks
    for results below it and goes on with the page numbers. Returns ``id`` and ``page`` of all pages so far.
    """
    cursor_file = f"{state_dir}/cursor.json"
    cursor = json.loads(read_marker(spark, cursor_file) or '{"run": 0, "page": 0, "last_page": 0, "lowest_id": null}')
    if cursor["page"] == cursor["last_page"]:
        below = ids.select("id").distinct()
        if cursor["lowest_id"] is not None:
            below = below.where(F.col("id") < F.lit(cursor["lowest_id"]))
        page = F.lit(cursor["page"] + 1) + F.floor(F.col("_pos") / page_size)
        ranking = f"{state_dir}/ranking/run-{cursor['run'] + 1}"
        replace_table(with_global_position(below, [F.desc("id")], "_pos").select("id", page.cast("bigint").alias("page")), ranking)
        last = read_versioned(spark, ranking).agg(F.max("page")).first()[0] or cursor["page"]
        cursor |= {"run": cursor["run"] + 1, "last_page": last}
        write_marker(spark, cursor_file, json.dumps(cursor))
    ranked = read_versioned(spark, f"{state_dir}/ranking/run-{cursor['run']}")
    group = ceil((cursor["last_page"] - cursor["page"]) / steps) or 1
    number = F.floor((F.col("page") - cursor["page"] - 1) / group)
    groups = ranked.where(F.col("page") > cursor["page"]).groupBy(number.alias("group")).agg(
        F.min("page").alias("first"), F.max("page").alias("last"), F.min("id").alias("lowest_id"))
    for g in groups.orderBy("group").collect():  # at most ``steps`` rows
        # The folder is named for its first page, so a group that was broken off is written again in its place.
        replace_table(ranked.where(F.col("page").between(g.first, g.last)), f"{state_dir}/pages/from-{g.first:012d}")
        cursor |= {"page": g.last, "lowest_id": g.lowest_id}
        write_marker(spark, cursor_file, json.dumps(cursor))
    folders = [latest_version_path(spark, f"{state_dir}/pages/{name}") for name in list_dir(spark, f"{state_dir}/pages")]
    return spark.read.schema("id bigint, page bigint").parquet(*folders) if folders else ranked
