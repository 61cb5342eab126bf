"""Hashtags that accompany the tracked terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.terms import TermSet, matches_terms

HASHTAG = r"#[\p{L}\p{M}\p{Nd}_]+"


def suggest_hashtags(posts: DataFrame, terms: TermSet) -> DataFrame:
    """``hashtag``, ``posts``, ``with_tracked`` and ``accounts`` of untracked hashtags used together with tracked terms.

    Retweets are read in the full text of the original. A hashtag is left out
    wherever a tracked term matches from its ``#`` on. ``posts`` counts the post
    ids with the hashtag, ``with_tracked`` those that a term matches as well, and
    ``accounts`` who wrote the latter. Without terms there is nothing to suggest.
    """
    text = F.coalesce("retweeted_status.text", "text")
    untracked = f"(?!{terms.pattern}){HASHTAG}" if terms.pattern else HASHTAG
    found = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(untracked), 0), F.lower))
    used = posts.where(text.contains("#")).select("id", F.col("user.id").alias("user_id"),
                                                  matches_terms(text, terms).alias("tracked"), F.explode(found).alias("hashtag"))
    return used.groupBy("hashtag").agg(
        F.count_distinct("id").alias("posts"), F.count_distinct(F.when(F.col("tracked"), F.col("id"))).alias("with_tracked"),
        F.count_distinct(F.when(F.col("tracked"), F.col("user_id"))).alias("accounts")).where("with_tracked > 0")
