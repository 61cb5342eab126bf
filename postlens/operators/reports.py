"""Printable report lines, formatted as a text column inside the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _s(col: str, missing: str = "-"):
    return F.coalesce(F.col(col).cast("string"), F.lit(missing))


def top_retweet_lines(top: DataFrame) -> DataFrame:
    """``<rank>. @<name> (<location>) <n> retweets: <text>`` per ranked post."""
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"\s+", " ")
    line = F.format_string("%s. @%s (%s) %s retweets: %s", _s("rank"), _s("screen_name"),
                           _s("location", "unknown"), _s("retweets"), text)
    return top.select(F.lit("top_retweets").alias("report"), F.col("rank").alias("line_no"),
                      line.alias("line"))


def churn_lines(churn: DataFrame) -> DataFrame:
    """``@<name>: lost <n>, gained <n>, change <n> in <s> s`` per tracked author."""
    line = F.format_string("@%s: lost %s, gained %s, follower change %s over %s seconds",
                           _s("name"), _s("lost", "n/a"), _s("gained", "n/a"),
                           _s("delta", "n/a"), _s("elapsed_seconds", "n/a"))
    # The churn report has one row per tracked author (a bounded list).
    number = F.row_number().over(Window.orderBy("user_id")).cast("bigint")
    ordered = churn.select(number.alias("line_no"), line.alias("line"))
    return ordered.select(F.lit("follower_churn").alias("report"), "line_no", "line")
