"""How retweeted posts spread over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.sinks.tables import materialize

HOUR, SECOND = 3_600_000_000, 1_000_000  # in microseconds


def _floor(value: str, unit: int) -> Column:
    return F.col(value) - F.pmod(F.col(value), F.lit(unit))


def nth_values(rows: DataFrame, ranks: DataFrame, key: str, value: str, units: tuple[int, ...] = (HOUR, SECOND, 1)) -> DataFrame:
    """``key`` and ``value``: for each key the value at its 1-based ``rank`` in ascending order.

    ``value`` is a whole number. It is narrowed down unit by unit: the rows of a
    key are counted per range of the size of the unit, the range that holds the
    rank is found by running totals, and only its rows go on. So no task sorts the
    rows of a key, however many there are. The last unit must be 1.
    """
    for unit in units:
        ranged = rows.select(key, value, _floor(value, unit).alias("range"))
        running = F.sum("n").over(Window.partitionBy(key).orderBy("range"))
        counts = ranged.groupBy(key, "range").agg(F.count("*").alias("n")).withColumn("through", running)
        found = counts.join(ranks, key).where("through >= rank AND through - n < rank")
        ranks = materialize(found.select(key, "range", (F.col("rank") - F.col("through") + F.col("n")).alias("rank")), "nth-ranges")
        rows = ranged.join(ranks.select(key, "range"), [key, "range"]).select(key, value)
        ranks, found = ranks.select(key, "rank"), ranks.select(key, F.col("range").alias(value))
    return found


def retweet_spread(posts: DataFrame) -> DataFrame:
    """One row per retweeted post: how many accounts passed it on, its busiest hour and when it had half its retweets.

    Copies of a retweet count once, at their earliest time. ``half_at`` is the time
    of retweet number n / 2, rounded up; ``peak_hour`` is the earliest of the
    hours with most retweets. Accounts without an id are not counted.
    """
    rows = posts.where(F.col("retweeted_status.id").isNotNull()).select(
        F.col("retweeted_status.id").alias("post_id"), "id", F.col("user.id").alias("user_id"), F.unix_micros("created_at").alias("at"))
    made = materialize(rows.groupBy("post_id", "id").agg(F.min("at").alias("at")).select("post_id", "at"), "retweet-times")
    accounts = rows.where("user_id IS NOT NULL").select("post_id", "user_id").distinct().groupBy("post_id").agg(F.count("*").alias("retweeters"))
    hours = made.groupBy("post_id", _floor("at", HOUR).alias("hour")).agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    peak = F.min(F.struct((-F.col("n")).alias("n"), "hour"))
    posts_of = materialize(hours.groupBy("post_id").agg(
        F.sum("n").alias("retweets"), F.min("first").alias("first"), F.max("last").alias("last"), peak.alias("peak")), "retweet-totals")
    half = nth_values(made, posts_of.select("post_id", F.ceil(F.col("retweets") / 2).alias("rank")), "post_id", "at")
    return posts_of.join(half, "post_id").join(accounts, "post_id", "left").select(
        "post_id", "retweets", F.coalesce("retweeters", F.lit(0)).cast("bigint").alias("retweeters"),
        F.timestamp_micros("first").alias("first_at"), F.timestamp_micros("at").alias("half_at"), F.timestamp_micros("last").alias("last_at"),
        F.timestamp_micros("peak.hour").alias("peak_hour"), (-F.col("peak.n")).alias("peak_retweets"))
