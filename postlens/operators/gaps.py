"""Unusually long pauses in an archive of posts, where the collection may have broken off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.ordering import with_global_position


def collection_gaps(posts: DataFrame, factor: int = 6) -> DataFrame:
    """``gap_start``, ``gap_end``, ``after_id`` and ``before_id`` of each pause of at least ``factor`` times the mean.

    A pause lies between two neighbouring values of ``created_at``. The missing
    posts have ids between ``after_id``, the highest one created at its start,
    and ``before_id``, the lowest one created at its end. Neighbours are found
    through their positions in a distributed sort, so no task sees all values.
    """
    instants = posts.where("created_at is not null").groupBy("created_at").agg(
        F.max("id").alias("highest"), F.min("id").alias("lowest"))
    placed = with_global_position(instants, [F.col("created_at")])
    n, first, last = placed.agg(F.count("*"), *[F.unix_micros(f("created_at")) for f in (F.min, F.max)]).first()
    starts = placed.select("pos", F.col("created_at").alias("gap_start"), F.col("highest").alias("after_id"))
    ends = placed.select((F.col("pos") - 1).alias("pos"), F.col("created_at").alias("gap_end"), F.col("lowest").alias("before_id"))
    pause = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    # pause >= factor * span / (n - 1) in whole numbers, so that no rounding decides.
    least = -(-factor * ((last or 0) - (first or 0)) // max(n - 1, 1))
    return starts.join(ends, "pos").where(pause >= least).select("gap_start", "gap_end", "after_id", "before_id")
