"""Approximate summaries with bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 0.5% keeps estimates well inside 2%.
DISTINCT_RSD = 0.005
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, columns: dict[str, str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: an estimate of the distinct non-NULL values of each column."""
    return df.agg(*[F.approx_count_distinct(F.col(src), rsd).cast("double").alias(name)
                    for name, src in columns.items()])


def approx_quantiles(df: DataFrame, column: str, qs: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per q: q, value (from a mergeable quantile sketch)."""
    x = F.col(column)
    vals = df.where(x.isNotNull() & ~F.isnan(x))
    est = vals.agg(F.percentile_approx(x, F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value")


def heavy_hitters(keys: DataFrame, column: str, share: float, tracked: int = 10_000) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with count estimates: key, count_est.

    One sketch of ``tracked`` counters for each task, merged by Spark. Estimates
    lie within about ``3 / tracked`` of all rows, so that every key with the full
    share is found and keys with much less are not. NULL keys do not count.
    """
    most = min(int(2 / share) + 1, tracked)  # more keys cannot hold the share
    sketch = keys.select(F.col(column).alias("key")).where("key IS NOT NULL").agg(
        F.expr(f"approx_top_k(key, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    found = sketch.select(F.explode("top").alias("hit"), "n")
    return found.where(F.col("hit.count") >= share * F.col("n")).select(
        F.col("hit.item").alias("key"), F.col("hit.count").alias("count_est"))
