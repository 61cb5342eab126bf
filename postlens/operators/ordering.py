"""Exact global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each row gets its
partition number and offset inside the partition, the result is written once,
and a tiny table of per-partition counts (one row per partition, broadcast)
turns that into a global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.sinks.tables import materialize

_LOW_BITS = (1 << 33) - 1
ROWS_PER_TASK = 250_000


def task_count(df: DataFrame, rows: int) -> int:
    """How many tasks ``df`` needs so that each holds about ``rows`` rows at most, however large ``df`` is.

    The rows are counted, so this is for frames that are cheap to compute.
    """
    return max(df.count() // rows + 1, df.sparkSession.sparkContext.defaultParallelism)


def first_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                      name: str = "n", rank=F.row_number) -> DataFrame:
    """The first ``n`` rows of each ``keys`` group in ``order``, numbered from 1 in ``name``.

    Spark plans ``row_number() <= n`` as a partial limit in every map task,
    then the shuffle, then the final limit, so a group of any size sends at
    most ``n`` rows per task through the shuffle and no task sorts a whole hot
    group. That only happens while ``n`` is within the session's group-limit
    threshold, which ``get_session`` sets. ``rank`` may be ``F.dense_rank``, so
    rows equal in ``order`` share a number and count once.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, rank().over(w).cast("bigint")).where(F.col(name) <= n)


def _ranged(df: DataFrame, ordering: list[Column], distinct: bool) -> DataFrame:
    """``df`` range-partitioned and sorted by ``ordering``, whole-row copies dropped if asked.

    Copies share their ordering values, so the range partitioning puts them in
    one partition and they are dropped there, without a shuffle of their own.
    The range partitioner samples its input in a pass of its own, so this pays
    off when ``df`` is cheap to compute (a scan); after costly expressions, a
    ``distinct()`` first lets the sample read the shuffled result instead.
    The number of partitions grows with the rows, so the memory of a task does not.
    """
    if distinct:
        return df.repartitionByRange(task_count(df, ROWS_PER_TASK), *ordering).dropDuplicates().sortWithinPartitions(*ordering)
    return df.orderBy(*ordering)


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos",
                         distinct: bool = False) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order``.

    Rows equal in every ordering column get distinct, arbitrary positions.
    ``distinct=True`` first drops whole-row copies (see ``_ranged``).
    """
    mid = F.monotonically_increasing_id()
    placed = (_ranged(df, order, distinct)
                .withColumn("_part", F.shiftright(mid, 33))
                .withColumn("_local", mid.bitwiseAND(F.lit(_LOW_BITS))))
    placed = materialize(placed, "positions")
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
                  .drop("_part", "_local", "_offset"))


def with_group_position(df: DataFrame, keys: list[str], order: list[Column],
                        name: str = "pos", distinct: bool = False) -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its ``keys`` group in ``order``.

    A window partitioned by ``keys`` would sort a hot group in one task. Here
    the rows are range-partitioned on (keys, order), so a large group spans
    several partitions; each run of a group inside one partition is counted,
    the runs of a group are summed in partition order (a group has at most one
    run per partition), and each row adds its offset inside its run. NULL keys
    form their own group. Rows equal in keys and order get distinct, arbitrary
    positions.

    ``distinct=True`` first drops whole-row copies (see ``_ranged``).
    """
    mid = F.monotonically_increasing_id()
    ordering = [*[F.col(k).asc() for k in keys], *order]
    placed = (_ranged(df, ordering, distinct).withColumn("_part", F.shiftright(mid, 33))
                .withColumn("_local", mid.bitwiseAND(F.lit(_LOW_BITS))))
    placed = materialize(placed, "group-positions")
    runs = placed.groupBy("_part", *keys).agg(F.count("*").alias("_n"),
                                              F.min("_local").alias("_start"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("_part").alias("_rp"), *[F.col(k).alias(f"_r_{k}") for k in keys],
                       "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [F.col("_part") == F.col("_rp")] + [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return (placed.join(runs, cond)
                  .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_start"))
                              .cast("bigint"))
                  .drop("_part", "_local", "_rp", "_start", "_offset", *[f"_r_{k}" for k in keys]))
