"""A reproducible shuffle into shards, computable from the row number alone.

Rows are numbered 0 to N-1 in key order. A Feistel network permutes the
numbers of a power-of-four domain just above N; results outside 0 to N-1 are
permuted again until they fall inside (cycle walking), which keeps it a
permutation of 0 to N-1. The permuted number p gives shard ``p % shards`` and
slot ``p // shards``, so shards differ by one row at most and anyone who knows
N and the seed can compute a row's place, or the row at a place, without data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.textvec import finish
from postlens.operators.ordering import with_global_position

ROUNDS = 4


def _half_bits(rows: int) -> int:
    return max(1, (max(rows - 1, 1).bit_length() + 1) // 2)


def _network(x: np.ndarray, half: int, seed: int, back: bool) -> np.ndarray:
    low = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & low
    for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
        key = np.uint64((seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        if back:
            left, right = right ^ (finish(left + key) & low), left
        else:
            left, right = right, left ^ (finish(right + key) & low)
    return left << np.uint64(half) | right


def permute(numbers: np.ndarray, rows: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Where each row number in 0 to ``rows`` - 1 goes; with ``back``, the row number that went there."""
    half, out = _half_bits(rows), np.asarray(numbers).astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        out[outside] = _network(out[outside], half, seed, back)
        outside = outside[out[outside] >= rows]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, rows: int, shards: int, seed: int = 0) -> int:
    """The row number that lies at a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), rows, seed, back=True)[0])


def assign_shards(docs: DataFrame, order: list[Column], shards: int, seed: int = 0) -> DataFrame:
    """Columns ``doc`` (a struct of the input's columns), ``row_number``, ``shard`` and ``slot``.

    ``order`` numbers the rows; make it total, so that reruns agree (rows equal
    in it are told apart arbitrarily). Nulls sort as Spark sorts them. Fewer
    rows than shards leave some shards empty; no rows give no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    wrapped = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                          *[c.alias(f"order_{i}") for i, c in enumerate(order)])
    numbered = with_global_position(wrapped, [F.col(f"order_{i}") for i in range(len(order))], "row_number")
    numbered = numbered.select("doc", "row_number")
    rows = numbered.count()

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), rows, seed))

    placed = numbered.withColumn("place", place("row_number"))
    return placed.select("doc", "row_number", F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the documents to one folder per shard, in slot order; a large shard spans several files."""
    (placed.select("doc.*", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
           .repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot")
           .write.partitionBy("_shard").parquet(path))
