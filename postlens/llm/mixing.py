"""Mix sources of documents to target weights, in words, by fitting a subset sum.

A source's target is a share of all words. Whole repeats of the source come
first; what remains of the budget is filled with single documents. Documents
are counted by exact length, a like share of every length is taken, and the
last million words are fitted by dynamic programming over the documents still
unused (a bounded knapsack), which nearly always meets the target to the word.
Which documents of a length are taken follows a seeded hash of the key, so
reruns agree. Only length counts are planned with, never documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.ordering import with_global_position, with_group_position
from postlens.sinks.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
FITTED = 1 << 20  # words of a source's budget that the knapsack settles, or twice the longest document


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Columns ``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``repeats`` times its source;
    the excess is shared again by weight among the others until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = with_global_position(totals.withColumn("none", F.col("source").isNull()),
                                  [F.col("none"), F.col("source")], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    placed = placed.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
    budget = share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.lit(False)
    while True:  # each turn fills at least one more source
        open_weight, filled, above = placed.agg(
            F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, F.col("most"))),
            F.count(F.when(full, 1))).first()
        if not open_weight:
            break
        level = (budget - (filled or 0.0)) / open_weight
        full = F.col("weight") * level > F.col("most")
        if placed.where(full).count() == above:
            break
    target = F.least(F.col("most"), F.col("weight") * level) if open_weight else F.col("most")
    return placed.select("source", "source_size", target.alias("target"))


def fit(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words come as close below ``budget`` as can be.

    ``lengths`` must rise. All but the last ``FITTED`` words are shared out
    evenly: every k-th document in order of length, from a seeded start, so
    that a length held by one document has its fair chance.
    """
    total, longest = int((lengths * counts).sum()), int(lengths[-1])
    if budget >= total:
        return counts.copy()
    draw = np.random.default_rng(seed)
    share = max(budget - max(2 * longest, FITTED), 0) / total
    taken = np.diff(np.floor(np.cumsum(counts) * share + draw.random()), prepend=0).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    return taken + _knapsack(lengths, counts - taken, left, draw.permutation(len(lengths)))


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int, order: np.ndarray) -> np.ndarray:
    """The documents of each length whose words sum up closest below ``budget``, tried in the given order of lengths."""
    taken, items = np.zeros(len(lengths), np.int64), [(0, 0)]
    via = np.full(budget + 1, -1, np.int32)  # the item that first reached each sum
    via[0] = top = 0
    for i in order[(lengths[order] > 0) & (lengths[order] <= budget)]:
        many, size = min(int(counts[i]), budget // int(lengths[i])), 1
        while many and via[budget] < 0:
            n = min(size, many)
            step = n * int(lengths[i])
            top = min(top + step, budget)
            if step <= top:
                new = (via[:top + 1 - step] >= 0) & (via[step:top + 1] < 0)
                via[step:top + 1][new] = len(items)
            items.append((i, n))
            many, size = many - n, size * 2
    best = int(np.flatnonzero(via >= 0)[-1])
    while best:
        i, n = items[via[best]]
        taken[i] += n
        best -= n * int(lengths[i])
    return taken


def _plan(seed: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        whole, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        times = int(target // whole) if whole else 0
        taken = fit(group["size"].to_numpy(), group["n"].to_numpy(), round(target - times * whole), seed)
        return pd.DataFrame({"source": group["source"], "size": group["size"], "source_size": whole,
                             "target": target, "times": times, "extra": taken})
    return run


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """For every row: ``key``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``times``.

    ``times`` says how often the mix repeats the document, 0 to ``repeats``. A
    null text has no words; null sources form one source. Documents without
    words add nothing and may be taken. Rows that repeat a key are told apart
    arbitrarily where only some of them are taken. No rows give no rows.
    """
    sizes = materialize(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"),
                                    count_words(F.col(f"`{text}`")).alias("size")), "word-counts")
    targets = source_targets(sizes, weights, share, repeats).withColumnRenamed("source", "of")
    lengths = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    lengths = lengths.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    plan = lengths.groupBy("source").applyInPandas(
        _plan(seed), "source string, size long, source_size long, target double, times long, extra long")
    plan = materialize(plan, "mix-plan").withColumnsRenamed({"source": "of", "size": "length"})
    ranked = with_group_position(sizes, ["source", "size"], [F.xxhash64(F.lit(seed), "key"), F.col("key")], "place")
    chosen = ranked.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
    times = F.col("times") + (F.col("place") < F.col("extra")).cast("bigint")
    return chosen.select(F.col("key").alias(key), F.col("source").alias("source"), "size", "source_size",
                         "target", times.alias("times"))


def take(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The input's rows and columns, each as often as the mix repeats it.

    Rows that repeat a key are all taken as often as the least taken of them.
    """
    times = mixed.where("times > 0").groupBy(F.col(f"`{key}`").alias("key")).agg(F.min("times").cast("int").alias("times"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{key}`").alias("of"))
    rows = rows.join(times, F.col("of").eqNullSafe(F.col("key")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
