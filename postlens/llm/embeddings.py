"""Near copies among embeddings by the cosine of every pair.

An index of nearest reference points misses links inside large, loose groups,
so no pair is left out. The vectors are dealt into blocks by a hash of their
key, and every two blocks are compared as matrices in double precision. So
neither a common vector nor a large group meets in one task, and a pair of
blocks reports link counts and local groups rather than pairs.

Equal vectors are folded into one first. The work grows with the square of the
number of distinct vectors.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.sinks.tables import materialize

BLOCK = 2048    # vectors of a block, about
LINKS = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("least", pa.int64())])


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    m = flat.reshape(len(column), -1)
    m = m / np.abs(m).max(1, keepdims=True)  # no overflow in the squares
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _groups(hit: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that rows ``a`` and columns ``b`` reach through the hits."""
    top = np.iinfo(np.int64).max
    while True:
        b_new = np.minimum(b, np.where(hit, a[:, None], top).min(0))
        a_new = np.minimum(a, np.where(hit, b_new, top).min(1))
        if (a_new == a).all() and (b_new == b).all():
            return a, b
        a, b = a_new, b_new


def _compare(threshold: float):
    def run(block: pa.Table) -> pa.Table:
        same = block["x"][0].as_py() == block["y"][0].as_py()
        block = block.combine_chunks()
        left = block.filter(pc.field("side") == 0).combine_chunks()
        right = left if same else block.filter(pc.field("side") == 1).combine_chunks()
        if not len(left) or not len(right):
            return LINKS.empty_table()
        ids, copies, units = zip(*[(
            t["id"].to_numpy(), t["copies"].to_numpy().astype(float),  # a product of doubles is faster and counts as exactly
            _unit(t["vector"].combine_chunks())) for t in (left, right)])
        hit = units[0] @ units[1].T >= threshold
        if same:
            np.fill_diagonal(hit, False)
        linked = hit.any(1), hit.any(0)
        if not linked[0].any():
            return LINKS.empty_table()
        # Few vectors link with any of another block; the others need no counts and groups.
        hit = hit[linked[0]].compress(linked[1], axis=1)
        ids, copies = ([x[some] for x, some in zip(pair, linked)] for pair in (ids, copies))
        a, b = _groups(hit, *ids)
        out = [(ids[0], hit @ copies[1], a)] + ([] if same else [(ids[1], copies[0] @ hit, b)])
        return pa.table([np.concatenate(x).astype(np.int64) for x in zip(*out)], schema=LINKS)
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Columns ``key``, ``n_links`` and ``component_id`` for every row.

    ``n_links`` counts the other rows whose cosine with this one reaches the
    threshold; ``component_id`` is the smallest key reachable by links. Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do vectors of another length. Keys must be integers; rows that
    repeat a key with equal vectors link with each other.
    """
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    sound = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound & F.col("id").isNotNull(), F.col("vector")))
    rows = rows.withColumn("digest", F.xxhash64("vector"))
    distinct = materialize(rows.where("vector is not null").groupBy("digest", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    counts = []
    for (width,) in distinct.select(F.size("vector")).distinct().collect():
        counts.append(_linked(distinct.where(F.size("vector") == width), threshold))
    empty = vectors.sparkSession.createDataFrame([], "id long, links long, least long")
    found = empty
    for c in counts:
        found = found.unionByName(c)
    found = materialize(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    folded = (distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
                      .select("digest", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                              F.coalesce("component", "id").alias("component")))
    # Rows without a sound vector keep their own hash as key, so that they spread over tasks.
    lone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    joined = rows.where("vector is not null").join(folded, ["digest", "vector"]).select("id", "links", "component")
    return joined.unionByName(lone).select(F.col("id").alias(key), F.col("links").alias("n_links"),
                                           F.col("component").alias("component_id"))


def _linked(distinct: DataFrame, threshold: float) -> DataFrame:
    """For distinct vectors of one length: links and the smallest id met, per vector and block."""
    blocks = ceil(distinct.count() / BLOCK)
    dealt = distinct.select("id", "copies", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("own"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    paired = paired.select(F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                           (F.col("own") > F.col("other")).cast("int").alias("side"), "id", "copies", "vector")
    return paired.groupBy("x", "y").applyInArrow(_compare(threshold), "id long, links long, least long")
