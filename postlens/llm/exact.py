"""Exact copies of texts, found by progressive refinement: length, prefix hash, then the whole content.

A first scan counts texts by length and by the hash of their first characters.
The keys that occur more than once are marked in a bit table of fixed size, so
it can be broadcast at any scale. A second scan computes the digest of the
whole text only where the mark is set; the others have no copy and never move.
Two texts are equal when they are identical after deleting white space.

Null texts count as empty; empty texts are copies of each other. Of equal
texts the one with the most code points stays, then the one with the smallest
id (null ids last). An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.textvec import WHITESPACE
from postlens.sinks.tables import materialize

PREFIX = 64        # characters in the prefix hash
MARKS = 1 << 22    # bits in the table of repeated (length, prefix) keys: half a megabyte


def packed(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITESPACE, F.coalesce(text, F.lit("")))


def _with_digest(docs: DataFrame, text: str) -> DataFrame:
    """Columns ``row`` (the input's columns) and ``digest``: null where length and prefix occur once."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       packed(F.col(f"`{text}`")).alias("packed"))
    rows = rows.withColumn("length", F.length("packed"))
    rows = rows.withColumn("prefix", F.xxhash64(F.substring("packed", 1, PREFIX)))
    slot = F.pmod(F.xxhash64("length", "prefix"), F.lit(MARKS))
    bit = "cast(slot & 63 as int)"
    marks = (rows.groupBy("length", "prefix").count().where("count > 1")
                 .select(slot.alias("slot"))
                 .groupBy(F.shiftright("slot", 6).alias("word"))
                 .agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("marks")))
    marked = rows.withColumn("slot", slot).withColumn("word", F.shiftright("slot", 6))
    marked = marked.join(F.broadcast(marks), "word", "left")
    shared = F.expr(f"shiftright(marks, {bit}) & 1") == 1
    return marked.select("row", F.when(shared, F.sha2("packed", 256)).alias("digest"), F.length(
        F.coalesce(F.col(f"row.`{text}`"), F.lit(""))).alias("points"))


def _rank(key: Column) -> Column:
    return F.struct((-F.col("points")).alias("points"), key.isNull().alias("none"), key.alias("key"))


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """For every row: ``key``, ``keep_id``, ``group_size`` (rows with an equal text) and ``kept``, then ``carry``.

    Other columns of the input do not matter, whatever their names. Rows that
    repeat a key along with its text agree on ``kept``; ``drop_copies`` keeps
    one row of them.
    """
    rows = _with_digest(docs.select(key, text, *carry), text)
    rows = rows.select(F.col(f"row.`{key}`").alias("key"), "digest", "points",
                       F.struct(F.lit(0).alias("_"), *[F.col(f"row.`{c}`") for c in carry]).alias("carried"))
    rows = materialize(rows, "text-digests")
    # Written first, so that adaptive execution can split a large group's rows in the join.
    groups = materialize(rows.where("digest is not null").groupBy("digest")
                             .agg(F.count("*").alias("size"), F.min(_rank(F.col("key")))["key"].alias("keep")), "text-groups")
    shared = rows.where("digest is not null").join(groups, "digest")
    single = rows.where("digest is null").withColumns({"size": F.lit(1).cast("bigint"), "keep": F.col("key")})
    return shared.unionByName(single).select(
        F.col("key").alias(key), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"),
        F.col("key").eqNullSafe(F.col("keep")).alias("kept"), *[F.col(f"carried.`{c}`") for c in carry])


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The input's rows and columns with one row of each group of equal texts.

    Only rows that share length and prefix with another are shuffled; copies
    are folded inside each task first.
    """
    rows = _with_digest(docs, text)
    best = (rows.where("digest is not null").groupBy("digest")
                .agg(F.min_by("row", _rank(F.col(f"row.`{key}`"))).alias("row")).select("row"))
    return rows.where("digest is null").select("row").unionByName(best).select("row.*")
