"""Follower snapshots: alignment, set differences, caps and churn.

Follower lists are an edge table ``(user_id, tag, follower_id, pos)``; a
snapshot's header row in ``snapshots`` says the list was captured (an empty
list has a header and no edges). Set operations shuffle on
``(user_id, follower_id)``, so one very large account spreads over all tasks
instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import seconds_between, ts_lit
from postlens.operators.ordering import first_n_per_group, with_group_position

INITIAL, FINAL = "initial", "final"


def headers(snapshots: DataFrame) -> DataFrame:
    """One header per (user_id, tag); stored copies are identical."""
    return snapshots.dropDuplicates(["user_id", "tag"])


def align_snapshots(snapshots: DataFrame) -> DataFrame:
    """user_id, initial_count, initial_at, final_count, final_at (NULLs for a missing header)."""
    h = headers(snapshots)

    def pick(tag, col):
        return F.max(F.when(F.col("tag") == tag, F.col(col)))

    return h.groupBy("user_id").agg(
        pick(INITIAL, "followers_count").alias("initial_count"),
        pick(INITIAL, "captured_at").alias("initial_at"),
        pick(FINAL, "followers_count").alias("final_count"),
        pick(FINAL, "captured_at").alias("final_at"),
        F.max(F.col("tag") == INITIAL).alias("has_initial"),
        F.max(F.col("tag") == FINAL).alias("has_final"))


def snapshot_deltas(snapshots: DataFrame) -> DataFrame:
    """Count change and whole seconds between the two headers of each account having both."""
    a = align_snapshots(snapshots).where(F.col("has_initial") & F.col("has_final"))
    return a.select("user_id", (F.col("final_count") - F.col("initial_count")).alias("delta"),
                    seconds_between(F.col("initial_at"), F.col("final_at")).alias("elapsed_seconds"))


def collect_followers(edges: DataFrame) -> DataFrame:
    """Each (user_id, tag) list as an array of follower ids in feed order.

    Whole-row copies count once: inside a group a copy is an equal (pos,
    follower_id) pair, so a set of those pairs drops it, already in the
    partial aggregation, with no shuffle of its own. The list of one account
    is one value, so it is built in one task; the set operations below never
    build it.
    """
    ordered = F.array_sort(F.collect_set(F.struct("pos", "follower_id")))
    return (edges.groupBy("user_id", "tag").agg(ordered.alias("_l"))
            .select("user_id", "tag", F.transform("_l", lambda x: x["follower_id"]).alias("followers"),
                    F.size("_l").cast("bigint").alias("n")))


def paged_followers(edges: DataFrame, page_size: int) -> DataFrame:
    """Each (user_id, tag) list in feed order, split into pages of ``page_size`` ids.

    Whole-row copies count once; ties on ``pos`` go to the smaller follower
    id. Positions come from ``with_group_position``, so the largest account is
    spread over many tasks, and every page array holds at most ``page_size``
    ids. Returns user_id, tag, page (from 1), first (the list position of the
    page's first id, from 1), followers and n.
    """
    placed = with_group_position(edges, ["user_id", "tag"], [F.col("pos"), F.col("follower_id")],
                                 "_k", distinct=True)
    paged = placed.withColumn("page", (F.floor(F.col("_k") / page_size) + 1).cast("bigint"))
    items = F.array_sort(F.collect_list(F.struct("_k", "follower_id")))
    return (paged.groupBy("user_id", "tag", "page").agg(items.alias("_l"))
            .select("user_id", "tag", "page", (F.col("_l")[0]["_k"] + 1).alias("first"),
                    F.transform("_l", lambda x: x["follower_id"]).alias("followers"),
                    F.size("_l").cast("bigint").alias("n")))


def cap_followers_per_user(edges: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows per (user_id, tag) in feed order, numbered from 1.

    Whole-row copies count once. Positions come from ``with_group_position``,
    so no task sorts the whole list of a very large account.
    """
    placed = with_group_position(edges, ["user_id", "tag"], [F.col("pos"), F.col("follower_id")], "n", distinct=True)
    return placed.where(F.col("n") < n).withColumn("n", F.col("n") + 1)


def membership(edges: DataFrame) -> DataFrame:
    """Per (user_id, follower_id): present in the initial list, in the final list."""
    return edges.groupBy("user_id", "follower_id").agg(
        F.max(F.col("tag") == INITIAL).alias("in_initial"),
        F.max(F.col("tag") == FINAL).alias("in_final"))


def both_headers(snapshots: DataFrame) -> DataFrame:
    return (align_snapshots(snapshots).where(F.col("has_initial") & F.col("has_final"))
            .select("user_id"))


def _changed(edges: DataFrame, snapshots: DataFrame, change: Column) -> DataFrame:
    """Pairs with a ``change`` of membership, for accounts with both headers.

    The pairs are aggregated and filtered before the headers are joined, so an
    account that holds many of the edges brings only its changes to the join.
    """
    pairs = membership(edges).where(change).select("user_id", "follower_id")
    return pairs.join(both_headers(snapshots), "user_id", "left_semi")


def followers_lost(edges: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(user_id, follower_id) in the initial list and not the final one, for accounts with both headers."""
    return _changed(edges, snapshots, F.col("in_initial") & ~F.col("in_final"))


def followers_gained(edges: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(user_id, follower_id) in the final list and not the initial one, for accounts with both headers."""
    return _changed(edges, snapshots, F.col("in_final") & ~F.col("in_initial"))


def edges_of(edges: DataFrame, authors: DataFrame) -> DataFrame:
    """Edges of the given accounts."""
    return edges.join(authors.select("user_id"), "user_id", "left_semi")


def follower_churn(authors: DataFrame, edges: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per author: lost, gained, delta and elapsed_seconds; all NULL if a snapshot is missing.

    No cap applies to the lists: the counts come from the full edge sets.
    """
    counts = (membership(edges_of(edges, authors)).groupBy("user_id").agg(
        F.count_if(F.col("in_initial") & ~F.col("in_final")).alias("lost"),
        F.count_if(F.col("in_final") & ~F.col("in_initial")).alias("gained")))
    aligned = align_snapshots(snapshots).join(authors.select("user_id"), "user_id", "left_semi")
    both = F.coalesce(F.col("has_initial") & F.col("has_final"), F.lit(False))
    out = authors.select("user_id", "name").join(aligned, "user_id", "left").join(counts, "user_id", "left")
    return out.select(
        "user_id", "name",
        F.when(both, F.coalesce("lost", F.lit(0))).cast("bigint").alias("lost"),
        F.when(both, F.coalesce("gained", F.lit(0))).cast("bigint").alias("gained"),
        F.when(both, F.col("final_count") - F.col("initial_count")).cast("bigint").alias("delta"),
        F.when(both, seconds_between(F.col("initial_at"), F.col("final_at"))).alias("elapsed_seconds"))


def follower_snapshot(edges: DataFrame, authors: DataFrame, tag: str, cap: int | None,
                      as_of=None) -> DataFrame:
    """The authors' ``tag`` lists, first ``cap`` rows in feed order, stamped ``captured_at``.

    ``as_of`` is the capture instant in UTC; without it the query's current
    time is used.
    """
    rows = edges_of(edges.where(F.col("tag") == F.lit(tag)), authors)
    if cap is not None:
        rows = first_n_per_group(rows, ["user_id"], [F.col("pos"), F.col("follower_id")], cap,
                                 "_n").drop("_n")
    stamp = F.current_timestamp() if as_of is None else ts_lit(as_of)
    return rows.select("user_id", "tag", "follower_id", "pos", stamp.alias("captured_at"))


def snapshot_updates(snapshots: DataFrame) -> DataFrame:
    """Per user: the follower count and capture time of each tag, with presence flags."""
    a = align_snapshots(snapshots)
    return a.select("user_id", "has_initial", "has_final",
                    F.col("initial_count").alias("initial_followers"),
                    F.col("initial_at").alias("initial_date"),
                    F.col("final_count").alias("final_followers"),
                    F.col("final_at").alias("final_date"))
