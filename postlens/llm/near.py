"""Near copies of texts by weighted Jaccard similarity of their word shingles, with BagMinHash signatures.

A text is a multiset of five-word shingles. Each shingle runs Poisson
processes over its possible counts, split into the intervals 1, 2, 3-4, 5-8,
and so on; a point counts if the shingle occurs often enough to cover it. The
earliest point in each signature slot is then shared by two texts with a
probability equal to their weighted Jaccard similarity. Slots are grouped into
bands; texts that agree on a band are compared by their whole multisets, and
pairs at or above the threshold are linked.

Texts with equal multisets form one class first, so copies are never paired.
Then every band compares its texts with one of them. Only bands that still
hold several groups go on, with eight times as many picked texts in each round,
and only texts of different groups are compared. So a large group costs a few
comparisons for each member instead of one for each pair. Texts in bands with
more groups than that can settle are joined on their rarest shingles, which
leaves out only pairs that cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.components import TASK_ROWS, connected_components
from postlens.llm.textvec import Words, finish, rows_of, slices, text_buffer
from postlens.sinks.tables import materialize

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND = 25, 5  # a pair at 0.8 shares a band with a probability over 0.9999
GROWTH = 8           # times as many picked texts in each round
TASK_PAIRS = 5000    # pairs that a task compares, about
PICKED = 8           # picked texts of a band at most; larger bands are finished by their rare shingles


def shingles(data: np.ndarray, offsets: np.ndarray, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, count and row of the distinct ``n``-word shingles; a text of fewer words has one, of none has none."""
    words = Words(data, offsets)
    names, rows = words.hashes(), rows_of(words.first)
    size = np.diff(words.first)
    width = np.minimum(size, n)[rows]
    run, out = names.copy(), names.copy()
    for k in range(1, n):
        out = finish(out * np.uint64(31) + np.append(run[k:], np.zeros(min(k, len(run)), np.uint64)) * (width > k))
    whole = np.arange(len(names)) + width <= words.first[1:][rows]
    row, name = rows[whole], out[whole]
    order = np.lexsort((name, row))
    row, name = row[order], name[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (name[1:] != name[:-1]))[:len(row)])
    return name[new], np.diff(np.append(new, len(row))), row[new]


def signatures(name: np.ndarray, count: np.ndarray, row: np.ndarray, rows: int, size: int) -> np.ndarray:
    """The time of the earliest point in each of ``size`` slots for every row (infinite for rows without shingles)."""
    levels = [(0, 1)]  # the counts over low up to high share a process
    while levels[-1][1] < (count.max() if len(count) else 1):
        levels.append((levels[-1][1], 2 * levels[-1][1]))
    state, low, wide, most, at = [], [], [], [], []
    for k, (a, b) in enumerate(levels):
        some = count > a
        state.append(finish(name[some] + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))))
        low.append(np.full(len(state[-1]), a))
        wide.append(np.full(len(state[-1]), b - a))
        most.append(count[some])
        at.append(row[some])
    state, low, wide, most, at = map(np.concatenate, (state, low, wide, most, at))
    time = np.zeros(len(state))
    first = np.full(rows * size, np.inf)
    while len(state):
        state = finish(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) / (1 << 53)) / wide
        draw = finish(state ^ np.uint64(0xD1B54A32D192ED03))
        slot = (draw >> np.uint64(40)) % np.uint64(size)
        covered = low + 1 + ((draw & np.uint64(0xFFFFFFFF)) * wide.astype(np.uint64) >> np.uint64(32)).astype(int) <= most
        np.minimum.at(first, at[covered] * size + slot[covered].astype(int), time[covered])
        alive = time < first.reshape(rows, size).max(1)[at]
        state, time, low, wide, most, at = (x[alive] for x in (state, time, low, wide, most, at))
    return first.reshape(rows, size)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for a, b in slices(offsets):
            name, count, row = shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            first = signatures(name, count, row, b - a, BANDS * BAND)
            some = np.isfinite(first[:, 0])
            bands = np.arange(BANDS, dtype=np.uint64) + np.zeros((b - a, 1), np.uint64)
            for k in range(BAND):
                bands = finish(bands * np.uint64(31) + first[:, k::BAND].copy().view(np.uint64))
            # Equal multisets: two sums over mixed (shingle, count) pairs, 128 bits.
            mixed = finish(name ^ finish(count.astype(np.uint64)))
            sums = np.zeros((2, b - a), np.uint64)
            np.add.at(sums[0], row, mixed)
            np.add.at(sums[1], row, finish(mixed + np.uint64(7)))
            flat = pa.array(bands[some].astype(np.int64, casting="unsafe").ravel() if some.any() else [], pa.int64())
            lists = pa.ListArray.from_arrays(np.arange(0, some.sum() * BANDS + 1, BANDS, dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(a, b - a).filter(pa.array(some)), pa.array(sums[0][some].view(np.int64)),
                 pa.array(sums[1][some].view(np.int64)), lists], ["id", "bag1", "bag2", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for a, b in slices(offsets):
            name, count, row = shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            at = np.searchsorted(row, np.arange(b - a + 1))
            bags = [np.concatenate([name[x:y], count[x:y].astype(np.uint64)]).tobytes() for x, y in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), pa.array(bags, pa.binary())],
                                             ["id", "bag"])


def similarity(x: bytes, y: bytes) -> float:
    """Weighted Jaccard similarity of two packed multisets."""
    (a, n), (b, m) = (np.frombuffer(v, np.uint64).reshape(2, -1) for v in (x, y))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = int(np.minimum(n[i], m[j]).sum())
    return both / (int(n.sum()) + int(m.sum()) - both)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [similarity(x.as_py(), y.as_py()) >= THRESHOLD for x, y in zip(batch.column("bag_a"), batch.column("bag_b"))]
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(near, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])


def _links(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The ``pairs`` (a written table) whose texts are similar enough, judged on their whole multisets."""
    tasks = ceil(pairs.count() / TASK_PAIRS) or 1
    both = (pairs.join(bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a")), "a")
                 .join(bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b")), "b"))
    return materialize(both.select("a", "b", "bag_a", "bag_b").coalesce(tasks).mapInArrow(_compared, "a long, b long"), "text-links")


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of a text, its repetitions told apart by their number, with the count of all."""
    for batch in batches:
        for i, component, bag in zip(*(batch.column(c).to_pylist() for c in ("id", "component", "bag"))):
            name, count = np.frombuffer(bag, np.uint64).reshape(2, -1)
            ends = np.cumsum(count.astype(np.int64))
            turn = np.arange(ends[-1]) - np.repeat(ends - count.astype(np.int64), count.astype(np.int64))
            element = finish(np.repeat(name, count.astype(np.int64)) ^ finish(turn.astype(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(element), x)) for x in (i, component, len(element))]
                                             + [pa.array(element.view(np.int64))], ["id", "component", "total", "element"])


def _candidates(texts: DataFrame, bags: DataFrame) -> DataFrame:
    """All pairs of ``texts`` in different components that can be similar enough, as ``a`` and the smaller ``b``.

    The shingles of all texts are put in one order, rare ones first. Two texts
    share no more shingles than either has from their first common one on, so a
    pair meets at that shingle or cannot reach the threshold. Of two components
    that meet at a shingle, one at least is not the largest there, so only the
    texts outside the largest are joined with the others.
    """
    elements = materialize(bags.join(texts, "id").mapInArrow(_elements, "id long, component long, total long, element long"), "text-shingles")
    # A shingle that stays within one component still counts in the order, but no pair meets there.
    common = elements.groupBy("element").agg(F.count("*").alias("texts")).where("texts > 1")
    order = Window.partitionBy("id").orderBy(F.desc("texts"), F.desc("element"))
    listed = elements.join(common, "element").withColumn("left", F.row_number().over(order))
    listed = materialize(listed.where(F.col("left") >= F.col("total") * THRESHOLD - 1e-6).drop("texts"), "rare-shingles")
    largest = (listed.groupBy("element", "component").agg(F.count("*").alias("texts")).groupBy("element")
                     .agg(F.max_by("component", F.struct("texts", "component")).alias("largest"), F.count("*").alias("components"))
                     .where("components > 1").drop("components"))
    meeting = materialize(listed.join(largest, "element"), "meeting-shingles")
    outside = meeting.where("component != largest").select(
        "element", F.col("id").alias("b"), F.col("component").alias("other"), F.col("total").alias("total_b"), F.col("left").alias("left_b"))
    enough = F.least("left", "left_b") * (1 + THRESHOLD) >= (F.col("total") + F.col("total_b")) * THRESHOLD - 1e-6
    pairs = meeting.join(outside, "element").where((F.col("component") != F.col("other")) & enough)
    return pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()


def _grouped(members: DataFrame, bags: DataFrame) -> DataFrame:
    """Components of the similar texts among ``members`` (``band``, ``id``, ``size`` of the band), as ``a`` and its smallest ``b``.

    Each round compares the texts of a band with picked ones in other
    components. A band leaves once it holds one component or once all its
    texts were picked. What is left after ``PICKED`` picks for each band is
    compared in full, as far as rare shingles allow a link.
    """
    found = members.sparkSession.createDataFrame([], "a long, b long")
    picks = 1
    while True:
        placed = members.join(found.withColumnRenamed("a", "id"), "id", "left").select(
            "band", "id", "size", F.coalesce("b", "id").alias("component"))
        if picks > 1:
            split = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
            placed = materialize(placed.join(split.where("least < most").select("band"), "band"), "text-components")
        if picks > PICKED:
            rest = _candidates(placed.select("id", "component").distinct(), bags)
            return found.unionByName(_links(materialize(rest, "text-pairs"), bags))
        # The limit applies inside each task first, so no band is gathered whole.
        order = Window.partitionBy("band").orderBy(F.xxhash64("id", F.lit(picks)), "id")
        picked = placed.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= picks).select(
            "band", F.col("id").alias("b"), F.col("component").alias("other"))
        pairs = placed.join(picked, "band").where("component != other").select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b"))
        tasks = ceil(placed.count() * picks / TASK_ROWS) or 1
        links = _links(materialize(pairs.distinct().coalesce(tasks), "text-pairs"), bags)
        if not links.isEmpty():
            found = connected_components(found.unionByName(links)).select(F.col("node").alias("a"), F.col("component").alias("b"))
        members = placed.where(F.col("size") > picks).select("band", "id", "size")
        if members.isEmpty():
            return found
        picks *= GROWTH


def near_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key`` and ``class_id``, the smallest key among the texts linked with it, for every row.

    Texts without words (null, empty, white space) are alone, as are rows
    whose key is null. Rows that repeat a key share its class, which joins the
    texts under that key. Keys must be integers.
    """
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    signed = materialize(texts.mapInArrow(_signed, "id long, bag1 long, bag2 long, bands array<long>"), "text-signatures")
    # Written first, so that adaptive execution can split a large group of copies in the join.
    distinct = materialize(signed.groupBy("bag1", "bag2").agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands")),
                           "distinct-texts")
    same = signed.join(distinct.select("bag1", "bag2", "first"), ["bag1", "bag2"]).where("id != first").select(
        F.col("id").alias("a"), F.col("first").alias("b"))
    banded = distinct.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    shared = materialize(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "shared-bands")
    members = materialize(banded.join(shared, "band"), "text-bands")
    bags = materialize(texts.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(_bags, "id long, bag binary"), "text-bags")
    links = _grouped(members, bags).unionByName(materialize(same, "text-copies"))
    classes = connected_components(links)
    return (docs.select(F.col(f"`{key}`").alias("key")).join(classes.withColumnRenamed("node", "key"), "key", "left")
                .select(F.col("key").alias(key), F.coalesce("component", "key").alias("class_id")))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The input's rows and columns without the texts whose class has a smaller key.

    Rows whose key is null stay. Rows that repeat a kept key with the same text
    all stay; drop exact copies first.
    """
    classes = near_classes(docs, key, text)
    dropped = classes.where(F.col("class_id") != F.col(key)).select(F.col(key).alias("key")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{key}`").alias("key"))
    return rows.join(dropped, "key", "left_anti").select("row.*")
