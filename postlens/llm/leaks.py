"""Find benchmark items in documents by a prefix-filtered join of word shingles.

An item is looked for window by window: ten consecutive words, or the whole
item if it is shorter. A window occurs in a document only if all its five-word
shingles do, next to each other. So the join needs one token of each window,
its rarest shingle. Shingles of the benchmark fill a bitmap of fixed size;
one pass over the documents keeps those that hit it in runs long enough for a
window. Their counts order the shingles by rarity. Documents and windows then
meet at the rarest shingle only, positions rule out windows that would not fit,
and the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.textvec import Hasher, Words, slices, text_buffer
from postlens.sinks.tables import materialize

WINDOW = 10
SHINGLE = 5
MAP_BITS = 26  # the bitmap takes 8 MB whatever the size of the benchmark; a full one only lets more rows through
BLOCK = 1 << 15  # bits in each value of Spark's bitmap aggregates

#: Digits, a-z and all bytes of non-ASCII characters stay, A-Z become a-z, the rest parts words.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = 32


class _Text:
    """The folded words of a slice of texts, with the hash of any run of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.words = Words(FOLDED[data], offsets)
        self.first = self.words.first
        self.hasher = Hasher(self.words.hashes())

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The row and first word of each run of ``size`` words."""
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        row = np.repeat(np.arange(len(counts)), counts)
        return row, np.arange(len(row)) + (self.first[:-1] - np.cumsum(counts) + counts)[row]

    def hashes(self, start: np.ndarray, size: int) -> np.ndarray:
        return self.hasher.spans(start, start + size).view(np.int64)

    def joined(self, start: int, end: int) -> str:
        """Words ``start`` to ``end`` with single spaces between them."""
        if start == end:
            return ""
        return b" ".join(self.words.data[self.words.starts[start]:self.words.ends[end - 1]].tobytes().split()).decode("utf-8", "replace")


def _texts(column: pa.Array) -> Iterator[tuple[int, int, _Text]]:
    data, offsets = text_buffer(column)
    for a, b in slices(offsets):
        yield a, b, _Text(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


def _windows(size: int):
    """Each window of the items with the hashes of its shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, text in _texts(batch.column(1)):
                out, counts = [], np.diff(text.first)
                for length in np.unique(np.minimum(counts, size)[counts > 0]).tolist():
                    rows, starts = text.runs(length)
                    fits = np.minimum(counts[rows], size) == length
                    part = min(length, SHINGLE)
                    shingles = [text.hashes(starts[fits] + i, part) for i in range(length - part + 1)]
                    out += zip(rows[fits] + a, [text.joined(s, s + length) for s in starts[fits].tolist()],
                               [length] * int(fits.sum()), np.column_stack(shingles).tolist())
                at, words, length, shingles = zip(*out) if out else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(words, pa.string()), pa.array(length, pa.int32()),
                     pa.array(shingles, pa.list_(pa.int64()))], ["item", "window", "length", "shingles"])
    return run


def _long_runs(hit: np.ndarray, row: np.ndarray, least: int) -> np.ndarray:
    """The positions of ``hit`` that lie in runs of ``least`` or more inside one row."""
    at = np.flatnonzero(hit)
    if not len(at):
        return at
    edge = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(row[at]) > 0)))
    size = np.diff(np.append(edge, len(at)))
    return at[np.repeat(size >= least, size)]


FOUND = "array<struct<shingle:long,place:int,before:int,around:string>>"


def _passages(bitmap, lengths: list[int], size: int):
    """Each document's words counted, and the benchmark shingles that could belong to a window with the words around them."""
    needs = {}
    for length in lengths:  # how many shingles in a row the shortest window with shingles of this size has
        part = min(length, SHINGLE)
        needs[part] = min(needs.get(part, size), length - part + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bitmap.value
        for batch in batches:
            for a, b, text in _texts(batch.column(1)):
                rows, found = [np.zeros(0, np.int64)], []
                for part, least in needs.items():
                    row, start = text.runs(part)
                    hashes = text.hashes(start, part)
                    bit = hashes.view(np.uint64) >> np.uint64(64 - MAP_BITS)
                    at = _long_runs(known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1, row, least)
                    row, start = row[at], start[at]
                    reach = size - part if part == SHINGLE else 0
                    low, high = np.maximum(start - reach, text.first[row]), np.minimum(start + part + reach, text.first[row + 1])
                    rows.append(row)
                    found += zip(hashes[at].tolist(), (start - text.first[row]).tolist(), (start - low).tolist(),
                                 map(text.joined, low.tolist(), high.tolist()))
                rows = np.concatenate(rows)
                order = np.argsort(rows, kind="stable")
                shingle, place, before, around = zip(*[found[i] for i in order]) if found else [()] * 4
                fields = pa.StructArray.from_arrays([pa.array(shingle, pa.int64()), pa.array(place, pa.int32()), pa.array(before, pa.int32()),
                                                     pa.array(around, pa.string())], ["shingle", "place", "before", "around"])
                ends = np.searchsorted(rows[order], np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(text.first), pa.int64()),
                                                  pa.ListArray.from_arrays(pa.array(ends), fields)], ["doc", "n_words", "found"])
    return run


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """One bit for each leading part of a hash that occurs; at most 8 MB reach the driver."""
    bit = F.shiftrightunsigned("shingle", 64 - MAP_BITS) + 1  # the aggregates count from 1
    parts = shingles.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for block, bits in parts.toLocalIterator():
        bitmap[(block - 1) * BLOCK // 8:][:len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _occurrences(found: DataFrame, windows: DataFrame) -> DataFrame:
    """Columns ``row``, ``start``, ``end`` and ``window_id`` for each place where a window occurs."""
    counts = found.groupBy("shingle").agg(F.count("*").alias("n"))
    tokens = windows.select("window_id", F.size("shingles").alias("needed"), F.posexplode("shingles").alias("offset", "shingle"))
    rarest = tokens.join(counts, "shingle").groupBy("window_id", "needed").agg(
        F.count("*").alias("held"), F.min(F.struct("n", "offset", "shingle")).alias("rarest")).where("held = needed")
    prefix = rarest.select("window_id", "rarest.shingle", "rarest.offset").join(windows.select("window_id", "window", "length"), "window_id")
    fits = (F.col("before") >= F.col("offset")) & (F.col("place") - F.col("offset") + F.col("length") <= F.col("n_words"))
    words = F.slice(F.split("around", " "), F.col("before") - F.col("offset") + 1, F.col("length"))
    met = found.join(prefix, "shingle").where(fits).where(F.array_join(words, " ") == F.col("window"))
    start = F.col("place") - F.col("offset")
    return met.select("row", start.alias("start"), (start + F.col("length")).alias("end"), "window_id")


def _spans(places: DataFrame) -> DataFrame:
    """Columns ``row`` and ``spans``: the maximal runs of words that any occurrence covers."""
    order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = places.select("row", "start", "end", F.when(F.col("start") <= reached, 0).otherwise(1).alias("new"))
    runs = marked.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def find_items(docs: DataFrame, items: DataFrame, size: int = WINDOW, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Columns ``key``, ``n_words``, ``spans`` and ``items`` for every row of ``docs``.

    A word is a run of digits, letters a-z (A-Z are lower-cased) and non-ASCII
    characters. ``spans`` lists the word ranges (``start``, ``end`` excluded)
    that windows of ``size`` words of any item cover; an item with fewer words
    is one window. ``items`` lists the keys of the items found, in order.

    Null and empty texts have no words and no windows; both lists are then
    empty. Rows with equal keys are judged each on its own text. An item
    without a key marks words but is not listed.
    """
    spark = docs.sparkSession
    item = items.select(F.col(f"`{item_key}`").alias("item"), F.col(f"`{item_text}`").alias("text"))
    item_type, key_type = item.schema["item"].dataType.simpleString(), docs.schema[key].dataType.simpleString()
    held = materialize(item.mapInArrow(_windows(size), f"item {item_type}, window string, length int, shingles array<long>"), "item-windows")
    windows = held.groupBy("window").agg(F.first("length").alias("length"), F.first("shingles").alias("shingles"))
    windows = materialize(windows.withColumn("window_id", F.monotonically_increasing_id()), "distinct-windows")
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # at most ``size`` values
    bitmap = spark.sparkContext.broadcast(_bitmap(windows.select(F.explode("shingles").alias("shingle"))))
    rows = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    scanned = rows.mapInArrow(_passages(bitmap, lengths, size), f"doc {key_type}, n_words long, found {FOUND}")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "benchmark-passages")

    places = materialize(_occurrences(scanned.select("row", "n_words", F.inline("found")), windows), "benchmark-places")
    holders = held.select("item", "window").join(windows.select("window", "window_id"), "window").select("item", "window_id").distinct()
    items_of = places.select("row", "window_id").distinct().join(holders, "window_id").groupBy("row").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    out = scanned.select("row", "doc", "n_words").join(_spans(places), "row", "left").join(items_of, "row", "left")
    none = {c: F.array().cast(t.dataType) for c, t in (("spans", out.schema["spans"]), ("items", out.schema["items"]))}
    return out.select(F.col("doc").alias(key), "n_words", *[F.coalesce(c, empty).alias(c) for c, empty in none.items()])
