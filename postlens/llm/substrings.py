"""Remove passages that an earlier document already holds, with a count-min prefilter.

A window is 13 consecutive words. Every chunk of documents marks the cells of
its windows in a sketch with two rows; the sketches of all chunks are merged,
range by range, and overestimate in how many chunks a window occurs. Only
windows that seem to occur in several chunks go to a second pass, which groups
them exactly and finds the smallest document key that holds each. A window
that truly recurs is never missed. Windows that recur inside one chunk are
settled there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.countmin import marks_of, seen_elsewhere
from postlens.llm.exchange import bucket_count, bucket_edges, chunked, ids_of, text_bytes, unpack
from postlens.llm.textvec import Hasher, Words, slices, text_buffer

WINDOW = 13


def _windows(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every window."""
    data, offsets = text_buffer(texts)
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in slices(offsets):
        words = Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        counts = np.maximum(np.diff(words.first) - size + 1, 0)
        row = np.repeat(np.arange(b - a), counts)
        start = np.arange(len(row)) + (words.first[:-1] - np.cumsum(counts) + counts)[row]
        hashes.append(Hasher(words.hashes()).spans(start, start + size))
        rows.append(row + a)
    return np.concatenate(hashes), np.concatenate(rows)


def _candidates(size: int, buckets: int):
    """The windows of a chunk whose cells are both marked elsewhere, with the first document that holds each."""
    def run(chunk: pa.Table, marks: pa.Table) -> pa.Table:
        out = []
        if len(chunk) and len(marks):
            values, rows = _windows(chunk["text"], size)
            ids = ids_of(chunk["id"])[rows]
            order = np.lexsort((ids, values))
            values, ids = values[order], ids[order]
            new = np.append(True, values[1:] != values[:-1])
            values, ids = values[new], ids[new]
            seen = seen_elsewhere(values, marks, buckets)
            values, ids = values[seen], ids[seen]
            edges = bucket_edges(values, buckets)
            out = [(k, values[a:b].tobytes(), ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        k, values, ids = zip(*out) if out else [()] * 3
        at = chunk["chunk"][0].as_py() if out else None
        return pa.table({"chunk": pa.array([at] * len(out), pa.int32()), "bucket": pa.array(k, pa.int32()),
                         "hashes": pa.array(values, pa.binary()), "ids": pa.array(ids, pa.binary())})
    return run


def _first_holders(parts: pa.Table) -> pa.Table:
    """Tell each chunk which of its windows occur under a smaller key in another."""
    hashes, ids = unpack(parts["hashes"]), unpack(parts["ids"], np.int64)
    values, at = np.unique(np.concatenate(hashes), return_inverse=True)
    least = np.full(len(values), np.iinfo(np.int64).max)
    own = np.concatenate(ids)
    np.minimum.at(least, at, own)
    earlier = np.split(least[at] < own, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"chunk": parts["chunk"], "hashes": pa.array([h[e].tobytes() for h, e in zip(hashes, earlier)], pa.binary())})


def _strip(size: int):
    def run(chunk: pa.Table, repeated: pa.Table) -> pa.Table:
        if not len(chunk):
            return pa.table({"id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                             "n_removed": pa.array([], pa.int64()), "kept": pa.array([], pa.large_string())})
        values, rows = _windows(chunk["text"], size)
        ids = ids_of(chunk["id"])[rows]
        gone = np.isin(values, np.concatenate([np.zeros(0, np.uint64), *unpack(repeated["hashes"])]))
        order = np.lexsort((ids, values))
        new = np.append(True, values[order][1:] != values[order][:-1])[:len(order)]
        first = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else ids
        gone[order] |= ids[order] > first
        return _without(chunk, gone, rows, size)
    return run


def _without(chunk: pa.Table, gone: np.ndarray, rows: np.ndarray, size: int) -> pa.Table:
    """The texts of a chunk without the words that the windows marked in ``gone`` cover."""
    data, offsets = text_buffer(chunk["text"])
    n_words, n_removed, kept = [], [], []
    for a, b in slices(offsets):
        words = Words(np.append(data[offsets[a]:offsets[b]], np.uint8(32)), offsets[a:b + 1] - offsets[a])
        counts = np.diff(words.first)
        lo, hi = np.searchsorted(rows, (a, b))
        row = rows[lo:hi] - a
        begun = np.maximum(counts - size + 1, 0)
        start = (np.arange(hi - lo) + (words.first[:-1] - np.cumsum(begun) + begun)[row])[gone[lo:hi]]
        edge = np.zeros(len(words.starts) + 1, np.int64)
        edge[start] += 1
        np.add.at(edge, start + size, -1)
        stay = np.cumsum(edge)[:-1] == 0
        row = np.repeat(np.arange(b - a), counts)[stay]
        begin, length = words.starts[stay], words.ends[stay] - words.starts[stay] + 1
        text = words.data[np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())].copy()
        ends = np.cumsum(length)
        text[ends - 1] = 32
        left = np.bincount(row, minlength=b - a)
        inner = np.ones(len(text), bool)
        inner[ends[np.cumsum(left)[left > 0] - 1] - 1] = False  # no space after a text's last word
        size_of = np.bincount(row, length, b - a).astype(np.int64) - (left > 0)
        buffers = [None, pa.py_buffer(np.append(0, np.cumsum(size_of)).astype(np.int64)), pa.py_buffer(text[inner])]
        kept.append(pa.LargeStringArray.from_buffers(b - a, buffers[1], buffers[2]))
        n_words.append(counts)
        n_removed.append(counts - left)
    return pa.table({"id": chunk["id"], "n_words": np.concatenate(n_words), "n_removed": np.concatenate(n_removed),
                     "kept": pa.chunked_array(kept, pa.large_string()).combine_chunks().cast(pa.string())})


def strip_repeated(docs: DataFrame, size: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by single spaces) for every row.

    A word goes if a window of ``size`` words that covers it also begins in a
    row with a smaller key; windows are judged on the input, not on what is
    left. Null texts have no words. Rows with equal keys do not strip each
    other; a null key counts as the largest. Keys must be integers.
    """
    total = text_bytes(docs, text)
    buckets = bucket_count(total)
    chunks = chunked(docs, total, key, text).groupBy("chunk")
    marks = marks_of(chunks, lambda texts: _windows(texts, size)[0], buckets)
    likely = chunks.cogroup(marks.groupBy("chunk")).applyInArrow(
        _candidates(size, buckets), "chunk int, bucket int, hashes binary, ids binary")
    earlier = likely.groupBy("bucket").applyInArrow(_first_holders, "chunk int, hashes binary")
    out = chunks.cogroup(earlier.groupBy("chunk")).applyInArrow(
        _strip(size), "id long, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("id", key)
