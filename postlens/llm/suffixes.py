"""Remove byte strings that an earlier document already holds, by sorting suffixes.

Sorting every suffix of the corpus would move each byte many times. Any 50
bytes contain a short string whose hash is the smallest among their short
strings (their anchor), and equal strings have equal anchors. So only suffixes
near anchors that recur are compared: a piece is the stretch of text whose
50-byte strings share one anchor occurrence. Pieces with the same anchor meet
in one place, first by their hashes alone. Equal pieces are folded; where an
anchor has different pieces, one text of each is fetched and their suffixes are
sorted by a mergesort that compares two suffixes through prefix
hashes: binary search finds how far they agree, and the next byte decides.
Neighbours that agree on 50 bytes are verified byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.countmin import marks_of, seen_elsewhere
from postlens.llm.exchange import bucket_count, bucket_edges, chunked, ids_of, text_bytes, unpack
from postlens.llm.textvec import BYTE_VALUES, Hasher, finish, slices, text_buffer

LENGTH = 50
ANCHOR = 32                       # bytes in an anchor
REACH = LENGTH - ANCHOR + 1       # anchors to choose from in a string, and strings in a piece at most
SORTED_AT_ONCE = 1 << 19          # suffixes, to bound memory
ALL = (1 << 32) - 1               # the bits of all strings in a piece


class Pieces:
    """The pieces of a chunk's texts: where each begins, how many strings it has, its hash, anchor and row."""

    def __init__(self, texts: pa.ChunkedArray):
        self.data, self.offsets = text_buffer(texts)
        found = [np.zeros((3, 0), np.int64)], [np.zeros((2, 0), np.uint64)]
        for a, b in slices(self.offsets):
            places, hashes = self._slice(self.data[self.offsets[a]:self.offsets[b]], self.offsets[a:b + 1] - self.offsets[a])
            found[0].append(places + np.array([[self.offsets[a]], [0], [a]]))
            found[1].append(hashes)
        self.start, self.count, self.row = np.concatenate(found[0], 1)
        self.anchor, self.hash = np.concatenate(found[1], 1)

    @staticmethod
    def _slice(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) < LENGTH:
            return np.zeros((3, 0), np.int64), np.zeros((2, 0), np.uint64)
        hasher = Hasher(BYTE_VALUES[data])
        at = np.arange(len(data) - ANCHOR + 1)
        low = np.uint64(0xFFFFFFFF)
        least = hasher.raw(slice(0, len(at)), slice(ANCHOR, None))
        least ^= least >> np.uint64(32)  # one round of mixing is enough to choose by
        least *= np.uint64(0xD1342543DE82EF95)
        least &= ~low
        least |= at.astype(np.uint64)  # the leftmost of equals
        width = 1
        while 2 * width <= REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(data) - LENGTH + 1], least[REACH - width:][:len(data) - LENGTH + 1])
        anchor = (least & low).astype(np.int64)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
        whole = np.arange(len(anchor)) + LENGTH <= offsets[1:][row]
        start = np.flatnonzero(whole)
        start = start[np.append(True, (anchor[start[1:]] != anchor[start[:-1]]) | (row[start[1:]] != row[start[:-1]]))[:len(start)]]
        closed = np.append(0, np.cumsum(whole))
        count = np.diff(np.append(closed[start], closed[-1]))
        # Anchors are the smallest by another mix of their bits, so their hashes spread evenly over the buckets.
        hashes = [finish(hasher.spans(anchor[start], anchor[start] + ANCHOR) + np.uint64(1)), hasher.spans(start, start + count + LENGTH - 1)]
        return np.stack([start, count, row[start]]), np.stack(hashes)


def _first_in_chunk(pieces: Pieces, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each distinct piece by key, and for every piece the smallest key that has it."""
    order = np.lexsort((ids, pieces.hash))
    new = np.append(True, pieces.hash[order][1:] != pieces.hash[order][:-1])[:len(order)]
    first = order[new]
    least = np.empty_like(ids)
    least[order] = ids[first][np.cumsum(new) - 1] if len(order) else ids
    return first, least


def _gather(texts: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    return texts[np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())]


def _packed(chunk: pa.Table, out: list[tuple], names: tuple[str, ...]) -> pa.Table:
    """Rows of a bucket number and packed columns, addressed from a chunk."""
    k, *packed = zip(*out) if out else [()] * (len(names) + 1)
    at = chunk["chunk"][0].as_py() if out else None
    return pa.table({"chunk": pa.array([at] * len(out), pa.int32()), "bucket": pa.array(k, pa.int32())}
                    | {c: pa.array(p, pa.binary()) for c, p in zip(names, packed)})


def _recurring(buckets: int):
    """The distinct pieces of a chunk whose anchor recurs in another chunk or document, with their first key."""
    def run(chunk: pa.Table, marks: pa.Table) -> pa.Table:
        out = []
        if len(chunk):
            pieces = Pieces(chunk["text"])
            ids = ids_of(chunk["id"])[pieces.row]
            first, _ = _first_in_chunk(pieces, ids)
            values, at = np.unique(pieces.anchor, return_inverse=True)
            least, most = np.full(len(values), len(chunk)), np.full(len(values), -1)
            np.minimum.at(least, at, pieces.row)
            np.maximum.at(most, at, pieces.row)
            first = first[(seen_elsewhere(values, marks, buckets) | (least < most))[at[first]]]
            first = first[np.argsort(pieces.anchor[first], kind="stable")]
            edges = bucket_edges(pieces.anchor[first], buckets)
            for k in np.flatnonzero(np.diff(edges)):
                i = first[edges[k]:edges[k + 1]]
                out.append((k, pieces.anchor[i].tobytes(), pieces.hash[i].tobytes(), ids[i].tobytes()))
        return _packed(chunk, out, ("anchors", "hashes", "ids"))
    return run


def _settle(parts: pa.Table) -> pa.Table:
    """Fold equal pieces: all strings of a later one go (``ALL``); the first is asked for (0) if its anchor has other pieces."""
    hashes = unpack(parts["hashes"])
    anchor, whole, ids = np.concatenate(unpack(parts["anchors"])), np.concatenate(hashes), np.concatenate(unpack(parts["ids"], np.int64))
    order = np.lexsort((ids, whole, anchor))
    anchor, sorted_ids = anchor[order], ids[order]
    next_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new = next_anchor | np.append(True, whole[order][1:] != whole[order][:-1])
    first = np.flatnonzero(new)
    later = sorted_ids > sorted_ids[first][np.cumsum(new) - 1]
    group = np.cumsum(next_anchor) - 1
    mixed = np.bincount(group, new)[group] > 1
    answer = np.empty(len(order), np.int64)
    answer[order] = np.where(later, ALL, np.where(mixed, 0, -1))
    out = [(h[x >= 0].tobytes(), x[x >= 0].astype(np.uint32).tobytes())
           for h, x in zip(hashes, np.split(answer, np.cumsum([len(h) for h in hashes])[:-1]))]
    h, bits = zip(*out)
    return pa.table({"chunk": parts["chunk"], "hashes": pa.array(h, pa.binary()), "bits": pa.array(bits, pa.binary())})


def _asked(buckets: int):
    """The text of the pieces that a chunk is asked for."""
    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        if len(chunk) and len(answers):
            hashes, bits = _answers(answers)
            pieces = Pieces(chunk["text"])
            ids = ids_of(chunk["id"])[pieces.row]
            first, _ = _first_in_chunk(pieces, ids)
            first = first[np.isin(pieces.hash[first], hashes[bits == 0])]
            first = first[np.argsort(pieces.anchor[first], kind="stable")]
            edges = bucket_edges(pieces.anchor[first], buckets)
            for k in np.flatnonzero(np.diff(edges)):
                i = first[edges[k]:edges[k + 1]]
                text = _gather(pieces.data, pieces.start[i], pieces.count[i] + LENGTH - 1)
                out.append((k, pieces.anchor[i].tobytes(), pieces.hash[i].tobytes(), ids[i].tobytes(),
                            pieces.count[i].astype(np.uint8).tobytes(), text.tobytes()))
        return _packed(chunk, out, ("anchors", "hashes", "ids", "counts", "texts"))
    return run


def _answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate([np.zeros(0, np.uint64), *unpack(table["hashes"])]),
            np.concatenate([np.zeros(0, np.uint32), *unpack(table["bits"], np.uint32)]))


def agreement(hasher: Hasher, a: np.ndarray, b: np.ndarray, most: int = LENGTH) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``most``: binary search on prefix hashes."""
    out = np.full(len(a), most)
    differ = np.flatnonzero(hasher.raw(a, a + most) != hasher.raw(b, b + most))
    a, b = a[differ], b[differ]
    low, high = np.zeros(len(a), np.int64), np.full(len(a), most - 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hasher.raw(a, a + middle) == hasher.raw(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    out[differ] = low
    return out


def sort_suffixes(text: np.ndarray, hasher: Hasher, starts: np.ndarray, most: int = LENGTH) -> np.ndarray:
    """``starts`` in the order of the ``most`` bytes that follow each; all of them must lie in ``text``."""
    head = np.zeros(len(starts), np.uint64)
    for k in range(8):
        head = head << np.uint64(8) | text[starts + k].astype(np.uint64)
    order = np.argsort(head, kind="stable")
    starts, head = starts[order], head[order]
    first = np.flatnonzero(np.append(True, head[1:] != head[:-1])[:len(head)])
    size = np.diff(np.append(first, len(starts)))
    group, size = np.repeat(first, size), np.repeat(size, size)
    width = 1
    while (live := np.flatnonzero(size > width)).size:  # runs of ``width`` in each group are sorted; merge pairs of them
        base, place = group[live], live - group[live]
        run = place // width
        other = (run ^ 1) * width
        low, high = np.zeros(len(live), np.int64), np.clip(size[live] - other, 0, width)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            own, met = starts[live[open_]], starts[base[open_] + other[open_] + middle]
            same = agreement(hasher, own, met, most)
            ended, same = same == most, np.minimum(same, most - 1)
            before = np.where(ended, run[open_] & 1 == 1, text[met + same] < text[own + same])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        target = base + (run // 2) * 2 * width + place - run * width + low
        starts[target] = starts[live]
        width *= 2
    return starts


def _first_keys(text: np.ndarray, start: np.ndarray, count: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every string of some pieces, in their order, the smallest key of a piece that holds it."""
    hasher = Hasher(BYTE_VALUES[text])
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    owner = np.zeros(len(text), np.int64)
    owner[at] = np.repeat(ids, count)
    place = np.zeros(len(text), np.int64)
    place[at] = np.arange(len(at))
    order = sort_suffixes(text, hasher, at)
    same = agreement(hasher, order[1:], order[:-1]) == LENGTH
    for k in range(LENGTH):  # a hash collision must not remove text
        same &= text[order[1:] + k] == text[order[:-1] + k]
    first = np.flatnonzero(np.append(True, ~same))
    out = np.empty(len(at), np.int64)
    out[place[order]] = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.append(first, len(order))))
    return out


def _compare(parts: pa.Table) -> pa.Table:
    """Tell each chunk which strings of the pieces it sent also begin under a smaller key, as one bit each."""
    hashes = unpack(parts["hashes"])
    anchor, ids = np.concatenate(unpack(parts["anchors"])), np.concatenate(unpack(parts["ids"], np.int64))
    count = np.concatenate(unpack(parts["counts"], np.uint8)).astype(np.int64)
    text, length = np.concatenate(unpack(parts["texts"], np.uint8)), count + LENGTH - 1
    start, bits = np.cumsum(length) - length, np.zeros(len(ids), np.uint32)
    order = np.argsort(anchor, kind="stable")
    strings, done = np.cumsum(count[order]), 0
    while done < len(order):  # some anchors at a time, each with all its pieces
        last = np.searchsorted(strings, (strings[done - 1] if done else 0) + SORTED_AT_ONCE)
        last = np.searchsorted(anchor[order], anchor[order[min(last, len(order) - 1)]], "right")
        i = order[done:last]
        first = _first_keys(_gather(text, start[i], length[i]), np.cumsum(length[i]) - length[i], count[i], ids[i])
        begin = np.cumsum(count[i]) - count[i]
        bit = np.arange(len(first)) - np.repeat(begin, count[i])
        bits[i] = np.add.reduceat(np.where(first < np.repeat(ids[i], count[i]), 1 << bit, 0), begin)
        done = last
    cut = np.split(bits, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"chunk": parts["chunk"], "hashes": pa.array([h[b > 0].tobytes() for h, b in zip(hashes, cut)], pa.binary()),
                     "bits": pa.array([b[b > 0].tobytes() for b in cut], pa.binary())})


def _cut(chunk: pa.Table, repeated: pa.Table) -> pa.Table:
    """The texts of a chunk without the bytes that repeated strings cover."""
    if not len(chunk):
        return pa.table({"id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()),
                         "n_spans": pa.array([], pa.int64()), "kept": pa.array([], pa.binary())})
    pieces = Pieces(chunk["text"])
    ids = ids_of(chunk["id"])[pieces.row]
    _, least = _first_in_chunk(pieces, ids)
    edge = np.zeros(len(pieces.data) + 1, np.int32)
    again = ids > least  # the whole piece is in an earlier document of this chunk
    np.add.at(edge, pieces.start[again], 1)
    np.add.at(edge, pieces.start[again] + pieces.count[again] + LENGTH - 1, -1)
    hashes, bits = _answers(repeated)
    hashes, bits = hashes[bits > 0], bits[bits > 0]
    if len(hashes):
        order = np.argsort(hashes)
        hashes, bits = hashes[order], bits[order]
        at = np.minimum(np.searchsorted(hashes, pieces.hash), len(hashes) - 1)
        found = np.flatnonzero((hashes[at] == pieces.hash) & ~again)
        valid = np.arange(REACH) < pieces.count[found][:, None]
        which, bit = np.nonzero((bits[at[found]][:, None] >> np.arange(REACH, dtype=np.uint32) & 1).astype(bool) & valid)
        start = pieces.start[found][which] + bit
        np.add.at(edge, start, 1)
        np.add.at(edge, start + LENGTH, -1)
    gone = np.cumsum(edge[:-1]) > 0
    begins = gone & ~np.append(False, gone[:-1])[:len(gone)]
    begins[pieces.offsets[:-1][np.diff(pieces.offsets) > 0]] |= gone[pieces.offsets[:-1][np.diff(pieces.offsets) > 0]]
    removed, spans = (np.append(0, np.cumsum(x))[pieces.offsets] for x in (gone, begins))
    size, removed = np.diff(pieces.offsets), np.diff(removed)
    left = pieces.data[~gone]
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chunk), [
        None, pa.py_buffer(np.append(0, np.cumsum(size - removed)).astype(np.int64)), pa.py_buffer(left)])
    return pa.table({"id": chunk["id"], "n_bytes": size, "n_removed": removed, "n_spans": np.diff(spans), "kept": kept.cast(pa.binary())})


def cut_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) for every row.

    A byte of the UTF-8 text goes if a 50-byte string that covers it also
    begins in a row with a smaller key; strings overlap freely, never cross
    texts and are judged on the input. ``kept`` is binary, as a cut may fall
    inside a character. Null texts are empty. Rows with equal keys do not cut
    each other; a null key counts as the largest. Keys must be integers.
    """
    total = text_bytes(docs, text)
    buckets = bucket_count(total)
    chunks = chunked(docs, total, key, text).groupBy("chunk")
    marks = marks_of(chunks, lambda texts: Pieces(texts).anchor, buckets)
    answer = "chunk int, hashes binary, bits binary"
    pieces = chunks.cogroup(marks.groupBy("chunk")).applyInArrow(
        _recurring(buckets), "chunk int, bucket int, anchors binary, hashes binary, ids binary")
    settled = pieces.groupBy("bucket").applyInArrow(_settle, answer)
    texts = chunks.cogroup(settled.groupBy("chunk")).applyInArrow(
        _asked(buckets), "chunk int, bucket int, anchors binary, hashes binary, ids binary, counts binary, texts binary")
    repeated = settled.unionByName(texts.groupBy("bucket").applyInArrow(_compare, answer))
    out = chunks.cogroup(repeated.groupBy("chunk")).applyInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", key)
