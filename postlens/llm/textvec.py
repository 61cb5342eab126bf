"""Whole batches of texts as byte arrays: word boundaries and 64-bit hashes without a Python loop per text.

An Arrow string column is one byte buffer plus offsets, so numpy can find the
words of many texts at once. A span's hash is a polynomial in its bytes modulo
2**64, read from prefix sums: the hash of any span costs one subtraction and
one product, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = " \t\n\x0b\f\r"
SLICE_BYTES = 1 << 18  # texts are worked on in slices of about so many bytes, to fit the processor cache

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[ord(c) for c in WHITESPACE]] = True


def finish(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_values(seed: int = 0) -> np.ndarray:
    """A pseudo-random 64-bit value for each byte."""
    return finish(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


BYTE_VALUES = byte_values()
#: The same values with A-Z taken as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; short tables are kept for reuse."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        kept = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = kept
    return kept[:n]


class Hasher:
    """Hashes of any spans of one sequence, from prefix sums of its elements' 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.total[1:])
        self.shift = powers(_INVERSE, len(values) + 1)

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Enough to tell whether spans are equal; not evenly spread."""
        return (self.total[ends] - self.total[starts]) * self.shift[starts]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return finish(self.raw(starts, ends))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the offset where each begins, with the end last."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with up to ``limit`` bytes of text each; a longer text gets its own range."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


class Words:
    """The words of a slice of texts: runs of bytes that are not white space; none crosses a text's end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        solid = ~IS_SPACE[data]
        after, before = np.append(solid, False), np.append(False, solid)
        self.data = data
        self.starts = np.flatnonzero(after & (edge | ~before))
        self.ends = np.flatnonzero(before & (edge | ~after))
        #: The number of the first word of each text, with the count of all words last.
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        return Hasher(values[self.data]).spans(self.starts, self.ends)


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row number of each element, given where each row's elements begin (and the end)."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
