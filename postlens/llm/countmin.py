"""A count-min sketch over all chunks of documents, kept by value range.

Each chunk marks two cells for every hash it holds. Merged over all chunks,
the cells overestimate in how many chunks a hash occurs, and each chunk learns
which of its hashes seem to occur elsewhere. None that does is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.exchange import bucket_edges

CELL_BITS = 24  # cells in each row of a bucket's sketch, about four for each word window


def _cells(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each window in its bucket; the first kind rises with the sorted hashes."""
    part = (values >> np.uint64(32)) * np.uint64(buckets) & np.uint64(0xFFFFFFFF)
    return part >> np.uint64(32 - CELL_BITS), values & np.uint64((1 << CELL_BITS) - 1)


def _deltas(cells: np.ndarray) -> bytes:
    """Sorted distinct cells as differences, in two bytes each where they fit."""
    steps = np.diff(cells, prepend=np.uint64(0))
    return steps.astype(np.uint16 if not len(steps) or steps.max() < 1 << 16 else np.uint32).tobytes()


def _cells_back(packed: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint16 if len(packed) == 2 * count else np.uint32), dtype=np.int64)


def sketch(values_of: Callable[[pa.ChunkedArray], np.ndarray], buckets: int):
    """A chunk's part of the sketch, from the hashes that ``values_of`` finds in its texts: one row for each bucket."""
    def run(chunk: pa.Table) -> pa.Table:
        values = np.unique(values_of(chunk["text"]))
        edges, out = bucket_edges(values, buckets), []
        for k in range(buckets):
            rows = [np.unique(c) for c in _cells(values[edges[k]:edges[k + 1]], buckets)]
            if len(rows[0]):
                out.append((k, *map(len, rows), *map(_deltas, rows)))
        k, n1, n2, row1, row2 = zip(*out) if out else [()] * 5
        return pa.table({"chunk": pa.array([chunk["chunk"][0].as_py()] * len(out), pa.int32()), "bucket": pa.array(k, pa.int32()),
                         "n1": pa.array(n1, pa.int32()), "n2": pa.array(n2, pa.int32()),
                         "row1": pa.array(row1, pa.binary()), "row2": pa.array(row2, pa.binary())})
    return run


def merge(parts: pa.Table) -> pa.Table:
    """Tell each chunk which of its cells another chunk marks too, one bit for each cell."""
    out = {"chunk": parts["chunk"], "bucket": parts["bucket"]}
    for row, n in (("row1", "n1"), ("row2", "n2")):
        once, again = np.zeros(1 << CELL_BITS, bool), np.zeros(1 << CELL_BITS, bool)
        sketches = list(zip(parts[row].to_pylist(), parts[n].to_pylist()))
        for cells in sketches:
            cells = _cells_back(*cells)
            again[cells] |= once[cells]
            once[cells] = True
        out[row] = pa.array([np.packbits(again[_cells_back(*cells)]).tobytes() for cells in sketches], pa.binary())
    return pa.table(out)


def seen_elsewhere(values: np.ndarray, marks: pa.Table, buckets: int) -> np.ndarray:
    """Which of a chunk's sorted distinct hashes have both cells marked by another chunk."""
    edges, seen = bucket_edges(values, buckets), np.zeros(len(values), bool)
    for k, *rows in zip(*(marks[c].to_pylist() for c in ("bucket", "row1", "row2"))):
        part, hit = slice(edges[k], edges[k + 1]), True
        for cells, bits in zip(_cells(values[part], buckets), rows):
            distinct, at = np.unique(cells, return_inverse=True)
            hit = hit & np.unpackbits(np.frombuffer(bits, np.uint8), count=len(distinct)).astype(bool)[at]
        seen[part] = hit
    return seen


def marks_of(chunks, values_of: Callable[[pa.ChunkedArray], np.ndarray], buckets: int) -> DataFrame:
    """The merged marks for each of the grouped ``chunks``, one row for each bucket."""
    parts = chunks.applyInArrow(sketch(values_of, buckets), "chunk int, bucket int, n1 int, n2 int, row1 binary, row2 binary")
    return parts.groupBy("bucket").applyInArrow(merge, "chunk int, bucket int, row1 binary, row2 binary")
