"""Compare what all documents hold without moving a row for every word or window.

Documents are dealt into chunks of a few megabytes by a hash of their key. A
chunk sends each value range (a bucket) one packed row with the values it
holds; the bucket compares the rows of all chunks and answers each with one
packed row. So the number of rows follows the input and a value that a third
of all documents hold costs one entry for each chunk.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20    # text in a chunk
BUCKET_BYTES = 24 << 20  # text whose values meet in a bucket


def text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(F.octet_length(f"`{text}`"))).first()[0] or 0


def chunked(docs: DataFrame, total: int, key: str, text: str) -> DataFrame:
    """Columns ``id`` (long), ``text`` and ``chunk`` for documents with ``total`` bytes of text."""
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(ceil(total / CHUNK_BYTES) or 1)).cast("int"))


def bucket_count(total: int) -> int:
    return ceil(total / BUCKET_BYTES) or 1


def bucket_edges(sorted_values: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's values begin among sorted 64-bit hashes, with the end last."""
    return np.searchsorted(bucket_of(sorted_values, buckets), np.arange(buckets + 1))


def bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def ids_of(column: pa.ChunkedArray) -> np.ndarray:
    """Keys as numbers; null keys come after all others."""
    return column.fill_null(np.iinfo(np.int64).max).to_numpy()


def unpack(column: pa.ChunkedArray, kind=np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(v, kind) for v in column.to_pylist()]
