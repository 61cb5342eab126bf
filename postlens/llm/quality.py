"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-proximal updates.

Each word counts as itself and as its shape (letter case, marks and digits,
last mark, whether it repeats the word before), so that unseen words still
say something. Runs of one to three shapes and single words are hashed to
slots of one weight table of fixed size. A score is a sparse dot product.

Training takes a bounded number of labelled texts, chosen by a hash of their
key. Every task runs the updates over its own share, starting from the weights
averaged over all tasks after the round before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.llm.textvec import Words, finish, rows_of, slices, text_buffer
from postlens.sinks.tables import materialize

SLOTS = 1 << 18
TRAINED_ON = 20_000  # labelled texts at most
SHARE = 2_500        # labelled texts that one task trains on
ROUNDS = 6
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.001, 0.01

_KINDS = np.zeros(256, np.int64)       # packed counters: upper case, lower case, digits, marks (16 bits each)
_KINDS[[c for c in range(33, 127)]] = 1 << 48
_KINDS[[c for c in range(48, 58)]] = 1 << 32
_KINDS[[c for c in range(97, 123)]] = 1 << 16
_KINDS[[c for c in range(65, 91)]] = 1


def _grade(n: np.ndarray) -> np.ndarray:
    return np.minimum(n, 2) + (n > 3)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot, value and row of every feature of a slice of texts; a row's values have length 1."""
    words = Words(data, offsets)
    names, rows = words.hashes(), rows_of(words.first)
    mark = np.zeros(len(names), bool)
    mark[words.first[:-1][np.diff(words.first) > 0]] = True  # the first word of each text
    kinds = [np.add.reduceat((_KINDS[data] >> shift) & 1, words.starts) if len(names) else np.zeros(0, np.int64)
             for shift in (0, 16, 32, 48)]
    last = data[words.ends - 1].astype(np.int64)
    last[_KINDS[last] != 1 << 48] = 0
    again = np.append(False, names[1:] == names[:-1])[:len(names)] & ~mark
    shape = last * 2 + again
    for n in kinds:
        shape = shape * 4 + _grade(n)
    shape = finish(shape.astype(np.uint64) + np.uint64(1))
    grams, at = [names, shape], [rows, rows]
    run = shape
    for n in (1, 2):
        run = finish(run[:-1] * np.uint64(31) + shape[n:])
        inside = rows[n:] == rows[:-n]
        grams.append(run[inside])
        at.append(rows[n:][inside])
        run = np.where(inside, run, 0).astype(np.uint64)
    slot = (np.concatenate(grams) & np.uint64(SLOTS - 1)).astype(np.int64)
    row = np.concatenate(at)
    pairs, count = np.unique(row * SLOTS + slot, return_counts=True)
    slot, row, value = pairs % SLOTS, pairs // SLOTS, np.log1p(count)
    norm = np.sqrt(np.bincount(row, value * value, len(offsets) - 1))
    return slot, value / norm[row], row


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_share(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One pass of FTRL-proximal updates over some texts; the last slot holds the bias."""
    squares = np.full(SLOTS + 1, 0.25)
    sums = -weights * ((BETA + np.sqrt(squares)) / ALPHA + L2) - np.sign(weights) * L1
    data, offsets = text_buffer(texts)
    for a, b in slices(offsets):
        slot, value, row = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        first = np.searchsorted(row, np.arange(b - a + 1))
        for i in range(b - a):
            at = np.append(slot[first[i]:first[i + 1]], SLOTS)
            x = np.append(value[first[i]:first[i + 1]], 1.0)
            z, n = sums[at], squares[at]
            w = np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))
            g = (_sigmoid(w @ x) - labels[a + i]) * x
            more = n + g * g
            sums[at] += g - (np.sqrt(more) - np.sqrt(n)) / ALPHA * w
            squares[at] = more
    shrunk = -(sums - np.sign(sums) * L1) / ((BETA + np.sqrt(squares)) / ALPHA + L2)
    return np.where(np.abs(sums) <= L1, 0, shrunk)


def _learner(weights: np.ndarray):
    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
        learnt = train_share(table["text"], table["label"].to_numpy(), weights)
        return pa.table({"n": [len(table)], "weights": [learnt.astype(np.float32).tobytes()]})
    return learn


def train(examples: DataFrame, limit: int = TRAINED_ON) -> np.ndarray:
    """Weights learnt from rows of ``key``, ``text`` and ``label`` (0 or 1; others are left out).

    Null texts count as empty. Without examples all weights are 0, which
    scores every text 0.5.
    """
    chosen = (examples.where("label in (0, 1)").select(F.xxhash64("key").alias("draw"), "text", "label")
                      .orderBy("draw", "text", "label").limit(limit))
    chosen = materialize(chosen, "labelled-texts")
    tasks = -(-chosen.count() // SHARE) or 1
    chosen = chosen.withColumn("share", F.pmod(F.hash("draw"), F.lit(tasks)))
    weights = np.zeros(SLOTS + 1)
    for _ in range(ROUNDS):
        shares = chosen.groupBy("share").applyInArrow(_learner(weights), "n long, weights binary").collect()
        if shares:
            weights = np.average([np.frombuffer(s.weights, np.float32) for s in shares], 0, [s.n for s in shares])
    return weights


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``doc`` (a struct of the columns in ``keep``, or of all) and ``score``, 0 to 1, of every whole text."""
    table = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    kept = docs.columns if keep is None else keep
    inside = kept.index(text) if text in kept else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = table.value
        for batch in batches:
            texts = batch.column(1) if inside is None else batch.column(0).field(inside)
            data, offsets = text_buffer(texts)
            out = np.full(batch.num_rows, float(w[SLOTS]))
            for a, b in slices(offsets):
                slot, value, row = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                out[a:b] += np.bincount(row, value * w[slot], b - a)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_sigmoid(out))], ["doc", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"),
                       *([F.col(f"`{text}`").alias("text")] if inside is None else []))
    return rows.mapInArrow(run, StructType([rows.schema["doc"]]).add("score", "double"))


def labelled(docs: DataFrame, labels: DataFrame, value: str, key: str = "doc_id", text: str = "text",
             chosen: Column | None = None) -> DataFrame:
    """Training rows for ``train``: the texts of ``docs`` whose key has a label; ``chosen`` limits the keys."""
    marks = labels.select(F.col(key).alias("key"), F.col(value).cast("int").alias("label")).where("label in (0, 1)")
    if chosen is not None:
        marks = marks.where(chosen)
    # The draw happens on the labels, so only texts that can be trained on are moved.
    marks = marks.orderBy(F.xxhash64("key"), "key", "label").limit(TRAINED_ON)
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(marks), "key")
