"""Byte-level BPE encoding in linear time by backtracking, and decoding from an offset table.

The encoder walks a piece of text from left to right. An Aho-Corasick
automaton names the longest vocabulary token that starts at each byte; it is
taken if the merge rules could leave it beside the token before it, else a
shorter prefix is tried, else the token before it is given back. The first
sequence that reaches the end is exactly what merging pair by pair gives.

Vocabulary and merges come from a tokenizer file in JSON form. Token ids are
returned packed, four little-endian bytes each, ready for token files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# How byte-level tokenizers split a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KEPT_PIECES = 400_000  # encoded pieces that a worker remembers


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Pieces(dict):
    """The packed ids of pieces, encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.clear()
        self[piece] = ids = self.encode(piece)
        return ids


class Codec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        byte = _byte_characters()
        vocab = {bytes(byte[c] for c in token).decode("latin-1"): i for token, i in spec["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [tuple(bytes(byte[c] for c in part).decode("latin-1") for part in m) for m in merges]
        # Tokens are numbered in merge order: 256 bytes first, then one per merge.
        self.text = [chr(b) for b in range(256)]
        self.number = {t: i for i, t in enumerate(self.text)}
        self.halves = [(i, i) for i in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair, whole = (self.number[left], self.number[right]), left + right
            if whole not in self.number:
                self.number[whole] = len(self.text)
                self.text.append(whole)
                self.halves.append(pair)
            self.merged[pair] = self.number[whole]
        self.packed = [np.uint32(vocab.get(t, 0)).tobytes() for t in self.text]
        self.words = ahocorasick.Automaton()
        for i, token in enumerate(self.text):
            self.words.add_word(token, i)
        self.words.make_automaton()
        self.beside: dict[tuple[int, int], bool] = {}
        self.pieces = Pieces(self.encode_piece)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        tokens = dict.fromkeys(range(max([*vocab.values(), *special.values()]) + 1), b"")
        tokens |= {i: t.encode("latin-1") for t, i in vocab.items()} | {i: t.encode() for t, i in special.items()}
        self.offsets = np.cumsum([0, *map(len, tokens.values())])
        self.bytes = np.frombuffer(b"".join(tokens.values()), np.uint8)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together leaves just these two."""
        known = self.beside.get((left, right))
        if known is None:
            self.beside[left, right] = known = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        # Undo merges from the latest to the earliest; the two may never have had a neighbour pair
        # that merges before the step which used up one of its sides.
        before = len(self.text)
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < before:
                return False
            if left < 256 and right < 256:
                return True
            # The side built by the later merge is opened; on equal merges the left one was built first.
            if left > right:
                before, left = left, self.halves[left][1]
            else:
                before, right = right + 1, self.halves[right][0]

    def encode_piece(self, piece: str) -> bytes:
        piece = piece.encode().decode("latin-1")
        if piece in self.number:
            return self.packed[self.number[piece]]
        size, longest = len(piece), [0] * len(piece)
        for end, token in self.words.iter(piece):  # later matches from the same start are longer
            longest[end + 1 - len(self.text[token])] = token
        taken, dead, at, token = [], set(), 0, longest[0]
        while True:
            end = at + len(self.text[token])
            if end not in dead and (not taken or self.compatible(taken[-1], token)):
                taken.append(token)
                if end == size:
                    return b"".join([self.packed[t] for t in taken])
                at, token = end, longest[end]
                continue
            shorter = self._shorter(token)
            if shorter is None:
                dead.add(at)
                token = taken.pop()
                at -= len(self.text[token])
            else:
                token = shorter

    def _shorter(self, token: int) -> int | None:
        text = self.text[token]
        return next((self.number[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.number), None)

    def encode(self, text: str) -> bytes:
        if self.special and (parts := self.at_special.split(text)) and len(parts) > 1:
            return b"".join([self.special.get(p) or self._plain(p) for p in parts if p])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def decode(self, ids: bytes) -> str:
        ids = np.frombuffer(ids, "<u4").astype(np.int64)
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.bytes[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


_codecs: dict[int, Codec] = {}


def _codec(spec: str) -> Codec:
    """One codec per worker process, so that encoded pieces are shared by its tasks."""
    if (key := hash(spec)) not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(spec)
    return _codecs[key]


def _mapped(docs: DataFrame, column: str, keep: list[str], spec: str, name: str, kind: str, act) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                out = pa.array([act(codec, v.as_py()) for v in part.column(1)],
                               pa.binary() if kind == "binary" else pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), out], ["doc", name])

    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(column))
    out = rows.mapInArrow(run, StructType([rows.schema["doc"]]).add(name, kind))
    return out.select(*[F.col(f"doc.`{c}`") for c in keep], name)


def encode(docs: DataFrame, spec: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns in ``keep`` and ``ids``: the packed token ids of every whole text (null and empty: none).

    ``spec`` is the content of the tokenizer file. ``keep`` must not hold a column named ``ids``.
    """
    return _mapped(docs, text, ["doc_id"] if keep is None else keep, spec, "ids", "binary",
                   lambda codec, value: codec.encode(value or ""))


def decode(tokens: DataFrame, spec: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """The columns in ``keep`` and ``decoded``: the text of packed token ids (null: empty)."""
    return _mapped(tokens, ids, ["doc_id"] if keep is None else keep, spec, "decoded", "string",
                   lambda codec, value: codec.decode(value or b""))
