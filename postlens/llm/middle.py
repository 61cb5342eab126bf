"""Fill-in-the-middle samples: cut each text in three and move the middle to the end.

A text is a sequence of units, lines or characters. To find the byte where a
unit ends without walking the text, its UTF-8 bytes are viewed as 64-bit words.
Arithmetic on a whole word marks the bytes that end a unit, a population count
tells how many units end in it, a search in the running counts finds the word
of the wanted unit, and clearing marks from below finds the byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.llm.textvec import slices, text_buffer

MARKERS = ("<P>", "<S>", "<M>")  # what stands before the prefix, the suffix and the middle

_EACH = 0x0101010101010101  # one in every byte
_HIGH, _LOW = np.uint64(0x80 * _EACH), np.uint64(0x7F * _EACH)


def _line_ends(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that is a line feed."""
    other = words ^ np.uint64(ord("\n") * _EACH)  # zero in the bytes sought
    return ~(((other & _LOW) + _LOW) | other | _LOW)


def _character_ends(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that the next byte does not continue."""
    first = ~(words & ~(words << np.uint64(1))) & _HIGH
    return (first >> np.uint64(8)) | (np.append(first[1:], _HIGH) << np.uint64(56))


UNITS = {"line": _line_ends, "character": _character_ends}


class Ends:
    """Counts and finds the unit ends of a byte sequence."""

    def __init__(self, data: np.ndarray, unit: str):
        padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
        padded[:len(data)] = data
        self.marks = UNITS[unit](padded.view("<u8"))
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.marks), dtype=np.int64))

    def count(self, at: np.ndarray) -> np.ndarray:
        """How many units end before each byte position."""
        word, below = at >> 3, (np.uint64(1) << (8 * (at & 7)).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def find(self, number: np.ndarray) -> np.ndarray:
        """The byte position behind each numbered unit, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        marks, left = self.marks[word], number - self.before[word]
        for passed in range(1, 8):
            marks = np.where(left > passed, marks & (marks - np.uint64(1)), marks)
        lowest = marks & (~marks + np.uint64(1))
        return 8 * word + (np.bitwise_count(lowest - np.uint64(1)) >> 3) + 1


def _cuts(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray], unit: str) -> tuple[np.ndarray, np.ndarray]:
    """How many units each text has, and where its prefix, middle and suffix begin, text after text."""
    ends, start, end = Ends(data, unit), offsets[:-1], offsets[1:]
    first = ends.count(start)
    whole = ends.count(end) - first
    open_end = (end > start) & (ends.count(end) == ends.count(np.maximum(end - 1, 0)))
    units = whole + open_end
    chosen, cuts = np.sort([draw % (units + 1) for draw in draws], axis=0), [start]
    for number in chosen:
        inside = (number > 0) & (number <= whole)
        at = np.where(number == 0, start, end)
        at[inside] = ends.find((first + number)[inside])
        cuts.append(at)
    return units, np.append(np.column_stack(cuts).ravel(), offsets[-1])


def _split(unit: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            draws = [batch.column(i).to_numpy() for i in (2, 3)]
            for a, b in slices(offsets):
                part, begin = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                units, cuts = _cuts(part, begin, [d[a:b] for d in draws], unit)
                pieces = pa.LargeStringArray.from_buffers(3 * (b - a), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(part.tobytes()))
                pieces = [pieces.take(pa.array(np.arange(i, 3 * (b - a), 3))).cast(pa.string()) for i in range(3)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(units, pa.int64()), *pieces],
                                                 ["doc", "units", "prefix", "middle", "suffix"])
    return run


def _check(markers: Sequence[str]) -> None:
    """Refuse markers that could appear where one meets a text that holds none of them."""
    for i, a in enumerate(markers):
        for k, b in enumerate(markers):
            if not a or (i != k and a in b) or any(a[-n:] == b[:n] for n in range(1, min(len(a), len(b)))):
                raise ValueError(f"markers {a!r} and {b!r} overlap")


def fill_in_middle(docs: DataFrame, seed: int = 0, rate: int = 100, suffix_first: int = 50, unit: str = "line",
                   markers: Sequence[str] = MARKERS, key: str = "doc_id", text: str = "text",
                   keep: Sequence[str] = ()) -> DataFrame:
    """One sample for each row, cut at two places drawn from ``seed`` and the row's key alone.

    ``rate`` percent of the texts are cut; of these, ``suffix_first`` percent
    take the form ``spm`` (suffix, prefix, middle), the others ``psm``. Each part
    follows its marker. A text that is null, empty or holds a marker stays
    ``plain``. Returns ``doc`` (a struct of the key and the columns in
    ``keep``), ``units``, ``form``, ``prefix``, ``middle`` and ``suffix`` (null
    if plain) and ``output``.

    Rows with equal keys are cut at the same draws; a null key draws as an
    empty one. Any part may be empty. ``restore`` gives the text back.
    """
    _check(markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    body = F.coalesce(F.col("text"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in dict.fromkeys([key, *keep])]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(f"`{text}`").alias("text"), digest.alias("digest"))
    plain = (body == "") | (draws[2] % 100 >= rate)
    for marker in markers:
        plain |= F.contains(body, F.lit(marker))
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select(F.struct("doc", form.alias("form")).alias("doc"), "text", draws[0].alias("first"), draws[1].alias("second"))
    kind = StructType([rows.schema["doc"]]).add("units", "long").add("prefix", "string").add("middle", "string").add("suffix", "string")
    cut = rows.mapInArrow(_split(unit), kind)
    before, after, last = (F.concat(F.lit(m), F.col(c)) for m, c in zip(markers, ("prefix", "suffix", "middle")))
    form = F.col("doc.form")
    output = (F.when(form == "psm", F.concat(before, after, last)).when(form == "spm", F.concat(after, before, last))
              .otherwise(F.concat("prefix", "middle", "suffix")))
    parts = [F.when(form != "plain", F.col(c)).alias(c) for c in ("prefix", "middle", "suffix")]
    return cut.select("doc.doc", "units", "doc.form", *parts, output.alias("output"))


def restore(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that a sample was made from."""
    def between(start: str, end: str | None) -> Column:
        rest = F.split_part(output, F.lit(start), F.lit(2))
        return F.split_part(rest, F.lit(end), F.lit(1)) if end else rest

    prefix, suffix, middle = markers
    return (F.when(form == "psm", F.concat(between(prefix, suffix), between(middle, None), between(suffix, middle)))
            .when(form == "spm", F.concat(between(prefix, middle), between(middle, None), between(suffix, prefix)))
            .otherwise(output))
