"""Fill-in-the-middle samples against cutting lists of units."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import middle

UNIT = {"line": re.compile(r"[^\n]*\n|[^\n]+"), "character": re.compile(r"(?s).")}


def sample(key, text: str | None, seed: int, rate: int, suffix_first: int, unit: str) -> tuple:
    text = text or ""
    units = UNIT[unit].findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in middle.MARKERS) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", p, m, s, f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", p, m, s, f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def lines(spark, docs):
    extra = ["\n", "\n\n\n", "a\nb", "a\nb\n", "é\n☃\n\U0001f600", "x<P>y\nz", "<", "<S\n>\n<M", "a\r\nb\rc\x0b\n", *["l\n" * n for n in range(1, 40)],
             "".join("é" * (i % 11) + "\n" * (i % 3) for i in range(5000))]
    rows = docs.select("doc_id", "text", "row").union(spark.createDataFrame([(1000 + i, t, "x") for i, t in enumerate(extra)], "doc_id long, text string, row string"))
    return rows.union(spark.createDataFrame([(None, "no\nkey\nhere\n", None), (1003, "the\nsame\nkey", "x")], "doc_id long, text string, row string"))


@pytest.mark.parametrize("unit, seed, rate, suffix_first", [("line", 7, 100, 50), ("character", 1, 60, 0), ("character", 2, 100, 100)])
def test_samples_match_cut_lists(lines, unit, seed, rate, suffix_first):
    made = middle.fill_in_middle(lines, seed, rate, suffix_first, unit, keep=["text", "row"])
    rows = made.withColumn("back", middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(rows) == lines.count()
    for r in rows:
        want = sample(r.doc.doc_id, r.doc.text, seed, rate, suffix_first, unit)
        assert (r.units, r.form, r.prefix, r.middle, r.suffix, r.output) == want
        assert r.back == (r.doc.text or "")


def test_ends_are_found_at_every_alignment():
    data = np.frombuffer(("\n" * 9 + "ab\n\x0b\x8a" * 7 + "é\n" * 5).encode(), np.uint8)
    ends = middle.Ends(data, "line")
    places = np.flatnonzero(data == 10) + 1
    assert ends.find(np.arange(1, len(places) + 1)).tolist() == places.tolist()
    assert ends.count(np.arange(len(data) + 1)).tolist() == [int((data[:i] == 10).sum()) for i in range(len(data) + 1)]


def test_empty_table_and_overlapping_markers(none):
    assert middle.fill_in_middle(none).count() == 0
    for markers in (("aba", "x", "y"), ("<P>", "P", "<M>"), ("ab", "bc", "d"), ("", "x", "y"), ("x", "x", "y")):
        with pytest.raises(ValueError):
            middle.fill_in_middle(none, markers=markers)
