"""Benchmark items in documents against a plain search for every window."""

from __future__ import annotations

import re

import pytest

from postlens.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM_SCHEMA = "item_id long, text string, n_words long, row string"


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def search(texts: dict, items: list[tuple], size: int) -> dict:
    """Mark each word that a window covers, one window and one place at a time."""
    out = {}
    for key, text in texts.items():
        doc, hit, found = words(text), set(), set()
        for item, body in items:
            sought = words(body)
            length = min(size, len(sought))
            for window in {tuple(sought[i:i + length]) for i in range(len(sought) - length + 1)} if length else ():
                for at in range(len(doc) - length + 1):
                    if tuple(doc[at:at + length]) == window:
                        hit.update(range(at, at + length))
                        found.add(item)
        out[key] = len(doc), hit, sorted(found - {None})
    return out


@pytest.fixture(scope="module")
def items(texts):
    """Passages of the documents, altered ones, short ones, repeated ones and texts without words."""
    shared = texts[26]
    long = " ".join(words(texts[0] or "")[:14] + ["other"] + words(texts[31])[20:33])
    bodies = [shared, shared.upper().replace(" ", " - "), long, "ONE  two", "b", "a b ", None, "", " .,!", "x" * 300, "never seen in any text of these",
              " ".join(words(texts[-5])[500:509]), " ".join(words(texts[-5])[700:740])]
    return [(i * 7 % 23, body) for i, body in enumerate(bodies)] + [(None, shared), (3, "one two"), (3, "one two")]


@pytest.mark.parametrize("size", [10, 4])
def test_items_are_found_word_by_word(spark, docs, by_id, items, size):
    table = spark.createDataFrame([(i, t, None, "x") for i, t in items], ITEM_SCHEMA)
    want = search({k: v for k, v in by_id.items() if len(v) < 50_000}, items, size)
    got = {r.doc_id: r for r in leaks.find_items(docs, table, size=size).collect()}
    assert len(got) == docs.count()
    for key, (n, hit, found) in want.items():
        covered = [i for span in got[key].spans for i in range(span.start, span.end)]
        assert (got[key].n_words, covered, got[key]["items"]) == (n, sorted(hit), found)


def test_repeated_and_missing_keys_keep_their_own_results(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "q"), (None, "x a b c"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([("i", "A b, c")], "item_id string, text string")
    rows = [(r.doc_id, r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in leaks.find_items(docs, items).collect()]
    assert sorted(rows, key=str) == sorted([(1, 4, [(0, 3)], ["i"]), (1, 1, [], []), (None, 4, [(1, 4)], ["i"]), (None, 0, [], [])], key=str)


def test_empty_tables(spark, docs, none):
    nothing = spark.createDataFrame([], ITEM_SCHEMA)
    assert leaks.find_items(none, nothing).count() == 0
    found = leaks.find_items(docs, nothing)
    assert found.count() == docs.count() and found.where("size(spans) + size(items) > 0").count() == 0


def test_a_passage_in_most_documents_and_a_saturated_bitmap(spark, monkeypatch):
    """A tiny bitmap lets every shingle through; the result stays the same."""
    passage = "this made up passage stands in nearly every text of the table"
    docs = spark.createDataFrame([(i, f"w{i} {passage} {i}" if i % 7 else f"w{i}") for i in range(300)], "doc_id long, text string")
    items = spark.createDataFrame([(k, f"{passage} q{k}") for k in range(40)], "item_id long, text string")
    for bits in (leaks.MAP_BITS, 15):
        monkeypatch.setattr(leaks, "MAP_BITS", bits)
        rows = leaks.find_items(docs, items).collect()
        assert all([tuple(s) for s in r.spans] == ([(1, 13)] if r.doc_id % 7 else []) for r in rows)
        assert all(r["items"] == (list(range(40)) if r.doc_id % 7 else []) for r in rows)
