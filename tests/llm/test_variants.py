"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from postlens.llm import variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def compare(counts: dict[str, int], ratio: int) -> dict:
    forms, out = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        out[word] = n, len(others)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        out[word] = form, root, *out[word], counts[form] if form else None
    return out


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(3, 6))) for _ in range(250)}
    counts = {w: int(draw.paretovariate(0.7)) for w in words}
    # A chain of forms, runs of one letter, and long words that differ only in their middle.
    counts |= {"chained": 1, "chainedx": 10, "chainexx": 100, "chaixexx": 1000}
    counts |= {"o" * n: n for n in range(3, 9)}
    return counts | {"l" * 40 + m + "r" * 40: 2 for m in ("", "x", "y", "xy")} | {"k" * n: 3 for n in range(62, 69)} | {"too": 1}


@pytest.mark.parametrize("shortest, least, ratio", [(3, 1, 10), (5, 2, 3)])
def test_words_match_all_pairs(spark, counts, shortest, least, ratio):
    rows = [(w, "x") for w, n in counts.items() for _ in range(min(n, 1000))] + [(None, "x"), ("", "x")]
    words = spark.createDataFrame(rows, "word string, rank string").repartition(5)
    want = compare({w: min(n, 1000) for w, n in counts.items() if len(w) >= shortest and n >= least}, ratio)
    got = variants.group_variants(words, shortest, least, ratio)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in got.collect()} == want


def test_words_are_runs_of_latin_letters(spark, docs, none):
    texts = spark.createDataFrame([(1, "Été ÉTÉ x2y don't ×÷ÿ ŒUVRE ß"), (2, None), (3, "")], "doc_id long, text string")
    found = [r.word for r in variants.words_of(texts).collect()]
    assert found == ["Été", "ÉtÉ", "x", "y", "don", "t", "×÷ÿ", "uvre", "ß"]
    assert [r.word for r in variants.words_of(texts, shortest=4).collect()] == ["uvre"]
    assert variants.group_variants(variants.words_of(none)).count() == 0
    assert variants.group_variants(variants.words_of(docs, 2), 2).count() > 0


def test_terminators_in_words_and_flat_ratios(spark):
    words = spark.createDataFrame([("a\0b",), ("a\0c",), ("aab",), ("aac",)], "word string")
    assert {r.word: r.n_near for r in variants.group_variants(words, 1, 1).collect()} == {"a\0b": 0, "a\0c": 0, "aab": 1, "aac": 1}
    with pytest.raises(ValueError):
        variants.group_variants(words, ratio=1)
