"""Small made-up documents with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, shard int, band string, size long"


def made_up_texts() -> list[str | None]:
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdeéfghß☃") for _ in range(draw.randint(1, 7)))
    words = [word() for _ in range(300)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, base = prose(30), prose(120).split(" ")
    texts = [prose(draw.randint(1, 90)) for _ in range(25)]
    texts += [f"{prose(20)} {passage}\n{prose(15)}" for _ in range(6)] + [passage] * 3
    for k in range(6):  # near copies: one or two words of 120 differ
        texts.append(" ".join([*base[:k * 9], "changed", *base[k * 9 + 1:]]))
    texts += [None, "", " \t\n", "One", "one two", " a  b ", "ab", "a b", "x" * 300, "x" * 200, "y " * 400, prose(20_000)]
    return texts + texts[:4]


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Keys out of order, null sources, and extra columns whose names the operators use themselves."""
    rows = [((i * 37) % 101, t, None if i % 9 == 0 else "en", [None, "a", "b", "é"][i % 4], None, "row", i, None, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}
