"""Tokens, lexical diversity and the histogram."""

from __future__ import annotations

import re
import string

from pyspark.sql import functions as F

from postlens.functions.text import n_tokens, tokens
from postlens.operators.lexical import histogram, lexical_diversity, term_postings, user_vocabulary
from tests.helpers import make_posts, post


def test_tokens_keep_case_and_edge_empties(spark):
    df = spark.createDataFrame([(1, "Go team go!"), (2, ""), (3, "café olé"), (4, None)],
                               "i int, text string")
    rows = df.select("i", tokens(F.col("text")).alias("t"), n_tokens(F.col("text")).alias("n")) \
        .orderBy("i").collect()
    assert [r.t for r in rows] == [["Go", "team", "go", ""], [""], ["caf", "ol", ""], None]
    assert [r.n for r in rows] == [4, 1, 3, 0]


def test_tokens_and_their_number_share_one_split(spark):
    df = spark.createDataFrame([("a b",), (None,)], "text string")
    both = df.select(tokens(F.col("text")), n_tokens(F.col("text")))
    code = both._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    assert code.count(".split(") == 1


def test_only_ascii_word_characters_join_a_token(spark):
    codes = [*range(1, 0xD800), *range(0xE000, 0x11000), 0x1D7D8, 0x1F600, 0x10FFFF]
    df = spark.createDataFrame([(f"a{chr(c)}b",) for c in codes], "text string")
    joined = df.where(F.size(tokens(F.col("text"))) == 1).collect()
    assert sorted(r.text[1] for r in joined) == sorted("_" + string.ascii_letters + string.digits)


def test_tokens_equal_ascii_python_split(spark, odd):
    p = spark.read.parquet(f"{odd}/posts.parquet").select("id", "text")
    for r in p.select("text", tokens(F.col("text")).alias("t")).collect():
        want = None if r.text is None else re.split(r"\W+", r.text, flags=re.ASCII)
        assert r.t == want


def store(spark, rows):
    return spark.createDataFrame(rows, "post_id long, user_id long, name string, text string")


def test_lexical_diversity_cases(spark):
    users = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")],
                                  "user_id long, name string")
    s = store(spark, [(1, 1, "a", "Go team go!"), (2, 1, "a", "#Alpha wins"), (3, 2, "b", "a a a a"),
                      (4, 3, "c", ""), (5, 4, "d", "café olé"), (6, 4, "d", None)])
    got = {r.user_id: tuple(r)[2:] for r in lexical_diversity(users, s).collect()}
    assert got[1] == (6, 7, 6 / 7, 2)
    assert got[2] == (1, 4, 0.25, 1)
    assert got[3] == (1, 1, 1.0, 1)
    assert got[4] == (3, 3, 1.0, 2)
    assert got[5] == (0, 0, None, 0)


def test_vocabulary_counts_occurrences(spark):
    s = store(spark, [(1, 1, "a", "x y x"), (2, 1, "a", "x"), (3, 2, "b", None)])
    got = {(r.user_id, r.token): r.occurrences for r in user_vocabulary(s).collect()}
    assert got == {(1, "x"): 3, (1, "y"): 1}


def test_histogram_edges(spark):
    vals = spark.createDataFrame([(0.0,), (0.25,), (0.5,), (1.0,), (None,)], "x double")
    got = {r.bin: r.users for r in histogram(spark, vals, "x").collect() if r.users}
    assert got == {0: 1, 12: 1, 25: 1, 49: 1}
    rows = histogram(spark, vals, "x").collect()
    assert len(rows) == 50 and sum(r.users for r in rows) == 4
    same = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    rows = histogram(spark, same, "x").collect()
    assert {r.bin: r.users for r in rows if r.users} == {25: 2}
    assert min(r.lower_edge for r in rows) == 0.5 and max(r.upper_edge for r in rows) == 1.5
    empty = spark.createDataFrame([(None,)], "x double")
    assert histogram(spark, empty, "x").count() == 0


def test_term_postings_index_each_post_once(spark):
    posts = make_posts(spark, [post(1, "Go GO go"), post(1, "Go GO go"), post(2, "!!"), post(3, None)])
    got = {(r.term, r.id): r.tf for r in term_postings(posts).collect()}
    assert got == {("go", 1): 3}
