"""Tracked-term matching and facet keys."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from postlens.functions.terms import TermSet, facet_key, load_terms, matches_terms
from postlens.operators import lexical, posts as posts_module, relevance
from postlens.operators.collect import filter_terms, term_match_counts
from postlens.session import scratch_path
from postlens.sinks.tables import read_versioned
from tests.helpers import make_posts, post


def facets(spark, texts, terms):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", facet_key(F.col("text"), terms).alias("k")).orderBy("i").collect()
    return [r.k for r in rows]


def test_facet_key_cases(spark):
    terms = TermSet.of(["#alpha", "#beta"])
    texts = ["go #ALPHA", "#Beta #alpha #BETA", "#AlphaTeam", "alpha", None]
    assert facets(spark, texts, terms) == ["#alpha", "#alpha_#beta", "#alpha", None, None]


def test_literal_terms_escape_metacharacters(spark):
    terms = TermSet.of(["#kelp.run", "a+b"])
    assert facets(spark, ["#kelpXrun", "x #KELP.RUN!", "a+b", "aab"], terms) == [
        None, "#kelp.run", "a+b", None]


def test_pattern_terms_and_first_term_wins(spark):
    # term_id order decides which alternative matches at one position
    terms = TermSet(((1, "#Tide[0-9]+", True), (2, "#tide", False)))
    assert facets(spark, ["#TIDE42 and #tide"], terms) == ["#tide_#tide42"]
    terms = TermSet(((1, "#tide", False), (2, "#Tide[0-9]+", True)))
    assert facets(spark, ["#TIDE42 and #tide"], terms) == ["#tide"]


def test_longer_tags_match_by_substring(spark):
    terms = TermSet.of(["#SolarCup31"])
    assert facets(spark, ["#SolarCup31Final"], terms) == ["#solarcup31"]


def test_matches_equal_python_regex_on_odd_rows(spark, odd):
    p = spark.read.parquet(f"{odd}/posts.parquet").select("id", "text")
    terms = load_terms(spark.read.parquet(f"{odd}/tracked_terms.parquet"))
    got = sorted(r.id for r in p.where(matches_terms(F.col("text"), terms)).collect())
    pattern = re.compile("|".join(t if is_p else re.escape(t) for _, t, is_p in terms.terms),
                         re.IGNORECASE)
    want = sorted(r.id for r in p.collect() if r.text is not None and pattern.search(r.text))
    assert got == want


def test_term_counts_include_inactive_terms_and_count_ids_once(spark):
    posts = make_posts(spark, [post(1, "#a #a"), post(1, "#a"), post(2, "#b"), post(3, None)])
    tracked = spark.createDataFrame(
        [(1, "#a", False, True), (2, "#b", False, False), (3, "#c", False, True)],
        "term_id long, term string, is_pattern boolean, active boolean")
    got = {r.term_id: r.posts for r in term_match_counts(posts, tracked).collect()}
    assert got == {1: 1, 2: 1, 3: 0}


def test_top_terms_by_day_counts_each_routed_post_once(spark):
    import datetime as dt
    from postlens.operators.collect import top_terms_by_day
    d1 = dt.datetime(2031, 3, 10, 23, 30, tzinfo=dt.timezone.utc)
    d2 = dt.datetime(2031, 3, 11, 0, 30, tzinfo=dt.timezone.utc)
    rows = [
        post(1, "#Tide go go", created_at=d1),
        post(1, "#tide copy", created_at=d1, ingested_at=d1 + dt.timedelta(hours=1)),  # later copy
        post(2, "GO #tide win", created_at=d1),
        post(3, "go without a tag", created_at=d1),   # not routed
        post(4, None, created_at=d1),                  # NULL text
        post(5, "#tide win", created_at=d2),
    ]
    terms = TermSet.of(["#tide"])
    got = [(str(r.day), r.rank, r.term, r.posts)
           for r in top_terms_by_day(make_posts(spark, rows), terms, k=2).orderBy("day", "rank").collect()]
    assert got == [("2031-03-10", 1, "go", 2), ("2031-03-10", 2, "tide", 2),
                   ("2031-03-11", 1, "tide", 1), ("2031-03-11", 2, "win", 1)]


def test_route_with_a_custom_classifier(spark):
    from postlens.operators.collect import route
    rows = [post(1, "short"), post(2, "a much longer text"), post(3, None)]

    def by_length(text):
        return F.when(F.length(text) > 10, F.lit("long"))

    got = sorted((r.id, r.facet) for r in route(make_posts(spark, rows), TermSet.of([]), by_length)
                 .select("id", "facet").collect())
    assert got == [(2, "long")]


def scan_facet(text, terms):
    """The facet rule written out: left to right, first term in order at each position wins."""
    if text is None:
        return None
    found, i, low = [], 0, text.lower()
    while i < len(text):
        hit = next((t for t in terms if low.startswith(t.lower(), i)), None)
        if hit is None:
            i += 1
        else:
            found.append(text[i:i + len(hit)].lower())
            i += len(hit)
    return "_".join(sorted(set(found))) or None


def test_facet_key_equals_a_left_to_right_scan(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # overlapping, nested and mixed-case literal terms, in term order
    term_lists = st.lists(st.sampled_from(["#ab", "#abc", "#b", "b#", "#A", "c+c", "#Ab."]),
                          min_size=1, max_size=4, unique=True)
    texts = st.lists(st.one_of(st.none(), st.text(alphabet="#aAbBc+. ", max_size=24)),
                     min_size=1, max_size=60)

    @settings(max_examples=15, deadline=None)
    @given(term_lists, texts)
    def check(terms, sample):
        got = facets(spark, sample, TermSet.of(terms))
        assert got == [scan_facet(t, terms) for t in sample]

    check()


def test_long_term_lists_are_used_whole(spark):
    terms = spark.range(6000).selectExpr("id AS term_id", "concat('#t', id, '.') AS term", "false AS is_pattern", "true AS active")
    posts = make_posts(spark, [post(1, "see #T5999. now"), post(2, "see #t6000. now")])
    assert [r.id for r in filter_terms(posts, load_terms(terms)).collect()] == [1]


def test_index_tasks_hold_few_posts(spark, monkeypatch):
    monkeypatch.setattr(posts_module, "POSTS_PER_TASK", 3)
    posts = make_posts(spark, [post(i, f"Word word other{i}") for i in range(90)])
    index = lexical.term_postings(posts)
    assert index.rdd.getNumPartitions() > 30
    assert {r.tf for r in index.where("term = 'word'").collect()} == {2} and index.count() == 180


def test_search_index_tasks_hold_few_posts(spark, monkeypatch):
    for module, name in ((relevance, "POSTS_PER_TASK"), (relevance, "POSTINGS_PER_TASK")):
        monkeypatch.setattr(module, name, 3)
    folder = scratch_path(spark, "t-index")
    relevance.build_index(make_posts(spark, [post(i, f"Word word other{i}") for i in range(90)]), folder)
    assert all(len(read_versioned(spark, f"{folder}/{t}").inputFiles()) > 20 for t in ("documents", "postings"))
    assert [r.id for r in relevance.search_index(spark, folder, ["OTHER7"]).collect()] == [7]
