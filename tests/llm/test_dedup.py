"""Dedup operators against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from postlens.llm import embeddings, exact, near, substrings, suffixes
from postlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONE = 299, 328  # texts that come late in every choice of picked texts


def groups(links, nodes):
    of = {n: n for n in nodes}

    def root(n):
        while of[n] != n:
            n = of[n]
        return n
    for a, b in links:
        a, b = root(a), root(b)
        of[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_exact_copies_match_a_dictionary(docs, by_id):
    want = defaultdict(list)
    for i, text in by_id.items():
        want[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i))
    got = {r.doc_id: r for r in exact.find_copies(docs).collect()}
    assert len(got) == len(by_id)
    for rows in want.values():
        keep = min(rows)[1]
        for _, i in rows:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(rows), i == keep)
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(rows)[1] for rows in want.values()}


def test_repeated_rows_leave_one(docs, by_id):
    assert exact.drop_copies(docs.unionByName(docs)).count() == exact.drop_copies(docs).count()


def test_near_copies_match_all_pairs(docs, by_id):
    bags = {}
    for i, text in by_id.items():
        w = WORD.findall(text)
        if w:
            bags[i] = Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4)))
    links = []
    for a, x in bags.items():
        for b, y in bags.items():
            both = sum((x & y).values())
            if a < b and both >= 0.8 * (x.total() + y.total() - both):
                links.append((a, b))
    want = groups(links, by_id)
    assert {r.doc_id: r.class_id for r in near.near_classes(docs).collect()} == want
    left = near.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(want.values())


def test_a_lone_pair_is_found_among_many_similar_texts(spark):
    form = [f"form{k}" for k in range(50)]
    texts = {i: form + [f"own{i}x{k}" for k in range(10)] for i in range(400)}  # any two are similar by 0.70
    texts |= {i: texts[i][:55] for i in LONE}  # these two by 0.82, and either with the others by 0.75
    rows = [(i, " ".join(w)) for i, w in texts.items()]
    classes = near.near_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i: i for i in texts} | {LONE[1]: LONE[0]}


def test_signatures_estimate_weighted_similarity():
    data = np.frombuffer(b"a a a a a a b c d e f g", np.uint8), np.frombuffer(b"a a a b c d e f g h", np.uint8)
    text = np.concatenate(data)
    name, count, row = near.shingles(text, np.array([0, len(data[0]), len(text)]), 1)
    first = near.signatures(name, count, row, 2, 4096)
    assert abs((first[0] == first[1]).mean() - 9 / 13) < 0.04


def test_repeated_passages_match_a_dictionary(docs, by_id):
    words, first = {i: WORD.findall(t) for i, t in by_id.items()}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    got = {r.doc_id: r for r in substrings.strip_repeated(docs).collect()}
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                gone[k:k + 13] = [True] * 13
        assert got[i].kept == " ".join(x for x, g in zip(w, gone) if not g)
        assert (got[i].n_words, got[i].n_removed) == (len(w), sum(gone))
    assert sum(r.n_removed for r in got.values()) > 100


def test_repeated_bytes_match_a_dictionary(docs, by_id):
    data, first = {i: t.encode() for i, t in by_id.items()}, {}
    for i in sorted(data):
        for k in range(len(data[i]) - 49):
            first.setdefault(data[i][k:k + 50], i)
    got = {r.doc_id: r for r in suffixes.cut_repeated(docs).collect()}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - 49):
            if first[d[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        assert bytes(got[i].kept) == bytes(b for b, g in zip(d, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(d), sum(gone), spans)


def test_suffixes_are_sorted():
    text = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    text[1000:1500] = text[:500]
    starts = suffixes.sort_suffixes(text, suffixes.Hasher(suffixes.BYTE_VALUES[text]), np.arange(2900))
    found = [text[s:s + 50].tobytes() for s in starts]
    assert found == sorted(found) and len(set(starts.tolist())) == 2900


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    vectors = [*base, *(base[:20] + draw.normal(size=(20, 16)) * 0.2), *base[:3], *(base[:3] * 1e200)]
    rows = [(int(i * 7 % 997), [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (9005, [None, 1.0]), (9006, [float("inf")] * 16)]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([np.array(v) / np.abs(v).max() for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hit = unit @ unit.T >= 0.9
    np.fill_diagonal(hit, False)
    want = groups([(rows[a][0], rows[b][0]) for a, b in zip(*np.nonzero(hit))], [i for i, _ in rows + odd])
    assert {i: r.component_id for i, r in got.items()} == want
    assert [got[i].n_links for i, _ in rows] == hit.sum(1).tolist()
    assert all(got[i].n_links == 0 for i, _ in odd)


def test_all_links_of_a_large_loose_group_count(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 64))
    vectors[:1800] = vectors[0] / np.linalg.norm(vectors[0]) + vectors[:1800] * 0.029  # typical cosine 0.95
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embeddings.near_vectors(rows).collect()}
    assert want.sum() > 1e6 and [got[i] for i in range(len(want))] == want.tolist()


def test_blocks_seek_groups_among_linked_vectors_only(monkeypatch):
    vectors = np.random.default_rng(11).normal(size=(60, 32))
    vectors[40], vectors[50:52] = vectors[3], vectors[5]  # ids 3 and 5 of block 0 link with 40, 50 and 51 of block 1
    side = np.repeat([0, 1], 30)
    block = pa.table({"x": [0] * 60, "y": [1] * 60, "side": side, "id": np.arange(60), "copies": [1] * 50 + [4] + [1] * 9, "vector": vectors.tolist()})
    sizes, seek = [], embeddings._groups
    monkeypatch.setattr(embeddings, "_groups", lambda hit, a, b: sizes.append(hit.shape) or seek(hit, a, b))
    found = embeddings._compare(0.9)(block)
    assert {tuple(r.values()) for r in found.to_pylist()} == {(3, 1, 3), (5, 5, 5), (40, 1, 3), (50, 1, 5), (51, 1, 5)}
    assert sizes == [(2, 3)]
    alone = embeddings._compare(0.9999999999)(block.slice(10, 30))
    assert alone.num_rows == 0 and alone.schema == found.schema


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in connected_components(chain).collect()} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_empty_tables(spark, none):
    assert exact.find_copies(none).count() == exact.drop_copies(none).count() == 0
    assert near.near_classes(none).count() == near.drop_near_copies(none).count() == 0
    assert substrings.strip_repeated(none).count() == suffixes.cut_repeated(none).count() == 0
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
