"""Scoring, quality, tokens, shards, mixing and the pipeline."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from postlens.llm import bpe, mixing, quality, queries, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_tokens_match_the_tokenizers_library(docs, by_id, texts):
    spec = queries.tokenizer_file()
    library = Tokenizer.from_str(spec)
    codec = bpe.Codec(spec)
    odd = ["<|endoftext|>a<|endoftext|>", "it's  \n\n x", "0123456789" * 20, "aaaaaaaaaaaaaaaaaaaaaaa", "\U0001f600‍́ é", "=-=-=-" * 9]
    for text in [t or "" for t in texts] + odd:
        ids = codec.encode(text)
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert codec.decode(ids) == library.decode(want, skip_special_tokens=False)
    back = bpe.decode(bpe.encode(docs, spec), spec)
    assert {r.doc_id: r.decoded for r in back.collect()} == by_id


def test_shards_hold_every_row_once(docs, none):
    placed = sharding.assign_shards(docs, [F.col("doc_id")], 7).collect()
    slots = Counter(r.shard for r in placed)
    assert max(slots.values()) - min(slots.values()) <= 1
    assert {(r.shard, r.slot) for r in placed} == {(s, k) for s, n in slots.items() for k in range(n)}
    assert all(sharding.row_at(r.shard, r.slot, len(placed), 7) == r.row_number for r in placed)
    assert sharding.assign_shards(none, [F.col("doc_id")], 7).count() == 0


def test_permutations_are_complete():
    for rows in (1, 2, 3, 17, 1000):
        there = sharding.permute(np.arange(rows), rows, seed=5)
        assert sorted(there) == list(range(rows))
        assert (sharding.permute(there, rows, seed=5, back=True) == np.arange(rows)).all()


def test_fit_meets_a_reachable_budget():
    lengths, counts = np.array([3, 50, 700, 20_000]), np.array([40, 30, 20, 9])
    for budget in (0, 3, 703, 5000, 100_000, 10**9):
        taken = mixing.fit(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert min(budget, (lengths * counts).sum()) - (taken * lengths).sum() in range(0, 3)


def test_fit_finds_the_best_sum_of_few_documents():
    draw = np.random.default_rng(3)
    for _ in range(100):
        lengths = np.unique(draw.integers(0, 40, 4))
        counts, budget = draw.integers(1, 4, len(lengths)), int(draw.integers(0, 150))
        sums = (int((lengths * n).sum()) for n in itertools.product(*[range(c + 1) for c in counts]))
        assert (lengths * mixing.fit(lengths, counts, budget)).sum() == max(s for s in sums if s <= budget)


def test_fit_takes_its_share_of_lengths_that_one_document_holds():
    lengths = np.arange(1000, 9000)
    budget = int(lengths.sum()) // 4
    for seed in range(3):
        taken = mixing.fit(lengths, np.ones(8000, np.int64), budget, seed)
        assert (taken * lengths).sum() == budget
        assert all(0.15 < part.mean() < 0.35 for part in np.split(taken, 8))


def test_mix_meets_the_targets(docs, by_id, none):
    rows = mixing.mix(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t)) for i, t in by_id.items()}
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.size
        assert 0 <= r.times <= 2 and r.target <= 2 * r.source_size
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = dict(zip(order, (5, 2, 1, 5)))
    level = {s: next(r.target for r in rows if r.source == s) for s in order}
    open_ = [s for s in order if level[s] < 2 * sizes[s] - 1e-6]
    assert len({round(level[s] / weight[s], 6) for s in open_}) <= 1
    assert math.isclose(sum(level.values()), 1.5 * sum(sizes.values()))
    assert sorted(map(tuple, mixing.mix(docs).collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    taken = mixing.take(docs, mixing.mix(docs))
    assert taken.columns == docs.columns and taken.count() == sum(r.times for r in rows)
    assert mixing.mix(none).count() == 0


def test_held_out_quality(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = queries.quality_scores(spark, sf01).where("held_out").join(labels, "doc_id").where("quality is not null")
    assert rows.where("predicted = quality").count() >= 0.95 * rows.count()


def test_quality_without_examples_or_rows(docs, none):
    weights = quality.train(quality.labelled(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")), "quality"))
    assert {r.score for r in quality.score(docs, weights).collect()} == {0.5}
    assert quality.score(none, weights).count() == 0


def test_pipeline_stages(spark, sf001):
    docs = queries.documents(spark, sf001)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns, name
        docs = after
    done = corpus_pipeline.run(spark, sf001)
    assert "ids" in done.columns and done.count() > 0
    assert os.environ["TOKENIZER_DIR"]


def test_pipeline_stages_on_odd_and_missing_rows(spark, docs, none, tmp_path):
    some = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    some.where("false").write.parquet(f"{tmp_path}/labels.parquet")  # nothing is labelled, so nothing is rejected
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
        assert stage(spark, none, str(tmp_path)).count() == 0, name
        rows = after.collect()
        sizes.append(len({r.doc_id for r in rows}))
        docs = spark.createDataFrame(rows, docs.schema)
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0
    tokens = corpus_pipeline.encode(spark, docs.withColumn("ids", F.lit("own")), str(tmp_path))
    assert tokens.columns == [c for c in docs.columns if c != "text"] + ["ids_before", "ids"]
    assert {r.ids_before for r in tokens.collect()} == {"own"}
    assert corpus_pipeline.encode(spark, none, str(tmp_path)).count() == 0
