"""Jobs that apply each operator to the whole ``documents`` or ``embeddings`` table of a folder.

Each takes a session and the folder and returns one row per document or
vector, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    bpe, embeddings, exact, leaks, middle, mixing, near, quality, sharding, substrings, suffixes)

SHARDS = 24


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable fold of each key: the CRC-32 of its digits modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without 50-byte strings that an earlier document holds."""
    cut = suffixes.cut_repeated(documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of texts that are equal but for white space."""
    docs = documents(spark, folder).select("doc_id", "text", F.sha2(exact.packed(F.col("text")), 256).alias("text_sha256"))
    return exact.find_copies(docs, carry=("text_sha256",))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and whether it stands for it."""
    classes = near.near_classes(documents(spark, folder))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors each vector is linked with at a cosine of 0.9, and its linked group."""
    found = embeddings.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in a reproducible shuffle with equal row counts."""
    docs = documents(spark, folder).select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                                           F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.assign_shards(docs, [F.col("doc_id"), F.col("text_crc32")], SHARDS)
    return placed.select("doc.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without 13-word passages that an earlier document holds."""
    left = substrings.strip_repeated(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each text's token ids and of the text decoded from them."""
    spec = tokenizer_file()
    ids = bpe.encode(documents(spark, folder), spec)
    ids = ids.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    decoded = bpe.decode(ids, spec, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is of good quality, learnt from the labels of two folds of three."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    weights = quality.train(quality.labelled(docs, labels, "quality", chosen=fold("key", 3) != 1))
    scores = quality.score(docs, weights, keep=["doc_id"]).select("doc.doc_id", "score")
    return scores.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2 and 1 takes."""
    mixed = mixing.mix(documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of benchmark items, and a digest of the items."""
    found = leaks.find_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def middle_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each text's fill-in-the-middle sample, cut at lines, and of the text restored from it."""
    samples = middle.fill_in_middle(documents(spark, folder), seed=7)
    restored = middle.restore(F.col("output"), F.col("form"))
    return samples.select("doc.doc_id", F.col("units").alias("n"), "form", *[
        F.char_length(part).cast("long").alias(f"{part}_chars") for part in ("prefix", "middle")],
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
