"""From raw documents to training tokens in five stages.

Each stage takes a session, the documents that the stage before kept and the
folder with the other tables. All but the last return documents with the same
columns; ``run`` writes each result as Parquet and reads it for the next.

Every stage takes whole texts of any length, leaves other columns as they are
whatever their names, and returns no rows for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import bpe, exact, mixing, near, quality
from postlens.llm.queries import documents, tokenizer_file
from postlens.sinks.tables import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labelled ones rejects.

    Null and empty texts are judged alike, by the score of a text without
    features; equal texts share their fate. Without labels nothing is dropped.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights = quality.train(quality.labelled(docs, labels, "quality"))
    return quality.score(docs, weights).where("score >= 0.5").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts.

    White space does not count, and a null text equals an empty one. The
    longest text stays; of equally long ones, that with the smallest key.
    """
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest key.

    Null texts and texts without words resemble no others.
    """
    return near.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source, some twice, to meet the target weights.

    Null sources form one source. Null and empty texts have no words, so they
    may be taken or left. A document taken twice gives two equal rows.
    """
    return mixing.take(docs, mixing.mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its packed token ids, from which it can be decoded.

    Null and empty texts have no ids. An earlier column ``ids`` becomes
    ``ids_before``, or whatever longer name is free.
    """
    name = "ids"
    while name in docs.columns:
        name += "_before"
    docs = docs.withColumnRenamed("ids", name)
    return bpe.encode(docs, tokenizer_file(), keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
