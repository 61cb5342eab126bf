"""Positive/negative classification of short post texts with an MLlib pipeline.

Texts are lower-cased and split on white space, so emoticons such as ``:)``
stay whole; token counts are hashed into a sparse vector and fed to a
multinomial naive Bayes model, whose word likelihoods suit short texts with
strong cue words. Training and scoring are distributed MLlib stages; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import utc_date
from postlens.functions.terms import TermSet, matches_term, matches_terms

FEATURES = 1 << 18


def pipeline() -> Pipeline:
    tok = RegexTokenizer(inputCol="text", outputCol="_words", pattern="\\s+", toLowercase=True)
    tf = HashingTF(inputCol="_words", outputCol="features", numFeatures=FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    return Pipeline(stages=[tok, tf, nb])


def train(labelled: DataFrame, text: str = "text", label: str = "sentiment") -> PipelineModel:
    """Fit on rows with non-NULL text."""
    data = (labelled.where(F.col(text).isNotNull())
            .select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")))
    return pipeline().fit(data)


def predict(model: PipelineModel, df: DataFrame, text: str = "text") -> DataFrame:
    """Adds p_positive and predicted (1 exactly when p_positive >= 0.5); NULL text gives NULLs."""
    base = [c for c in df.columns if c != text]
    known = df.where(F.col(text).isNotNull())
    if text != "text":
        known = known.withColumnRenamed(text, "text")
    scored = model.transform(known)
    p = vector_to_array(F.col("probability"))[1]
    out = scored.select(*base, F.col("text").alias(text), p.alias("p_positive"))
    out = out.withColumn("predicted", (F.col("p_positive") >= 0.5).cast("int"))
    missing = df.where(F.col(text).isNull()).select(
        *base, text, F.lit(None).cast("double").alias("p_positive"),
        F.lit(None).cast("int").alias("predicted"))
    return out.unionByName(missing)


def held_out_share(labelled: DataFrame, held: Column, text: str = "text", label: str = "sentiment") -> DataFrame:
    """One row: ``held_out`` rows with text, how many of them a model learnt from the others labels right (``met``), and their ``share``."""
    model = train(labelled.where(~held), text, label)
    judged = predict(model, labelled.where(held & F.col(text).isNotNull()).select(text, label), text)
    counts = judged.agg(F.count("*").alias("held_out"), F.count_if(F.col("predicted") == F.col(label)).alias("met"))
    return counts.withColumn("share", F.try_divide("met", "held_out"))


def mood_by_term(posts: DataFrame, terms: TermSet, model: PipelineModel) -> DataFrame:
    """``term_id``, ``day`` (UTC), ``posts`` and ``positive``: how many posts about each term are judged positive.

    A post counts once, by its earliest landed copy, and belongs to every term
    that its text matches. Only texts that match some term are judged.
    """
    copy = F.min(F.struct("ingested_at", "source", "text", "created_at")).alias("copy")
    about = posts.groupBy("id").agg(copy).select("copy.text", "copy.created_at").where(matches_terms(F.col("text"), terms))
    judged = predict(model, about)
    hits = F.array(*[F.when(matches_term(F.col("text"), term, is_pattern), F.lit(i)) for i, term, is_pattern in terms.terms])
    rows = judged.select(F.explode(F.array_compact(hits.cast("array<bigint>"))).alias("term_id"), utc_date(F.col("created_at")).alias("day"), "predicted")
    return rows.groupBy("term_id", "day").agg(F.count("*").alias("posts"), F.sum("predicted").alias("positive"))
