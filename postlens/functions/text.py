"""Tokenization of post texts.

Words are runs of ASCII letters, digits and underscore. Texts are split at
every run of other characters, so accented letters and emoji separate words,
pieces keep their case, and a separator at the start or end of a text leaves
an empty token there (``"Go team go!"`` -> ``Go, team, go, ""``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator: any run of characters outside ASCII [A-Za-z0-9_]. Java looks these up in a table,
# while a class that lists them tests every range for every character.
NON_WORD = r"\W+"


def tokens(text: Column) -> Column:
    """Array of tokens, empty pieces at either end kept; NULL for NULL text."""
    return F.split(text, NON_WORD, -1)


def n_tokens(text: Column) -> Column:
    """Number of tokens; 0 for NULL text.

    The split is not inside a condition, so that Spark shares it with ``tokens`` of the same text.
    """
    return F.coalesce(F.array_size(tokens(text)), F.lit(0)).cast("bigint")


def index_terms(text: Column) -> Column:
    """Lower-cased, non-empty tokens for a term index."""
    return F.filter(F.transform(tokens(text), lambda t: F.lower(t)), lambda t: F.length(t) > 0)


def post_terms(texts: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``term`` for every term of ``index_terms``.

    An outer explode splits each text once; a plain one splits it again to test for terms.
    """
    pieces = texts.select(*columns, F.explode_outer(tokens(F.col("text"))).alias("term"))
    return pieces.select(*columns, F.lower("term").alias("term")).where("term != ''")
