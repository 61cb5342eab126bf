"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Every word gets a terminator and is rotated to start at each of its places.
Two words that differ in one character share the rotation that begins behind
it, up to the character itself; where one word lacks the character, its whole
rotation equals that prefix. So sorting the rotations brings all such words
together, in groups that hold at most one word for each character and the word
without it. One scan over each group tells every member how many neighbours
it has there and which is the most frequent; no pairs are listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.sinks.tables import materialize

END = "\0"
PLAIN_KEY = 64  # longer rotations are compared by digest, so that a long word costs no square of its length
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, shortest: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key`` and ``word``: each run of at least ``shortest`` Latin letters, A-Z in lower case.

    Null texts have no words; repeated words give repeated rows.
    """
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"([A-Za-zÀ-ÿ]{{{shortest},}})"), F.lit(1))
    return docs.select(F.col(f"`{key}`"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def _rotations(words: DataFrame) -> DataFrame:
    """Two kinds of rows for each place in a word, ``key`` and ``rank``.

    ``skips`` is 0 for the whole rotation and 1 for the rotation without its
    last character. ``first`` tells the first character of a run of equal ones:
    deleting any of the run gives the same word, which counts once.
    """
    size, place = F.char_length("word"), (F.col("step") / 2).cast("int")
    steps = words.where(~F.contains("word", F.lit(END))).select("rank", "word", F.explode(F.sequence(F.lit(0), 2 * size)).alias("step"))
    rows = steps.select("rank", "word", place.alias("place"), (F.col("step") % 2).alias("skips"))
    key = F.concat(F.substring("word", F.col("place") + F.col("skips") + 1, size), F.lit(END), F.left("word", F.col("place")))
    first = (F.col("place") == 0) | (F.substring("word", F.col("place"), F.lit(1)) != F.substring("word", F.col("place") + 1, F.lit(1)))
    return rows.select(F.when(F.char_length(key) <= PLAIN_KEY, key).otherwise(F.sha2(key, 256)).alias("key"), "rank",
                       F.col("skips").cast("byte").alias("skips"), (first & (F.col("skips") == 1)).cast("byte").alias("first"))


def _neighbours(words: DataFrame) -> DataFrame:
    """Columns ``rank``, ``n_near`` and ``best`` (the lowest rank among the near words) for words that have any."""
    group = Window.partitionBy("key").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = _rotations(words).select(
        "rank", "skips", "first", F.count("*").over(group).alias("size"), F.sum("skips").over(group).alias("skipping"),
        F.sum("first").over(group).alias("firsts"), F.min("rank").over(group).alias("lowest"),
        F.nth_value("rank", 2).over(group).alias("second")).where("size > 1")
    shorter = F.col("first") * (F.col("size") - F.col("skipping"))  # the word without the character, if it is there
    near = F.when(F.col("skips") == 1, F.col("skipping") - 1 + shorter).otherwise(F.col("firsts"))
    best = F.when(F.col("rank") == F.col("lowest"), F.col("second")).otherwise(F.col("lowest"))
    return scanned.groupBy("rank").agg(F.sum(near).alias("n_near"), F.min(best).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow the column ``up`` of each ``rank`` to its end; every round doubles the distance covered."""
    while True:
        above = forms.select(F.col("rank").alias("up"), F.col("up").alias("above"))
        joined = materialize(forms.join(above, "up", "left"), "spelling-roots")
        forms = joined.select("rank", F.coalesce("above", "up").alias("up"))
        if joined.where("above is not null").isEmpty():
            return forms


def group_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10, word: str = "word") -> DataFrame:
    """Every distinct word with its near words and the spelling that it is likely a variant of.

    ``words`` holds one row for each occurrence. Words of at least ``shortest``
    characters and ``least`` occurrences count; null words are left out. The form
    of a word is its most frequent near word (ties: the first in code-point
    order) if that occurs at least ``ratio`` times as often, else null; ``ratio``
    must be above 1. ``root`` is the last word reached by following forms, or the
    word itself. A word that holds U+0000 has no near words.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    chosen = words.select(F.col(f"`{word}`").alias("word")).where(F.char_length("word") >= shortest)
    counted = chosen.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    ranked = counted.orderBy(F.desc("n"), "word").withColumn("rank", F.monotonically_increasing_id())
    ranked = materialize(ranked, "spelling-words")
    best = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = ranked.select("rank", "word", "n").join(_neighbours(ranked), "rank", "left").join(best, "best", "left")
    near = materialize(near, "spelling-neighbours")
    frequent: Column = F.col("form_n") >= ratio * F.col("n")
    roots = _roots(near.where(frequent).select("rank", F.col("best").alias("up")))
    last = roots.join(ranked.select(F.col("rank").alias("up"), F.col("word").alias("root")), "up").select("rank", "root")
    return near.join(last, "rank", "left").select(
        "word", F.when(frequent, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n"))
