"""Influence of accounts in the retweet network: a weighted PageRank over who retweets whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sinks.tables import materialize

DAMPING = 0.85
ERROR = 0.001


def retweet_links(posts: DataFrame) -> DataFrame:
    """``retweeter``, ``author`` and ``weight``: how many posts of the author the account passed on.

    Copies of a retweet count once. Rows without one of the three ids and
    accounts that retweet themselves give no link.
    """
    rows = posts.where(F.col("retweeted_status.id").isNotNull()).select(
        F.col("user.id").alias("retweeter"), F.col("retweeted_status.user.id").alias("author"), "id")
    # The comparison also drops rows where either account is NULL.
    return (rows.where(F.col("retweeter") != F.col("author")).distinct()
            .groupBy("retweeter", "author").agg(F.count("id").alias("weight")))


def rank_accounts(links: DataFrame, damping: float = DAMPING, error: float = ERROR) -> DataFrame:
    """``user_id``, ``score`` and ``retweeters`` for every account at either end of a link.

    The score is the share of steps that an endless walk spends at the account.
    At each step the walker follows a link out with probability ``damping``, in
    proportion to its weight, and else jumps anywhere; without a link out it
    always jumps. Every round moves the scores one step and is written to the
    checkpoint folder, so that a lost executor repeats one round at most.

    Rounds end when no score moved by more than ``error`` times what an account
    gets from jumps alone. All later changes of a score then add up to less
    than ``error`` times the score itself, since they follow the same links as
    the jumps do. Joins are sort-merge joins: a broadcast would pass the scores
    through the driver in every round.
    """
    out = links.groupBy("retweeter").agg(F.sum("weight").alias("total"))
    shares = materialize(links.join(out.hint("merge"), "retweeter").select("retweeter", "author", (F.col("weight") / F.col("total")).alias("share")), "influence-links")
    ends = shares.select(F.col("author").alias("user_id"), F.lit(1).alias("linked"), F.lit(False).alias("links_out")).unionAll(
        shares.select("retweeter", F.lit(0), F.lit(True)))
    accounts = materialize(ends.groupBy("user_id").agg(F.sum("linked").alias("retweeters"), F.max("links_out").alias("links_out")), "influence-accounts")
    n = accounts.count()
    if not n:
        return accounts.select("user_id", F.lit(0.0).alias("score"), "retweeters")
    scores = accounts.withColumn("score", F.lit(1.0 / n))
    while True:
        idle = scores.where(~F.col("links_out")).agg(F.sum("score")).first()[0] or 0.0
        jump = (1 - damping + damping * idle) / n
        scores = materialize(_step(scores, shares, damping, jump), "influence-scores")
        if scores.agg(F.max("moved")).first()[0] <= error * (1 - damping) / n:
            return scores.select("user_id", "score", "retweeters")


def _step(scores: DataFrame, shares: DataFrame, damping: float, jump: float) -> DataFrame:
    """Pass every score on along the links; the accounts' own rows travel in the same aggregate."""
    passed = shares.join(scores.select(F.col("user_id").alias("retweeter"), "score").hint("merge"), "retweeter").select(
        F.col("author").alias("user_id"), (F.col("share") * F.col("score")).alias("received"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("score", "double"), ("retweeters", "bigint"), ("links_out", "boolean"))])
    own = scores.select("user_id", F.lit(0.0).alias("received"), "score", "retweeters", "links_out")
    moved = passed.unionAll(own).groupBy("user_id").agg(
        F.sum("received").alias("received"), *[F.max(c).alias(c) for c in ("score", "retweeters", "links_out")])
    score = damping * F.col("received") + jump
    return moved.select("user_id", "retweeters", "links_out", score.alias("score"), F.abs(score - F.col("score")).alias("moved"))
