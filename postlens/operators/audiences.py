"""How far the audiences of followed accounts overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sinks.tables import materialize

BLOCK = 1000  # accounts of one follower that meet in one group


def _meetings(lists: DataFrame, account: str, own: str, other: str) -> DataFrame:
    """Each account of a follower's list once for every block that its own block meets."""
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    return lists.select("tag", "follower_id", F.col("user_id").alias(account), F.col("block").alias(own), blocks.alias(other))


def audience_overlap(edges: DataFrame, block: int = BLOCK) -> DataFrame:
    """``tag``, ``user_a``, ``user_b``, ``shared`` and ``jaccard`` for accounts that share a follower under a tag.

    Accounts meet through their followers: only those in one follower's list of
    accounts are compared. A list longer than ``block`` is dealt into blocks, and
    each pair of blocks meets on its own, so that a follower of very many
    accounts is spread over many tasks. Followers of a single account are left
    out early. Repeated edges count once; edges with a NULL in any key not at all.
    """
    keys = ["tag", "user_id", "follower_id"]
    edges = materialize(edges.select(*keys).dropna().distinct(), "audiences")
    counts = edges.groupBy("tag", "follower_id").agg(F.count("*").alias("accounts")).where("accounts > 1")
    lists = edges.join(counts, ["tag", "follower_id"]).withColumn("blocks", F.ceil(F.col("accounts") / block))
    lists = lists.withColumn("block", F.pmod(F.xxhash64("user_id"), "blocks"))
    met = _meetings(lists, "user_a", "row", "column").join(
        _meetings(lists, "user_b", "column", "row"), ["tag", "follower_id", "row", "column"]).where("user_a < user_b")
    pairs = met.groupBy("tag", "user_a", "user_b").agg(F.count("*").alias("shared"))
    sizes = edges.groupBy("tag", "user_id").agg(F.count("*").alias("audience"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select("tag", F.col("user_id").alias(f"user_{side}"), F.col("audience").alias(f"size_{side}")), ["tag", f"user_{side}"])
    return pairs.select("tag", "user_a", "user_b", "shared", (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("jaccard"))


def retweets_by_followers(posts: DataFrame, edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """How many retweets of each account in ``accounts`` (``user_id``) come from its followers, and from how many.

    ``edges`` are pairs of ``user_id`` and ``follower_id``. Accounts do not count
    as their own retweeters; accounts without retweets give no row. Followers
    are looked up by account and retweeter, so a viral account is spread over
    all tasks.
    """
    passed_on = posts.where("retweeted_status.id is not null and user.id != retweeted_status.user.id").select(
        F.col("retweeted_status.user.id").alias("user_id"), "id", F.col("user.id").alias("follower_id"))
    passed_on = passed_on.join(accounts.select("user_id").distinct(), "user_id", "left_semi")
    fans = edges.select("user_id", "follower_id", F.lit(True).alias("fan")).distinct()
    rows = passed_on.join(fans, ["user_id", "follower_id"], "left")
    return rows.groupBy("user_id").agg(
        F.count_distinct("id").alias("retweets"), F.count_distinct(F.when(F.col("fan"), F.col("id"))).alias("follower_retweets"),
        F.count_distinct("follower_id").alias("retweeters"),
        F.count_distinct(F.when(F.col("fan"), F.col("follower_id"))).alias("follower_retweeters"))
