"""Users, timelines and per-user caps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.ordering import first_n_per_group
from postlens.operators.posts import earliest_copies, originals
from postlens.sinks.tables import materialize


def distinct_users(posts: DataFrame) -> DataFrame:
    """One row per posting user: user_id, name (screen name on their lowest-id row)."""
    first = F.min(F.struct(F.col("id"), F.col("user.screen_name").alias("name"))).alias("f")
    return (posts.groupBy(F.col("user.id").alias("user_id")).agg(first)
            .select("user_id", F.col("f.name").alias("name")))


def _by_users(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``posts`` whose author is in ``users`` (user_id)."""
    return posts.join(users.select("user_id"), F.col("user.id") == F.col("user_id"), "left_semi")


def first_user_ids(posts: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest posting user ids: a hash aggregate of one long column, then a top-k."""
    return (posts.select(F.col("user.id").alias("user_id")).where(F.col("user_id").isNotNull())
            .distinct().orderBy("user_id").limit(n))


def first_users(posts: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest posting user ids: user_id, name, private.

    The ids come from a hash aggregate of one long column and a bounded
    top-k; names (screen name on the user's lowest-id row) and the private
    flag (any row marked protected) are then computed from those users' rows
    only, instead of building the whole user table first.
    """
    ids = materialize(first_user_ids(posts, n), "first-users")
    first = F.min(F.struct(F.col("id"), F.col("user.screen_name").alias("name"))).alias("f")
    private = F.max(F.coalesce(F.col("user.protected"), F.lit(False))).alias("private")
    return (_by_users(posts, ids).groupBy(F.col("user.id").alias("user_id")).agg(first, private)
            .select("user_id", F.col("f.name").alias("name"), "private"))


def originals_of(posts: DataFrame, users: DataFrame) -> DataFrame:
    """The earliest original copy of every post id that has an original copy by one of ``users``.

    All original copies of those ids are kept before the earliest is chosen,
    so the choice is the same as over the whole archive; only the chosen
    users' ids are deduplicated, not every post. Returns post_id, user_id, text.
    """
    orig = originals(posts)
    ids = materialize(_by_users(orig, users).select("id").distinct(), "user-post-ids")
    copies = orig.join(ids, "id", "left_semi")
    return earliest_copies(copies).select(F.col("id").alias("post_id"),
                                          F.col("user.id").alias("user_id"), "text")


def join_user_posts(posts: DataFrame, n: int) -> DataFrame:
    """Original posts (earliest copy per id) of the ``n`` first users, named from the user table."""
    users = materialize(first_users(posts, n).select("user_id", "name"), "chosen-users")
    return (originals_of(posts, users).join(users, "user_id")
            .select("post_id", "user_id", "name", "text"))


def cap_posts_per_user(posts: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` newest original posts, numbered from 1 by id descending.

    A post id stored several times counts once, for the author of its earliest
    copy. Spark applies the limit inside each task before the shuffle (window
    group limit), which bounds even a very active user.
    """
    author = F.struct("user.followers_count", "user.id").alias("user")
    rows = earliest_copies(originals(posts).select("id", "ingested_at", "source", author))
    rows = rows.select(F.col("user.id").alias("user_id"), F.col("id").alias("post_id"))
    return first_n_per_group(rows, ["user_id"], [F.desc("post_id")], n)


def timeline_batch(posts: DataFrame, n_users: int, per_user: int) -> tuple[DataFrame, DataFrame]:
    """Posts to store as user timelines, and the chosen users skipped as private.

    Users are the ``n_users`` smallest ids; private users are dropped after the
    choice. Each remaining user keeps up to ``per_user`` newest original posts,
    one row per id (earliest landed copy), named from the user table.
    """
    picked = materialize(first_users(posts, n_users), "chosen-users")
    skipped = picked.where(F.col("private")).select("user_id", "name")
    keep = picked.where(~F.col("private")).select("user_id", "name")
    orig = originals_of(posts, keep)
    capped = first_n_per_group(orig.join(keep, "user_id"), ["user_id"], [F.desc("post_id")],
                               per_user, "_n")
    return capped.select("post_id", "user_id", "name", "text"), skipped


def sanity_counts(posts: DataFrame, store: DataFrame) -> DataFrame:
    """users, user_tweets and users_with_tweets as (measure, value) rows."""
    users = posts.agg(F.lit("users").alias("measure"), F.count_distinct("user.id").alias("value"))
    rows = store.agg(F.lit("user_tweets").alias("measure"), F.count("*").alias("value"))
    with_posts = store.agg(F.lit("users_with_tweets").alias("measure"),
                           F.count_distinct("user_id").alias("value"))
    return users.unionByName(rows).unionByName(with_posts)
