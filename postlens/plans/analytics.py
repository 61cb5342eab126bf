"""Approximate summaries, sentiment models and database backup/restore jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.terms import load_terms
from postlens.operators import approx, sentiment
from postlens.operators.posts import private_users
from postlens.operators.retweets import retweets
from postlens.operators.users import sanity_counts
from postlens.plans import retweets as rp
from postlens.plans.timelines import diversity_table
from postlens.session import scratch_path
from postlens.sinks import backup
from postlens.sinks.database import RunDatabase
from postlens.sinks.purge import purge_accounts
from postlens.sinks.tables import read_versioned, table_exists
from postlens.sources.tables import follower_edges, polarity_corpus, posts, snapshots, timeline_store, tracked_terms

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
HEAVY_SHARE = 0.01
DATABASE = ("posts", "follower_edges", "snapshots", "timeline_store")
# Where each table of the database names accounts.
ACCOUNT_COLUMNS = {"posts": ["user.id", "retweeted_status.user.id"], "timeline_store": ["user_id"],
                   "follower_edges": ["user_id", "follower_id"], "snapshots": ["user_id"]}


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posting users and distinct retweeted originals."""
    return approx.approx_distinct(posts(spark, root),
                                  {"users": "user.id", "originals": "retweeted_status.id"})


def approx_diversity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of users' lexical diversity from a mergeable sketch."""
    return approx.approx_quantiles(diversity_table(spark, root), "lexical_diversity", QUANTILES)


def approx_retweet_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Originals holding at least 1% of all retweet rows, found with bounded memory."""
    rows = retweets(posts(spark, root)).select(F.col("retweeted_status.id").alias("post_id"))
    hits = approx.heavy_hitters(rows, "post_id", HEAVY_SHARE)
    return hits.select(F.col("key").alias("post_id"), F.col("count_est").alias("retweets_est"))


def sentiment_train(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit on four fifths of the labelled corpus, save the model, score the held-out fifth."""
    corpus = polarity_corpus(spark, root).where(F.col("text").isNotNull())
    held = F.col("item_id") % 5 == 0
    model = sentiment.train(corpus.where(~held))
    model_dir = model_dir or scratch_path(spark, "sentiment_model")
    model.write().save(model_dir)
    from pyspark.ml import PipelineModel
    saved = PipelineModel.load(model_dir)
    scored = sentiment.predict(saved, corpus.where(held).select("item_id", "sentiment", "text"))
    return scored.select("item_id", "sentiment", "predicted", "p_positive")


def sentiment_top_retweets(spark: SparkSession, root: str) -> DataFrame:
    """Classify the texts of the top retweets with a model fit on the whole labelled corpus."""
    model = sentiment.train(polarity_corpus(spark, root))
    top = rp.top_retweets(spark, root).select("rank", "post_id", "text")
    return sentiment.predict(model, top).select("rank", "post_id", "predicted", "p_positive")


def sentiment_over_time(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Posts about each active tracked term per day, and how many of them are positive.

    The model learns from the whole labelled corpus. How well one trained
    without a fifth of it labels that fifth is written to ``report_dir`` as JSON.
    """
    corpus = polarity_corpus(spark, root)
    report = sentiment.held_out_share(corpus, F.col("item_id") % 5 == 0)
    report.write.json(report_dir or scratch_path(spark, "sentiment-report"))
    return sentiment.mood_by_term(posts(spark, root), load_terms(tracked_terms(spark, root)), sentiment.train(corpus))


def database_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of a database folder that backups copy, by name."""
    return {"posts": posts(spark, root), "follower_edges": follower_edges(spark, root),
            "snapshots": snapshots(spark, root), "timeline_store": timeline_store(spark, root)}


def table_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Which tables of a new database exist, and their rows, as one table and then all are dropped."""
    database, tables, rows = RunDatabase(spark), database_tables(spark, root), []
    for name, table in tables.items():
        database.store(name, table)

    def look(stage: str) -> None:
        for name in tables:
            present = database.exists(name)
            rows.append((stage, name, present, database.read(name).count() if present else None))

    look("loaded")
    database.drop("timeline_store")
    database.drop("timeline_store")  # dropping a missing table is no error
    look("table_dropped")
    database.drop_all()
    look("database_dropped")
    return spark.createDataFrame(rows, "stage string, table_name string, present boolean, row_count bigint")


def purge_private_accounts(spark: SparkSession, root: str, database_dir: str | None = None) -> DataFrame:
    """Remove what the stores hold about private accounts: rows removed and kept per table.

    The purged tables are new versions in ``database_dir``; a table that it does
    not hold yet comes from ``root``. A run that stopped midway is completed by the next.
    """
    database_dir = database_dir or scratch_path(spark, "purged")
    tables = {name: read_versioned(spark, f"{database_dir}/{name}") if table_exists(spark, f"{database_dir}/{name}") else table
              for name, table in database_tables(spark, root).items()}
    return purge_accounts(tables, ACCOUNT_COLUMNS, private_users(tables["posts"]), database_dir)


def _sanity(tables: dict[str, DataFrame]) -> dict[str, int]:
    return {r.measure: r.value for r in sanity_counts(tables["posts"], tables["timeline_store"]).collect()}


def backup_database(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Compressed copies of the four collection tables plus a manifest written last."""
    dest = dest or scratch_path(spark, "backup")
    return backup.backup_database(database_tables(spark, root), dest, _sanity)


def restore_database(spark: SparkSession, root: str, dest: str | None = None,
                     database_dir: str | None = None) -> DataFrame:
    """Rebuild the database ``database_dir`` from the verified backup ``dest`` and repeat its sanity counts.

    The counts are compared with those noted when the backup was made, so the
    live tables may be changed or gone. Without ``dest`` the tables of ``root``
    are backed up first.
    """
    if dest is None:
        dest = scratch_path(spark, "backup")
        backup_database(spark, root, dest)
    database_dir = database_dir or scratch_path(spark, "database")
    restored = backup.restore_database(spark, dest, database_dir)
    counts = _sanity({name: read_versioned(spark, f"{database_dir}/{name}") for name in ("posts", "timeline_store")})
    noted = backup.read_manifest(spark, dest).get("summary")
    if noted and counts != noted:
        raise backup.BackupError(f"the database restored from {dest} counts {counts}, the backup {noted}")
    return restored


APPROX_DISTINCT_USERS_SQL = """
SELECT CAST(count(DISTINCT "user".id) AS DOUBLE) AS users,
       CAST(count(DISTINCT retweeted_status.id) AS DOUBLE) AS originals FROM posts
"""

BACKUP_DATABASE_SQL = """
SELECT 'posts' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS columns FROM posts
UNION ALL SELECT 'follower_edges', count(*), 4 FROM follower_edges
UNION ALL SELECT 'snapshots', count(*), 4 FROM snapshots
UNION ALL SELECT 'timeline_store', count(*), 5 FROM timeline_store
"""

RESTORE_DATABASE_SQL = """
SELECT 'posts' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS verified FROM posts
UNION ALL SELECT 'follower_edges', count(*), true FROM follower_edges
UNION ALL SELECT 'snapshots', count(*), true FROM snapshots
UNION ALL SELECT 'timeline_store', count(*), true FROM timeline_store
"""

TABLE_LIFECYCLE_SQL = """
WITH t AS (
  SELECT 'posts' AS table_name, count(*) AS n FROM posts
  UNION ALL SELECT 'follower_edges', count(*) FROM follower_edges
  UNION ALL SELECT 'snapshots', count(*) FROM snapshots
  UNION ALL SELECT 'timeline_store', count(*) FROM timeline_store),
s AS (SELECT unnest(['loaded', 'table_dropped', 'database_dropped']) AS stage),
p AS (SELECT stage, table_name, n, stage = 'loaded' OR stage = 'table_dropped' AND table_name <> 'timeline_store' AS present
      FROM s CROSS JOIN t)
SELECT stage, table_name, present, CAST(CASE WHEN present THEN n END AS BIGINT) AS row_count FROM p
"""

PURGE_PRIVATE_ACCOUNTS_SQL = """
WITH private AS (SELECT DISTINCT "user".id AS id FROM posts WHERE "user".protected AND "user".id IS NOT NULL),
marked AS (
  SELECT 'posts' AS table_name, "user".id IN (FROM private) OR retweeted_status.user.id IN (FROM private) AS gone FROM posts
  UNION ALL SELECT 'timeline_store', user_id IN (FROM private) FROM timeline_store
  UNION ALL SELECT 'follower_edges', user_id IN (FROM private) OR follower_id IN (FROM private) FROM follower_edges
  UNION ALL SELECT 'snapshots', user_id IN (FROM private) FROM snapshots)
SELECT table_name, count(*) FILTER (gone) AS removed, count(*) FILTER (gone IS NOT TRUE) AS kept FROM marked GROUP BY 1
"""
