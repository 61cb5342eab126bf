"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sinks.tables import materialize

TASK_ROWS = 500_000  # links that a task writes, about, however many shuffle partitions there are


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Each round hangs all larger neighbours of a node on its smallest one, then
    does the same for the smaller neighbours; the number of rounds grows with
    the logarithm of the largest component. Rounds are written tables, so a
    lost executor costs one round at most. A node with very many links is
    folded to its minimum inside each task first. Self links and repeated
    links do no harm; an empty table has no components. The links are counted
    first, so they should be a written table.
    """
    tasks = ceil(2 * links.count() / TASK_ROWS) or 1  # no round has more rows than both directions of the links
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .where("a > b").distinct().coalesce(tasks), "links")
    while True:
        ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        ends = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 or up = 1 and down = 1").isEmpty():  # every node hangs on its root alone
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written before each join, so that adaptive execution can split the links of a hub.
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).coalesce(tasks), "least")
        larger = (links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
                       .where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        larger = materialize(larger.coalesce(tasks), "links")
        least = materialize(larger.groupBy("a").agg(F.min("b").alias("least")).coalesce(tasks), "least")
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().coalesce(tasks), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
