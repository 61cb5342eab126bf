"""Properties of whole-table results that hold whatever the data: ranges, sums and set identities."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.operators import followers as fo
from postlens.plans import collection, followers, timelines
from postlens.sources.tables import follower_edges, posts, snapshots


def test_diversity_lies_in_the_unit_interval_and_bins_sum_to_rated_users(spark, sf01):
    diversity = timelines.lexical_diversity(spark, sf01)
    rated = diversity.where(F.col("lexical_diversity").isNotNull())
    bad = rated.where((F.col("lexical_diversity") <= 0) | (F.col("lexical_diversity") > 1)).count()
    assert bad == 0
    assert diversity.where(F.col("lexical_diversity").isNull() & (F.col("total_words") > 0)).count() == 0
    bins = timelines.diversity_histogram(spark, sf01).orderBy("bin").collect()
    assert [b.bin for b in bins] == list(range(50))
    assert sum(b.users for b in bins) == rated.count()
    for a, b in zip(bins, bins[1:]):
        assert abs(a.upper_edge - b.lower_edge) < 1e-12


def test_gained_minus_lost_is_the_change_in_distinct_followers(spark, sf01):
    edges, heads = follower_edges(spark, sf01), snapshots(spark, sf01)
    both = fo.both_headers(heads)
    sizes = (edges.join(both, "user_id", "left_semi").select("user_id", "tag", "follower_id")
             .distinct().groupBy("user_id").agg(
                 F.count_if(F.col("tag") == fo.INITIAL).alias("n_initial"),
                 F.count_if(F.col("tag") == fo.FINAL).alias("n_final")))
    lost = followers.followers_lost(spark, sf01).groupBy("user_id").agg(F.count("*").alias("lost"))
    gained = followers.followers_gained(spark, sf01).groupBy("user_id").agg(F.count("*").alias("gained"))
    joined = (sizes.join(lost, "user_id", "left").join(gained, "user_id", "left")
              .select("user_id", "n_initial", "n_final",
                      F.coalesce("lost", F.lit(0)).alias("lost"),
                      F.coalesce("gained", F.lit(0)).alias("gained")))
    rows = joined.collect()
    assert rows
    for r in rows:
        assert r.gained - r.lost == r.n_final - r.n_initial, r.user_id


def test_routing_does_not_depend_on_partitioning(spark, sf01, odd):
    from postlens.functions.terms import load_terms
    from postlens.operators.collect import route
    from postlens.sources.tables import tracked_terms
    for root in (sf01, odd):
        terms = load_terms(tracked_terms(spark, root))
        p = posts(spark, root)
        one = route(p.repartition(1), terms).select("id", "facet").collect()
        many = route(p.repartition(11, "text"), terms).select("id", "facet").collect()
        assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


def test_daily_facet_counts_add_up_to_routed_rows(spark, sf01):
    daily = collection.facet_daily_counts(spark, sf01).agg(F.sum("posts")).first()[0]
    routed = collection.facet_key(spark, sf01).where(F.col("facet").isNotNull()).count()
    assert daily == routed
