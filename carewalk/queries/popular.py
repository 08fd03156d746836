"""Queries on the most-referred providers and their induced subgraph."""

from pyspark.sql import DataFrame, SparkSession

from carewalk.operators import degrees, reachability, similarity
from carewalk.operators.pagerank import pagerank
from carewalk.operators.popularity import PopularSet, in_degrees, most_referred
from carewalk.operators.rank_rules import LENIENT_SETTINGS
from carewalk.plans import cuts
from carewalk.plans.cuts import DEFAULT_POPULAR_SIZE
from carewalk.scratch import new_folder
from carewalk.sources.tables import read_table, read_tables

CUT_SIZES = (750, 1000, 5000)
INNER_CIRCLE_SIZE = 750
CLOSEST_PER_MEMBER = 10


def most_referred_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5000 providers by in-degree, with their positions and referral counts."""
    top_n = most_referred(
        in_degrees(read_table(spark, data_dir, "referrals")), DEFAULT_POPULAR_SIZE
    )
    return top_n.withColumn("place", top_n.place.cast("long"))


def popular_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrals among the 5000 most-referred providers, including duplicates."""
    referrals = read_table(spark, data_dir, "referrals")
    popular = PopularSet.of(referrals, DEFAULT_POPULAR_SIZE)
    return cuts.publish_popular_edges(referrals, popular, new_folder(spark, "edges"))


def popular_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last names of the 5000 most-referred providers."""
    referrals, *lookups = read_tables(
        spark, data_dir, "referrals", "providers", "taxonomy"
    )
    popular = PopularSet.of(referrals, DEFAULT_POPULAR_SIZE)
    return cuts.publish_popular_names(*lookups, popular, new_folder(spark, "names"))


def popular_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the subgraph induced by the 5000 most-referred providers."""
    referrals = read_table(spark, data_dir, "referrals")
    popular = PopularSet.of(referrals, DEFAULT_POPULAR_SIZE)
    edges = cuts.publish_popular_edges(
        referrals, popular, new_folder(spark, "edges"), as_table=True
    )
    return pagerank(edges, LENIENT_SETTINGS).ranks()


def popular_cut_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure graph coverage when filtering to the 750, 1000 or 5000 most-referred providers."""
    return degrees.compute_top_n_coverage(
        read_table(spark, data_dir, "referrals"), CUT_SIZES
    )


def popular_shared_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among the 750 most-referred, find each one's top 10 by Jaccard similarity of referrers."""
    referrals = read_table(spark, data_dir, "referrals")
    popular = PopularSet.of(referrals, INNER_CIRCLE_SIZE)
    return similarity.most_similar_members(referrals, popular, CLOSEST_PER_MEMBER)


def hops_to_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's hop count to the nearest of the 750 most-referred providers."""
    referrals = read_table(spark, data_dir, "referrals")
    return reachability.nearest_members(
        referrals, PopularSet.of(referrals, INNER_CIRCLE_SIZE)
    )
