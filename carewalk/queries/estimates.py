"""Low-cost approximate queries for exploring very large graphs."""

from pyspark.sql import DataFrame, SparkSession

from carewalk.operators import directory, similarity, sketches, walks
from carewalk.sources.tables import read_table, read_tables

HEAVY_HITTER_MIN_SHARE = 0.001
PERCENTILES = (50, 90, 99)
MIN_JACCARD = 0.4
MIN_REFERRERS = 5


def approx_distinct_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct referrers per provider; the row with a null ID holds the overall count."""
    return sketches.distinct_referrers(read_table(spark, data_dir, "referrals"))


def approx_most_referred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters that receive at least 0.1% of all referrals, with approximate counts."""
    return sketches.frequent_targets(
        read_table(spark, data_dir, "referrals"), HEAVY_HITTER_MIN_SHARE
    )


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the stored ranks, per state and overall."""
    saved_ranks, providers = read_tables(spark, data_dir, "saved_ranks", "providers")
    return sketches.rank_quantiles(
        saved_ranks, directory.provider_states(providers), PERCENTILES
    )


def approx_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate random walk probabilities at reduced cost, with an L1 error of at most 0.1."""
    return walks.rough_ranks(read_table(spark, data_dir, "referrals"))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of providers reachable within two hops of each referrer."""
    return sketches.two_hop_reach(read_table(spark, data_dir, "referrals"))


def approx_similar_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider pairs across the graph whose referrer sets have high Jaccard similarity."""
    referrals = read_table(spark, data_dir, "referrals")
    return similarity.similar_pairs(referrals, MIN_JACCARD, MIN_REFERRERS)
