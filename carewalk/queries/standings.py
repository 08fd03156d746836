"""Queries that analyze PageRank results: leaderboards, percentiles, changes and attribution."""

from pyspark.sql import DataFrame, SparkSession

from carewalk.operators import directory, quality, rank_sources, standings
from carewalk.operators.pagerank import pagerank
from carewalk.operators.rank_rules import LENIENT_SETTINGS
from carewalk.plans.ranking import DEFAULT_TOP_N, publish_leaderboard
from carewalk.scratch import new_folder
from carewalk.sources.tables import read_table, read_tables

TOP_PER_STATE = 10
CONTRIBUTORS_PER_PROVIDER = 5


def _current_ranks(referrals: DataFrame) -> DataFrame:
    return pagerank(referrals, LENIENT_SETTINGS).ranks()


def rank_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full leaderboard of saved ranks, with the cumulative share of total rank."""
    saved_ranks = read_table(spark, data_dir, "saved_ranks")
    return publish_leaderboard(saved_ranks, new_folder(spark, "league"))


def top_providers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 providers in each state by nationwide PageRank."""
    referrals, providers = read_tables(spark, data_dir, "referrals", "providers")
    states = directory.provider_states(providers)
    return standings.top_k_per_state(_current_ranks(referrals), states, TOP_PER_STATE)


def rank_percentile_among_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile of each saved rank within the provider's classification."""
    saved_ranks, *lookups = read_tables(
        spark, data_dir, "saved_ranks", "providers", "taxonomy"
    )
    return standings.peer_percentiles(
        saved_ranks, directory.provider_specialties(*lookups, "classification")
    )


def rank_by_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total rank by classification, by provider type and overall."""
    referrals, *lookups = read_tables(
        spark, data_dir, "referrals", "providers", "taxonomy"
    )
    specialties = directory.provider_specialties(
        *lookups, "provider_type", "classification"
    )
    return standings.totals_by_specialty(_current_ranks(referrals), specialties)


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's change in position between the saved and current rankings."""
    referrals, saved_ranks = read_tables(spark, data_dir, "referrals", "saved_ranks")
    return standings.position_changes(saved_ranks, _current_ranks(referrals))


def rank_versus_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PageRank with in-degree using Spearman correlation and top-N overlap."""
    referrals = read_table(spark, data_dir, "referrals")
    return standings.agreement_with_degree(
        _current_ranks(referrals), referrals, DEFAULT_TOP_N
    )


def rank_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five referrers that contribute most to each of the top 750 saved ranks."""
    saved_ranks = read_table(spark, data_dir, "saved_ranks")
    return rank_sources.top_contributors(
        saved_ranks, DEFAULT_TOP_N, CONTRIBUTORS_PER_PROVIDER
    )


def rank_from_unlisted_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each rank coming from IDs not in the directory, to detect inflation."""
    referrals, providers = read_tables(spark, data_dir, "referrals", "providers")
    return rank_sources.untrusted_shares(
        referrals, directory.distinct_directory_ids(providers)
    )


def saved_rank_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the saved ranks with each provider's total incoming contributions."""
    return rank_sources.join_rank_with_inflow(
        read_table(spark, data_dir, "saved_ranks")
    )


def report_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranked providers dropped by the report's joins, with the reason and a top-N flag."""
    inputs = read_tables(spark, data_dir, "saved_ranks", "providers", "taxonomy")
    return quality.find_unreportable_providers(*inputs, DEFAULT_TOP_N)
