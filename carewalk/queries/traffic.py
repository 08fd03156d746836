"""Queries that aggregate referrals by provider, provider pair, state and specialty."""

from pyspark.sql import DataFrame, SparkSession

from carewalk.operators import degrees, directory, flows, rank_state, timelines
from carewalk.sources.lines import parse_referrals
from carewalk.sources.tables import read_table, read_tables


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and data quality of the referral graph before a PageRank run."""
    return degrees.profile_graph(read_table(spark, data_dir, "referrals"))


def provider_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's in-degree, out-degree and inbound and outbound patient volume."""
    return degrees.degrees(read_table(spark, data_dir, "referrals"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution, used to assess skew and choose a cutoff."""
    return degrees.degree_histogram(read_table(spark, data_dir, "referrals"))


def state_referral_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate referrals within and between states."""
    referrals, providers = read_tables(spark, data_dir, "referrals", "providers")
    return flows.between_states(referrals, directory.provider_states(providers))


def specialty_referral_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute referral counts and lift by source and destination classification."""
    referrals, *lookups = read_tables(
        spark, data_dir, "referrals", "providers", "taxonomy"
    )
    classifications = directory.provider_specialties(*lookups, "classification")
    return flows.between_classifications(referrals, classifications)


def referral_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each referrer's patient concentration (Herfindahl index) and top destination."""
    return flows.compute_concentration(read_table(spark, data_dir, "referrals"))


def sole_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's referrers that use no other provider in its classification."""
    referrals, *lookups = read_tables(
        spark, data_dir, "referrals", "providers", "taxonomy"
    )
    classifications = directory.provider_specialties(*lookups, "classification")
    return flows.sole_destinations(referrals, classifications)


def reciprocal_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of providers that refer to each other, with the volume in each direction."""
    return flows.find_reciprocal_pairs(read_table(spark, data_dir, "referrals"))


def saved_edges_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges that were added, dropped or reweighted since the rank state was saved."""
    saved_ranks, referrals = read_tables(spark, data_dir, "saved_ranks", "referrals")
    return flows.find_changed_pairs(
        rank_state.explode_contributions(saved_ranks), referrals
    )


def referral_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace when and via whom an infection at the most-referred provider could reach others."""
    lines = read_table(spark, data_dir, "referral_lines").distinct()
    return timelines.exposure(parse_referrals(lines))


def referral_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention of referral pairs, grouped by the month first seen."""
    lines, historical_referrals = read_tables(
        spark, data_dir, "referral_lines", "referrals"
    )
    return timelines.retention(parse_referrals(lines), historical_referrals)
