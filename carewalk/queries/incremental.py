"""Queries that return each incremental job's table after all input lines have been processed."""

from pyspark.sql import DataFrame, SparkSession

from carewalk.scratch import new_folder
from carewalk.sources.tables import read_table, read_tables
from carewalk.streaming.counts import MostReferred, StateFlows, WeeklyVolume
from carewalk.streaming.directory import CurrentDirectory, DirectoryHistory
from carewalk.streaming.graph import EdgeIngest, NewPairs, PairTotals, RankRefresh
from carewalk.streaming.runner import backfill, replay


def merge_provider_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider directory after applying upserts and deletes from the weekly files."""
    lines, providers = read_tables(spark, data_dir, "provider_lines", "providers")
    return backfill(
        CurrentDirectory(spark, new_folder(spark, "directory"), providers), lines
    )


def merge_referral_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per referral pair after merging incoming lines into last year's referrals."""
    lines, referrals = read_tables(spark, data_dir, "referral_lines", "referrals")
    return backfill(PairTotals(spark, new_folder(spark, "pairs"), referrals), lines)


def stream_referral_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of referral lines into a typed edge table with exactly-once semantics."""
    lines = read_table(spark, data_dir, "referral_lines")
    return replay(EdgeIngest(spark, new_folder(spark, "ingest")), lines)


def stream_most_referred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 750 providers by running count of incoming referrals."""
    lines = read_table(spark, data_dir, "referral_lines")
    return replay(MostReferred(spark, new_folder(spark, "most-referred")), lines)


def stream_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly incoming referrals per provider, with late arrivals counted separately."""
    lines = read_table(spark, data_dir, "referral_lines")
    return replay(WeeklyVolume(spark, new_folder(spark, "weekly")), lines)


def stream_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed referrals by month, source state and destination state."""
    lines, providers = read_tables(spark, data_dir, "referral_lines", "providers")
    return replay(StateFlows(spark, new_folder(spark, "flows"), providers), lines)


def stream_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referral pairs absent from last year's graph, each with its first-seen line."""
    lines, referrals = read_tables(spark, data_dir, "referral_lines", "referrals")
    return replay(NewPairs(spark, new_folder(spark, "new-pairs"), referrals), lines)


def stream_directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of provider state and taxonomy code from out-of-order lines."""
    lines = read_table(spark, data_dir, "provider_lines")
    return replay(DirectoryHistory(spark, new_folder(spark, "history")), lines)


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published ranks after streaming new referrals into last year's graph."""
    lines, referrals = read_tables(spark, data_dir, "referral_lines", "referrals")
    return replay(RankRefresh(spark, new_folder(spark, "ranks"), referrals), lines)
