"""Queries that ingest raw lines and validate referrals, the provider directory and the taxonomy."""

from pyspark.sql import DataFrame, SparkSession

from carewalk.operators import directory, quality
from carewalk.plans import loading
from carewalk.scratch import new_folder
from carewalk.sources.lines import parse_referrals
from carewalk.sources.tables import read_table, read_tables


def load_referral_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw referral lines into a typed edge table, keeping one row per input line."""
    lines = read_table(spark, data_dir, "referral_lines")
    return loading.load_referrals(lines, new_folder(spark, "edges"))


def load_provider_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw directory lines as the rank jobs do: split on every comma and strip quotes."""
    lines = read_table(spark, data_dir, "provider_lines")
    return loading.load_directory(lines, new_folder(spark, "directory"))


def load_provider_lines_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw directory lines as quoted CSV, so commas in names do not shift columns."""
    lines = read_table(spark, data_dir, "provider_lines")
    output_dirs = (new_folder(spark, label) for label in ("directory", "quarantine"))
    return loading.load_quoted_directory(lines, *output_dirs)


def validate_referral_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each referral line before it is loaded into the graph."""
    inputs = read_tables(spark, data_dir, "referral_lines", "providers")
    output_dirs = (
        new_folder(spark, label) for label in ("edges", "quarantine", "verdicts")
    )
    return loading.validate_referrals(*inputs, *output_dirs)


def referrals_to_closed_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers that received referrals while the directory listed them as closed."""
    referrals = parse_referrals(
        read_table(spark, data_dir, "referral_lines").distinct()
    )
    provider_records = directory.whole_records(
        read_table(spark, data_dir, "provider_lines")
    )
    return quality.count_referrals_while_closed(referrals, provider_records)


def audit_provider_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers with duplicate or malformed rows, missing names or unknown taxonomy codes."""
    return quality.find_directory_issues(
        *read_tables(spark, data_dir, "providers", "taxonomy")
    )


def provider_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the wide directory to a lookup of ID, display name, location and taxonomy code."""
    return directory.display_names(read_table(spark, data_dir, "providers"))


def provider_name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each provider name field to detect missing and oversized values."""
    return quality.name_lengths(read_table(spark, data_dir, "providers"))


def taxonomy_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected providers for each code the next taxonomy release adds, removes or changes."""
    lines, *current_tables = read_tables(
        spark, data_dir, "taxonomy_lines", "taxonomy", "providers"
    )
    release = loading.load_release(lines, new_folder(spark, "release"))
    return quality.release_impact(release, *current_tables)
