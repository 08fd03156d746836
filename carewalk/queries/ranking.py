"""Queries for the PageRank pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from carewalk.operators import rank_sources, standings
from carewalk.operators.pagerank import pagerank, stored_pagerank
from carewalk.operators.rank_rules import LENIENT_SETTINGS
from carewalk.plans import ranking
from carewalk.scratch import new_folder
from carewalk.sources import lines
from carewalk.sources.tables import read_table, read_tables

PAUSE_AFTER_STEP = 2


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all providers, add their directory details and publish the 750 best."""
    inputs = read_tables(spark, data_dir, "referrals", "providers", "taxonomy")
    return ranking.rank_and_report(
        *inputs, new_folder(spark, "report"), new_folder(spark, "steps")
    )


def rank_report_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-1000 report directly from raw referral, directory and taxonomy lines."""
    providers = lines.parse_directory(read_table(spark, data_dir, "provider_lines"))
    return _report_from_lines(spark, data_dir, providers)


def rank_report_from_quoted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-1000 report from quoted CSV, keeping providers whose names contain commas."""
    providers = lines.parse_quoted_directory(
        read_table(spark, data_dir, "provider_lines")
    )
    return _report_from_lines(spark, data_dir, providers)


def _report_from_lines(
    spark: SparkSession, data_dir: str, providers: DataFrame
) -> DataFrame:
    return ranking.rank_and_report(
        lines.parse_referrals(read_table(spark, data_dir, "referral_lines")),
        providers,
        lines.parse_taxonomy(read_table(spark, data_dir, "taxonomy_lines")),
        new_folder(spark, "report"),
        new_folder(spark, "steps"),
        top_n=ranking.REPORT_PRESETS["top-1000"],
        read_once=True,
    )


def rank_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial state: each referrer with rank 1/N and its adjacency list."""
    referrals = read_table(spark, data_dir, "referrals")
    return ranking.preprocess(
        referrals, new_folder(spark, "state"), new_folder(spark, "count")
    )


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration on the saved state, keeping each provider's previous rank."""
    state = read_table(spark, data_dir, "saved_ranks")
    return ranking.step(
        state, new_folder(spark, "state"), new_folder(spark, "max-diff")
    )


def rank_iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referrer's PageRank at convergence or at the iteration limit."""
    run = pagerank(read_table(spark, data_dir, "referrals"))
    return ranking.publish_ranks(run.ranks(), new_folder(spark, "ranks"))


def rank_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each iteration's maximum rank delta and status (continue, converged or limit)."""
    referrals = read_table(spark, data_dir, "referrals")
    return stored_pagerank(referrals, new_folder(spark, "steps")).trace()


def rank_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause a run after its second iteration, resume it and return all checkpointed states."""
    referrals = read_table(spark, data_dir, "referrals")
    steps_dir = new_folder(spark, "steps")
    stored_pagerank(
        referrals, steps_dir, LENIENT_SETTINGS, pause_after=PAUSE_AFTER_STEP
    )
    run = stored_pagerank(referrals, steps_dir, LENIENT_SETTINGS, resume=True)
    return run.history().select("step", "user_id", "pagerank")


def rank_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the step job once to a completed run and round-trip the ranks through text."""
    referrals = read_table(spark, data_dir, "referrals")
    base_dir = new_folder(spark, "handover")
    run = stored_pagerank(referrals, f"{base_dir}/steps")
    output_dirs = f"{base_dir}/state", f"{base_dir}/max_diff"
    state = ranking.step(
        run.state, *output_dirs, node_count=run.node_count, referrals=referrals
    )
    published_ranks = ranking.publish_ranks(state, f"{base_dir}/ranks", as_text=True)
    previous_ranks = state.selectExpr("user_id AS id", "previous_pagerank")
    return published_ranks.join(previous_ranks, expr("user_id <=> id")).select(
        *published_ranks.columns,
        "previous_pagerank",
        lit(len(run.steps) + 1).alias("steps_run"),
    )


def rank_postprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 750 providers in the saved state with name, location and taxonomy code."""
    inputs = read_tables(spark, data_dir, "saved_ranks", "providers", "taxonomy")
    return ranking.postprocess(*inputs, new_folder(spark, "report"))


def rank_mass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total rank mass before and after each iteration, with losses broken down by cause."""
    referrals = read_table(spark, data_dir, "referrals")
    run = stored_pagerank(referrals, new_folder(spark, "steps"), LENIENT_SETTINGS)
    return rank_sources.mass_balance(run.history(), referrals)


def rank_top_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn in the top 750 per iteration to check that it is stable enough to publish."""
    referrals = read_table(spark, data_dir, "referrals")
    run = stored_pagerank(referrals, new_folder(spark, "steps"), LENIENT_SETTINGS)
    return standings.top_list_changes(run.history(), ranking.DEFAULT_TOP_N)
