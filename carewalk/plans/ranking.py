"""The end-to-end PageRank job and its individually runnable stages.

Each job overwrites its outputs and returns its main output as written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from carewalk.operators import rank_rules, rank_state, standings
from carewalk.operators.pagerank import advance_ranks, stored_pagerank
from carewalk.operators.rank_rules import DEFAULT_SETTINGS, RankSettings
from carewalk.operators.report import top_providers
from carewalk.scratch import materialize, scope
from carewalk.sources import files
from carewalk.sources.tables import write_table
from carewalk.sources.text import write_delimited, write_number

# Report row limit for each preset.
REPORT_PRESETS = {"top-750": 750, "top-1000": 1000}
DEFAULT_TOP_N = REPORT_PRESETS["top-750"]


def rank_and_report(
    referrals: DataFrame,
    providers: DataFrame,
    taxonomy: DataFrame,
    output_path: str,
    steps_dir: str,
    settings: RankSettings = DEFAULT_SETTINGS,
    top_n: int = DEFAULT_TOP_N,
    *,
    resume: bool = False,
    read_once: bool = False,
    ranks_output: str | None = None,
) -> DataFrame:
    """Rank all providers and publish the best `top_n` as tab-separated text, best first.

    The node count and every step go to `steps_dir`, and all final ranks as text to `ranks_output`
    if that is given. `resume` and `read_once` are those of `stored_pagerank`.
    """
    files.require_replaceable(referrals.sparkSession, output_path)
    run = stored_pagerank(
        referrals, steps_dir, settings, resume=resume, read_once=read_once
    )
    if ranks_output:
        publish_ranks(run.ranks(), ranks_output, as_text=True)
    return write_delimited(
        top_providers(run.ranks(), providers, taxonomy, top_n), output_path
    )


def preprocess(referrals: DataFrame, state_path: str, count_path: str) -> DataFrame:
    """Write the node count and the initial state for `step`."""
    node_count = referrals.agg(count_distinct("follower_id")).first()[0]
    rank_rules.require_followers(node_count)
    initial_rank = rank_rules.start_rank(node_count).alias("pagerank")
    adjacency = rank_state.following_lists(referrals)
    state = write_table(
        adjacency.select("user_id", initial_rank, "following_ids"), state_path
    )
    write_number(referrals.sparkSession, node_count, count_path)
    return state.rows


def step(
    state: DataFrame,
    state_path: str,
    max_diff_path: str,
    damping: float = DEFAULT_SETTINGS.damping,
    node_count: int | None = None,
    referrals: DataFrame | None = None,
) -> DataFrame:
    """Run one PageRank iteration on a stored state; write the new state and maximum rank change.

    Edges come from `referrals` if provided, otherwise from the state's `following_ids`. States
    saved by a full PageRank run require `referrals`. `node_count` defaults to the number of state
    rows with a non-null ID. Outputs are only modified after the iteration has been computed and
    validated.
    """
    spark = state.sparkSession
    rank_rules.validate_damping(damping)
    for output_path in (state_path, max_diff_path):
        files.require_replaceable(spark, output_path)
    if node_count is None:
        node_count = rank_state.count_nodes(state)
    rank_rules.require_followers(node_count)

    with scope(spark):
        if referrals is None:
            staged = materialize(
                rank_state.compute_next_state(state, damping, node_count),
                max_diff=F.max(rank_rules.rank_change()),
                n_lists=count("following_ids"),
            )
            rank_state.require_following_lists(staged.metrics["n_lists"])
        else:
            staged = advance_ranks(state, referrals, damping, node_count)
        rank_rules.require_comparable(staged.metrics["max_diff"])
        saved_state = write_table(staged.rows, state_path)
    write_number(spark, staged.metrics["max_diff"], max_diff_path)
    return saved_state.rows


def publish_ranks(
    state: DataFrame, output_path: str, as_text: bool = False
) -> DataFrame:
    """Write a state's IDs and ranks for `postprocess`, as a table or as tab-separated text."""
    ranks = state.select("user_id", "pagerank")
    return (
        write_delimited(ranks, output_path)
        if as_text
        else write_table(ranks, output_path).rows
    )


def postprocess(
    ranks: DataFrame,
    providers: DataFrame,
    taxonomy: DataFrame,
    output_path: str,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write the `top_n` providers of a stored state as tab-separated text, highest score first."""
    report = top_providers(ranks, providers, taxonomy, top_n, exact_order=True)
    return write_delimited(report, output_path)


def publish_leaderboard(ranks: DataFrame, output_path: str) -> DataFrame:
    """Write the full leaderboard as Parquet, globally sorted by `place` in filename order."""
    return write_table(
        standings.build_leaderboard(ranks).orderBy("place"), output_path
    ).rows
