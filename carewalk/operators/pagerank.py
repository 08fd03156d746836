"""Iterative PageRank on a single graph, using the update and stopping rules in `rank_rules`."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from carewalk.operators import rank_rules
from carewalk.operators.edges import ENDPOINT_COLUMNS
from carewalk.operators.packed_pagerank import complete_step, finish_packed
from carewalk.operators.rank_graph import RankGraph
from carewalk.operators.rank_rules import DEFAULT_SETTINGS, RankSettings
from carewalk.operators.rank_run import RankRun, StoredRankRun
from carewalk.operators.routed_pagerank import block_count, run_routed
from carewalk.scratch import ScratchTable, materialize, scope

logger = logging.getLogger(__name__)

# Packing a graph costs as much as a few iterations, so it only pays off for long runs on large graphs.
PACK_ABOVE_STEPS = 10
PACK_ABOVE_NODES = 100_000
# Short runs above this row count send rank contributions along fixed routes between blocks.
ROUTE_ABOVE_ROWS = 1_000_000


def pagerank(
    referrals: DataFrame,
    settings: RankSettings = DEFAULT_SETTINGS,
    weight: Column | None = None,
    n_rows: int | None = None,
) -> RankRun:
    """Run PageRank on the followers in `referrals` until convergence or the iteration limit.

    Args:
        referrals: rows with `user_id` and `follower_id`; every duplicate row counts. The input
            is scanned more than once, so materialize it first if it is expensive to compute.
        settings: damping factor and stopping criteria.
        weight: the edge weight of each row; null or positive, and 1 by default.
        n_rows: the number of rows, if known; speeds up hot key detection.

    Returns:
        The run; `ranks()` returns the result and `trace()` the iteration history.
    """
    if weight is None and settings.max_steps <= PACK_ABOVE_STEPS:
        n_rows = referrals.count() if n_rows is None else n_rows
        if n_rows > ROUTE_ABOVE_ROWS and (n_blocks := block_count(referrals, n_rows)):
            return run_routed(referrals, n_blocks, settings)
    run = RankRun()
    with RankGraph(referrals, weight, n_rows=n_rows) as graph:
        followers = _initialize_run(run, graph, settings)
        _run_step(run, graph, settings)
        followers.drop()
        should_pack = (
            settings.max_steps > PACK_ABOVE_STEPS and run.node_count > PACK_ABOVE_NODES
        )
        if should_pack and not run.finished:
            finish_packed(run, graph, settings)
        while not run.finished:
            _run_step(run, graph, settings)
    return run


def stored_pagerank(
    referrals: DataFrame,
    checkpoint_dir: str,
    settings: RankSettings = DEFAULT_SETTINGS,
    *,
    start_ranks: DataFrame | None = None,
    resume: bool = False,
    pause_after: int | None = None,
    read_once: bool = False,
) -> StoredRankRun:
    """Like `pagerank`, but checkpoint every iteration so the run can be audited or resumed.

    Args:
        referrals: the rows to rank; a resumed run must be given the same input.
        checkpoint_dir: the directory where iterations are stored.
        settings: damping factor and stopping criteria.
        start_ranks: one `start_rank` per `user_id`, overriding the default initial rank of 1/N.
        resume: continue from the last completed iteration in `checkpoint_dir` instead of restarting.
        pause_after: leave the run unfinished once this iteration is stored.
        read_once: materialize the referrals to scratch space first; worthwhile for text sources.
    """
    run = StoredRankRun(referrals, checkpoint_dir, settings)
    if resume:
        run.resume()
    if run.finished:
        return run
    with scope(referrals.sparkSession), _build_graph(referrals, read_once) as graph:
        if run.state is None:
            _initialize_run(run, graph, settings, start_ranks).drop()
        logger.info("Rank steps are kept in %s", run.folder)
        while not run.finished and (
            pause_after is None or len(run.steps) < pause_after
        ):
            _run_step(run, graph, settings)
    return run


def advance_ranks(
    ranks: DataFrame, referrals: DataFrame, damping: float, node_count: int
) -> ScratchTable:
    """Advance `ranks` by one iteration over `referrals`, reporting the largest change as `max_diff`."""
    with RankGraph(referrals) as graph:
        out_weights = graph.followers().withColumnRenamed("user_id", "follower_id")
        state = (
            ranks.select("user_id", "pagerank")
            .join(out_weights, col("user_id").eqNullSafe(col("follower_id")), "left")
            .selectExpr("user_id", "pagerank", "zeroifnull(out_weight) AS out_weight")
        )
        next_state = _compute_next_state(graph, state, damping, node_count)
        return materialize(next_state, max_diff=F.max(rank_rules.rank_change()))


def as_start_ranks(saved_ranks: DataFrame) -> DataFrame:
    """Normalize a previous run's ranks to sum to 1, for use as a new run's `start_ranks`."""
    total = saved_ranks.agg(F.sum("pagerank")).first()[0] or 1.0
    return saved_ranks.select("user_id", (col("pagerank") / total).alias("start_rank"))


def _build_graph(referrals: DataFrame, read_once: bool) -> RankGraph:
    if not read_once:
        return RankGraph(referrals)
    edges = materialize(referrals.select(*ENDPOINT_COLUMNS))
    return RankGraph(edges.rows, n_rows=edges.count)


def _initialize_run(
    run: RankRun,
    graph: RankGraph,
    settings: RankSettings,
    start_ranks: DataFrame | None = None,
) -> ScratchTable:
    """Start the run and return the scratch table that backs its initial state."""
    followers = materialize(graph.followers(), node_count=count("user_id"))
    node_count = followers.metrics["node_count"]
    if settings.strict:
        rank_rules.require_followers(node_count)
    nodes = followers.rows
    rank = rank_rules.start_rank(node_count)
    if start_ranks is not None:
        nodes = nodes.join(start_ranks, "user_id", "left")
        rank = coalesce("start_rank", rank)
    null_previous_rank = expr("double(NULL) AS previous_pagerank")
    state = nodes.select(
        "user_id", rank.alias("pagerank"), null_previous_rank, "out_weight"
    )
    run.start(state, node_count)
    return followers


def _compute_next_state(
    graph: RankGraph, state: DataFrame, damping: float, node_count: int
) -> DataFrame:
    rank = rank_rules.new_rank("pagerank_inflow", damping, node_count)
    return graph.gather(state.drop("previous_pagerank"), ["pagerank"]).select(
        "user_id",
        rank.alias("pagerank"),
        expr("pagerank AS previous_pagerank"),
        "out_weight",
    )


def _run_step(run: RankRun, graph: RankGraph, settings: RankSettings) -> None:
    max_diff = run.write_state(
        _compute_next_state(graph, run.state, settings.damping, run.node_count)
    )
    complete_step(run, max_diff, settings)
