"""Batched PageRank runs that share Spark jobs but converge independently."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
)

from carewalk.operators import rank_rules
from carewalk.operators.rank_graph import RankGraph
from carewalk.operators.rank_rules import CONTINUE, DEFAULT_SETTINGS, RankSettings
from carewalk.operators.skew import broadcast_if_small
from carewalk.scratch import materialize


def pagerank_by_group(
    referrals: DataFrame, group_col: str, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run PageRank separately for each non-null `group_col` value, using that group's node count.

    Returns `group_col`, `user_id`, `pagerank` and `steps_run`. Rows are partitioned by provider
    rather than by group, so skewed group sizes are safe. A graph that cannot be ranked gets null
    ranks and does not block the other groups.
    """
    rank = rank_rules.new_rank("pagerank_inflow", settings.damping, col("node_count"))
    threshold = lit(settings.threshold)
    if settings.scale_threshold:
        threshold = try_divide(threshold, "node_count")
    update_exprs = {
        "pagerank": rank,
        "settled": F.abs(rank - col("pagerank")) < threshold,
    }

    edges = materialize(referrals.filter(isnotnull(group_col)))
    converged_results = []
    with RankGraph(edges.rows, by=[group_col], n_rows=edges.count) as graph:
        table = materialize(graph.followers())
        active = _init_ranks_by_group(table.rows, group_col)
        for step in range(1, settings.max_steps + 1):
            inflows = graph.gather(active, ["pagerank"])
            table = table.replace(
                inflows.withColumns(update_exprs).drop("pagerank_inflow")
            )
            result = table.rows.select(
                group_col, "user_id", "pagerank", lit(step).alias("steps_run")
            )
            if step == settings.max_steps:
                break

            convergence = table.rows.groupBy(group_col).agg(
                bool_and("settled").alias("converged")
            )
            group_status = materialize(convergence, converged=count_if("converged"))
            active, n_converged = (
                table.rows.drop("settled"),
                group_status.metrics["converged"],
            )
            if n_converged == group_status.count:
                break
            if n_converged:
                converged = broadcast_if_small(
                    group_status.rows.filter("converged"), n_converged
                )
                converged_results.append(
                    materialize(result.join(converged, group_col, "left_semi")).rows
                )
                active = active.join(converged, group_col, "left_anti")
            else:
                group_status.drop()
    edges.drop()
    return reduce(DataFrame.unionByName, converged_results, result)


def _init_ranks_by_group(nodes: DataFrame, group_col: str) -> DataFrame:
    node_counts = materialize(
        nodes.groupBy(group_col).agg(count("user_id").alias("node_count"))
    )
    nodes_with_count = nodes.join(
        broadcast_if_small(node_counts.rows, node_counts.count), group_col
    )
    return nodes_with_count.withColumn(
        "pagerank", rank_rules.start_rank(col("node_count"))
    )


def pagerank_by_damping(
    referrals: DataFrame,
    dampings: Sequence[float],
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run PageRank for each damping factor. Each run is a column, so no extra rows are shuffled.

    Returns `damping`, `user_id`, `pagerank` and `steps_run`.
    """
    if not dampings:
        raise ValueError("Give at least one damping factor.")
    for damping in dampings:
        rank_rules.validate_damping(damping)
    runs = {
        f"rank_{index}": float(damping)
        for index, damping in enumerate(sorted(set(dampings)))
    }

    with RankGraph(referrals) as graph:
        table = materialize(graph.followers(), node_count=count("user_id"))
        node_count = table.metrics["node_count"]
        state = table.rows.withColumns(
            dict.fromkeys(runs, rank_rules.start_rank(node_count))
        )
        step, final_steps = 0, {}
        while active_runs := [run for run in runs if run not in final_steps]:
            ranks = {
                r: rank_rules.new_rank(f"{r}_inflow", runs[r], node_count)
                for r in active_runs
            }
            deltas = {
                f"{run}_change": F.abs(ranks[run] - col(run)) for run in active_runs
            }
            next_state = graph.gather(state, active_runs).withColumns(ranks | deltas)
            max_deltas = {run: F.max(f"{run}_change") for run in active_runs}
            table = table.replace(
                next_state.select(*state.columns, *deltas), **max_deltas
            )
            state, step = table.rows.drop(*deltas), step + 1
            for run in active_runs:
                if settings.status(step, table.metrics[run], node_count) != CONTINUE:
                    final_steps[run] = step

    stack_args = ", ".join(
        f"{damping}D, {run}, {final_steps[run]}" for run, damping in runs.items()
    )
    stack_expr = f"stack({len(runs)}, {stack_args}) AS (damping, pagerank, steps_run)"
    unpivoted = state.selectExpr("user_id", stack_expr)
    return unpivoted.select("damping", "user_id", "pagerank", "steps_run")
