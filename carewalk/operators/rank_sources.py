"""PageRank attribution: inflows, top contributors, mass balance and spam mass."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, try_divide, when

from carewalk.operators import edges, rank_rules, rank_state
from carewalk.operators.ordering import order_by_score_desc, top_k_rows_per_group
from carewalk.operators.rank_graph import RankGraph
from carewalk.operators.rank_rules import CONTINUE, DEFAULT_SETTINGS, RankSettings
from carewalk.operators.skew import broadcast_if_small
from carewalk.operators.standings import non_null_ranks
from carewalk.scratch import materialize


def join_rank_with_inflow(state: DataFrame) -> DataFrame:
    """Full outer join each id's stored rank with its aggregated incoming contributions."""
    stored_ranks = state.filter("user_id IS NOT NULL").select(
        "user_id", lit(True).alias("has_state"), "pagerank"
    )
    joined = stored_ranks.join(rank_state.inflows(state), "user_id", "full")
    return joined.fillna({"has_state": False, "n_shares": 0})


def top_contributors(state: DataFrame, n_targets: int, per_target: int) -> DataFrame:
    """Return the top referrers of the `n_targets` highest-ranked ids, with their inflow share."""
    top_targets = (
        non_null_ranks(state).orderBy(desc("pagerank"), "user_id").limit(n_targets)
    )
    contributions = (
        rank_state.explode_contributions(state.dropna(subset=["user_id", "pagerank"]))
        .join(
            broadcast_if_small(top_targets.select("user_id"), n_targets),
            "user_id",
            "left_semi",
        )
        .groupBy("user_id", "follower_id")
        .agg(F.sum("share").alias("contribution"))
    )
    totals = contributions.groupBy("user_id").agg(F.sum("contribution").alias("total"))
    top_contributions = top_k_rows_per_group(
        contributions,
        ["user_id"],
        order_by_score_desc("contribution", "follower_id"),
        per_target,
    )
    return top_contributions.join(totals, "user_id").select(
        "user_id",
        "follower_id",
        "place",
        "contribution",
        try_divide("contribution", "total").alias("share"),
    )


def mass_balance(history: DataFrame, referrals: DataFrame) -> DataFrame:
    """Return the total rank before and after each step of an unweighted run, and the rank lost.

    `unsent` is rank held by nodes with no non-null target, and `leaked` is rank sent to providers
    with no outgoing referrals. `history` holds all states of the run, as returned by
    `StoredRankRun.history`.
    """
    nodes = history.filter("step = 0").select("user_id")
    referrals_with_target = referrals.filter("user_id IS NOT NULL").select(
        *edges.ENDPOINT_COLUMNS
    )
    exit_weights = (
        edges.hubs(referrals_with_target)
        .join(referrals_with_target, nodes, "user_id", "left_anti")
        .groupBy("follower_id")
        .agg(count("*").alias("exit_weight"))
    )
    step_states = history.filter("step > 0").join(
        exit_weights, col("user_id").eqNullSafe(col("follower_id")), "left"
    )
    previous_rank = col("previous_pagerank")
    return (
        step_states.groupBy("step")
        .agg(
            F.sum(previous_rank).alias("total_before"),
            F.sum(when(col("out_weight") == 0, previous_rank)).alias("unsent"),
            F.sum(previous_rank * try_divide("exit_weight", "out_weight")).alias(
                "leaked"
            ),
            count("pagerank").alias("n_ranked"),
            F.sum("pagerank").alias("total_after"),
        )
        .fillna(0)
    )


def untrusted_shares(
    referrals: DataFrame,
    trusted_ids: DataFrame,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each node's rank and the fraction of it that originates outside `trusted_ids`.

    `trusted_ids` must be distinct. Every node receives a base (teleport) rank, so fake or
    mistyped referrers inflate the rank of their targets. The update is linear, so their rank can
    be tracked as a second score (the spam mass of Gyongyi et al., VLDB 2006).
    """
    with RankGraph(referrals) as graph:
        trust_flags = trusted_ids.toDF("user_id").withColumn("is_trusted", lit(True))
        nodes = graph.followers().join(trust_flags, "user_id", "left")
        state_table = materialize(nodes, node_count=count("user_id"))
        node_count = state_table.metrics["node_count"]
        damping = settings.damping

        is_trusted = col("is_trusted")
        initial_rank = rank_rules.start_rank(node_count)
        state = state_table.rows.withColumns(
            {
                "pagerank": initial_rank,
                "untrusted": when(is_trusted, 0.0).otherwise(initial_rank),
            }
        )
        untrusted_rank = rank_rules.new_rank("untrusted_inflow", damping, node_count)
        column_updates = {
            "pagerank": rank_rules.new_rank("pagerank_inflow", damping, node_count),
            "previous_pagerank": col("pagerank"),
            "untrusted": when(is_trusted, damping * col("untrusted_inflow")).otherwise(
                untrusted_rank
            ),
        }
        for step in itertools.count(1):
            next_state = graph.gather(state, ["pagerank", "untrusted"]).withColumns(
                column_updates
            )
            state_table = state_table.replace(
                next_state.select(*state.columns, "previous_pagerank"),
                max_diff=F.max(rank_rules.rank_change()),
            )
            state = state_table.rows.drop("previous_pagerank")
            if (
                settings.status(step, state_table.metrics["max_diff"], node_count)
                != CONTINUE
            ):
                break
    untrusted_share = try_divide("untrusted", "pagerank").alias("untrusted_share")
    return state.select("user_id", "pagerank", untrusted_share)
