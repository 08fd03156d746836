"""Provider leaderboards, peer group statistics and comparisons between rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from carewalk.functions.numbers import score_key
from carewalk.operators import ordering
from carewalk.operators.popularity import in_degrees
from carewalk.operators.skew import HotKeys, broadcast_if_small
from carewalk.operators.summaries import combine_summaries
from carewalk.scratch import materialize


def non_null_ranks(ranks: DataFrame) -> DataFrame:
    """Select `user_id` and `pagerank`, dropping rows where either is missing."""
    return ranks.select("user_id", "pagerank").dropna()


def build_leaderboard(ranks: DataFrame) -> DataFrame:
    """Return each provider's position (`place`) and the cumulative share of total PageRank."""
    scores = ranks.filter("user_id IS NOT NULL").select("user_id", "pagerank")
    sort_order = [desc_nulls_last("pagerank"), asc("user_id")]
    sum_exprs = {"place": lit(1), "held": zeroifnull("pagerank")}
    running_share = when(isnotnull("pagerank"), try_divide("held", "held_total"))
    return ordering.running_totals(scores, sort_order, sum_exprs).select(
        "place", "user_id", "pagerank", running_share.alias("running_share")
    )


def top_k_per_state(ranks: DataFrame, states: DataFrame, k: int) -> DataFrame:
    """Return the top `k` providers by PageRank in each state."""
    state_ranks = non_null_ranks(ranks).join(
        states.withColumnRenamed("provider_id", "user_id"), "user_id"
    )
    top_k = ordering.top_k_rows_per_group(
        state_ranks,
        ["doc_state"],
        ordering.order_by_score_desc("pagerank", "user_id"),
        k,
    )
    return top_k.select("doc_state", "place", "user_id", "pagerank")


def totals_by_specialty(ranks: DataFrame, specialties: DataFrame) -> DataFrame:
    """Roll up node counts and PageRank by classification, type (null classification) and overall."""
    specialty_ranks = ranks.join(
        specialties.withColumnRenamed("provider_id", "user_id"), "user_id"
    )
    levels = ["provider_type", "classification"]
    base_totals = materialize(
        specialty_ranks.groupBy(*levels).agg(
            count("*").alias("n_nodes"),
            count("pagerank").alias("n_ranked"),
            F.sum("pagerank").alias("total_rank"),
        )
    ).rows
    agg_exprs = [
        *(zeroifnull(F.sum(name)).alias(name) for name in ("n_nodes", "n_ranked")),
        F.sum("total_rank").alias("total_rank"),
    ]
    subtotals = base_totals.groupingSets([levels, levels[:1]], *levels).agg(*agg_exprs)
    # Unlike a rollup's grand total, a global aggregate returns a row even for empty input.
    return subtotals.unionByName(base_totals.agg(*agg_exprs), allowMissingColumns=True)


def peer_percentiles(ranks: DataFrame, classifications: DataFrame) -> DataFrame:
    """Return each score's percentile rank and ratio to the exact median of its classification."""
    peers = materialize(
        non_null_ranks(ranks).join(
            classifications.withColumnRenamed("provider_id", "user_id"), "user_id"
        )
    )
    rank_counts = materialize(
        ordering.compute_rank_counts(peers.rows, "pagerank", ["classification"])
    )
    # A middle value (there are at most two) has no more than half of the rows on either side.
    is_middle = "2 * n_lower <= n_all AND 2 * (n_all - n_lower - n_equal) <= n_all"
    medians = (
        rank_counts.rows.filter(is_middle)
        .groupBy("classification")
        .agg(avg("pagerank").alias("median"))
    )
    peer_stats = rank_counts.rows.join(broadcast_if_small(medians), "classification")

    hot_keys = HotKeys.find(peers.rows, "pagerank", n_rows=peers.count)
    return hot_keys.join(
        peers.rows, peer_stats, ["classification", "pagerank"]
    ).selectExpr(
        "user_id",
        "classification",
        "n_all AS n_peers",
        "n_lower / n_all AS share_below",
        "try_divide(pagerank, median) AS times_median",
    )


def position_changes(old_ranks: DataFrame, new_ranks: DataFrame) -> DataFrame:
    """Return old and new positions for providers in both rankings; ties share a position."""
    joined = (
        non_null_ranks(old_ranks)
        .withColumnRenamed("pagerank", "old_rank")
        .join(
            non_null_ranks(new_ranks).withColumnRenamed("pagerank", "new_rank"),
            "user_id",
        )
    )
    keyed = joined.withColumns(
        {"old_key": score_key("old_rank"), "new_key": score_key("new_rank")}
    )
    positions = ordering.with_rank_positions(
        materialize(keyed),
        {"old_place": "old_key", "new_place": "new_key"},
        expr("1 + n_all - n_lower - n_equal"),
    )
    return positions.select(
        "user_id",
        "old_rank",
        "new_rank",
        "old_place",
        "new_place",
        expr("old_place - new_place AS places_gained"),
    )


def top_list_changes(history: DataFrame, top_n: int) -> DataFrame:
    """Compare the `top_n` providers at each iteration in `history` with the previous iteration.

    `n_entered` counts new entries, and `n_moved` counts existing entries that changed position.
    """
    candidates = history.filter("step > 0").dropna(subset=["user_id", "pagerank"])
    top_per_step = ordering.top_k_rows_per_group(
        candidates, ["step"], ordering.order_by_score_desc("pagerank", "user_id"), top_n
    )
    window = Window.partitionBy("user_id").orderBy("step")
    was_listed = lag("step").over(window) == col("step") - 1
    return (
        top_per_step.withColumn(
            "place_before", when(was_listed, lag("place").over(window))
        )
        .groupBy("step")
        .agg(
            count("*").alias("n_listed"),
            count_if(isnull("place_before")).alias("n_entered"),
            count_if(col("place_before") != col("place")).alias("n_moved"),
        )
    )


def agreement_with_degree(
    ranks: DataFrame, referrals: DataFrame, top_n: int
) -> DataFrame:
    """Return one row with the Spearman correlation and top-N overlap of PageRank and in-degree."""
    nodes = materialize(
        non_null_ranks(ranks)
        .join(in_degrees(referrals), "user_id", "left")
        .select(
            "user_id",
            score_key("pagerank").alias("rank_key"),
            zeroifnull("num_followers").alias("degree"),
        )
    )
    # Centred average ranks sum to zero, so the correlation needs no mean subtraction.
    centred_ranks = ordering.with_rank_positions(
        nodes, {"x": "rank_key", "y": "degree"}, expr("n_lower + (n_equal - n_all) / 2")
    )
    correlation = centred_ranks.agg(
        count("*").alias("n_providers"),
        expr("try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y))) AS spearman"),
    )
    top_by_rank, top_by_degree = (
        nodes.rows.orderBy(desc(metric), "user_id").limit(top_n).select("user_id")
        for metric in ("rank_key", "degree")
    )
    overlap = top_by_rank.join(top_by_degree, "user_id").agg(
        count("*").alias("top_overlap")
    )
    return combine_summaries(correlation, overlap)
