"""PageRank states with embedded adjacency lists: (`user_id`, `pagerank`, `following_ids`).

The standalone preprocess and step jobs exchange state in this format, and earlier runs are stored
in it. One row holds all referrals of one provider, so the largest adjacency list must fit in a
single row. `pagerank.pagerank` has no such limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    array_size,
    col,
    collect_list,
    count,
    explode,
    flatten,
    sort_array,
    struct,
    transform,
    try_divide,
)

from carewalk.operators import rank_rules


def following_lists(referrals: DataFrame) -> DataFrame:
    """Build a sorted adjacency list, with duplicates, per follower (`user_id`, including null)."""
    # Shuffle duplicate edges as a count and only expand them in the final aggregation.
    edge_counts = referrals.groupBy("follower_id", "user_id").agg(
        count("user_id").alias("copies")
    )
    targets = sort_array(collect_list(struct("user_id", "copies")))
    expanded_targets = transform(
        targets, lambda target: array_repeat(target.user_id, target.copies.cast("int"))
    )
    adjacency = edge_counts.groupBy("follower_id").agg(
        flatten(expanded_targets).alias("following_ids")
    )
    return adjacency.withColumnRenamed("follower_id", "user_id")


def count_nodes(state: DataFrame) -> int:
    """Return N, the number of rows with a non-null `user_id`."""
    return state.filter("user_id IS NOT NULL").count()


def require_following_lists(n_lists: int) -> None:
    """Raise `UnrankableGraphError` if the state has no adjacency lists."""
    if not n_lists:
        raise rank_rules.UnrankableGraphError(
            "No row of the state has following_ids, so the step needs the referrals as well."
        )


def explode_contributions(state: DataFrame) -> DataFrame:
    """Return one row per non-null target: `follower_id`, `user_id` and the `share` of rank sent.

    The share is null where the follower's rank is null.
    """
    adjacency = state.select(
        col("user_id").alias("follower_id"),
        "pagerank",
        array_compact("following_ids").alias("targets"),
    )
    # Compute the share before exploding to avoid copying the array into every output row.
    with_share = adjacency.withColumn(
        "share", try_divide("pagerank", array_size("targets"))
    )
    return with_share.select(
        "follower_id", explode("targets").alias("user_id"), "share"
    )


def inflows(state: DataFrame) -> DataFrame:
    """Return the count (`n_shares`) and sum (`inflow`) of contributions per target `user_id`."""
    return (
        explode_contributions(state)
        .groupBy("user_id")
        .agg(count("*").alias("n_shares"), F.sum("share").alias("inflow"))
    )


def compute_next_state(state: DataFrame, damping: float, node_count: int) -> DataFrame:
    """Run one PageRank iteration, keeping each row's old rank as `previous_pagerank`."""
    return state.join(inflows(state), "user_id", "left").select(
        "user_id",
        rank_rules.new_rank("inflow", damping, node_count).alias("pagerank"),
        "following_ids",
        col("pagerank").alias("previous_pagerank"),
    )
