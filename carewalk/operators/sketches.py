"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from carewalk.operators import edges
from carewalk.operators.skew import broadcast_if_small
from carewalk.scratch import materialize

# HyperLogLog precision (log2 of the bucket count); the standard errors are about 1.1% and 2.3%.
# Small sets use a sparse representation and are counted almost exactly.
REFERRER_SKETCH_BITS = 13
REACH_SKETCH_BITS = 11

# Number of hub providers whose sketches (at most 2 KB each) are broadcast instead of shuffled.
REACH_HUBS = 10_000

QUANTILE_ACCURACY = 10_000
OVERALL = "ALL"

# A frequent-items sketch that tracks m items overcounts by less than 2.7 / m of all rows.
_TRACKED_PER_SHARE = 10
_SKETCH_MERGE_GROUPS = 256


def _id_sketch(id_col: str, precision: int) -> Column:
    # Hash the ids first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(when(isnotnull(id_col), xxhash64(id_col)), precision)


def _estimate(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Union the sketch with itself so
    # that the estimate depends only on the set of ids.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def distinct_referrers(referrals: DataFrame) -> DataFrame:
    """Estimate distinct followers per `user_id`, plus an overall row with a null `user_id`."""
    estimate = _estimate(_id_sketch("follower_id", REFERRER_SKETCH_BITS)).alias(
        "n_referrers"
    )
    per_provider = (
        referrals.filter("user_id IS NOT NULL").groupBy("user_id").agg(estimate)
    )
    return per_provider.unionByName(referrals.agg(estimate), allowMissingColumns=True)


def frequent_targets(referrals: DataFrame, min_share: float) -> DataFrame:
    """Find the `user_id`s with at least `min_share` of non-null rows, without shuffling by id.

    There are no false negatives. Counts are overestimated by at most 0.27 * `min_share` of all
    rows, so ids just below the threshold may also be returned.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.00001 and 1, not {min_share}.")
    n_tracked = round(_TRACKED_PER_SHARE / min_share)
    # Merge sketches in two stages so that no task has to read one from every input split.
    merge_group = (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group")
    sketch = (
        referrals.filter("user_id IS NOT NULL")
        .select("user_id", merge_group)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {n_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
            F.sum("n").alias("n"),
        )
    )
    items = sketch.selectExpr(
        "n", f"inline(approx_top_k_estimate(sketch, {n_tracked}))"
    )
    frequent_items = items.filter(col("count") >= col("n") * (min_share * (1 - 1e-9)))
    return frequent_items.selectExpr("item AS user_id", "count AS num_followers")


def rank_quantiles(
    ranks: DataFrame, provider_states: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the non-null ranks per state and overall, without interpolation."""
    ranks_with_state = ranks.filter("pagerank IS NOT NULL").join(
        provider_states.withColumnRenamed("provider_id", "user_id"), "user_id", "left"
    )
    group_key = explode(array_compact(array("doc_state", lit(OVERALL)))).alias(
        "doc_state"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        ranks_with_state.select(group_key, "pagerank")
        .groupBy("doc_state")
        .agg(
            count("*").alias("n_ranks"),
            percentile_approx("pagerank", probabilities, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return summaries.select(
        "doc_state", "n_ranks", by_percentile.alias("pct", "pagerank")
    ).select("doc_state", "pct", "n_ranks", "pagerank")


def two_hop_reach(referrals: DataFrame) -> DataFrame:
    """Estimate the number of other providers reachable within two hops of each follower.

    Each referrer's targets are aggregated into one sketch, and each follower unions the sketches
    of its targets, so paths through a hub are counted without being enumerated. Hub sketches are
    large and join to many followers, so only hub ids are shuffled and their sketches are joined
    afterwards.
    """
    pairs = materialize(
        edges.as_edges(edges.complete(referrals)).select("src", "dst").distinct()
    )
    # Each sketch includes its own source node, which is subtracted from the final estimate.
    one_hop_sketches = materialize(
        pairs.rows.select("src", explode(array("src", "dst")).alias("id"))
        .groupBy("src")
        .agg(_id_sketch("id", REACH_SKETCH_BITS).alias("sketch"))
    ).rows
    target_sketches = one_hop_sketches.withColumnRenamed("src", "dst")

    top_targets = (
        pairs.rows.groupBy("dst").count().orderBy(desc("count")).limit(REACH_HUBS)
    )
    hub_table = materialize(top_targets.select("dst"))
    hubs = broadcast_if_small(hub_table.rows, hub_table.count)
    hub_sketches = broadcast_if_small(
        target_sketches.join(hubs, "dst"), hub_table.count
    )

    partial_sketches = (
        pairs.rows.join(hubs, "dst", "left_anti")
        .join(target_sketches, "dst")
        .select("src", "sketch")
        .unionByName(one_hop_sketches)
        .unionByName(pairs.rows.join(hubs, "dst"), allowMissingColumns=True)
        .groupBy("src")
        .agg(hll_union_agg("sketch").alias("so_far"), collect_list("dst").alias("hubs"))
    )
    # These rows are already partitioned by follower. A null `dst` is a sentinel for `so_far`.
    estimate = _estimate(expr("hll_union_agg(if(dst IS NULL, so_far, sketch))"))
    return (
        partial_sketches.selectExpr(
            "src", "so_far", "explode(array_append(hubs, NULL)) AS dst"
        )
        .join(hub_sketches, "dst", "left")
        .groupBy("src")
        .agg(greatest(estimate - 1, lit(0)))
        .toDF("follower_id", "reach")
    )
