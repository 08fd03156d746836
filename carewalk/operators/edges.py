"""Views of the referral table as a graph.

Each referral row is an edge from the referring provider (`follower_id`) to the receiving provider
(`user_id`). The graph algorithms call these endpoints `src` and `dst`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from carewalk.operators.skew import SALT, HotKeys, can_broadcast, salted_join
from carewalk.scratch import ScratchTable

ENDPOINT_COLUMNS = ["user_id", "follower_id"]


def complete(referrals: DataFrame) -> DataFrame:
    """Return the rows where both provider ids are non-null."""
    return referrals.filter("user_id IS NOT NULL AND follower_id IS NOT NULL")


def drop_self_referrals(referrals: DataFrame) -> DataFrame:
    """Drop self-referrals and rows with a null endpoint."""
    return referrals.filter("user_id != follower_id")


def has_string_ids(referrals: DataFrame) -> bool:
    """Return whether both endpoint columns have the plain string type."""
    return all(
        dtype == "string" for _, dtype in referrals.select(*ENDPOINT_COLUMNS).dtypes
    )


def provider_ids(referrals: DataFrame) -> DataFrame:
    """Return the distinct non-null ids from either endpoint as `provider_id`."""
    ids = referrals.select(explode(array(*ENDPOINT_COLUMNS)).alias("provider_id"))
    return ids.filter("provider_id IS NOT NULL").distinct()


def as_edges(referrals: DataFrame) -> DataFrame:
    """Rename the endpoint columns to `src` and `dst`."""
    return referrals.withColumnsRenamed({"follower_id": "src", "user_id": "dst"})


def directed_pairs(referrals: DataFrame) -> DataFrame:
    """Return the distinct (`src`, `dst`) pairs, excluding self-referrals."""
    return as_edges(drop_self_referrals(referrals)).select("src", "dst").distinct()


def pair_totals(referrals: DataFrame, *group_by: str) -> DataFrame:
    """Compute `n_rows` and `qty_total` per non-null (`src`, `dst`) pair and any `group_by` keys."""
    return (
        as_edges(complete(referrals))
        .groupBy(*group_by, "src", "dst")
        .agg(count("*").alias("n_rows"), F.sum("qty_referred").alias("qty_total"))
    )


def hubs(referrals: DataFrame) -> HotKeys:
    """Find the hot keys in either endpoint, for joins on referrals or pairs derived from them."""
    return HotKeys.find(referrals, *ENDPOINT_COLUMNS)


def neighbour_pairs(referrals: DataFrame) -> DataFrame:
    """Return the distinct undirected pairs with `src` < `dst`, excluding self-referrals."""
    sorted_endpoints = [
        least(*ENDPOINT_COLUMNS).alias("src"),
        greatest(*ENDPOINT_COLUMNS).alias("dst"),
    ]
    return drop_self_referrals(referrals).select(*sorted_endpoints).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst`, leaving the other columns unchanged."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse."""
    return edges.unionByName(reverse_edges(edges))


def join_endpoints(
    edges: DataFrame, nodes: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join both endpoints of each edge to `nodes`, whose first column is the join key.

    Every other column `c` of `nodes` is added twice, as `src_c` and `dst_c`.
    """
    for endpoint in ("src", "dst"):
        renamed = nodes.toDF(
            endpoint, *(f"{endpoint}_{name}" for name in nodes.columns[1:])
        )
        edges = hot_keys.join(edges, renamed, endpoint, how)
    return edges


def enriched_pair_totals(
    referrals: DataFrame,
    nodes: DataFrame,
    hot_keys: HotKeys,
    *endpoints: str,
    how: str = "inner",
) -> DataFrame:
    """Compute `pair_totals` and join the given `endpoints` to `nodes`, as in `join_endpoints`.

    Most pairs occur once, so map-side aggregation would hold a whole input split in memory for
    little gain. Pairs are instead aggregated after the shuffle for the first join, using the
    partitioning from `hot_keys`. The result stays partitioned by the last endpoint and `SALT`.
    """

    def sum_by_pair(rows: DataFrame, *group_by: str) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("n_rows", "qty_total"))
        return rows.groupBy("src", "dst", *group_by).agg(*totals)

    metric_exprs = ["1L AS n_rows", "qty_referred AS qty_total"]
    pairs = as_edges(complete(referrals)).selectExpr("src", "dst", *metric_exprs)
    if hot_keys.salts:
        # A heavily duplicated pair makes both endpoints hot, so pre-aggregate it before the shuffle.
        is_hot = hot_keys.holds("src") & hot_keys.holds("dst")
        pairs = pairs.filter(~is_hot).unionByName(sum_by_pair(pairs.filter(is_hot)))
    for endpoint in endpoints:
        salted = hot_keys.salted_by(
            pairs, endpoint, "dst" if endpoint == "src" else "src"
        )
        pairs = salted.repartition(hot_keys.partitions, endpoint, SALT)
        if endpoint == endpoints[0]:
            pairs = sum_by_pair(pairs, SALT)
        renamed = nodes.toDF(
            endpoint, *(f"{endpoint}_{name}" for name in nodes.columns[1:])
        )
        lookup = hot_keys.copied(renamed, endpoint).repartition(
            hot_keys.partitions, endpoint, SALT
        )
        pairs = pairs.join(lookup, [endpoint, SALT], how)
    return pairs


def join_endpoints_by_size(
    edges: DataFrame, nodes: ScratchTable, how: str = "inner"
) -> DataFrame:
    """Run `join_endpoints` as a broadcast join if `nodes` is small, or a salted join otherwise."""
    if can_broadcast(nodes.count):
        return join_endpoints(edges, broadcast(nodes.rows), HotKeys({}, 1), how)
    return join_endpoints(edges, nodes.rows, HotKeys.find(edges, "src", "dst"), how)


def indexed_pair_totals(referrals: DataFrame, node_indices: ScratchTable) -> DataFrame:
    """Return `pair_totals` with `src_number` and `dst_number` from an (id, index) lookup table."""
    if can_broadcast(node_indices.count):
        broadcast_indices = broadcast(node_indices.rows.toDF("id", "number"))
        return join_endpoints(pair_totals(referrals), broadcast_indices, HotKeys({}, 1))
    rows = complete(referrals)
    hot_keys = hubs(referrals)
    src_indices, dst_indices = (
        node_indices.rows.toDF(endpoint, f"{endpoint}_number")
        for endpoint in ("src", "dst")
    )
    # One shuffle by source serves both the aggregation and the join, unless the source is a hub.
    is_hub = hot_keys.holds("follower_id")
    non_hub_totals = pair_totals(rows.filter(~is_hub).repartition("follower_id"))
    with_src_index = non_hub_totals.join(src_indices.hint("merge"), "src")
    if hot_keys.salts:
        broadcast_indices = broadcast(src_indices.filter(hot_keys.holds("src")))
        with_src_index = with_src_index.unionByName(
            pair_totals(rows.filter(is_hub)).join(broadcast_indices, "src")
        )
    return hot_keys.join(with_src_index.drop("src"), dst_indices.hint("merge"), "dst")


def indexed_directed_pairs(
    referrals: DataFrame, node_indices: ScratchTable
) -> DataFrame:
    """Return `directed_pairs` as node indices, using an (id, index) lookup table."""
    rows = drop_self_referrals(referrals).select(
        *ENDPOINT_COLUMNS, lit(0).alias("qty_referred")
    )
    return indexed_pair_totals(rows, node_indices).selectExpr(
        "src_number AS src", "dst_number AS dst"
    )


def indexed_neighbour_pairs(
    referrals: DataFrame, node_indices: ScratchTable
) -> DataFrame:
    """Return `neighbour_pairs` as node indices, using an (id, index) lookup table."""
    sorted_endpoints = [
        least(*ENDPOINT_COLUMNS).alias("follower_id"),
        greatest(*ENDPOINT_COLUMNS).alias("user_id"),
    ]
    return indexed_directed_pairs(referrals.select(*sorted_endpoints), node_indices)


def assign_group_ids(
    members: ScratchTable, label: str, details: DataFrame | None = None
) -> DataFrame:
    """Group members by `label` and use each group's smallest `provider_id` as its id.

    Adds `<label>_id`, `<label>_size` and the columns of `details`, which must have at most one row
    per label.
    """
    groups = members.rows.groupBy(label).agg(
        F.min("provider_id").alias(f"{label}_id"), count("*").alias(f"{label}_size")
    )
    if details is not None:
        groups = groups.join(details, label, "left")
    return salted_join(members.rows, groups, label, n_rows=members.count)
