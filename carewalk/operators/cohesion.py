"""Cohesion metrics for the provider graph, ignoring edge direction and duplicate edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
)

from carewalk.functions.packed import (
    SLOTS_PER_BLOCK,
    pack_dense_counts,
    dense_counts,
    spread_counts,
    unpack_counts,
)
from carewalk.operators import edges
from carewalk.operators.blocks import (
    VECTOR_KEYS,
    VECTOR_SCHEMA,
    BlockLinks,
    Blocks,
    map_rows,
    assign_node_indices,
)
from carewalk.operators.frontier import propagate_until_converged
from carewalk.operators.links import Links
from carewalk.operators.skew import HotKeys
from carewalk.scratch import materialize
from carewalk.session import short_lived_shuffles

# Packing a graph costs as much as a few iterations and pays off above this many referral rows.
PACK_ABOVE_ROWS = 1_000_000

_PEELING_SCHEMA = f"{VECTOR_SCHEMA}, staying binary, n_leaving bigint"


def count_neighbours(pairs: DataFrame) -> DataFrame:
    """Return `n_neighbours` for each node (`src`) in the undirected `pairs`."""
    return (
        edges.symmetrize_edges(pairs)
        .groupBy("src")
        .agg(count("*").alias("n_neighbours"))
    )


def find_k_core(referrals: DataFrame, k: int) -> DataFrame:
    """Return the k-core: the largest subgraph in which every node has at least `k` neighbours.

    Iteratively removes providers with degree below `k` and decrements their neighbours' degrees.
    Each edge carries at most one decrement message in each direction over the whole run.
    """
    if referrals.count() > PACK_ABOVE_ROWS:
        return _find_k_core_packed(referrals, k)
    pairs = materialize(edges.neighbour_pairs(referrals))

    def send_decrements(frontier: DataFrame, frontier_size: int) -> DataFrame:
        removed = frontier.filter(
            f"n_neighbours < {k} AND coalesce(n_neighbours_before, {k}) >= {k}"
        )
        messages = links.send(removed.select("src"), frontier_size)
        return messages.selectExpr("dst AS src", "-1L AS n_neighbours")

    with Links(edges.symmetrize_edges(pairs.rows), n_rows=2 * pairs.count) as links:
        remaining_degrees = propagate_until_converged(
            count_neighbours(pairs.rows), ["src"], send_decrements, n_neighbours="sum"
        )
    pairs.drop()
    members = remaining_degrees.rows.filter(col("n_neighbours") >= k)
    return members.selectExpr("src AS provider_id", "n_neighbours AS core_neighbours")


def _find_k_core_packed(referrals: DataFrame, k: int) -> DataFrame:
    """Find the k-core on packed blocks, looking up removed nodes' edges instead of joining them."""

    def init_block(**_: int) -> dict:
        return {"entries": pack_dense_counts(np.ones(SLOTS_PER_BLOCK))}

    def peel_block(staying: bytes | None, received: bytes | None, **_: int) -> dict:
        remaining_degrees = np.maximum(
            dense_counts(staying) + dense_counts(received), 0
        )
        # Nodes with degree 0 have no neighbours left to notify.
        is_removed = (remaining_degrees > 0) & (remaining_degrees < k)
        counts = {
            "entries": pack_dense_counts(-1 * is_removed),
            "staying": pack_dense_counts(remaining_degrees * ~is_removed),
        }
        return counts | {"n_leaving": is_removed.sum()}

    spark = referrals.sparkSession
    nodes = assign_node_indices(
        edges.provider_ids(edges.drop_self_referrals(referrals)), "provider_id"
    )
    pairs = materialize(edges.indexed_neighbour_pairs(referrals, nodes))
    blocks = Blocks.of(nodes)
    symmetric_edges = edges.symmetrize_edges(pairs.rows).withColumn("weight", lit(1.0))
    # The first iteration computes degrees by having every node send 1 to its neighbours.
    state = materialize(map_rows(blocks.blank(spark), init_block, _PEELING_SCHEMA))
    with BlockLinks(symmetric_edges, blocks) as links, short_lived_shuffles(spark):
        while state.metrics.get("n_leaving", pairs.count):
            messages = links.send(state.rows, spread_counts)
            with_messages = state.rows.select(*VECTOR_KEYS, "staying").join(
                messages, VECTOR_KEYS, "left"
            )
            state = state.replace(
                map_rows(with_messages, peel_block, _PEELING_SCHEMA),
                n_leaving=F.sum("n_leaving"),
            )
    core_providers = nodes.rows.join(
        blocks.unpack(state.rows, "staying", unpack_counts), "node"
    )
    members = materialize(
        core_providers.selectExpr("provider_id", "bigint(staying) AS core_neighbours")
    )
    for table in (state, pairs, nodes):
        table.drop()
    return members.rows


def induced_subgraph(referrals: DataFrame, members: DataFrame) -> DataFrame:
    """Return referrals with both endpoints in `members.provider_id`. `members` can be any size."""
    hot_keys = edges.hubs(referrals)
    filtered = referrals
    for endpoint in edges.ENDPOINT_COLUMNS:
        filtered = hot_keys.join(
            filtered,
            members.select(col("provider_id").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    return filtered.select(*referrals.columns)


def count_triangles(referrals: DataFrame) -> DataFrame:
    """Return the triangle count and clustering coefficient of each provider with a neighbour.

    Each edge is oriented towards its higher-degree endpoint. This bounds out-degree by
    sqrt(2 * pairs) and keeps it very low for hubs, so adjacency lists are safe to collect. Each
    triangle is found exactly once, by intersecting the lists of its two lower-degree vertices.
    """
    pairs = materialize(edges.neighbour_pairs(referrals))
    degrees = materialize(count_neighbours(pairs.rows)).rows
    hot_keys = HotKeys.find(pairs.rows, "src", "dst", n_rows=pairs.count)
    is_degree_ordered = "src_n_neighbours <= dst_n_neighbours"
    adjacency_lists = pairs.replace(
        edges.join_endpoints(pairs.rows, degrees, hot_keys)
        .selectExpr(
            f"if({is_degree_ordered}, src, dst) AS src",
            f"if({is_degree_ordered}, dst, src) AS dst",
        )
        .groupBy("src")
        .agg(collect_list("dst").alias("above"))
    ).rows

    candidate_edges = adjacency_lists.filter(size("above") > 1).withColumn(
        "dst", explode("above")
    )
    common_neighbour = explode(array_intersect("above", "above_dst")).alias("tip")
    triangle_vertices = (
        hot_keys.join(candidate_edges, adjacency_lists.toDF("dst", "above_dst"), "dst")
        .select("src", "dst", common_neighbour)
        .select(explode(array("src", "dst", "tip")).alias("src"))
    )
    return degrees.join(
        triangle_vertices.groupBy("src").count(), "src", "left"
    ).selectExpr(
        "src AS provider_id",
        "n_neighbours",
        "zeroifnull(count) AS n_triangles",
        "try_divide(zeroifnull(count), n_neighbours / 2 * (n_neighbours - 1)) AS clustering",
    )
