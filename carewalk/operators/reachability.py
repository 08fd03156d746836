"""Directed reachability: shortest paths, topological peeling, strongly connected components."""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    lit,
    row_number,
)

from carewalk.functions.packed import (
    SLOTS_PER_BLOCK,
    pack_dense_counts,
    dense_counts,
    greatest,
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
from carewalk.operators.degrees import degrees
from carewalk.operators.frontier import propagate_until_converged
from carewalk.operators.links import Links
from carewalk.operators.popularity import PopularSet
from carewalk.operators.propagation import (
    find_min_ancestors,
    compress_chains,
    propagate_min_label,
)
from carewalk.operators.skew import broadcast_if_small, coalesce_if_small, lookup_join
from carewalk.scratch import ScratchTable, materialize, materialize_and_clean_up
from carewalk.session import short_lived_shuffles

# Keep trimming while each pass removes at least this fraction of the edges.
_MIN_TRIM_FRACTION = 0.1
# Graphs with more nodes are contracted before the strongly connected component (SCC) search.
SHRINK_ABOVE_NODES = 100_000
# A contraction pass stops after this many steps, or once less than this fraction of labels
# changes. The SCC search handles the rest.
_SHRINK_STEPS = 30
_MIN_CONTRACTION_FRACTION = 0.01

_REACHABILITY_SCHEMA = f"{VECTOR_SCHEMA}, best binary, n_changed bigint"


def nearest_members(referrals: DataFrame, popular: PopularSet) -> DataFrame:
    """Return each provider's nearest member of `popular` and its distance in `hops`.

    Ties go to the smallest member id. Both values are null if no member is reachable.
    """
    stride = max(popular.size, 1)
    # Encode labels as hops * stride + member index, so the minimum gives both distance and member.
    member_index = (row_number().over(Window.orderBy("user_id")) - 1).cast("long")
    members = popular.members.select(
        col("user_id").alias("node"), member_index.alias("label")
    )

    member_ids = broadcast_if_small(
        members.select(col("node").alias("dst")), popular.size
    )
    reversed_edges = edges.reverse_edges(edges.directed_pairs(referrals)).join(
        member_ids, "dst", "left_anti"
    )
    pairs = materialize(reversed_edges)
    compressed_edges = pairs.replace(compress_chains(pairs.rows))
    with Links(compressed_edges.rows, n_rows=compressed_edges.count) as links:
        labels = propagate_min_label(
            links, members, col("label") + col("length") * stride
        )
    compressed_edges.drop()

    member_lookup = broadcast_if_small(
        members.toDF("nearest_id", "index"), popular.size
    )
    distances = (
        labels.selectExpr(
            "node AS provider_id",
            f"int(label div {stride}) AS hops",
            f"label % {stride} AS index",
        )
        .join(member_lookup, "index")
        .drop("index")
    )
    return edges.provider_ids(referrals).join(distances, "provider_id", "left")


def null_steps(referrals: DataFrame) -> DataFrame:
    """Return the PageRank step at which each follower's rank becomes null; null if it never does.

    A rank becomes null one step after the last of its predecessors' ranks does, so nodes are
    peeled in topological order. Any remaining node is on a cycle or reachable from one.
    """
    pairs = materialize(edges.as_edges(referrals).select("src", "dst").distinct())
    compressed_edges = materialize(compress_chains(pairs.rows.dropna()))

    followers = pairs.rows.selectExpr("src", "true", "0L", "1L")
    # A null follower contributes only in the first step, which delays its targets by one step.
    targets = pairs.rows.selectExpr(
        "dst", "false", "int(src IS NOT NULL)", "if(src IS NULL, 2, 1)"
    )
    initial_state = (
        followers.union(targets).toDF("node", "refers", "waiting", "step").dropna()
    )

    def send_messages(frontier: DataFrame, frontier_size: int) -> DataFrame:
        peeled_nodes = frontier.filter("waiting = 0").selectExpr("node AS src", "step")
        messages = links.send(peeled_nodes, frontier_size)
        return messages.selectExpr(
            "dst AS node", "-1L AS waiting", "step + length AS step"
        )

    with Links(compressed_edges.rows, n_rows=compressed_edges.count) as links:
        state = propagate_until_converged(
            initial_state,
            ["node"],
            send_messages,
            refers="bool_or",
            waiting="sum",
            step="max",
        )
    pairs.drop()
    compressed_edges.drop()
    null_step_expr = "int(if(waiting = 0, step, NULL)) AS null_step"
    return state.rows.filter("refers").selectExpr("node AS user_id", null_step_expr)


def strongly_connected_components(referrals: DataFrame) -> DataFrame:
    """Return each provider's SCC and whether it is an attractor (has no outgoing referrals)."""
    spark = referrals.sparkSession
    numbers = _index_nodes_by_degree(edges.complete(referrals))
    pairs = materialize(edges.indexed_directed_pairs(referrals, numbers))
    if numbers.count > SHRINK_ABOVE_NODES:
        numbers, pairs = _contract_graph(numbers, pairs)

    labels = materialize_and_clean_up(
        spark, lambda: _strong_labels(_trim(materialize(pairs.rows)))
    )
    memberships = numbers.replace(
        numbers.rows.join(labels.rows.hint("merge"), "node", "left").select(
            "provider_id", coalesce("group", "node").alias("group")
        )
    )
    non_sink_components = (
        edges.join_endpoints_by_size(pairs.rows, labels, "left")
        .filter("nvl(src_group, src) != nvl(dst_group, dst)")
        .selectExpr("nvl(src_group, src) AS group", "true AS has_exit")
        .distinct()
    )
    return edges.assign_group_ids(memberships, "group", non_sink_components).select(
        "provider_id",
        "group_id",
        "group_size",
        isnull("has_exit").alias("is_attractor"),
    )


def _index_nodes_by_degree(referrals: DataFrame) -> ScratchTable:
    """Assign each `provider_id` a `node` index, with high-degree nodes first and ties hash-ordered.

    The table is materialized so that indices stay stable across downstream task retries.
    """
    # Ordering by a hash breaks up chains whose ids happen to be sorted.
    degree_bucket = expr("floor(log2(1 + double(in_degree) * out_degree)) AS traffic")
    nodes = materialize(degrees(referrals).select("provider_id", degree_bucket))
    numbers = assign_node_indices(
        nodes.rows, expr("hash(provider_id) - (traffic << 32)"), "provider_id"
    )
    nodes.drop()
    return numbers.replace(numbers.rows.drop("traffic"))


def _contract_graph(
    numbers: ScratchTable, pairs: ScratchTable
) -> tuple[ScratchTable, ScratchTable]:
    """Merge nodes that a bounded search places in the same SCC, replacing both input tables.

    One component's labels mask the components upstream and downstream of it, so edges between
    unlabeled nodes stay open for another pass. Passes repeat while the number of open edges is
    large and still falling fast enough.
    """
    spark = pairs.rows.sparkSession
    n_open = pairs.count
    edges_df = pairs.rows.withColumn("is_open", lit(True))
    while n_open > SHRINK_ABOVE_NODES:
        labels = materialize_and_clean_up(
            spark,
            partial(_partial_component_labels, numbers, edges_df.filter("is_open")),
        )
        labeled_nodes = numbers.rows.join(labels.rows.hint("merge"), "node", "left")
        numbers = numbers.replace(
            labeled_nodes.selectExpr("provider_id", "nvl(label, node) AS node")
        )
        contracted_edges = edges.join_endpoints_by_size(
            edges_df, labels, "left"
        ).selectExpr(
            "nvl(src_label, src) AS src",
            "nvl(dst_label, dst) AS dst",
            "is_open AND nvl(src_label, dst_label) IS NULL AS is_open",
        )
        pairs = pairs.replace(
            contracted_edges.filter("src != dst").distinct(), open=count_if("is_open")
        )
        labels.drop()
        edges_df = pairs.rows
        n_before = n_open
        n_open = pairs.metrics["open"]
        if n_before - n_open < _MIN_TRIM_FRACTION * n_before:
            break
    return numbers, pairs.replace(edges_df.drop("is_open"))


def _partial_component_labels(numbers: ScratchTable, pairs: DataFrame) -> DataFrame:
    """Return (`node`, `label`) for a subset of nodes, where `label` is a node in the same SCC.

    Nodes in one SCC usually, but not always, get the same label. A bounded number of block-packed
    steps propagates each node's minimum ancestor (lane 0) and minimum descendant (lane 1). If the
    two match, the node is in that node's SCC, even if propagation has not converged. Indices are
    encoded as `n_nodes - index`, so taking the maximum selects the minimum index.
    """
    spark = pairs.sparkSession
    blocks = Blocks.of(numbers)
    n_nodes, n_blocks = numbers.count, blocks.count

    def init_labels(block: int, **_: int) -> dict:
        labels = pack_dense_counts(
            np.maximum(n_nodes - block - n_blocks * np.arange(SLOTS_PER_BLOCK), 0)
        )
        return {"entries": labels, "best": labels}

    def update_labels(best: bytes, received: bytes | None, **_: int) -> dict:
        current = dense_counts(best)
        candidates = np.zeros(SLOTS_PER_BLOCK, np.int64)
        np.put(candidates, *greatest(*unpack_counts(received)))
        changed = candidates > current
        updated = pack_dense_counts(np.maximum(current, candidates))
        return {
            "entries": pack_dense_counts(candidates * changed),
            "best": updated,
            "n_changed": changed.sum(),
        }

    weighted_edges = pairs.withColumn("weight", lit(1.0))
    propagate_max = partial(spread_counts, combine=greatest)
    state = materialize(
        map_rows(blocks.blank(spark, lanes=2), init_labels, _REACHABILITY_SCHEMA)
    )
    with (
        BlockLinks(weighted_edges, blocks) as forward_links,
        BlockLinks(edges.reverse_edges(weighted_edges), blocks) as backward_links,
        short_lived_shuffles(spark),
    ):
        for _ in range(_SHRINK_STEPS):
            forward_state, backward_state = (
                state.rows.filter(lane_filter)
                .select(*VECTOR_KEYS, "best")
                .join(
                    links.send(state.rows.filter(lane_filter), propagate_max),
                    VECTOR_KEYS,
                    "left",
                )
                for links, lane_filter in (
                    (forward_links, "lane = 0"),
                    (backward_links, "lane = 1"),
                )
            )
            next_state = map_rows(
                forward_state.union(backward_state), update_labels, _REACHABILITY_SCHEMA
            )
            state = state.replace(next_state, n_changed=F.sum("n_changed"))
            if state.metrics["n_changed"] < _MIN_CONTRACTION_FRACTION * n_nodes:
                break

    def keep_matching_labels(lanes: list[bytes], **_: int) -> dict:
        ancestors, descendants = map(dense_counts, lanes)
        return {"label": pack_dense_counts(ancestors * (ancestors == descendants))}

    by_block = state.rows.repartition(n_blocks, "block").groupBy("block")
    block_lanes = by_block.agg(collect_list("best").alias("lanes"))
    packed_labels = map_rows(
        block_lanes, keep_matching_labels, "block int, label binary"
    )
    labels = blocks.unpack(packed_labels, "label", unpack_counts)
    return labels.selectExpr("node", f"{n_nodes} - bigint(label) AS label")


def _strong_labels(pairs: ScratchTable) -> DataFrame:
    """Return SCC labels (`node`, `group`) for indexed edges; omitted nodes are singleton SCCs.

    Each pass finds every node's minimum ancestor and minimum descendant. If the two match, the
    node is in that node's SCC. Nodes in one SCC share both values, so edges whose endpoints differ
    are removed, and the resulting subgraphs are trimmed and split again until no edges remain.
    The first pass removes the giant component around the highest-degree provider; later passes
    partition the subgraphs around pivots, as in quicksort.
    """
    label_dfs, remaining_edges = [], pairs
    while remaining_edges.count or not label_dfs:
        min_labels = _min_ancestors_and_descendants(remaining_edges)
        unresolved_edges = edges.join_endpoints_by_size(
            remaining_edges.rows, min_labels
        ).filter(
            "src_above != src_below AND src_above = dst_above AND src_below = dst_below"
        )
        write = remaining_edges.replace if label_dfs else materialize
        remaining_edges = _trim(write(unresolved_edges.select("src", "dst")))
        label_dfs.append(
            min_labels.rows.filter("above = below").selectExpr("node", "above AS group")
        )
    return reduce(DataFrame.union, label_dfs)


def _min_ancestors_and_descendants(edge_table: ScratchTable) -> ScratchTable:
    """Return the minimum ancestor (`above`) and minimum descendant (`below`) of each `node`."""
    bidirectional_expr = (
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
    )
    directed_edges = edge_table.rows.selectExpr(bidirectional_expr)
    nodes = directed_edges.selectExpr(
        "forward", "explode(array(src, dst)) AS node"
    ).distinct()
    with Links(directed_edges, ["forward"], 2 * edge_table.count) as links:
        labels = find_min_ancestors(links, nodes, ["forward"])
    return labels.replace(
        labels.rows.groupBy("node").agg(
            expr("min(if(forward, label, NULL)) AS above"),
            expr("min(if(forward, NULL, label)) AS below"),
        )
    )


def _trim(edge_table: ScratchTable) -> ScratchTable:
    """Iteratively drop the edges of source and sink nodes, which cannot be part of a cycle."""
    while n_before := edge_table.count:
        remaining_edges = coalesce_if_small(edge_table.rows, n_before)
        internal_nodes = (
            remaining_edges.selectExpr(
                "stack(2, src, true, dst, false) AS (node, sends)"
            )
            .groupBy("node")
            .agg(expr("min(sends) != max(sends) AS is_passable"))
            .filter("is_passable")
            .select("node")
        )
        for endpoint in ("src", "dst"):
            remaining_edges = lookup_join(
                remaining_edges,
                internal_nodes.toDF(endpoint),
                n_before,
                endpoint,
                "left_semi",
            )
        edge_table = edge_table.replace(remaining_edges)
        if n_before - edge_table.count < _MIN_TRIM_FRACTION * n_before:
            break
    return edge_table
