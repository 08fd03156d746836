"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

import itertools
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from carewalk.operators import edges
from carewalk.operators.skew import HotKeys, coalesce_if_small, lookup_join
from carewalk.scratch import ScratchTable, materialize, materialize_and_clean_up

# An extra hop is cheaper than an extra iteration and shrinks the graph about as much.
_RADIUS = 3


def label_connected_components(pairs: DataFrame) -> DataFrame:
    """Return the component `label` of each `node` in the undirected (`src`, `dst`) pairs.

    Each iteration merges every node into the node with the lowest hash within a few hops, until no
    edges remain. This removes a constant fraction of the nodes regardless of topology, so even a
    very long path takes a logarithmic number of iterations, each on a smaller graph than the last.
    Each label is the id of a node in the component.
    """
    return materialize_and_clean_up(pairs.sparkSession, partial(_contract, pairs)).rows


def _contract(pairs: DataFrame) -> DataFrame:
    graph = materialize(pairs)
    levels: list[ScratchTable] = []
    while graph.count or not levels:
        rows = coalesce_if_small(graph.rows, graph.count)
        hot_keys = HotKeys.find(rows, "src", "dst", n_rows=graph.count)
        levels.append(materialize(_select_leaders(rows, hot_keys, seed=len(levels))))
        contracted_edges = edges.join_endpoints_by_size(rows, levels[-1]).filter(
            "src_label != dst_label"
        )
        graph = graph.replace(
            contracted_edges.selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            ).distinct()
        )
    return resolve_final_labels(levels)


def resolve_final_labels(levels: Sequence[ScratchTable]) -> DataFrame:
    """Map each first-level `node` to its final `label`. Labels are the next level's nodes."""
    # Join the levels from smallest to largest, so that the largest is joined only once.
    labels = levels[-1].rows.select("node", "label")
    for next_level, level in itertools.pairwise(reversed(levels)):
        final_labels = labels.toDF("label", "final_label")
        resolved = lookup_join(
            level.rows, final_labels, next_level.count, "label", "left"
        )
        labels = resolved.select(
            "node", coalesce("final_label", "label").alias("label")
        )
    return labels


def _select_leaders(pairs: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    node_hash, candidate_hash = (xxhash64(lit(seed), name) for name in ("dst", "label"))
    has_lower_candidate = F.min(candidate_hash) < node_hash
    leader = when(has_lower_candidate, min_by("label", candidate_hash)).otherwise(
        col("dst")
    )

    def select_lowest_hash(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("dst").agg(leader).toDF("node", "label")

    symmetric_edges = pairs.selectExpr("stack(2, src, dst, dst, src) AS (node, dst)")
    leaders = select_lowest_hash(symmetric_edges.withColumnRenamed("node", "label"))
    for _ in range(_RADIUS - 1):
        leaders = select_lowest_hash(
            hot_keys.join(symmetric_edges, leaders.hint("shuffle_hash"), "node")
        )
    return leaders


def find_provider_components(referrals: DataFrame) -> DataFrame:
    """Return each provider's `component_id` (the smallest member id) and `component_size`."""
    # Integers group much faster than provider ids. Materializing them keeps their values stable.
    ids = edges.provider_ids(referrals)
    node_indices = materialize(ids.withColumn("node", monotonically_increasing_id()))
    pairs = edges.join_endpoints_by_size(edges.neighbour_pairs(referrals), node_indices)
    labels = label_connected_components(
        pairs.selectExpr("src_node AS src", "dst_node AS dst")
    )
    members = node_indices.rows.join(labels, "node", "left")
    members = node_indices.replace(
        members.selectExpr("provider_id", "nvl(label, node) AS component")
    )
    return edges.assign_group_ids(members, "component").drop("component")
