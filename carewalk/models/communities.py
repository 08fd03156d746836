"""Community detection for care networks: groups of providers who mostly refer to each other.

The local moving phase runs a few synchronous iterations in which each provider moves to the
neighbouring community with the highest modularity gain (Barber and Clark, Physical Review E 80,
2009). Unlike plain label propagation, this penalises large communities, so a hub such as a
nationwide laboratory does not pull the whole graph into one community.

The communities are then contracted into the nodes of a much smaller, weighted graph (Blondel et
al., 2008) and merged level by level until the modularity gain falls below a threshold. In a large
graph, even a single edge between two small communities yields a gain, so a merge also requires a
minimum tie strength. This keeps communities local regardless of graph size.
"""

import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least, lit, xxhash64

from carewalk.models.packed_moves import select_best_labels_packed
from carewalk.operators import edges
from carewalk.operators.blocks import BlockLinks, Blocks, assign_node_indices
from carewalk.operators.cohesion import count_neighbours
from carewalk.operators.components import resolve_final_labels
from carewalk.operators.links import Links
from carewalk.operators.skew import HotKeys, coalesce_if_small, lookup_join
from carewalk.scratch import ScratchTable, materialize

logger = logging.getLogger(__name__)

# Above this many referrals, providers get integer indices and votes are packed for the shuffle.
PACK_ABOVE_ROWS = 1_000_000
# Votes sent to nodes above this degree stay unpacked, so they can be aggregated across many tasks.
MAX_PACKED_DEGREE = 100_000

# Ties are broken by a hash of the id. Node indices are assigned in hash order, so need no hashing.
_DRAW_ID, _DRAW_NUMBER = "xxhash64", "bigint"
# With singleton communities, modularity gain would only form pairs. The first iteration instead
# scores all neighbours without a much higher degree equally, so whole neighbourhoods pick one label.
_FIRST_MOVE_SCORE_SQL = "double(volume <= 4 * degree)"
# Modularity gain, measured in edges. A small bonus for the current label stops oscillation on ties.
_MODULARITY_GAIN_SQL = (
    "links - degree / {ends} * (volume - if(is_own, degree, 0)) + if(is_own, 0.01D, 0)"
)


@dataclass(frozen=True)
class Communities:
    """The `community` label of each `provider_id`, and the modularity at each merge level."""

    members: ScratchTable
    levels: list[float]

    @property
    def modularity(self) -> float:
        """The modularity of the final community assignment."""
        return self.levels[-1]

    def named(self) -> DataFrame:
        """Return each provider's `community_id` (the smallest member id) and `community_size`."""
        members_df = edges.assign_group_ids(self.members, "community")
        return members_df.select("provider_id", "community_id", "community_size")


def find_communities(
    referrals: DataFrame, min_gain: float = 0.01, moves: int = 4, min_tie: float = 0.15
) -> Communities:
    """Detect communities among providers that have at least one neighbour.

    Runs `moves` local moving iterations, then merges communities until a level improves modularity
    by less than `min_gain`. Extra iterations refine the boundaries slightly, and each shuffles all
    edges. A community merges into another only if at least the fraction `min_tie` of its members'
    edges lead there.
    """
    if min_gain <= 0 or moves < 1:
        raise ValueError("min_gain and moves must be above 0.")
    non_self_referrals = edges.drop_self_referrals(referrals)
    if non_self_referrals.count() <= PACK_ABOVE_ROWS:
        pairs = materialize(edges.neighbour_pairs(referrals))
        members = _move_providers(pairs, max(2 * pairs.count, 1), moves)
        return _merge_communities(pairs, members, min_gain, min_tie, _DRAW_ID)

    node_indices = assign_node_indices(
        edges.provider_ids(non_self_referrals), xxhash64("provider_id"), "provider_id"
    )
    pairs = materialize(edges.indexed_neighbour_pairs(referrals, node_indices))
    members = _move_indexed_nodes(pairs, Blocks.of(node_indices), moves)
    communities = _merge_communities(pairs, members, min_gain, min_tie, _DRAW_NUMBER)
    members_by_id = edges.join_endpoints_by_size(
        communities.members.rows.toDF("src", "dst"),
        replace(
            node_indices, rows=node_indices.rows.selectExpr("node", "provider_id AS id")
        ),
    ).selectExpr("src_id AS provider_id", "dst_id AS community")
    members = communities.members.replace(members_by_id)
    node_indices.drop()
    return Communities(members, communities.levels)


def _merge_communities(
    pairs: ScratchTable,
    members: ScratchTable,
    min_gain: float,
    min_tie: float,
    tiebreak_fn: str,
) -> Communities:
    """Merge the communities in `members` level by level. Drops both input tables."""
    total_degree = max(2 * pairs.count, 1)
    graph = pairs.replace(_contract(pairs.rows.withColumn("links", lit(1)), members))

    label_tables = [members]
    modularities = [-math.inf]
    while True:
        graph_df = coalesce_if_small(graph.rows, graph.count)
        volumes = _compute_volumes(graph_df, total_degree)
        modularities.append(volumes.metrics["modularity"])
        logger.info(
            "Communities: %d, with modularity %.4f", volumes.count, modularities[-1]
        )
        if modularities[-1] < modularities[-2] + min_gain:
            break
        label_tables.append(
            _select_merge_targets(graph_df, volumes, total_degree, min_tie, tiebreak_fn)
        )
        graph = graph.replace(_contract(graph_df, label_tables[-1]))

    # Individually beneficial merges can lower modularity together. If so, discard the last level.
    n_levels = len(label_tables) - (modularities[-1] < modularities[-2])
    members = materialize(
        resolve_final_labels(label_tables[:n_levels]).toDF("provider_id", "community")
    )
    for table in (graph, volumes, *label_tables):
        table.drop()
    return Communities(members, modularities[1 : n_levels + 1])


def _move_providers(pairs: ScratchTable, ends: int, moves: int) -> ScratchTable:
    """Run the local moving phase and return each provider (`node`) with its community `label`."""
    members = materialize(_init_singleton_communities(pairs))
    degrees = members.rows.selectExpr("node AS dst", "degree")
    edge_table = materialize(
        lookup_join(edges.symmetrize_edges(pairs.rows), degrees, members.count, "dst")
    )
    hot_keys = HotKeys.find(edge_table.rows, "dst", n_rows=edge_table.count)
    with Links(edge_table.rows, n_rows=edge_table.count) as links:
        for score_sql in [_FIRST_MOVE_SCORE_SQL] + [
            _MODULARITY_GAIN_SQL.format(ends=ends)
        ] * (moves - 1):
            members = members.replace(_choices(links, hot_keys, members, score_sql))
    edge_table.drop()
    return members


def _move_indexed_nodes(
    pairs: ScratchTable, blocks: Blocks, moves: int
) -> ScratchTable:
    """Run the local moving phase on indexed nodes, packing all votes except those sent to hubs."""
    total_degree = 2 * pairs.count
    columns = ["degree", "label", "volume"]
    is_hub = col("degree") > MAX_PACKED_DEGREE
    members = materialize(_init_singleton_communities(pairs), n_hubs=count_if(is_hub))
    n_hubs = members.metrics["n_hubs"]
    symmetric_edges = edges.symmetrize_edges(pairs.rows)
    hubs = materialize(members.rows.filter(is_hub).selectExpr("node AS dst", "degree"))
    non_hub_edges = lookup_join(symmetric_edges, hubs.rows, n_hubs, "dst", "left_anti")
    with (
        BlockLinks(
            non_hub_edges.withColumn("weight", lit(1.0)),
            blocks,
            senders=symmetric_edges,
        ) as links,
        Links(lookup_join(symmetric_edges, hubs.rows, n_hubs, "dst")) as hub_links,
    ):
        for iteration in range(moves):
            packed_members = members.replace(
                blocks.pack_records(_with_community_volume(members), *columns)
            )
            packed_labels = select_best_labels_packed(
                links, packed_members.rows, total_degree, is_first=not iteration
            )
            new_labels = blocks.unpack_records(packed_labels, "degree", "label").filter(
                ~is_hub
            )
            if n_hubs:
                members_df = blocks.unpack_records(packed_members.rows, *columns)
                score_sql = (
                    _MODULARITY_GAIN_SQL.format(ends=total_degree)
                    if iteration
                    else _FIRST_MOVE_SCORE_SQL
                )
                hub_labels = _select_best_labels(
                    _build_label_votes(hub_links, members_df).filter(is_hub),
                    score_sql,
                    _DRAW_NUMBER,
                )
                new_labels = new_labels.unionByName(hub_labels)
            members = packed_members.replace(
                new_labels.select("node", "label", "degree")
            )
    hubs.drop()
    return members


def _init_singleton_communities(pairs: ScratchTable) -> DataFrame:
    """Return each `node` with its `degree` and its own id as the initial `label`."""
    counts = count_neighbours(pairs.rows)
    return counts.selectExpr("src AS node", "src AS label", "n_neighbours AS degree")


def _with_community_volume(members: ScratchTable) -> DataFrame:
    """Add the `volume` (sum of degrees) of each member's community."""
    volumes = members.rows.groupBy("label").agg(expr("sum(degree) AS volume"))
    return lookup_join(members.rows, volumes, members.count, "label")


def _build_label_votes(links: Links, members: DataFrame) -> DataFrame:
    """Build the votes for each `node`: one row for its current label and one per neighbour."""
    columns = ["degree", "label", "volume"]
    neighbour_votes = links.send(members.selectExpr("node AS src", "label", "volume"))
    return neighbour_votes.selectExpr(
        "dst AS node", *columns, "1L AS links", "false AS is_own"
    ).union(members.selectExpr("node", *columns, "0L", "true"))


def _select_best_labels(
    votes: DataFrame, preference: str, tiebreak_fn: str
) -> DataFrame:
    return (
        votes.groupBy("node", "degree", "label", "volume")
        .agg(expr("sum(links) AS links"), expr("bool_or(is_own) AS is_own"))
        .groupBy("node", "degree")
        .agg(
            expr(
                f"max(struct({preference}, {tiebreak_fn}(label) AS draw, label)).label AS label"
            )
        )
        .select("node", "label", "degree")
    )


def _choices(
    links: Links, hot_keys: HotKeys, members: ScratchTable, preference: str
) -> DataFrame:
    """Assign each member the highest-scoring label among its own and its neighbours'."""
    # Vote counting and label selection share one shuffle. Only hub votes are aggregated by label
    # first, which spreads the work for a hot key across many tasks.
    votes = _build_label_votes(links, _with_community_volume(members))
    is_hub = hot_keys.holds("node")
    vote_groups = [votes.filter(~is_hub).repartition("node"), votes.filter(is_hub)]
    non_hub_labels, hub_labels = (
        _select_best_labels(group, preference, _DRAW_ID) for group in vote_groups
    )
    return non_hub_labels.union(hub_labels) if hot_keys.salts else non_hub_labels


def _contract(graph: DataFrame, labels: ScratchTable) -> DataFrame:
    """Contract the graph by summing `links` per label pair. Internal edges become self-loops."""
    label_cols = "src_label", "dst_label"
    return (
        edges.join_endpoints_by_size(graph, labels)
        .groupBy(least(*label_cols).alias("src"), greatest(*label_cols).alias("dst"))
        .agg(F.sum("links").alias("links"))
    )


def _compute_volumes(graph: DataFrame, ends: int) -> ScratchTable:
    """Compute each community's `volume` (sum of degrees) and record modularity as a metric."""
    totals = (
        graph.selectExpr(
            "explode(array(src, dst)) AS node", "links", "src = dst AS is_inside"
        )
        .groupBy("node")
        .agg(
            expr("sum(links) AS volume"), expr("sum(if(is_inside, links, 0)) AS inside")
        )
    )
    modularity_term = f"inside / {ends} - pow(volume / {ends}, 2)"
    return materialize(totals, modularity=expr(f"coalesce(sum({modularity_term}), 0D)"))


def _select_merge_targets(
    graph: DataFrame, volumes: ScratchTable, ends: int, min_tie: float, tiebreak_fn: str
) -> ScratchTable:
    """Return each community's next `label`. Drops the `volumes` table.

    A community merges into the neighbour with the highest modularity gain only if that neighbour
    is larger, which prevents label swaps. If the target also merges, both take its new label.
    """
    src_sort_key, dst_sort_key = (
        f"struct({endpoint}_volume, {tiebreak_fn}({endpoint}) AS draw, {endpoint} AS id)"
        for endpoint in ("src", "dst")
    )
    gain = f"links - src_volume / {ends} * dst_volume"
    candidate = f"if(src != dst AND {gain} > 0, struct({gain}, {dst_sort_key} AS other, links), NULL)"
    should_merge = (
        f"best.other > {src_sort_key} AND best.links >= {min_tie}D * src_volume"
    )
    symmetric_edges = graph.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "links"
    )
    merge_targets = volumes.replace(
        edges.join_endpoints_by_size(symmetric_edges, volumes)
        .groupBy("src", "src_volume")
        .agg(expr(f"max({candidate}) AS best"))
        .selectExpr("src AS node", f"if({should_merge}, best.other.id, src) AS label")
    )
    return merge_targets.replace(resolve_final_labels([merge_targets, merge_targets]))
