"""PageRank iterations for long runs, with ranks and edges packed into node blocks."""

import logging

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carewalk.functions.packed import SLOTS_PER_BLOCK, pack_entries, summed, unpack
from carewalk.operators import rank_rules
from carewalk.operators.blocks import (
    VECTOR_KEYS,
    VECTOR_SCHEMA,
    BlockLinks,
    Blocks,
    map_rows,
    assign_node_indices,
)
from carewalk.operators.rank_graph import RankGraph
from carewalk.operators.rank_rules import RankSettings
from carewalk.operators.rank_run import RankRun, Step
from carewalk.operators.skew import HotKeys
from carewalk.scratch import ScratchTable, materialize
from carewalk.session import short_lived_shuffles

logger = logging.getLogger(__name__)

_STATE_SCHEMA = f"{VECTOR_SCHEMA}, max_diff double"


def build_packed_links(
    graph: RankGraph, nodes: ScratchTable, blocks: Blocks
) -> BlockLinks:
    """Pack the edges between the indexed `nodes`, dropping edges to any other id."""
    out_edges = graph.links_from(nodes.rows)
    targets = nodes.rows.selectExpr("user_id", "node AS dst").hint("merge")
    indexed_edges = HotKeys.find(graph.edges, "dst").join(out_edges, targets, "user_id")
    return BlockLinks(indexed_edges, blocks, senders=out_edges)


def complete_step(run: RankRun, max_diff: float | None, settings: RankSettings) -> None:
    """Record an iteration's maximum rank change and whether the run should continue."""
    if settings.strict:
        rank_rules.require_comparable(max_diff)
    step_number = len(run.steps) + 1
    status = settings.status(step_number, max_diff, run.node_count)
    run.complete(Step(step_number, max_diff, status))
    logger.info(
        "Rank step %d: largest change %s, status: %s", step_number, max_diff, status
    )


def finish_packed(run: RankRun, graph: RankGraph, settings: RankSettings) -> None:
    """Run the remaining iterations on packed blocks. `run` must be unfinished and have nodes."""
    damping = settings.damping
    base_rank = (1.0 - settings.damping) / run.node_count

    def update_block_ranks(entries: bytes, received: bytes | None, **_: int) -> dict:
        # A node with a null rank has no entry.
        slots, inflow = summed(*unpack(received))
        ranks = base_rank + damping * inflow
        previous_ranks = np.full(SLOTS_PER_BLOCK, np.nan)
        np.put(previous_ranks, *unpack(entries))
        deltas = np.abs(ranks - previous_ranks[slots])
        deltas = deltas[~np.isnan(deltas)]
        max_diff = deltas.max() if len(deltas) else None
        return {"entries": pack_entries(slots, ranks), "max_diff": max_diff}

    nodes = assign_node_indices(run.state.drop("previous_pagerank"), "user_id")
    blocks = Blocks.of(nodes)
    ranked_nodes = nodes.rows.filter("pagerank IS NOT NULL").withColumn("lane", lit(0))
    state = materialize(blocks.pack(ranked_nodes, entries=col("pagerank")))
    with build_packed_links(graph, nodes, blocks) as links, short_lived_shuffles(
        ranked_nodes.sparkSession
    ):
        while True:
            inflows = state.rows.join(links.send(state.rows), VECTOR_KEYS, "left").drop(
                "max_diff"
            )
            previous_state = state
            state = materialize(
                map_rows(inflows, update_block_ranks, _STATE_SCHEMA),
                max_diff=F.max("max_diff"),
            )
            complete_step(run, state.metrics["max_diff"], settings)
            if run.finished:
                break
            previous_state.drop()

    final_state = nodes.rows.drop("pagerank")
    for name, table in (("pagerank", state), ("previous_pagerank", previous_state)):
        final_state = final_state.join(
            blocks.unpack(table.rows, "entries").toDF("node", name), "node", "left"
        )
    run.write_state(final_state.select(*run.state.columns))
    for table in (state, previous_state, nodes):
        table.drop()
