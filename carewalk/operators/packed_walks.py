"""Initial estimates of random walk visit counts, using fixed-point messages between blocks."""

import logging
import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.functions.packed import (
    pack_dense_counts,
    dense_counts,
    spread_counts,
    summed,
    unpack_counts,
)
from carewalk.operators.blocks import (
    VECTOR_KEYS,
    VECTOR_SCHEMA,
    Blocks,
    map_rows,
    assign_node_indices,
)
from carewalk.operators.packed_pagerank import build_packed_links
from carewalk.operators.rank_graph import RankGraph
from carewalk.scratch import materialize
from carewalk.session import short_lived_shuffles

logger = logging.getLogger(__name__)

# The tolerance spans this many fixed-point units, so accumulated rounding error rarely reaches it.
_UNITS = 128
# For this many iterations, lost visit mass is redistributed uniformly so that the total converges
# early. After that, redistribution would only keep otherwise inactive nodes sending messages.
_LEVELLING_STEPS = 16

_CHANGES_SCHEMA = f"{VECTOR_SCHEMA}, total bigint, largest bigint"


def estimate_visits(
    graph: RankGraph, endpoints: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Add a `guess` column to `endpoints` that approximates `visits = 1 + damping * inflow(visits)`.

    The residual is usually below `tolerance`. This is not guaranteed, so callers must check it.
    """

    def aggregate_block_counts(received: bytes | None = None, **_: int) -> dict:
        counts = dense_counts(received)
        return {
            "entries": pack_dense_counts(counts),
            "total": counts.sum(),
            "largest": abs(counts).max(),
        }

    spark = endpoints.sparkSession
    nodes = assign_node_indices(endpoints, "user_id")
    blocks = Blocks.of(nodes)
    # `scale` represents one visit: the total added to every node on top of its inflow.
    scale = offset = min(
        math.ceil(_UNITS / tolerance / (1 - damping)), 2**52 // nodes.count
    )
    max_steps = math.ceil(math.log(scale * nodes.count) / -math.log(damping))
    deltas = [
        materialize(
            map_rows(blocks.blank(spark), aggregate_block_counts, _CHANGES_SCHEMA)
        )
    ]
    with build_packed_links(graph, nodes, blocks) as links, short_lived_shuffles(spark):
        for step in range(1, max_steps + 1):
            messages = links.send(
                deltas[-1].rows, partial(spread_counts, plus=offset, times=damping)
            )
            if redistribute := step < _LEVELLING_STEPS:
                messages = (
                    deltas[0]
                    .rows.select(*VECTOR_KEYS)
                    .join(messages, VECTOR_KEYS, "left")
                )
            block_counts = map_rows(messages, aggregate_block_counts, _CHANGES_SCHEMA)
            deltas.append(
                materialize(
                    block_counts, total=F.sum("total"), largest=F.max("largest")
                )
            )
            offset = (
                -round(deltas[-1].metrics["total"] / nodes.count) if redistribute else 0
            )
            scale += offset
            max_delta = (deltas[-1].metrics["largest"] or 0) + abs(offset)
            logger.info(
                "First guess, step %d: visits change by up to %s",
                step,
                max_delta / scale,
            )
            if max_delta <= tolerance * scale / 2:
                break
    all_deltas = reduce(DataFrame.union, (table.rows for table in deltas))
    inflow = blocks.unpack(
        blocks.gather(all_deltas, "inflow"),
        "inflow",
        lambda counts: summed(*unpack_counts(counts)),
    )
    estimate_expr = f"1 + zeroifnull(inflow) / {scale}D AS guess"
    return nodes.rows.join(inflow, "node", "left").selectExpr(
        *endpoints.columns, estimate_expr
    )
