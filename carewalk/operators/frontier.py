"""Frontier-based message passing: only nodes that just received a message can send the next ones.

The state is a stack of scratch tables. Each iteration writes its messages as a new layer, compacting
into it only the earlier layers that are not much larger. Shuffle and write volume therefore scale
with the frontier size; the rest of the state is only scanned to look up frontier nodes.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count_if, expr

from carewalk.operators.skew import can_broadcast
from carewalk.scratch import ScratchTable, materialize

# Layers with up to this many rows are cheaper to rewrite than to run lookups against.
SMALL_LAYER_ROWS = 100_000

MessageFunction = Callable[[DataFrame, int], DataFrame]


def propagate_until_converged(
    start: DataFrame,
    keys: Sequence[str],
    message_fn: MessageFunction,
    **aggregations: str,
) -> ScratchTable:
    """Merge messages into the state until no more are sent, and return the final state.

    Args:
        start: the initial messages, with the `keys` and all state columns.
        keys: the columns that identify a node.
        message_fn: builds the next messages, which may omit state columns. It receives the frontier
            (the nodes that just received messages, with each column `c` and its previous value
            `c_before`) and the frontier's row count.
        aggregations: the aggregate function used to merge each column, such as "sum" or "min".
    """
    state = _StateSchema(list(keys), aggregations, dict(start.dtypes))
    layers: list[ScratchTable] = []
    messages, frontier_size = start, 0
    while True:
        layers_to_compact = _pop_layers_to_compact(layers, frontier_size)
        merged = state.merge(
            state.as_news(messages), [layer.rows for layer in layers_to_compact]
        )
        layers.append(materialize(merged, touched=count_if("touched")))
        for layer in layers_to_compact:
            layer.drop()
        if not (frontier_size := layers[-1].metrics["touched"]):
            return _compact_layers(state, layers)
        messages = message_fn(_get_touched_rows(state, layers), frontier_size)


@dataclass(frozen=True)
class _StateSchema:
    keys: list[str]
    merges: Mapping[str, str]
    types: Mapping[str, str]

    def as_news(self, messages: DataFrame) -> DataFrame:
        null_exprs = {name: f"CAST(NULL AS {self.types[name]})" for name in self.merges}
        return messages.selectExpr(
            *self.keys,
            *(
                name if name in messages.columns else f"{null_exprs[name]} AS {name}"
                for name in null_exprs
            ),
            *(
                f"{null_expr} AS {name}_before"
                for name, null_expr in null_exprs.items()
            ),
            "true AS touched",
        )

    def merge(self, updates: DataFrame, older_layers: Sequence[DataFrame]) -> DataFrame:
        for rows in older_layers:
            updates = updates.union(
                rows.selectExpr(*self.keys, *self.merges, *self.merges, "false")
            )
        aggregates = (
            expr(f"{agg_fn}({name}{suffix}) AS {name}{suffix}")
            for suffix in ("", "_before")
            for name, agg_fn in self.merges.items()
        )
        return updates.groupBy(*self.keys).agg(
            *aggregates, expr("bool_or(touched) AS touched")
        )


def _pop_layers_to_compact(layers: list[ScratchTable], size: int) -> list[ScratchTable]:
    """Pop the latest layers that are small enough to compact with about `size` new rows."""
    small_layers = []
    while layers and layers[-1].count <= max(SMALL_LAYER_ROWS, 2 * size):
        small_layers.append(layers.pop())
        size += small_layers[-1].count
    return small_layers


def _get_touched_rows(state: _StateSchema, layers: list[ScratchTable]) -> DataFrame:
    frontier, older_layers = layers[-1].rows.filter("touched"), [
        layer.rows for layer in layers[:-1]
    ]
    if not older_layers:
        return frontier
    if can_broadcast(layers[-1].metrics["touched"]):
        frontier_keys = broadcast(frontier.select(*state.keys))
        older_layers = [
            rows.join(frontier_keys, state.keys, "left_semi") for rows in older_layers
        ]
    return state.merge(frontier, older_layers).filter("touched")


def _compact_layers(state: _StateSchema, layers: list[ScratchTable]) -> ScratchTable:
    *older_layers, latest_layer = layers
    if older_layers:
        latest_layer = latest_layer.replace(
            state.merge(latest_layer.rows, [layer.rows for layer in older_layers])
        )
    for layer in older_layers:
        layer.drop()
    return latest_layer
