"""Label propagation along directed edges until convergence, for paths of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from carewalk.operators.frontier import propagate_until_converged
from carewalk.operators.links import Links
from carewalk.operators.skew import coalesce_if_small, salted_join
from carewalk.scratch import ScratchTable, materialize


def compress_chains(edges: DataFrame) -> DataFrame:
    """Add a `length` to distinct (`src`, `dst`) edges and compress chains of in-degree-1 nodes.

    Such a node can only forward values from the head of its chain, so its incoming edge can
    start at the head instead. Pointer doubling finds the heads in a logarithmic number of passes,
    which saves downstream loops one iteration per edge of the longest chain.
    """
    predecessors = edges.groupBy("dst").agg(
        count("*").alias("n"), F.min("src").alias("src")
    )
    pointers = materialize(
        predecessors.filter("n = 1").selectExpr("src", "dst", "1L AS length")
    )
    previous_n_moved = None
    while True:
        parents = pointers.rows.selectExpr(
            "dst AS src", "src AS earlier", "length AS extra"
        )
        next_pointers = salted_join(
            pointers.rows, parents, "src", "left", pointers.count
        ).selectExpr(
            "coalesce(earlier, src) AS src",
            "dst",
            "length + zeroifnull(extra) AS length",
            "earlier IS NOT NULL AS moved",
        )
        pointers = pointers.replace(next_pointers, moved=count_if("moved"))
        # Each pass resolves some pointers, until only those caught in a cycle remain.
        if pointers.metrics["moved"] in (0, previous_n_moved):
            break
        previous_n_moved = pointers.metrics["moved"]

    shortcuts = pointers.rows.drop("moved")
    remaining_edges = salted_join(edges, shortcuts.select("dst"), "dst", "left_anti")
    return shortcuts.unionByName(remaining_edges.withColumn("length", lit(1)))


def propagate_min_label(
    links: Links, labels: DataFrame, message_expr: Column
) -> DataFrame:
    """Lower each `node`'s `label` to its minimum incoming message until convergence.

    `message_expr` is evaluated over the source label and the edge; nulls are not sent. Unlabeled
    nodes get a label when first reached, and only nodes whose label just decreased send again.
    """

    def send_updated_labels(frontier: DataFrame, frontier_size: int) -> DataFrame:
        updated = frontier.filter("label IS DISTINCT FROM label_before")
        messages = links.send(updated.selectExpr("node AS src", "label"), frontier_size)
        return messages.select(
            col("dst").alias("node"), message_expr.alias("label")
        ).dropna()

    return propagate_until_converged(
        labels, ["node"], send_updated_labels, label="min"
    ).rows.select("node", "label")


def find_min_ancestors(
    links: Links, nodes: DataFrame, by: Sequence[str] = ()
) -> ScratchTable:
    """Set each `node`'s `label` to the smallest node that can reach it, including itself.

    A node's label is one of its ancestors, so the node can also adopt that ancestor's label.
    This pointer jumping doubles the distance a label covers in each iteration.
    """
    initial_labels = nodes.selectExpr("*", "node AS label", "true AS changed")
    state = materialize(initial_labels, least=F.min("label"))
    # Most nodes quickly reach the global minimum label, which pointer jumping cannot improve.
    can_jump = expr("label < node") & (col("label") > state.metrics["least"])
    while True:
        labels = coalesce_if_small(state.rows, state.count)
        sources = labels.filter("changed").selectExpr(*by, "node AS src", "label")
        candidates = links.send(sources).selectExpr(
            *by, "dst AS node", "label AS offer"
        )
        if n_jumping := state.metrics.get("jumping"):
            ancestor_labels = labels.filter("label < node").selectExpr(
                *by, "node AS label", "label AS offer"
            )
            jumping_nodes = labels.filter(can_jump)
            jumps = salted_join(
                jumping_nodes,
                ancestor_labels.hint("merge"),
                [*by, "label"],
                n_rows=n_jumping,
            )
            candidates = candidates.union(jumps.select(*candidates.columns))

        next_labels = (
            candidates.unionByName(labels, allowMissingColumns=True)
            .groupBy(*by, "node")
            .agg(F.min("label").alias("label"), F.min("offer").alias("offer"))
            .selectExpr(
                *by, "node", "least(label, offer) AS label", "offer < label AS changed"
            )
        )
        state = state.replace(
            next_labels, changed=count_if("changed"), jumping=count_if(can_jump)
        )
        if not state.metrics["changed"]:
            return state
