"""Export the full graph as node and edge files for import into graph tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from carewalk import scratch
from carewalk.operators import directory, edges
from carewalk.operators.ordering import running_totals
from carewalk.operators.skew import HotKeys
from carewalk.sources import files
from carewalk.sources.text import write_delimited

_DETAIL_COLUMNS = ["name", "state", "class", "rank"]
# Edges are reversed before joining node attributes, so the second shuffle carries the target
# attributes, which repeat more often and therefore compress better.
_SIDES = {"from": "dst", "to": "src"}


@dataclass(frozen=True)
class PublishedGraph:
    """The exported node and edge files, read back as DataFrames."""

    nodes: DataFrame
    edges: DataFrame

    def described_edges(self) -> DataFrame:
        """Join each edge to the IDs and attributes of both endpoints, as an importer would."""
        edges_df = self.edges.toDF("dst", "src", "n_rows", "qty_total")
        return edges.join_endpoints(
            edges_df, self.nodes, HotKeys.find(edges_df, "src", "dst")
        ).selectExpr(
            "dst_id AS follower_id",
            "src_id AS user_id",
            *(f"{endpoint} AS {side}_number" for side, endpoint in _SIDES.items()),
            "n_rows",
            "qty_total",
            *(
                f"{endpoint}_{col} AS {side}_{col}"
                for col in _DETAIL_COLUMNS
                for side, endpoint in _SIDES.items()
            ),
        )


def publish_graph(
    referrals: DataFrame,
    providers: DataFrame,
    taxonomy: DataFrame,
    ranks: DataFrame,
    nodes_path: str,
    edges_path: str,
    delimiter: str = ",",
) -> PublishedGraph:
    """Write the distinct providers and referral pairs as delimited text files with headers.

    Nodes get a zero-based index in ID order, and edges reference their endpoints by that index.
    Attributes missing from the directory, taxonomy or ranks are left empty.
    """
    spark = referrals.sparkSession
    files.require_replaceable(spark, edges_path)
    with scratch.scope(spark):
        node_ids = scratch.materialize(
            edges.provider_ids(edges.complete(referrals))
        ).rows
        positions = running_totals(node_ids, ["provider_id"], {"place": lit(1)})
        node_index = scratch.materialize(
            positions.selectExpr("provider_id", "place - 1 AS number")
        )

        lookups = (
            directory.provider_names(providers),
            directory.provider_states(providers),
            directory.provider_specialties(providers, taxonomy, "classification"),
            ranks.select("user_id", "pagerank"),
        )
        enriched = node_index.rows
        for name, lookup_df in zip(_DETAIL_COLUMNS, lookups):
            enriched = enriched.join(
                lookup_df.toDF("provider_id", name), "provider_id", "left"
            )
        nodes_df = enriched.selectExpr("number", "provider_id AS id", *_DETAIL_COLUMNS)
        edges_df = edges.indexed_pair_totals(referrals, node_index).selectExpr(
            "src_number AS from_number",
            "dst_number AS to_number",
            "n_rows",
            "qty_total",
        )
        return PublishedGraph(
            write_delimited(nodes_df, nodes_path, delimiter, header=True),
            write_delimited(edges_df, edges_path, delimiter, header=True),
        )
