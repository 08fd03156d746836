"""Block-packed vectors and edges for algorithms that traverse every edge over many iterations.

Spark still handles the joins, shuffles and aggregations, but each row holds the values of a whole
block of nodes, so a message costs ten bytes instead of a row. A vector DataFrame has `block`, `lane`
and packed `entries` columns; lanes distinguish vectors that propagate over the same edges.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, expr, listagg, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carewalk.functions.packed import (
    SLOTS_PER_BLOCK,
    pack_entries,
    pack_links,
    records_of,
    spread,
    unpack,
    unpack_counts,
)
from carewalk.operators.links import cache_eagerly
from carewalk.operators.ordering import running_totals
from carewalk.operators.skew import broadcast_if_small
from carewalk.scratch import ScratchTable, materialize, materialize_and_clean_up

# Small graphs get one block per core, unless that leaves fewer than this many nodes per block.
MIN_BLOCK_NODES = 5_000
# Blocks with high out-degree nodes are split into parts of roughly this many edges.
PART_LINKS = 1_000_000
# Number of lanes that share one copy of a part's edges in a task's input.
LANES_PER_ROW = 32

VECTOR_KEYS = ["block", "lane"]
VECTOR_SCHEMA = "block int, lane int, entries binary"
_PART_KEYS = ["block", "part"]
_LINKS_SCHEMA = (
    "block int, part int, degrees binary, ends binary, weights binary, target_blocks binary, "
    "target_slots binary"
)


def assign_node_indices(nodes: DataFrame, *order_by: Column | str) -> ScratchTable:
    """Add a zero-based `node` index ordered by `order_by`, which must not have ties."""

    def add_index() -> DataFrame:
        indexed = running_totals(nodes, order_by, {"node": lit(1)})
        return indexed.select(*nodes.columns, expr("node - 1 AS node"))

    return materialize_and_clean_up(nodes.sparkSession, add_index)


def map_rows(rows: DataFrame, row_fn: Callable[..., dict], schema: str) -> DataFrame:
    """Update each row with the result of `row_fn(**row)` and project it to `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LANES_PER_ROW):
                chunk = batch.slice(start, LANES_PER_ROW).to_pylist()
                updated = [row | row_fn(**row) for row in chunk]
                yield pa.RecordBatch.from_pylist(updated, arrow_schema)

    return rows.mapInArrow(map_batches, schema)


@dataclass(frozen=True)
class Blocks:
    """Round-robin partitioning of indexed nodes into `count` blocks."""

    count: int

    @classmethod
    def of(cls, nodes: ScratchTable) -> "Blocks":
        """Choose the block count from the size of `nodes` and the default parallelism."""
        cores = nodes.rows.sparkSession.sparkContext.defaultParallelism
        parallelism = min(cores, nodes.count // MIN_BLOCK_NODES)
        return cls(max(1, parallelism, math.ceil(nodes.count / SLOTS_PER_BLOCK)))

    def block(self, node: str) -> Column:
        """Return a node's block index."""
        return expr(f"int({node} % {self.count})")

    def slot(self, node: str) -> Column:
        """Return a node's offset within its block."""
        return expr(f"int({node} div {self.count})")

    def blank(self, spark: SparkSession, lanes: int = 1) -> DataFrame:
        """Return one row for every combination of `block` and `lane`."""
        blocks = spark.range(self.count, numPartitions=self.count)
        return blocks.selectExpr(
            "int(id) AS block", f"explode(sequence(0, {lanes - 1})) AS lane"
        )

    def pack(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Pack rows with `node` and `lane` into vectors, one binary column for each of `values`."""
        names = list(values)

        def pack_group(group: pa.Table) -> pa.Table:
            slots = group["slot"].to_numpy()
            entries = {
                name: [pack_entries(slots, group[name].to_numpy())] for name in names
            }
            return pa.table({name: group[name][:1] for name in VECTOR_KEYS} | entries)

        slotted_rows = rows.select(
            self.block("node").alias("block"),
            col("lane").cast("int"),
            self.slot("node").alias("slot"),
            *(value.cast("double").alias(name) for name, value in values.items()),
        )
        schema = ", ".join(
            ["block int", "lane int", *(f"{name} binary" for name in names)]
        )
        return slotted_rows.groupBy(*VECTOR_KEYS).applyInArrow(pack_group, schema)

    def unpack(
        self, vectors: DataFrame, name: str, decoder: Callable = unpack
    ) -> DataFrame:
        """Unpack column `name` into one row per entry, with its `node` and its value as `name`."""
        n_blocks = self.count

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, entries in zip(*batch.columns):
                    slots, values = decoder(entries.as_py())
                    nodes = slots * n_blocks + block.as_py()
                    yield pa.record_batch({"node": nodes, name: values.astype(float)})

        rows = vectors.select("block", name).mapInArrow(
            unpack_batches, f"node bigint, {name} double"
        )
        # Spark cannot estimate the unpacked row count and might otherwise broadcast the result.
        return rows.hint("merge")

    def pack_records(self, rows: DataFrame, *names: str) -> DataFrame:
        """Pack the named integer columns per `node` as counts in lane 0. The first must be nonzero."""

        def pack_group(group: pa.Table) -> pa.Table:
            ordered = group.sort_by("slot")
            entries = records_of(
                *(ordered[name].to_numpy() for name in ("slot", *names))
            )
            return pa.table(
                {name: group[name][:1] for name in VECTOR_KEYS} | {"entries": [entries]}
            )

        position_columns = {
            "block": self.block("node"),
            "lane": lit(0),
            "slot": self.slot("node"),
        }
        slotted_rows = (
            rows.withColumns(position_columns)
            .select(*position_columns, *names)
            .repartition(self.count, "block")
        )
        return slotted_rows.groupBy(*VECTOR_KEYS).applyInArrow(
            pack_group, VECTOR_SCHEMA
        )

    def unpack_records(self, vectors: DataFrame, *names: str) -> DataFrame:
        """Unpack the output of `pack_records` into one row per node."""
        n_blocks = self.count

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, entries in zip(*batch.columns):
                    slots, *columns = unpack_counts(entries.as_py(), len(names))
                    nodes = slots * n_blocks + block.as_py()
                    yield pa.record_batch([nodes, *columns], names=["node", *names])

        schema = ", ".join(f"{name} bigint" for name in ("node", *names))
        return vectors.select("block", "entries").mapInArrow(unpack_batches, schema)

    def gather(self, vectors: DataFrame, name: str) -> DataFrame:
        """Concatenate the entries of each block and lane into column `name`."""
        grouped = vectors.repartition(self.count, *VECTOR_KEYS).groupBy(*VECTOR_KEYS)
        return grouped.agg(listagg("entries").alias(name)).hint("merge")


class BlockLinks:
    """Edges (`src`, `dst`, `weight`) between indexed nodes, packed and cached by source block.

    Like `Links`, use it as a context manager and materialize results before exiting.
    """

    def __init__(
        self, links: DataFrame, blocks: Blocks, senders: DataFrame | None = None
    ):
        """Size parts from `senders` if given: a cheaper table with at least every edge's `src`."""
        self._blocks = blocks
        block = blocks.block("src").alias("block")
        self._parts = materialize(
            (links if senders is None else senders)
            .groupBy(block)
            .agg(ceil(F.count("*") / PART_LINKS).cast("int").alias("parts")),
            total=F.sum("parts"),
        )
        target = blocks.block("dst").cast("long") * SLOTS_PER_BLOCK + blocks.slot("dst")
        slotted_links = links.select(
            block, blocks.slot("src").alias("slot"), target.alias("target"), "weight"
        )
        self._partitions = n_partitions = self._parts.metrics["total"] or 1
        packed = (
            self._with_parts(slotted_links, "int(pmod(xxhash64(slot, target), parts))")
            .repartition(n_partitions, *_PART_KEYS)
            .groupBy(*_PART_KEYS)
            .applyInArrow(pack_links, _LINKS_SCHEMA)
        )
        self._links = cache_eagerly(
            packed.repartition(n_partitions, *_PART_KEYS).sortWithinPartitions(
                *_PART_KEYS
            )
        )

    def send(
        self, vectors: DataFrame, how: Callable[..., pa.RecordBatch] = spread
    ) -> DataFrame:
        """Propagate `vectors` and return the weighted values per block and lane as `received`.

        Pass `how` to replace `spread` for vectors with a different encoding or aggregation.
        """

        def generate_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(batch.num_rows):
                    (links,) = batch.slice(index, 1).to_pylist()
                    for vector in links["vectors"]:
                        yield how(links, **vector)

        non_empty_vectors = vectors.where("length(entries) > 0").select(
            *VECTOR_KEYS, "entries"
        )
        grouped_vectors = (
            self._with_parts(non_empty_vectors, "explode(sequence(0, parts - 1))")
            .repartition(self._partitions, *_PART_KEYS)
            .groupBy(*_PART_KEYS, expr(f"lane div {LANES_PER_ROW}"))
            .agg(collect_list(struct("lane", "entries")).alias("vectors"))
            .select(*_PART_KEYS, "vectors")
        )
        messages = self._links.join(
            grouped_vectors.hint("merge"), _PART_KEYS
        ).mapInArrow(generate_messages, VECTOR_SCHEMA)
        return self._blocks.gather(messages, "received")

    def _with_parts(self, rows: DataFrame, part_expr: str) -> DataFrame:
        parts = broadcast_if_small(self._parts.rows, self._parts.count)
        return (
            rows.join(parts, "block").withColumn("part", expr(part_expr)).drop("parts")
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.unpersist()
        self._parts.drop()
