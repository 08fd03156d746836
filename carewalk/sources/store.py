"""A versioned store of Parquet tables, committed together once per micro-batch.

    <folder>/<table>/<layer>/        immutable Parquet data
    <folder>/_commits/<version>.json the layers that make up each table

Changes are written as new layers and become visible atomically with the next commit record, so
an interrupted write leaves the previous version readable. The store never deletes files, because
a reader may still be using an older version; see `Store.obsolete_folders`.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from carewalk.session import shuffle_partitions
from carewalk.sources import files
from carewalk.sources.buckets import read_buckets, write_buckets
from carewalk.sources.tables import WrittenTable, write_new_table

# Up to this row count, compacting a layer is cheaper than scanning an extra layer on every read.
SMALL_LAYER_ROWS = 100_000
# Number of similarly sized layers that triggers compaction in an append-only table.
LAYERS_PER_TIER = 16
# Precedes the bucket count in the name of a bucketed layer.
_BUCKETS_MARKER = "-buckets-"

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table's schema and, unless it is append-only, the function that merges its rows by key.

    `merge` must give the same result regardless of how rows were pre-aggregated, like sum or max.
    """

    schema: str
    merge: Merge | None = None


def merge_by(*keys: str, **aggregates: str) -> Merge:
    """Build a merge function that groups by `keys` and applies each column's named aggregate."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(
            expr(f"{function}({name}) AS {name}")
            for name, function in aggregates.items()
        )
    )


class Store:
    """The latest committed version of a set of tables, plus this instance's uncommitted changes."""

    def __init__(self, spark: SparkSession, folder: str, tables: Mapping[str, Table]):
        self._spark = spark
        self._folder = folder
        self._tables = tables
        commits = files.list_names(spark, f"{folder}/_commits")
        self._version = int(commits[-1].removesuffix(".json")) if commits else 0
        records = (
            files.read_record(spark, f"{folder}/_commits/{name}")
            for name in commits[::-1]
        )
        latest = next(filter(None, records), None)
        self.is_new = latest is None
        # Table name -> layer name -> row count, with layers ordered oldest first.
        self._layers: dict[str, dict[str, int]] = latest or {
            name: {} for name in tables
        }
        if set(self._layers) != set(tables):
            raise ValueError(
                f"{folder} belongs to a job with the tables {sorted(self._layers)}."
            )

    def read(self, table: str) -> DataFrame:
        """Read the table, merging rows by key across layers if it has a merge function."""
        layers = list(self._layers[table])
        merge = self._tables[table].merge
        rows = self._read_layers(table, layers)
        return merge(rows) if merge and len(layers) > 1 else rows

    def size(self, table: str) -> int:
        """Return the number of stored rows; a key may be counted once per layer."""
        return sum(self._layers[table].values())

    def append(self, table: str, rows: DataFrame) -> WrittenTable:
        """Append `rows` without merging and return the newly written layer."""
        layer = self._new_layer()
        path = f"{self._folder}/{table}/{layer}"
        # Layers are retained indefinitely, and zstd compresses IDs much better than snappy.
        written = write_new_table(rows, path, metrics={}, compression="zstd")
        if written.count:
            self._layers[table][layer] = written.count
        return written

    def merge(self, table: str, rows: DataFrame, about: int = 0) -> None:
        """Merge `rows` into the table; `about` is their estimated row count.

        The newest layers are compacted with the incoming rows as long as they are small or of
        similar size. This keeps the layer count logarithmic, and a small batch never triggers a
        rewrite of a large table.
        """
        layers, to_compact = self._layers[table], []
        for layer, n_rows in reversed(list(layers.items())):
            if n_rows > max(SMALL_LAYER_ROWS, 2 * about):
                break
            to_compact.append(layer)
            about += layers.pop(layer)
        combined = self._read_layers(table, to_compact).unionByName(
            rows, allowMissingColumns=True
        )
        self.append(table, self._tables[table].merge(combined))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._layers[table] = {}
        self.append(table, rows)

    def lay_out(self, table: str, keys: DataFrame) -> None:
        """Overwrite a static table with the distinct `keys`, as a single hash-bucketed layer."""
        n_buckets = shuffle_partitions(self._spark)
        layer = f"{self._new_layer()}{_BUCKETS_MARKER}{n_buckets}"
        write_buckets(keys.distinct(), f"{self._folder}/{table}/{layer}", n_buckets)
        count = self._read_layers(table, [layer]).count()
        self._layers[table] = {layer: count} if count else {}

    def missing_from(self, table: str, rows: DataFrame) -> DataFrame:
        """Anti-join `rows` against the table. If the table is bucketed, only `rows` is shuffled."""
        keys, (layer, *newer_layers) = self.read(table), list(self._layers[table]) or [
            ""
        ]
        if _BUCKETS_MARKER in layer and not newer_layers:
            path = f"{self._folder}/{table}/{layer}"
            n_buckets = int(layer.rpartition("-")[2])
            keys = read_buckets(
                self._spark, path, self._tables[table].schema, n_buckets
            )
            rows = rows.repartition(n_buckets, *keys.columns)
        # Use a left join: Spark would push an anti join below the repartition and ignore bucketing.
        flagged = keys.withColumn("_is_known", lit(True)).hint("merge")
        return (
            rows.join(flagged, keys.columns, "left")
            .filter("_is_known IS NULL")
            .drop("_is_known")
        )

    def commit(self) -> None:
        """Commit all changes atomically. Fail if another writer has committed in the meantime."""
        for name, table in self._tables.items():
            if not table.merge:
                self._consolidate(name)
        commit_path = f"{self._folder}/_commits/{self._version + 1:09d}.json"
        files.write_record(self._spark, commit_path, self._layers, replace=False)
        self._version, self.is_new = self._version + 1, False

    def obsolete_folders(self) -> list[str]:
        """List layers left by earlier versions and failed writes, for a retention job to delete."""
        return [
            f"{self._folder}/{table}/{layer}"
            for table, active_layers in self._layers.items()
            for layer in files.list_names(self._spark, f"{self._folder}/{table}")
            if layer not in active_layers and int(layer.split("-")[0]) <= self._version
        ]

    def _new_layer(self) -> str:
        return f"{self._version + 1:09d}-{uuid.uuid4().hex[:8]}"

    def _consolidate(self, table: str) -> None:
        """Run size-tiered compaction on an append-only table to limit its layer count."""
        layers = self._layers[table]
        tiers = defaultdict(list)
        for layer, n_rows in layers.items():
            tiers[int(math.log(n_rows, LAYERS_PER_TIER))].append(layer)
        for tier in tiers.values():
            if len(tier) >= LAYERS_PER_TIER:
                self.append(table, self._read_layers(table, tier))
                for layer in tier:
                    del layers[layer]

    def _read_layers(self, table: str, layers: list[str]) -> DataFrame:
        schema = self._tables[table].schema
        if not layers:
            return self._spark.createDataFrame([], schema).limit(0)
        folders = (f"{self._folder}/{table}/{layer}" for layer in layers)
        return self._spark.read.schema(schema).parquet(*folders)
