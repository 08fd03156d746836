"""A pre-partitioned, cached edge table for iterative message-passing algorithms."""

import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from carewalk.operators.skew import SALT, HotKeys, can_broadcast


def cache_eagerly(df: DataFrame) -> DataFrame:
    """Persist `df` in a dedicated cache entry and populate it before returning.

    If two jobs populate the same cache concurrently, adaptive query execution can see a row count
    of zero and prune the rows from its plan. Spark shares a cache between identical plans, so a
    unique no-op filter keeps this plan distinct from those of other threads.
    """
    cached_df = df.filter(f"'{uuid.uuid4().hex}' IS NOT NULL").persist()
    cached_df.count()
    return cached_df


class Links:
    """Cached edges (`src`, `dst`, ...) partitioned by source, with hot source keys salted.

    `send` shuffles only the source node rows, never the much larger edge table. The cache
    retains its lineage, so pass edges read from a materialized table: partitions lost with an
    executor are then recomputed from that table. Use this class as a context manager, and
    materialize results before leaving the `with` block.
    """

    def __init__(
        self,
        edges: DataFrame,
        by: Sequence[str] = (),
        n_rows: int | None = None,
        add_up: str | None = None,
    ):
        """Partition, sort and cache the edges.

        Args:
            edges: the edge rows to cache.
            by: additional join keys, for storing multiple graphs in one table.
            n_rows: the number of edges, if known.
            add_up: if given, parallel edges are merged by summing this column.
        """
        self._hot = HotKeys.find(edges, "src", n_rows=n_rows)
        self._keys = [*by, "src"]
        if self._hot.salts:
            if add_up:
                # Many duplicate edges make their source a hot key; pre-aggregate before the shuffle.
                is_hot = self._hot.holds("src")
                edges = edges.filter(~is_hot).unionByName(
                    self._summed(edges.filter(is_hot), add_up)
                )
            edges = self._hot.salted(edges, "src")
            self._keys.append(SALT)
        edges = edges.repartition(self._hot.partitions, *self._keys)
        if add_up:
            edges = self._summed(edges, add_up)
        self._edges = cache_eagerly(edges.sortWithinPartitions(*self._keys))

    @property
    def edges(self) -> DataFrame:
        """The cached edges."""
        return self._edges.drop(SALT)

    def send(self, sources: DataFrame, max_sources: int | None = None) -> DataFrame:
        """Join each edge to the row of `sources` with the same `src`.

        If the row count bound `max_sources` is small enough, `sources` is broadcast, not shuffled.
        """
        if max_sources is not None and can_broadcast(max_sources):
            return self.edges.join(
                broadcast(sources), [key for key in self._keys if key != SALT]
            )
        if self._hot.salts:
            sources = self._hot.copied(sources, "src")
        # A sort-merge join reuses the edges' sort order and holds neither side in memory.
        return self._edges.join(sources.hint("merge"), self._keys).drop(SALT)

    def _summed(self, edges: DataFrame, column: str) -> DataFrame:
        return edges.groupBy(*self._keys, "dst").agg(F.sum(column).alias(column))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._edges.unpersist()
