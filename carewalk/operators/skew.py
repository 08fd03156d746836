"""Skew-aware joins using hot key detection, salting and broadcasting."""

import math
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from carewalk.session import shuffle_partitions

MAX_BROADCAST_ROWS = 500_000
# Minimum row count that justifies the overhead of a separate task.
MIN_TASK_ROWS = 10_000
# Grouping or sorting this many narrow rows uses about 100 MB per task.
MAX_TASK_ROWS = 1_000_000
# Keys with fewer rows than this do not cause straggler tasks, so they are never salted.
MIN_HOT_ROWS = 100_000
# Expected number of sampled rows for the smallest hot key; determines the sample fraction.
SAMPLED_PER_HOT_KEY = 200
# Salt buckets are hash-partitioned. Using many small buckets limits skew from hash collisions.
SALTS_PER_PARTITION = 64

SALT = "_salt"


def can_broadcast(n_rows: int) -> bool:
    """Return whether `n_rows` narrow rows are within the broadcast threshold."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to `rows` if it is small enough; otherwise return it unchanged.

    `max_rows` is a known upper bound on the count. If omitted, rows are counted up to the limit.
    """
    if max_rows is None:
        max_rows = rows.limit(MAX_BROADCAST_ROWS + 1).count()
    return broadcast(rows) if can_broadcast(max_rows) else rows


def coalesce_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a small, narrow DataFrame to one partition so grouping needs no shuffle."""
    return rows.coalesce(1) if n_rows <= MIN_TASK_ROWS else rows


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values and their salt bucket counts (`salts`) for a number of `partitions`.

    Rows with a hot key are distributed across its salt buckets, and the other side of the join
    is replicated once per bucket. All other keys get salt 0 and are not replicated. The choice
    of hot keys only affects partition balance, never the join result.
    """

    salts: Mapping[Any, int]
    partitions: int

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        *columns: str,
        n_rows: int | None = None,
        max_partitions: int | None = None,
    ) -> "HotKeys":
        """Detect values in any of `columns` that fill more than half a shuffle partition.

        Counts are estimated from a sample. There are at most two hot keys per partition and
        column, which bounds the rows collected to the driver. A known, small `n_rows` skips the
        scan. `max_partitions` overrides the session's shuffle partition count.
        """
        partition_limit = max_partitions or shuffle_partitions(rows.sparkSession)

        def get_partition_count(total_rows: float) -> int:
            return max(1, min(partition_limit, math.ceil(total_rows / MIN_TASK_ROWS)))

        def get_threshold(total_rows: float) -> float:
            return max(MIN_HOT_ROWS, total_rows / get_partition_count(total_rows) / 2)

        if n_rows is not None and n_rows <= MIN_HOT_ROWS:
            return cls({}, get_partition_count(n_rows))

        fraction = min(1.0, SAMPLED_PER_HOT_KEY / get_threshold(n_rows or 0))
        top_counts = (
            rows.sample(fraction, seed=1)
            .select(explode(array(*columns)).alias("key"))
            .rollup("key")
            .agg(expr("count(*) AS sampled"), expr("grouping(key) AS is_total"))
            .filter(
                f"is_total = 1 OR sampled > {fraction * get_threshold(n_rows or 0) / 2}D"
            )
            .orderBy("is_total", "sampled", ascending=False)
            .take(1 + 2 * partition_limit * len(columns))
        )
        total = top_counts[0].sampled / fraction / len(columns) if top_counts else 0
        counts = {row.key: row.sampled / fraction for row in top_counts[1:]}
        bucket_size = total / get_partition_count(total) / SALTS_PER_PARTITION
        salts = {
            key: math.ceil(n / bucket_size)
            for key, n in counts.items()
            if n > get_threshold(total)
        }
        return cls(salts, get_partition_count(total))

    @classmethod
    def bounded(cls, rows: DataFrame, *columns: str) -> "HotKeys":
        """Run `find` with enough partitions to limit each to about `MAX_TASK_ROWS` rows."""
        n_rows, spark = rows.count(), rows.sparkSession
        parallelism = min(
            shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
        )
        max_partitions = max(parallelism, math.ceil(n_rows / MAX_TASK_ROWS))
        return cls.find(rows, *columns, n_rows=n_rows, max_partitions=max_partitions)

    def holds(self, key: str) -> Column:
        """Return a boolean column that is true where `key` has more than one salt bucket."""
        return self._n_salts(key) > 1

    def salted(self, rows: DataFrame, key: str, salt: str = SALT) -> DataFrame:
        """Add a salt column that distributes rows with hot keys across salt buckets.

        The salt is a hash of the row's values and input partition ID. This distributes even exact
        duplicates and, unlike a random salt, is deterministic across task retries. Floating-point
        columns are excluded because a recomputed sum may differ in its last digits. Types that
        Spark cannot hash are also excluded.
        """
        hash_columns = [
            "`{}`".format(name.replace("`", "``"))
            for name, dtype in rows.dtypes
            if not re.search(r"\b(double|float|map|variant)\b", dtype)
        ]
        row_hash = xxhash64(*hash_columns, spark_partition_id())
        return rows.withColumn(salt, pmod(row_hash, self._n_salts(key)).cast("int"))

    def salted_by(self, rows: DataFrame, key: str, other: str) -> DataFrame:
        """Like `salted`, but assign the same salt to rows with equal `key` and `other` values."""
        return rows.withColumn(
            SALT, pmod(xxhash64(other), self._n_salts(key)).cast("int")
        )

    def copied(self, rows: DataFrame, key: str, salt: str = SALT) -> DataFrame:
        """Replicate rows with hot keys once per salt bucket."""
        return rows.withColumn(salt, explode(sequence(lit(0), self._n_salts(key) - 1)))

    def join(
        self,
        large_df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner, left, left semi or left anti join, salting on the last join key."""
        keys = [on] if isinstance(on, str) else list(on)
        if not self.salts:
            return large_df.join(lookup_df, keys, how)
        salt = f"{SALT}_{uuid.uuid4().hex[:12]}"
        salted = self.salted(large_df, keys[-1], salt)
        replicated = self.copied(lookup_df, keys[-1], salt)
        return salted.join(replicated, [*keys, salt], how).drop(salt)

    def _n_salts(self, key: str) -> Column:
        n_salts = when(isnull(key), self.salts.get(None, 1))
        if hot_values := [value for value in self.salts if value is not None]:
            index = array_position(lit(hot_values), col(key)).cast("int")
            salt_counts = lit([self.salts[value] for value in hot_values])
            n_salts = n_salts.when(
                col(key).isin(hot_values), element_at(salt_counts, index)
            )
        return n_salts.otherwise(1)


def salted_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Detect hot keys, then run `HotKeys.join`. `large_df` should be cheap to scan twice."""
    key = on if isinstance(on, str) else on[-1]
    return HotKeys.find(large_df, key, n_rows=n_rows).join(large_df, lookup_df, on, how)


def lookup_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    max_rows: int,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast `lookup_df` if its size bound `max_rows` allows; otherwise use a salted join."""
    if can_broadcast(max_rows):
        return large_df.join(broadcast(lookup_df), on, how)
    return salted_join(large_df, lookup_df, on, how)
