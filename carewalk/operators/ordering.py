"""Top-k selection, ranking and running totals that avoid sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    max_by,
    spark_partition_id,
    when,
    zeroifnull,
)

from carewalk.functions.numbers import score_key
from carewalk.operators.skew import HotKeys
from carewalk.scratch import ScratchTable, materialize

Order = Sequence[Column | str]


def order_by_score_desc(score_col: str, tie_breaker: str) -> list[Column]:
    """Return sort keys for score descending, nulls last; `tie_breaker` orders near-equal scores."""
    return [score_key(score_col).desc_nulls_last(), asc(tie_breaker)]


def top_k_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top `k` rows, numbered by `place`. The single-partition window sees only these."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_rows_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, numbered by `place`.

    Spark also applies a limit on `row_number` before the shuffle (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so each task shuffles at most `k` rows per
    group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def running_totals(
    df: DataFrame, order: Order, amounts: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """For each name in `amounts`, add its running sum, and the group's sum as `<name>_total`.

    `order` must be unique within a group, and group keys and amounts must not be null. The rows
    are range-partitioned by that order and summed in parallel; each partition is then offset by
    the total of the preceding ones. The offsets are computed over one row per partition and group.
    """
    partitioned = _assign_range_partitions(df.withColumns(dict(amounts)), [*by, *order])
    partition_keys = ["_range", *by]

    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *partition_keys,
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
                for name in amounts
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts),
        )
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: col(f"_{name}") + F.sum(name).over(running_window) for name in amounts
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(sums)
        .drop("_range", *(f"_{n}" for n in amounts))
    )


def with_previous_value(
    table: ScratchTable, key: str, order: Order, output_col: str, value: Column
) -> DataFrame:
    """Add `output_col` with the last non-null `value` from preceding rows with the same `key`.

    Keys must not be null. If there is a hot key, the rows are range-partitioned as in
    `running_totals`, and each partition carries forward the last value of the preceding ones.
    """

    def previous_non_null(partition_by: list[str], order_by: Order) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return last(output_col, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    df = table.rows.withColumn(output_col, value)
    if not HotKeys.find(table.rows, key, n_rows=table.count).salts:
        return df.withColumn(output_col, previous_non_null([key], order))

    partition_keys = ["_range", key]
    partitioned = _assign_range_partitions(df, [key, *order])
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order)
    )
    carryover = (
        partitioned.withColumn("_position", when(isnotnull(output_col), row_number))
        .groupBy(*partition_keys)
        .agg(max_by(output_col, "_position").alias(output_col))
        .select(*partition_keys, previous_non_null([key], ["_range"]).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    previous_value = coalesce(previous_non_null(partition_keys, order), "_carried")
    return (
        partitioned.join(carryover, partition_keys, "left")
        .withColumn(output_col, previous_value)
        .select(*df.columns)
    )


def _assign_range_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by `order` and add the partition id as `_range`, materialized for stability."""
    partitioned = df.repartitionByRange(*order)
    return materialize(partitioned.withColumn("_range", spark_partition_id())).rows


def compute_rank_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the lower, equal and total rows for each distinct value within a group.

    Returns `by`, `value_col`, `n_lower`, `n_equal` and `n_all`. Ties are aggregated before
    sorting, so even a heavily skewed value contributes just one row.
    """
    value_counts = df.groupBy(*by, value_col).agg(count("*").alias("n_equal"))
    cumulative_counts = running_totals(
        value_counts, [value_col], {"n_upto": col("n_equal")}, by
    )
    return cumulative_counts.select(
        *by,
        value_col,
        (col("n_upto") - col("n_equal")).alias("n_lower"),
        "n_equal",
        col("n_upto_total").alias("n_all"),
    )


def with_rank_positions(
    table: ScratchTable, value_cols: Mapping[str, str], position_expr: Column
) -> DataFrame:
    """Add a rank position for each entry of `value_cols` (output name to non-null input column).

    `position_expr` is an expression over the columns returned by `compute_rank_counts`.
    """
    df = table.rows
    for output_col, value_col in value_cols.items():
        positions = compute_rank_counts(table.rows, value_col).select(
            value_col, position_expr.alias(output_col)
        )
        df = HotKeys.find(table.rows, value_col, n_rows=table.count).join(
            df, positions, value_col
        )
    return df
