"""Apply deduplication results to the original rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    struct,
    xxhash64,
)

from carewalk.llm.batches import temp_column_name
from carewalk.operators.skew import broadcast_if_small
from carewalk.scratch import materialize


def keep_representatives(
    docs: DataFrame,
    assign_fn: Callable[[DataFrame], DataFrame],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one representative row per group.

    `assign_fn` takes (`doc_id`, `text`) and returns two columns: each row's id and the id of its
    group's representative. The ids it receives are composite keys that sort like the original ids
    with nulls last, and also distinguish different texts that share an id.
    """
    key = temp_column_name()
    composite_key = struct(
        isnull(id_col).alias("is_unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )
    keyed = docs.withColumn(key, composite_key)
    assignments = assign_fn(keyed.select(key, text_col).toDF("doc_id", "text")).toDF(
        key, "chosen"
    )
    duplicates = materialize(
        assignments.groupBy(key)
        .agg(
            count("*").alias("n_rows"),
            bool_or(col(key) == col("chosen")).alias("stays"),
        )
        .filter("n_rows > 1 OR NOT stays"),
        repeated=count_if("stays"),
    )

    deduped = keyed.join(
        broadcast_if_small(duplicates.rows.select(key), duplicates.count),
        key,
        "left_anti",
    )
    if n_repeated := duplicates.metrics["repeated"]:
        repeated_keys = broadcast_if_small(
            duplicates.rows.filter("stays").select(key), n_repeated
        )
        deduped = deduped.union(
            keyed.join(repeated_keys, key, "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)
