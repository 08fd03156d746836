"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled boundaries, and Spark's external sort makes
duplicates adjacent. Adjacent texts are compared in full, so equality never depends on a hash.

A large duplicate group can span many partitions. Each batch of sorted rows therefore resolves its
interior runs and marks its boundary runs as open. Only one row per open run is compared again, and
only the rows of open runs are joined to the merged result.
"""

import hashlib
import string
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from carewalk.llm.batches import limit_arrow_batch_size
from carewalk.llm.survivors import keep_representatives
from carewalk.operators.skew import broadcast_if_small
from carewalk.scratch import materialize

# The partition key uses a prefix of this many bytes plus a hash, to keep the range sample small.
SPLITTER_BYTES = 32

Normaliser = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), string.whitespace, text)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_whitespace,
    prefer_longest: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `keep_id`, `group_size`, `kept` and normalised `text_sha256`.

    Rows whose texts are equal after `normalise` are duplicates. Each group keeps the smallest id;
    with `prefer_longest`, it keeps the text with the most code points and breaks ties by smallest
    id. Null and empty texts form one group. Null ids sort last. Identical rows are each counted,
    and only one of them is `kept`. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = coalesce(col(text_col).cast("string"), lit(""))
    rows = docs.select(
        col(id_col).alias("id"),
        (-length(text) if prefer_longest else lit(0)).alias("preference"),
        normalise(text).cast("binary").alias("content"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    runs = materialize(
        _sort_by_content(rows).mapInArrow(
            _mark_runs,
            f"id {id_type}, keep_id {id_type}, group_size long, kept boolean, text_sha256 string, "
            "open_run long, preference int, content binary",
        ),
        open_runs=count("content"),
    )

    merged_runs = _merge_boundary_runs(runs.rows.filter("content IS NOT NULL"))
    boundary_rows = (
        runs.rows.drop("keep_id", "group_size")
        .join(broadcast_if_small(merged_runs, runs.metrics["open_runs"]), "open_run")
        .withColumn("kept", expr("kept AND open_run = keep_run"))
    )
    output_cols = [
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    return (
        runs.rows.filter("open_run IS NULL")
        .select(*output_cols)
        .union(boundary_rows.select(*output_cols))
    )


def drop_copies(
    docs: DataFrame,
    normalise: Normaliser = without_whitespace,
    prefer_longest: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""

    def select_representatives(texts: DataFrame) -> DataFrame:
        return find_exact_duplicates(texts, normalise, prefer_longest).select(
            "doc_id", "keep_id"
        )

    return keep_representatives(docs, select_representatives, id_col, text_col)


def _sort_by_content(rows: DataFrame) -> DataFrame:
    """Range-partition and sort the rows, preferred duplicate first, and add their `position`."""
    partition_keys = {
        "head": substring("content", 1, SPLITTER_BYTES),
        "rest": _stand_in("content"),
        "salt": xxhash64("id", spark_partition_id()),
    }
    return (
        rows.withColumns(partition_keys)
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(
            "head", "rest", "content", "preference", asc_nulls_last("id")
        )
        .select(*rows.columns, "rest", monotonically_increasing_id().alias("position"))
    )


def _stand_in(content: str) -> Column:
    """Return the hash used as a sort key for texts with the same prefix. It may collide."""
    return xxhash64(content)


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of adjacent duplicates. Only the first row of an open run keeps its content."""
    for batch in filter(len, batches):
        content, hashes = batch["content"], batch["rest"].to_numpy()
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_first = np.append(True, differs)
        starts, run_ids = np.flatnonzero(is_first), np.cumsum(is_first) - 1
        is_interior = (hashes != hashes[0]) & (hashes != hashes[-1])
        digests = [
            hashlib.sha256(content[start].as_buffer()).hexdigest() for start in starts
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "keep_id": batch["id"].take(starts[run_ids]),
                "group_size": np.diff(starts, append=len(batch))[run_ids],
                "kept": is_first,
                "text_sha256": pa.array(digests).take(run_ids),
                "open_run": batch["position"].take(
                    pa.array(starts[run_ids], mask=is_interior)
                ),
                "preference": batch["preference"],
                "content": content.take(
                    pa.array(starts[run_ids], mask=is_interior | ~is_first)
                ),
            }
        )


def _merge_boundary_runs(first_rows: DataFrame) -> DataFrame:
    """Merge runs by content and return `keep_id`, `keep_run` and `group_size` per `open_run`."""
    sort_key = struct("preference", isnull("id"), "id", "open_run")
    groups = first_rows.groupBy("content").agg(
        F.min(sort_key).alias("best"), F.sum("group_size").alias("group_size")
    )
    return (
        first_rows.select("content", "open_run")
        .join(groups, "content")
        .selectExpr(
            "open_run", "best.id AS keep_id", "best.open_run AS keep_run", "group_size"
        )
    )
