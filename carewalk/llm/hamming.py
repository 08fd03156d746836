"""Hamming-distance search over 64-bit fingerprints using deletion variants (Zhang et al., 2013).

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, one segment
differs in at most one bit. Its two values are then equal, or match once that bit is a wildcard.

Wildcard variants are generated from the distinct segment values, so each join key has at most one
row on each side regardless of skew. Each match defines a bucket of the fingerprints with either
value, in which exact distances are verified. An oversized bucket is neither truncated nor sent to
a single task: it is split recursively on the bits that have not been used yet.
"""

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from carewalk.operators.skew import lookup_join
from carewalk.scratch import ScratchTable, materialize

MAX_BUCKET = 2048


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`src`, `dst`) that transitively connect all pairs within `max_distance` bits.

    The input is a column of distinct `fingerprint`s. A bucket emits at most one edge per member,
    so a dense cluster is never expanded into all its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    n_segments = max_distance // 2 + 1
    pending = fingerprints.selectExpr(
        "0L AS bucket", "fingerprint", "fingerprint AS unused"
    )
    width, edges = 64, []
    while True:
        members = _split_buckets(pending, width, n_segments)
        width -= width // n_segments
        # Fingerprints are distinct, so buckets must be small once few unused bits remain.
        if width < n_segments or (members.metrics["largest"] or 0) <= MAX_BUCKET:
            edges.append(_verify_candidates(members.rows, max_distance))
            return reduce(DataFrame.union, edges).distinct()
        edges.append(
            _verify_candidates(
                members.rows.filter(col("size") <= MAX_BUCKET), max_distance
            )
        )
        pending = members.rows.filter(col("size") > MAX_BUCKET)


def _split_buckets(members: DataFrame, width: int, n_segments: int) -> ScratchTable:
    """Split each `bucket` into sub-buckets keyed on segments of the `width` bits in `unused`."""
    bounds = [width * i // n_segments for i in range(n_segments + 1)]
    segments = [
        struct(
            xxhash64("bucket", lit(low)).alias("segment"),
            _extract_unused_bits(low, high).alias("value"),
            _extract_unused_bits(0, low)
            .bitwiseOR(shiftleft(_extract_unused_bits(high, width), low))
            .alias("unused"),
        )
        for low, high in itertools.pairwise(bounds)
    ]
    segment_rows = members.select("fingerprint", inline(array(*segments)))
    value_counts = materialize(
        segment_rows.groupBy("value", "segment").agg(count("*").alias("size"))
    )

    exact_matches = value_counts.rows.filter("size > 1").withColumn(
        "bucket", xxhash64("segment", "value")
    )
    buckets = value_counts.replace(
        exact_matches.unionByName(
            _bucket_one_bit_pairs(value_counts.rows, bounds[-1] - bounds[-2])
        )
    )
    bucketed = lookup_join(
        segment_rows, buckets.rows, buckets.count, ["segment", "value"]
    )
    return buckets.replace(bucketed.drop("segment", "value"), largest=F.max("size"))


def _extract_unused_bits(low: int, high: int) -> Column:
    """Extract bits [`low`, `high`) of the `unused` column as a long."""
    if low == high:
        return lit(0).cast("long")
    return shiftrightunsigned(shiftleft("unused", 64 - high), 64 - high + low)


def _bucket_one_bit_pairs(value_counts: DataFrame, width: int) -> DataFrame:
    """Assign a `bucket` and its `size` to both values of each pair that differs in one bit."""
    variants = value_counts.withColumn(
        "wildcard", explode(lit(list(range(width))))
    ).withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))
    join_keys = ["variant", "wildcard", "segment"]
    zeros = variants.filter("value = variant").selectExpr(*join_keys, "size AS n_zeros")
    ones = variants.filter("value != variant").selectExpr(*join_keys, "size AS n_ones")
    return zeros.join(ones.hint("merge"), join_keys).selectExpr(
        "explode(array(variant, variant | shiftleft(1L, wildcard))) AS value",
        "segment",
        "n_zeros + n_ones AS size",
        "xxhash64(segment, variant, wildcard) AS bucket",
    )


def _verify_candidates(members: DataFrame, max_distance: int) -> DataFrame:
    """Link each fingerprint to the minimum of its connected component within the bucket."""

    @arrow_udf("array<long>")
    def find_representatives(buckets: pa.Array) -> pa.Array:
        minimums = [
            _find_component_minimums(bucket.values.to_numpy(), max_distance)
            for bucket in buckets
        ]
        return pa.array(minimums, pa.list_(pa.int64()))

    return (
        members.groupBy("bucket")
        .agg(sort_array(collect_list("fingerprint")).alias("dst"))
        .withColumn("src", find_representatives("dst"))
        .select(inline(arrays_zip("src", "dst")))
        .filter("src != dst")
    )


def _find_component_minimums(ascending: np.ndarray, max_distance: int) -> np.ndarray:
    adjacency = (
        np.bitwise_count((ascending[:, None] ^ ascending).view(np.uint64))
        <= max_distance
    )
    minimums = ascending.copy()
    is_unvisited = adjacency.sum(axis=1) > 1
    while is_unvisited.any():
        root = is_unvisited.argmax()
        frontier = adjacency[root]
        while frontier.any():
            minimums[frontier], is_unvisited[frontier] = ascending[root], False
            frontier = adjacency[frontier].any(axis=0) & is_unvisited
    return minimums
