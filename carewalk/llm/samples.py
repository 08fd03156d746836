"""Bounded, deterministic sampling of labelled rows for classifier training.

Rows are sampled by a hash of their key, so the result is independent of partitioning and task
retries.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, shiftrightunsigned, xxhash64

from carewalk.operators.skew import lookup_join
from carewalk.scratch import materialize

# The pre-filter keeps about this multiple of the sample size before the exact limit is applied.
_OVERSAMPLING_FACTOR = 1.5
_OVERSAMPLING_MARGIN = 100


def hash_to_unit_interval(key: Column | str) -> Column:
    """Hash the key to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(key), 11) / float(2**53)


def uniform_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` distinct rows with the lowest key hashes."""
    return _take_lowest_ranked(df, hash_to_unit_interval(key) * df.count(), max_rows)


def balanced_sample(
    df: DataFrame, key: str, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` rows, as evenly across non-null labels as class sizes allow."""
    label_counts = materialize(
        df.groupBy(label_col).agg(count("*").alias("label_size"))
    )
    with_counts_df = lookup_join(df, label_counts.rows, label_counts.count, label_col)
    return _take_lowest_ranked(
        with_counts_df, hash_to_unit_interval(key) * col("label_size"), max_rows
    ).select(*df.columns)


def _take_lowest_ranked(
    df: DataFrame, expected_rank: Column, max_rows: int
) -> DataFrame:
    candidates_df = df.filter(
        expected_rank < _OVERSAMPLING_FACTOR * max_rows + _OVERSAMPLING_MARGIN
    ).distinct()
    return candidates_df.orderBy(expected_rank, *df.columns).limit(max_rows)


def join_labelled_texts(
    docs: DataFrame, sample_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Join `text` to a bounded (`id`, `label`) sample, broadcast to avoid shuffling the texts."""
    texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    return texts_df.join(broadcast(sample_df), "id")


def collect_examples(examples_df: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most `max_rows` distinct examples, ordered by the hash of their `id`."""
    return (
        examples_df.distinct()
        .orderBy(hash_to_unit_interval("id"), *examples_df.columns)
        .limit(max_rows)
        .toArrow()
    )
