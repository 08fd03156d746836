"""Apply Python functions to a DataFrame's text column, a few hundred kilobytes at a time.

Memory use is bounded by a small multiple of `BATCH_BYTES` or of the longest text, regardless of
partition size. Operations that need many bytes per character split long texts with
`split_text_chunks`.
"""

import itertools
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# The JVM sends Arrow batches of `BATCH_BYTES`, which are processed in slices of `SLICE_BYTES`.
BATCH_BYTES, SLICE_BYTES = 2**22, 2**18
# Number of elements per block when summing arrays across tasks.
BLOCK_SIZE = 2**15
# Number of tasks whose blocks are combined in the first level of the tree aggregation.
FAN_IN = 512

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_START = re.compile(rb"(?<!\s)\s")

Slices = Iterator[list[bytes]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES`, unless it is already configured.

    By default a batch holds 10,000 full texts, in both the JVM and the Python worker, and both
    copies are off-heap. The batch size does not affect any exact result.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def to_utf8(text_col: str) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit("")).cast(
        "binary"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def slices_by_size(sizes: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices whose `sizes` sum to roughly `target_size` each."""
    slice_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def split_text_chunks(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """Split UTF-8 text losslessly at the start of the first whitespace run after every `size` bytes.

    No operator's words span a chunk boundary. Always yields at least one chunk, which may be empty.
    """
    start, search_pos = 0, size
    while match := _WHITESPACE_START.search(text, search_pos):
        split_pos, search_pos = match.span()
        prev_char = text[max(split_pos - 4, 0) : split_pos].decode(errors="ignore")[-1]
        if not prev_char.isspace():
            yield text[start:split_pos]
            start, search_pos = split_pos, split_pos + size
    yield text[start:]


def annotate(
    docs: DataFrame,
    text_col: str,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` to `docs` without a shuffle.

    `func` receives a list of UTF-8 texts and a list of values for each of `extra_cols`, and returns
    one tuple per text. No other columns are sent to the Python worker.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slices_by_size(pc.binary_length(columns[0]), slice_bytes):
                results = func(*(column[row_slice].to_pylist() for column in columns))
                yield pa.array(list(results), arrow_type)
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so a filter on one of the new columns doesn't re-evaluate it.
    annotate_udf = annotate_batches.asNondeterministic()
    result_col = temp_column_name()
    return (
        docs.withColumn(
            result_col, annotate_udf(struct(to_utf8(text_col), *extra_cols))
        )
        .withColumns({name: col(result_col)[name] for name in return_type.names})
        .drop(result_col)
    )


def map_texts(
    docs: DataFrame,
    text_col: str,
    func: Callable[[Slices], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's texts. It must yield tuples of columns matching `schema`."""
    limit_arrow_batch_size(docs.sparkSession)
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[0][row_slice].to_pylist()
            for batch in batches
            for row_slice in slices_by_size(pc.binary_length(batch[0]))
        )
        for columns in func(slices):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return docs.select(to_utf8(text_col).alias("text")).mapInArrow(
        map_partition, schema
    )


def sum_over_partitions(
    docs: DataFrame,
    text_col: str,
    func: Callable[[Slices], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Apply `func` to each partition's texts and sum the resulting `size`-element arrays.

    Executors sum them block by block in a two-level tree aggregation, and only the total is
    collected. Blocks are interleaved to avoid skew between the dense and sparse parts of an array.
    """
    n_blocks = math.ceil(size / BLOCK_SIZE)

    def compute_blocks(slices: Slices) -> Iterator[tuple]:
        values = func(slices).astype(dtype, copy=False)
        for start in range(n_blocks):
            if (block := values[start::n_blocks]).any():
                yield [start], [block.tobytes()]

    def sum_blocks(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(block.as_buffer(), dtype) for block in group["numbers"]
        )
        return pa.table({"start": group["start"][:1], "numbers": [total.tobytes()]})

    schema = "start long, numbers binary"
    block_sums = (
        map_texts(docs, text_col, compute_blocks, schema)
        .withColumn("branch", floor(spark_partition_id() / FAN_IN))
        .groupBy("start", "branch")
        .applyInArrow(sum_blocks, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
    )
    total = np.zeros(size, dtype)
    for start, block_bytes in block_sums.collect():
        total[start::n_blocks] = np.frombuffer(block_bytes, dtype)
    return total
