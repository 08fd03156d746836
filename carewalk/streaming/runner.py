"""Run a feed from a streaming file source or from a table of historical lines."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from carewalk import scratch
from carewalk.sources.schemas import TABLE_SCHEMAS
from carewalk.streaming.feed import Feed

DEFAULT_NUM_BATCHES = 3


def follow(
    feed: Feed,
    input_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies new Parquet files in `input_dir` to `feed`.

    Args:
        feed: the job that processes each micro-batch.
        input_dir: the directory to monitor. Files are read with the feed's source schema.
        checkpoint_dir: the checkpoint location. Restarting from the same checkpoint skips
            processed files; a new checkpoint rereads them without changing the result.
        every: the trigger interval, e.g. "10 minutes". If omitted, the query stops once caught up.
        max_files: the maximum number of files per micro-batch.
    """
    reader = feed.spark.readStream.schema(TABLE_SCHEMAS[feed.source])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        reader.parquet(input_dir)
        .writeStream.foreachBatch(lambda batch_df, _batch_id: feed.apply(batch_df))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def split_by_arrival_time(lines: DataFrame, n_deliveries: int) -> list[DataFrame]:
    """Split `lines` into batches that cover equal intervals of `received_at`."""
    if n_deliveries < 1:
        raise ValueError(f"n_deliveries must be at least 1, not {n_deliveries}.")
    arrival = col("received_at")
    min_ts, max_ts = lines.agg(
        unix_micros(F.min(arrival)), unix_micros(F.max(arrival))
    ).first()
    if min_ts is None:
        return []
    step = (max_ts - min_ts) // n_deliveries + 1
    bounds = [
        timestamp_micros(lit(ts)) for ts in range(min_ts, max_ts + step + 1, step)
    ]
    return [
        lines.filter((arrival >= start) & (arrival < end))
        for start, end in pairwise(bounds)
    ]


def backfill(
    feed: Feed, lines: DataFrame, n_deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Apply historical lines to `feed` in batches and return its result."""
    feed.open()
    for batch_df in split_by_arrival_time(lines, n_deliveries):
        feed.apply(batch_df)
    return feed.result()


def replay(
    feed: Feed, lines: DataFrame, n_deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream historical lines through `feed` and return its result.

    Each batch is written to an input directory. The query then resumes from its checkpoint,
    processes the available files and stops, as it would under a scheduler.
    """
    temp_dir = scratch.new_folder(feed.spark, "replay")
    for batch_df in split_by_arrival_time(lines, n_deliveries):
        batch_df.write.mode("append").parquet(f"{temp_dir}/inbox")
        follow(feed, f"{temp_dir}/inbox", f"{temp_dir}/progress").awaitTermination()
    scratch.delete_folder(feed.spark, temp_dir)
    return feed.result()
