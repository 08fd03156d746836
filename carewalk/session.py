"""Spark sessions for the command line, tests and notebooks. The library works with any session."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# This much compressed input expands to a few hundred megabytes per shuffle partition.
INPUT_BYTES_PER_PARTITION = 64 * 2**20
# Above this partition count, shuffle block overhead outweighs the cost of spilling.
MAX_PARTITIONS = 100_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADAPTIVE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}

# Local mode runs many short jobs. Small memory pages and a large codegen cache reduce the
# per-job overhead.
_LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_session(app_name: str) -> SparkSession:
    """Get or create a session using the master, resources and partitions from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS).getOrCreate()


def local_session(cores: int, memory: str = "4g", **settings: str) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    sizing = {"spark.driver.memory": memory, "spark.sql.shuffle.partitions": str(cores)}
    builder = SparkSession.builder.appName("carewalk").master(f"local[{cores}]")
    return builder.config(
        map=_SETTINGS | _LOCAL_SETTINGS | sizing | settings
    ).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share the local disks."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(
        spark.conf.get(_ADAPTIVE_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from input size and cores, unless already configured."""
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        target = min(MAX_PARTITIONS, math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION))
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, max(target, spark.sparkContext.defaultParallelism)
        )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless already configured.

    By default, shuffle files accumulate until garbage collection runs on the driver.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
