"""Read and write Parquet tables."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from carewalk.sources import files
from carewalk.sources.schemas import TABLE_SCHEMAS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WrittenTable:
    """A table read back from its output path, with the row count and metrics from the write."""

    path: str
    rows: DataFrame
    count: int
    metrics: dict[str, Any]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each of the named tables with `read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(rows: DataFrame, path: str, **metrics: Column) -> WrittenTable:
    """Write a job's output, overwriting any previous output at `path`.

    `metrics` are aggregates over `rows`. They are computed by the write tasks, so they need no
    second pass and retried tasks are counted only once.
    """
    files.require_replaceable(rows.sparkSession, path)
    return _write(rows, path, metrics, "overwrite", dictionary=True)


def write_new_table(
    rows: DataFrame,
    path: str,
    metrics: dict[str, Column],
    dictionary: bool = True,
    **options: str,
) -> WrittenTable:
    """Write a table like `write_table`, but fail if `path` already exists.

    Disabling `dictionary` encoding speeds up writes of high-cardinality data. `options` are
    passed to the Parquet writer.
    """
    return _write(rows, path, metrics, "errorifexists", dictionary, **options)


def _write(
    rows: DataFrame,
    path: str,
    metrics: dict[str, Column],
    mode: str,
    dictionary: bool,
    **options: str,
) -> WrittenTable:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(observation, expr("count(*) AS count"), *metric_columns)
    writer = observed_df.write.option("parquet.enable.dictionary", dictionary).options(
        **options
    )
    writer.parquet(path, mode)
    metric_values = dict(observation.get)
    logger.debug("Wrote %s: %s", path, metric_values)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return WrittenTable(path, written_df, metric_values.pop("count"), metric_values)
