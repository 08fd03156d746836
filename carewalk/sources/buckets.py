"""Hash-bucketed Parquet folders, which Spark can join without reshuffling them.

Spark only reads bucketing metadata from its catalog, so each folder is temporarily registered as
an external table while it is written or opened. Dropping that table leaves the files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carewalk.sources import files


def write_buckets(df: DataFrame, path: str, n_buckets: int) -> None:
    """Write `df` to a new folder, bucketed and sorted by all columns, with one file per bucket."""
    spark, keys = df.sparkSession, df.columns
    writer = (
        df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).sortBy(*keys)
    )
    with _temp_table_name(spark) as name:
        writer.saveAsTable(name, format="parquet", path=files.qualify_path(spark, path))


def read_buckets(
    spark: SparkSession, path: str, schema: str, n_buckets: int
) -> DataFrame:
    """Read a bucketed table written by `write_buckets`."""
    keys = ", ".join(StructType.fromDDL(schema).names)
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
            f"INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"carewalk_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
