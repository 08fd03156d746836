"""Helpers for single-row summary DataFrames."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
