"""Helpers for inspecting Spark query plans."""

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()
