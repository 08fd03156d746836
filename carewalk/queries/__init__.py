"""Named queries that take a SparkSession and a directory of tables and return a DataFrame.

Queries run the operators and jobs with default settings. Job outputs are written to scratch
space; to choose the output paths, run the job from `carewalk.plans` or the command line.

Each module has a companion `_sql` module with equivalent DuckDB queries, where they can be
expressed in SQL. The tests compare the two implementations.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ranking",
    "standings",
    "popular",
    "loading",
    "traffic",
    "estimates",
    "learning",
    "incremental",
)


def catalog() -> dict[str, Query]:
    """Return the public query functions of all topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
