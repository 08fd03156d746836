"""Helpers for order-independent result comparison with floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all text part files in filename order."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text().split("\n")[:-1]
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _rows_match(a, e)]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _rows_match(actual: Sequence, expected: Sequence) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-14)
            if isinstance(a, float) and isinstance(e, float)
            else a == e
        )
        for a, e in zip(actual, expected)
    )
