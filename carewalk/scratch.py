"""Intermediate tables in the cluster's shared checkpoint folder.

Iterative jobs truncate their lineage by writing Parquet here. Losing an executor then requires
recomputing at most the current step, and the optimizer plans each step using the actual size of
the previous step's output.

A returned DataFrame may still depend on these files, so write it out before exiting a `scope` or
calling `delete_all_folders`.
"""

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from carewalk.session import is_single_machine
from carewalk.sources import files
from carewalk.sources.tables import WrittenTable, write_new_table

_PROCESS_FOLDER = f"carewalk-{uuid.uuid4().hex}"
_process_roots: set[str] = set()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


@functools.cache
def _local_root() -> str:
    """Return a temporary scratch root for local mode, deleted when the process exits."""
    folder = Path(tempfile.gettempdir()) / _PROCESS_FOLDER
    folder.mkdir(mode=0o700, exist_ok=True)
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}/scratch"


def _process_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return f"{checkpoint_dir.rstrip('/')}/{_PROCESS_FOLDER}"
    if is_single_machine(spark):
        return _local_root()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique path under this process's scratch root."""
    root = _process_root(spark)
    _process_roots.add(root)
    folder = f"{root}/{prefix}-{uuid.uuid4().hex[:12]}"
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder owned by this process. Raise ValueError for any other path."""
    parent, _, name = folder.rpartition("/")
    is_scratch_folder = parent in _process_roots and re.fullmatch(
        r".+-[0-9a-f]{12}", name
    )
    if not (is_scratch_folder or folder in _process_roots):
        raise ValueError(f"{folder} is not a scratch folder of this process.")
    file_system, path = files.resolve(spark, folder)
    file_system.delete(path, True)


def delete_all_folders(spark: SparkSession) -> None:
    """Delete all scratch folders owned by this process."""
    for root in list(_process_roots):
        delete_folder(spark, root)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders this thread allocates in the block and delete them on exit."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            delete_folder(spark, folder)


@dataclass(frozen=True)
class ScratchTable(WrittenTable):
    """An intermediate table written by `materialize`."""

    def replace(self, rows: DataFrame, **metrics: Column) -> "ScratchTable":
        """Materialize `rows` as a new scratch table, then drop this one."""
        replacement = materialize(rows, **metrics)
        self.drop()
        return replacement

    def drop(self) -> None:
        """Delete the table's files."""
        delete_folder(self.rows.sparkSession, self.path)


def materialize(rows: DataFrame, **metrics: Column) -> ScratchTable:
    """Write `rows` to a scratch table, computing `metrics` in the same pass."""
    return _write(rows, new_folder(rows.sparkSession, "table"), metrics)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> ScratchTable:
    """Materialize the result of `build`, then delete the scratch folders `build` allocated."""
    path = new_folder(spark, "table")
    with scope(spark):
        return _write(build(), path, {})


def _write(rows: DataFrame, path: str, metrics: dict[str, Column]) -> ScratchTable:
    written = write_new_table(rows, path, metrics, dictionary=False)
    return ScratchTable(written.path, written.rows, written.count, written.metrics)
