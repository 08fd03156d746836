"""Base classes for incremental jobs that process lines in micro-batches, exactly once."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from carewalk import scratch
from carewalk.operators.skew import broadcast_if_small, can_broadcast
from carewalk.sources.lines import parse_referrals
from carewalk.sources.schemas import TABLE_SCHEMAS
from carewalk.sources.store import Store, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """A batch of parsed input lines and its row count."""

    rows: DataFrame
    count: int

    def look_up(
        self, table: DataFrame, keys: DataFrame, per_line: int = 1
    ) -> DataFrame:
        """Semi-join `table` with `keys`, assuming at most `per_line` keys per input line.

        For small batches the keys are broadcast, so the table is scanned without a shuffle.
        """
        distinct_keys = broadcast_if_small(keys.distinct(), per_line * self.count)
        return table.join(distinct_keys, keys.columns, "left_semi")

    def missing_from(self, keys: DataFrame, df: DataFrame) -> DataFrame:
        """Anti-join `df` (at most one row per input line) against the distinct `keys`."""
        if can_broadcast(self.count):
            keys = broadcast(self.look_up(keys, df.select(*keys.columns)))
        return df.join(keys, keys.columns, "left_anti")


class Feed(ABC):
    """An incremental job that maintains the tables in a folder.

    Each micro-batch is committed atomically, and reprocessing a line is idempotent. A batch can
    therefore be retried at any point, either manually or by a restarted stream.
    """

    source: ClassVar[str]
    """The name of the job's input source, as a key of `TABLE_SCHEMAS`."""
    starts_from: ClassVar[str | None] = None
    """The name of the table required as `base` to initialize an empty folder."""
    tables: ClassVar[Mapping[str, Table]]

    def __init__(self, spark: SparkSession, folder: str, base: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self._base = base

    def open(self) -> Store:
        """Open the store at its latest commit, initializing it from the base on first use."""
        store = Store(self.spark, self.folder, self.tables)
        if store.is_new and self.starts_from:
            if self._base is None:
                raise ValueError(
                    f"{self.folder} is new, so it needs {self.starts_from} as a base."
                )
            self._set_up(store, self._base)
            store.commit()
        return store

    def apply(self, lines: DataFrame) -> None:
        """Process and commit one micro-batch."""
        store = self.open()
        batch = self._accept(store, lines)
        if batch.count:
            with scratch.scope(self.spark):
                self._update(store, batch)
            store.commit()
        logger.info("%s took in %d lines", type(self).__name__, batch.count)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed micro-batch."""

    def _set_up(self, store: Store, base: DataFrame) -> None:
        """Initialize the tables from `base`. Required only for jobs that set `starts_from`."""
        raise NotImplementedError

    @abstractmethod
    def _accept(self, store: Store, lines: DataFrame) -> MicroBatch:
        """Select and parse the lines to process."""

    @abstractmethod
    def _update(self, store: Store, batch: MicroBatch) -> None:
        """Write a micro-batch's changes to the store."""


class ReferralFeed(Feed):
    """A feed that archives referral lines in `lines` to detect arbitrarily late duplicates."""

    source = "referral_lines"
    tables = {"lines": Table(TABLE_SCHEMAS[source])}

    def _accept(self, store: Store, lines: DataFrame) -> MicroBatch:
        count, *id_range = lines.selectExpr(
            "count(*)", "min(line_id)", "max(line_id)"
        ).first()
        # Ids are assigned on arrival, so this filter lets Parquet skip nearly all of the archive.
        seen_ids = (
            store.read("lines")
            .select("line_id")
            .filter(col("line_id").between(*id_range))
        )
        new_lines = MicroBatch(lines, count).missing_from(
            seen_ids, lines.dropDuplicates(["line_id"])
        )
        appended = store.append("lines", new_lines)
        return MicroBatch(parse_referrals(appended.rows), appended.count)
