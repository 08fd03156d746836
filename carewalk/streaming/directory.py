"""Feeds for the weekly provider directory files, whose records may arrive out of order.

Merges are idempotent and always keep the higher of two versions. Duplicate or stale records
therefore have no effect, and no archive of raw lines is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from carewalk.functions import text
from carewalk.operators import directory
from carewalk.operators.ordering import with_previous_value
from carewalk.scratch import materialize
from carewalk.sources.store import Store, Table
from carewalk.streaming.feed import MicroBatch, Feed


class DirectoryFeed(Feed):
    """Base class for feeds that process complete records from the directory lines."""

    source = "provider_lines"

    def _accept(self, store: Store, lines: DataFrame) -> MicroBatch:
        return MicroBatch(directory.whole_records(lines), lines.count())


def _latest_entry_per_provider(entries: DataFrame) -> DataFrame:
    # Initial snapshot rows have no `issued_at`, so any update takes precedence. Ties between
    # snapshot rows are broken by the greatest attribute values.
    precedence = [
        "issued_at",
        "line_id",
        "taxonomy_code",
        "doc_state",
        "org_name",
        "last_name",
    ]
    latest = F.max(struct(*precedence, "is_closed")).alias("winner")
    return entries.groupBy("npi_code").agg(latest).select("npi_code", "winner.*")


class CurrentDirectory(DirectoryFeed):
    """Maintains one entry per provider by upserting changes and soft-deleting closed providers.

    Closures are retained as tombstones, so a late-arriving older record cannot restore the entry.
    """

    starts_from = "providers"
    tables = {
        "entries": Table(
            "npi_code string, issued_at timestamp, line_id bigint, taxonomy_code string, "
            "doc_state string, org_name string, last_name string, is_closed boolean",
            _latest_entry_per_provider,
        )
    }

    def result(self) -> DataFrame:
        """Return the active providers, each with the `line_id` of its latest update, if any."""
        entries = self.open().read("entries").filter("NOT is_closed")
        return entries.select(
            "npi_code", "org_name", "last_name", "doc_state", "taxonomy_code", "line_id"
        )

    def _set_up(self, store: Store, snapshot: DataFrame) -> None:
        entries = directory.select_provider_details(
            snapshot, lit(False).alias("is_closed")
        )
        store.merge("entries", entries.filter(text.is_provider_id("npi_code")))

    def _update(self, store: Store, batch: MicroBatch) -> None:
        store.merge("entries", batch.rows, batch.count)


def _merge_periods(periods: DataFrame) -> DataFrame:
    # New records can only shorten a period, so the earliest `valid_to` is the correct one.
    latest_values = F.max(struct("line_id", "doc_state", "taxonomy_code", "is_closed"))
    return (
        periods.groupBy("npi_code", "valid_from")
        .agg(F.min("valid_to").alias("valid_to"), latest_values.alias("content"))
        .select("npi_code", "valid_from", "valid_to", "content.*")
    )


class DirectoryHistory(DirectoryFeed):
    """Maintains SCD Type 2 history of state and taxonomy code per provider and issue date."""

    tables = {
        "periods": Table(
            "npi_code string, valid_from timestamp, valid_to timestamp, line_id bigint, "
            "doc_state string, taxonomy_code string, is_closed boolean",
            _merge_periods,
        )
    }

    def result(self) -> DataFrame:
        """Return the history; `valid_to` is null for each provider's current period."""
        return self.open().read("periods").drop("line_id")

    def _update(self, store: Store, batch: MicroBatch) -> None:
        existing = batch.look_up(store.read("periods"), batch.rows.select("npi_code"))
        incoming = batch.rows.withColumnRenamed("issued_at", "valid_from")
        periods = _merge_periods(
            existing.unionByName(incoming, allowMissingColumns=True)
        )
        newest_first = [desc("valid_from")]
        start = col("valid_from")
        updated = with_previous_value(
            materialize(periods), "npi_code", newest_first, "valid_to", start
        )
        store.merge("periods", updated, batch.count)
