"""Feeds that maintain the referral graph's edges, pairs and PageRank scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from carewalk.operators import edges
from carewalk.operators.edges import ENDPOINT_COLUMNS
from carewalk.operators.pagerank import pagerank
from carewalk.operators.rank_rules import LENIENT_SETTINGS, RankSettings
from carewalk.operators.skew import can_broadcast
from carewalk.sources.store import Store, Table, merge_by
from carewalk.streaming.feed import MicroBatch, ReferralFeed

_PAIR = "user_id string, follower_id string"


class EdgeIngest(ReferralFeed):
    """Appends each line once to the typed `edges` table, or to `quarantine` if an id is null."""

    tables = ReferralFeed.tables | {
        "edges": Table(
            f"line_id bigint, referred_at timestamp, {_PAIR}, qty_referred int"
        ),
        "quarantine": Table("line_id bigint, received_at timestamp, line string"),
    }

    def result(self) -> DataFrame:
        """Return the edge table."""
        return self.open().read("edges")

    def _update(self, store: Store, batch: MicroBatch) -> None:
        valid = edges.complete(batch.rows)
        invalid = batch.rows.filter("user_id IS NULL OR follower_id IS NULL")
        store.append(
            "edges",
            valid.select("line_id", "referred_at", *ENDPOINT_COLUMNS, "qty_referred"),
        )
        store.append("quarantine", invalid.select("line_id", "received_at", "line"))


class PairTotals(ReferralFeed):
    """Maintains row and patient counts per pair, initialized from last year's referrals."""

    starts_from = "referrals"
    tables = ReferralFeed.tables | {
        "pairs": Table(
            f"{_PAIR}, n_rows bigint, qty_total bigint, last_received_at timestamp, "
            "in_base boolean",
            merge_by(
                *ENDPOINT_COLUMNS,
                n_rows="sum",
                qty_total="sum",
                last_received_at="max",
                in_base="max",
            ),
        )
    }

    def result(self) -> DataFrame:
        """Return each pair's totals and whether it was inserted, updated or left unchanged."""
        change_kind = (
            when(~col("in_base"), "inserted")
            .when(isnull("last_received_at"), "kept")
            .otherwise("updated")
        )
        return (
            self.open()
            .read("pairs")
            .withColumn("change_kind", change_kind)
            .drop("in_base")
        )

    def _set_up(self, store: Store, base: DataFrame) -> None:
        store.merge("pairs", self._as_totals(base, "true AS in_base"))

    def _update(self, store: Store, batch: MicroBatch) -> None:
        updates = self._as_totals(
            batch.rows, "received_at AS last_received_at", "false AS in_base"
        )
        store.merge("pairs", updates, batch.count)

    @staticmethod
    def _as_totals(referrals: DataFrame, *extra_exprs: str) -> DataFrame:
        metric_exprs = ["1L AS n_rows", "bigint(qty_referred) AS qty_total"]
        return edges.complete(referrals).selectExpr(
            *ENDPOINT_COLUMNS, *metric_exprs, *extra_exprs
        )


def _earliest_per_pair(sightings: DataFrame) -> DataFrame:
    earliest = F.min(struct("first_received_at", "first_line_id")).alias("first")
    return (
        sightings.groupBy("follower_id", "user_id")
        .agg(earliest)
        .select(
            "follower_id", "user_id", "first.first_line_id", "first.first_received_at"
        )
    )


class NewPairs(ReferralFeed):
    """Tracks the first occurrence of each pair that is not in the base graph."""

    starts_from = "referrals"
    tables = ReferralFeed.tables | {
        "known_pairs": Table(_PAIR),
        "new_pairs": Table(
            "follower_id string, user_id string, first_line_id bigint, first_received_at timestamp",
            _earliest_per_pair,
        ),
    }

    def result(self) -> DataFrame:
        """Return the new pairs."""
        return self.open().read("new_pairs")

    def _set_up(self, store: Store, base: DataFrame) -> None:
        store.lay_out(
            "known_pairs", edges.drop_self_referrals(base).select(*ENDPOINT_COLUMNS)
        )

    def _update(self, store: Store, batch: MicroBatch) -> None:
        occurrences = edges.drop_self_referrals(batch.rows).selectExpr(
            *ENDPOINT_COLUMNS,
            "line_id AS first_line_id",
            "received_at AS first_received_at",
        )
        first_occurrences = _earliest_per_pair(occurrences)
        if can_broadcast(batch.count):
            new_pairs = batch.missing_from(store.read("known_pairs"), first_occurrences)
        else:
            new_pairs = store.missing_from("known_pairs", first_occurrences)
        store.merge("new_pairs", new_pairs, batch.count)


class RankRefresh(ReferralFeed):
    """Appends each micro-batch to the stored graph and fully recomputes PageRank.

    Every refresh starts from uniform ranks. A warm start would be cheaper, but with few
    iterations the result would depend on how the lines were batched.
    """

    starts_from = "referrals"
    tables = ReferralFeed.tables | {
        "edges": Table(_PAIR),
        "ranks": Table("user_id string, pagerank double"),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base: DataFrame | None = None,
        settings: RankSettings = LENIENT_SETTINGS,
    ):
        super().__init__(spark, folder, base)
        self._settings = settings

    def result(self) -> DataFrame:
        """Return the stored ranks, or the base graph's ranks if no batch has been processed."""
        store = self.open()
        return store.read("ranks") if store.size("lines") else self._ranks(store)

    def _set_up(self, store: Store, base: DataFrame) -> None:
        store.append("edges", base.select(*ENDPOINT_COLUMNS))

    def _update(self, store: Store, batch: MicroBatch) -> None:
        store.append("edges", batch.rows.select(*ENDPOINT_COLUMNS))
        store.replace("ranks", self._ranks(store))

    def _ranks(self, store: Store) -> DataFrame:
        return pagerank(
            store.read("edges"), self._settings, n_rows=store.size("edges")
        ).ranks()
