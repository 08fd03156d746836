"""Feeds that maintain running counts of incoming referrals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carewalk.functions.dates import is_later_by, period_start
from carewalk.operators import edges
from carewalk.operators.directory import provider_states
from carewalk.operators.popularity import in_degrees, most_referred
from carewalk.operators.skew import HotKeys, broadcast_if_small
from carewalk.sources.store import Store, Table, merge_by
from carewalk.streaming.feed import MicroBatch, ReferralFeed

DEFAULT_LIST_SIZE = 750
LATE_AFTER_HOURS = 168


def _filter_dated_referrals(referrals: DataFrame) -> DataFrame:
    return edges.complete(referrals).filter("referred_at IS NOT NULL")


class MostReferred(ReferralFeed):
    """Counts referral lines per provider and refreshes the top-N most-referred providers."""

    tables = ReferralFeed.tables | {
        "counts": Table(
            "user_id string, num_followers bigint",
            merge_by("user_id", num_followers="sum"),
        ),
        "top": Table("place int, user_id string, num_followers bigint"),
    }

    def __init__(
        self, spark: SparkSession, folder: str, *, size: int = DEFAULT_LIST_SIZE
    ):
        super().__init__(spark, folder)
        self._size = size

    def result(self) -> DataFrame:
        """Return the latest committed top-N list."""
        return self.open().read("top")

    def _update(self, store: Store, batch: MicroBatch) -> None:
        deltas = in_degrees(batch.rows)
        store.merge("counts", deltas, batch.count)
        counts = store.read("counts")
        top_size = store.size("top")
        if top_size >= self._size:
            # Counts only increase, so only providers in this batch can enter a full top-N list.
            ids = deltas.select("user_id").union(store.read("top").select("user_id"))
            candidates = broadcast_if_small(ids, batch.count + top_size)
            counts = counts.join(candidates, "user_id", "left_semi")
        store.replace("top", most_referred(counts, self._size))


class WeeklyVolume(ReferralFeed):
    """Counts incoming referral lines per provider and week, tracking late arrivals separately.

    Lateness is determined from each line's event and arrival timestamps rather than a watermark.
    Late data is never dropped, and the counts do not depend on processing time.
    """

    tables = ReferralFeed.tables | {
        "senders": Table("week_start date, user_id string, follower_id string"),
        "weeks": Table(
            "week_start date, user_id string, n_on_time bigint, n_followers bigint, n_late bigint",
            merge_by(
                "week_start",
                "user_id",
                n_on_time="sum",
                n_followers="sum",
                n_late="sum",
            ),
        ),
    }

    def result(self) -> DataFrame:
        """Return the weekly counts."""
        return self.open().read("weeks")

    def _update(self, store: Store, batch: MicroBatch) -> None:
        lines = _filter_dated_referrals(batch.rows).select(
            period_start("referred_at", "week").alias("week_start"),
            *edges.ENDPOINT_COLUMNS,
            is_later_by("received_at", "referred_at", LATE_AFTER_HOURS).alias("late"),
        )
        # Deduplicate senders across batches so the distinct count can be maintained as a sum.
        senders = lines.filter("NOT late").drop("late").distinct()
        if store.size("senders"):
            # Distinct weeks are few enough to collect, and predicate pushdown skips all others.
            weeks = [
                week for (week,) in senders.select("week_start").distinct().collect()
            ]
            existing_senders = store.read("senders").filter(
                col("week_start").isin(weeks)
            )
            senders = batch.missing_from(existing_senders, senders)
        new_senders = store.append(
            "senders", senders.sortWithinPartitions("week_start")
        )

        keys = ["week_start", "user_id"]
        counts = lines.selectExpr(
            *keys, "bigint(NOT late) AS n_on_time", "bigint(late) AS n_late"
        )
        followers = new_senders.rows.selectExpr(*keys, "1L AS n_followers")
        deltas = counts.unionByName(followers, allowMissingColumns=True).fillna(0)
        store.merge("weeks", deltas, batch.count)


class StateFlows(ReferralFeed):
    """Maintains monthly state-to-state referral counts using the initial directory snapshot."""

    starts_from = "providers"
    tables = ReferralFeed.tables | {
        "states": Table("provider_id string, doc_state string"),
        "flows": Table(
            "month_start date, from_state string, to_state string, n_referrals bigint",
            merge_by("month_start", "from_state", "to_state", n_referrals="sum"),
        ),
    }

    def result(self) -> DataFrame:
        """Return the monthly totals. Providers without a state are grouped under null."""
        return self.open().read("flows")

    def _set_up(self, store: Store, snapshot: DataFrame) -> None:
        store.append("states", provider_states(snapshot))

    def _update(self, store: Store, batch: MicroBatch) -> None:
        month_start = period_start("referred_at", "month")
        lines = _filter_dated_referrals(batch.rows).withColumn(
            "month_start", month_start
        )
        states = batch.look_up(
            store.read("states"), edges.provider_ids(lines), per_line=2
        )
        hot_keys = HotKeys.find(lines, *edges.ENDPOINT_COLUMNS, n_rows=batch.count)
        joined = edges.join_endpoints(
            edges.pair_totals(lines, "month_start"), states, hot_keys, "left"
        )
        flows = joined.selectExpr(
            "month_start",
            "src_doc_state AS from_state",
            "dst_doc_state AS to_state",
            "n_rows AS n_referrals",
        )
        store.merge("flows", flows, batch.count)
