"""Recommend new referral destinations by their popularity in the referrer's care network.

Each network has a list of destinations ranked by how many of its members refer to them, and a
nationwide list is the fallback when a network has too few. A referrer with `n` existing targets
excludes at most `n + 1` entries from a list, so its top `k` are always within the first
`n + 1 + k`. The cost is therefore linear in the graph size, with no cap on provider degree.

Most referrers need only the head of a list, so their existing targets are filtered out with array
functions in a single row. Only high-degree referrers join to the lists with one row per position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from carewalk.models.communities import find_communities
from carewalk.operators import edges
from carewalk.operators.ordering import running_totals, top_k_rows_per_group
from carewalk.operators.skew import HotKeys, salted_join
from carewalk.scratch import materialize

# List entries or referrer targets stored per row. Referrers that need more are high-degree.
HEAD_SIZE = 128
# A high-degree referrer's positions are generated in pages of this size, spread across tasks.
PAGE_SIZE = 100_000

# The nationwide list's key is the empty string. The prefix stops network keys colliding with it.
_NETWORK_LIST = "'#' || community"
_NATIONWIDE_LIST = "''"
_SLOT = "position || list AS slot"


class Recommender:
    """Recommends `k` destinations per referrer from a graph's ranked destination lists.

    Recommendations are (`follower_id`, `place`, `user_id`) rows, ranked best first. They contain
    providers that others refer to but the referrer does not.
    """

    def __init__(self, referrals: DataFrame, k: int):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}.")
        self._k = k
        networks = find_communities(referrals).members.rows
        list_assignments = networks.selectExpr(
            "provider_id AS src", f"{_NETWORK_LIST} AS list"
        )
        self._targets = materialize(_build_target_pages(referrals, list_assignments, k))
        self._referrers = self._targets.rows.filter("page = 0")
        referrer_counts = materialize(
            self._targets.rows.selectExpr("list", "explode(targets) AS dst")
            .selectExpr(f"explode(array(list, {_NATIONWIDE_LIST})) AS list", "dst")
            .groupBy("list", "dst")
            .count()
        )
        order = [desc("count"), "dst"]
        ranked = running_totals(
            referrer_counts.rows, order, {"position": lit(1)}, ["list"]
        )
        self._lists = referrer_counts.replace(
            ranked.withColumnRenamed("position_total", "length")
        ).rows

    def by_network(self) -> DataFrame:
        """Return recommendations for every referrer, based on its care network."""
        lengths = self._lists.filter("position = 1").select("list", "length")
        with_lengths = salted_join(
            self._referrers.filter(_exceeds_head_size()), lengths.hint("merge"), "list"
        )
        required_lists = (
            f"if(length < depth, array(list, {_NATIONWIDE_LIST}), array(list))"
        )
        high_degree_recs = self._first_unused(
            with_lengths.selectExpr(
                "src", "depth", f"explode({required_lists}) AS list"
            )
        )
        low_degree = self._referrers.filter(~_exceeds_head_size())
        heads = self._heads().hint("merge")
        with_heads = salted_join(low_degree, heads, "list", n_rows=self._targets.count)
        return self._from_heads(with_heads).union(high_degree_recs)

    def by_popularity(self, referrers: DataFrame) -> DataFrame:
        """Return a nationwide popularity baseline for the distinct ids in `referrers`."""
        selected = self._referrers.join(
            referrers.toDF("src").hint("merge"), "src", "left_semi"
        )
        high_degree = selected.filter(_exceeds_head_size()).selectExpr(
            "src", "depth", f"{_NATIONWIDE_LIST} AS list"
        )
        low_degree = selected.filter(~_exceeds_head_size()).withColumn(
            "head", array().cast("array<string>")
        )
        return self._from_heads(low_degree).union(self._first_unused(high_degree))

    def _heads(self) -> DataFrame:
        """Collect the top `HEAD_SIZE` entries of each `list` into the array column `head`."""
        top_entries = self._lists.filter(col("position") <= HEAD_SIZE).groupBy("list")
        return top_entries.agg(
            expr("sort_array(collect_list(struct(position, dst))).dst AS head")
        )

    def _from_heads(self, referrers: DataFrame) -> DataFrame:
        """Recommend from `head`, then the nationwide head, excluding `src` and its `targets`."""
        nationwide = self._heads().filter(f"list = {_NATIONWIDE_LIST}").first()
        fallback = lit(nationwide.head if nationwide else []).cast("array<string>")
        head_slices = (
            F.slice(head, 1, col("depth").cast("int")) for head in ("head", fallback)
        )
        new_targets = array_except(
            concat(*head_slices), array_append("targets", col("src"))
        )
        top_k = referrers.select("src", posexplode(F.slice(new_targets, 1, self._k)))
        return top_k.selectExpr(
            "src AS follower_id", "pos + 1 AS place", "col AS user_id"
        )

    def _first_unused(self, referrers: DataFrame) -> DataFrame:
        """Recommend from the top `depth` entries of each high-degree `src`'s lists, nationwide last."""
        pages = referrers.selectExpr(
            "*", f"explode(sequence(1L, depth, {PAGE_SIZE}L)) AS start"
        )
        positions = f"explode(sequence(start, least(depth, start + {PAGE_SIZE - 1}))) AS position"
        lookup_keys = (
            materialize(pages.repartition("src", "start"))
            .rows.selectExpr("*", positions)
            .selectExpr(
                "src",
                _SLOT,
                f"position + if(list = {_NATIONWIDE_LIST}, depth, 0) AS turn",
            )
        )
        entries = self._lists.selectExpr(_SLOT, "dst")
        # Spark underestimates the size of exploded rows and might broadcast them without the hint.
        candidates = salted_join(
            lookup_keys, entries.hint("shuffle_hash"), "slot"
        ).filter("src != dst")
        # Existing targets get `turn` 0, which excludes them without an extra shuffle.
        new_targets = (
            candidates.select("src", "dst", "turn")
            .union(
                self._targets.rows.filter(_exceeds_head_size()).selectExpr(
                    "src", "explode(targets)", "0L"
                )
            )
            .groupBy("src", "dst")
            .agg(F.min("turn").alias("turn"))
            .filter("turn > 0")
        )
        top_k = top_k_rows_per_group(new_targets, ["src"], ["turn"], self._k)
        return top_k.selectExpr("src AS follower_id", "place", "dst AS user_id")


def _exceeds_head_size() -> Column:
    return col("depth") > HEAD_SIZE


def _build_target_pages(
    referrals: DataFrame, list_assignments: DataFrame, k: int
) -> DataFrame:
    """Return each `src`'s `list`, `depth` and distinct `targets`, split by zero-based `page`."""
    pairs = edges.as_edges(edges.drop_self_referrals(referrals)).select("src", "dst")
    hot_keys = HotKeys.find(pairs, "src")
    count = F.count("*")
    # All steps share one shuffle by referrer. Hubs are handled separately to avoid partition skew.
    non_hub_pairs = pairs.filter(~hot_keys.holds("src")).repartition("src").distinct()
    src_window = Window.partitionBy("src")
    window_cols = {
        "depth": count.over(src_window) + 1 + k,
        "least": F.min("dst").over(src_window),
    }
    pages = _assign_pages(non_hub_pairs.withColumns(window_cols)).join(
        list_assignments.hint("merge"), "src"
    )
    if not hot_keys.salts:
        return pages
    hub_pairs = pairs.filter(hot_keys.holds("src")).distinct()
    hub_stats = hub_pairs.groupBy("src").agg(
        (count + 1 + k).alias("depth"), F.min("dst").alias("least")
    )
    hub_pages = _assign_pages(hub_pairs.join(broadcast(hub_stats), "src"))
    return pages.unionByName(
        hub_pages.join(broadcast(list_assignments.filter(hot_keys.holds("src"))), "src")
    )


def _assign_pages(pairs: DataFrame) -> DataFrame:
    """Hash each referrer's targets into pages, pinning `least` to page 0 so that it always exists."""
    page = f"if(dst = least, 0, pmod(xxhash64(dst), ceil(depth / {HEAD_SIZE}))) AS page"
    return pairs.groupBy("src", "depth", expr(page)).agg(
        collect_list("dst").alias("targets")
    )


def with_hits(recommendations: DataFrame, future_pairs: DataFrame) -> DataFrame:
    """Add `is_hit`, which is true if a recommendation appears in the deduplicated `future_pairs`."""
    joined = recommendations.join(
        future_pairs.withColumn("made", lit(True)), edges.ENDPOINT_COLUMNS, "left"
    )
    return joined.select(*recommendations.columns, isnotnull("made").alias("is_hit"))
