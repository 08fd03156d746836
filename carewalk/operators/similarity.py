"""Provider similarity, measured by the Jaccard index of their referrer sets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    expr,
    floor,
    least,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from carewalk.operators import edges
from carewalk.operators.ordering import top_k_rows_per_group
from carewalk.operators.popularity import PopularSet
from carewalk.operators.skew import HotKeys, broadcast_if_small, salted_join
from carewalk.scratch import materialize

JACCARD = "n_shared / (size_a + size_b - n_shared)"
# Approximate number of one provider's referrers that a single task sorts.
SHARD_ROWS = 20_000
# Fraction of the required overlap that two prefixes must share before the sets are fully compared.
_PREFIX_EXTENSION_RATIO = 0.125


def most_similar_members(
    referrals: DataFrame, popular: PopularSet, k: int
) -> DataFrame:
    """Return the `k` most similar other members for each member of `popular`, by Jaccard index.

    Each referrer is aggregated to the set of members it refers to, which is bounded by the size of
    the popular set regardless of out-degree. To compare more providers, use `similar_pairs`.
    """
    member_sets = (
        popular.place_of(edges.complete(referrals), "user_id", "member")
        .groupBy("follower_id")
        .agg(sort_array(collect_set("member")).alias("members"))
    )
    # Self-pairs give each member's referrer count. Pairs are pre-aggregated before the shuffle.
    overlap_counts = materialize(
        member_sets.selectExpr("members", "posexplode(members) AS (index, a)")
        .selectExpr("a", "explode(slice(members, index + 1, size(members))) AS b")
        .groupBy("a", "b")
        .agg(count("*").alias("n_shared"))
    ).rows

    self_pairs = overlap_counts.filter("a = b").join(
        popular.members, col("a") == col("place")
    )
    set_sizes = broadcast_if_small(
        self_pairs.select("a", "user_id", "n_shared"), popular.size
    )
    scored_pairs = (
        overlap_counts.filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (a, b)", "n_shared")
        .join(set_sizes.toDF("a", "user_id", "size_a"), "a")
        .join(set_sizes.toDF("b", "other_id", "size_b"), "b")
        .withColumn("jaccard", expr(JACCARD))
    )
    top_matches = top_k_rows_per_group(
        scored_pairs, ["user_id"], [desc("jaccard"), "other_id"], k
    )
    return top_matches.select("user_id", "other_id", "place", "n_shared", "jaccard")


def similar_pairs(
    referrals: DataFrame, threshold: float, min_referrers: int
) -> DataFrame:
    """Return all provider pairs in the graph with a Jaccard index of at least `threshold`.

    Only providers with at least `min_referrers` referrers are compared. Uses the prefix and
    positional filters of Xiao et al. (WWW 2008): with referrers sorted by ascending frequency, the
    prefixes of two similar sets must overlap. Frequent referrers sort last and generate very few
    candidates, whereas they would skew the buckets of a MinHash index. There are no false
    negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}.")
    edge_table = materialize(
        edges.as_edges(edges.complete(referrals)).select("src", "dst").distinct()
    )
    hot_keys = HotKeys.find(edge_table.rows, "src", "dst", n_rows=edge_table.count)
    set_entries = materialize(
        _ordered_referrers(edge_table.rows, hot_keys, min_referrers)
    ).rows
    edge_table.drop()
    candidates = materialize(_candidate_pairs(set_entries, threshold))

    referrers_a = set_entries.selectExpr("dst AS a", "src")
    overlap_counts = (
        HotKeys.find(referrers_a, "a", n_rows=edge_table.count)
        .join(referrers_a, candidates.rows, "a")
        .join(set_entries.selectExpr("dst AS b", "src"), ["b", "src"], "left_semi")
        .groupBy(*candidates.rows.columns)
        .agg(count("*").alias("n_shared"))
    )
    return overlap_counts.selectExpr(
        "least(a, b) AS id_a",
        "greatest(a, b) AS id_b",
        "n_shared",
        f"{JACCARD} AS jaccard",
    ).filter(col("jaccard") >= threshold)


def _ordered_referrers(
    edges_df: DataFrame, hot_keys: HotKeys, min_referrers: int
) -> DataFrame:
    """Add the target's referrer count (`size`) and inclusive suffix length (`left`) to edges."""
    set_sizes = edges_df.groupBy("dst").agg(count("*").alias("size"))
    with_size = hot_keys.join(
        edges_df, set_sizes.filter(col("size") >= min_referrers), "dst"
    )
    with_frequency = hot_keys.join(
        with_size, edges_df.groupBy("src").agg(count("*").alias("uses")), "src"
    )
    # A hub's referrers are numbered in separate shards. This overestimates `left`, which can only
    # add candidates.
    shard = pmod(xxhash64("src"), ceil(col("size") / SHARD_ROWS))
    position = row_number().over(
        Window.partitionBy("dst", shard).orderBy("uses", "src")
    )
    with_suffix_length = with_frequency.withColumn("left", col("size") - position + 1)
    return with_suffix_length.filter("uses > 1").drop("uses")


def _candidate_pairs(set_entries: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that pass the extended prefix filter, with set `a` no larger than set `b`.

    Two sets with an overlap of `n` share at least `k + 1` referrers whose suffix length is at
    least `n - k` in both, where `k` is the prefix extension. Large sets tend to share a referrer
    by chance, so `k` grows with `n`.
    """

    def min_overlap(total_size: Column) -> Column:
        return ceil(threshold / (1 + threshold) * total_size - 1e-6)

    def prefix_extension(total_size: Column) -> Column:
        return floor(min_overlap(total_size) * _PREFIX_EXTENSION_RATIO)

    def is_in_prefix(suffix_length: Column, total_size: Column) -> Column:
        return suffix_length >= min_overlap(total_size) - prefix_extension(total_size)

    size = col("size")
    suffix_length = col("left")
    combined_size = expr("size_a + size_b")
    index_prefixes = set_entries.filter(is_in_prefix(suffix_length, size + size))
    probe_prefixes = set_entries.filter(
        is_in_prefix(suffix_length, threshold * size + size)
    )
    prefix_matches = salted_join(
        probe_prefixes.selectExpr(
            "src", "dst AS b", "size AS size_b", "left AS left_b"
        ),
        index_prefixes.selectExpr(
            "src", "dst AS a", "size AS size_a", "left AS left_a"
        ),
        "src",
    )
    return (
        prefix_matches.filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(is_in_prefix(least("left_a", "left_b"), combined_size))
        .groupBy("a", "b", "size_a", "size_b")
        .count()
        .filter(col("count") > prefix_extension(combined_size))
        .drop("count")
    )
