"""Degree counts and summary statistics for the referral graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    try_divide,
)

from carewalk.operators.edges import ENDPOINT_COLUMNS, complete
from carewalk.operators.popularity import PopularSet
from carewalk.operators.summaries import combine_summaries


def degrees(referrals: DataFrame) -> DataFrame:
    """Return each provider's in-degree, out-degree and inbound and outbound patient totals.

    Outbound metrics exclude rows with a null `user_id`.
    """
    inbound = referrals.selectExpr(
        "user_id AS provider_id", "true AS is_in", "qty_referred AS qty_in"
    )
    outbound = referrals.selectExpr(
        "follower_id AS provider_id",
        "user_id IS NOT NULL AS is_out",
        "if(user_id IS NOT NULL, qty_referred, NULL) AS qty_out",
    )
    return (
        inbound.unionByName(outbound, allowMissingColumns=True)
        .filter("provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(
            count_if("is_in").alias("in_degree"),
            count_if("is_out").alias("out_degree"),
            F.sum("qty_in").alias("qty_in"),
            F.sum("qty_out").alias("qty_out"),
        )
    )


def degree_histogram(referrals: DataFrame) -> DataFrame:
    """Count providers by direction and degree, with the share that have at least that degree."""
    unpivoted = degrees(referrals).selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )
    histogram = unpivoted.groupBy("direction", "degree").agg(
        count("*").alias("n_providers")
    )
    # n rows yield at most about sqrt(2n) distinct degrees, so the window partitions stay small.
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("n_providers").over(
        direction_window.orderBy(desc("degree"))
    )
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("n_providers").over(direction_window)
    )


def profile_graph(referrals: DataFrame) -> DataFrame:
    """Return a one-row summary of graph size and data quality issues that distort ranking."""
    row_stats = referrals.agg(
        count("*").alias("n_rows"),
        count_if(isnull("user_id")).alias("n_null_user"),
        count_if(isnull("follower_id")).alias("n_null_follower"),
        count_if(col("user_id") == col("follower_id")).alias("n_self"),
    )
    pair_stats = (
        complete(referrals)
        .select(*ENDPOINT_COLUMNS)
        .distinct()
        .agg(count("*").alias("n_pairs"))
    )

    roles = (
        referrals.selectExpr(
            "stack(2, user_id, true, follower_id, false) AS (id, referred)"
        )
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            bool_or("referred").alias("receives"),
            bool_or(~col("referred")).alias("sends"),
        )
    )
    provider_stats = roles.agg(
        count_if("sends").alias("n_followers"),
        count_if("receives").alias("n_users"),
        count_if(~col("sends")).alias("n_dead_ends"),
        count_if(~col("receives")).alias("n_unreferred"),
    )
    return combine_summaries(row_stats, pair_stats, provider_stats)


def compute_top_n_coverage(referrals: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """For each N in `sizes`, count the rows and followers among the N most-referred providers.

    Each smaller set is a prefix of the largest, so only the largest is computed and each row is
    filtered on the rank of its less popular endpoint.
    """
    top_providers = PopularSet.of(referrals, max(sizes))
    cut_size = explode(lit(list(sizes))).alias("cut_size")

    member_stats = (
        top_providers.members.select("*", cut_size)
        .filter("place <= cut_size")
        .groupBy("cut_size")
        .agg(
            count("*").alias("n_members"), F.min("num_followers").alias("min_followers")
        )
    )
    with_user_rank = top_providers.place_of(
        referrals.select(*ENDPOINT_COLUMNS), "user_id", "user_place"
    )
    coverage_stats = (
        top_providers.place_of(with_user_rank, "follower_id", "follower_place")
        .select("*", cut_size)
        .filter("greatest(user_place, follower_place) <= cut_size")
        .groupBy("cut_size")
        .agg(
            count("*").alias("n_kept"),
            count_distinct("follower_place").alias("n_nodes"),
        )
    )
    return (
        referrals.agg(count("*").alias("n_rows"))
        .select("n_rows", cut_size)
        .join(member_stats, "cut_size", "left")
        .join(coverage_stats, "cut_size", "left")
        .fillna(0, ["n_members", "n_kept", "n_nodes"])
        .withColumn("kept_share", try_divide("n_kept", "n_rows"))
        .drop("n_rows")
    )
