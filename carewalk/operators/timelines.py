"""Temporal reachability and cohort retention for timestamped referrals.

Both operators expect `user_id`, `follower_id` and `referred_at` columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    expr,
    lit,
    map_keys,
    struct,
)

from carewalk.functions.dates import period_start
from carewalk.operators import edges
from carewalk.operators.links import Links
from carewalk.operators.popularity import in_degrees, most_referred
from carewalk.operators.propagation import propagate_min_label
from carewalk.scratch import materialize

_MIN_TIMESTAMP = -(2**63)


def exposure(referrals: DataFrame, origin: str | None = None) -> DataFrame:
    """Compute each provider's earliest arrival time from `origin` and its predecessor on the path.

    Paths follow referrals with strictly increasing timestamps. `origin` defaults to the most-referred
    provider. `reached_at` and `via_id` are null for the origin and for unreachable providers.
    """
    events = materialize(
        referrals.select(*edges.ENDPOINT_COLUMNS, "referred_at").dropna()
    )
    if origin is None and events.count:
        origin = most_referred(in_degrees(events.rows), 1).first().user_id
    is_origin = col("provider_id") == origin
    providers = edges.provider_ids(events.rows).withColumn("is_origin", is_origin)

    # Labels are (arrival time, predecessor) structs, so taking the minimum yields both values.
    seed_label = struct(
        lit(_MIN_TIMESTAMP).alias("at"), col("provider_id").alias("src")
    )
    seeds = (
        providers.filter("is_origin")
        .select("provider_id", seed_label)
        .toDF("node", "label")
    )
    temporal_edges = edges.as_edges(events.rows).selectExpr(
        "src", "dst", "unix_micros(referred_at) AS at"
    )
    with Links(temporal_edges, n_rows=events.count) as links:
        labels = propagate_min_label(
            links, seeds, expr("if(at > label.at, struct(at, src), NULL)")
        )

    arrivals = labels.filter(col("node") != origin).selectExpr(
        "node AS provider_id",
        "timestamp_micros(label.at) AS reached_at",
        "label.src AS via_id",
    )
    return providers.join(arrivals, "provider_id", "left")


def retention(referrals: DataFrame, prior_referrals: DataFrame) -> DataFrame:
    """Compute monthly active counts and retention rates for each cohort of relationships.

    A relationship is a directed pair of distinct providers. Cohorts are keyed by `first_month` and
    `is_established` (whether the pair appears in `prior_referrals`). Each cohort has one row per
    month, through the last month with any referral.
    """
    events = edges.drop_self_referrals(referrals).filter("referred_at IS NOT NULL")
    activity = events.select(
        *edges.ENDPOINT_COLUMNS, period_start("referred_at", "month").alias("month")
    )
    relationships = (
        activity.unionByName(
            prior_referrals.select(*edges.ENDPOINT_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*edges.ENDPOINT_COLUMNS)
        .agg(
            expr("collect_set(month) AS months"),
            expr("any(month IS NULL) AS is_established"),
        )
    )
    cohort_keys = ["first_month", "is_established"]
    cohorts = (
        relationships.withColumn("first_month", array_min("months"))
        .withColumn("month", explode("months"))
        .groupBy(*cohort_keys, "month")
        .count()
        .groupBy(*cohort_keys)
        .agg(expr("map_from_entries(collect_list((month, count))) AS active"))
    )
    # The unpartitioned window is safe: at most two rows per calendar month, regardless of volume.
    last_month = F.max(array_max(map_keys("active"))).over(Window.partitionBy())
    return (
        cohorts.withColumn("last_month", last_month)
        .selectExpr(
            "*", "explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS month"
        )
        .selectExpr(
            *cohort_keys,
            "month AS month_start",
            "active[first_month] AS n_cohort",
            "zeroifnull(active[month]) AS n_active",
        )
        .withColumn("retention", col("n_active") / col("n_cohort"))
    )
