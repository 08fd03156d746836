"""Referral flow aggregations between providers, states and specialties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from carewalk.operators import edges
from carewalk.operators.skew import SALT, HotKeys, lookup_join
from carewalk.scratch import materialize


def between_states(referrals: DataFrame, states: DataFrame) -> DataFrame:
    """Count rows, provider pairs and patients per state pair, grouping unknown states as null.

    `share` is the fraction of the source state's rows that go to the destination state.
    """
    hot_keys = HotKeys.bounded(referrals, *edges.ENDPOINT_COLUMNS)
    with_states = edges.enriched_pair_totals(
        referrals, states, hot_keys, "src", "dst", how="left"
    )
    totals = with_states.groupBy(
        col("src_doc_state").alias("from_state"), col("dst_doc_state").alias("to_state")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_pairs"),
        F.sum("qty_total").alias("qty_total"),
    )
    outbound_total = F.sum("n_rows").over(Window.partitionBy("from_state"))
    return totals.withColumn("share", col("n_rows") / outbound_total)


def filter_intrastate_referrals(referrals: DataFrame, states: DataFrame) -> DataFrame:
    """Return the referrals whose endpoints have the same `doc_state`."""
    rows = edges.as_edges(edges.complete(referrals)).select("src", "dst")
    with_states = edges.join_endpoints(rows, states, edges.hubs(referrals))
    return with_states.filter("src_doc_state = dst_doc_state").selectExpr(
        "src_doc_state AS doc_state", "dst AS user_id", "src AS follower_id"
    )


def between_classifications(
    referrals: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Count rows and referrers per classification pair, excluding unclassified providers.

    `lift` is above 1 when a pair has more rows than expected from its marginal totals.
    """
    hot_keys = HotKeys.bounded(referrals, *edges.ENDPOINT_COLUMNS)
    classified = edges.enriched_pair_totals(
        referrals, classifications, hot_keys, "dst", "src"
    )
    referrer_totals = classified.groupBy(
        col("src_classification").alias("from_class"),
        col("dst_classification").alias("to_class"),
        "src",
        SALT,
    ).agg(F.sum("n_rows").alias("n_rows"))
    # Count referrers within their partitions. Only salted hubs span several and need deduplicating.
    totals = (
        referrer_totals.withColumn("hub", when(hot_keys.holds("src"), col("src")))
        .groupBy("from_class", "to_class", "hub")
        .agg(expr("sum(n_rows) AS n_rows"), expr("count(*) AS n"))
        .groupBy("from_class", "to_class")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(if(hub IS NULL, n, 1)) AS n_followers"),
        )
    )

    # These windows process one row per classification pair, regardless of graph size.
    n_rows = col("n_rows").cast("double")
    grand_total = F.sum(n_rows).over(Window.partitionBy())
    outbound_total = F.sum(n_rows).over(Window.partitionBy("from_class"))
    inbound_total = F.sum(n_rows).over(Window.partitionBy("to_class"))
    return totals.withColumn(
        "lift", n_rows * grand_total / (outbound_total * inbound_total)
    )


def compute_leakage(referrals: DataFrame, networks: DataFrame) -> DataFrame:
    """Compute each network's share of out-of-network referral rows and their main destinations.

    `networks` has one (provider id, network id) row per provider. `top_outsider` receives the most
    out-of-network rows, and `top_share` is its fraction of them. This is often the same nationwide
    provider for every network, so the result also includes `favoured_outsider`: the provider with
    the most rows in excess of those expected from its share of all networks' leakage.
    """
    members = materialize(networks)
    destinations = members.replace(
        edges.indexed_pair_totals(referrals, members)
        .groupBy(
            col("src_number").alias("network_id"),
            expr("if(src_number = dst_number, NULL, dst) AS outsider"),
        )
        .agg(F.sum("n_rows").alias("n"))
    )
    totals = materialize(
        destinations.rows.groupBy("network_id").agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(outsider IS NULL, 0, n)) AS n_leaving"),
        ),
        leaving=F.sum("n_leaving"),
    )

    out_of_network = destinations.rows.dropna()
    destination_totals = out_of_network.groupBy("outsider").agg(
        F.sum("n").alias("drawn")
    )
    out_of_network = lookup_join(
        out_of_network, destination_totals, destinations.count, "outsider"
    )
    expected = col("n_leaving") / (totals.metrics["leaving"] or 1) * col("drawn")
    top_destinations = (
        lookup_join(out_of_network, totals.rows, totals.count, "network_id")
        .groupBy("network_id")
        .agg(
            expr("min(struct(-n, outsider, n)) AS top"),
            F.min(struct(F.round(expected - col("n"), 9), "outsider")).alias(
                "favoured"
            ),
        )
    )
    return totals.rows.join(top_destinations, "network_id", "left").selectExpr(
        *totals.rows.columns,
        "top.outsider AS top_outsider",
        "n_leaving / n_rows AS leakage",
        "top.n / n_leaving AS top_share",
        "favoured.outsider AS favoured_outsider",
    )


def sole_destinations(referrals: DataFrame, classifications: DataFrame) -> DataFrame:
    """Count the total and dependent referrers of each classified provider.

    A dependent referrer uses no other provider with the same classification, so it would have no
    established alternative if the provider closed.
    """
    hot_keys = HotKeys.bounded(referrals, *edges.ENDPOINT_COLUMNS)
    rows = edges.drop_self_referrals(referrals).select(
        *edges.ENDPOINT_COLUMNS, lit(0).alias("qty_referred")
    )
    pairs = edges.enriched_pair_totals(
        rows, classifications.toDF("id", "class"), hot_keys, "dst"
    )
    classified = materialize(
        pairs.selectExpr("src", "dst", "dst_class AS classification")
    ).rows

    def count_destinations(df: DataFrame) -> DataFrame:
        by_class = df.groupBy("src", "classification")
        return by_class.agg(count("*").alias("n_choices"), F.min("dst").alias("dst"))

    # Only hubs benefit from partial aggregation before the shuffle.
    is_hub = hot_keys.holds("src")
    destination_counts = count_destinations(
        classified.filter(~is_hub).repartition(hot_keys.partitions, "src")
    )
    if hot_keys.salts:
        destination_counts = destination_counts.union(
            count_destinations(classified.filter(is_hub))
        )
    dependent = destination_counts.filter("n_choices = 1").selectExpr(
        "dst", "classification", "true AS sole"
    )
    return (
        dependent.union(classified.selectExpr("dst", "classification", "false"))
        .groupBy(col("dst").alias("user_id"), "classification")
        .agg(
            expr("count_if(NOT sole) AS n_referrers"),
            expr("count_if(sole) AS n_dependent"),
        )
    )


def compute_concentration(referrals: DataFrame) -> DataFrame:
    """Return each referrer's top destination and Herfindahl index of patients by destination.

    Self-referrals and rows without a positive quantity are excluded.
    """
    volumes = edges.pair_totals(
        edges.drop_self_referrals(referrals).filter("qty_referred > 0")
    )
    volume = col("qty_total")
    totals = volumes.groupBy(col("src").alias("follower_id")).agg(
        count("*").alias("n_targets"),
        F.sum(volume).alias("qty_total"),
        F.sum(F.pow(volume, 2)).alias("squares"),
        F.min(struct((-volume).alias("negated"), "dst")).alias("top"),
    )
    return totals.selectExpr(
        "follower_id",
        "n_targets",
        "qty_total",
        "top.dst AS top_user_id",
        "-top.negated / qty_total AS top_share",
        "squares / pow(qty_total, 2) AS concentration",
    )


def find_reciprocal_pairs(referrals: DataFrame) -> DataFrame:
    """Return provider pairs that refer to each other, with row and patient counts per direction."""
    is_a_to_b = col("follower_id") < col("user_id")
    return (
        edges.drop_self_referrals(referrals)
        .groupBy(
            least(*edges.ENDPOINT_COLUMNS).alias("id_a"),
            greatest(*edges.ENDPOINT_COLUMNS).alias("id_b"),
        )
        .agg(
            count_if(is_a_to_b).alias("rows_ab"),
            count_if(~is_a_to_b).alias("rows_ba"),
            F.sum(when(is_a_to_b, col("qty_referred"))).alias("qty_ab"),
            F.sum(when(~is_a_to_b, col("qty_referred"))).alias("qty_ba"),
        )
        .filter("rows_ab > 0 AND rows_ba > 0")
    )


def find_changed_pairs(old_referrals: DataFrame, new_referrals: DataFrame) -> DataFrame:
    """Return the directed pairs whose row count differs between two referral tables."""
    old_rows = edges.complete(old_referrals).select(
        *edges.ENDPOINT_COLUMNS, lit(False).alias("is_new")
    )
    new_rows = edges.complete(new_referrals).select(
        *edges.ENDPOINT_COLUMNS, lit(True).alias("is_new")
    )
    change_kind = (
        when(col("n_old") == 0, "added")
        .when(col("n_new") == 0, "dropped")
        .otherwise("reweighted")
    )
    return (
        old_rows.unionByName(new_rows)
        .groupBy("follower_id", "user_id")
        .agg(count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new"))
        .filter("n_old != n_new")
        .withColumn("change_kind", change_kind)
    )
