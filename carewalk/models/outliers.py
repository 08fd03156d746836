"""Outlier detection for providers whose referral behaviour differs from their peers'.

A high score flags a provider for review and is not itself a finding. Five signals are compared:

    steering     share of outgoing referrals that are repeats to the top destination
    self_dealing share of outgoing referrals that are self-referrals
    swapping     share of outgoing referrals sent to providers who refer back
    captive_feed share of incoming referrals from providers who refer to no one else
    bulk         patients per referral, as the mean of ln(1 + quantity)

The first and last suggest patient steering. The other three inflate a provider's rank.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from carewalk.operators import edges
from carewalk.operators.skew import broadcast_if_small
from carewalk.scratch import materialize

SIGNALS = ["steering", "self_dealing", "swapping", "captive_feed", "bulk"]
# Pseudocount added to the denominator of each share, so that a provider with one or two referrals
# cannot become an outlier by chance.
PRIOR_ROWS = 5
# Floor on the standard deviation. Without it, near-identical peers would produce huge z-scores.
MIN_SPREAD = 0.05
MIN_PEERS = 30
REVIEW_SCORE = 4.0
ALL_PROVIDERS_GROUP = "all providers"


def compute_behaviour_signals(referrals: DataFrame) -> DataFrame:
    """Compute the five `SIGNALS` for every provider that sends or receives a complete referral."""
    pairs = materialize(
        edges.as_edges(edges.complete(referrals))
        .groupBy("src", "dst")
        .agg(
            expr("count(*) AS n"),
            expr("sum(log1p(greatest(qty_referred, 0))) AS sizes"),
        )
    ).rows
    reversed_pairs = pairs.filter("src != dst").selectExpr(
        "dst AS src", "src AS dst", "true AS answered"
    )
    outgoing_stats = materialize(
        pairs.join(reversed_pairs.hint("merge"), ["src", "dst"], "left")
        .groupBy(col("src").alias("provider_id"))
        .agg(
            expr("sum(n) AS n_out"),
            expr("max(n) AS n_favourite"),
            expr("sum(if(src = dst, n, 0)) AS n_self"),
            expr("sum(if(answered, n, 0)) AS n_answered"),
            expr("sum(sizes) AS sizes"),
            expr("min(dst) AS some_target"),
        )
    ).rows

    exclusive_referrers = outgoing_stats.filter(
        "n_favourite = n_out AND some_target != provider_id"
    )
    incoming_stats = (
        pairs.selectExpr("dst AS provider_id", "n AS n_in", "0L AS n_captive")
        .union(exclusive_referrers.selectExpr("some_target", "0L", "n_out"))
        .groupBy("provider_id")
        .agg(expr("sum(n_in) AS n_in"), expr("sum(n_captive) AS n_captive"))
    )
    signals = outgoing_stats.join(incoming_stats, "provider_id", "full").selectExpr(
        "provider_id",
        f"(n_favourite - 1) / (n_out + {PRIOR_ROWS}) AS steering",
        f"n_self / (n_out + {PRIOR_ROWS}) AS self_dealing",
        f"n_answered / (n_out + {PRIOR_ROWS}) AS swapping",
        f"n_captive / (n_in + {PRIOR_ROWS}) AS captive_feed",
        "sizes / n_out AS bulk",
    )
    return signals.fillna(0.0)


def score_against_peers(referrals: DataFrame, specialties: DataFrame) -> DataFrame:
    """Return each provider's signals, outlier score and, if flagged, its most anomalous signal.

    The peer group is the provider's classification, falling back to its type and then to all
    providers if a group is smaller than `MIN_PEERS`. `score` is the L2 norm of the positive z-scores.
    """
    peer_groups = {
        "by_class": concat("provider_type", lit(" / "), "classification"),
        "by_type": col("provider_type"),
        "overall": lit(ALL_PROVIDERS_GROUP),
    }
    enriched = compute_behaviour_signals(referrals).join(
        specialties, "provider_id", "left"
    )
    providers = materialize(enriched.withColumns(peer_groups)).rows

    stats_struct = struct(
        "peer_group",
        count("*").alias("n_peers"),
        *(avg(name).alias(f"mean_{name}") for name in SIGNALS),
        *(stddev_pop(name).alias(f"spread_{name}") for name in SIGNALS),
    )
    peer_stats = materialize(
        providers.unpivot(SIGNALS, list(peer_groups), "level", "peer_group")
        .groupBy("level", "peer_group")
        .agg(stats_struct.alias("norm"))
        .filter(f"norm.n_peers >= {MIN_PEERS} OR level = 'overall'")
    )
    # Even a tiny broadcast allocates a full memory page, so all levels share one lookup table.
    keyed_stats = peer_stats.rows.selectExpr("level || ':' || peer_group", "norm")
    for level in peer_groups:
        lookup = broadcast_if_small(
            keyed_stats.toDF(level, f"{level}_norm"), peer_stats.count
        )
        join_key = concat(lit(f"{level}:"), level)
        providers = providers.withColumn(level, join_key).join(lookup, level, "left")
    with_peer_stats = providers.withColumn(
        "norm", coalesce(*(f"{level}_norm" for level in peer_groups))
    )

    z_scores = {name: _positive_z_score(name) for name in SIGNALS}
    score = sqrt(sum(z * z for z in z_scores.values()))
    named_z_scores = (
        struct(z.alias("z"), lit(name).alias("name")) for name, z in z_scores.items()
    )
    return with_peer_stats.select(
        "provider_id",
        "norm.peer_group",
        "norm.n_peers",
        *SIGNALS,
        score.alias("score"),
        when(score >= REVIEW_SCORE, greatest(*named_z_scores)["name"]).alias(
            "review_for"
        ),
    )


def _positive_z_score(signal: str) -> Column:
    """Return the signal's z-score against the peer statistics in `norm`, floored at 0."""
    stddev = greatest(f"norm.spread_{signal}", lit(MIN_SPREAD))
    return greatest((col(signal) - col(f"norm.mean_{signal}")) / stddev, lit(0.0))
