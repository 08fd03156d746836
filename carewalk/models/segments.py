"""Provider segmentation using k-means on incoming and outgoing referral volume."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
)

from carewalk.scratch import materialize

logger = logging.getLogger(__name__)

ACTIVITY_FEATURES = ["rows_in", "rows_out", "patients_in", "patients_out"]
# Convergence tolerance for centroid movement, in standard deviations.
TOLERANCE = 0.01


def compute_activity_features(referrals: DataFrame) -> DataFrame:
    """Compute log1p of each provider's row count and total positive quantity in each direction."""
    patients = "greatest(qty_referred, 0)"
    unpivoted = referrals.selectExpr(
        f"stack(2, user_id, 1, 0, {patients}, 0, follower_id, 0, 1, 0, {patients})"
    ).toDF("provider_id", *ACTIVITY_FEATURES)
    log_totals = (log1p(F.sum(name)).alias(name) for name in ACTIVITY_FEATURES)
    return (
        unpivoted.filter("provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(*log_totals)
    )


def segment_providers(
    referrals: DataFrame, k: int, seed: int = 1, max_steps: int = 300
) -> DataFrame:
    """Assign each provider a `segment`, numbered from 0 in order of increasing activity.

    Runs k-means until convergence, and logs a warning if it reaches `max_steps` first.
    """
    features = materialize(
        compute_activity_features(referrals),
        **{f"mean_{name}": avg(name) for name in ACTIVITY_FEATURES},
        **{f"spread_{name}": stddev_pop(name) for name in ACTIVITY_FEATURES},
    )
    stats = features.metrics
    if not any(stats[f"spread_{name}"] for name in ACTIVITY_FEATURES):
        # k-means needs at least two distinct points.
        return features.rows.select("provider_id", lit(0).alias("segment"))

    standardised = [
        (col(name) - stats[f"mean_{name}"]) / (stats[f"spread_{name}"] or 1.0)
        for name in ACTIVITY_FEATURES
    ]
    points = features.rows.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(k=k, seed=seed, maxIter=max_steps, tol=TOLERANCE).fit(points)
    if model.summary.numIter < max_steps:
        logger.info("Segments: converged after %d steps", model.summary.numIter)
    else:
        logger.warning("Segments: stopped at the limit of %d steps", max_steps)

    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = array_position(lit(clusters_by_activity), col("prediction")) - 1
    return model.transform(points).select(
        "provider_id", segment.cast("int").alias("segment")
    )
