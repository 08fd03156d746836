"""Jobs that fit a model and write its predictions and evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from carewalk.models import provider_types
from carewalk.models.recommendations import Recommender, with_hits
from carewalk.operators.directory import provider_specialties
from carewalk.operators.edges import ENDPOINT_COLUMNS
from carewalk.operators.summaries import combine_summaries
from carewalk.scratch import materialize
from carewalk.sources import files
from carewalk.sources.tables import write_table

logger = logging.getLogger(__name__)

DEFAULT_SUGGESTIONS = 10


def predict_types(
    referrals: DataFrame,
    providers: DataFrame,
    taxonomy: DataFrame,
    output_path: str,
    metrics_path: str,
) -> DataFrame:
    """Write each provider's known and predicted type.

    Holdout accuracy and the majority-class baseline are written as JSON to `metrics_path`.
    """
    labels = provider_specialties(providers, taxonomy, "provider_type")
    predictions = write_table(
        provider_types.predict_types(referrals, labels), output_path
    ).rows
    _write_scorecard(
        "Type prediction", provider_types.compute_accuracy(predictions), metrics_path
    )
    return predictions


def recommend(
    referrals: DataFrame,
    holdout_referrals: DataFrame,
    output_path: str,
    metrics_path: str,
    k: int = DEFAULT_SUGGESTIONS,
) -> DataFrame:
    """Write `k` new destinations per referrer, flagging hits in the later `holdout_referrals`.

    Hit counts for the model and a popularity baseline are written as JSON to `metrics_path`.
    """
    recommender = Recommender(referrals, k)
    holdout = materialize(holdout_referrals.select(*ENDPOINT_COLUMNS).distinct()).rows
    recommendations = write_table(
        with_hits(recommender.by_network(), holdout), output_path
    ).rows
    # Only referrers in the holdout set can contribute baseline hits.
    baseline = with_hits(
        recommender.by_popularity(holdout.select("follower_id").distinct()), holdout
    )
    hit_counts = combine_summaries(
        recommendations.selectExpr(
            "count(*) AS n_suggestions", "count_if(is_hit) AS hits"
        ),
        baseline.selectExpr("count_if(is_hit) AS baseline_hits"),
    )
    _write_scorecard("Recommendations", hit_counts, metrics_path)
    return recommendations


def _write_scorecard(title: str, summary: DataFrame, metrics_path: str) -> None:
    metrics = summary.first().asDict()
    logger.info("%s: %s", title, metrics)
    files.write_record(summary.sparkSession, metrics_path, metrics)
