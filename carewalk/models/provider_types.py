"""Predict a provider's type from the types of its incoming and outgoing referral partners.

The model is multinomial naive Bayes over signals such as "refers to a laboratory". Providers
are split into cross-validation folds, and each fold's model is trained only on edges with neither
endpoint in that fold. A label therefore cannot leak into its own prediction, even as a partner's
feature, so the accuracy over all labelled providers is a held-out estimate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from carewalk.operators import edges
from carewalk.operators.ordering import top_k_rows_per_group
from carewalk.operators.skew import lookup_join
from carewalk.scratch import materialize

DEFAULT_FOLDS = 5

# The signals an edge gives its source and destination. Every provider also has the empty signal.
_REFERS_TO = "'>' || dst_known_type"
_REFERRED_BY = "'<' || src_known_type"


def predict_types(
    referrals: DataFrame, types: DataFrame, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return each provider's `predicted_type` and its `known_type` from `types` (id, type)."""
    if folds < 2:
        raise ValueError(f"folds must be at least 2, not {folds}.")
    nodes = materialize(
        edges.provider_ids(referrals)
        .join(types.toDF("provider_id", "known_type"), "provider_id", "left")
        .withColumn("fold", pmod(xxhash64("provider_id"), lit(folds)))
    )
    links = materialize(
        edges.join_endpoints_by_size(edges.directed_pairs(referrals), nodes)
    ).rows
    model = materialize(_fit_naive_bayes(nodes.rows, links, folds))

    unpivot_sql = (
        f"stack(2, src, src_fold, {_REFERS_TO}, 1, dst, dst_fold, {_REFERRED_BY}, 1)"
    )
    # The window leaves these rows partitioned by provider, so scoring needs no further shuffles.
    signals = (
        nodes.rows.selectExpr("provider_id", "fold", "'' AS signal", "0 AS n")
        .union(links.selectExpr(unpivot_sql).dropna())
        .groupBy("provider_id", "fold", "signal")
        .agg(F.sum("n").alias("n"))
        .withColumn("n_all", F.sum("n").over(Window.partitionBy("provider_id")))
    )
    # Round so that equal scores tie regardless of floating-point summation order.
    score = expr("round(max(prior + n_all * unseen) + sum(n * evidence), 9) AS score")
    predictions = (
        lookup_join(signals, model.rows, model.count, ["fold", "signal"])
        .groupBy("provider_id", "type")
        .agg(score)
        .groupBy("provider_id")
        .agg(expr("min(struct(-score, type)).type AS predicted_type"))
    )
    return nodes.rows.drop("fold").join(predictions, "provider_id", "left")


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labelled providers and the majority-class baseline."""
    per_type = (
        predictions.filter("known_type IS NOT NULL")
        .groupBy("known_type")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(known_type = predicted_type) AS n_right"),
        )
    )
    return per_type.selectExpr(
        "zeroifnull(sum(n)) AS n_labelled",
        "sum(n_right) / sum(n) AS held_out_accuracy",
        "max(n) / sum(n) AS most_common_share",
    )


def _fit_naive_bayes(nodes: DataFrame, links: DataFrame, folds: int) -> DataFrame:
    """Fit log weights with add-one smoothing, one row per `fold`, `type` and observed `signal`.

    `prior` is the type's log prior, `unseen` is the log likelihood of a signal never observed with
    that type, and `evidence` is what this signal adds to `unseen`. A provider is therefore scored
    only for types observed with one of its signals. The empty signal makes each fold's majority
    class a candidate for every provider.
    """
    exploded_folds = explode(sequence(lit(0), lit(folds - 1))).alias("fold")
    class_counts = (
        nodes.dropna()
        .groupBy(col("known_type").alias("type"), col("fold").alias("own_fold"))
        .count()
        .select("*", exploded_folds)
        .groupBy("fold", "type")
        .agg(expr("sum(if(fold = own_fold, NULL, count)) AS size"))
        .withColumn("n_signals", 2 * count("size").over(Window.partitionBy("fold")))
    )
    unpivot_sql = (
        f"stack(2, src_known_type, {_REFERS_TO}, dst_known_type, {_REFERRED_BY})"
    )
    signal_counts = (
        links.dropna()
        .groupBy("src_fold", "dst_fold", "src_known_type", "dst_known_type")
        .count()
        .select("*", exploded_folds)
        .filter("fold NOT IN (src_fold, dst_fold)")
        .selectExpr("fold", f"{unpivot_sql} AS (type, signal)", "count")
        .groupBy("fold", "type", "signal")
        .agg(F.sum("count").alias("count"))
    )
    majority_classes = top_k_rows_per_group(
        class_counts, ["fold"], [desc("size"), "type"], 1
    )
    return (
        signal_counts.union(majority_classes.selectExpr("fold", "type", "''", "0"))
        .withColumn("total", F.sum("count").over(Window.partitionBy("fold", "type")))
        .join(class_counts, ["fold", "type"])
        .selectExpr(
            "fold",
            "signal",
            "type",
            "zeroifnull(ln(size)) AS prior",
            "-ln(greatest(total + n_signals, 1)) AS unseen",
            "ln(count + 1) AS evidence",
        )
    )
