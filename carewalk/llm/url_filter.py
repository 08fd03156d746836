"""URL classification by host and path rules, falling back to gradient-boosted trees.

The trees use a URL's lexical features and the block rates of labelled URLs with the same suffixes.
These rates are computed over all labelled URLs; only the trees are fitted on a sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from carewalk.llm import samples, urls
from carewalk.llm.batches import as_matrix, temp_column_name
from carewalk.llm.boosting import BoostedTrees, fit_trees
from carewalk.llm.urls import Rule
from carewalk.operators.skew import lookup_join
from carewalk.scratch import ScratchTable, materialize

# Limits target leakage: the rate of a rarer suffix would mostly reflect the URL's own label.
MIN_SUFFIX_URLS = 10


@dataclass(frozen=True)
class SuffixRates:
    """Block rates per `suffix`, with the `overall` rate as the fallback for unknown suffixes."""

    table: ScratchTable
    overall: float

    def add_features(
        self, pages: DataFrame, url_col: str, output_col: str
    ) -> tuple[DataFrame, int]:
        """Return `pages` with a feature array in `output_col`, and the number of features."""
        url, rate_cols = col(url_col), []
        for kind, suffix in urls.suffix_keys(url).items():
            join_key, rate_col = temp_column_name(), temp_column_name()
            rates = (
                self.table.rows.filter(col("kind") == kind)
                .drop("kind")
                .toDF(join_key, rate_col)
            )
            keyed = pages.withColumn(join_key, suffix)
            pages = lookup_join(keyed, rates, self.table.count, join_key, "left").drop(
                join_key
            )
            rate_cols.append(rate_col)
        features = [
            *(
                feature.cast("double")
                for feature in urls.lexical_features(url).values()
            ),
            *(coalesce(rate_col, lit(self.overall)) for rate_col in rate_cols),
        ]
        return pages.withColumn(output_col, array(*features)).drop(*rate_cols), len(
            features
        )


@dataclass(frozen=True)
class UrlModel:
    """The fitted URL classifier returned by `fit_url_model`."""

    rates: SuffixRates
    trees: BoostedTrees


def label_by_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Return (`url`, `blocked`) for URLs that match a rule, as a substitute for manual labels."""
    url = col(url_col)
    verdict = urls.match_longest_rule(
        urls.extract_host(url), urls.extract_path(url), rules
    )["verdict"]
    return pages.select(
        url.alias("url"), (verdict == "block").alias("blocked")
    ).dropna()


def fit_url_model(labelled: DataFrame, max_rows: int = 50_000) -> UrlModel:
    """Fit a model on (`url`, `blocked`) rows, training the trees on at most `max_rows` of them.

    Duplicate rows and rows containing nulls are dropped.
    """
    block_rate = avg(col("blocked").cast("double"))
    examples = materialize(
        labelled.select("url", col("blocked").cast("boolean")).dropna().distinct(),
        overall=coalesce(block_rate, lit(0.5)),
    )
    suffixes = [
        struct(lit(kind).alias("kind"), suffix.alias("suffix"))
        for kind, suffix in urls.suffix_keys(col("url")).items()
    ]
    suffix_stats = (
        examples.rows.select("blocked", inline(array(*suffixes)))
        .groupBy("kind", "suffix")
        .agg(block_rate.alias("rate"), count("*").alias("n_urls"))
        .filter(col("n_urls") >= MIN_SUFFIX_URLS)
    )
    rates = SuffixRates(
        materialize(suffix_stats.drop("n_urls")), examples.metrics["overall"]
    )

    sample = examples.replace(samples.uniform_sample(examples.rows, "url", max_rows))
    features_df, n_features = rates.add_features(sample.rows, "url", "features")
    table = features_df.toArrow().sort_by(
        [("url", "ascending"), ("blocked", "ascending")]
    )
    sample.drop()
    trees = fit_trees(
        as_matrix(table["features"], n_features), table["blocked"].to_numpy()
    )
    return UrlModel(rates, trees)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` or null, the model's `block_score` and a `verdict`.

    A matching rule takes precedence. Otherwise the verdict is "block" if the score exceeds
    `threshold` and "allow" if not. A null URL is treated as empty. A model fitted on no labelled
    rows allows everything.
    """
    features_col = temp_column_name()
    trees = model.trees
    features_df, n_features = model.rates.add_features(pages, url_col, features_col)

    @arrow_udf("double")
    def block_score(rows: pa.Array) -> pa.Array:
        return pa.array(trees.probabilities(as_matrix(rows, n_features)))

    url = col(url_col)
    rule_match = urls.match_longest_rule(col("host"), col("path"), rules)
    prediction = when(col("block_score") > threshold, "block").otherwise("allow")
    url_parts = {"host": urls.extract_host(url), "path": urls.extract_path(url)}
    return (
        features_df.withColumns(url_parts | {"block_score": block_score(features_col)})
        .withColumns(
            {
                "rule": rule_match["rule"],
                "verdict": coalesce(rule_match["verdict"], prediction),
            }
        )
        .drop(features_col)
    )
