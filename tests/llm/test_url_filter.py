"""Tests for URL filtering. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from carewalk.llm.boosting import fit_trees
from carewalk.llm.url_filter import fit_url_model, classify_urls
from carewalk.llm.urls import Rule, lexical_features, suffix_keys
from tests.llm.corpora import random_hex_key, random_text
from tests.support.compare import assert_same_rows, collect_rows

LABELLED_SCHEMA = "url string, blocked int"


def labelled_urls(seeds):
    """Yield (url, blocked) pairs. Blocked URLs have a random host, many parameters or a .zip TLD."""
    for seed in seeds:
        name = random_text(seed, 1)
        yield f"https://{name}.org/{name}", 0
        yield f"https://{name}.com/news/{seed}?page=2", 0
        yield f"https://{name}.zip/{name}", 1
        yield f"https://{random_hex_key(seed, 14)}.com/{name}", 1
        yield f"https://{name}.com/news/{seed}?a&b&c", 1


def test_features_match_hand_computed_values(spark):
    def extract_features(url, feature_fn):
        return (
            spark.range(1)
            .withColumns(feature_fn(lit(url).cast("string")))
            .first()
            .asDict()
        )

    url = "http://a-1.B.org/x/y.Html?utm_a=1&b#c?d"
    counts = {
        "length": 39,
        "host_depth": 3,
        "path_depth": 2,
        "parameters": 2,
        "host_hyphens": 1,
    }
    assert (
        extract_features(url, lexical_features).items()
        >= (counts | {"digit_ratio": 2 / 39}).items()
    )
    assert [*extract_features(url, suffix_keys).values()][1:] == [
        "org",
        "b.org",
        "html",
        "x",
    ]
    assert extract_features("aab😀", lexical_features)["entropy"] == pytest.approx(1.5)
    assert set(extract_features(None, lexical_features).values()) == {0}


def test_trees_learn_two_feature_interaction():
    features = np.random.default_rng(1).random((3000, 5))
    labels = (features[:, 0] > 0.3) ^ (features[:, 3] > 0.6)
    predicted = (
        fit_trees(features[:2000], labels[:2000]).probabilities(features[2000:]) > 0.5
    )
    assert (predicted == labels[2000:]).mean() > 0.95


def test_model_fit_on_bounded_sample_classifies_held_out_urls(frame):
    model = fit_url_model(
        frame([*labelled_urls(range(150)), (None, 1)], LABELLED_SCHEMA), max_rows=400
    )
    result_df = classify_urls(
        frame([*labelled_urls(range(150, 190))], LABELLED_SCHEMA), model
    )
    assert (
        collect_rows(
            result_df.selectExpr("avg(int(blocked = int(verdict = 'block')))")
        )[0][0]
        > 0.97
    )


def test_rules_take_precedence_and_other_columns_pass_through(frame, as_if_large):
    rules = [Rule("block", "org"), Rule("allow", "a.org", "/ok")]
    pages_df = frame(
        [["x://a.org/ok"], ["x://a.org/no"], ["x://b.net/"], [None]], "url string"
    )
    extra_cols = {"host": lit(1), "verdict": lit(2), "a.b": create_map(lit(1), lit(2))}
    result_df = classify_urls(
        pages_df.withColumns(extra_cols),
        fit_url_model(frame([], LABELLED_SCHEMA)),
        rules,
    )
    assert result_df.columns == [
        "url",
        "host",
        "verdict",
        "a.b",
        "path",
        "block_score",
        "rule",
    ]
    assert_same_rows(
        result_df.select("host", "rule", "verdict"),
        [
            ("a.org", "a.org/ok", "allow"),
            ("a.org", "org/", "block"),
            ("b.net", None, "allow"),
            ("", None, "allow"),
        ],
    )
