import itertools
import random

import pytest
from pyspark.sql.functions import array_distinct, inline, lit

from carewalk.llm import license_scan
from carewalk.llm.license_scan import scan_licenses
from tests.llm.corpora import random_text
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan


def brute_force_matches(text, templates, threshold):
    """Yield matches by checking the bigram containment of every template in every block."""
    bigrams = list(itertools.pairwise([*text.split(), None]))
    stride = max(len(template.split()) - 1 for _, template in templates)
    for start in range(0, max(len(bigrams) - stride, 1), stride):
        for label, template in templates:
            template_bigrams = set(itertools.pairwise(template.split()))
            containment = len(
                template_bigrams.intersection(bigrams[start : start + 2 * stride])
            ) / len(template_bigrams)
            if containment >= threshold:
                yield start, label, containment


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_do_not_drop_matches(docs, threshold):
    rng = random.Random(5)

    def random_words(min_words, max_words):
        return " ".join(rng.choices("aaabbcde", k=rng.randint(min_words, max_words)))

    templates = [(f"t{n}", random_words(2, 11)) for n in range(12)]
    texts = [random_words(0, 70) for _ in range(60)]
    result_df = scan_licenses(docs(texts), templates, [], threshold)
    expected = [
        (n, *m)
        for n, t in enumerate(texts)
        for m in brute_force_matches(t, templates, threshold)
    ]
    assert len(expected) > 50
    assert_same_rows(result_df.select("doc_id", inline("matches")), expected)


def test_detects_notice_at_any_offset_and_ignores_scattered_words(docs):
    reworded = (
        "This source code form is subject to\nthe terms of a Mozilla Public License."
    )
    texts = [
        f"{random_text(1, offset)} {reworded} {random_text(2, 80)}"
        for offset in range(70)
    ]
    texts += [
        "rights for all, seats reserved",
        "Licensed under the Apache License Version 2.0 mit",
    ]
    input_df = docs(texts).withColumns({"row": lit(0), "words": lit("")})
    labels_df = scan_licenses(input_df).select(
        "doc_id", array_distinct("matches.label")
    )
    assert_same_rows(labels_df, enumerate([["mpl"]] * 70 + [[], ["apache"]]))


def test_scan_runs_entirely_in_the_jvm(docs, monkeypatch):
    plans, materialize = [], license_scan.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(license_scan, "materialize", materialize_spy)
    plans.append(get_physical_plan(scan_licenses(docs(["All rights reserved."]))))
    assert [
        name for name in ("Python", "Arrow", "Pandas", "RDD") if name in "".join(plans)
    ] == []


@pytest.mark.parametrize("wrong", [{"templates": [("x", "word")]}, {"threshold": 0}])
def test_rejects_invalid_settings(docs, wrong):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(docs(["text"]), **wrong)
