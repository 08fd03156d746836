"""Tests for secret scanning. All credentials are synthetic."""

import itertools
import math
import random

import pytest
from pyspark.sql.functions import lit

from carewalk.llm.format_grammar import infer_format, build_generic_format
from carewalk.llm.secret_scan import find_secrets, fit_secret_model, label_by_patterns
from tests.llm.corpora import random_access_key, random_hex_key, random_text
from tests.support.compare import collect_rows

EXAMPLE_SCHEMA = "label string, value string"


def test_state_merging_recovers_generating_automaton():
    rng = random.Random(1)
    repeats = [
        next(n for n in itertools.count(1) if rng.random() < 0.4) for _ in range(2000)
    ]
    automaton = infer_format("x-" + "a1" * n for n in repeats)
    assert len(automaton.arcs) == 5
    assert automaton.log_likelihood("x-" + "a1" * 40) == pytest.approx(
        math.log(0.6**39 * 0.4), 0.1
    )
    assert automaton.log_likelihood("x-1a") == -math.inf


def test_infers_literal_prefix_and_looping_body():
    automaton = infer_format(random_access_key(seed, "ZZTOP") for seed in range(300))
    match_score, mismatch_score = (
        automaton.log_likelihood(random_access_key("new", p))
        for p in ("ZZTOP", "ZZTIP")
    )
    assert len(automaton.arcs) <= 10 and match_score > mismatch_score + 8


@pytest.mark.parametrize(
    "examples", [[], ["", "ünknown"], [random_hex_key(n, 30) for n in range(50)]]
)
def test_transition_probabilities_sum_to_one_per_state(examples):
    for arcs in infer_format(examples).arcs + build_generic_format().arcs:
        assert sum(
            math.exp(log_prob) for log_prob, _ in arcs.values()
        ) == pytest.approx(1)


def test_detects_bare_credentials_using_format_learned_from_assignments(docs):
    corpus = [
        f"{random_text(n, 80, 'de')} password={random_hex_key(n, 18)}"
        for n in range(100)
    ]
    model = fit_secret_model(label_by_patterns(docs(corpus)))

    secret_texts = [
        f"log in with {random_hex_key(f'new {n}', 18)}." for n in range(100)
    ]
    benign_text = (
        "4734663219866878 internationalisation state-of-the-art www.example.com/en/1234"
    )
    result_df = find_secrets(
        docs([*secret_texts, f"{benign_text} {random_text('new', 5000, 'de')}"]), model
    )
    *secret_rows, benign_row = collect_rows(
        result_df.select("secrets.kind", "secrets.resembles", "redacted")
    )
    assert secret_rows.count((["learned"], ["assign"], "log in with [REDACTED].")) >= 90
    assert benign_row[0] == []


def test_learns_format_from_labelled_examples(docs, frame):
    examples = [("vendor", random_access_key(n, "vk_")) for n in range(60)] + [
        (None, "x"),
        ("y", None),
    ]
    model = fit_secret_model(frame(examples, EXAMPLE_SCHEMA))
    (secret,) = (
        find_secrets(docs([f"😀 {random_access_key('new', 'vk_')}"]), model)
        .first()
        .secrets
    )
    assert secret[:4] == ("learned", 2, 21, "vendor")


def test_detects_short_credentials_when_min_length_is_lowered(docs, frame):
    examples_df = frame(
        [("pin", f"pin_{random_hex_key(n, 8)}") for n in range(200)], EXAMPLE_SCHEMA
    )
    input_df = docs([f"use pin_{random_hex_key('new', 8)} afterwards"])
    model = fit_secret_model(examples_df)
    untrained_model = fit_secret_model(examples_df, max_length=11)
    assert (
        find_secrets(input_df, model, min_length=8).first().redacted
        == "use [REDACTED] afterwards"
    )
    assert not find_secrets(input_df, model).first().secrets
    assert not find_secrets(input_df, untrained_model, min_length=8).first().secrets


def test_redacts_overlapping_findings_once_without_training_examples(docs, frame):
    texts = [
        f"a token: {random_hex_key(1, 30)}, {random_access_key(1)} b",
        "token=short",
        None,
    ]
    input_df = docs(texts).withColumn("secrets", lit(1))
    result_df = find_secrets(input_df, fit_secret_model(frame([], EXAMPLE_SCHEMA)))
    assert collect_rows(result_df.select("secrets.kind", "redacted")) == [
        (["assign", "hex", "access"], "a [REDACTED], [REDACTED] b"),
        ([], "token=short"),
        ([], None),
    ]


def test_redacted_text_can_be_rescanned(docs, frame):
    model = fit_secret_model(frame([], EXAMPLE_SCHEMA))
    scanned_df = find_secrets(docs([f"a {random_access_key(1)}", "clean", None]), model)
    rescanned_df = find_secrets(scanned_df, model, text_col="redacted")
    assert collect_rows(rescanned_df.select("redacted")) == [
        ("a [REDACTED]",),
        ("clean",),
        (None,),
    ]
