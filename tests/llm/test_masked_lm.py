import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from carewalk.llm.masked_lm import fit_masked_model, score_documents
from carewalk.llm.numerics import scatter_add_rows
from carewalk.llm.window_network import HuffmanTree, Trainer, WindowNetwork
from tests.support.compare import assert_same_rows, collect_rows

NETWORK = WindowNetwork(HuffmanTree.of(np.array([1, 9, 5, 5, 2, 1])), radius=2, width=3)
WEIGHTS = np.random.default_rng(0).normal(size=len(NETWORK.initial_weights()))


def test_token_probabilities_for_a_window_sum_to_one():
    log_probs = NETWORK.log_probabilities(
        WEIGHTS, np.tile([6, 1, 3, 0], (6, 1)), np.arange(6)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    windows = np.array([[6, 1, 3, 0], [1, 1, 2, 6], [4, 5, 2, 2]])
    tokens = np.array([0, 1, 1])
    gradient = np.zeros_like(WEIGHTS)
    sparse_gradients = Trainer(NETWORK, WEIGHTS, rate=0).slopes(windows, tokens)
    for layer, (rows, values) in zip(NETWORK.layers(gradient), sparse_gradients):
        scatter_add_rows(layer, rows, values)

    def log_likelihood(weights):
        return NETWORK.log_probabilities(weights, windows, tokens).sum()

    perturbations = np.eye(len(WEIGHTS)) * 1e-6
    expected = [
        (log_likelihood(WEIGHTS + h) - log_likelihood(WEIGHTS - h)) / 2e-6
        for h in perturbations
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_context_window_excludes_target_token_and_other_documents():
    padded, positions = NETWORK.pad(np.array([1, 2, 3]), np.array([2, 0, 1]))
    assert NETWORK.windows(padded, positions).tolist() == [
        [6, 6, 2, 6],
        [6, 1, 6, 6],
        [6, 6, 6, 6],
    ]


@pytest.mark.parametrize("n_common", [1, 100])
def test_untrained_model_predicts_unigram_frequencies_including_rare_tokens(
    docs, n_common
):
    model = fit_masked_model(docs(["a A a b", "b c d", None]), n_common, epochs=0)
    input_df = docs(["a b b", "unseen", "", None]).withColumn("n_tokens", lit("old"))
    scored_df = score_documents(input_df, model)
    rounded_df = scored_df.select(
        "n_tokens", F.round("log_likelihood", 5), isnull("pseudo_perplexity")
    )
    log_probs = [round(math.log(prob), 5) for prob in (3 / 8 * 2 / 8 * 2 / 8, 1 / 8)]
    assert_same_rows(
        rounded_df,
        [(3, log_probs[0], False), (1, log_probs[1], False), *[(0, 0.0, True)] * 2],
    )


def test_predictions_use_left_and_right_context(docs):
    def make_paired_tokens(seed):
        numbers = random.Random(seed).choices(range(12), k=400)
        return [
            token for number in numbers for token in (f"open{number}", f"close{number}")
        ]

    train_df = docs(
        [" ".join(make_paired_tokens(seed)) for seed in range(120)]
    ).repartition(3)
    model = fit_masked_model(train_df, mask_rate=1.0, epochs=2)
    held_out = make_paired_tokens("new")
    texts = [
        " ".join(held_out),
        " ".join(random.Random(0).sample(held_out, len(held_out))),
    ]
    scored_df = score_documents(docs(texts), model).orderBy("doc_id")
    (ordered_perplexity,), (shuffled_perplexity,) = collect_rows(
        scored_df.select("pseudo_perplexity")
    )
    # With one-sided context, every other token is a 1-in-12 guess, giving perplexity sqrt(12).
    assert ordered_perplexity < 1.5 and shuffled_perplexity > 24
