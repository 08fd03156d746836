"""Tests for quality classification and language identification on labelled synthetic texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from carewalk.llm import queries
from carewalk.llm.language import add_language, fit_language_model, has_letter, subwords
from carewalk.llm.numerics import fit_temperature, sigmoid
from carewalk.llm.quality import add_quality, fit_network, fit_quality_model
from carewalk.llm.random_indexing import fit_word_vectors
from tests.llm.corpora import SYLLABLES, random_text, write_corpus
from tests.support.compare import assert_same_rows, collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def make_clean_or_junk_text(doc_id):
    """Generate clean text for even ids and symbol-heavy or repetitive text for odd ids."""
    words = random_text(doc_id, 80).split()
    junk_variants = {1: [f"{word}$$$" for word in words], 3: np.repeat(words[:20], 4)}
    return " ".join(junk_variants.get(doc_id % 4, words))


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning(docs):
    corpus = docs(["the cat purrs", "the kitten purrs", "an engine roars", None])
    first, second = (
        fit_word_vectors(corpus.repartition(n), n_slots=1024) for n in (1, 3)
    )
    cat, kitten, engine, unseen = first.pool([b"cat", b"kitten", b"engine", b"zebra"])[
        :, :64
    ]
    assert np.array_equal(first.vectors, second.vectors)
    assert cat @ kitten > 0.99 and cat @ engine < 0.3 and not unseen.any()


def test_pooling_does_not_truncate_long_text(docs):
    vectors = fit_word_vectors(docs(["a b c d"]), n_slots=1024)
    a, d, combined = vectors.pool([b"a", b"d", b"a " * 9000 + b"d " * 1000])
    assert combined[:64] == pytest.approx(0.9 * a[:64] + 0.1 * d[:64], abs=1e-3)
    assert combined[-2] == pytest.approx(9998 / 10_000)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    overconfident_logits = np.column_stack([np.zeros(20_000), 3 * logits])
    assert fit_temperature(overconfident_logits, labels) == pytest.approx(3, rel=0.1)


def test_network_is_calibrated_on_noisy_xor_labels():
    rng = np.random.default_rng(2)
    features = rng.choice([-1.0, 1.0], (4000, 2))
    true_probs = np.where(features[:, 0] == features[:, 1], 0.8, 0.2)
    network = fit_network(features, (rng.random(4000) < true_probs).astype(int))
    assert network.probabilities(features) == pytest.approx(true_probs, abs=0.06)


def test_quality_model_classifies_held_out_texts(docs, frame):
    corpus = docs([make_clean_or_junk_text(n) for n in range(240)]).withColumn(
        "label", lit("clashing")
    )
    labels = frame([(n, 1 - n % 2) for n in range(200)], "doc_id bigint, quality int")
    model = fit_quality_model(corpus, labels, fit_word_vectors(corpus), max_rows=160)
    scored = add_quality(corpus.filter("doc_id >= 200"), model).select(
        "doc_id", "quality_score"
    )
    assert all(round(score) == 1 - doc_id % 2 for doc_id, score in collect_rows(scored))


def test_subwords_respect_word_boundaries_and_ignore_case_digits_and_punctuation():
    expected = [*subwords(b"b"), *subwords("éa".encode())]
    assert sorted(subwords("Éa, 12 b!".encode())) == sorted(expected)
    assert len(subwords(b"ab")) == 8 and not has_letter("12 … 😀".encode())


def test_identifies_known_languages_and_rejects_unknown_script(docs, frame):
    languages = [*SYLLABLES] * 40 + ["en"] * 400
    train_df = frame(
        [(n, random_text(n, 40, lang), lang) for n, lang in enumerate(languages)],
        LABELLED_SCHEMA,
    )
    model = fit_language_model(train_df, max_rows=120)

    mostly_french = f"{random_text(1, 2000)} {random_text(2, 20_000, 'fr')}"
    texts = [
        *(random_text("new", 6, lang) for lang in SYLLABLES),
        mostly_french,
        "1 + 2",
        None,
    ]
    input_df = docs([*texts, "совсем другой язык и другие буквы"]).withColumn(
        "lang_pred", lit(0)
    )
    *predictions, unknown_script = collect_rows(
        add_language(input_df, model).select("lang_pred", "lang_rejected")
    )
    assert predictions == [
        *((lang, False) for lang in [*SYLLABLES, "fr"]),
        *[("und", True)] * 2,
    ]
    assert unknown_script[1]


def test_model_without_training_data_rejects_only_texts_without_letters(docs, frame):
    model = fit_language_model(
        frame([(1, "unlabelled", None), (2, "123", "en")], LABELLED_SCHEMA)
    )
    predictions = add_language(docs(["word", "1"]), model).drop("doc_id", "text")
    assert collect_rows(predictions) == [("und", 0.0, False), ("und", 0.0, True)]


@pytest.mark.parametrize(
    ("query", "n_folds", "fold"),
    [(queries.quality_scores, 5, 0), (queries.languages, 4, 2)],
)
def test_held_out_labels_do_not_leak(spark, tmp_path_factory, query, n_folds, fold):
    def run_query(flip_labels):
        flip_mask = [
            flip_labels and zlib.crc32(b"%d" % n) % n_folds == fold for n in range(40)
        ]
        languages = ["xx" if flip else "abc"[n % 3] for n, flip in enumerate(flip_mask)]
        tables = {
            "documents": [
                (n, make_clean_or_junk_text(n), lang, lang, 0)
                for n, lang in enumerate(languages)
            ],
            "labels": [(n, (n + flip) % 2, 0) for n, flip in enumerate(flip_mask)],
        }
        return collect_rows(
            query(spark, write_corpus(tmp_path_factory.mktemp("folds"), tables).folder)
        )

    assert_same_rows(run_query(flip_labels=True), run_query(flip_labels=False))
