"""Language identification by averaged subword embeddings (Joulin et al., EACL 2017).

A text is represented by the mean embedding of its hashed character n-grams, and a linear softmax
classifier predicts its language. The temperature and rejection threshold are calibrated on
held-out examples.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carewalk.llm import samples
from carewalk.llm.batches import annotate, as_matrix, split_text_chunks
from carewalk.llm.numerics import (
    scatter_add_rows,
    fit_temperature,
    calibration_mask,
    softmax,
)

UNDETERMINED = "und"

# Bounds on the calibrated threshold: predictions below the lower bound are always rejected, and
# those at or above the upper bound are always accepted.
THRESHOLD_RANGE = (0.5, 0.8)

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS, _WIDTH = 17, 16
_STEPS = 2000
_BATCH = 64
_SUBWORDS_PER_STEP = 24
_RATE = 0.5
# Logits are halved for a text with this many subwords; the scale approaches 1 for long texts.
_HALF_EVIDENCE = 24
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    b if b > 0x7F or chr(b).isalpha() else ord(" ") for b in range(256)
)
# A block of this many embeddings fits in the CPU cache, and its memory is reused between blocks.
_POOLING_BLOCK = 2**12


def has_letter(text: bytes) -> bool:
    """Return whether the text contains a letter in any script."""
    return any(
        any(map(str.isalpha, chunk.decode())) for chunk in split_text_chunks(text)
    )


def subwords(text: bytes) -> np.ndarray:
    """Return the hash buckets of the character n-grams of each space-padded word."""
    lower = text.decode().lower()
    padded = b" ".join([b"", *lower.encode().translate(_LETTERS_ONLY).split(), b""])
    code_points = np.frombuffer(padded.decode().encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")

    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = [hashes[in_word]]
    is_single_word = np.ones(len(code_points) - 1, bool)
    for offset in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes[is_single_word])
        is_single_word = is_single_word[:-1] & in_word[offset:-1]
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier trained by `fit_language_model`."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    threshold: float = THRESHOLD_RANGE[0]

    def logits(
        self, bucket_chunks: Iterable[np.ndarray], n_subwords: int | None = None
    ) -> np.ndarray:
        """Compute logits from all of a text's subwords, or an even sample of its `n_subwords`."""
        embedding_sum, n_seen = 0, 0
        for buckets in bucket_chunks:
            n_seen += len(buckets)
            for start in range(0, len(buckets), _POOLING_BLOCK):
                block = buckets[start : start + _POOLING_BLOCK]
                embedding_sum += np.einsum("ij->j", self.embeddings.take(block, axis=0))
        length_scale = 1 / (1 + _HALF_EVIDENCE / (n_subwords or n_seen))
        return embedding_sum @ self.output * (length_scale / n_seen / self.temperature)

    def identify(self, text: bytes) -> tuple[str, float, bool]:
        """Return the predicted language, its probability, and whether the text is rejected."""
        if not (self.languages and has_letter(text)):
            return UNDETERMINED, 0.0, not has_letter(text)
        probabilities = softmax(self.logits(map(subwords, split_text_chunks(text))))
        confidence = float(probabilities.max())
        return (
            self.languages[probabilities.argmax()],
            confidence,
            confidence < self.threshold,
        )


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 12_000,
    false_rejection_rate: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    subwords_per_row: int = 256,
) -> LanguageModel:
    """Train a classifier on at most `max_rows` labelled documents, balanced across languages.

    Each document is represented by `subwords_per_row` subwords, sampled evenly across its text.
    The threshold is the `false_rejection_rate` quantile of the confidence of correct predictions,
    clipped to `THRESHOLD_RANGE`. Rows with a null id, a null label or no letters are skipped, and
    duplicate rows count once.
    """
    labels = docs.select(
        col(id_col).alias("id"), col(label_col).cast("string").alias("label")
    )
    sample = samples.balanced_sample(labels.dropna(), "id", "label", max_rows)

    def extract_features(texts: list[bytes]) -> Iterator[tuple]:
        return (_sample_subwords(text, subwords_per_row) for text in texts)

    texts = samples.join_labelled_texts(docs, sample, id_col, text_col)
    features = annotate(
        texts, "text", extract_features, "n_subwords long, buckets array<int>"
    )
    table = samples.collect_examples(
        features.filter("n_subwords > 0").drop("text"), max_rows
    )
    languages, classes = np.unique(table["label"].to_numpy(), return_inverse=True)
    buckets = as_matrix(table["buckets"], subwords_per_row)

    is_holdout = calibration_mask(len(classes))
    model = _train_sgd(languages.tolist(), buckets[~is_holdout], classes[~is_holdout])
    if not is_holdout.any():
        return model
    holdout = zip(buckets[is_holdout], table["n_subwords"].to_numpy()[is_holdout])
    logits = np.array(
        [model.logits([sampled], n_subwords) for sampled, n_subwords in holdout]
    )
    return _calibrate_model(model, logits, classes[is_holdout], false_rejection_rate)


def add_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `lang_score`, and `lang_rejected`.

    Texts with no letters are labelled "und" with score 0 and rejected. A model trained on no
    examples labels all other texts "und" too, but does not reject them.
    """

    def predict_batch(texts: list[bytes]) -> Iterator[tuple]:
        return map(model.identify, texts)

    schema = "lang_pred string, lang_score double, lang_rejected boolean"
    return annotate(docs, text_col, predict_batch, schema)


def _sample_subwords(text: bytes, size: int) -> tuple[int, np.ndarray | None]:
    """Return the subword count and `size` evenly spaced subwords, or (0, None) if no letters."""
    if not has_letter(text):
        return 0, None
    n_subwords = sum(len(subwords(chunk)) for chunk in split_text_chunks(text))
    indices = np.arange(size) * n_subwords // size
    sampled = []
    for buckets in map(subwords, split_text_chunks(text)):
        sampled.append(buckets[indices[(indices >= 0) & (indices < len(buckets))]])
        indices -= len(buckets)
    return n_subwords, np.concatenate(sampled).astype(np.int32)


def _train_sgd(
    languages: list[str], buckets: np.ndarray, classes: np.ndarray
) -> LanguageModel:
    """Train with mini-batch SGD. Each step samples a few subwords per text to mimic short texts."""
    rng = np.random.default_rng(0)
    # Unseen subwords keep a zero embedding, so they do not favour any language.
    embeddings = np.zeros((2**_BUCKET_BITS, _WIDTH), np.float32)
    output_weights = rng.normal(0, _WIDTH**-0.5, (_WIDTH, len(languages)))
    for learning_rate in np.linspace(_RATE, 0, _STEPS if len(classes) else 0):
        batch = rng.integers(len(classes), size=_BATCH)
        indices = rng.integers(buckets.shape[1], size=(_BATCH, _SUBWORDS_PER_STEP))
        sampled = buckets[batch[:, None], indices]
        means = embeddings[sampled].mean(axis=1)
        residuals = -softmax(means @ output_weights)
        residuals[np.arange(_BATCH), classes[batch]] += 1
        updates = residuals @ output_weights.T * (learning_rate / _SUBWORDS_PER_STEP)
        scatter_add_rows(
            embeddings, sampled.ravel(), np.repeat(updates, _SUBWORDS_PER_STEP, axis=0)
        )
        output_weights += means.T @ residuals * (learning_rate / _BATCH)
    return LanguageModel(languages, embeddings, output_weights)


def _calibrate_model(
    model: LanguageModel,
    logits: np.ndarray,
    classes: np.ndarray,
    false_rejection_rate: float,
) -> LanguageModel:
    temperature = fit_temperature(logits, classes)
    confidences = softmax(logits / temperature).max(axis=1)[
        logits.argmax(axis=1) == classes
    ]
    threshold = (
        np.quantile(confidences, false_rejection_rate) if len(confidences) else 0
    )
    return replace(
        model,
        temperature=temperature,
        threshold=float(np.clip(threshold, *THRESHOLD_RANGE)),
    )
