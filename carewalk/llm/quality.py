"""Quality classifier: a two-layer network over pooled word vectors, with temperature scaling."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carewalk.llm import samples
from carewalk.llm.batches import annotate, as_matrix
from carewalk.llm.numerics import fit_temperature, calibration_mask, sigmoid
from carewalk.llm.random_indexing import WordVectors

_HIDDEN_UNITS = 32
_STEPS, _BATCH = 3000, 128
_RATE, _MOMENTUM, _WEIGHT_DECAY = 0.05, 0.9, 1e-3


@dataclass(frozen=True)
class QualityNetwork:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a logit output."""

    centre: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.first + self.first_bias, 0)
        return inputs, hidden, hidden @ self.second + self.second_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.forward(features)[2] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """The word vectors and trained network returned by `fit_quality_model`."""

    vectors: WordVectors
    network: QualityNetwork


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    vectors: WordVectors,
    max_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on the full text of at most `max_rows` documents labelled 0 or 1 in `labels_df`.

    Other labels, null ids and labels with no matching document are skipped, and duplicate rows
    count once. With no training examples, every score is 0.5.
    """
    labelled_df = labels_df.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    valid_df = labelled_df.filter("id IS NOT NULL AND label IN (0, 1)")
    sample_df = samples.uniform_sample(valid_df, "id", max_rows)

    def extract_features(texts: list[bytes]) -> Iterator[tuple]:
        return zip(vectors.pool(texts))

    texts_df = samples.join_labelled_texts(docs, sample_df, id_col, text_col)
    features_df = annotate(
        texts_df, "text", extract_features, "pooled array<float>"
    ).drop("text")
    table = samples.collect_examples(features_df, max_rows)
    features = as_matrix(table["pooled"], vectors.pooled_width)
    return QualityModel(vectors, fit_network(features, table["label"].to_numpy()))


def add_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `quality_score` column: the probability of label 1, based only on the text."""

    def score_batch(texts: list[bytes]) -> Iterator[tuple]:
        return zip(model.network.probabilities(model.vectors.pool(texts)).tolist())

    return annotate(docs, text_col, score_batch, "quality_score double")


def fit_network(features: np.ndarray, labels: np.ndarray) -> QualityNetwork:
    """Train on pre-shuffled examples, holding out a subset to calibrate the temperature."""
    is_held_out = calibration_mask(len(labels))
    network = _train_with_momentum(features[~is_held_out], labels[~is_held_out])
    logits = network.forward(features[is_held_out])[2]
    class_logits = np.column_stack([np.zeros_like(logits), logits])
    return replace(
        network, temperature=fit_temperature(class_logits, labels[is_held_out])
    )


def _train_with_momentum(features: np.ndarray, labels: np.ndarray) -> QualityNetwork:
    """Minimise the logistic loss using mini-batch gradient descent with momentum."""
    rng, (n_rows, n_features) = np.random.default_rng(0), features.shape
    input_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
    weights = [
        input_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not n_rows:
        return QualityNetwork(np.zeros(n_features), np.ones(n_features), *weights)

    network = QualityNetwork(
        features.mean(axis=0), features.std(axis=0) + 1e-3, *weights
    )
    velocities = [np.zeros_like(weight) for weight in weights]
    for learning_rate in np.linspace(_RATE, 0, _STEPS):
        batch = rng.integers(n_rows, size=_BATCH)
        inputs, hidden, logits = network.forward(features[batch])
        grad_logits = (sigmoid(logits) - labels[batch]) / _BATCH
        grad_hidden = np.outer(grad_logits, network.second) * (hidden > 0)
        grads = (
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(),
        )
        for weight, velocity, grad in zip(weights, velocities, grads):
            velocity[:] = _MOMENTUM * velocity + grad + _WEIGHT_DECAY * weight
            weight -= learning_rate * velocity
    return network
