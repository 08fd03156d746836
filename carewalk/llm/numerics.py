"""Numerical utilities shared by the models."""

import numpy as np

_TEMPERATURES = np.geomspace(0.1, 20, 120)
# Every Nth example is held out from training for probability calibration.
_CALIBRATION_STRIDE = 5


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log-probabilities."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    return np.exp(log_softmax(logits))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def scatter_add(totals: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to `totals` at `indices` in place. Duplicate indices accumulate."""
    # An unpickled array has its own copy of the dtype, which triggers a much slower NumPy path.
    scalar_type = totals.dtype.type
    np.add.at(
        totals.view(scalar_type),
        indices,
        values.astype(scalar_type, copy=False).view(scalar_type),
    )


def scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add rows of `values` to a contiguous `matrix` in place. Duplicate indices accumulate."""
    width = matrix.shape[1]
    flat_indices = (row_indices * width)[:, None] + np.arange(width)
    scatter_add(matrix.reshape(-1), flat_indices.ravel(), values.ravel())


def calibration_mask(n_examples: int) -> np.ndarray:
    """Return a mask of the examples to hold out for calibration. Assumes they are shuffled."""
    return np.arange(1, n_examples + 1) % _CALIBRATION_STRIDE == 0


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises held-out likelihood, or 1 if there are no examples.

    Targets are smoothed as in Platt scaling, so that a small, perfectly classified sample does not
    produce overconfident probabilities.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    return float(
        min(_TEMPERATURES, key=lambda t: -(targets * log_softmax(logits / t)).sum())
    )
