"""Histogram-based gradient-boosted trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

from carewalk.llm.numerics import sigmoid

_BINS = 32
# L2 regularisation: shrinks the values of leaves with little support towards zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree with one array per level. Rows above a threshold go right."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray

    def values(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        row_indices = np.arange(len(rows))
        node = np.zeros(len(rows), np.intp)
        for feature, threshold in zip(self.features, self.thresholds):
            node = 2 * node + (rows[row_indices, feature[node]] > threshold[node])
        return self.leaves[node]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose outputs are added to the prior log-odds."""

    prior: float
    trees: list[Tree]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        base_log_odds = np.full(len(rows), self.prior)
        return sigmoid(sum((tree.values(rows) for tree in self.trees), base_log_odds))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. With no rows, the model predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return BoostedTrees(prior, [])
    edges = np.array([_bin_edges(column) for column in rows.T])
    bins = np.column_stack(
        [np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)]
    )

    trees, log_odds = [], np.full(len(rows), prior)
    for _ in range(n_trees):
        predicted = sigmoid(log_odds)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        trees.append(
            _grow_tree(bins, edges, learning_rate * residuals, hessians, depth)
        )
        log_odds += trees[-1].values(rows)
    return BoostedTrees(prior, trees)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway between quantiles. The last is infinite, meaning no split."""
    values = np.unique(column)
    if len(values) > _BINS:
        values = np.unique(np.quantile(column, np.linspace(0, 1, _BINS)))
    midpoints = (values[1:] + values[:-1]) / 2
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    n_rows, n_features = bins.shape
    node, features, thresholds = np.zeros(n_rows, np.intp), [], []
    for level in range(depth):
        shape = (2**level, n_features, _BINS)
        hist_indices = (
            (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(hist_indices, np.repeat(weights, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for weights in (residuals, hessians)
        )
        right_grad = grad_sum[..., -1:] - grad_sum
        right_hess = hess_sum[..., -1:] - hess_sum
        gain = grad_sum**2 / (hess_sum + _L2_PENALTY) + right_grad**2 / (
            right_hess + _L2_PENALTY
        )
        feature, split_bin = np.divmod(gain.reshape(2**level, -1).argmax(axis=1), _BINS)
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        node = 2 * node + (bins[np.arange(n_rows), feature[node]] > split_bin[node])
    grad_sum, hess_sum = (
        np.bincount(node, weights, 2**depth) for weights in (residuals, hessians)
    )
    return Tree(features, thresholds, grad_sum / (hess_sum + _L2_PENALTY))
