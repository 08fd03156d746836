"""A network that predicts a masked token from a symmetric context window.

The context embeddings are concatenated and passed through one tanh layer. The output is a
hierarchical softmax over a Huffman tree of the vocabulary (Mikolov et al., 2013), which gives a
normalised distribution over all tokens at a cost of about ten dot products per predicted token.
"""

import heapq
import itertools
import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from carewalk.llm.numerics import scatter_add, scatter_add_rows, sigmoid


@dataclass(frozen=True)
class HuffmanTree:
    """A Huffman tree over the tokens. Internal node `n` has branches `2 * n` and `2 * n + 1`.

    Attributes:
        priors: the log-odds of each internal node's odd branch, based only on token counts.
        branches: the branches on each token's path, concatenated in token order.
        offsets: the start offset of each token's path in `branches`.
    """

    priors: np.ndarray
    branches: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Self:
        """Build the tree from token counts, which must be positive."""
        priors, paths = [], [[] for _ in counts]
        heap = sorted((count, [token]) for token, count in enumerate(counts.tolist()))
        for node in range(len(counts) - 1):
            (even_count, even), (odd_count, odd) = heapq.heappop(heap), heapq.heappop(
                heap
            )
            for branch, tokens in enumerate((even, odd), start=2 * node):
                for token in tokens:
                    paths[token].append(branch)
            priors.append(math.log(odd_count / even_count))
            heapq.heappush(heap, (even_count + odd_count, even + odd))
        branches = np.fromiter(itertools.chain.from_iterable(paths), np.int32)
        return cls(
            np.array(priors, np.float32), branches, np.cumsum([0, *map(len, paths)])
        )

    @property
    def n_tokens(self) -> int:
        """The number of leaves."""
        return len(self.offsets) - 1

    def paths(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the branches on the tokens' paths and, for each branch, its index in `tokens`."""
        starts = self.offsets.take(tokens)
        depths = self.offsets.take(tokens + 1) - starts
        batch_idx = np.repeat(np.arange(len(tokens)), depths)
        shifts = starts - np.cumsum(depths) + depths
        return (
            self.branches.take(np.arange(len(batch_idx)) + shifts.take(batch_idx)),
            batch_idx,
        )


class Layers(NamedTuple):
    """Per-layer views into a flat weight vector."""

    embeddings: np.ndarray
    mixing: np.ndarray
    forks: np.ndarray


class _ForwardPass(NamedTuple):
    """Forward-pass results. The last four fields have one entry per branch on the tokens' paths."""

    inputs: np.ndarray
    hidden: np.ndarray
    owners: np.ndarray
    forks: np.ndarray
    signs: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture: `radius` context tokens per side, embedding dimension `width`."""

    tree: HuffmanTree
    radius: int
    width: int

    def initial_weights(self) -> np.ndarray:
        """Return initial weights for which the network predicts the unigram distribution."""
        rng = np.random.default_rng(0)
        n_inputs = 2 * self.radius * self.width
        weights = np.zeros((2 * self.tree.n_tokens + n_inputs) * self.width, np.float32)
        layers = self.layers(weights)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.mixing[:] = rng.normal(0, n_inputs**-0.5, layers.mixing.shape)
        return weights

    def layers(self, weights: np.ndarray) -> Layers:
        """Split `weights` into per-layer views. The last embedding is for the padding token."""
        rows = weights.reshape(-1, self.width)
        n_tokens = self.tree.n_tokens
        return Layers(*np.split(rows, [n_tokens + 1, len(rows) - (n_tokens - 1)]))

    def pad(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad concatenated texts so no window spans two; return the array and token positions."""
        pad_offsets = self.radius * np.arange(1, len(lengths) + 1)
        positions = np.arange(len(tokens)) + np.repeat(pad_offsets, lengths)
        padded = np.full(
            len(tokens) + self.radius * (len(lengths) + 1), self.tree.n_tokens
        )
        padded[positions] = tokens
        return padded, positions

    def windows(self, padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the context window around each position, excluding the centre token."""
        return padded[positions[:, None] + np.r_[-self.radius : 0, 1 : self.radius + 1]]

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return log P(token | window) for each token."""
        forward = self.forward(self.layers(weights), windows, tokens)
        log_probs = np.minimum(forward.margins, 0) - np.log1p(
            np.exp(-np.abs(forward.margins))
        )
        return np.bincount(forward.owners, log_probs, len(tokens))

    def forward(
        self, layers: Layers, windows: np.ndarray, tokens: np.ndarray
    ) -> _ForwardPass:
        """Return the log-odds of every branch on each token's path, with intermediate values."""
        inputs = layers.embeddings.take(windows, axis=0).reshape(-1, len(layers.mixing))
        hidden = np.tanh(inputs @ layers.mixing)
        branches, batch_idx = self.tree.paths(tokens)
        nodes = (branches >> 1).astype(np.intp)
        signs = 2 * (branches & 1).astype(np.float32) - 1
        scores = np.einsum(
            "ij,ij->i", hidden.take(batch_idx, axis=0), layers.forks.take(nodes, axis=0)
        )
        margins = signs * (scores + self.tree.priors.take(nodes))
        return _ForwardPass(inputs, hidden, batch_idx, nodes, signs, margins)


class Trainer:
    """Trains a copy of the weights with Adagrad, using one step size per row of each layer."""

    def __init__(self, network: WindowNetwork, weights: np.ndarray, rate: float):
        self.weights = weights.copy()
        self._network, self._rate = network, rate
        self._layers = network.layers(self.weights)
        self._squares = [np.ones(len(layer), np.float32) for layer in self._layers]

    def step(self, windows: np.ndarray, tokens: np.ndarray) -> None:
        """Take one gradient ascent step on the log-likelihood of `tokens` given `windows`."""
        for layer, sum_squares, (rows, grads) in zip(
            self._layers, self._squares, self.slopes(windows, tokens)
        ):
            scatter_add(sum_squares, rows, np.einsum("ij,ij->i", grads, grads))
            scatter_add_rows(
                layer,
                rows,
                grads * (self._rate / np.sqrt(sum_squares.take(rows)))[:, None],
            )

    def slopes(self, windows: np.ndarray, tokens: np.ndarray) -> list[tuple]:
        """Return per-layer (row indices, gradient contributions) for the total log-likelihood."""
        layers = self._layers
        forward = self._network.forward(layers, windows, tokens)
        grad_scores = (forward.signs * sigmoid(-forward.margins))[:, None]
        grad_hidden = np.zeros_like(forward.hidden)
        scatter_add_rows(
            grad_hidden,
            forward.owners,
            grad_scores * layers.forks.take(forward.forks, axis=0),
        )
        grad_hidden *= 1 - forward.hidden**2
        return [
            (
                windows.ravel(),
                (grad_hidden @ layers.mixing.T).reshape(-1, self._network.width),
            ),
            (np.arange(len(layers.mixing)), forward.inputs.T @ grad_hidden),
            (forward.forks, grad_scores * forward.hidden.take(forward.owners, axis=0)),
        ]
