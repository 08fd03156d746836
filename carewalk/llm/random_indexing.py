"""Random indexing word vectors (Kanerva et al., 2000) and per-document pooling.

Each token has a fixed, sparse index vector with a few +1 and -1 entries derived from its hash. Its
word vector is the sum of the index vectors of all its context tokens in the corpus. The integer
sums take a single pass and are independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from carewalk.llm.batches import Slices, sum_over_partitions
from carewalk.llm.words import token_hashes

# Number of non-zero entries per index vector, and number of token hash bits used per entry.
_ENTRIES, _ENTRY_BITS = 4, 11
_POOLING_BLOCK = 4096
_COLLINEARITY_THRESHOLD = 0.9999


@dataclass(frozen=True)
class WordVectors:
    """An embedding table indexed by token hash: one unit vector per slot, or zeros if unseen."""

    vectors: np.ndarray

    @property
    def pooled_width(self) -> int:
        """The number of features per text returned by `pool`."""
        return self.vectors.shape[1] + 3

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's mean vector, two adjacent-token similarity features and log length.

        The mean cosine similarity of adjacent vectors and the fraction of nearly parallel pairs
        distinguish repetitive text from natural word order. An empty text yields zeros.
        """
        hashes, lengths = token_hashes(texts)
        slots = np.split(hashes % len(self.vectors), np.cumsum(lengths)[:-1])
        sums = np.zeros((len(texts), self.pooled_width - 1), np.float32)
        for total, text_slots in zip(sums, slots):
            total += sum(self._block_sums(text_slots))
        means = sums / np.maximum(lengths, 1)[:, None]
        return np.column_stack([means, np.log1p(lengths)]).astype(np.float32)

    def _block_sums(self, slots: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(slots), _POOLING_BLOCK):
            block = self.vectors.take(slots[start : start + _POOLING_BLOCK + 1], axis=0)
            cosines = np.einsum("ij,ij->i", block[1:], block[:-1])
            similarity_stats = cosines.sum(), np.count_nonzero(
                cosines > _COLLINEARITY_THRESHOLD
            )
            yield np.append(
                np.einsum("ij->j", block[:_POOLING_BLOCK]), similarity_stats
            )


def fit_word_vectors(
    docs: DataFrame,
    n_slots: int = 2**15,
    width: int = 64,
    radius: int = 1,
    text_col: str = "text",
) -> WordVectors:
    """Fit word vectors on all texts, using a context window of `radius` tokens on each side."""

    def sum_context_vectors(slices: Slices) -> np.ndarray:
        sums = np.zeros(n_slots * width, np.int64)
        for hashes, lengths in map(token_hashes, slices):
            row_offsets = hashes % n_slots * width
            text_ids = np.repeat(np.arange(len(lengths)), lengths)
            for entry in range(1, _ENTRIES + 1):
                bits = hashes >> (64 - entry * _ENTRY_BITS) & (2**_ENTRY_BITS - 1)
                columns = (bits >> 1) % width
                signs = 1 - 2 * (bits & 1)
                for lag in range(1, radius + 1):
                    is_same_text = text_ids[lag:] == text_ids[:-lag]
                    np.add.at(
                        sums,
                        row_offsets[lag:] + columns[:-lag],
                        signs[:-lag] * is_same_text,
                    )
                    np.add.at(
                        sums,
                        row_offsets[:-lag] + columns[lag:],
                        signs[lag:] * is_same_text,
                    )
        return sums

    sums = sum_over_partitions(
        docs, text_col, sum_context_vectors, n_slots * width, np.int64
    )
    # Frequent tokens dominate every context. Square-root scaling and centring offset this.
    vectors = _normalize_rows(
        (np.sign(sums) * np.sqrt(np.abs(sums))).reshape(n_slots, width)
    )
    is_seen = vectors.any(axis=1, keepdims=True)
    centroid = vectors.sum(axis=0) / (is_seen.sum() + 1)
    return WordVectors(
        _normalize_rows((vectors - centroid) * is_seen).astype(np.float32)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
