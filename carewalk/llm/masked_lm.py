"""Document scoring by masked pseudo-likelihood (Salazar et al., ACL 2020).

Each token is masked in turn and predicted from its left and right context; the document's score is
the sum of the log-probabilities. The model is fitted on the whole corpus: Spark counts all tokens,
each partition trains a replica of the network on its own documents, and the replicas are averaged.

The network has one class per frequent token and a single shared class for all rare tokens. That
class's probability is split in proportion to token counts, which are looked up with a join, so no
token is out of vocabulary.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    try_divide,
    zeroifnull,
)

from carewalk.llm.batches import Slices, annotate, map_texts, sum_over_partitions
from carewalk.llm.samples import hash_to_unit_interval
from carewalk.llm.window_network import HuffmanTree, Trainer, WindowNetwork
from carewalk.llm.words import token_hashes
from carewalk.operators.skew import broadcast_if_small
from carewalk.scratch import ScratchTable, materialize

# Replicas are first averaged after this fraction of the corpus, so that they continue training
# from a shared representation.
WARMUP_FRACTION = 0.2
LEARNING_RATE = 0.3

_RARE_TOKEN_ID = 0
_TRAINING_BATCH = 512
_SCORING_BATCH = 1024
_SLICES_PER_COUNT = 64


@dataclass(frozen=True)
class Predictor:
    """Model state sent to executors: the network, its weights and token hashes (ids start at 1)."""

    vocabulary: pd.Index
    network: WindowNetwork
    weights: np.ndarray

    def pad(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map token hashes to ids and apply `WindowNetwork.pad`."""
        return self.network.pad(self.vocabulary.get_indexer(hashes) + 1, lengths)

    def score(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield each text's token count, total log-probability and rare token hashes."""
        hashes, lengths = token_hashes(texts)
        (padded, positions), log_probs = self.pad(hashes, lengths), np.zeros(
            len(hashes)
        )
        for start in range(0, len(positions), _SCORING_BATCH):
            batch = positions[start : start + _SCORING_BATCH]
            log_probs[start : start + _SCORING_BATCH] = self.network.log_probabilities(
                self.weights, self.network.windows(padded, batch), padded[batch]
            )
        is_rare = padded[positions] == _RARE_TOKEN_ID
        for start, end in itertools.pairwise([0, *np.cumsum(lengths)]):
            yield end - start, log_probs[start:end].sum(), hashes[start:end][
                is_rare[start:end]
            ]


@dataclass(frozen=True)
class MaskedModel:
    """A predictor, a (`token`, `n`) count table, and the total count of rare tokens.

    The rare total includes one pseudo-count to account for unseen tokens.
    """

    predictor: Predictor
    counts: ScratchTable
    rare_total: int


def fit_masked_model(
    docs: DataFrame,
    n_common: int = 50_000,
    radius: int = 2,
    width: int = 16,
    mask_rate: float = 0.15,
    epochs: int = 1,
    text_col: str = "text",
) -> MaskedModel:
    """Train on all documents, masking a `mask_rate` fraction of each text's tokens per epoch.

    With `epochs=0`, the model predicts from token counts alone.
    """
    texts_df = docs.select(col(text_col).alias("text"))
    counts = _count_tokens(texts_df)
    top_tokens = _get_most_frequent_tokens(counts.rows, n_common).toArrow()
    rare_total = counts.metrics["total"] - int(top_tokens["n"].to_numpy().sum()) + 1
    network = WindowNetwork(
        HuffmanTree.of(np.append(rare_total, top_tokens["n"])), radius, width
    )
    predictor = Predictor(
        pd.Index(top_tokens["token"].to_numpy()), network, network.initial_weights()
    )

    is_warmup = hash_to_unit_interval("text") < WARMUP_FRACTION
    for epoch in range(epochs):
        for split_df in (
            [texts_df]
            if epoch
            else [texts_df.where(is_warmup), texts_df.where(~is_warmup)]
        ):
            predictor = _train(predictor, split_df, mask_rate, seed=epoch)
    return MaskedModel(predictor, counts, rare_total)


def score_documents(
    docs: DataFrame, model: MaskedModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id, `n_tokens`, `log_likelihood` and `pseudo_perplexity`.

    A text without tokens has a log-likelihood of 0 and a null perplexity. Rows are scored
    independently, so null and duplicate ids are safe. Other columns are ignored.
    """
    texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    schema = "n_tokens long, predicted double, rare array<long>"
    annotated_df = annotate(texts_df, "text", model.predictor.score, schema).drop(
        "text"
    )
    scored_df = materialize(
        annotated_df.withColumn("row", monotonically_increasing_id())
    ).rows

    rare_log_prob = log(coalesce("n", lit(1)) / model.rare_total)
    rare_scores_df = (
        scored_df.select("row", explode("rare").alias("token"))
        .join(
            broadcast_if_small(model.counts.rows, model.counts.count), "token", "left"
        )
        .groupBy("row")
        .agg(F.sum(rare_log_prob).alias("shares"))
    )
    log_likelihood = col("predicted") + zeroifnull("shares")
    return scored_df.join(rare_scores_df, "row", "left").select(
        col("id").alias(id_col),
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        exp(-try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _count_tokens(texts_df: DataFrame) -> ScratchTable:
    def compute_partial_counts(slices: Slices) -> Iterator[tuple]:
        for hashes in itertools.batched(
            (token_hashes(s)[0] for s in slices), _SLICES_PER_COUNT
        ):
            yield np.unique(np.concatenate(hashes), return_counts=True)

    partial_counts_df = map_texts(
        texts_df, "text", compute_partial_counts, "token long, n long"
    )
    counts_df = partial_counts_df.groupBy("token").agg(F.sum("n").alias("n"))
    return materialize(counts_df, total=zeroifnull(F.sum("n")))


def _get_most_frequent_tokens(counts_df: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` tokens, sorting only the log2 count buckets that can contain them."""
    histogram = counts_df.groupBy(floor(log2("n")).alias("power")).count().collect()
    cutoffs = [
        power
        for power, _ in histogram
        if sum(n for p, n in histogram if p >= power) >= top_k
    ]
    candidates_df = counts_df.where(log2("n") >= max(cutoffs, default=0))
    return candidates_df.orderBy(desc("n"), "token").limit(top_k)


def _train(
    predictor: Predictor, texts_df: DataFrame, mask_rate: float, seed: int
) -> Predictor:
    """Train on each partition and average the updates, weighted by the number of masked tokens."""
    network = predictor.network
    weights = predictor.weights

    def train_partition(slices: Slices) -> np.ndarray:
        trainer = Trainer(network, weights, LEARNING_RATE)
        rng, n_targets = np.random.default_rng(seed), 0
        for padded, positions in itertools.starmap(
            predictor.pad, map(token_hashes, slices)
        ):
            masked = rng.permutation(positions[rng.random(len(positions)) < mask_rate])
            n_targets += len(masked)
            for start in range(0, len(masked), _TRAINING_BATCH):
                batch = masked[start : start + _TRAINING_BATCH]
                trainer.step(network.windows(padded, batch), padded[batch])
        return np.append(trainer.weights - weights, np.float32(1)) * n_targets

    sums = sum_over_partitions(
        texts_df, "text", train_partition, len(weights) + 1, np.float32
    )
    return replace(predictor, weights=weights + sums[:-1] / max(sums[-1], 1))
