"""Near-duplicate detection by SimHash fingerprints (Charikar, STOC 2002)."""

import itertools
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from carewalk.llm.batches import annotate, split_text_chunks
from carewalk.llm.hamming import find_spanning_edges
from carewalk.llm.survivors import keep_representatives
from carewalk.operators.components import label_connected_components
from carewalk.operators.skew import lookup_join
from carewalk.scratch import materialize, materialize_and_clean_up

SHINGLE_SEED = 42


def add_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` column.

    A bit is set if it is set in more than half of the text's shingle hashes. Texts are split on
    ASCII whitespace and only A-Z are lowercased. A text shorter than `shingle_words` is treated
    as a single shingle, and a text with no words gets fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: list[bytes]) -> list[tuple]:
        return [(_compute_simhash(text, shingle_words),) for text in texts]

    return annotate(docs, text_col, compute_fingerprints, "fingerprint long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words, votes, n_shingles = [], 0, 0
    for chunk in split_text_chunks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        votes += _count_bit_votes(words, shingle_words)
        n_shingles += max(len(words) - shingle_words + 1, 0)
    if not n_shingles:
        votes = _count_bit_votes(words, len(words))
    return np.packbits(votes > n_shingles // 2).view(np.int64).item()


def _count_bit_votes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Count how many shingle hashes have each bit set."""
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED)), np.uint64
    )
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its component).

    Rows are connected if the Hamming distance between their fingerprints is at most
    `max_distance`; the search is exact. Texts with no words are matched like any others, and
    duplicate rows are preserved. A row with a null id still connects other rows, but
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    fingerprints = materialize(add_fingerprints(texts, shingle_words).drop("text"))
    components = materialize_and_clean_up(
        docs.sparkSession, partial(_find_components, fingerprints.rows, max_distance)
    )
    return lookup_join(
        fingerprints.rows, components.rows, components.count, "fingerprint", "left"
    ).select(
        col("id").alias(id_col),
        "fingerprint",
        coalesce("component_id", "id").alias("component_id"),
    )


def _find_components(prints: DataFrame, max_distance: int) -> DataFrame:
    """Map each `fingerprint` to its `component_id`, omitting single-row components."""
    # Deduplicate first so that all copies of a text enter the search as one fingerprint.
    distinct = materialize(
        prints.groupBy("fingerprint").agg(
            F.min("id").alias("first_id"), count("*").alias("n")
        )
    )
    edges = find_spanning_edges(distinct.rows.select("fingerprint"), max_distance)
    labels = label_connected_components(edges).toDF("fingerprint", "label")
    members = materialize(
        distinct.rows.join(labels, "fingerprint", "left")
        .filter("n > 1 OR label IS NOT NULL")
        .selectExpr("fingerprint", "first_id", "nvl(label, fingerprint) AS label")
    )
    component_ids = members.rows.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(members.rows, component_ids, members.count, "label").drop(
        "label", "first_id"
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, unchanged."""

    def assign_representatives(texts: DataFrame) -> DataFrame:
        return find_near_duplicates(texts, shingle_words, max_distance).drop(
            "fingerprint"
        )

    return keep_representatives(docs, assign_representatives, id_col, text_col)
