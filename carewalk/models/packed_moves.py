"""One local moving iteration of community detection, using votes packed by node block."""

import numpy as np
from pyspark.sql import DataFrame

from carewalk.functions.packed import records_of, spread_votes, unpack_counts
from carewalk.operators.blocks import VECTOR_KEYS, VECTOR_SCHEMA, BlockLinks, map_rows


def select_best_labels_packed(
    links: BlockLinks, packed_members: DataFrame, total_degree: int, is_first: bool
) -> DataFrame:
    """Map packed (degree, label, volume) records to packed (degree, best label) records.

    Labels are scored as in `communities`, and ties are broken in favour of the largest label.
    """

    def select_block_labels(entries: bytes, received: bytes | None, **_: int) -> dict:
        slots, degrees, *current_state = unpack_counts(entries, 3)
        votes = zip(
            [slots, np.zeros_like(slots), *current_state], unpack_counts(received, 3)
        )
        dst_slots, counts, labels, volumes = map(np.concatenate, votes)
        candidate_keys = dst_slots * (labels.max() + 1) + labels
        _, first_idx, inverse_idx = np.unique(
            candidate_keys, return_index=True, return_inverse=True
        )
        node_idx = np.searchsorted(slots, dst_slots[first_idx])
        is_current_label = first_idx < len(slots)
        degree = degrees[node_idx]
        volume = volumes[first_idx]
        if is_first:
            scores = (volume <= 4 * degree).astype(float)
        else:
            expected_edges = (
                degree / total_degree * (volume - is_current_label * degree)
            )
            scores = (
                np.bincount(inverse_idx, counts)
                - expected_edges
                + is_current_label * 0.01
            )
        group_starts = np.flatnonzero(np.diff(node_idx, prepend=-1))
        is_best = scores == np.maximum.reduceat(scores, group_starts)[node_idx]
        best_labels = np.maximum.reduceat(labels[first_idx] * is_best, group_starts)
        return {"entries": records_of(slots, degrees, best_labels)}

    with_votes = packed_members.join(
        links.send(packed_members, spread_votes), VECTOR_KEYS, "left"
    )
    return map_rows(with_votes, select_block_labels, VECTOR_SCHEMA)
