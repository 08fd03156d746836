"""Round-trip tests for integer packing and unpacking."""

import numpy as np

from carewalk.functions.packed import (
    SLOTS_PER_BLOCK,
    pack_dense_counts,
    dense_counts,
    records_of,
    unpack_counts,
)


def test_concatenated_counts_are_summed():
    first, second = np.random.default_rng(1).integers(-40, 40, (2, SLOTS_PER_BLOCK))
    second[5:-1] = 0
    packed = (
        pack_dense_counts(first)
        + pack_dense_counts(np.zeros(SLOTS_PER_BLOCK))
        + pack_dense_counts(second)
    )
    assert (dense_counts(packed) == first + second).all()
    assert len(packed) < 2.1 * SLOTS_PER_BLOCK and not dense_counts(None).any()


def test_records_preserve_large_values_and_duplicate_slots():
    columns = [
        [0, 7, 7, SLOTS_PER_BLOCK - 1],
        [1, -1, 64, -(2**61)],
        [0, 2**61, -65, 8192],
    ]
    unpacked = unpack_counts(records_of(*map(np.array, columns)), 2)
    assert [column.tolist() for column in unpacked] == columns
