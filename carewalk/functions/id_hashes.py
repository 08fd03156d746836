"""Murmur3 hashes of many regular ids at once, equal to those of the SQL function `hash`."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from carewalk.functions.keys import SHORT_KEY_BYTES

# Executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# This many lists are hashed together, which keeps the arrays in the processor's cache.
_LISTS_PER_BATCH = 2_500


def hash_sums(seeds: list[int], lists: pa.Array) -> np.ndarray:
    """Per seed and list of concatenated short keys, the sum of the hashes of the list's ids.

    With `hash(label)` as the seed, an id's hash is `hash(label, id)`. No list is null or empty.
    """
    sums = np.empty((len(seeds), len(lists)), np.int64)
    for at in range(0, len(lists), _LISTS_PER_BATCH):
        some = lists.slice(at, _LISTS_PER_BATCH).cast(pa.binary())
        sizes = pc.binary_length(some).to_numpy() // SHORT_KEY_BYTES
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(some)], some), b"")[
            0
        ].as_py()
        ids = np.frombuffer(joined.hex().encode(), "<u4, <u4, u1, u1")
        words = [
            _rotate_left(ids[part] * np.uint32(0xCC9E2D51), 15)
            for part in ids.dtype.names
        ]
        words = [word * np.uint32(0x1B873593) for word in words]
        starts = np.cumsum(sizes) - sizes
        for index, seed in enumerate(seeds):
            hashes = _mix_hash(seed, words, ids.itemsize).astype(np.int64)
            sums[index, at : at + len(some)] = np.add.reduceat(hashes, starts)
    return sums


def _mix_hash(seed: int, words: list[np.ndarray], length: int) -> np.ndarray:
    state = np.full(len(words[0]), seed % 2**32, np.uint32)
    for word in words:
        state ^= word
        state = _rotate_left(state, 13)
        state *= 5
        state += 0xE6546B64
    state ^= length
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        state ^= state >> shift
        state *= factor
    state ^= state >> 16
    return state.view(np.int32)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    """Rotate `words` to the left, in place."""
    carried = words >> (32 - bits)
    words <<= bits
    words |= carried
    return words
