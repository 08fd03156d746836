"""Vectorized operations on a block of nodes, with values serialized as (slot, value) entries.

Integers can instead be varint-encoded as "counts", which take about three bytes each instead of ten.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOTS_PER_BLOCK = 2**16
ENTRY_DTYPE = np.dtype([("slot", "<u2"), ("value", "<f8")])


def pack_entries(slots: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize entries. Buffers can be concatenated; values for the same slot are then summed."""
    entries = np.empty(len(slots), ENTRY_DTYPE)
    entries["slot"], entries["value"] = slots, values
    return entries.tobytes()


def unpack(entries: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed entries into slot and value arrays."""
    records = np.frombuffer(entries or b"", ENTRY_DTYPE)
    return records["slot"].astype(np.intp), records["value"].copy()


def unpack_to_dense(entries: bytes | None) -> np.ndarray:
    """Unpack entries into a dense array of per-slot sums, with 0 for empty slots."""
    return np.bincount(*unpack(entries), minlength=SLOTS_PER_BLOCK)


def summed(
    keys: np.ndarray, values: np.ndarray, size: int = SLOTS_PER_BLOCK
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct `keys` and the sum of values per key. Keys must be below `size`."""
    if 32 * len(keys) < size:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(inverse, values)
    is_present = np.zeros(size, bool)
    is_present[keys] = True
    unique_keys = np.flatnonzero(is_present)
    return unique_keys, np.bincount(keys, values)[unique_keys]


def greatest(
    keys: np.ndarray, values: np.ndarray, size: int = SLOTS_PER_BLOCK
) -> tuple[np.ndarray, ...]:
    """Like `summed`, but return the maximum value per key. Values must be positive."""
    max_values = np.zeros(size, values.dtype)
    np.maximum.at(max_values, keys, values)
    unique_keys = np.flatnonzero(max_values)
    return unique_keys, max_values[unique_keys]


def pack_dense_counts(values: np.ndarray) -> bytes:
    """Pack a dense integer array as counts, omitting zeros. Buffers can be concatenated."""
    slots = np.flatnonzero(values)
    return records_of(slots, values[slots])


def records_of(slots: np.ndarray, *columns: np.ndarray) -> bytes:
    """Pack `slots` and their value columns as counts. The first column must not contain zeros."""
    return _pack_counts(np.array([len(slots)]), slots, *columns)[0].as_py()


def unpack_counts(counts: bytes | None, width: int = 1) -> tuple[np.ndarray, ...]:
    """Decode packed counts into a slot array and `width` value columns."""
    deltas, *columns = _decode_varints(counts or b"").reshape(-1, 1 + width).T
    data_rows = np.flatnonzero(columns[0])
    zigzag_columns = (column[data_rows] for column in columns)
    return np.cumsum(deltas)[data_rows] % SLOTS_PER_BLOCK, *(
        (values >> 1) ^ -(values & 1) for values in zigzag_columns
    )


def dense_counts(counts: bytes | None) -> np.ndarray:
    """Unpack counts into a dense array of per-slot sums, with 0 for empty slots."""
    return np.bincount(*unpack_counts(counts), minlength=SLOTS_PER_BLOCK).astype(
        np.int64
    )


def _pack_counts(
    group_ends: np.ndarray, slots: np.ndarray, *columns: np.ndarray
) -> pa.Array:
    """Pack records into one buffer per group, split at `group_ends`. The first column must be nonzero."""
    records = np.empty((len(slots) + len(group_ends), 1 + len(columns)), np.int64)
    # Slots are delta-encoded. A terminator record wraps back to slot 0, where every buffer starts.
    records[:, 0] = (
        np.diff(np.insert(slots.astype(np.int64), group_ends, 0), prepend=0)
        % SLOTS_PER_BLOCK
    )
    for index, column in enumerate(columns, 1):
        values = np.insert(column.astype(np.int64), group_ends, 0)
        records[:, index] = (values << 1) ^ (values >> 63)
    data, end_offsets = _encode_varints(records.ravel())
    last_varint_indices = (
        group_ends + np.arange(1, len(group_ends) + 1)
    ) * records.shape[1] - 1
    offsets = np.append(0, end_offsets[last_varint_indices]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(group_ends), buffers)


def _encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints; return the bytes and each end offset."""
    lengths = np.ones(len(numbers), np.int8)
    for shift in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        lengths += numbers >= 1 << shift
    end_offsets = np.cumsum(lengths, dtype=np.intp)
    data = np.empty(lengths.sum(), np.uint8)
    positions = end_offsets - lengths
    while len(numbers):
        data[positions] = numbers.astype(np.uint8) | 128
        remaining = np.flatnonzero(numbers >= 128)
        numbers = numbers[remaining] >> 7
        positions = positions[remaining] + 1
    data[end_offsets - 1] &= 127
    return data, end_offsets


def _decode_varints(packed: bytes) -> np.ndarray:
    data = np.frombuffer(packed, np.uint8)
    positions = np.flatnonzero(data < 128)
    numbers = data[positions].astype(np.int64)
    indices = np.arange(len(positions))
    while len(remaining := np.flatnonzero(data[positions - 1] >= 128)):
        indices = indices[remaining]
        positions = positions[remaining] - 1
        numbers[indices] = (numbers[indices] << 7) | (data[positions] & 127)
    return numbers


def pack_links(links: pa.Table) -> pa.Table:
    """Pack the links of one `block` and `part` into a single row, sorted by source `slot`."""
    slots = links["slot"].to_numpy().astype(np.uint16)
    order = np.argsort(slots, kind="stable")
    targets, target_indices = np.unique(
        links["target"].to_numpy()[order], return_inverse=True
    )
    weights = links["weight"].to_numpy()[order]
    arrays = {
        "degrees": np.bincount(slots, minlength=SLOTS_PER_BLOCK).astype("<i4"),
        "ends": target_indices.astype("<i4"),
        "weights": weights[:0] if (weights == 1).all() else weights,
        "target_blocks": (targets // SLOTS_PER_BLOCK).astype("<i4"),
        "target_slots": (targets % SLOTS_PER_BLOCK).astype("<u2"),
    }
    keys = {name: links[name][:1] for name in ("block", "part")}
    return pa.table(keys | {name: [array.tobytes()] for name, array in arrays.items()})


def spread(links: dict[str, bytes], lane: int, entries: bytes) -> pa.RecordBatch:
    """Propagate `entries` along packed `links` and sum by target, with one row per target block."""
    targets, sums = _aggregate_by_target(links, *unpack(entries), summed)
    blocks, starts, slots = _group_targets_by_block(links, targets)
    offsets = (np.append(starts, len(targets)) * ENTRY_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(pack_entries(slots, sums))]
    return _build_message_batch(
        blocks, lane, pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    )


def spread_counts(
    links: dict[str, bytes],
    lane: int,
    entries: bytes,
    combine: Callable = summed,
    plus: int = 0,
    times: float = 1.0,
) -> pa.RecordBatch:
    """Like `spread`, for counts. Each node sends `(count + plus) * times`; aggregates are rounded."""
    values = dense_counts(entries) + plus
    slots = np.flatnonzero(values)
    targets, totals = _aggregate_by_target(links, slots, values[slots] * times, combine)
    totals = np.rint(totals)
    return _build_count_messages(links, lane, targets[totals != 0], totals[totals != 0])


def spread_votes(links: dict[str, bytes], lane: int, entries: bytes) -> pa.RecordBatch:
    """Aggregate source (degree, label, volume) into (link count, label, volume) per target and label."""
    slots, _, labels, volumes = unpack_counts(entries, 3)
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    label_index_by_slot = np.zeros(SLOTS_PER_BLOCK, np.int64)
    label_index_by_slot[slots] = first_indices[inverse]
    target_indices = np.frombuffer(links["ends"], "<i4").astype(np.int64)
    vote_keys = target_indices * SLOTS_PER_BLOCK + np.repeat(
        label_index_by_slot, np.frombuffer(links["degrees"], "<i4")
    )
    unique_keys, counts = np.unique(vote_keys, return_counts=True)
    targets, label_indices = np.divmod(unique_keys, SLOTS_PER_BLOCK)
    return _build_count_messages(
        links, lane, targets, counts, labels[label_indices], volumes[label_indices]
    )


def _aggregate_by_target(
    links: dict[str, bytes], slots: np.ndarray, values: np.ndarray, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reached targets, as indices into the links' target list, and their aggregates."""
    degrees = np.frombuffer(links["degrees"], "<i4")
    counts = degrees[slots]
    link_indices = np.repeat(np.cumsum(degrees)[slots] - np.cumsum(counts), counts)
    link_indices += np.arange(len(link_indices))
    contributions = np.repeat(values, counts)
    if links["weights"]:
        contributions *= np.frombuffer(links["weights"], "<f8")[link_indices]
    target_indices = np.frombuffer(links["ends"], "<i4")[link_indices].astype(np.intp)
    return combine(
        target_indices, contributions, len(np.frombuffer(links["target_blocks"], "<i4"))
    )


def _group_targets_by_block(
    links: dict[str, bytes], targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct blocks, block start offsets and slots of the sorted `targets`."""
    blocks = np.frombuffer(links["target_blocks"], "<i4")[targets]
    starts = np.flatnonzero(np.diff(blocks, prepend=np.int32(-1)))
    return blocks[starts], starts, np.frombuffer(links["target_slots"], "<u2")[targets]


def _build_count_messages(
    links: dict[str, bytes], lane: int, targets: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    blocks, starts, slots = _group_targets_by_block(links, targets)
    return _build_message_batch(
        blocks, lane, _pack_counts(np.append(starts, len(slots))[1:], slots, *columns)
    )


def _build_message_batch(
    blocks: np.ndarray, lane: int, entries: pa.Array
) -> pa.RecordBatch:
    lanes = np.full(len(blocks), lane, np.int32)
    return pa.record_batch({"block": blocks, "lane": lanes, "entries": entries})
