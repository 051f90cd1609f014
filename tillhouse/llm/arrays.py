"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus `offsets` marking the start of each row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def explode_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within that row, given the row lengths in `counts`."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - counts_to_offsets(counts)[row_indices],
    )


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row independently of adjacent rows. Empty rows sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first entry is always true."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.diff(starts, append=len(values))


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `width` (default: the longest vector's length)."""
    lengths = list_lengths(vectors)
    values = flat(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Convert each row to a single binary value. `offsets` can be omitted for a matrix."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    buffers = (offsets * values.itemsize).astype(np.int64), np.ascontiguousarray(
        values
    ).ravel()
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(data, offsets).view(pa.large_string())


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of non-negative integers as varints, seven bits per byte, so small values take one byte."""
    starts = counts_to_offsets(
        1 + np.searchsorted(128 ** np.arange(1, 9), values, side="right")
    )
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(128)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, starts[offsets])


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` back into values and offsets."""
    data, offsets = flatten_bytes(encoded)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    values = (data[starts[:-1]] & 127).astype(np.int64)
    pending = np.flatnonzero(np.diff(starts) > 1)
    for byte_index in range(1, 9):
        next_bytes = data[starts[pending] + byte_index]
        values[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 127]
    return values, np.searchsorted(starts, offsets)


def partition_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition 64-bit `keys`, returning the indices that sort them by shard, the non-empty shards and offsets.

    One row per shard with a list of keys is far cheaper to shuffle than one row per key.
    """
    shards = (mix64(keys.view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    sort_indices = np.argsort(shards, kind="stable")
    starts = np.flatnonzero(run_start_mask(shards[sort_indices]))
    return sort_indices, shards[sort_indices[starts]], np.append(starts, len(keys))
