"""NumPy helpers for hashing and ragged arrays.

A ragged array is a flat array plus ``bounds``: row i is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on every input bit."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Return an order-sensitive hash of each (hash, value) pair."""
    return mix64(
        hashes * GOLDEN_GAMMA + np.asarray(values).astype(np.uint64, copy=False)
    )


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into equal-width shards using only their upper 32 bits."""
    return ((hashes >> 32) * num_shards >> 32).astype(np.int64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs over which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return an iterator of (value, slice) pairs, one per run of equal values."""
    bounds = run_bounds(values)
    return zip(
        values[bounds[:-1]].tolist(), map(slice, bounds, bounds[1:]), strict=True
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the index of each input value among them."""
    return pd.factorize(values, sort=True)[::-1]


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the value for each key in ``wanted``, or 0 if missing. ``keys`` must be ascending."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[indices] * (keys[indices] == wanted)


def release_memory() -> None:
    """Release unused Arrow memory, which would otherwise build up across jobs in reused workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def as_lists(flat: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), flat)


def as_binaries(flat: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each row as raw bytes, which Spark transfers far more cheaply than an array column."""
    offsets = (bounds * flat.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binaries(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Read the bytes of a binary or string column as a ragged array. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize
