"""Word patterns for SQL, and vectorised word splitting and hashing for batches of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from latchlog.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    combine,
    from_binaries,
    mix64,
    ranges,
    runs,
)

# Words are separated by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_LONG_WORD_BYTES = 32


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_hashes(
    texts: pa.Array, fold_case: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's 64-bit word hashes as a ragged array. ``fold_case`` lowercases A-Z."""
    texts = texts.cast(pa.string()).fill_null("")
    spaced = pc.binary_join_element_wise(
        pc.ascii_lower(texts) if fold_case else texts, "", " "
    )
    data, text_bounds = from_binaries(spaced)
    boundaries = np.flatnonzero(np.diff(non_whitespace_mask(data), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    blocks = sliding_uint64(data)
    hashes = lengths.astype(np.uint64)
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).astype(np.uint64)
        block = blocks[starts[pending] + offset] << excess_bits
        hashes[pending] = combine(hashes[pending], block)
        pending = np.flatnonzero(lengths > offset + 8)
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    return hashes, np.searchsorted(starts, text_bounds)


def shingle_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles as a ragged array."""
    window_count = max(len(hashes) - width + 1, 0)
    windows = np.zeros(window_count, np.uint64)
    for offset in range(width):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + window_count]
    shingle_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return mix64(windows[ranges(bounds[:-1], shingle_counts)]), lengths_to_bounds(
        shingle_counts
    )


def iter_batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Return slices that group whole texts into batches of about ``batch_bytes`` bytes."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return (
        batch for _, batch in runs(np.cumsum(lengths, dtype=np.int64) // batch_bytes)
    )
