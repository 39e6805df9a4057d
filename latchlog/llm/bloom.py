"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count is quantised to a logarithmic level and stored in unary: the key is inserted once for each
level it reaches. A query probes successive levels until one is absent, so it never underestimates
the level, and the probability of overestimating decays geometrically with the size of the error.

The filter consists of independent shards, within which a key is a 32-bit fingerprint. All bits of
an entry are stored in one 64-bit cell, and a key's levels in adjacent cells, so a full query
usually costs a single memory access.
"""

from typing import NamedTuple

import numpy as np

from latchlog.llm.arrays import GOLDEN_GAMMA, mix64

# Level n starts at count LEVEL_STARTS[n - 1]. Level 0 (counts 0 and 1) needs no entry.
LEVEL_STARTS = (2 * 1.5 ** np.arange(100)).astype(np.int64)
LEVELS = len(LEVEL_STARTS)
TYPICAL_COUNTS = np.concatenate(
    [[1], np.sqrt(LEVEL_STARTS[:-1] * (LEVEL_STARTS[1:] - 1.0))]
)

# Sized for a false-positive rate of about 1% per probe.
_BITS_PER_ENTRY = 12
_BITS_PER_PATTERN = 5
_PATTERN_BITS = 13
_PATTERNS = np.bitwise_or.reduce(
    1
    << (
        mix64(np.arange(_BITS_PER_PATTERN << _PATTERN_BITS, dtype=np.uint64)) % 64
    ).reshape(_BITS_PER_PATTERN, -1)
)
EMPTY_SHARD = np.zeros(LEVELS + 1, np.uint64)


def build_shard(fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the cell array for one shard, sized for its number of entries."""
    levels = np.searchsorted(LEVEL_STARTS, counts, "right")
    cells = np.zeros(
        len(EMPTY_SHARD) + int(levels.sum()) * _BITS_PER_ENTRY // 64, np.uint64
    )
    hashes, start_cells = _locate_start_cells(fingerprints, np.int64(len(cells)))
    for level in range(levels.max(initial=0)):
        hashes, start_cells, levels = (
            array[levels > level] for array in (hashes, start_cells, levels)
        )
        np.bitwise_or.at(cells, start_cells + level, _advance_level(hashes))
    return cells


class CountFilter(NamedTuple):
    """Bloom filter cells, stored as a ragged array with one row per shard."""

    cells: np.ndarray
    bounds: np.ndarray

    def levels(self, shard_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate each key's level using successive membership probes."""
        levels, active_indices = np.zeros(len(shard_ids), np.uint8), np.arange(
            len(shard_ids)
        )
        hashes, start_cells = _locate_start_cells(
            fingerprints, np.diff(self.bounds)[shard_ids]
        )
        start_cells += self.bounds[shard_ids]
        for level in range(LEVELS - 1):
            bitmasks = _advance_level(hashes)
            present = np.flatnonzero(
                self.cells[level:].take(start_cells) & bitmasks == bitmasks
            )
            if not len(present):
                break
            active_indices, start_cells, hashes = (
                array.take(present) for array in (active_indices, start_cells, hashes)
            )
            levels[active_indices] = level + 1
        return levels


def _locate_start_cells(
    fingerprints: np.ndarray, num_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's hash and start cell in its shard, leaving space after it for all levels."""
    hashes = mix64(fingerprints.astype(np.uint64))
    return hashes, (hashes >> 32).view(np.int64) * (num_cells - LEVELS) >> 32


def _advance_level(hashes: np.ndarray) -> np.ndarray:
    """Advance ``hashes`` to the next level in place and return the bitmasks for that level."""
    hashes *= GOLDEN_GAMMA
    return _PATTERNS.take((hashes >> (64 - _PATTERN_BITS)).view(np.int64))
