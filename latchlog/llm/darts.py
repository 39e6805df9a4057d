"""DartMinHash signatures and exact weighted Jaccard similarity for sets of word shingles.

Weighted Jaccard similarity is the sum of element-wise minimum weights over the sum of the maxima.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from latchlog.llm.arrays import (
    lengths_to_bounds,
    combine,
    distinct,
    ranges,
    bounds_to_row_ids,
    row_sums,
    run_bounds,
)
from latchlog.llm.words import shingle_hashes, word_hashes

# The row index and shingle hash are packed into one sort key, limiting a call to 2 ** 20 texts.
_SHINGLE_BITS = 44
# Inverse CDF table that maps a uniform 16-bit integer to a Poisson variate with mean 1.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """A ragged array whose rows hold distinct elements with positive weights. No row is empty."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def totals(self) -> np.ndarray:
        return row_sums(self.weights, self.bounds, np.float64)

    def take(self, rows: np.ndarray) -> "WeightedSets":
        lengths = np.diff(self.bounds)[rows]
        indices = ranges(self.bounds[rows], lengths)
        return WeightedSets(
            self.elements[indices], self.weights[indices], lengths_to_bounds(lengths)
        )


def build_shingle_sets(texts: pa.Array, width: int) -> WeightedSets:
    """Build each text's set of ``width``-word shingles, weighted by 1 + ln(count).

    Log scaling keeps a frequently repeated line from dominating the text. Only ASCII letters are
    lower-cased. A text with fewer than ``width`` words, even an empty one, yields one shingle.
    """
    words, bounds = word_hashes(texts, fold_case=True)
    pad_lengths = np.maximum(width - np.diff(bounds), 0)
    words = np.insert(words, np.repeat(bounds[1:], pad_lengths), 0)
    shingles, bounds = shingle_hashes(
        words, bounds + lengths_to_bounds(pad_lengths), width
    )
    row_ids = bounds_to_row_ids(bounds).astype(np.uint64)
    keys = np.sort(row_ids << _SHINGLE_BITS | shingles >> (64 - _SHINGLE_BITS))
    key_bounds = run_bounds(keys)
    elements = keys[key_bounds[:-1]] & ((1 << _SHINGLE_BITS) - 1)
    return WeightedSets(
        elements, 1 + np.log(np.diff(key_bounds)), np.searchsorted(key_bounds, bounds)
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute DartMinHash signatures (Christiani, 2020) with shape (rows, num_hashes).

    Two rows match in a coordinate with probability equal to their similarity. Darts are points of
    a Poisson process over each element's (weight, time) plane, shared by all sets, and each is
    assigned to a coordinate. A set keeps the earliest dart per coordinate among those below its
    weights. Only about the first num_hashes * ln(num_hashes) such darts are generated, so the cost
    is the sum of the set and signature sizes rather than their product.
    """
    sentinel = np.iinfo(np.int64).max
    signatures = np.full((len(sets.bounds) - 1, num_hashes), sentinel)
    pending_rows = np.arange(len(signatures))
    expected_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(pending_rows):
        row_ids, times, coordinate_hashes = _generate_darts(
            sets, expected_darts / sets.totals()
        )
        np.minimum.at(
            signatures.ravel(),
            pending_rows[row_ids] * num_hashes + (coordinate_hashes * num_hashes >> 16),
            times,
        )
        unfilled = np.flatnonzero((signatures[pending_rows] == sentinel).any(axis=1))
        pending_rows = pending_rows[unfilled]
        sets = sets.take(unfilled)
        expected_darts = 2 * expected_darts
    return signatures.view(np.uint64)


def _generate_darts(
    sets: WeightedSets, time_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the darts that hit each row before its time limit.

    Returns each dart's row index, fixed-point time and 16-bit coordinate hash. An element's
    (weight, time) plane is tiled with unit regions, whose hashes determine the number and
    positions of the darts they contain.
    """
    row_ids = bounds_to_row_ids(sets.bounds)
    num_weight_bins = np.ceil(sets.weights).astype(np.int32)
    counts = num_weight_bins * np.ceil(time_limits).astype(np.int64)[row_ids]
    element_ids = bounds_to_row_ids(lengths_to_bounds(counts))
    time_bins, weight_bins = np.divmod(
        ranges(0, counts).astype(np.int32), num_weight_bins[element_ids]
    )
    start_times = time_bins.astype(np.int64) << 32
    region_hashes = combine(sets.elements[element_ids], start_times | weight_bins)

    counts = _POISSON_TABLE[region_hashes.astype(np.uint16)]
    region_ids = bounds_to_row_ids(lengths_to_bounds(counts))
    darts = combine(region_hashes[region_ids], ranges(0, counts)).view(np.int64)
    element_ids = element_ids[region_ids]
    times = start_times[region_ids] | darts & 0xFFFFFFFF
    dart_weights = weight_bins[region_ids] + (darts >> 32 & 0xFFFF) / (1 << 16)
    row_ids = row_ids[element_ids]
    hits = np.flatnonzero(
        (times < time_limits[row_ids] * (1 << 32))
        & (dart_weights < sets.weights[element_ids])
    )
    return row_ids[hits], times[hits], darts[hits] >> 48 & 0xFFFF


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature band with its index, returning LSH keys of shape (rows, num_bands)."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinates in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = combine(keys, coordinates)
    return keys.view(np.int64)


def label_similar_components(sets: WeightedSets, threshold: float) -> np.ndarray:
    """Label each row with the lowest row index in its connected component.

    Two rows are connected if their exact similarity is at least ``threshold``. The traversal only
    compares against unvisited rows, so a group of duplicates takes a single pass. Rows with too
    much weight in unshared elements to reach the threshold are pruned up front.
    """
    totals = sets.totals()
    labels = np.arange(len(sets.bounds) - 1)
    elements, element_ids = distinct(sets.elements)
    shared = np.flatnonzero(np.bincount(element_ids)[element_ids] > 1)
    sets = WeightedSets(
        element_ids[shared], sets.weights[shared], np.searchsorted(shared, sets.bounds)
    )
    unvisited = np.flatnonzero(sets.totals() >= threshold * totals)
    stack = []
    candidates = None
    weights = np.zeros(len(elements))
    while len(unvisited):
        if not stack:
            stack = [unvisited[0]]
            unvisited = unvisited[1:]
            candidates = None
        row = stack.pop()
        candidates = candidates or sets.take(unvisited)
        row_slice = slice(sets.bounds[row], sets.bounds[row + 1])
        weights[sets.elements[row_slice]] = sets.weights[row_slice]
        min_weights = np.minimum(weights[candidates.elements], candidates.weights)
        weights[sets.elements[row_slice]] = 0
        intersection = row_sums(min_weights, candidates.bounds, np.float64)
        is_similar = intersection >= threshold * (
            totals[row] + totals[unvisited] - intersection
        )
        if is_similar.any():
            labels[unvisited[is_similar]] = labels[row]
            stack += unvisited[is_similar].tolist()
            unvisited = unvisited[~is_similar]
            candidates = None
    return labels
