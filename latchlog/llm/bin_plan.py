"""Bin packing on a histogram of item sizes, whose length is bounded by the bin capacity.

Items of the same size are interchangeable, so a plan is a list of (pattern, bin count) pairs, where
a pattern lists the sizes in one bin. Cost scales with the number of distinct sizes, not of items.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]
Plan = list[tuple[Pattern, int]]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Fix the bins that are provably optimal, then pack the rest with best-fit decreasing."""
    if not all(0 < size <= capacity for size in histogram):
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    return fix_dominant_bins(counts) + best_fit_decreasing(counts)


def fix_dominant_bins(counts: np.ndarray) -> Plan:
    """Apply Martello and Toth's reduction (1990), removing packed items from ``counts`` in place.

    Bin A dominates bin B with the same largest item if B's items can be grouped so that each
    group is no larger than a corresponding item of A. Swapping those never overfills a bin, so a
    bin that dominates all alternatives is part of some optimal packing. Removing items creates
    no new alternatives, so a dominant bin is repeated until its items run out.
    """
    plan: Plan = []
    while True:
        previous_plan_size = len(plan)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (partners := _find_dominant_partners(counts, size)) is not None
            ):
                sizes, counts_per_bin = np.unique([size, *partners], return_counts=True)
                num_bins = int((counts[sizes] // counts_per_bin).min())
                counts[sizes] -= num_bins * counts_per_bin
                plan.append(((size, *partners), num_bins))
        if len(plan) == previous_plan_size:
            return plan


def _find_dominant_partners(counts: np.ndarray, size: int) -> Pattern | None:
    """Return up to two items that form a dominant bin with ``size``, or None if none is found."""
    free_space = len(counts) - 1 - size
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    if other_counts[free_space]:
        return (free_space,)
    # Items that fit, in ascending order. More than three of one size can't affect the result.
    items = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if len(items) < 2 or items[:2].sum() > free_space:
        return tuple(items[-1:].tolist())
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None

    # Two more items fit, but not three. Pair each item with the largest preceding one that fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    larger = items[pair_indices >= 0]
    smaller = items[pair_indices[pair_indices >= 0]]
    best_pair = [items[-1], items[pair_indices[-1]] if pair_indices[-1] >= 0 else 0]
    if ((larger + smaller <= best_pair[0]) | (smaller <= best_pair[1])).all():
        return tuple(int(item) for item in best_pair if item)
    return None


def best_fit_decreasing(counts: np.ndarray) -> Plan:
    """Place each item, largest first, in the fullest bin it fits, batching identical bins."""
    capacity = len(counts) - 1
    groups: list[tuple[int, Pattern, int]] = (
        []
    )  # (free space, pattern, bin count), fullest first
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            index = bisect_left(groups, (size,))
            free_space, pattern, num_bins = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            # The chosen bin remains the best fit until it has no space for another such item.
            items_per_bin = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            insort(
                groups,
                (
                    free_space - items_per_bin * size,
                    pattern + (size,) * items_per_bin,
                    num_filled,
                ),
            )
            if pattern and num_filled < num_bins:
                insort(groups, (free_space, pattern, num_bins - num_filled))
            remaining -= items_per_bin * num_filled
    return [(pattern, num_bins) for _, pattern, num_bins in groups]
