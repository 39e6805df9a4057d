"""Run-length Burrows-Wheeler (BWT) index with run boundary samples, and matching statistics.

Implements the r-index of Gagie, Navarro and Prezza (2018). Patterns are streamed through it as in
Boucher et al. (2021), in batches, so that each step takes only a few vectorised array operations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from latchlog.llm.arrays import bounds_to_row_ids, row_sums, run_bounds

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
_SEPARATOR = 1
_NEIGHBOUR_OFFSETS = np.array([[0], [1]])


def joined(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate byte strings into a symbol array, terminating each with a non-byte separator."""
    symbols = np.insert(data.astype(np.uint16) + _SEPARATOR + 1, bounds[1:], _SEPARATOR)
    return symbols, bounds + np.arange(len(bounds))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass re-sorts only tied suffixes."""
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys[: max(size - offset, 0)] |= symbols[offset:]
    sorted_suffixes = np.empty(size, np.int64)
    rows = np.arange(size)
    suffixes = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    prefix_length = _SYMBOLS_PER_KEY
    key_order = np.argsort(keys)
    while len(rows):
        sorted_suffixes[rows] = suffixes = suffixes.take(key_order)
        is_first = np.diff(keys.take(key_order), prepend=-1, append=-1) != 0
        ranks[suffixes] = new_ranks = np.maximum.accumulate((rows + 1) * is_first[:-1])
        tied = np.flatnonzero(~(is_first[:-1] & is_first[1:]))
        rows = rows.take(tied)
        suffixes = suffixes.take(tied)
        keys = new_ranks.take(tied) << 32 | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        # The keys are already nearly sorted, which the stable sort exploits.
        key_order = np.argsort(keys, kind="stable")
        prefix_length = 2 * prefix_length
    return sorted_suffixes


class RunLengthFMIndex:
    """FM-index over multiple string collections, storing only the text and its BWT runs.

    ``suffixes`` holds the suffixes of complete strings in ``symbols``, sorted within each
    collection. ``collections`` holds each suffix's collection id, in ascending order.
    """

    def __init__(
        self, symbols: np.ndarray, suffixes: np.ndarray, collections: np.ndarray
    ):
        bwt = symbols[suffixes - 1]
        bounds = run_bounds(collections, bwt)
        starts, ends = bounds[:-1], bounds[1:]
        keys = _run_sort_key(collections[starts], bwt[starts]) | starts
        order = np.argsort(keys)

        def sort_and_pad(values: np.ndarray, end_sentinel: int = 0) -> np.ndarray:
            """Sort by run key and pad with sentinels, so every search falls between two runs."""
            return np.concatenate([[0], values[order], [end_sentinel]])

        self._symbols = symbols
        self._keys = sort_and_pad(keys, np.iinfo(np.int64).max)
        self._lengths = sort_and_pad(ends - starts)
        # Text positions of each run's last and first symbols.
        self._samples = np.stack(
            [sort_and_pad(suffixes[ends - 1] - 1), sort_and_pad(suffixes[starts] - 1)]
        )
        # The sorted runs form the first column, which gives the last-to-first (LF) mapping.
        self._targets = np.cumsum(self._lengths) - self._lengths

    @property
    def runs(self) -> int:
        return len(self._keys) - 2

    def matching_statistics(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        collections: np.ndarray,
        limit: int,
        least: int = 0,
    ) -> np.ndarray:
        """Return the longest match length at each position of each span, within its collection.

        Lengths are capped at ``limit`` and are 0 outside the spans. Each span is scanned
        backwards. If the BWT has the query symbol in the current row, the match extends by one.
        Otherwise the best row is the end of that symbol's previous run or the start of its next
        run, and their samples give the text positions to compare. The scan stops early once no
        match of ``least`` symbols can start in the rest of the span.
        """
        windows = sliding_window_view(np.pad(self._symbols, (0, limit)), limit + 1)
        match_lengths = np.zeros(len(self._symbols), np.int32)
        pos, (row, length) = ends, np.zeros((2, len(ends)), np.int64)
        while len(
            active := np.flatnonzero(pos - starts >= np.maximum(least - length, 1))
        ):
            pos = pos[active] - 1
            starts = starts[active]
            collections = collections[active]
            key = _run_sort_key(collections, self._symbols[pos]) | row[active]
            run = np.searchsorted(self._keys, key, "right") - 1
            run_offset = key - self._keys[run]
            row = self._targets[run] + run_offset
            length = np.minimum(length[active] + 1, limit)

            mismatched = np.flatnonzero(run_offset >= self._lengths[run])
            adjacent_runs = run[mismatched] + _NEIGHBOUR_OFFSETS
            differs = (
                windows[self._samples[_NEIGHBOUR_OFFSETS, adjacent_runs]]
                != windows[pos[mismatched]]
            )
            differs[..., limit] = True
            prev_lcp, next_lcp = differs.argmax(axis=2) * (
                self._keys[adjacent_runs] >> 32 == key[mismatched] >> 32
            )
            row[mismatched] = self._targets[adjacent_runs[1]] - (prev_lcp > next_lcp)
            length[mismatched] = np.minimum(
                np.maximum(prev_lcp, next_lcp), length[mismatched]
            )
            match_lengths[pos] = length
        return match_lengths


def _run_sort_key(collections: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Pack collection and symbol into a run sort key, leaving the low 32 bits for the row."""
    return (collections.astype(np.int64) << _SYMBOL_BITS | symbols) << 32


def _group_suffixes(
    suffixes: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort suffixes by group and return them with their group ids."""
    packed_keys = np.sort(groups << 32 | np.arange(len(suffixes)))
    return suffixes.take(packed_keys & 0xFFFFFFFF), packed_keys >> 32


def find_earlier_matches(
    data: np.ndarray,
    bounds: np.ndarray,
    group_keys: np.ndarray,
    order_keys: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (string id, start, end) for spans of ``length``-byte matches with earlier strings.

    Strings must be sorted by group key and order key; earlier means a smaller order key in the
    same group. Each group is recursively halved by order key, and each later half is queried
    against the index of its earlier half. A string is therefore compared with every earlier one
    exactly once, and never with itself. Levels run bottom-up, and fully matched strings are
    pruned because they contribute no new substrings.
    """
    symbols, bounds = joined(data, bounds)
    pos_to_string = bounds_to_row_ids(bounds).astype(np.int32)
    sizes = np.diff(bounds)
    group_bounds = run_bounds(group_keys)
    global_rank = bounds_to_row_ids(run_bounds(group_keys, order_keys))
    group_ids = bounds_to_row_ids(group_bounds)
    rank = global_rank - global_rank[group_bounds[group_ids]]
    max_rank = rank[group_bounds[group_ids + 1] - 1]

    suffixes = suffix_array(symbols)
    is_match = np.zeros(len(symbols), bool)
    # Keep each group's suffixes contiguous to improve memory locality in the lookups below.
    suffixes, _ = _group_suffixes(suffixes, group_ids[pos_to_string[suffixes]])
    for level in range(int(rank.max(initial=0)).bit_length()):
        half_size = 1 << level
        is_active = (max_rank >= half_size) & (
            row_sums(is_match, bounds) < sizes - length
        )
        suffixes = suffixes.compress(np.repeat(is_active, sizes).take(suffixes))
        pair_ids = bounds_to_row_ids(run_bounds(group_ids, rank // (2 * half_size)))
        is_query = is_active & (rank & half_size > 0)
        is_indexed = ~is_query & np.isin(pair_ids, pair_ids[is_query])
        indexed_suffixes = suffixes.compress(
            np.repeat(is_indexed, sizes).take(suffixes)
        )
        index = RunLengthFMIndex(
            symbols,
            *_group_suffixes(
                indexed_suffixes, pair_ids.take(pos_to_string.take(indexed_suffixes))
            ),
        )
        starts = bounds[:-1][is_query]
        ends = bounds[1:][is_query] - 1
        match_lengths = index.matching_statistics(
            starts, ends, pair_ids[is_query], limit=length, least=length
        )
        is_match |= match_lengths == length

    starts, ends = np.flatnonzero(np.diff(is_match, prepend=False)).reshape(-1, 2).T
    string_ids = pos_to_string[starts]
    return (
        string_ids,
        starts - bounds[string_ids],
        ends - bounds[string_ids] + length - 1,
    )
