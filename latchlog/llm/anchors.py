"""Corpus partitioning that co-locates duplicate substrings without shuffling every substring.

A window's anchor (minimizer) is the smallest hash of its 32-byte substrings. Identical windows
have the same anchor, and adjacent windows usually do too, so there are far fewer anchors than
bytes. A window whose anchor occurs in no other document can't be a duplicate. Every other window
goes to its anchor's bucket (the ``home`` column), identified by the first block and text section
containing that anchor. Duplicated text is therefore shuffled as long passages, and the passages
in a bucket are similar to each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latchlog.llm import arrays
from latchlog.llm.arrays import (
    as_binaries,
    lengths_to_bounds,
    from_binaries,
    ranges,
    bounds_to_row_ids,
    run_bounds,
)
from latchlog.llm.tasks import (
    to_arrow_table,
    group_into_blocks,
    build_output_schema,
    stored,
)
from latchlog.llm.words import sliding_uint64

MIN_WINDOW_LENGTH = 8

# A shorter length gives fewer anchors, but common phrases then cause many false-positive matches.
_ANCHOR_BYTES = 32
# An occurrence takes six bytes and a bucket assignment eight. Wider fields may not compress well:
# the more shards there are, the less often anchors from the same text are adjacent.
_OCCURRENCES_SCHEMA = build_output_schema(
    shard="int64", block="int64", anchors="binary", sections="binary"
)
_BUCKETS_SCHEMA = build_output_schema(
    shard="int64", block="int64", anchors="binary", homes="binary"
)
_PASSAGES_SCHEMA = build_output_schema(
    doc_id="int64", text_hash="int64", start="int64", home="int32", passage="binary"
)
_SECTION_BYTES = 8192
_CACHE_BYTES = 1 << 15
# Passages also end at content-defined boundaries, so near-duplicates yield mostly identical ones.
_ANCHORS_PER_PASSAGE = 32
_MAX_PASSAGE_WINDOWS = 400


def find_shared_passages(docs: DataFrame, length: int, num_blocks: int) -> DataFrame:
    """Return (doc_id, text_hash, start, home, passage) covering all windows that documents share.

    Identical windows of ``length`` bytes land in passages with the same bucket (``home``). Hash
    collisions only add extra passages. Each block emits an anchor at most twice, so frequent
    anchors don't cause task skew.
    """
    text_blocks = group_into_blocks(docs, num_blocks)
    occurrences = text_blocks.applyInArrow(
        lambda block: _find_anchor_occurrences(block, length, num_blocks),
        _OCCURRENCES_SCHEMA,
    )
    buckets = stored(
        occurrences.groupBy("shard").applyInArrow(_assign_buckets, _BUCKETS_SCHEMA)
    )
    return text_blocks.cogroup(buckets.groupBy("block")).applyInArrow(
        lambda block, assignments: _extract_passages(
            block, assignments, length, num_blocks
        ),
        _PASSAGES_SCHEMA,
    )


def shares_long_anchor(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the passages in a task that share an anchor nearly as long as a window.

    Long anchors are too numerous to shuffle, but within a task they cheaply filter out passages
    that have only a short phrase in common.
    """
    starts, anchors = _find_anchor_runs(
        data, bounds, length, shards=1, anchor_bytes=length
    )
    pairs = np.sort(anchors << 31 | bounds_to_row_ids(np.searchsorted(starts, bounds)))
    anchors, passage_ids = np.divmod(pairs, 1 << 31)
    matches = np.flatnonzero(
        (np.diff(anchors) == 0) & (np.diff(passage_ids) > 0) & (anchors[1:] > 0)
    )
    return (
        np.bincount(
            np.append(passage_ids[matches], passage_ids[matches + 1]),
            None,
            len(bounds) - 1,
        )
        > 0
    )


def _find_anchor_runs(
    data: np.ndarray,
    bounds: np.ndarray,
    length: int,
    shards: int,
    anchor_bytes: int = _ANCHOR_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows with the same anchor.

    Anchors are packed as (shard, fingerprint). Windows crossing the end of a text get anchor 0.
    """
    is_complete = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(bounds), length - 1)
    is_complete[ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
    byte_ngrams = sliding_uint64(np.pad(data, (0, length)))
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data), _CACHE_BYTES):
        chunk_mask = is_complete[chunk_start : chunk_start + _CACHE_BYTES]
        ngram_hashes = arrays.mix64(
            byte_ngrams[chunk_start : chunk_start + len(chunk_mask) + length - 8]
        )
        min_hashes = (
            _window_min_hashes(ngram_hashes, length, anchor_bytes) | 1
        ) * chunk_mask
        run_starts = run_bounds(min_hashes)[:-1]
        starts.append(chunk_start + run_starts)
        anchors.append(min_hashes[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    run_starts = run_bounds(anchors)[:-1]
    mixed = arrays.mix64(anchors[run_starts])
    keys = arrays.hash_to_shard(mixed, shards) << 32 | np.maximum(
        mixed.astype(np.uint32), 1
    )
    return starts[run_starts], keys * (anchors[run_starts] > 0)


def _window_min_hashes(
    ngram_hashes: np.ndarray, length: int, anchor_bytes: int
) -> np.ndarray:
    """Compute each window's anchor from the hashes of the 8-byte n-grams at every offset."""
    last_offset = (min(length, anchor_bytes) // 8 - 1) * 8
    hashes = ngram_hashes[last_offset:]
    for offset in range(0, last_offset, 8):
        hashes = (
            hashes * arrays.GOLDEN_GAMMA + ngram_hashes[offset : offset + len(hashes)]
        )
    span = 1
    num_windows = len(ngram_hashes) + 8 - length
    while len(hashes) > num_windows:
        step = min(span, len(hashes) - num_windows)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _find_anchor_occurrences(block: pa.Table, length: int, shards: int) -> pa.Table:
    """Emit each anchor's occurrence in the block's first and last matching document, by shard.

    Sections are numbered across the block. If the numbers overflow, some sections share a bucket.
    """
    block = block.sort_by("doc_id")
    data, bounds = from_binaries(block["text"])
    starts, anchors = _find_anchor_runs(data, bounds, length, shards)
    row_ids = bounds_to_row_ids(np.searchsorted(starts, bounds))
    anchor_ids = pa.array(anchors).dictionary_encode().indices.to_numpy()
    first = run_bounds(np.maximum.accumulate(anchor_ids))[:-1]
    last = first.copy()
    np.maximum.at(last, anchor_ids, np.arange(len(anchor_ids)))
    selected = np.concatenate([first, last[row_ids[last] != row_ids[first]]])
    selected = selected[anchors[selected] > 0]
    selected = np.sort(anchors[selected] >> 32 << 32 | selected).astype(np.uint32)

    anchors = anchors[selected]
    row_ids = row_ids[selected]
    section_bounds = lengths_to_bounds(np.diff(bounds) // _SECTION_BYTES + 1)
    sections = (
        section_bounds[row_ids] + (starts[selected] - bounds[row_ids]) // _SECTION_BYTES
    )
    shard_bounds = run_bounds(anchors >> 32)
    shard_ids = anchors[shard_bounds[:-1]] >> 32
    fields = anchors.astype(np.uint32), sections.astype(np.uint16)
    columns = [shard_ids, pa.repeat(block["block"][0], len(shard_ids))]
    columns += (as_binaries(field, shard_bounds) for field in fields)
    return to_arrow_table(columns, _OCCURRENCES_SCHEMA)


def _assign_buckets(sightings: pa.Table) -> pa.Table:
    """Return each block's bucket assignments for anchors with more than one reported occurrence."""
    anchors, bounds = from_binaries(sightings["anchors"], np.uint32)
    order = np.sort(anchors.astype(np.int64) << 32 | np.arange(len(anchors))).astype(
        np.uint32
    )
    sections = from_binaries(sightings["sections"], np.uint16)[0]
    locations = (
        sightings["block"].to_numpy()[bounds_to_row_ids(bounds)] << 16 | sections
    )
    anchor_bounds = run_bounds(anchors[order])
    first_locations = np.minimum.reduceat(locations[order], anchor_bounds[:-1])
    anchor_buckets = arrays.mix64(first_locations.view(np.uint64)).astype(np.uint32) | 1
    buckets = np.empty(len(anchors), np.uint32)
    buckets[order] = (anchor_buckets * (np.diff(anchor_bounds) > 1))[
        bounds_to_row_ids(anchor_bounds)
    ]

    shared_indices = np.flatnonzero(buckets)
    block_bounds = np.searchsorted(shared_indices, bounds)
    assignments = (
        as_binaries(field[shared_indices], block_bounds) for field in (anchors, buckets)
    )
    return to_arrow_table(
        [sightings["shard"], sightings["block"], *assignments], _BUCKETS_SCHEMA
    )


def _extract_passages(
    block: pa.Table, assignments: pa.Table, length: int, shards: int
) -> pa.Table:
    fingerprints, shard_bounds = from_binaries(assignments["anchors"], np.uint32)
    shared_anchors = (
        assignments["shard"].to_numpy()[bounds_to_row_ids(shard_bounds)] << 32
        | fingerprints
    )
    order = np.argsort(shared_anchors)
    data, bounds = from_binaries(block["text"])
    starts, anchors = _find_anchor_runs(data, bounds, length, shards)
    buckets = from_binaries(assignments["homes"], np.int32)[0]
    buckets = arrays.look_up(shared_anchors[order], buckets[order], anchors)

    splits = run_bounds(buckets, np.cumsum(anchors % _ANCHORS_PER_PASSAGE == 0))[:-1]
    starts, buckets, ends = (
        starts[splits],
        buckets[splits],
        np.append(starts[splits], len(data))[1:],
    )
    passage_counts = -((starts - ends) // _MAX_PASSAGE_WINDOWS) * (buckets != 0)
    segment_ids = bounds_to_row_ids(lengths_to_bounds(passage_counts))
    starts = starts[segment_ids] + ranges(0, passage_counts) * _MAX_PASSAGE_WINDOWS
    sizes = np.minimum(ends[segment_ids] - starts, _MAX_PASSAGE_WINDOWS) + length - 1

    row_ids = np.searchsorted(bounds, starts, "right") - 1
    columns = [
        block["doc_id"].take(row_ids),
        block["text_hash"].take(row_ids),
        starts - bounds[row_ids],
    ]
    columns += buckets[segment_ids], as_binaries(
        data[ranges(starts, sizes)], lengths_to_bounds(sizes)
    )
    return to_arrow_table(columns, _PASSAGES_SCHEMA)
