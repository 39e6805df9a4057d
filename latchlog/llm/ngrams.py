"""Count a corpus's n-grams in a sharded Bloom filter, and look up the n-grams of texts in it."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from latchlog.llm import arrays, bloom, tasks
from latchlog.llm.arrays import (
    as_binaries,
    lengths_to_bounds,
    from_binaries,
    run_bounds,
    hash_to_shard,
)
from latchlog.llm.tasks import (
    BATCH_BYTES,
    num_partitions_for,
    total_text_bytes,
    text_column,
)
from latchlog.llm.words import iter_batch_slices, word_hashes

_END_TOKEN = 1
_TEXT_BYTES_PER_SHARD = 6 << 20
_PROBE_BYTES = 1 << 19


class Ngrams:
    """The tokens of a batch of texts, with the hashes of the n-grams ending at each token.

    Tokens are the words, with ASCII letters lower-cased, followed by one end token per text. The
    end token also precedes each text as the context of its first word. An n-gram that would start
    before that has the hash 0.
    """

    def __init__(self, texts: pa.Array, order: int):
        words, bounds = word_hashes(texts, fold_case=True)
        self.tokens = np.insert(words, bounds[1:], _END_TOKEN)
        self.bounds = bounds + np.arange(len(bounds))
        self.hashes = np.empty((order, len(self.tokens)), np.uint64)
        self.hashes[0] = self.tokens
        positions = arrays.ranges(0, np.diff(self.bounds))
        for n in range(1, order):
            ngram_hashes = arrays.combine(np.roll(self.hashes[n - 1], 1), self.tokens)
            self.hashes[n] = ngram_hashes * (positions >= n - 1)

    def levels(self, look_up_levels: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return each n-gram's count level as an array of shape (order, tokens).

        ``look_up_levels`` maps distinct hashes to their levels. An n-gram cannot be more frequent
        than its sub-n-grams, so its level is capped by theirs. This removes most false positives
        and skips the lookup for n-grams with a sub-n-gram of level 0.
        """
        levels = np.zeros(self.hashes.shape, np.uint8)
        max_levels = np.full(len(self.tokens), bloom.LEVELS, np.uint8)
        for hashes, order_levels in zip(self.hashes, levels, strict=True):
            probe_idx = np.flatnonzero((max_levels > 0) & (hashes > 0))
            codes, keys = pd.factorize(hashes[probe_idx])
            order_levels[probe_idx] = np.minimum(
                look_up_levels(keys)[codes], max_levels[probe_idx]
            )
            max_levels = np.minimum(order_levels, np.roll(order_levels, 1))
        return levels

    def contexts(self, levels: np.ndarray) -> np.ndarray:
        """Return the level of each n-gram's context (all but its last token), for orders 2 and up."""
        return np.roll(levels[:-1], 1, axis=1) * (self.hashes[1:] > 0)


# Callback that takes a (doc_id, text, copies) table, its n-grams, and each n-gram's level.
Reader = Callable[[pa.Table, Ngrams, np.ndarray], pa.Table]


@dataclass(frozen=True)
class NgramFilter:
    """A Bloom filter of n-gram counts, stored as a (shard, cells) table that scales with the corpus."""

    table: DataFrame
    shards: int
    order: int
    broadcast_bytes: int

    @classmethod
    def count(cls, docs: DataFrame, order: int, broadcast_bytes: int) -> "NgramFilter":
        """Count all n-grams up to ``order``, pre-aggregating each batch to avoid hot keys."""
        num_shards = num_partitions_for(total_text_bytes(docs), _TEXT_BYTES_PER_SHARD)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for hashes in Ngrams(batch["text"], order).hashes:
                    keys, counts = np.unique(hashes[hashes > 0], return_counts=True)
                    yield _partition_by_shard(
                        keys, num_shards, counts=counts.astype(np.uint32)
                    )

        texts = tasks.spread(docs.select(text_column()))
        partial_counts = texts.mapInArrow(
            count_ngrams, "shard long, fingerprints binary, counts binary"
        )
        table = partial_counts.groupBy("shard").applyInArrow(
            _build_shard, "shard long, cells binary"
        )
        return cls(tasks.stored(table), num_shards, order, broadcast_bytes)

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        """The full filter as a broadcast variable, or None if it exceeds ``broadcast_bytes``."""
        sizes = self.table.select("shard", length("cells").alias("size"))
        if (
            sizes.agg(F.sum("size")).first()[0] or 0
        ) + 16 * self.shards > self.broadcast_bytes:
            return None
        shards = [bloom.EMPTY_SHARD] * self.shards
        for shard, cells in self.table.toLocalIterator():
            shards[shard] = np.frombuffer(cells, np.uint64)
        full_filter = bloom.CountFilter(
            np.concatenate(shards), lengths_to_bounds(list(map(len, shards)))
        )
        return self.table.sparkSession.sparkContext.broadcast(full_filter)

    def read(self, docs: DataFrame, reader: Reader, schema: str) -> DataFrame:
        """Apply ``reader`` to batches of documents.

        Uses the broadcast filter if there is one, and a shuffle otherwise. Both probe the same bits.
        """
        if self._broadcast is None:
            return self._read_by_shuffle(docs, reader, schema)
        broadcast_filter = self._broadcast
        num_shards = self.shards
        order = self.order

        def look_up_levels(keys: np.ndarray) -> np.ndarray:
            return broadcast_filter.value.levels(
                hash_to_shard(keys, num_shards), keys.astype(np.uint32)
            )

        def probe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrays.release_memory()
            for batch in batches:
                for row_slice in iter_batch_slices(batch["text"], _PROBE_BYTES):
                    ngrams = Ngrams(batch["text"][row_slice], order)
                    levels = ngrams.levels(look_up_levels)
                    yield from reader(
                        pa.table(batch[row_slice]), ngrams, levels
                    ).to_batches()

        input_df = docs.select(
            col("doc_id").cast("long"), text_column(), expr("1L AS copies")
        )
        return tasks.spread(input_df).mapInArrow(probe_batches, schema)

    def _read_by_shuffle(
        self, docs: DataFrame, reader: Reader, schema: str
    ) -> DataFrame:
        """Apply ``reader`` without a broadcast, shuffling each document block's keys to their shards."""
        num_shards, order = self.shards, self.order

        def build_requests(block: pa.Table) -> pa.Table:
            shard_keys = pa.table(
                _partition_by_shard(
                    _sorted_unique_keys(Ngrams(block["text"], order)), num_shards
                )
            )
            return shard_keys.append_column(
                "block", pa.repeat(block["block"][0], len(shard_keys))
            )

        def apply_reader(block: pa.Table, responses: pa.Table) -> pa.Table:
            ngrams = Ngrams(block["text"], order)
            levels, _ = from_binaries(responses.sort_by("shard")["levels"])
            look_up_levels = partial(
                arrays.look_up, _sorted_unique_keys(ngrams), levels
            )
            return reader(block, ngrams, ngrams.levels(look_up_levels))

        blocks = tasks.group_into_blocks(
            docs, num_partitions_for(total_text_bytes(docs), BATCH_BYTES // order)
        )
        requests = blocks.applyInArrow(
            build_requests, "shard long, fingerprints binary, block long"
        )
        cogrouped = requests.groupBy("shard").cogroup(self.table.groupBy("shard"))
        responses = cogrouped.applyInArrow(
            _look_up_levels, "shard long, block long, levels binary"
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            apply_reader, schema
        )


def _sorted_unique_keys(ngrams: Ngrams) -> np.ndarray:
    keys = np.sort(ngrams.hashes, axis=None)
    return keys[run_bounds(keys)[:-1]]


def _partition_by_shard(
    keys: np.ndarray, num_shards: int, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack keys into one row per shard. The keys must be sorted in ascending order."""
    shard_ids = hash_to_shard(keys, num_shards)
    bounds = run_bounds(shard_ids)
    columns = {"fingerprints": keys.astype(np.uint32), **extra_columns}
    packed = {name: as_binaries(values, bounds) for name, values in columns.items()}
    return pa.record_batch({"shard": shard_ids[bounds[:-1]], **packed})


def _build_shard(tallies: pa.Table) -> pa.Table:
    fingerprints, _ = from_binaries(tallies["fingerprints"], np.uint32)
    counts, _ = from_binaries(tallies["counts"], np.uint32)
    pairs = np.sort(fingerprints.astype(np.uint64) << 32 | counts)
    group_bounds = run_bounds(pairs >> 32)
    totals = arrays.row_sums(pairs.astype(np.uint32), group_bounds)
    cells = bloom.build_shard(pairs[group_bounds[:-1]] >> 32, totals)
    return pa.table({"shard": tallies["shard"][:1], "cells": [cells.tobytes()]})


def _look_up_levels(questions: pa.Table, shard: pa.Table) -> pa.Table:
    cells = (
        from_binaries(shard["cells"], np.uint64)[0] if len(shard) else bloom.EMPTY_SHARD
    )
    fingerprints, bounds = from_binaries(questions["fingerprints"], np.uint32)
    shard_filter = bloom.CountFilter(cells, lengths_to_bounds([len(cells)]))
    levels = shard_filter.levels(np.zeros(len(fingerprints), np.intp), fingerprints)
    return questions.select(["shard", "block"]).append_column(
        "levels", as_binaries(levels, bounds)
    )
