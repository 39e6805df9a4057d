"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from latchlog.functions.sql import to_aliased_columns
from latchlog.llm.arrays import (
    as_binaries,
    lengths_to_bounds,
    ranges,
    release_memory,
    bounds_to_row_ids,
)
from latchlog.llm.bin_plan import Plan, plan_bins
from latchlog.llm.prefix_sums import PrefixSums
from latchlog.llm.tasks import (
    to_arrow_table,
    columns_except,
    build_output_schema,
    quoted,
    spread,
    stored,
    text_column,
)
from latchlog.llm.vocabularies import text_tokenizer
from latchlog.storage.frames import create_small_df

_PIECES_SCHEMA = build_output_schema(
    doc_id="int64", piece="int32", start="int64", length="int64", ids="binary"
)
_SLOTS_SCHEMA = "group long, first_rank long, end_rank long, first_bin long, per_bin long, start long"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id``, and split it if it exceeds ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids). Every piece of a document except the last has
    ``capacity`` tokens, and ``start`` is the piece's token offset in the document. ``ids`` holds
    little-endian unsigned 32-bit integers. A null or blank text yields only the EOS token. Each
    row is processed independently, even if its id is null or duplicated.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.Table:
        ids, bounds = text_tokenizer(tokenizer_file)(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_token_id)
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = bounds_to_row_ids(lengths_to_bounds(piece_counts))
        piece_idx = ranges(0, piece_counts)
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
        packed_ids = as_binaries(
            ids.astype("<i4", copy=False), lengths_to_bounds(lengths)
        )
        doc_ids = batch["doc_id"].take(doc_idx)
        return to_arrow_table(
            [doc_ids, piece_idx, piece_idx * capacity, lengths, packed_ids],
            _PIECES_SCHEMA,
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from split_batch(batch).to_batches()
            release_memory()

    texts = docs.select(col("doc_id").cast("long"), text_column())
    return spread(texts).mapInArrow(split_batches, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    A single bin-packing plan is built from the corpus's length histogram, using dominance
    reduction followed by best fit. Pieces of each length are ranked in hash order and assigned to
    slots in the plan by rank. The size of the plan depends only on the capacity. Sequences are
    numbered from 0 and have no gaps. Out-of-range lengths are rejected, and existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    hashable_columns = [
        quoted(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    keyed_df = pieces.select(
        struct("*").alias("row"),
        coalesce(col("length").cast("long"), lit(0)).alias("group"),
        xxhash64(*hashable_columns).alias("key"),
    )
    ranks = PrefixSums(stored(keyed_df).withColumn("amount", lit(1)))
    plan = plan_bins(dict(ranks.totals().head(capacity + 1)), capacity)
    slots = create_small_df(pieces.sparkSession, list(_iter_slots(plan)), _SLOTS_SCHEMA)
    assigned_df = ranks.running().join(broadcast(slots), "group")
    new_columns = {
        "sequence_id": "first_bin + (before - first_rank) DIV per_bin",
        "offset": "start + (before - first_rank) % per_bin * group",
    }
    assigned_df = assigned_df.filter("first_rank <= before AND before < end_rank")
    return assigned_df.select(
        *columns_except(pieces, new_columns, inside="row"),
        *to_aliased_columns(**new_columns)
    )


def _iter_slots(plan: Plan) -> Iterator[tuple]:
    """Yield one row per length in each pattern, mapping a range of piece ranks to bins and offsets."""
    assigned_counts, first_bin = Counter(), 0
    for pattern, num_bins in plan:
        start = 0
        for length, run in groupby(pattern):
            per_bin = len(list(run))
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + per_bin * num_bins, first_bin, per_bin, start
            assigned_counts[length] += per_bin * num_bins
            start += per_bin * length
        first_bin += num_bins


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences.

    Returns (sequence_id, ids, offsets, doc_ids), where ``offsets`` holds the start of each piece.
    """
    pieces_agg = to_aliased_columns(
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))"
    )
    columns = to_aliased_columns(
        ids="aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))",
        offsets="pieces.offset",
        doc_ids="pieces.doc_id",
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(*pieces_agg)
        .select("sequence_id", *columns)
    )
