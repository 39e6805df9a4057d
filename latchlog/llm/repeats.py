"""Exact substring deduplication: remove every long passage that occurs in an earlier document."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from latchlog.functions.sql import to_aliased_columns
from latchlog.llm.anchors import (
    MIN_WINDOW_LENGTH,
    find_shared_passages,
    shares_long_anchor,
)
from latchlog.llm.arrays import as_binaries, lengths_to_bounds, from_binaries, row_sums
from latchlog.llm.run_index import find_earlier_matches
from latchlog.llm.tasks import (
    BATCH_BYTES,
    to_arrow_table,
    broadcast_if_small,
    columns_except,
    build_output_schema,
    num_partitions_for,
    prepare_session,
    stored,
    total_text_bytes,
    text_column,
)
from latchlog.operators.joins import lookup

_MATCHES_SCHEMA = build_output_schema(
    digest="binary", match_start="int64", match_end="int64"
)
# Approximate uncompressed shuffle size of checking a single window for duplicates.
_SHUFFLED_BYTES_PER_WINDOW = 256


def find_repeated_spans(
    docs: DataFrame, length: int = 50, index_bytes: int = 2 << 20
) -> DataFrame:
    """Return (doc_id, text_hash, start, end) for byte spans found in documents with smaller ids.

    Spans may overlap and cover exactly the ``length``-byte substrings that also occur in such a
    document. Candidate passages are grouped by anchor. Identical passages are indexed once,
    under their first document, since they are duplicates in all later ones. Each task builds
    run-length indexes of about ``index_bytes`` and streams passages through them.
    """
    if length < MIN_WINDOW_LENGTH:
        raise ValueError(f"repeats must be at least {MIN_WINDOW_LENGTH} bytes long")
    parallelism = prepare_session(docs.sparkSession).sparkContext.defaultParallelism
    docs = docs.filter("doc_id IS NOT NULL")
    num_blocks = max(
        parallelism, num_partitions_for(total_text_bytes(docs), BATCH_BYTES)
    )
    passages = stored(find_shared_passages(docs, length, num_blocks))
    distinct_passages = stored(
        passages.groupBy("home", "passage").agg(
            *to_aliased_columns(first_id="min(doc_id)")
        )
    )
    digest = unhex(sha2("passage", 256))
    passages, distinct_passages = (
        df.withColumn("digest", digest) for df in (passages, distinct_passages)
    )
    matches = _find_matches(
        distinct_passages, length, index_bytes, num_blocks * BATCH_BYTES
    ).groupBy("digest")
    matches = matches.agg(
        *to_aliased_columns(matches="collect_list(struct(match_start, match_end))")
    )
    passage_matches = distinct_passages.select("digest", "first_id").join(
        matches, "digest", "left"
    )

    full_span = "array(struct(0L AS match_start, size AS match_end))"
    occurrences = passages.withColumn("size", F.length("passage").cast("long")).drop(
        "passage"
    )
    return (
        lookup(occurrences, passage_matches, ["digest"], "inner")
        .selectExpr("*", f"inline(if(doc_id > first_id, {full_span}, matches))")
        .select(
            "doc_id",
            "text_hash",
            *to_aliased_columns(start="start + match_start", end="start + match_end"),
        )
    )


def _find_matches(
    passages: DataFrame, length: int, index_bytes: int, bytes_per_pass: int
) -> DataFrame:
    """Find spans of distinct passages that also occur in a passage with a smaller ``first_id``."""
    parallelism = passages.sparkSession.sparkContext.defaultParallelism
    size_aggs = to_aliased_columns(
        size="sum(length(passage))", windows=f"sum(length(passage) - {length} + 1)"
    )
    group_sizes = stored(passages.groupBy("home").agg(*size_aggs))
    is_skewed = col("size") > index_bytes
    totals = group_sizes.agg(F.sum("size"), F.sum(when(is_skewed, col("windows"))))
    total_bytes, num_skewed_windows = totals.fillna(0).first()
    skewed_keys = broadcast_if_small(group_sizes.filter(is_skewed).select("home"))

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.filter(
            shares_long_anchor(*from_binaries(shard["passage"]), length)
        )
        shard = shard.sort_by([("home", "ascending"), ("first_id", "ascending")])
        sort_keys = shard["home"].to_numpy(), shard["first_id"].to_numpy()
        row_ids, starts, ends = find_earlier_matches(
            *from_binaries(shard["passage"]), *sort_keys, length
        )
        return to_arrow_table(
            [shard["digest"].take(row_ids), starts, ends], _MATCHES_SCHEMA
        )

    shard_id = pmod(
        xxhash64("home"),
        lit(max(parallelism, num_partitions_for(2 * total_bytes, index_bytes))),
    )
    sharded_passages = passages.join(skewed_keys, "home", "left_anti").withColumn(
        "shard", shard_id
    )
    matches = stored(
        sharded_passages.groupBy("shard").applyInArrow(search_shard, _MATCHES_SCHEMA)
    )
    if not num_skewed_windows:
        return matches
    num_passes = num_partitions_for(
        num_skewed_windows * _SHUFFLED_BYTES_PER_WINDOW, bytes_per_pass
    )
    skewed_passages = passages.join(skewed_keys, "home", "left_semi")
    return matches.union(_find_skewed_matches(skewed_passages, length, num_passes))


def _find_skewed_matches(
    passages: DataFrame, length: int, num_passes: int
) -> DataFrame:
    """Find matches for skewed ``home`` keys by exploding their passages into sliding windows.

    This handles groups too large for one index, such as those of boilerplate phrases. Windows
    are far larger than their source text, so each pass processes one hash bucket and frees its
    shuffle files before the next. Overlapping or adjacent matches are then merged into spans.
    """
    windows = passages.selectExpr(
        "*", f"explode(sequence(0L, length(passage) - {length})) AS start"
    ).withColumn("window", expr(f"substring(passage, start + 1, {length})"))
    bucket = pmod(xxhash64("window"), lit(num_passes))
    pass_results = (
        stored(_find_repeated_windows(windows.filter(bucket == i)))
        for i in range(num_passes)
    )
    repeats = reduce(DataFrame.union, pass_results).groupBy("digest")
    repeats = repeats.agg(
        *to_aliased_columns(starts="sort_array(flatten(collect_list(starts)))")
    )
    first_starts = f"filter(starts, (own, n) -> coalesce(own - get(starts, n - 1) > {length}, true))"
    last_starts = f"filter(starts, (own, n) -> coalesce(get(starts, n + 1) - own > {length}, true))"
    to_span = f"(low, high) -> struct(low AS match_start, high + {length} AS match_end)"
    return repeats.selectExpr(
        "digest", f"inline(zip_with({first_starts}, {last_starts}, {to_span}))"
    )


def _find_repeated_windows(windows: DataFrame) -> DataFrame:
    """Return (digest, starts) with the offsets of windows that also occur in an earlier passage."""
    id_range_aggs = to_aliased_columns(
        earliest_id="min(first_id)", latest_id="max(first_id)"
    )
    shared_windows = (
        windows.groupBy("window").agg(*id_range_aggs).filter("earliest_id < latest_id")
    )
    repeats = lookup(windows, shared_windows, ["window"], "inner").filter(
        "first_id > earliest_id"
    )
    return repeats.groupBy("digest").agg(
        *to_aliased_columns(starts="collect_list(start)")
    )


def remove_repeats(
    docs: DataFrame, length: int = 50, index_bytes: int = 2 << 20
) -> DataFrame:
    """Add ``removed`` (merged spans from ``find_repeated_spans``) and ``kept`` (remaining bytes).

    Text is read as UTF-8 and a span boundary may split a character, so ``kept`` is binary.
    Substrings are matched against the original input and never cross document boundaries. Null
    text is treated as empty. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching on both sides. Existing columns with these two
    names are replaced.
    """
    spans = find_repeated_spans(docs, length, index_bytes).groupBy(
        "doc_id", "text_hash"
    )
    spans = stored(
        spans.agg(
            *to_aliased_columns(spans="sort_array(collect_list(struct(start, end)))")
        )
    )
    df = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        xxhash64(text_column()).alias("text_hash"),
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "removed array<struct<start: long, end: long>>, kept binary"
    )
    df = lookup(df, spans, ["doc_id", "text_hash"])
    df = df.withColumn("cut", remove_spans_udf(text_column("row.text"), "spans"))
    return df.select(*columns_except(docs, ["removed", "kept"], inside="row"), "cut.*")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, bounds = from_binaries(texts)
    keep_mask, removed = np.ones(len(data), bool), []
    for offset, doc_spans in zip(bounds.tolist(), spans.to_pylist()):
        merged = []
        for span in doc_spans or ():
            keep_mask[offset + span["start"] : offset + span["end"]] = False
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        removed.append(merged)
    kept = as_binaries(data[keep_mask], lengths_to_bounds(row_sums(keep_mask, bounds)))
    return pa.StructArray.from_arrays(
        [pa.array(removed, spans.type), kept], ["removed", "kept"]
    )
