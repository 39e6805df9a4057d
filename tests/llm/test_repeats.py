"""Tests that exact substring deduplication matches a brute-force lookup of all earlier substrings."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latchlog.llm import anchors, repeats, run_index
from latchlog.llm.arrays import from_binaries
from tests.llm import corpus
from tests.support import assert_rows, group_by, collect_rows

bytes_strategy = st.text("ab\0", min_size=1, max_size=25).map(str.encode)


def remove_repeats_by_brute_force(rows, min_length=50):
    """Yield (doc_id, removed spans, remaining bytes) for each row."""
    by_id = group_by(rows, lambda row: row["doc_id"])
    seen = set()
    yield from ((None, [], (row["text"] or "").encode()) for row in by_id.pop(None, []))
    for doc_id in sorted(by_id):
        texts = [(row["text"] or "").encode() for row in by_id[doc_id]]
        for data in texts:
            mask = bytearray(len(data))
            for pos in range(len(data) - min_length + 1):
                if data[pos : pos + min_length] in seen:
                    mask[pos : pos + min_length] = b"x" * min_length
            removed = [
                dict(start=m.start(), end=m.end()) for m in re.finditer(b"x+", mask)
            ]
            yield doc_id, removed, bytes(
                byte for byte, is_repeat in zip(data, mask) if not is_repeat
            )
        seen.update(
            data[pos : pos + min_length] for data in texts for pos in range(len(data))
        )


def build_index(indexed_texts, query_texts=()):
    symbols, offsets = run_index.joined(
        *from_binaries(pa.array([*indexed_texts, *query_texts]))
    )
    suffixes = run_index.suffix_array(symbols)
    suffixes = suffixes[suffixes < offsets[len(indexed_texts)]]
    return (
        run_index.RunLengthFMIndex(symbols, suffixes, np.zeros_like(suffixes)),
        offsets,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(bytes_strategy, min_size=1, max_size=4), bytes_strategy, st.integers(1, 30)
)
def test_matching_statistics_return_longest_match_lengths(
    indexed_texts, pattern, limit
):
    index, offsets = build_index(indexed_texts, [pattern])
    actual = index.matching_statistics(
        offsets[-2:-1], offsets[-1:] - 1, np.zeros(1, int), limit
    )
    for pos in range(len(pattern)):
        lengths = range(min(limit, len(pattern) - pos) + 1)
        longest = max(
            n
            for n in lengths
            if any(pattern[pos : pos + n] in text for text in indexed_texts)
        )
        assert actual[offsets[-2] + pos] == longest


def test_duplicate_texts_add_few_bwt_runs():
    text = corpus.generate_text(random.Random(0), 200).encode()
    assert build_index([text] * 100)[0].runs <= build_index([text])[0].runs + 2


@pytest.mark.parametrize(
    ("length", "index_bytes"), [(50, 1 << 20), (50, 1500), (24, 1 << 20)]
)
def test_remove_repeats_matches_brute_force(spark, length, index_bytes):
    rng = random.Random(10)
    shared = corpus.generate_text(rng, 30, "east")
    original = corpus.generate_text(rng, 400)
    suffixes = (shared[rng.randrange(60) :] for _ in range(60))
    texts = [
        corpus.generate_text(rng, 20) + suffix + corpus.generate_text(rng, 9)
        for suffix in suffixes
    ]
    texts += [
        corpus.apply_random_edits(rng, original, rng.randrange(30)) for _ in range(25)
    ] + [original] * 40
    texts += [f"<{size}>{string.printable[:size]}" for size in range(47, 54)]
    texts += ["x" * 60, "ab " * 20, original[:30], original[30:60]]
    rng.shuffle(texts)
    rows = corpus.make_documents(texts) + corpus.make_edge_case_documents()
    rng.shuffle(rows)
    docs = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, rows), "kept", "text_hash"
    )
    result_df = repeats.remove_repeats(docs, length, index_bytes)
    assert_rows(
        result_df.select("doc_id", "removed", "kept"),
        remove_repeats_by_brute_force(rows, length),
    )


def test_uncompressed_bytes_per_anchor_are_bounded():
    rng = random.Random(12)
    texts = [corpus.generate_text(rng, 300) for _ in range(20)] * 2
    ids = [rng.getrandbits(63) for _ in texts]
    block = pa.table(dict(block=[0] * len(texts), doc_id=ids, text=texts))
    occurrences = anchors._find_anchor_occurrences(block, length=50, shards=1)
    for packed, max_bytes_per_anchor in (
        (occurrences, 6),
        (anchors._assign_buckets(occurrences), 8),
    ):
        num_anchors = len(from_binaries(packed["anchors"], np.uint32)[0])
        columns = packed.drop_columns(["shard", "block"]).columns
        assert (
            0
            < sum(len(from_binaries(column)[0]) for column in columns)
            <= max_bytes_per_anchor * num_anchors
        )


def test_frequent_phrase_is_processed_in_batches_and_spans_are_merged(
    spark, monkeypatch
):
    rng = random.Random(13)
    phrase = corpus.generate_text(rng, 30, "east")
    fragments = (phrase[rng.randrange(60) : -rng.randrange(1, 60)] for _ in range(60))
    rows = corpus.make_documents(
        corpus.generate_text(rng, 9) + fragment + corpus.generate_text(rng, 9)
        for fragment in fragments
    )
    stored_columns = []
    original_stored = repeats.stored
    monkeypatch.setattr(
        repeats,
        "stored",
        lambda df: stored_columns.append(df.columns) or original_stored(df),
    )
    monkeypatch.setattr(repeats, "BATCH_BYTES", 200_000)
    docs = corpus.create_documents_df(spark, rows)
    spans = collect_rows(repeats.find_repeated_spans(docs, index_bytes=1500))

    expected_spans = (
        (doc_id, span)
        for doc_id, removed, _ in remove_repeats_by_brute_force(rows)
        for span in removed
    )
    expected = {
        (doc_id, pos)
        for doc_id, span in expected_spans
        for pos in range(span["start"], span["end"])
    }
    assert {
        (doc_id, pos) for doc_id, _, start, end in spans for pos in range(start, end)
    } == expected
    assert len(spans) < 10 * len(rows)
    assert stored_columns.count(["digest", "starts"]) > 1
