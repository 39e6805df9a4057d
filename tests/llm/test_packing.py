"""Tests for sequence packing: token preservation, efficiency and optimality of the reduction step."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from latchlog.llm import bin_plan, packing, vocabularies
from tests.llm import corpus
from tests.support import collect_records

CAPACITY = 30
sizes_strategy = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=10)


def build_histogram(items):
    return np.bincount(np.array(items, int), minlength=CAPACITY + 1)


def expand_bins(plan):
    return [pattern for pattern, num_bins in plan for _ in range(num_bins)]


@cache
def fewest_bins(items, loads=()):
    if not items:
        return len(loads)
    candidates = [
        (*loads[:i], load + items[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        fewest_bins(items[1:], tuple(sorted(c)))
        for c in candidates
        if max(c) <= CAPACITY
    )


@settings(max_examples=400, deadline=None, database=None)
@given(sizes_strategy)
def test_fixed_bins_belong_to_an_optimal_packing(items):
    counts = build_histogram(items)
    fixed_bins = expand_bins(bin_plan.fix_dominant_bins(counts))
    remaining = tuple(np.repeat(np.arange(CAPACITY + 1), counts).tolist())
    assert sorted(sum(fixed_bins, remaining)) == sorted(items) and all(
        sum(b) <= CAPACITY for b in fixed_bins
    )
    assert len(fixed_bins) + fewest_bins(remaining[::-1]) == fewest_bins(
        tuple(sorted(items)[::-1])
    )


def test_reduction_uses_fewer_bins_than_best_fit_alone():
    items = [15, 14, 9, 9, 7, 6]
    assert len(expand_bins(bin_plan.best_fit_decreasing(build_histogram(items)))) == 3
    bins = expand_bins(bin_plan.plan_bins(Counter(items), CAPACITY))
    assert sorted(map(sorted, bins)) == [[6, 9, 15], [7, 9, 14]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    bins = expand_bins(bin_plan.best_fit_decreasing(build_histogram(items)))
    assert sorted(map(sum, bins)) == sorted(loads)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    counts = {size: 10**12 // (size + 50) for size in range(1, 513)}
    plan = bin_plan.plan_bins(counts, 512)
    assert len(plan) <= 4 * 512
    assert sum(sum(pattern) * num_bins for pattern, num_bins in plan) == sum(
        map(math.prod, counts.items())
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_document_tokens(spark, name):
    rng = random.Random(2)
    path = vocabularies.tokenizer_path(name)
    capacity = 256
    rows = corpus.make_documents(
        corpus.generate_text(rng, rng.randint(1, 120)) for _ in range(200)
    )
    rows += corpus.make_edge_case_documents()
    pieces_df = packing.tokenize_and_split(
        corpus.add_conflicting_columns(corpus.create_documents_df(spark, rows)),
        path,
        capacity,
        1,
    )
    pieces_df = pieces_df.selectExpr("*", "map(1, 2) AS key", "0 AS offset")
    packed_df = packing.pack_pieces(pieces_df, capacity)
    sequences = collect_records(packing.assemble_sequences(packed_df))

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    actual = Counter()
    for row in rows:
        ids = (*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1)
        starts = range(0, len(ids), capacity)
        expected.update(
            (row["doc_id"], ids[start : start + capacity]) for start in starts
        )
    for sequence in sequences:
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual.update(
            zip(sequence.doc_ids, (tuple(part.tolist()) for part in parts), strict=True)
        )
        assert sequence.offsets[0] == 0 and len(sequence.ids) <= 4 * capacity
    assert actual == expected
    assert (
        len(sequences) <= 2 + sum(len(ids) for _, ids in expected.elements()) / capacity
    )


@cache
def whole_text_tokenizer(path):
    return Tokenizer.from_file(path)


FRAGMENTS = [*"aZéİΣß中한\u1112\u1161\u0301\u0958\xa0\x1c7.,!?'-  \n", "'S", "Word"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_tokenization_matches_whole_text_tokenization(texts):
    path = vocabularies.tokenizer_path("word_bpe_49k.json")
    ids, offsets = vocabularies.text_tokenizer(path)(pa.array(texts))
    expected = whole_text_tokenizer(path).encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_cache_eviction_does_not_change_token_ids():
    word_cache = vocabularies.WordEncodingCache(
        lambda words: [list(word.encode()) for word in words], capacity=4
    )
    for text in ("a bb c dd e", " e\tf  a ", "", "dd g a"):
        ((ids, offsets),) = word_cache.encode(pa.array([text, "z"]))
        assert bytes(ids[: offsets[1]].tolist()).decode() == "".join(text.split())


@pytest.mark.parametrize("length", ["0", "9", "NULL"])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(spark.sql(f"SELECT bigint({length}) AS length"), 8)
