"""Test Bloom filter count estimates and the n-gram probabilities derived from them."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from latchlog.llm import bloom, likelihood
from tests.llm import corpus
from tests.support import assert_rows, collect_records, collect_rows

WORDS = [f"w{index}" for index in range(40)]


def generate_markov_text(rng, num_words):
    """Generate text in which each word has only three possible successors."""
    indices = np.cumsum(rng.choices([1, 2, 5], k=num_words))
    return " ".join(WORDS[index % len(WORDS)] for index in indices)


def compute_expected_baseline(train_rows, rows):
    """Yield the expected (doc_id, n_tokens, n_known, train_tokens, base_score) for each row."""
    counts = Counter(
        t
        for row in train_rows
        for t in [*corpus.split_lowercase_words(row["text"]), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row in rows:
        token_counts = [
            counts[token]
            for token in [*corpus.split_lowercase_words(row["text"]), None]
        ]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield row["doc_id"], len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    counts = np.random.default_rng(0).zipf(1.7, 50_000) - 1
    keys = np.arange(len(counts), dtype=np.uint32)
    cells = bloom.build_shard(keys, counts)
    count_filter = bloom.CountFilter(cells, np.array([0, len(cells)]))
    estimated_levels = count_filter.levels(np.zeros(len(keys), int), keys)
    true_levels = np.searchsorted(bloom.LEVEL_STARTS, counts, "right")
    assert (estimated_levels >= true_levels).all() and (
        estimated_levels > true_levels
    ).mean() < 0.02
    assert np.allclose(
        bloom.TYPICAL_COUNTS[true_levels], np.maximum(counts, 1), rtol=0.25
    )


def test_exact_counts_and_scores_match_with_and_without_broadcast(spark):
    rng = random.Random(4)
    rows = (
        corpus.make_documents(corpus.generate_text(rng, 80) for _ in range(60))
        + corpus.make_edge_case_documents()
    )
    train_rows = rows[10:]
    docs_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, rows), "score", "copies"
    )
    results = []
    for broadcast_limit in (1 << 20, 100):
        model = likelihood.train_ngram_model(
            corpus.create_documents_df(spark, train_rows),
            broadcast_bytes=broadcast_limit,
        )
        results.append(
            likelihood.score_documents(docs_df, model, common_words=broadcast_limit)
        )
        assert_rows(
            results[-1].drop("score"), compute_expected_baseline(train_rows, rows)
        )
    assert_rows(results[1], collect_rows(results[0]))
    assert all(-math.inf < row.score < 0 for row in collect_records(results[0]))


def test_score_reflects_word_order_and_transition_probabilities(spark):
    rng = random.Random(4)
    train_rows = corpus.make_documents(
        generate_markov_text(rng, 50) for _ in range(400)
    )
    model = likelihood.train_ngram_model(corpus.create_documents_df(spark, train_rows))
    unseen_text = generate_markov_text(rng, 300)
    texts = [unseen_text, " ".join(rng.sample(unseen_text.split(), 300))]
    scored_df = likelihood.score_documents(
        corpus.create_documents_df(spark, corpus.make_documents(texts)), model
    )
    original, shuffled = sorted(collect_records(scored_df), key=lambda row: row.doc_id)
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score / 300 == pytest.approx(math.log10(1 / 3), abs=0.05)
    assert shuffled.score < shuffled.base_score


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = likelihood.train_ngram_model(corpus.create_documents_df(spark, []))
    docs_df = corpus.create_documents_df(spark, corpus.make_documents(["two words"]))
    for variant in (
        model,
        replace(model, counts=replace(model.counts, broadcast_bytes=0)),
    ):
        assert_rows(
            likelihood.score_documents(docs_df, variant), [(0, 3, 0, 0, 0.0, 0.0)]
        )
