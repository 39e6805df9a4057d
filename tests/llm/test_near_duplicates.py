"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from latchlog.llm import darts, near_duplicates, tasks
from tests.llm import corpus
from tests.support import assert_rows, collect_records


def compute_shingle_weights(text):
    words = corpus.split_lowercase_words(text)
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def cluster_by_brute_force(rows):
    weights = [compute_shingle_weights(row["text"]) for row in rows]
    totals, labels = [sum(doc_weights.values()) for doc_weights in weights], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        intersection = sum(
            min(weights[a][s], weights[b][s])
            for s in weights[a].keys() & weights[b].keys()
        )
        if 5 * intersection >= 4 * (totals[a] + totals[b] - intersection):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, label in zip(rows, labels):
        ids = {
            other["doc_id"]
            for other, other_label in zip(rows, labels)
            if other_label == label
        } - {None}
        yield row["doc_id"], min(ids, default=None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    original, passage, *edit_chain = (
        corpus.generate_text(rng, num_words) for num_words in (200, 90, 200)
    )
    for _ in range(15):
        edit_chain.append(corpus.apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        corpus.apply_random_edits(rng, original, rng.randrange(9)) for _ in range(60)
    ] + [original] * 70
    texts += [
        f"{passage} {corpus.generate_text(rng, rng.randrange(8, 40))}"
        for _ in range(50)
    ]
    threshold_cases = [" ".join(map(str, range(count))) for count in (44, 54, 67)]
    texts += [
        *edit_chain,
        *threshold_cases,
        "Two words",
        "two  WORDS\n",
        "two other words",
    ]
    rng.shuffle(texts)
    return corpus.make_documents(texts) + corpus.make_edge_case_documents()


@pytest.mark.parametrize("elements", [1, 7, 3000])
def test_signature_match_rate_estimates_weighted_jaccard(elements):
    rng = np.random.default_rng(elements)
    weights = rng.uniform(0.2, 4, (2, elements))
    element_ids = np.tile(np.arange(elements, dtype=np.uint64), 2)
    sets = darts.WeightedSets(
        element_ids, weights.ravel(), np.array([0, elements, 2 * elements])
    )
    first, second = darts.compute_signatures(sets, 4000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(similarity, abs=0.03)
    assert (darts.compute_signatures(sets.take(np.array([1])), 4000) == second).all()


@pytest.mark.parametrize(
    "bounds",
    [{"block_bytes": 1 << 20}, {"block_bytes": 6000}, {"block_texts": 7}],
    ids=str,
)
def test_clusters_match_brute_force_across_block_sizes(spark, rows, bounds):
    docs = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, rows), "class_id", "buckets"
    )
    matcher = near_duplicates.SimilarityMatcher(**bounds)
    clusters_df = near_duplicates.cluster_near_duplicates(docs, matcher)
    assert_rows(clusters_df, cluster_by_brute_force(rows))


@pytest.mark.parametrize("most_keys", [0, 1000])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(
    spark, spread_out, monkeypatch, most_keys
):
    monkeypatch.setattr(tasks, "MOST_BROADCAST_KEYS", most_keys)
    rows = corpus.make_edge_case_documents()
    docs = corpus.add_conflicting_columns(corpus.create_documents_df(spark, rows))
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [-(2**63), 9000, *range(9003, 9010), 9100, 9100, 9101]
    assert (
        sorted(row.doc_id for row in collect_records(deduplicated_df)) == expected_ids
    )
