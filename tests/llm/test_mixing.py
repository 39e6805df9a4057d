"""Test that data mixing allocates each source exactly its word budget."""

import random
import re
from collections import Counter
from itertools import cycle

import pytest

from latchlog.llm import mixing
from latchlog.session import overridden
from tests.llm import corpus
from tests.support import assert_rows, group_by, collect_records, collect_rows
from tests.test_plans import explain_plan


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", None], [20, 9, 1, 5, 9, 4, 6], k=400
    )
    regular_docs = [
        corpus.document(
            doc_id, corpus.generate_text(rng, rng.randint(1, 300)), source=source
        )
        for doc_id, source in enumerate(sources)
    ]
    return (
        regular_docs
        + corpus.make_edge_case_documents()
        + [corpus.document(500, " ", source="wordless")]
    )


def compute_expected_targets(sizes, weights):
    capped = set()
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining / (
            sum(w for source, w in weights.items() if source not in capped) or 1
        )
        over_cap = {
            s for s in sizes.keys() - capped if scale * weights[s] > 2 * sizes[s]
        }
        if not over_cap:
            return {
                s: 2 * sizes[s] if s in capped else scale * weights[s] for s in sizes
            }
        capped |= over_cap


@pytest.mark.parametrize(
    "weights", [(3, 1, 2), {"hot": 5, "web": 0.5, None: 1}, {"a": 1}]
)
def test_allocation_matches_target_word_count_per_source(spark, rows, weights):
    docs_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, rows), "taken"
    )
    by_source = group_by(
        collect_records(mixing.allocate_word_budgets(docs_df, weights)),
        lambda row: row.source,
    )
    sizes = {
        s: sum(len(corpus.split_words(row.text)) for row in group)
        for s, group in by_source.items()
    }
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = (
        cycle(weights)
        if isinstance(weights, tuple)
        else (weights.get(s, 0) for s in sources)
    )
    targets = compute_expected_targets(sizes, dict(zip(sources, source_weights)))

    assert sum(map(len, by_source.values())) == len(rows)
    for source, group in by_source.items():
        assert abs(sum(row.taken for row in group) - targets[source]) <= 0.5
        assert sum(row.taken % row.size > 0 for row in group if row.size) <= 1
        for row in group:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert (
                0 <= row.taken <= 2 * row.size == 2 * len(corpus.split_words(row.text))
            )


def test_mixture_word_counts_match_allocation(spark, rows):
    allocated_df = mixing.allocate_word_budgets(
        corpus.create_documents_df(spark, rows), (3, 1, 2)
    )
    allocated_counts = Counter()
    output_counts = Counter()
    for row in collect_records(allocated_df):
        allocated_counts[row.doc_id] += row.taken
    docs_by_id = group_by(rows, lambda row: row["doc_id"])
    for row in collect_records(mixing.build_mixture(allocated_df)):
        output_counts[row.doc_id] += len(corpus.split_words(row.text))
        assert any(
            (doc["text"] or "").startswith(row.text) for doc in docs_by_id[row.doc_id]
        )
        assert row.n_chars == len(row.text) and row.epoch in (0, 1)
    assert output_counts == allocated_counts


def test_allocation_depends_on_seed_but_not_partitioning(spark, rows):
    def allocate(docs_df, seed=0):
        return mixing.allocate_word_budgets(docs_df, (3, 1, 2), seed=seed).select(
            "doc_id", "taken"
        )

    docs_df = corpus.create_documents_df(spark, rows)
    baseline = collect_rows(allocate(docs_df))
    with overridden(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert_rows(allocate(docs_df.repartition(5)), baseline)
    assert set(collect_rows(allocate(docs_df, seed=1))) != set(baseline)


def test_texts_are_shuffled_once(spark, rows):
    plan = explain_plan(
        mixing.build_mixture(
            mixing.allocate_word_budgets(
                corpus.create_documents_df(spark, rows), (3, 1, 2)
            )
        )
    )
    assert len(re.findall(r"\) Exchange\nInput .*(?:row|text)#", plan)) == 1


def test_selecting_only_counts_avoids_python_udfs_and_text_shuffle(
    spark, rows, tmp_path
):
    docs_df = spark.read.parquet(
        f"{corpus.write_tables(tmp_path, rows)}/documents.parquet"
    )
    result_df = mixing.allocate_word_budgets(docs_df, (3, 1, 2)).select(
        "doc_id", "taken"
    )
    plan = explain_plan(result_df)
    assert not re.search("Python|Arrow|Pandas", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not re.search(r"\b(text|row)#", " ".join(shuffle_inputs))
