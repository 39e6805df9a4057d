"""Test that language identification learns from examples and classifies texts independently."""

import random

import numpy as np
import pyarrow as pa
import pytest

from latchlog.llm import language
from latchlog.llm.gru import ByteGru
from tests.llm import corpus
from tests.support import collect_records


def generate_examples(seed, count):
    rng = random.Random(seed)
    langs = rng.choices(list(corpus.SYLLABLES), [8, 1, 1], k=count)
    texts = [corpus.generate_text(rng, rng.randint(3, 60), lang) for lang in langs]
    return list(map(corpus.document, range(count), texts, langs))


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_examples("training", 200) + corpus.make_edge_case_documents()
    return language.train_language_model(
        corpus.create_documents_df(spark, rows), steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(values.astype(float) for values in ByteGru.random(3, 2, rng)))
    windows = rng.integers(3, size=(6, 4))
    weights = rng.random((6, 4))
    labels = np.array([0, 1, 1, 0])

    def loss(net):
        return -(
            weights * np.log(net.probabilities(windows)[:, labels, np.arange(4)])
        ).sum()

    for name, grad in network.gradient(windows, labels, weights)._asdict().items():
        delta = 1e-6 * rng.normal(size=grad.shape)
        net_plus, net_minus = (
            network._replace(**{name: getattr(network, name) + d})
            for d in (delta, -delta)
        )
        assert (loss(net_plus) - loss(net_minus)) / 2 == pytest.approx(
            (grad * delta).sum(), rel=1e-5
        )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = collect_records(
        language.identify_languages(
            corpus.create_documents_df(spark, generate_examples("new", 300)), model
        )
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 297
    assert all(row.score == max(row.shares) and 0 < row.score <= 1 for row in rows)


def test_language_shares_use_full_text_and_are_batch_independent(model):
    rng = random.Random(1)
    text = (
        corpus.generate_text(rng, 2000, "south")
        + " "
        + corpus.generate_text(rng, 6000, "north")
    )
    (unbatched,) = model.shares(pa.array([text]))
    shares = dict(zip(model.languages, unbatched))
    assert shares == pytest.approx(dict(east=0, north=0.75, south=0.25), abs=0.06)
    assert model.shares(pa.array(["ко", text, ""]))[1] == pytest.approx(
        unbatched, abs=1e-6
    )


def test_edge_cases_are_undetermined_only_without_letters(spark, model):
    docs_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, corpus.make_edge_case_documents()), "Score"
    )
    rows = collect_records(language.identify_languages(docs_df, model))
    assert len(rows) == len(corpus.make_edge_case_documents())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in model.languages) == (row.score > 0) == has_letter
        assert row.row == "clutter" and (has_letter or row.lang_pred == "und")


def test_passages_split_at_language_boundaries(model):
    rng = random.Random(4)
    langs = ["south", "east", "north", "east"]
    parts = [corpus.generate_text(rng, 200, lang) + " " for lang in langs]
    _, passages = model.passages(pa.array(["ко", "".join(parts)]), least_chars=100)
    assert [lang for *_, lang in passages] == langs
    boundaries = np.cumsum(list(map(len, parts)))
    assert [end for _, end, _ in passages] == pytest.approx(
        boundaries, abs=2 * model.window
    )


def test_passages_fully_cover_texts_with_letters(spark, model):
    docs_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, corpus.make_edge_case_documents()), "passages"
    )
    rows = collect_records(language.find_language_passages(docs_df, model))
    assert len(rows) == len(corpus.make_edge_case_documents())
    for row in rows:
        covered = "".join(
            row.text[passage["start"] : passage["end"]] for passage in row.passages
        )
        assert covered == (row.text if any(map(str.isalpha, row.text or "")) else "")
    assert language.find_language_passages(docs_df.limit(0), model).collect() == []


def test_filter_keeps_only_requested_languages(spark, model):
    rows = generate_examples("filter", 60) + corpus.make_documents(["123", None], 100)
    filtered_df = language.filter_by_language(
        corpus.create_documents_df(spark, rows), model, languages=["east"]
    )
    expected_ids = {row["doc_id"] for row in rows if row["lang"] == "east"}
    assert {row.doc_id for row in collect_records(filtered_df)} == expected_ids


def test_training_is_independent_of_row_order_and_partitioning(spark):
    rows = generate_examples("order", 90)
    first, second = (
        language.train_language_model(docs_df, sample_size=30, steps=3).network
        for docs_df in (
            corpus.create_documents_df(spark, rows),
            corpus.create_documents_df(spark, rows[::-1]).repartition(4),
        )
    )
    assert all(map(np.array_equal, first, second))


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = corpus.create_documents_df(
        spark, corpus.make_documents(["some words"], lang=None)
    )
    (row,) = collect_records(
        language.identify_languages(docs_df, language.train_language_model(docs_df))
    )
    assert (row.lang_pred, row.score, row.shares) == ("und", 0, [])
