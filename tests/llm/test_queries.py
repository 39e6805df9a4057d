"""Tests for the production queries and corpus pipeline on recorded and empty tables."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from latchlog.llm import queries
from latchlog.llm.__main__ import main
from latchlog.llm.tasks import stored
from latchlog.llm.vocabularies import tokenizer_path
from tests.llm import corpus
from tests.llm.test_likelihood import compute_expected_baseline
from tests.llm.test_near_duplicates import cluster_by_brute_force
from tests.llm.test_neighbours import find_exact_neighbours
from tests.llm.test_quality import compute_expected_counts
from tests.llm.test_repeats import remove_repeats_by_brute_force
from tests.support import assert_rows, collect_records, collect_rows


def load_documents(tables):
    return [vars(row) for row in tables.rows("documents")]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_language_id_accuracy_on_held_out_documents(spark, recorded):
    tables = recorded("sf0.01")
    labels = {
        row["doc_id"]: row["lang"]
        for row in load_documents(tables)
        if assign_fold(row["doc_id"], 3) == 1
    }
    rows = collect_records(
        queries.document_languages(spark, tables.dir).filter("held_out")
    )
    assert len(rows) == len(labels)
    assert sum(row.lang_pred == labels[row.doc_id] for row in rows) >= 0.98 * len(
        labels
    )


def test_packed_piece_checksums_match_token_ids(spark, recorded):
    tables = recorded("sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_VOCABULARY))
    expected = []
    for row in load_documents(tables):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    4096 * piece_index,
                    len(piece),
                    zlib.crc32(piece),
                )
            )
    packed_df = queries.packed_sequences(spark, tables.dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = sum(length for *_, length, _ in expected) / 4096
    assert packed_df.select("sequence_id").distinct().count() < min_sequences + 2


def test_toxicity_precision_and_recall_on_held_out_documents(spark, recorded):
    tables = recorded("sf0.1")
    labels = {
        row.doc_id: row.toxic
        for row in tables.rows("labels")
        if assign_fold(row.doc_id, 4) == 2
    }
    rows = collect_records(queries.toxicity_scores(spark, tables.dir))
    rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter((labels[row.doc_id], row.predicted) for row in rows)
    assert confusion_matrix.total() == len(labels)
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_language_model_beats_baseline_on_held_out_documents(spark, recorded):
    rows = load_documents(tables := recorded("sf0.001"))
    scored_df = queries.language_model_scores(spark, tables.dir)
    training_rows = [row for row in rows if assign_fold(row["doc_id"], 10)]
    assert_rows(
        scored_df.drop("held_out", "score"),
        compute_expected_baseline(training_rows, rows),
    )
    assert (
        sum(
            row.score - row.base_score
            for row in collect_records(scored_df)
            if row.held_out
        )
        > 0
    )


def test_quality_rules_keep_good_documents_and_reject_most_others(spark, recorded):
    tables = recorded("sf0.01")
    verdicts_df = queries.quality_verdicts(spark, tables.dir)
    expected_counts = [
        (row["doc_id"], *compute_expected_counts(row["text"]))
        for row in load_documents(tables)
    ]
    assert_rows(verdicts_df.select(verdicts_df.columns[:6]), expected_counts)
    labels = {row.doc_id: row.quality for row in tables.rows("labels")}
    results = collect_records(verdicts_df.filter("NOT base_failed"))
    confusion_matrix = Counter((labels.get(row.doc_id), row.kept) for row in results)
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_duplicate_classes(spark, recorded):
    tables = recorded("sf0.001")
    clusters_df = queries.duplicate_classes(spark, tables.dir)
    assert_rows(clusters_df, cluster_by_brute_force(load_documents(tables)))


def test_embedding_neighbours(spark, recorded):
    tables = recorded("sf0.1")
    vectors = sorted(tables.rows("embeddings"), key=lambda row: row.vec_id)
    points = np.array([row.embedding for row in vectors])
    expected = {
        row[::2] for row in find_exact_neighbours(points, range(0, len(points), 20), 20)
    }
    actual = {
        row[::2]
        for row in collect_rows(queries.embedding_neighbours(spark, tables.dir))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_repeat_removal(spark, recorded):
    tables, expected = recorded("sf0.001"), []
    for doc_id, spans, kept in remove_repeats_by_brute_force(load_documents(tables)):
        bytes_removed = sum(span["end"] - span["start"] for span in spans)
        digest = hashlib.sha256(kept).hexdigest()
        expected.append(
            (doc_id, len(kept) + bytes_removed, bytes_removed, len(spans), digest)
        )
    assert_rows(queries.repeat_removal(spark, tables.dir), expected)


@pytest.mark.parametrize("query", [*queries.QUERIES.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    labels_schema = pa.schema(dict(doc_id="int64", toxic="int32"))
    embeddings_schema = pa.schema(
        dict(vec_id="int64", embedding=pa.list_(pa.float32()))
    )
    empty_tables = dict(
        labels=labels_schema.empty_table(), embeddings=embeddings_schema.empty_table()
    )
    data_dir = corpus.write_tables(tmp_path, **empty_tables)
    assert query(spark, data_dir).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = random.Random(11)
    langs = list(corpus.SYLLABLES) * 20
    texts = [corpus.generate_text(rng, 150, lang) for lang in langs]
    rows = list(map(corpus.document, range(60), texts, langs, ["s0", "s1"] * 30))
    # The email address is synthetic.
    rows[5] = corpus.document(5, rows[5]["text"] + " ann@mail.example", None, "s1")
    rows += [
        rows[0]
        | dict(doc_id=100, text=corpus.apply_random_edits(rng, rows[0]["text"], 1))
    ]
    docs = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, rows + corpus.make_edge_case_documents()),
        "score",
        "taken",
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = stored(stage(spark, docs, "unused"))
        results[name] = collect_records(docs)
        assert name == "packing" or docs.dtypes == input_df.dtypes

    id_counts = {
        name: Counter(row.doc_id for row in records)
        for name, records in results.items()
    }
    assert (
        id_counts["language_id"].keys() >= {*range(60), 100}
        and 9004 not in id_counts["language_id"]
    )
    assert (
        id_counts["near_duplicates"].keys() >= set(range(60))
        and 100 not in id_counts["near_duplicates"]
    )
    assert id_counts["personal_data"] == id_counts["near_duplicates"]
    (masked,) = (row for row in results["personal_data"] if row.doc_id == 5)
    assert masked.text.endswith(" <EMAIL>") and (masked.lang, masked.score) == (
        None,
        "clutter",
    )
    words_before, words_after = (
        sum(len(corpus.split_words(row.text)) for row in results[name])
        for name in ("personal_data", "source_mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=3)
    packed_id_counts = Counter(
        row.doc_id for row in results["packing"] if row.piece == 0
    )
    assert packed_id_counts == id_counts["source_mixing"]


def test_cli_runs_query_and_saves_output(spark, recorded, tmp_path):
    tables = recorded("sf0.001")
    main(
        ["personal_data_spans", "--data", tables.dir, "--save", f"{tmp_path}/spans"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/spans").count() == len(
        load_documents(tables)
    )


@pytest.mark.parametrize(
    "name", ["packed_sequences", "personal_data_spans", "quality_verdicts"]
)
def test_invalid_utf8_is_read_as_replacement_characters(spark, tmp_path, name):
    # The first text is deliberately invalid UTF-8. The email address is synthetic.
    stack_expr = "stack(2, 1L, string(X'FF'), 2L, '\N{REPLACEMENT CHARACTER}') AS (doc_id, start)"
    docs = spark.sql(f"SELECT {stack_expr}").selectExpr(
        "*", "start || 'a@b.example' text", "'' lang"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.QUERIES[name](spark, str(tmp_path))
    invalid_row, replacement_row = collect_rows(result_df.drop("doc_id", "offset"))
    assert invalid_row == replacement_row
