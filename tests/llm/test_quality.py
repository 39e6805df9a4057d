"""Tests that quality metrics match reference counts and threshold bands reject low-quality text."""

import math
import random
from collections import Counter

import pytest
import sentencepiece

from latchlog.llm import quality
from latchlog.llm.queries import QUALITY_VOCABULARIES
from latchlog.llm.tasks import stored
from latchlog.llm.vocabularies import load_byte_level_encoder, tokenizer_path
from tests.llm import corpus
from tests.support import collect_records


def compute_expected_counts(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_quality_metrics(docs):
    return quality.measure_quality(docs, *map(tokenizer_path, QUALITY_VOCABULARIES))


def test_metrics_match_per_document_reference(spark):
    rng = random.Random(6)
    fragments = [
        "a",
        "b ",
        "é ",
        "\n",
        "\n",
        " ",
        "#|",
        "\r",
        " ",
        "w" * 40 + " ",
        "a b a b a ",
    ]
    rows = corpus.make_documents(
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    )
    rows += corpus.make_edge_case_documents()
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        tokenizer_path(QUALITY_VOCABULARIES[0])
    )
    byte_encoder = load_byte_level_encoder(tokenizer_path(QUALITY_VOCABULARIES[1]))
    actual = collect_records(
        compute_quality_metrics(
            corpus.add_conflicting_columns(
                corpus.create_documents_df(spark, rows), "n_words"
            )
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == compute_expected_counts(row.text)
        words = corpus.split_words(row.text)
        token_counts = Counter(
            token for word in words for token in sp_tokenizer.encode(word)
        )
        token_probs = {
            token: count / token_counts.total() for token, count in token_counts.items()
        }
        min_tokens = min(token_counts.total(), sum(map(len, byte_encoder(words))))
        assert row.chars_per_token == pytest.approx(row.word_chars / max(min_tokens, 1))
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in token_probs.values())
        )
        fallback_share = sum(
            p for token, p in token_probs.items() if sp_tokenizer.is_byte(token)
        )
        assert row.byte_fallback_share == pytest.approx(fallback_share)


def test_bands_are_fitted_per_language_with_script_fallback(spark):
    rng = random.Random(6)
    langs = ["north"] * 80 + ["east"] * 40
    good_rows = [
        corpus.document(doc_id, corpus.generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    good_rows.append(
        corpus.document(200, corpus.generate_text(rng, 200, "east"), lang=None)
    )
    # Deliberately corrupted text: symbol noise, rare characters, and keyword stuffing.
    bad_texts = {
        "chars_per_token": " ".join(
            "^".join(word) for word in corpus.generate_words(rng, 200)
        ),
        "byte_fallback_share": " ".join(
            word + "ꙮ" for word in corpus.generate_words(rng, 200)
        ),
        "token_entropy": " ".join(
            rng.choices("buy cheap best now free top deal".split(), k=200)
        ),
    }
    bad_rows = corpus.make_documents(bad_texts.values(), 300) + corpus.make_documents(
        bad_texts.values(), 303, lang="rare"
    )
    rows = (
        good_rows
        + bad_rows
        + corpus.make_documents([None, "too short", "again and again " * 30], 400)
    )
    docs = stored(
        compute_quality_metrics(
            corpus.add_conflicting_columns(
                corpus.create_documents_df(spark, rows), "kept"
            )
        )
    )
    results = collect_records(
        quality.apply_quality_rules(docs, quality.fit_bands(docs))
    )
    by_id = {row.doc_id: row for row in results}
    assert {row.doc_id for row in results if row.kept} == {
        row["doc_id"] for row in good_rows
    }
    assert {row.doc_id for row in results if row.base_failed} == {400, 401, 402}
    assert all(
        metric in by_id[doc_id].outside
        for doc_id, metric in enumerate([*bad_texts, *bad_texts], 300)
    )
    assert (by_id[200].script, by_id[0].script, by_id[400].script) == (
        "Cyrillic",
        "Latin",
        "None",
    )
