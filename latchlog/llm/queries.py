"""Queries that run each corpus operator on a directory of tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding). Queries that train a model hold out a fixed fold of
the documents and flag it, so the output can also be used to evaluate the model on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from latchlog.functions.sql import to_aliased_columns
from latchlog.llm import (
    language,
    likelihood,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    repeats,
    toxicity,
)
from latchlog.llm.neighbour_graph import build_graph
from latchlog.llm.tasks import read_corpus_table, stored, text_column
from latchlog.llm.vocabularies import tokenizer_path

SOURCE_WEIGHTS = (3, 1, 2)
SEQUENCE_TOKENS = 4096
PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
QUALITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
TOXICITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 20


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` maps to ``fold``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on two thirds of the corpus."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _is_held_out(3, 1)
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids."""
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(PACKING_VOCABULARY), SEQUENCE_TOKENS, END_ID
    )
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's tokens in packed 4,096-token training sequences."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mixture 1.5 times the corpus size."""
    allocations = mixing.allocate_word_budgets(
        _read_documents(spark, data_dir, "source"), SOURCE_WEIGHTS
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII spans per document, with counts and a digest of the four high-precision kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    high_precision_kinds = [
        recognizer.kind for recognizer in personal_data.HIGH_PRECISION_RECOGNIZERS
    ]
    return personal_data.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_precision_kinds
        ),
        sha2(format_spans(filter_spans(*high_precision_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with abusive terms learned from 75% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(10, 0)
    scored = likelihood.score_documents(
        docs, likelihood.train_ngram_model(docs.filter(~held_out))
    )
    return scored.select("doc_id", held_out, *scored.columns[1:])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the length, repetition and per-language tokenisation rules."""
    tokenizer_files = map(tokenizer_path, QUALITY_VOCABULARIES)
    metrics_df = quality.measure_quality(
        _read_documents(spark, data_dir, "lang"), *tokenizer_files
    )
    metrics_df = stored(metrics_df.drop("text"))
    flagged_df = quality.apply_quality_rules(metrics_df, quality.fit_bands(metrics_df))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metric_columns = "script", "chars_per_token", "byte_fallback_share", "token_entropy"
    outlier_metrics = array_join("outside", ",").alias("outside")
    return flagged_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        *metric_columns,
        outlier_metrics,
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, labelling each cluster with its smallest document id."""
    return near_duplicates.cluster_near_duplicates(_read_documents(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    graph = build_graph(vectors, NUM_NEIGHBOURS)
    return neighbours.nearest_neighbours(graph, vectors.filter("vec_id % 20 = 0"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    deduped_df = repeats.remove_repeats(_read_documents(spark, data_dir))
    deduped_df = deduped_df.withColumn(
        "n_bytes", octet_length(text_column()).cast("long")
    )
    summary_columns = to_aliased_columns(
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )
    return deduped_df.select("doc_id", "n_bytes", *summary_columns)


QUERIES = {
    query.__name__: query
    for query in (
        document_languages,
        packed_sequences,
        toxicity_scores,
        language_model_scores,
        source_mix,
        quality_verdicts,
        duplicate_classes,
        embedding_neighbours,
        personal_data_spans,
        repeat_removal,
    )
}
