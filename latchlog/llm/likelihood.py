"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

The model discounts every count by one and redistributes that probability mass to the next lower
order. Singleton n-grams thus only affect the backoff weight and need no space in the filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from latchlog.functions.sql import to_aliased_columns
from latchlog.llm.arrays import as_lists, distinct, look_up, row_sums
from latchlog.llm.bloom import LEVELS, TYPICAL_COUNTS
from latchlog.llm.ngrams import NgramFilter, Ngrams
from latchlog.llm.tasks import spread, stored, text_column
from latchlog.operators.joins import lookup

# Additive smoothing constant for the unigram baseline.
_PSEUDO_COUNT = 0.1
_SCORES_SCHEMA = "doc_id long, copies long, n_tokens long, score double, common_logs double, rare array<long>"


@dataclass(frozen=True)
class NgramModel:
    """``backoff[n - 2, level]`` is the backoff weight for order n and a context frequency level."""

    counts: NgramFilter
    backoff: np.ndarray
    vocabulary: DataFrame
    train_tokens: int
    train_types: int


def train_ngram_model(
    docs: DataFrame, order: int = 3, broadcast_bytes: int = 128 << 20
) -> NgramModel:
    """Train on all tokens of all texts. Nulls are treated as empty, and duplicate rows all count.

    The filter is broadcast to the executors if its size is at most ``broadcast_bytes``. A larger
    filter stays sharded and is probed through a shuffle, with the same results.
    """
    counts = NgramFilter.count(docs, order, broadcast_bytes)
    token_counts = spread(docs.select(text_column())).mapInArrow(
        _count_tokens, "token long, n long"
    )
    vocabulary = stored(
        token_counts.groupBy("token").agg(*to_aliased_columns(n="sum(n)"))
    )
    num_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()

    contexts = counts.read(
        docs, _count_contexts, "context long, types double, tokens double"
    )
    backoff = np.ones((order - 1, LEVELS))
    weights = contexts.groupBy("context").agg(F.sum("types") / F.sum("tokens"))
    for context, weight in weights.collect():
        backoff.flat[context] = round(weight, 9)
    return NgramModel(counts, backoff, vocabulary, num_tokens, vocab_size)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = np.unique(Ngrams(batch["text"], 1).tokens, return_counts=True)
        yield pa.record_batch({"token": tokens.view(np.int64), "n": counts})


def _count_contexts(rows: pa.Table, ngrams: Ngrams, levels: np.ndarray) -> pa.Table:
    """Count total and distinct n-grams for each context order and frequency level."""
    copies = np.repeat(rows["copies"].to_numpy(), np.diff(ngrams.bounds))
    types, tokens = np.zeros((2, len(levels) - 1, LEVELS))
    for n, (context_levels, ngram_levels) in enumerate(
        zip(ngrams.contexts(levels), levels[1:])
    ):
        types[n] = np.bincount(
            context_levels, copies / TYPICAL_COUNTS[ngram_levels], LEVELS
        )
        tokens[n] = np.bincount(context_levels, copies, LEVELS)
    seen = np.flatnonzero(tokens)
    return pa.table(
        {"context": seen, "types": types.flat[seen], "tokens": tokens.flat[seen]}
    )


def _token_probabilities(
    ngrams: Ngrams,
    levels: np.ndarray,
    backoff: np.ndarray,
    num_tokens: int,
    vocab_size: int,
) -> np.ndarray:
    """Return each token's probability given its context. Out-of-vocabulary words share one type."""
    if not num_tokens:
        return np.ones(levels.shape[1])
    probs = (TYPICAL_COUNTS[levels[0]] - 1 + vocab_size / (vocab_size + 1)) / num_tokens
    for weights, context_levels, ngram_levels in zip(
        backoff, ngrams.contexts(levels), levels[1:]
    ):
        discounted = (TYPICAL_COUNTS[ngram_levels] - 1) / TYPICAL_COUNTS[context_levels]
        probs = discounted + weights[context_levels] * probs
    return np.minimum(probs, 1)


def _most_common_tokens(
    vocabulary: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted tokens and their counts, using a count cutoff that keeps at most ``limit``."""
    magnitude = floor(4 * log2("n")).alias("magnitude")
    min_magnitude, remaining = float("inf"), limit
    for value, size in sorted(
        vocabulary.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (remaining := remaining - size) >= 0:
            min_magnitude = value
    common = vocabulary.filter(magnitude >= min_magnitude).toArrow().sort_by("token")
    return common["token"].to_numpy(), common["n"].to_numpy()


def score_documents(
    docs: DataFrame, model: NgramModel, common_words: int = 1 << 20
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    ``score`` is the log10 probability of the full text, including the end token. ``base_score``
    is a unigram baseline using exact counts with add-0.1 smoothing, and ``n_known`` counts the
    tokens seen in training. Exact counts are broadcast for at most ``common_words`` words and
    joined for the rest. Words are identified by a 64-bit hash.

    A null text is treated as empty and has only the end token. Null and duplicate ids are
    preserved. Both scores are 0 if the model was trained on no data.
    """
    backoff = model.backoff
    num_tokens = model.train_tokens
    vocab_size = model.train_types
    common = docs.sparkSession.sparkContext.broadcast(
        _most_common_tokens(model.vocabulary, common_words)
    )

    def score_batch(rows: pa.Table, ngrams: Ngrams, levels: np.ndarray) -> pa.Table:
        words, inverse = distinct(ngrams.tokens.view(np.int64))
        counts = look_up(*common.value, words)[inverse]
        rare = np.flatnonzero(counts == 0)
        log_probs = np.log10(
            _token_probabilities(ngrams, levels, backoff, num_tokens, vocab_size)
        )
        common_log_counts = np.log10(counts + _PSEUDO_COUNT) * (counts > 0)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "copies": rows["copies"],
                "n_tokens": np.diff(ngrams.bounds),
                "score": row_sums(log_probs, ngrams.bounds, np.float64),
                "common_logs": row_sums(common_log_counts, ngrams.bounds, np.float64),
                "rare": as_lists(
                    words[inverse[rare]], np.searchsorted(rare, ngrams.bounds)
                ),
            }
        )

    scored = model.counts.read(docs, score_batch, _SCORES_SCHEMA)
    # Materialize the nondeterministic row ids before anything depends on them.
    scored = stored(scored.withColumn("row", monotonically_increasing_id()))
    common.destroy()
    rare = scored.select("row", explode("rare").alias("token"))
    aggs = to_aliased_columns(
        rare_known="count(*)", rare_logs=f"sum(log10(n + {_PSEUDO_COUNT}D))"
    )
    rare_stats = (
        lookup(rare, model.vocabulary, ["token"], "inner").groupBy("row").agg(*aggs)
    )

    num_oov = F.size("rare") - coalesce("rare_known", lit(0))
    log_count_sum = (
        col("common_logs")
        + coalesce("rare_logs", lit(0))
        + num_oov * log10(_PSEUDO_COUNT)
    )
    log_normalizer = log10(num_tokens + _PSEUDO_COUNT * (vocab_size + 1))
    rows = scored.join(rare_stats, "row", "left").selectExpr(
        "*", "explode(sequence(1, copies))"
    )
    return rows.select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - num_oov).alias("n_known"),
        lit(num_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - col("n_tokens") * log_normalizer).alias("base_score"),
        "score",
    )
