"""Quality filters based on repetition counts and tokeniser metrics from public vocabularies.

Prose in a given language has very consistent tokeniser metrics. Menus, symbol runs, all-caps text,
mojibake and keyword stuffing show more tokens per character, byte fallback, or low token diversity.
"""

from dataclasses import dataclass
from functools import cache
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    struct,
    when,
)

from latchlog.functions.sql import to_aliased_columns
from latchlog.llm import vocabularies
from latchlog.llm.arrays import (
    combine,
    from_binaries,
    ranges,
    bounds_to_row_ids,
    row_sums,
    run_bounds,
)
from latchlog.llm.tasks import BATCH_BYTES, add_text_features, columns_except, stored
from latchlog.llm.words import (
    non_whitespace_mask,
    iter_batch_slices,
    shingle_hashes,
    word_hashes,
)
from latchlog.operators.joins import lookup

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, chars_per_token double, byte_fallback_share double, token_entropy double"""
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 5
_COUNT_BYTES = 1 << 18
# Unicode scripts for which separate tolerance bands are fitted.
_SCRIPTS = "Latin Greek Cyrillic Hebrew Arabic Devanagari Bengali Thai Hangul Hiragana Han".split()
_FIRST_LETTER = regex.compile(
    "|".join([*(rf"(\p{{{name}}})" for name in _SCRIPTS), r"(\p{L})"])
)
_SCRIPT_NAMES = [*_SCRIPTS, "Other", "None"]


class _BandedMetric(NamedTuple):
    """SQL expressions for a metric's scaled value, band key within a group, and minimum spread.

    The minimum spread combines the sampling error at the text's word count with the spread of
    the most uniform prose.
    """

    scale: str
    band: str
    least_spread: str


_BANDED_METRICS = {
    "chars_per_token": _BandedMetric(
        "ln(greatest(chars_per_token, 0.1))",
        "'fertility'",
        "hypot(0.009, 0.25 / sqrt(n_words))",
    ),
    "byte_fallback_share": _BandedMetric(
        "byte_fallback_share", "'fallback'", "hypot(0.01, 0.1 / sqrt(n_words))"
    ),
    # Entropy grows with length, so each power-of-two word count bucket has its own band.
    "token_entropy": _BandedMetric(
        "token_entropy",
        "'entropy/' || floor(log2(n_words))",
        "hypot(0.07, 1 / sqrt(n_words))",
    ),
}


def _compute_base_counts(texts: pa.Array) -> np.ndarray:
    data, text_bounds = from_binaries(texts)
    words, bounds = word_hashes(texts)
    shingles, shingle_bounds = shingle_hashes(words, bounds, _REPEAT_WORDS)
    shingle_keys = pa.array(combine(shingles, bounds_to_row_ids(shingle_bounds)))
    shingle_ids = shingle_keys.dictionary_encode().indices.to_numpy()
    repeat_starts = ranges(bounds[:-1], np.diff(shingle_bounds))[
        np.bincount(shingle_ids)[shingle_ids] > 1
    ]
    is_repeat = np.zeros(len(words), bool)
    is_repeat[repeat_starts[:, None] + np.arange(_REPEAT_WORDS)] = True

    symbol_counts, dup_line_counts = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        symbol_counts.append(len(text) - len(text.translate(None, _SYMBOLS)))
        dup_line_counts.append(len(lines) - len(set(lines)))
    char_counts = row_sums(
        non_whitespace_mask(data) & (data & 0xC0 != 0x80), text_bounds
    )
    return np.array(
        [
            np.diff(bounds),
            char_counts,
            symbol_counts,
            dup_line_counts,
            row_sums(is_repeat, bounds),
        ]
    )


def _detect_scripts(words: list[str]) -> list[list[int]]:
    return [
        [match.lastindex - 1] if match else []
        for match in map(_FIRST_LETTER.search, words)
    ]


@cache
def _load_tokenizers(
    piece_file: str, byte_level_file: str
) -> tuple[vocabularies.WordEncodingCache, np.ndarray]:
    piece_encoder, is_byte = vocabularies.load_sentencepiece_encoder(piece_file)
    byte_level_encoder = vocabularies.load_byte_level_encoder(byte_level_file)
    return (
        vocabularies.WordEncodingCache(
            piece_encoder, byte_level_encoder, _detect_scripts
        ),
        is_byte,
    )


def _compute_entropies(token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy of each text's token distribution, in bits per token."""
    entropies = np.zeros(len(bounds) - 1)
    for row in np.flatnonzero(np.diff(bounds)):
        sorted_ids = np.sort(token_ids[bounds[row] : bounds[row + 1]])
        probs = np.diff(run_bounds(sorted_ids)) / len(sorted_ids)
        entropies[row] = probs @ np.log2(1 / probs)
    return entropies


def measure_quality(
    docs: DataFrame, piece_file: str, byte_level_file: str
) -> DataFrame:
    """Add counts and tokeniser metrics computed over each full text.

    ``word_chars`` counts code points in words, ``n_symbols`` counts characters in ``#*$%&|<>``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in five-word shingles that occur more than once. ``script`` is the most common
    Unicode script among the words' first letters.

    Words are tokenised individually, so whitespace has no effect. ``chars_per_token`` uses
    whichever tokeniser yields fewer tokens: a SentencePiece model with byte fallback, which
    also provides ``byte_fallback_share`` and ``token_entropy``, or a byte-level tokeniser.

    Null or blank text gets 0 for every metric and the script 'None'. Rows are processed
    independently, and existing columns with the same names are replaced.
    """

    def compute_metrics(texts: pa.Array) -> list:
        counts = np.hstack(
            [
                _compute_base_counts(texts[batch])
                for batch in iter_batch_slices(texts, _COUNT_BYTES)
            ]
        )
        encoding_cache, is_byte = _load_tokenizers(piece_file, byte_level_file)
        (token_ids, bounds), (_, byte_level_bounds), (scripts, script_bounds) = (
            encoding_cache.encode(texts)
        )
        min_token_counts = np.minimum(np.diff(bounds), np.diff(byte_level_bounds))
        scripts_by_text = np.split(scripts, script_bounds[1:-1])
        return [
            *counts,
            [
                _SCRIPT_NAMES[np.bincount(ids).argmax() if len(ids) else -1]
                for ids in scripts_by_text
            ],
            counts[1] / np.maximum(min_token_counts, 1),
            row_sums(is_byte[token_ids], bounds) / np.maximum(np.diff(bounds), 1),
            _compute_entropies(token_ids, bounds),
        ]

    return add_text_features(docs, _METRICS_SCHEMA, compute_metrics, 2 * BATCH_BYTES)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base rules and the per-group tolerance bands.

    A text fails the base rules if it has fewer than ``least_words`` words or more than
    ``most_repeat_percent`` percent repeated words.

    A band extends from ``below`` spreads under the group median to ``above`` spreads over it.
    The upper side is wider because names and quotations only make good text more varied. Bands
    are fitted only for groups with at least ``least_group`` distinct texts.
    """

    least_words: int = 10
    most_repeat_percent: int = 20
    below: float = 4.0
    above: float = 10.0
    least_group: int = 10

    @property
    def base_failed(self) -> str:
        is_repetitive = f"100 * n_repeat_words > {self.most_repeat_percent} * n_words"
        return f"(n_words < {self.least_words} OR {is_repetitive})"


def _peer_group_keys(metrics_df: DataFrame) -> dict[str, str]:
    """Return SQL expressions for the language (null if unknown) and script grouping keys."""
    language = "string(lang)" if "lang" in metrics_df.columns else "string(NULL)"
    return {"by_language": f"'lang:' || {language}", "by_script": "'script:' || script"}


def fit_bands(
    metrics_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return (group, bands) with each metric's ``median`` and ``spread`` per peer group.

    Statistics come from histograms (bin width 0.001) of the deduplicated texts that pass the
    base rules. The spread is estimated from the quartile nearer the median, so that outliers on
    one side don't widen the band.
    """
    group_keys = _peer_group_keys(metrics_df)
    valid_df = metrics_df.filter(f"n_words > 0 AND NOT {thresholds.base_failed}")
    valid_df = valid_df.select(
        *to_aliased_columns(**group_keys), "n_words", *_BANDED_METRICS
    ).distinct()
    stack_args = ", ".join(
        f"{band}, round({scale}, 3)" for scale, band, _ in _BANDED_METRICS.values()
    )
    values = valid_df.selectExpr(
        "*", f"explode(array_compact(array({', '.join(group_keys)}))) AS group"
    )
    values = values.selectExpr(
        "group", f"stack({len(_BANDED_METRICS)}, {stack_args}) AS (measure, value)"
    )
    metric_window = Window.partitionBy("group", "measure")
    counts = values.groupBy("group", "measure", "value").count()
    counts = counts.withColumn("texts", F.sum("count").over(metric_window))
    counts = counts.withColumn(
        "so_far", F.sum("count").over(metric_window.orderBy("value"))
    )
    q1, median, q3 = (
        f"min(if(so_far >= {q} * texts, value, NULL))" for q in (0.25, 0.5, 0.75)
    )
    band_aggs = to_aliased_columns(
        median=median, spread=f"1.48 * least({median} - {q1}, {q3} - {median})"
    )
    bands = (
        counts.filter(col("texts") >= thresholds.least_group)
        .groupBy("group", "measure")
        .agg(*band_aggs)
    )
    band_map_expr = (
        "map_from_entries(collect_list(struct(measure, struct(median, spread))))"
    )
    return stored(bands.groupBy("group").agg(*to_aliased_columns(bands=band_map_expr)))


def apply_quality_rules(
    metrics_df: DataFrame,
    bands: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``base_failed``, ``outside`` (names of the metrics outside their bands) and ``kept``.

    Each text is checked against its language's bands, falling back to its script's bands if the
    language is null or too rare to have any. If neither exists, only the base rules apply.
    Existing columns with these three names are replaced.
    """
    group_keys = _peer_group_keys(metrics_df)
    scaled = {name: metric.scale for name, metric in _BANDED_METRICS.items()}
    rule_inputs = to_aliased_columns(
        base_failed=thresholds.base_failed,
        n_words="greatest(n_words, 1)",
        **group_keys,
        **scaled,
    )
    df = metrics_df.select(struct("*").alias("row"), *rule_inputs)
    for key in group_keys:
        df = lookup(df, bands.toDF(key, f"bands_{key}"), [key])

    def flag_outlier(name: str, metric: _BandedMetric) -> Column:
        band = coalesce(*(expr(f"bands_{key}[{metric.band}]") for key in group_keys))
        z_score = (col(name) - band.median) / greatest(
            band.spread, expr(metric.least_spread)
        )
        return when(~z_score.between(-thresholds.below, thresholds.above), name)

    outlier_metrics = array(*starmap(flag_outlier, _BANDED_METRICS.items()))
    df = df.withColumn("outside", array_compact(outlier_metrics))
    df = df.withColumn("kept", expr("NOT base_failed AND size(outside) = 0"))
    new_columns = ["base_failed", "outside", "kept"]
    return df.select(
        *columns_except(metrics_df, new_columns, inside="row"), *new_columns
    )
