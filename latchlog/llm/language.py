"""Language identification with a byte-level recurrent network over full texts."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    xxhash64,
)

from latchlog.llm.arrays import (
    as_lists,
    lengths_to_bounds,
    from_binaries,
    ranges,
    bounds_to_row_ids,
    row_sums,
    run_bounds,
)
from latchlog.llm.gru import ByteGru
from latchlog.llm.tasks import add_text_features, text_column

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT_CHARS = 1000
_TRAINING_BATCH_SIZE = 48
_INFERENCE_BATCH_SIZE = 512
_PEAK_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier that processes texts in consecutive windows of ``window`` bytes."""

    languages: tuple[str, ...]
    network: ByteGru | None
    window: int

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) array of probabilities averaged over each text's bytes."""
        if not self.languages:
            return np.zeros((len(texts), 0))
        pooled = np.zeros((len(texts), len(self.languages)))
        for text_ids, probs, mask in self._read(texts):
            np.add.at(
                pooled, text_ids, (probs * mask[:, None]).sum(axis=0).T.astype(float)
            )
        return pooled / np.maximum(
            pooled.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )

    def _read(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text indices, probabilities, non-padding mask) per batch of windows, in order."""
        data, bounds = from_binaries(pc.ascii_lower(texts))
        counts = -(-np.diff(bounds) // self.window)
        text_ids = bounds_to_row_ids(lengths_to_bounds(counts))
        starts = bounds[text_ids] + ranges(0, counts) * self.window
        ends = bounds[text_ids + 1]
        for offset in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(offset, offset + _INFERENCE_BATCH_SIZE)
            windows, mask = _build_padded_windows(
                data, starts[batch], ends[batch], self.window
            )
            yield text_ids[batch], self.network.probabilities(windows), mask

    def classify(self, texts: pa.Array) -> list:
        """Return the ``lang_pred``, ``score`` and ``shares`` columns."""
        shares = self.shares(texts)
        shares *= _has_letter(texts)[:, None]
        scores = np.column_stack([np.zeros(len(texts)), shares])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        bounds = np.arange(len(texts) + 1) * len(self.languages)
        return [predictions, scores.max(axis=1), as_lists(shares.ravel(), bounds)]

    def passages(
        self, texts: pa.Array, least_chars: int
    ) -> list[list[tuple[int, int, str]]]:
        """Segment each text into (start, end, language) spans using per-character predictions."""
        has_letter = _has_letter(texts)
        if not self.languages or not has_letter.any():
            return [[] for _ in has_letter]
        batches = self._read(texts)
        labels = np.concatenate(
            [probs.argmax(axis=1).T[mask.T] for _, probs, mask in batches]
        )
        data, bounds = from_binaries(texts)
        is_char_start = data & 0xC0 != 0x80
        by_text = np.split(
            labels[is_char_start], row_sums(is_char_start, bounds).cumsum()[:-1]
        )
        return [
            self._long_runs(char_labels, least_chars) if is_classifiable else []
            for char_labels, is_classifiable in zip(by_text, has_letter, strict=True)
        ]

    def _long_runs(
        self, labels: np.ndarray, min_length: int
    ) -> list[tuple[int, int, str]]:
        bounds = run_bounds(labels)
        starts = bounds[:-1][np.diff(bounds) >= min_length]
        if not len(starts):
            return [(0, len(labels), self.languages[np.bincount(labels).argmax()])]
        starts = starts[run_bounds(labels[starts])[:-1]]
        splits = starts[1:].tolist()
        langs = (self.languages[label] for label in labels[starts])
        return list(zip([0, *splits], [*splits, len(labels)], langs, strict=True))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return space-padded windows as columns, along with a mask of the non-padding positions."""
    positions = starts + np.arange(width)[:, None]
    mask = positions < ends
    return np.where(mask, data.take(positions, mode="clip"), ord(" ")), mask


def train_language_model(
    docs: DataFrame,
    sample_size: int = 8000,
    steps: int = 250,
    units: int = 16,
    window: int = 64,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    The network is fitted on 1,000-character excerpts from at most ``sample_size`` documents,
    stratified equally by language. The sample depends only on the texts and the seed. Rows with
    a null language or no letters are ignored; if no rows remain, the returned model has no
    languages.
    """
    sample = _sample_training_data(docs, sample_size, seed)
    if not sample.num_rows:
        return LanguageModel((), None, window)
    languages, counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
    data, bounds = from_binaries(pc.ascii_lower(sample["excerpt"]))
    rng = np.random.default_rng(seed)

    def iter_batches() -> Iterator[tuple]:
        while True:
            labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
            rows = lengths_to_bounds(counts)[labels] + rng.integers(counts[labels])
            starts = rng.integers(bounds[rows], bounds[rows + 1])
            # Truncate half of the windows to simulate short texts.
            lengths = rng.integers(1, 2 * window, _TRAINING_BATCH_SIZE)
            ends = np.minimum(bounds[rows + 1], starts + lengths)
            windows, mask = _build_padded_windows(data, starts, ends, window)
            yield windows, labels, mask / mask.sum()

    network = ByteGru.random(units, len(languages), rng)
    network.descend(
        iter_batches(), np.linspace(_PEAK_LEARNING_RATE, 0, steps, endpoint=False)
    )
    return LanguageModel(tuple(languages), network, window)


def _sample_training_data(docs: DataFrame, size: int, seed: int) -> pa.Table:
    """Return a deduplicated, stratified sample of (lang, excerpt), sorted by language."""
    labelled = docs.select(col("lang").cast("string"), text_column()).filter(
        "lang IS NOT NULL"
    )
    counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang").head(size)
    if not counts:
        return pa.table({})
    langs, sizes = map(list, zip(*counts, strict=True))
    text_hash = pmod(xxhash64(lit(seed), "text"), lit(1 << 53))
    # Approximate rank of the document in a random ordering within its language.
    rank = text_hash / (1 << 53) * map_from_arrays(lit(langs), lit(sizes))[col("lang")]
    start = 1 + text_hash % greatest(length("text") - _EXCERPT_CHARS, lit(1))
    excerpt = substring("text", start.cast("int"), _EXCERPT_CHARS)
    sampled_df = labelled.filter(rank < size / len(langs))
    sampled_df = sampled_df.select(
        "lang", excerpt.alias("excerpt"), rank.alias("place")
    )
    sampled_df = sampled_df.filter(col("excerpt").rlike(_LETTER)).distinct()
    sample = sampled_df.orderBy("place", "lang").limit(size).toArrow()
    return sample.sort_by([("lang", "ascending"), ("place", "ascending")])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and the per-language probabilities ``shares``.

    Probabilities are averaged over every byte of a text, without truncation, so a text that is
    half in one language scores about 0.5. Ties go to the first language in code point order. The
    result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Rows are processed independently, and existing output columns are overwritten.
    """
    return add_text_features(
        docs, "lang_pred string, score double, shares array<double>", model.classify
    )


def find_language_passages(
    docs: DataFrame, model: LanguageModel, least_chars: int = 100
) -> DataFrame:
    """Add ``passages``, the (start, end, lang) spans that segment each text by language.

    Offsets are in code points, and the passages cover the text without gaps. A new passage needs
    a run of ``least_chars`` identical labels, so names and loanwords don't start one. A text with
    no such run becomes a single passage with its most frequent label, with ties broken by code
    point order. Texts that ``identify_languages`` leaves undetermined have no passages. Rows are
    processed independently, and an existing ``passages`` column is overwritten.
    """
    schema = "passages array<struct<start: long, end: long, lang: string>>"
    return add_text_features(
        docs, schema, lambda texts: [model.passages(texts, least_chars)]
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run ``identify_languages`` and keep rows in an allowed language scoring >= ``min_score``."""
    allowed = list(model.languages if languages is None else languages)
    identified = identify_languages(docs, model)
    return identified.filter(
        col("lang_pred").isin(allowed) & (col("score") >= min_score)
    )
