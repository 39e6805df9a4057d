"""Toxicity scoring for text, using a weighted grammar to detect abusive clauses."""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from latchlog.functions.sql import columns, expand_template, to_aliased_columns
from latchlog.llm.darts import build_shingle_sets
from latchlog.llm.grammar import SEED_WORDS, Role, abuse_grammar
from latchlog.llm.tasks import add_text_features, stored, text_column

_SCORES = "score double, evidence double, clauses array<struct<start: long, end: long, weight: double>>"
_CLAUSE = re.compile(r"[^.!?;\n]+")
_TOKEN = re.compile(r"""[^\W_]+(?:'(?:t|re|ll)\b)?|["“”„«»]""")
_TRIGGERS = (Role.INSULT, Role.HARM)
_STEM_LENGTHS = range(4, 9)
# Minimum ratio of toxic to non-toxic frequency for a term to count as an insult.
_MIN_LIFT = 20

SEED_LEXICON = {
    word: (role, float(role in _TRIGGERS))
    for role, words in SEED_WORDS.items()
    for word in words.split()
}


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon mapping terms to (role, strength), plus logistic regression coefficients.

    A ``stem*`` term matches any suffix. ``scale`` holds the coefficients that convert a text's
    evidence (the sum of its clause weights) to a score. The untrained default model scores a
    single plain insult as 0.5.
    """

    lexicon: Mapping[str, tuple[Role, float]] = field(default_factory=SEED_LEXICON.copy)
    scale: tuple[float, float, float] = (-4.0, 5.8, 0.0)

    @cached_property
    def _triggers(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, (role, _) in self.lexicon.items():
            if role in _TRIGGERS:
                automaton.add_word(term.rstrip("*"))
        automaton.make_automaton()
        return automaton

    def _may_hit(self, lowercase_text: str) -> bool:
        """Check for an insult or harm term; without one, every grammar path has zero weight."""
        return bool(self._triggers) and any(self._triggers.iter(lowercase_text))

    def _entry(self, word: str) -> tuple[Role, float]:
        """Return the word's lexicon entry, falling back to its longest known stem."""
        if word in self.lexicon:
            return self.lexicon[word]
        for length in reversed(_STEM_LENGTHS):
            if length <= len(word) and (entry := self.lexicon.get(word[:length] + "*")):
                return entry
        return Role.WORD, 0.0

    def clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, weight) for each clause that matches the grammar."""
        for clause in _CLAUSE.finditer(text) if self._may_hit(text.lower()) else ():
            if self._may_hit(clause[0].lower()):
                if weight := abuse_grammar().weigh(
                    map(self._entry, _tokenize(clause[0]))
                ):
                    yield *clause.span(), weight

    def judge(self, texts: pa.Array) -> list:
        """Compute the ``score``, ``evidence`` and ``clauses`` columns for a batch of texts."""
        texts = texts.to_pylist()
        clauses = [list(self.clauses(text)) for text in texts]
        evidence = np.array(
            [math.fsum(weight for *_, weight in matches) for matches in clauses]
        )
        features = _build_features(evidence, np.array(list(map(len, texts))))
        return [_logistic(features @ self.scale), evidence, clauses]


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(text.lower().replace("’", "'"))


def _build_features(evidence: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    density = 1000 * evidence / (text_lengths + 1000)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), the matched ``clauses`` and their total weight as ``evidence``.

    Every clause is scanned, and offsets are in code points. Null, empty and non-matching texts
    get the model's base score. Rows are scored independently, and existing columns with these
    three names are overwritten.
    """
    return add_text_features(docs, _SCORES, model.judge)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 16_000, max_terms: int = 5000
) -> ToxicityModel:
    """Learn up to ``max_terms`` insults and the coefficients from ``labels`` (doc_id, toxic).

    Training uses the full text of at most ``sample_size`` labelled documents, with up to half
    that number from each class. An id with conflicting labels counts as toxic. Null ids, null
    labels and labels without a document are ignored. Returns the seed model unless both classes
    are present.
    """
    sample = _sample_training_data(docs, labels, sample_size)
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    model = ToxicityModel(_learn_lexicon(sample, max_terms))
    training_exprs = "evidence", "length(text)", "toxic", "stands_for"
    scored = (
        score_toxicity(sample, model).selectExpr(*training_exprs).limit(sample_size)
    )
    evidence, text_lengths, targets, weights = map(np.asarray, scored.toArrow().columns)
    return replace(
        model,
        scale=_fit_logistic_regression(
            _build_features(evidence, text_lengths), targets, weights, model.scale
        ),
    )


def _sample_training_data(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return a stratified, deduplicated sample of (doc_id, text, toxic, stands_for).

    ``stands_for`` is the sample weight: the number of labels the row represents.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    labels = labels.groupBy("doc_id").agg(*to_aliased_columns(toxic="max(toxic) > 0"))
    counts = dict(labels.groupBy("toxic").count().collect())
    class_size = when(col("toxic"), counts.get(True, 0)).otherwise(counts.get(False, 0))
    labels = labels.withColumn("stands_for", greatest(class_size * 2 / size, lit(1)))
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53) * col("stands_for")
    sampled_labels = labels.filter(sample_key < 1).orderBy(sample_key).limit(size)
    sample = docs.select("doc_id", text_column()).join(
        broadcast(sampled_labels), "doc_id"
    )

    # Deduplicate, or every rare word in a heavily duplicated toxic text would look like an insult.
    # Near-duplicates almost always share their minimum or maximum shingle hash.
    sample = add_text_features(sample, "lowest long, highest long", _min_max_shingles)
    for hash_col in ("lowest", "highest"):
        row_num = row_number().over(
            Window.partitionBy("toxic", hash_col).orderBy("doc_id", "text")
        )
        sample = sample.withColumn("turn", row_num).filter("turn = 1")
    return stored(sample.select("doc_id", "text", "toxic", "stands_for"))


def _min_max_shingles(texts: pa.Array) -> list:
    shingles, _, bounds = build_shingle_sets(texts, 5)
    return [
        shingles[indices].view(np.int64) for indices in (bounds[:-1], bounds[1:] - 1)
    ]


def _learn_lexicon(sample: DataFrame, max_terms: int) -> dict[str, tuple[Role, float]]:
    """Extend the seed lexicon with words and stems significantly overrepresented in toxic texts.

    Seed insults that the labels contradict are removed.
    """
    words = add_text_features(sample, "words array<string>", _distinct_words)
    occurrences = words.select("doc_id", "toxic", explode("words").alias("word"))
    aggs = to_aliased_columns(
        **expand_template("sum(bigint({}))", ["toxic", "clean"]),
        low="min(low)",
        high="max(high)",
    )
    toxic_doc_id = "if(toxic, doc_id, NULL)"
    words = occurrences.withColumns(
        columns(clean="NOT toxic", low=toxic_doc_id, high=toxic_doc_id)
    ).groupBy("word")
    words = stored(words.agg(*aggs))
    toxic_count, clean_count, vocab_size = words.selectExpr(
        "sum(toxic)", "sum(clean)", "count(*)"
    ).first()
    if not toxic_count or not clean_count:
        return dict(SEED_LEXICON)

    stems = (
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in _STEM_LENGTHS
    )
    terms = words.selectExpr("*", f"explode(array(word, {', '.join(stems)})) AS term")
    base_rate = toxic_count / (toxic_count + clean_count)
    statistics = columns(
        lift=f"toxic / (clean + 0.5) * {clean_count / toxic_count}D",
        surprise=f"""coalesce(toxic * ln(toxic / (toxic + clean) / {base_rate}D), 0)
                     + coalesce(clean * ln(clean / (toxic + clean) / {1 - base_rate}D), 0)""",
    )
    terms = (
        terms.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(*aggs)
        .withColumns(statistics)
    )
    is_insult = expr(
        f"lift >= {_MIN_LIFT} AND surprise >= ln({vocab_size}) AND low < high"
    )
    seed_insults = [
        word for word, (role, _) in SEED_LEXICON.items() if role is Role.INSULT
    ]
    is_false_positive = col("term").isin(seed_insults) & expr("clean >= 5 AND lift < 2")
    candidates = terms.filter(is_insult | is_false_positive).select(
        "term", "lift", "surprise"
    )
    candidates = candidates.orderBy(
        expr("lift >= 2"), desc("surprise"), desc("term")
    ).head(max_terms)

    lexicon = dict(SEED_LEXICON)
    excluded_stems = set()
    for term, lift, _ in candidates:
        if lift < _MIN_LIFT:
            del lexicon[term]
        elif term not in excluded_stems:
            lexicon.setdefault(term, (Role.INSULT, lift / (lift + _MIN_LIFT)))
            # A shorter, less discriminative stem would only add false positives.
            excluded_stems.update(
                term.rstrip("*")[:length] + "*" for length in _STEM_LENGTHS
            )
    return lexicon


def _distinct_words(texts: pa.Array) -> list:
    return [[list(set(_tokenize(text))) for text in texts.to_pylist()]]


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: tuple[float, ...],
) -> tuple[float, ...]:
    """Fit coefficients using damped Newton steps, with weak L2 regularisation towards ``prior``."""
    coefs = np.array(prior)
    weights = weights / weights.mean()
    l2_penalty = 0.5
    for _ in range(100):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (weights * (probs - targets)) + l2_penalty * (
            coefs - prior
        )
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(coefs)), gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return tuple(coefs.round(6).tolist())
