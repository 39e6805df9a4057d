"""Detect and mask personal data (PII) using regexes, checksum validation and context scoring."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from latchlog.llm.tasks import add_text_features

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, score: double>>"
)
_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.35
_LETTERS = regex.compile(r"\p{L}+")
_NON_DIGITS = regex.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A detected span of personal data. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of personal data.

    ``pattern`` finds the leftmost non-overlapping matches, and ``confirm`` filters out false
    positives. Each match has the base ``score``, which is raised if a ``supporting`` word appears
    nearby and lowered if an ``opposing`` word does. ``trace`` is a simple RE2 prefilter that must
    match every text containing a match; all other texts are skipped. If ``second_look`` is set,
    spans fully covered by earlier recognizers are dropped.
    """

    kind: str
    pattern: str
    trace: str
    score: float
    confirm: Callable[[str], bool] = bool
    supporting: str = ""
    opposing: str = ""
    second_look: bool = False

    def find(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                yield Span(
                    self.kind, *match.span(), self._score_at(text, *match.span())
                )

    def _score_at(self, text: str, start: int, end: int) -> float:
        left_context = text[max(0, start - _CONTEXT_CHARS) : start]
        context = f"{left_context} {text[end : end + _CONTEXT_CHARS]}"
        context_words = set(_LETTERS.findall(context.lower()))
        polarity = context_words.isdisjoint(
            self.opposing.split()
        ) - context_words.isdisjoint(self.supporting.split())
        return round(min(1.0, max(0.0, self.score + polarity * _CONTEXT_WEIGHT)), 6)


def is_card_number(found: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _NON_DIGITS.sub("", found)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_iban(found: str) -> bool:
    """Return whether the match has 15 to 34 non-space characters and passes the mod-97 check."""
    compact = found.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6_address(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return sum(map(bool, found.split(":"))) >= 3


def _is_phone_number(found: str) -> bool:
    return 9 <= len(_NON_DIGITS.sub("", found)) <= 15


def _is_issued_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(found: str) -> bool:
    return len(set(found)) >= 6 and any(map(str.isdigit, found))


_CARD_WORDS = "card credit debit visa mastercard karte carte tarjeta"
_ARTICLE_WORDS = "isbn order invoice part tracking serial"
_PHONE_WORDS = "phone tel telephone mobile cell fax call telefon téléphone teléfono"

# These formats are so distinctive that context never lowers them below the default threshold.
HIGH_PRECISION_RECOGNIZERS = (
    Recognizer(
        "email",
        # If a local part fails to match, so does every suffix of it; (*SKIP) avoids retrying them.
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        trace="@",
        score=0.9,
        supporting="mail email contact courriel correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trace=r"[0-9]\.[0-9]+\.[0-9]",
        score=0.85,
        confirm=_is_ip_address,
        supporting="ip address host server client",
        opposing="version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        trace="[0-9][0-9 -]{11}",
        score=0.85,
        confirm=is_card_number,
        supporting=_CARD_WORDS,
        opposing=_ARTICLE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trace=r"\+[0-9]",
        score=0.85,
        confirm=_is_phone_number,
        supporting=_PHONE_WORDS,
    ),
)

RECOGNIZERS = (
    *HIGH_PRECISION_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        trace="[A-Z]{2}[0-9]{2}",
        score=0.85,
        confirm=is_iban,
        supporting="iban account bank konto compte cuenta",
    ),
    # Fallbacks: the patterns above merge adjacent numbers into one match, which fails validation.
    Recognizer(
        "embedded_card",
        r"(?<![0-9.])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?![0-9])",
        trace="[0-9][0-9 -]{14}",
        score=0.7,
        confirm=is_card_number,
        supporting=_CARD_WORDS,
        opposing=_ARTICLE_WORDS,
        second_look=True,
    ),
    Recognizer(
        "embedded_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{3,4}){2}(?![0-9])",
        trace=r"\+[0-9]",
        score=0.7,
        confirm=_is_phone_number,
        supporting=_PHONE_WORDS,
        second_look=True,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        trace=":[0-9A-Fa-f]*:",
        score=0.7,
        confirm=_is_ipv6_address,
        supporting="ip ipv address host server client",
        opposing="fingerprint checksum",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trace="[0-9]-[0-9]{2}-[0-9]{4}",
        score=0.5,
        confirm=_is_issued_ssn,
        supporting="ssn social security",
        opposing=_ARTICLE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-]|[0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"[0-9]{2,8}(?:[ .-][0-9]{2,6}){0,3}\b",
        trace="[0-9]{2}[) ./-]+[0-9]{2}",
        score=0.3,
        confirm=_is_phone_number,
        supporting=_PHONE_WORDS,
        second_look=True,
    ),
    Recognizer(
        "access_key",
        r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
        trace="A[KS]IA",
        score=0.85,
        supporting="key access secret",
    ),
    Recognizer(
        "secret",
        r"""(?<=(?i:password|passwd|pwd|secret|token|key)["']? ?[=:] ?["']?)"""
        r"""[^\s"']{8,}(?<![.,;])""",
        trace="[=:]",
        score=0.4,
        confirm=_looks_random,
        supporting="password passwd pwd secret token api apikey access private",
    ),
)


def _detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_rows = _find_matching_rows(
        texts, "|".join(recognizer.trace for recognizer in recognizers)
    )
    candidate_texts = texts.take(candidate_rows)
    for recognizer in recognizers:
        for row in candidate_rows[
            _find_matching_rows(candidate_texts, recognizer.trace)
        ]:
            spans = [
                span
                for span in recognizer.find(texts[row].as_py())
                if span.score >= min_score
            ]
            spans_by_row[row] += (
                _drop_covered_spans(spans, spans_by_row[row])
                if recognizer.second_look
                else spans
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _drop_covered_spans(spans: list[Span], existing_spans: list[Span]) -> list[Span]:
    is_covered = np.zeros(spans[-1].end if spans else 0, bool)
    for span in existing_spans:
        is_covered[span.start : span.end] = True
    return [span for span in spans if not is_covered[span.start : span.end].all()]


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column of (kind, start, end, score), sorted by start, then recognizer order.

    Each text is scanned in full, in linear time. Spans of different kinds may overlap. Null or
    empty texts have no spans. Rows are processed independently, and an existing ``spans`` column
    is overwritten.
    """
    return add_text_features(
        docs,
        _SPANS_SCHEMA,
        lambda texts: [_detect_spans(texts, recognizers, min_score)],
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects with placeholders such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the first. ``n_chars``, if
    present, is updated for modified texts. All other texts and columns are unchanged, including
    nulls, and no rows are dropped.
    """

    def mask_texts(texts: pa.Array) -> list:
        texts_with_spans = zip(
            texts, _detect_spans(texts, recognizers, min_score), strict=True
        )
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    # Make the temporary name longer than every existing column name to avoid a collision.
    temp_column = "masked".ljust(max(map(len, docs.columns)) + 1, "_")
    updates = {"text": coalesce(temp_column, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(temp_column), "n_chars")
    return (
        add_text_features(docs, f"{temp_column} string", mask_texts)
        .withColumns(updates)
        .drop(temp_column)
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
