"""Parse, score and serialise the JSON ``payload`` of authentication feed records.

A payload must begin with a JSON object; trailing text is ignored. Any other non-blank payload
is an error, and is preserved in full so that it can be replayed later.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from latchlog.functions import json
from latchlog.functions.sql import columns, literal, to_aliased_columns
from latchlog.functions.text import is_blank
from latchlog.functions.time import ISO_SECONDS, format_timestamp
from latchlog.operators.fields import Field, Key
from latchlog.operators.records import parse_json_objects, serialize_documents
from latchlog.operators.rules import STANDARD_RULES, Rule, apply_rules

APP_VERSION = "1.0.0"
DEFAULT_HOST = "spark"


def _upper(field: Field) -> Field:
    return replace(field, sql=f"upper({field.sql})")


USER_ID = Key("user_id", typed=True).non_empty_string()

# Loosely typed values are coerced, and missing values fall back to defaults.
RULE_INPUTS = {
    "auth_status": _upper(Key("auth_status").lenient_text("UNKNOWN")),
    "country": _upper(Key("country").lenient_text()),
    "event_type": Key("event_type").lenient_text(),
    "ip_address": Key("ip_address").lenient_text(),
    "amount": Key("amount").lenient_number(),
    "failed_attempts": Key("failed_attempts").lenient_int(),
    "error_msg_id": Key("ErrorMsgId").lenient_int(),
}


def parse_records(records: DataFrame, **fields: Field) -> DataFrame:
    """Add ``is_object`` and the given fields to every record."""
    return parse_json_objects(records, trailing_text=True, **fields)


def score_objects(
    records: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, **fields: Field
) -> DataFrame:
    """Return the JSON object records with their rule inputs, rule results and extra ``fields``."""
    return apply_rules(
        parse_records(records, **RULE_INPUTS, **fields).filter("is_object"), rules
    )


def classify_records(
    records: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, **fields: Field
) -> DataFrame:
    """Score every record and add ``is_error`` and its routing category, ``fate``.

    Rule results are not meaningful for error records.
    """
    raw_status = Key("auth_status").string()
    parsed = parse_records(records, sent_status=raw_status, **RULE_INPUTS, **fields)
    category = (
        f"if(is_object, 'enriched', if({is_blank('payload')}, 'blank', 'envelopes'))"
    )
    return apply_rules(
        parsed.withColumns(columns(is_error="NOT is_object", fate=category)), rules
    )


def score_records(
    records: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, **fields: Field
) -> DataFrame:
    """Classify and score records, dropping blank ones."""
    return classify_records(records, rules, **fields).filter("fate != 'blank'")


def with_documents(
    scored: DataFrame, clock: str, host: str = DEFAULT_HOST
) -> DataFrame:
    """Add ``kind``, ``processing_timestamp`` and the JSON line ``document`` to scored records.

    Objects keep all their keys and are enriched with the rule results. Errors are wrapped in an
    envelope.
    """
    kind = f"""CASE WHEN NOT is_error THEN 'enriched'
        WHEN {json.is_valid_json('payload')} THEN 'not_object' ELSE 'malformed' END"""
    return serialize_documents(
        scored.withColumns(
            columns(
                kind=kind, processing_timestamp=format_timestamp(clock, ISO_SECONDS)
            )
        ),
        members={
            "auth_status": "if(auth_status = sent_status, NULL, auth_status)",
            "processingTimestamp": "processing_timestamp",
            "processingHost": literal(host),
            "appVersion": literal(APP_VERSION),
            "isFailedAuth": "is_failed_auth",
            "isSuspicious": "is_suspicious",
            "suspiciousReasons": "reasons",
            "riskScore": "risk_score",
            "riskLevel": "risk_level",
        },
        envelope={
            "processingError": "true",
            "errorMessage": "if(kind = 'not_object', 'not a JSON object', 'malformed JSON')",
            "rawPayload": "payload",
            "processingTimestamp": "processing_timestamp",
        },
    )


def log_entries(documented: DataFrame) -> DataFrame:
    """Return an operational log entry for each record that was skipped or wrapped."""
    log_columns = to_aliased_columns(
        feed="'auth'",
        seq_no="seq_no",
        kind="kind",
        level="if(kind = 'malformed', 'ERROR', 'WARNING')",
        message="""CASE kind WHEN 'blank' THEN 'Received blank record — skipping'
            WHEN 'not_object' THEN 'Record is not a JSON object — wrapping as-is'
            ELSE 'Failed to enrich record' END""",
        raw_text="if(kind = 'malformed', payload, NULL)",
    )
    errors = documented.filter("is_error")
    return errors.withColumns(columns(kind="if(fate = 'blank', fate, kind)")).select(
        *log_columns
    )
