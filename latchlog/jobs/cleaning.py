"""Data quality jobs for authentication records: strict validation and dead-letter replay.

Each job writes one table partitioned by ``verdict`` in a single pass, so every row lands in
exactly one partition. Each run publishes a new version of the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions import json
from latchlog.functions.sql import (
    columns,
    expand_template,
    literal,
    literals,
    to_aliased_columns,
)
from latchlog.functions.text import is_blank, matches
from latchlog.operators import auth_feed
from latchlog.operators.fields import EVENT_TIME, Key
from latchlog.operators.joins import lookup
from latchlog.operators.rules import VERDICT_COLUMNS
from latchlog.sources.tables import read_table
from latchlog.storage.tables import publish
from latchlog.storage.workspace import create_scratch_workspace

# Status values allowed by the feed's documented schema.
DOCUMENTED_STATUSES = ["SUCCESS", "FAILED", "TIMEOUT", "LOCKED", "UNKNOWN"]

_AMOUNT = Key("amount", typed=True)
_TYPED_COLUMNS = {
    "id": Key("id", typed=True).string(),
    "event_time": EVENT_TIME,
    "user_id": Key("user_id", typed=True).string(),
    **{name: Key(name).as_text() for name in ("auth_status", "country")},
    **{name: Key(name).string() for name in ("event_type", "ip_address", "app_url")},
    "failed_attempts": Key("failed_attempts", typed=True).number(),
    "error_msg_id": Key("ErrorMsgId", typed=True).number(),
    "amount": _AMOUNT.number(),
}

# The condition each field must satisfy under the documented schema.
_VALIDATION_RULES = {
    "id": matches("id", r"\d{39}"),
    "@timestamp": "event_time IS NOT NULL",
    "user_id": matches("user_id", r"\d{12}"),
    "auth_status": f"auth_status IN ({literals(DOCUMENTED_STATUSES)})",
    "country": matches("country", "[A-Z]{2}"),
    "failed_attempts": "failed_attempts >= 0 AND failed_attempts = rint(failed_attempts)",
    "ErrorMsgId": "error_msg_id = 0 OR code IS NOT NULL",
    "amount": "NOT has_amount OR amount >= 0",
}


def validate_records(records_df: DataFrame, error_codes_df: DataFrame) -> DataFrame:
    """Validate records against the documented schema, without type coercion or trimming.

    Valid rows get the verdict 'clean' and typed columns. Invalid rows get 'quarantine', their full
    payload, and ``problems``: the keys that failed validation, or 'blank' or 'not_object'.
    """
    parsed_df = auth_feed.parse_records(
        records_df, has_amount=_AMOUNT.is_present(), **_TYPED_COLUMNS
    )
    lookup_df = error_codes_df.selectExpr("double(code) AS error_msg_id", "code")
    violations = ", ".join(
        f"if({condition}, NULL, {literal(key)})"
        for key, condition in _VALIDATION_RULES.items()
    )
    problems_expr = f"""CASE WHEN is_object THEN concat_ws(',', {violations})
        WHEN {is_blank('payload')} THEN 'blank' ELSE 'not_object' END"""
    validated_df = lookup(parsed_df, lookup_df, ["error_msg_id"]).withColumns(
        columns(
            problems=problems_expr,
            failed_attempts="try_cast(failed_attempts AS bigint)",
            error_msg_id="coalesce(code, 0)",
        )
    )
    return validated_df.select(
        "seq_no",
        "arrived_at",
        "problems",
        *to_aliased_columns(
            **expand_template("if(problems = '', {}, NULL)", _TYPED_COLUMNS),
            payload="if(problems = '', NULL, payload)",
            verdict="if(problems = '', 'clean', 'quarantine')",
        ),
    )


def auth_validation_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split authentication records into typed clean rows and quarantined rows with reasons.

    The risk job accepts almost any input. This job tells producers what to fix and gives consumers
    a validated table. The result lists each record's validation errors, or '' if it is valid.
    """
    validated_df = validate_records(
        read_table(spark, data_dir, "auth_stream"),
        read_table(spark, data_dir, "error_codes"),
    )
    output = output or create_scratch_workspace(spark, "validation").path("records")
    published_df = publish(validated_df, output, "verdict")
    return published_df.selectExpr(
        "seq_no", "verdict = 'clean' AS is_valid", "problems"
    )


def _begins_with(text: str, character: str) -> str:
    return rf"({text} RLIKE r'\A\s*\{character}')"


def recover_records(records_df: DataFrame) -> DataFrame:
    """Unwrap one level of rejected payloads that are arrays of objects or double-encoded objects.

    Recovered objects get the verdict 'replayed', a risk score and the output line the risk job
    would have written. Unrecoverable payloads get 'quarantine' and are kept intact.
    """
    errors_df = auth_feed.parse_records(records_df).filter(
        f"NOT is_object AND NOT {is_blank('payload')}"
    )
    wrapper_expr = f"""CASE WHEN NOT {json.is_valid_json('payload')} THEN NULL
        WHEN {_begins_with('payload', '[')} THEN 'array'
        WHEN {_begins_with('payload', '"')} THEN 'string' END"""
    contents_expr = f"""CASE wrapper WHEN 'array' THEN {json.elements('payload')}
        WHEN 'string' THEN array(string(parse_json(payload))) END"""
    objects_expr = f"""filter(
        transform({contents_expr}, (text, place) -> struct(place + 1 AS element_no, text AS content)),
        found -> {_begins_with('found.content', '{')} AND {json.is_valid_json('found.content')})"""
    unwrapped_df = (
        errors_df.withColumns(columns(wrapper=wrapper_expr))
        .selectExpr(
            "seq_no",
            "arrived_at",
            "payload",
            "wrapper",
            f"inline_outer({objects_expr})",
        )
        .withColumns(columns(payload="coalesce(content, payload)"))
    )
    scored_df = auth_feed.score_records(
        unwrapped_df, record_id=Key("id", typed=True).string()
    )
    return auth_feed.with_documents(scored_df, "arrived_at").select(
        "seq_no",
        "record_id",
        *to_aliased_columns(
            element_no="coalesce(element_no, 0)",
            outcome="if(is_error, 'unrecoverable', wrapper)",
            **expand_template("if(is_error, NULL, {})", [*VERDICT_COLUMNS, "document"]),
            payload="if(is_error, payload, NULL)",
            verdict="if(is_error, 'quarantine', 'replayed')",
        ),
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover and score records that producers batched or double-encoded; quarantine the rest.

    Returns one row per recovered object, with its position in the source array. An unrecoverable
    payload produces a single row with ``element_no`` 0 and the outcome 'unrecoverable'.
    """
    recovered_df = recover_records(read_table(spark, data_dir, "auth_stream"))
    output = output or create_scratch_workspace(spark, "recovery").path("records")
    return publish(recovered_df, output, "verdict").select(
        "seq_no", "element_no", "outcome", "record_id", "risk_score", "risk_level"
    )
