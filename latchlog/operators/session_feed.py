"""Transform the session feed's JSON ``payload`` into flags, output documents and log lines.

This feed has its own definition of "failed". Unlike the authentication feed, it drops payloads
that aren't exactly one JSON value.
"""

from pyspark.sql import DataFrame

from latchlog.functions import json
from latchlog.functions.sql import columns, literal, literals, to_aliased_columns
from latchlog.functions.text import is_blank
from latchlog.functions.time import ISO_MICROS, format_timestamp
from latchlog.operators.fields import EVENT_TIME, Field, Key
from latchlog.operators.records import parse_json_objects, serialize_documents

# Statuses that count as a failed sign-in, and the URL paths for transfers and payments.
FAILED_STATUSES = ["FAILED", "UNKNOWN", "TIMEOUT"]
SENSITIVE_PATHS = ["/olb/transfer/initiate.do", "/olb/payment/neft.do"]

RAW_RECORD_LENGTH = 500
ACCOUNT_NUMBER = Key("account_number", typed=True).non_empty_string()
CLIENT_IP = Key("client_ip").non_empty_string()
URL_PATH = Key("url_path").non_empty_string()


def _status_field() -> Field:
    """Build the upper-cased status field: '' if missing, null if present but not a string."""
    key = Key("auth_status")
    return key.field(
        f"coalesce(upper({key.string().sql}), if({key.is_present().sql}, NULL, ''))"
    )


def _date_field() -> Field:
    """Build the date field from ``event_date``, or else the timestamp's first ten characters.

    ``value`` is 'unknown' for an empty timestamp, and null for a non-string date or timestamp.
    """
    date_key = Key("event_date")
    display_time_key = Key("Timestamp")
    iso_time_key = Key("@timestamp")

    def extract_date(time_key: Key) -> str:
        is_empty = f"coalesce({time_key.text}, '') IN ('', 'false', '0', '0.0', '-0.0', '[]', '{{}}')"
        return f"""CASE WHEN {time_key.text} != '' AND {time_key.type} = 'STRING'
            THEN substring({time_key.text}, 1, 10) WHEN {is_empty} THEN 'unknown' END"""

    derived_date = f"if({display_time_key.is_present().sql}, {extract_date(display_time_key)}, {extract_date(iso_time_key)})"
    return Field(
        f"""if({date_key.is_present().sql},
            struct(true AS is_given, {date_key.string().sql} AS value),
            struct(false AS is_given, {derived_date} AS value))""",
        (date_key, display_time_key, iso_time_key),
    )


def _is_sensitive() -> Field:
    key = Key("url_path")
    return key.field(f"coalesce({key.text} IN ({literals(SENSITIVE_PATHS)}), false)")


def _display_field(name: str) -> Field:
    """Build a field with a key's value formatted for log lines, or null if the key is missing."""
    key = Key(name)
    return key.field(
        f"""CASE WHEN {key.text} IS NULL THEN if({key.type} = 'VOID', 'None', NULL)
            WHEN {key.text} IN ('true', 'false') AND {key.type} = 'BOOLEAN'
            THEN {_format_bool(f"{key.text} = 'true'")} ELSE {key.text} END"""
    )


def _format_bool(flag: str) -> str:
    return f"if({flag}, 'True', 'False')"


# Fields required by ``build_log_lines``.
LOG_FIELDS = {
    "shown_account": _display_field("account_number"),
    "shown_address": _display_field("client_ip"),
    "shown_path": _display_field("url_path"),
    "shown_time": _display_field("@timestamp"),
}


def classify_records(records: DataFrame, **fields: Field) -> DataFrame:
    """Classify each record, adding its processing outcome (``fate``) and the requested fields.

    ``is_json`` is false for a payload that isn't exactly one JSON value. ``is_error`` flags those
    payloads, non-objects, and objects whose status or timestamp has an invalid type. Valid rows get
    ``status``, ``event_date``, ``is_sensitive`` and the feed's three flags.
    """
    parsed_df = parse_json_objects(
        records,
        status=_status_field(),
        date=_date_field(),
        is_sensitive=_is_sensitive(),
        **fields,
    )
    is_valid = (
        "is_object AND status IS NOT NULL AND (date.is_given OR date.value IS NOT NULL)"
    )
    is_failed = f"status IN ({literals(FAILED_STATUSES)})"
    classified_df = parsed_df.withColumns(
        columns(
            is_json=f"is_object OR {json.is_valid_json('payload')}",
            is_error=f"NOT ({is_valid})",
            event_date=f"if({is_valid}, date.value, NULL)",
            is_failed_auth=f"if({is_valid}, {is_failed}, NULL)",
            is_successful=f"if({is_valid}, status = 'IN', NULL)",
            is_suspicious=f"if({is_valid}, {is_failed} AND is_sensitive, NULL)",
        )
    )
    outcome_expr = f"""CASE WHEN NOT is_error THEN 'enriched' WHEN is_json THEN 'envelopes'
        WHEN {is_blank('payload')} THEN 'blank' ELSE 'dropped' END"""
    return classified_df.withColumns(columns(fate=outcome_expr))


def get_flagged_records(records: DataFrame, **fields: Field) -> DataFrame:
    """Return the classified records that are valid JSON, including error records."""
    return classify_records(records, **fields).filter("is_json")


def get_valid_records(records: DataFrame, **fields: Field) -> DataFrame:
    """Return the classified records, excluding error records."""
    return classify_records(records, **fields).filter("NOT is_error")


def get_alerts(records: DataFrame, **fields: Field) -> DataFrame:
    """Return failed sign-ins on transfer and payment paths."""
    # Prefilter to skip parsing most records: a match must contain a sensitive page name or a
    # Unicode escape that could encode one.
    substrings = [path.rpartition("/")[2] for path in SENSITIVE_PATHS] + ["\\u"]
    candidates_df = records.filter(
        " OR ".join(
            f"contains(payload, {literal(substring)})" for substring in substrings
        )
    )
    return classify_records(candidates_df, **fields).filter("is_suspicious")


def get_session_steps(records: DataFrame, **fields: Field) -> DataFrame:
    """Return the valid records that have a ``session_id`` and a parseable ``time``."""
    session_id = Key("session_id").non_empty_string()
    steps_df = get_valid_records(
        records, session_id=session_id, time=EVENT_TIME, **fields
    )
    return steps_df.filter("session_id IS NOT NULL AND time IS NOT NULL")


def with_iso_dates(flagged_df: DataFrame) -> DataFrame:
    """Normalize each ``event_date`` derived from either timestamp field to yyyy-MM-dd."""
    iso_date = r"regexp_replace(event_date, r'\A(\d\d)-(\d\d)-(\d{4})\z', '$3-$2-$1')"
    return flagged_df.withColumns(
        columns(event_date=f"if(date.is_given, event_date, {iso_date})")
    )


def with_documents(flagged_df: DataFrame, clock: str) -> DataFrame:
    """Add ``processing_timestamp``, ``raw_record`` and the JSON line ``document``."""
    metadata_cols = columns(
        processing_timestamp=format_timestamp(clock, ISO_MICROS),
        task_id="spark_partition_id()",
        raw_record=f"if(is_error, substring(payload, 1, {RAW_RECORD_LENGTH}), NULL)",
    )
    error_message = """CASE WHEN NOT is_object THEN 'not a JSON object'
        WHEN status IS NULL THEN 'auth_status is not a string'
        ELSE 'the timestamp is not a string' END"""
    return serialize_documents(
        flagged_df.withColumns(metadata_cols),
        members={
            "processing_timestamp": "processing_timestamp",
            "task_id": "task_id",
            "is_failed_auth": "is_failed_auth",
            "is_successful": "is_successful",
            "is_suspicious": "is_suspicious",
            "event_date": "if(date.is_given, NULL, event_date)",
        },
        envelope={
            "processing_error": error_message,
            "raw_record": "raw_record",
            "processing_timestamp": "processing_timestamp",
            "status": "'PROCESSING_FAILED'",
        },
    )


def build_log_lines(flagged_df: DataFrame) -> DataFrame:
    """Return log lines as (seq_no, kind, line).

    Every valid record gets an audit line. Suspicious records also get a warning and an alert.
    """
    entries_df = log_entries(flagged_df.filter("NOT is_error"))
    return entries_df.selectExpr("seq_no", "kind", "message AS line")


def log_entries(classified: DataFrame) -> DataFrame:
    """Return the ``build_log_lines`` entries plus one per dropped record or error envelope.

    The records must have been classified with ``LOG_FIELDS``.
    """
    audit_message = f"""concat(
        'PROCESSED | account=', coalesce(shown_account, 'N/A'), ' auth=', status,
        ' ip=', coalesce(shown_address, 'N/A'), ' path=', coalesce(shown_path, 'N/A'),
        ' failed=', {_format_bool('is_failed_auth')}, ' suspicious=', {_format_bool('is_suspicious')})"""
    alert_message = """concat(
        '[ALERT] Suspicious transaction: account=', coalesce(shown_account, 'None'),
        ' ip=', coalesce(shown_address, 'None'), ' path=', shown_path,
        ' timestamp=', coalesce(shown_time, 'None'))"""
    unpivot_expr = """stack(5,
        'audit', 'INFO', audit, NULL,
        'warning', 'WARNING', nvl2(alert, 'SUSPICIOUS ACTIVITY DETECTED: ' || audit, NULL), NULL,
        'alert', 'WARNING', alert, NULL,
        'dropped', 'WARNING', if(fate = 'dropped', 'Dropping invalid JSON', NULL), left(raw, 100),
        'failed', 'ERROR', if(fate = 'envelopes', 'Error enriching record', NULL), raw
        ) AS (kind, level, message, raw_text)"""
    message_cols = to_aliased_columns(
        audit=f"if(is_error, NULL, {audit_message})",
        alert=f"if(is_suspicious, {alert_message}, NULL)",
        raw="if(is_error, left(payload, 200), NULL)",
    )
    return (
        classified.select("seq_no", "fate", *message_cols)
        .selectExpr("'session' AS feed", "seq_no", unpivot_expr)
        .filter("message IS NOT NULL")
    )
