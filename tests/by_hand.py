"""Pure-Python, record-at-a-time reference implementation of feed parsing and scoring."""

import datetime as dt
import json
import math
import re
from decimal import Decimal
from types import SimpleNamespace

INVALID = object()
WHITESPACE = " \t\n\r\x0b\x0c"
RISK_LEVELS = ("NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL")
SENSITIVE_PATHS = ("/olb/transfer/initiate.do", "/olb/payment/neft.do")


def _reject_json_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(parse_constant=_reject_json_constant)


def is_blank(payload):
    return not (payload or "").strip(WHITESPACE)


def parse_strict_json(payload):
    try:
        return _DECODER.decode(payload or "")
    except ValueError:
        return INVALID


def parse_leading_object(payload):
    try:
        value = _DECODER.raw_decode((payload or "").lstrip(" \t\r\n"))[0]
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def is_number(value):
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def text(fields, key):
    value = fields.get(key)
    return value if isinstance(value, str) and value else None


def matches_pattern(pattern, value):
    return isinstance(value, str) and bool(re.fullmatch(pattern, value, re.ASCII))


def parse_timestamp(value, fmt):
    try:
        return dt.datetime.strptime(value, fmt).replace(tzinfo=dt.UTC)
    except ValueError:
        return None


def event_time(fields):
    value = fields.get("@timestamp")
    if matches_pattern(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", value):
        return parse_timestamp(value, "%Y-%m-%dT%H:%M:%S.%fZ")
    return None


def sanitize_utf8(value):
    """Replace lone surrogates, which cannot be stored in a UTF-8 string column."""
    return value.encode(errors="replace").decode()


def _coerce_string(value, default=""):
    if value is None:
        return default
    if isinstance(value, (list, dict)):
        return ""
    if isinstance(value, float):
        return format(Decimal(repr(value)).normalize(), "f")
    return sanitize_utf8(value) if isinstance(value, str) else json.dumps(value)


def _coerce_number(value):
    is_decimal = matches_pattern(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value)
    return float(value) if is_decimal or isinstance(value, (int, float)) else 0.0


def extract_rule_inputs(fields):
    def get_clamped_int32(key):
        return int(max(min(_coerce_number(fields.get(key)), 2**31 - 1), -(2**31)))

    amount = _coerce_number(fields.get("amount"))
    return dict(
        status=_coerce_string(fields.get("auth_status"), "UNKNOWN").upper(),
        country=_coerce_string(fields.get("country")).upper(),
        event_type=_coerce_string(fields.get("event_type")),
        address=_coerce_string(fields.get("ip_address")),
        amount=amount if math.isfinite(amount) else 0.0,
        attempts=get_clamped_int32("failed_attempts"),
        code=get_clamped_int32("ErrorMsgId"),
    )


def _format_amount(amount):
    if amount < 1e7:
        return repr(amount)
    decimal_amount = Decimal(repr(amount)).normalize()
    first, *rest = decimal_amount.as_tuple().digits
    return f"{first}.{''.join(map(str, rest)) or 0}E{decimal_amount.adjusted()}"


def judge(fields):
    """Score an authentication record and return its rule inputs and risk assessment."""
    r = SimpleNamespace(fields=fields, **extract_rule_inputs(fields))
    is_transaction = "TXN" in r.event_type
    is_internal_ip = re.match(r"10\.|192\.168\.|172\.(1[6-9]\.|2|3[01]\.)", r.address)
    rules = [
        (r.amount >= 10000, 30, f"HIGH_TRANSACTION_AMOUNT:{_format_amount(r.amount)}"),
        (r.country and r.country in "NK,IR,CU", 40, f"RESTRICTED_COUNTRY:{r.country}"),
        (
            r.attempts >= 3,
            min(5 * r.attempts, 50),
            f"REPEATED_FAILED_AUTH:{r.attempts}",
        ),
        (is_transaction and is_internal_ip, 10, f"INTERNAL_IP_ON_TXN:{r.address}"),
        (is_transaction and r.status == "FAILED", 20, "FAILED_TRANSACTION"),
        (r.code >= 1200, 15, f"TRANSACTION_ERROR_CODE:{r.code}"),
        (r.status == "LOCKED", 25, "ACCOUNT_LOCKED"),
    ]
    r.score = sum(points for triggered, points, _ in rules if triggered)
    r.reasons = "; ".join(reason for triggered, _, reason in rules if triggered)
    r.level = RISK_LEVELS[sum(r.score >= threshold for threshold in (1, 20, 40, 70))]
    r.suspicious = r.score > 0
    r.failed = (
        r.status in ("FAILED", "LOCKED") or r.attempts >= 3 or 1101 <= r.code <= 1104
    )
    return r


def in_order(tables, name):
    return sorted(tables.rows(name), key=lambda row: row.seq_no)


def auth_records(tables):
    """Return non-blank authentication records in stream order; ``fields`` is None for errors."""
    records = [
        row for row in in_order(tables, "auth_stream") if not is_blank(row.payload)
    ]
    for record in records:
        record.fields = parse_leading_object(record.payload)
        record.is_error = record.fields is None
        if not record.is_error:
            vars(record).update(vars(judge(record.fields)))
    return records


def get_valid_auth_records(tables):
    return [record for record in auth_records(tables) if not record.is_error]


def compute_flags(fields):
    if not isinstance(fields, dict) or not isinstance(
        fields.get("auth_status", ""), str
    ):
        return None
    if "event_date" in fields:
        date = fields["event_date"] if isinstance(fields["event_date"], str) else None
    else:
        raw_timestamp = (
            fields["Timestamp"] if "Timestamp" in fields else fields.get("@timestamp")
        )
        if raw_timestamp and not isinstance(raw_timestamp, str):
            return None
        date = (raw_timestamp or "unknown")[:10]
    status = fields.get("auth_status", "").upper()
    failed = status in ("FAILED", "UNKNOWN", "TIMEOUT")
    sensitive = fields.get("url_path") in SENSITIVE_PATHS
    flags = dict(failed=failed, sensitive=sensitive, suspicious=failed and sensitive)
    return dict(status=status, date=date, **flags)


def session_records(tables):
    """Return session records with a valid JSON payload, in stream order."""
    rows = in_order(tables, "session_stream")
    records = [row for row in rows if parse_strict_json(row.payload) is not INVALID]
    for record in records:
        record.fields = parse_strict_json(record.payload)
        flags = compute_flags(record.fields)
        vars(record).update(flags or {}, is_error=flags is None)
    return records


def get_valid_session_records(tables):
    return [record for record in session_records(tables) if not record.is_error]


def parse_json_records(tables, name):
    records = [
        row
        for row in in_order(tables, name)
        if isinstance(parse_strict_json(row.payload), dict)
    ]
    for record in records:
        record.fields = parse_strict_json(record.payload)
    return records


def messages(tables):
    records = parse_json_records(tables, "message_stream")
    for record in records:
        message = record.fields.get("message")
        time = record.fields.get("event_time")
        record.message = (
            message if isinstance(message, str | None) else to_compact_json(message)
        )
        record.time = None
        if matches_pattern(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?", time):
            record.time = parse_timestamp(
                f"{time[:19]}.{time[20:23] or 0}", "%Y-%m-%d %H:%M:%S.%f"
            )
    return records


def resolve_profiles(tables, key):
    """Deduplicate valid profiles by ``key``, keeping the highest (id, data).

    Null IDs rank lowest.
    """
    rows = [
        row
        for row in tables.rows("remote_customers")
        if isinstance(parse_strict_json(row.data), dict)
    ]
    rows.sort(key=lambda row: (row.id is not None, row.id or 0, row.data))
    parsed = (parse_strict_json(row.data) for row in rows)
    return {
        profile[key]: profile
        for profile in parsed
        if text(profile, key) and text(profile, "user_id")
    }


def decode_topic_messages(tables):
    """Return topic messages with a non-null value, decoded as UTF-8 into ``text``."""
    rows = [row for row in tables.rows("topic_messages") if row.msg_value is not None]
    for row in rows:
        row.text = row.msg_value.decode("utf-8", "replace")
    return rows
