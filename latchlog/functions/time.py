"""Timestamp formats and arithmetic. The session time zone is assumed to be UTC."""

import datetime as dt

from latchlog.functions.sql import literal
from latchlog.functions.text import matches

# Timestamp formats used in records.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
DISPLAY_TIME = "dd-MM-yyyy HH:mm:ss.SSS"
SQL_MILLIS = "yyyy-MM-dd HH:mm:ss.SSS"

# Archive partition path formats.
DAILY_PARTITION_FORMAT = "'year='yyyy'/month='MM'/day='dd"
HOURLY_PARTITION_FORMAT = "'bucket='yyyy-MM-dd--HH"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def to_micros(interval: dt.timedelta) -> int:
    return interval // dt.timedelta(microseconds=1)


def timestamp(value: str | dt.date) -> str:
    """Convert a date or time like '2026-01-31 23:59:59' to a constant for predicate pushdown."""
    return f"timestamp({literal(str(value))})"


def format_timestamp(timestamp: str, fmt: str) -> str:
    return f"date_format({timestamp}, {literal(fmt)})"


def parse_iso_millis(text: str) -> str:
    """Parse a timestamp in the exact format 2026-01-31T23:59:59.000Z; return null if invalid."""
    return _parse(text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}\.\d{{3}}Z")


def parse_sql_time(text: str) -> str:
    """Parse a timestamp like 2026-01-31 23:59:59, truncating up to nine decimals to millis."""
    return _parse(text, rf"{_DATE_PATTERN} {_TIME_PATTERN}(\.\d{{1,9}})?")


def _parse(text: str, pattern: str) -> str:
    timestamp = f"try_cast(substring({text}, 1, {len(SQL_MILLIS)}) AS timestamp)"
    return f"if({matches(text, pattern)}, {timestamp}, NULL)"


def add_interval(timestamp: str, interval: dt.timedelta) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(interval)})"


def floor_timestamp(timestamp: str, interval: dt.timedelta) -> str:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {to_micros(interval)}))"


def hour_start(timestamp: str) -> str:
    return floor_timestamp(timestamp, dt.timedelta(hours=1))


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    diff_micros = micros_between(start, end)
    return f"(({diff_micros} - pmod({diff_micros}, 1000)) div 1000)"
