"""Scoring, deduplication and analyst labels for typed authentication events."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from latchlog.functions.numbers import finite_or_zero
from latchlog.functions.sql import columns, literals, to_aliased_columns
from latchlog.functions.time import timestamp
from latchlog.operators.rules import STANDARD_RULES, Rule, apply_rules

EVENT_ORDER = ("event_time", "log_id")

# Predicates for events with the key and timestamp needed for per-user or per-host history.
IN_USER_HISTORY = "user_id != '' AND event_time IS NOT NULL"
IN_HOST_HISTORY = "hostname != '' AND event_time IS NOT NULL"

LATEST_VERDICT = "max_by(is_fraud, struct(reviewed_at, review_id))"

_RULE_INPUTS = {
    "auth_status": "upper(coalesce(auth_status, 'UNKNOWN'))",
    "country": "upper(coalesce(country, ''))",
    "event_type": "coalesce(event_type, '')",
    "ip_address": "coalesce(ip_address, '')",
    "amount": finite_or_zero("amount"),
    "failed_attempts": "coalesce(failed_attempts, 0)",
    "error_msg_id": "coalesce(error_msg_id, 0)",
}


def normalize_rule_inputs(events: DataFrame) -> DataFrame:
    """Replace the rule input columns with their normalised values."""
    return events.withColumns(columns(**_RULE_INPUTS))


def score_events(
    events: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Add the rule results. ``auth_status`` is normalised; other input columns are unchanged."""
    backup_cols = {
        f"_given_{name}": name for name in _RULE_INPUTS if name != "auth_status"
    }
    scored = apply_rules(
        normalize_rule_inputs(events.withColumns(columns(**backup_cols))), rules
    )
    return scored.drop(*backup_cols.values()).withColumnsRenamed(backup_cols)


def deduplicate_events(events: DataFrame, *cols: str, **exprs: str) -> DataFrame:
    """Return one row per event, with its ``log_id`` and the given columns and expressions.

    Rows with the same log_id are exact duplicates, so comparing the selected columns is enough.
    Only those columns are shuffled, and any number of duplicates is collapsed map-side first.
    """
    return events.select("log_id", *cols, *to_aliased_columns(**exprs)).distinct()


def filter_date_range(
    events: DataFrame, start_date: dt.date | None, end_date: dt.date | None
) -> DataFrame:
    """Filter events to an inclusive date range, using timestamp bounds for predicate pushdown."""
    if start_date:
        events = events.filter(f"event_time >= {timestamp(start_date)}")
    if end_date:
        events = events.filter(
            f"event_time < {timestamp(end_date + dt.timedelta(days=1))}"
        )
    return events


def has_status(*statuses: str) -> str:
    return f"upper(auth_status) IN ({literals(statuses)})"


def fraud_labels(verdicts: DataFrame) -> DataFrame:
    """Return each event's latest non-null verdict as (log_id, label).

    Ties on review time are broken by highest review_id.
    """
    non_null_verdicts = verdicts.filter("is_fraud IS NOT NULL")
    return non_null_verdicts.groupBy("log_id").agg(
        *to_aliased_columns(label=LATEST_VERDICT)
    )
