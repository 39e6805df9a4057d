"""Transaction reports: split payments, duplicate payments and amount distributions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.numbers import is_finite
from latchlog.functions.sql import literals, to_aliased_columns
from latchlog.functions.time import add_interval
from latchlog.operators import ordered
from latchlog.operators.events import (
    EVENT_ORDER,
    IN_USER_HISTORY,
    has_status,
    deduplicate_events,
)
from latchlog.operators.rules import HIGH_AMOUNT, IS_TRANSACTION
from latchlog.sources.tables import read_table
from latchlog.storage.workspace import materialize

DUPLICATE_CHECK_CODE = 1203
AMOUNT_PERCENTILES = (50, 90, 99)
# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "auth_events")
    return events.filter(f"{IS_TRANSACTION} AND amount > 0 AND {is_finite('amount')}")


def transaction_velocity(
    spark: SparkSession, data_dir: str, within: dt.timedelta = dt.timedelta(hours=24)
) -> DataFrame:
    """Find payments below the high-amount threshold whose rolling total per user reaches it.

    Each payment is added to a running total at its event time and subtracted ``within`` later. At
    equal timestamps, additions come first, then totals are read, then subtractions apply. This
    avoids a sliding window, which would re-sum a high-volume user's entire frame for every payment.
    """
    small_transactions = _read_transactions(spark, data_dir).filter(
        f"{IN_USER_HISTORY} AND amount < {HIGH_AMOUNT} AND {has_status('SUCCESS')}"
    )
    payments = deduplicate_events(
        small_transactions, "user_id", "event_time", cents="bigint(round(amount * 100))"
    )
    window_deltas = f"""stack(3, event_time, 1, event_time, 0, {add_interval('event_time', within)}, -1)
        AS (moment, change)"""
    totals = ordered.running(
        materialize(payments).selectExpr("log_id", "user_id", "cents", window_deltas),
        ["user_id"],
        ["moment", "-change", "log_id"],
        window_payments=ordered.total("change"),
        window_cents=ordered.total("change * cents"),
    )
    return totals.filter(
        f"change = 0 AND window_cents >= {HIGH_AMOUNT * 100}"
    ).selectExpr(
        "log_id", "user_id", "moment AS event_time", "window_payments", "window_cents"
    )


def duplicate_transactions(
    spark: SparkSession, data_dir: str, within: dt.timedelta = dt.timedelta(seconds=60)
) -> DataFrame:
    """Find payments resubmitted shortly after a success and report whether the bank blocked them.

    The original is the most recent prior success with the same user and amount. ``outcome`` is
    'charged_again' for another success, 'stopped' for the bank's duplicate error, or else 'other'.
    """
    outcome_expr = f"""CASE WHEN {has_status('SUCCESS')} THEN 'charged_again'
        WHEN error_msg_id = {DUPLICATE_CHECK_CODE} THEN 'stopped' ELSE 'other' END AS outcome"""
    attempts = _read_transactions(spark, data_dir).filter(IN_USER_HISTORY)
    with_original = ordered.running(
        attempts.selectExpr("log_id", "user_id", "amount", "event_time", outcome_expr),
        ["user_id", "amount"],
        EVENT_ORDER,
        drop_copies=True,
        original=ordered.latest(
            "if(outcome = 'charged_again', struct(event_time, log_id), NULL)"
        ),
    )
    return with_original.filter(
        f"event_time <= {add_interval('original.event_time', within)}"
    ).selectExpr(
        "log_id", "user_id", "amount", "original.log_id AS original_log_id", "outcome"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per country to evaluate the fixed high-amount threshold.

    Each estimate is an observed amount. Rows also include exact counts of the country's
    transactions and of those at or above the threshold.
    """
    quantiles = ", ".join(f"{percentile} / 100" for percentile in AMOUNT_PERCENTILES)
    aggs = to_aliased_columns(
        pct=f"array({literals(AMOUNT_PERCENTILES)})",
        amount=f"percentile_approx(amount, array({quantiles}), {_RANK_ACCURACY})",
        txn_count="count(*)",
        high_count=f"count_if(amount >= {HIGH_AMOUNT})",
    )
    return (
        deduplicate_events(
            _read_transactions(spark, data_dir),
            "amount",
            country="upper(coalesce(country, ''))",
        )
        .groupBy("country")
        .agg(*aggs)
        .selectExpr(
            "country", "inline(arrays_zip(pct, amount))", "txn_count", "high_count"
        )
    )
