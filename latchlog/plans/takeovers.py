"""Reports on account takeover indicators."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.numbers import is_finite
from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.functions.time import (
    hour_start,
    millis_between,
    add_interval,
    floor_timestamp,
)
from latchlog.operators import ordered
from latchlog.operators.events import EVENT_ORDER, IN_USER_HISTORY, has_status
from latchlog.operators.joins import lookup
from latchlog.operators.rules import IS_TRANSACTION
from latchlog.plans.sign_in_attacks import password_spray_sources
from latchlog.sources.tables import read_table


def _read_successful_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "auth_events")
    return events.filter(f"{IN_USER_HISTORY} AND {has_status('SUCCESS')}")


def sprayed_account_entries(
    spark: SparkSession, data_dir: str, least_users: int = 5, hours_after: int = 24
) -> DataFrame:
    """Find accounts that were accessed from a password-spraying IP and need a password reset.

    An IP is suspect during each hour in which it sprayed and for ``hours_after`` hours afterwards.
    Returns one row per user and IP, with the first successful event while the IP was suspect.
    """
    suspect_hours = (
        password_spray_sources(spark, data_dir, least_users)
        .selectExpr(
            "ip_address", "hour_start", f"explode(sequence(0, {hours_after})) AS later"
        )
        .groupBy(
            "ip_address",
            *to_aliased_columns(hour="timestampadd(HOUR, later, hour_start)"),
        )
        .agg(*to_aliased_columns(spray_hour="max(hour_start)"))
    )
    successes = _read_successful_events(spark, data_dir).withColumns(
        columns(hour=hour_start("event_time"))
    )
    return (
        lookup(successes, suspect_hours, ["ip_address", "hour"], "inner")
        .groupBy("user_id", "ip_address")
        .agg(
            *to_aliased_columns(
                entry="min(struct(event_time AS entered_at, log_id, spray_hour))"
            )
        )
        .select("user_id", "ip_address", "entry.*")
    )


def dormant_user_returns(
    spark: SparkSession, data_dir: str, idle: dt.timedelta = dt.timedelta(days=14)
) -> DataFrame:
    """Find a user's first success after at least ``idle`` without one, as dormancy invites abuse.

    Events are grouped into time buckets of width ``idle``. A gap that long cannot occur within a
    bucket, so only each bucket's first and last success are compared, regardless of event volume.
    """
    event_struct = "struct(event_time, log_id, nullif(upper(country), '') AS country)"
    return (
        _read_successful_events(spark, data_dir)
        .groupBy(
            "user_id", *to_aliased_columns(slot=floor_timestamp("event_time", idle))
        )
        .agg(
            *to_aliased_columns(
                back=f"min({event_struct})", latest=f"max({event_struct})"
            )
        )
        .withColumns(
            columns(away="lag(latest) OVER (PARTITION BY user_id ORDER BY slot)")
        )
        .filter(f"back.event_time >= {add_interval('away.event_time', idle)}")
        .selectExpr(
            "back.log_id",
            "user_id",
            "away.event_time AS last_active",
            "back.event_time AS returned_at",
            "back.country != away.country AS country_changed",
        )
    )


def payments_after_profile_change(
    spark: SparkSession, data_dir: str, within: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    """Find payments made soon after a profile change by the same user, such as adding a payee."""
    is_profile_change = "contains(event_type, 'PROFILE')"
    is_payment = f"{IS_TRANSACTION} AND amount > 0 AND {is_finite('amount')}"
    events = (
        _read_successful_events(spark, data_dir)
        .filter(f"{is_profile_change} OR {is_payment}")
        .select(
            "log_id",
            "user_id",
            "event_time",
            "amount",
            *to_aliased_columns(is_change=is_profile_change),
        )
    )
    latest_change = ordered.latest("if(is_change, struct(log_id, event_time), NULL)")
    return (
        ordered.running(
            events, ["user_id"], EVENT_ORDER, drop_copies=True, change=latest_change
        )
        .filter(
            f"NOT is_change AND event_time <= {add_interval('change.event_time', within)}"
        )
        .selectExpr(
            "log_id",
            "user_id",
            "amount",
            "change.log_id AS change_log_id",
            f"{millis_between('change.event_time', 'event_time')} AS gap_ms",
        )
    )
