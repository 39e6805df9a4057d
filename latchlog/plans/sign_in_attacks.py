"""Reports on sign-in attacks that span multiple events, which per-record rules cannot detect."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import to_aliased_columns
from latchlog.functions.time import hour_start, millis_between, add_interval
from latchlog.operators import ordered
from latchlog.operators.events import (
    EVENT_ORDER,
    IN_USER_HISTORY,
    has_status,
    deduplicate_events,
    score_events,
)
from latchlog.sources.tables import read_table
from latchlog.storage.workspace import materialize


def _read_user_events(spark: SparkSession, data_dir: str, *statuses: str) -> DataFrame:
    events = read_table(spark, data_dir, "auth_events")
    return events.filter(f"{IN_USER_HISTORY} AND {has_status(*statuses)}")


def password_spray_sources(
    spark: SparkSession, data_dir: str, least_users: int = 5
) -> DataFrame:
    """Find IP addresses with failed attempts against many distinct users in the same hour.

    Trying one password on many users evades per-user limits. ``entered_users`` counts all users
    with a successful event from the IP in that hour, whether or not they also had a failure.
    """
    is_failed = has_status("FAILED")
    # Successes aren't counted, so null their ID and time to deduplicate them before the shuffle.
    attempts = _read_user_events(spark, data_dir, "FAILED", "SUCCESS").selectExpr(
        "ip_address",
        f"{hour_start('event_time')} AS hour_start",
        "user_id",
        f"if({is_failed}, log_id, NULL) AS failure",
        f"if({is_failed}, event_time, NULL) AS failed_at",
    )
    user_aggs = to_aliased_columns(
        failures="count(DISTINCT failure)",
        entered="bool_or(failure IS NULL)",
        first_failure="min(failed_at)",
        last_failure="max(failed_at)",
    )
    ip_aggs = to_aliased_columns(
        failed_users="count(first_failure)",
        failed_events="sum(failures)",
        entered_users="count_if(entered)",
        first_failure="min(first_failure)",
        last_failure="max(last_failure)",
    )
    return (
        attempts.filter("ip_address != ''")
        .groupBy("ip_address", "hour_start", "user_id")
        .agg(*user_aggs)
        .groupBy("ip_address", "hour_start")
        .agg(*ip_aggs)
        .filter(f"failed_users >= {least_users}")
    )


def country_hops(
    spark: SparkSession, data_dir: str, within: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Detect impossible travel: a rapid country change between a user's consecutive successes.

    Each row contains the later successful event, the previous one and the time between them.
    Events without a country are skipped.
    """
    successes = _read_user_events(spark, data_dir, "SUCCESS").filter("country != ''")
    with_previous = ordered.running(
        successes.selectExpr(
            "log_id", "user_id", "event_time", "upper(country) AS country"
        ),
        ["user_id"],
        EVENT_ORDER,
        drop_copies=True,
        previous=ordered.latest("struct(log_id, country, event_time)"),
    )
    is_within_window = f"event_time <= {add_interval('previous.event_time', within)}"
    return with_previous.filter(
        f"country != previous.country AND {is_within_window}"
    ).selectExpr(
        "log_id",
        "user_id",
        "country",
        "previous.log_id AS previous_log_id",
        "previous.country AS previous_country",
        f"{millis_between('previous.event_time', 'event_time')} AS gap_ms",
    )


def new_address_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's first successful event from a new IP, with its prior user count.

    A user's first IP is excluded, so ``known_addresses`` is at least 1. A high ``earlier_users``
    count suggests a shared gateway or an attacker accessing multiple accounts.
    """
    first_logins = materialize(
        _read_user_events(spark, data_dir, "SUCCESS")
        .filter("ip_address != ''")
        .groupBy("user_id", "ip_address")
        .agg(*to_aliased_columns(earliest="min(struct(event_time, log_id))"))
        .select("earliest.log_id", "user_id", "ip_address", "earliest.event_time")
    )
    prior_count = ordered.total("1")
    with_known_addresses = ordered.running(
        first_logins, ["user_id"], EVENT_ORDER, known_addresses=prior_count
    )
    with_earlier_users = ordered.running(
        materialize(with_known_addresses),
        ["ip_address"],
        EVENT_ORDER,
        earlier_users=prior_count,
    )
    return with_earlier_users.filter("known_addresses > 0")


def lockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's consecutive LOCKED events into episodes that end at the next success.

    Other statuses neither begin nor end an episode. Episodes are numbered per user from 1, and
    ``unlocked_at`` is null for an ongoing episode.
    """
    status_events = _read_user_events(spark, data_dir, "LOCKED", "SUCCESS").selectExpr(
        "log_id",
        "user_id",
        "event_time",
        f"{has_status('LOCKED')} AS locked",
        f"if({has_status('LOCKED')} AND ip_address != '', ip_address, NULL) AS locked_from",
    )
    # Gaps and islands: consecutive locks and the success that ends them share a prior success count.
    with_success_count = ordered.running(
        status_events,
        ["user_id"],
        EVENT_ORDER,
        drop_copies=True,
        successes=ordered.total("NOT locked"),
        follows_lock=ordered.latest("locked"),
    )
    aggs = to_aliased_columns(
        opening="min(if(locked, struct(event_time, log_id), NULL))",
        unlocked_at="max(if(locked, NULL, event_time))",
        locked_events="count_if(locked)",
        address_count="count(DISTINCT locked_from)",
    )
    episodes = (
        with_success_count.filter("locked OR follows_lock")
        .groupBy("user_id", "successes")
        .agg(*aggs)
    )
    numbered_episodes = ordered.running(
        materialize(episodes), ["user_id"], ["successes"], earlier=ordered.total("1")
    )
    return numbered_episodes.selectExpr(
        "user_id",
        "earlier + 1 AS episode_no",
        "opening.log_id AS first_log_id",
        "opening.event_time AS locked_at",
        "unlocked_at",
        "locked_events",
        "address_count",
    )


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session IDs used by multiple users or IPs, which suggests session hijacking or sharing.

    An event counts once per distinct ID in ``session_ids``. ``max_score`` is the session's highest
    risk score, which helps distinguish an attack from a network change.
    """
    visit_keys = ("session_ids", "user_id", "ip_address")
    scored = score_events(read_table(spark, data_dir, "auth_events"))
    visit_aggs = to_aliased_columns(
        events="count(*)",
        first_seen="min(event_time)",
        last_seen="max(event_time)",
        max_score="max(risk_score)",
    )
    session_aggs = to_aliased_columns(
        event_count="sum(events)",
        user_count="count(DISTINCT nullif(user_id, ''))",
        address_count="count(DISTINCT nullif(ip_address, ''))",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        max_score="max(max_score)",
    )
    # Events in a visit share the same session_ids array, so pre-aggregate before exploding it.
    return (
        deduplicate_events(scored, *visit_keys, "event_time", "risk_score")
        .groupBy(*visit_keys)
        .agg(*visit_aggs)
        .selectExpr("*", "explode(array_distinct(session_ids)) AS session_id")
        .filter("session_id != ''")
        .groupBy("session_id")
        .agg(*session_aggs)
        .filter("user_count > 1 OR address_count > 1")
    )
