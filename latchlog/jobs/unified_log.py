"""Combine the auth and session feeds into one typed history per customer."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns
from latchlog.functions.time import millis_between
from latchlog.operators import auth_feed, ordered, session_feed
from latchlog.operators.customers import get_latest_profiles
from latchlog.operators.fields import EVENT_TIME, Key
from latchlog.operators.joins import lookup
from latchlog.sources.tables import read_table
from latchlog.storage.tables import DayPartitionedTable
from latchlog.storage.workspace import materialize, create_scratch_workspace

UNIFIED_SCHEMA = (
    "feed string, seq_no bigint, event_time timestamp, user_id string, ip_address string,"
    " url_path string, is_failed_auth boolean, is_suspicious boolean"
)

_AUTH_FIELDS = {"event_time": EVENT_TIME, "user_id": auth_feed.USER_ID}
_SESSION_FIELDS = {
    "event_time": EVENT_TIME,
    "account_number": session_feed.ACCOUNT_NUMBER,
}


def _join_account_owners(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the ``user_id`` of the customer who owns each session record's account."""
    owners = get_latest_profiles(customers, "account_number", "user_id")
    return lookup(sessions, owners, ["account_number"])


def unify_feeds(
    auth_records: DataFrame, sessions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Union both feeds' valid records under a common schema, each flagged by its feed's rules."""
    scored_auth = auth_feed.score_objects(
        auth_records,
        address=Key("ip_address").non_empty_string(),
        url_path=Key("app_url").non_empty_string(),
        **_AUTH_FIELDS,
    )
    valid_sessions = session_feed.get_valid_records(
        sessions,
        address=session_feed.CLIENT_IP,
        url_path=session_feed.URL_PATH,
        **_SESSION_FIELDS,
    )
    output_columns = (
        "seq_no",
        "event_time",
        "user_id",
        "address AS ip_address",
        "url_path",
        "is_failed_auth",
        "is_suspicious",
    )
    enriched_sessions = _join_account_owners(valid_sessions, customers).selectExpr(
        "'session' AS feed", *output_columns
    )
    return scored_auth.selectExpr("'auth' AS feed", *output_columns).union(
        enriched_sessions
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = ("auth_stream", "session_stream", "remote_customers")
    return [read_table(spark, data_dir, table) for table in tables]


def unified_auth_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both feeds to one table partitioned by event day.

    Each feed keeps its own definition of a failed authentication. Session records carry only an
    account number, so their user ID comes from the account's latest profile. Records without a
    valid event time go in a separate partition.
    """
    table = DayPartitionedTable(
        spark, output or create_scratch_workspace(spark, "unified").uri, UNIFIED_SCHEMA
    )
    table.replace_days(unify_feeds(*_read_inputs(spark, data_dir)), "date(event_time)")
    return table.read()


def alert_last_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sensitive-path alert to the customer's latest risk score as of the alert time.

    The as-of join unions scores and alerts into one timeline per user, so an alert is only ever
    paired with its matching score. Alerts without a user ID or event time have no match.
    """
    auth_records, sessions, customers = _read_inputs(spark, data_dir)
    timeline_columns = ("user_id", "event_time", "seq_no")
    scores = (
        auth_feed.score_objects(auth_records, **_AUTH_FIELDS)
        .filter("user_id IS NOT NULL AND event_time IS NOT NULL")
        .select(*timeline_columns, "risk_score", "risk_level")
    )
    alerts = _join_account_owners(
        session_feed.get_alerts(sessions, **_SESSION_FIELDS), customers
    )
    timeline = materialize(
        scores.unionByName(alerts.select(*timeline_columns), allowMissingColumns=True)
    )
    score_expr = (
        "if(is_alert, NULL, struct(seq_no, event_time, risk_score, risk_level))"
    )
    matched = ordered.running(
        timeline.withColumns(columns(is_alert="risk_score IS NULL")),
        ["user_id"],
        # Scores sort before alerts with the same timestamp.
        ["event_time", "is_alert", "seq_no"],
        found=ordered.latest(score_expr),
    )
    return matched.filter("is_alert").selectExpr(
        "seq_no AS alert_seq_no",
        "user_id",
        "found.seq_no AS auth_seq_no",
        "found.risk_score",
        "found.risk_level",
        f"{millis_between('found.event_time', 'event_time')} AS age_ms",
    )
