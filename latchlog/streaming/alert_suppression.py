"""Group an account's repeated alerts into incidents to avoid flooding responders."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import to_aliased_columns
from latchlog.operators import session_feed
from latchlog.operators.incidents import ACCOUNT, group_into_incidents
from latchlog.sinks.files import TableSink
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import MergeTable, aggregate_by_key
from latchlog.storage.workspace import cached
from latchlog.streaming.replay import replay_table_in_order, replay
from latchlog.streaming.runner import StreamConfig, for_each_batch_in_order

SUPPRESSION_WINDOW = dt.timedelta(minutes=15)
OPENING_SCHEMA = "account_number string, seq_no bigint, arrived_at timestamp"
INCIDENT_SCHEMA = (
    "first_seq_no bigint, account_number string, opened_at timestamp, last_seq_no bigint,"
    " alerts bigint"
)


def incidents_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of all incidents, open or closed, with their alert counts."""
    merge_fn = aggregate_by_key(
        ["first_seq_no", ACCOUNT, "opened_at"],
        last_seq_no="max(last_seq_no)",
        alerts="sum(alerts)",
    )
    return MergeTable(spark, f"{output}/incidents", INCIDENT_SCHEMA, merge_fn)


def notifications_table(spark: SparkSession, output: str) -> TableSink:
    """Return the sink for each incident's first alert, appended once when the incident opens."""
    return TableSink(spark, f"{output}/notifications", OPENING_SCHEMA)


def _compute_incident_updates(
    alerts: DataFrame, state_table: MergeTable, hold: dt.timedelta
) -> DataFrame:
    """Return the incidents opened or updated by the given alerts, counting only those alerts."""
    with_account = alerts.filter(f"{ACCOUNT} IS NOT NULL").selectExpr(
        "*", "1 AS alerts"
    )
    # Include the alert that opened each account's current incident, without counting it again.
    prior_openings = state_table.read_keys(with_account.select(ACCOUNT)).selectExpr(
        "*", "0 AS alerts"
    )
    standalone = alerts.filter(f"{ACCOUNT} IS NULL").select(
        ACCOUNT,
        *to_aliased_columns(
            opened_at="arrived_at",
            first_seq_no="seq_no",
            last_seq_no="seq_no",
            alerts="1",
        ),
    )
    return group_into_incidents(
        with_account.unionByName(prior_openings), hold
    ).unionByName(standalone)


def start_alert_suppression(
    records: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    hold: dt.timedelta = SUPPRESSION_WINDOW,
) -> StreamingQuery:
    """Notify at most once per account per ``hold``. Alerts with no account are never suppressed."""
    spark = records.sparkSession
    incidents = incidents_table(spark, output)
    notifications = notifications_table(spark, output)
    merge_fn = aggregate_by_key(
        [ACCOUNT], seq_no="max(seq_no)", arrived_at="max_by(arrived_at, seq_no)"
    )
    state_table = MergeTable(
        spark,
        progress.state("current-incidents"),
        OPENING_SCHEMA,
        merge_fn,
        looked_up_by=[ACCOUNT],
    )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        if state_table.has(load_id):
            return
        with cached(_compute_incident_updates(batch, state_table, hold)) as updates:
            opening_seq_nos = updates.selectExpr("first_seq_no AS seq_no")
            opening_alerts = batch.join(opening_seq_nos, "seq_no", "left_semi")
            notifications.write(opening_alerts, load_id)
            incidents.merge(updates, load_id)
            # Update state last so that a retried batch starts from the same incidents.
            state_table.merge(opening_alerts.filter(f"{ACCOUNT} IS NOT NULL"), load_id)

    alerts = session_feed.get_alerts(
        records, account_number=session_feed.ACCOUNT_NUMBER
    )
    return for_each_batch_in_order(
        alerts.select(ACCOUNT, "seq_no", "arrived_at"), progress, process_batch
    )


def stream_alert_suppression(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return the incidents produced by a fifteen-minute suppression window per account.

    The window starts when the incident's first alert arrives, and later alerts don't extend it.
    Every alert belongs to exactly one incident.
    """
    records = replay_table_in_order(spark, data_dir, "session_stream", batches)
    return incidents_table(spark, replay(start_alert_suppression, records)).read()
