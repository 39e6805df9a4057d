"""Alert on a successful sign-in after consecutive failures, a sign of password guessing.

Per-key stateful processing would send all of a high-volume user's records to one task. Instead,
each batch is counted with running totals, and open streaks are persisted in a state table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import expand_template, to_aliased_columns
from latchlog.operators import auth_feed, ordered
from latchlog.sinks.files import TableSink
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import MergeTable, aggregate_by_key
from latchlog.storage.workspace import cached
from latchlog.streaming.replay import replay_table_in_order, replay
from latchlog.streaming.runner import StreamConfig, for_each_batch_in_order

STREAK_THRESHOLD = 3
ALERT_SCHEMA = (
    "seq_no bigint, user_id string, failures bigint, first_failure_seq_no bigint,"
    " same_address boolean"
)
# A user's open streak is stored as a single attempt row with the accumulated failure count.
_ATTEMPT_SCHEMA = "user_id string, seq_no bigint, failures bigint, first_failure_seq_no bigint, ip_address string"


def streak_alerts_table(spark: SparkSession, output: str) -> TableSink:
    return TableSink(spark, output, ALERT_SCHEMA)


def _extract_attempts(records: DataFrame) -> DataFrame:
    """Extract sign-in attempts, setting ``failures`` to 1 for a failure and 0 for a success."""
    fields = {
        name: auth_feed.RULE_INPUTS[name] for name in ("auth_status", "ip_address")
    }
    return (
        auth_feed.parse_records(records, user_id=auth_feed.USER_ID, **fields)
        .filter(
            "user_id IS NOT NULL AND auth_status IN ('FAILED', 'LOCKED', 'SUCCESS')"
        )
        .selectExpr(
            "user_id",
            "seq_no",
            "if(auth_status = 'SUCCESS', 0L, 1L) AS failures",
            "if(auth_status = 'SUCCESS', NULL, seq_no) AS first_failure_seq_no",
            "ip_address",
        )
    )


def _aggregate_streaks(attempts: DataFrame) -> DataFrame:
    """Return one row per user and failure streak, including the success that ends it, if any."""
    with_streak_id = ordered.running(
        attempts,
        ["user_id"],
        ["seq_no"],
        streak=ordered.total("failures = 0"),
        follows_failure=ordered.latest("failures > 0"),
    )
    agg_cols = to_aliased_columns(
        seq_no="max(seq_no)",
        failures="sum(failures)",
        first_failure_seq_no="min(first_failure_seq_no)",
        ip_address="max_by(ip_address, seq_no)",
        failed_from="max_by(ip_address, if(failures > 0, seq_no, NULL))",
        ended="bool_or(failures = 0)",
    )
    streak_attempts = with_streak_id.filter("failures > 0 OR follows_failure")
    return streak_attempts.groupBy("user_id", "streak").agg(*agg_cols)


def start_streak_alerts(
    records: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    threshold: int = STREAK_THRESHOLD,
) -> StreamingQuery:
    """Append an alert for each SUCCESS after ``threshold`` or more FAILED or LOCKED in a row.

    Records are processed in stream order, other statuses are ignored, and streaks never expire.
    """
    spark = records.sparkSession
    alerts = streak_alerts_table(spark, output)
    state_cols = ["seq_no", "failures", "first_failure_seq_no", "ip_address"]
    merge_fn = aggregate_by_key(
        ["user_id"], **expand_template("max_by({}, seq_no)", state_cols)
    )
    open_streaks = MergeTable(
        spark,
        progress.state("streaks"),
        _ATTEMPT_SCHEMA,
        merge_fn,
        looked_up_by=["user_id"],
    )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        if open_streaks.has(load_id):
            return
        attempts = batch.unionByName(open_streaks.read_keys(batch.select("user_id")))
        with cached(_aggregate_streaks(attempts)) as streaks:
            new_alerts = streaks.filter(
                f"ended AND failures >= {threshold}"
            ).selectExpr(
                "seq_no",
                "user_id",
                "failures",
                "first_failure_seq_no",
                "ip_address != '' AND ip_address = failed_from AS same_address",
            )
            state_updates = streaks.selectExpr(
                "user_id",
                "seq_no",
                "if(ended, 0, failures) AS failures",
                "if(ended, NULL, first_failure_seq_no) AS first_failure_seq_no",
                "ip_address",
            )
            alerts.write(new_alerts, load_id)
            # Update state last so that a retried batch starts from the same streaks.
            open_streaks.merge(state_updates, load_id)

    return for_each_batch_in_order(_extract_attempts(records), progress, process_batch)


def stream_success_after_failures(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return successful sign-ins that follow three or more consecutive failures by the same user.

    ``same_address`` indicates whether the success and the last failure share an IP address.
    """
    records = replay_table_in_order(spark, data_dir, "auth_stream", batches)
    return streak_alerts_table(spark, replay(start_streak_alerts, records)).read()
