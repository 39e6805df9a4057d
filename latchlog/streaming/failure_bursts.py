"""Alert on IP addresses with several failed sign-ins within a few minutes.

No watermark is used, so an event counts toward its event-time windows however late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import to_aliased_columns
from latchlog.operators.events import score_events
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import MergeTable, aggregate_by_key
from latchlog.storage.workspace import cached
from latchlog.streaming.first_seen import first_seen
from latchlog.streaming.replay import replay_table, replay
from latchlog.streaming.runner import StreamConfig, for_each_batch

BURST_WINDOW = "10 minutes"
BURST_STEP = "5 minutes"
BURST_THRESHOLD = 3
BURST_SCHEMA = (
    "ip_address string, window_start timestamp, failures bigint, first_failure timestamp,"
    " last_failure timestamp"
)
_WINDOW_KEY = ["ip_address", "window_start"]
_TIME_RANGE_AGGREGATES = {
    "first_failure": "min(first_failure)",
    "last_failure": "max(last_failure)",
}


def bursts_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the burst alerts table. Window counts never decrease, so merges keep the maximum."""
    merge_fn = aggregate_by_key(
        _WINDOW_KEY, failures="max(failures)", **_TIME_RANGE_AGGREGATES
    )
    return MergeTable(spark, output, BURST_SCHEMA, merge_fn)


def start_failure_bursts(
    events: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    threshold: int = BURST_THRESHOLD,
) -> StreamingQuery:
    """Upsert an alert for each address and sliding window with at least ``threshold`` failures."""
    spark = events.sparkSession
    sum_by_window = aggregate_by_key(
        _WINDOW_KEY, failures="sum(failures)", **_TIME_RANGE_AGGREGATES
    )
    counts = MergeTable(spark, progress.state("counts"), BURST_SCHEMA, sum_by_window)
    alerts = bursts_table(spark, output)
    failures = score_events(events).filter(
        "is_failed_auth AND ip_address != '' AND event_time IS NOT NULL"
    )

    def add_stored_counts(increments: DataFrame) -> DataFrame:
        if counts.is_empty():
            return increments
        (min_start_micros,) = increments.selectExpr(
            "coalesce(unix_micros(min(window_start)), 0)"
        ).first()
        time_filter = f"window_start >= timestamp_micros({min_start_micros})"
        return sum_by_window(
            increments.union(
                counts.read_keys(increments.select(_WINDOW_KEY), time_filter)
            )
        )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        window_cols = to_aliased_columns(
            window_start=f"window(event_time, '{BURST_WINDOW}', '{BURST_STEP}').start",
            failures="1",
            first_failure="event_time",
            last_failure="event_time",
        )
        with cached(
            sum_by_window(batch.select("ip_address", *window_cols))
        ) as increments:
            alerts.merge(
                add_stored_counts(increments).filter(f"failures >= {threshold}"),
                load_id,
            )
            counts.merge(increments, load_id)

    new_failures = first_seen(failures, ["log_id", "ip_address", "event_time"])
    return for_each_batch(new_failures, progress, process_batch, "update")


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with three or more failed sign-ins in a sliding ten-minute window.

    Windows slide every five minutes, so each failure falls in two. Duplicate events count once.
    """
    events = replay_table(spark, data_dir, "auth_events")
    return bursts_table(spark, replay(start_failure_bursts, events)).read()
