"""Escalate session alerts from IP addresses with recent authentication failures.

A stream-stream join would require a watermark, and would pair every alert with every failure for
a high-volume address. Instead, both feeds are stored in a history table partitioned by hour, and
each batch recomputes the affected time slots using running aggregates.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import columns, expand_template, to_aliased_columns
from latchlog.functions.time import to_micros, add_interval, floor_timestamp
from latchlog.operators import auth_feed, session_feed
from latchlog.operators.fields import EVENT_TIME, Key
from latchlog.operators.joins import lookup
from latchlog.sinks.files import TableSink
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import MergeTable, aggregate_by_key
from latchlog.storage.workspace import cached
from latchlog.streaming.replay import replay_table, replay
from latchlog.streaming.runner import StreamConfig, for_each_batch

LOOK_BACK = dt.timedelta(minutes=10)
ESCALATION_SCHEMA = "alert_seq_no bigint, ip_address string, failures bigint, max_score int, last_failure timestamp"
_HISTORY_SCHEMA = (
    "address string, time timestamp, alert_seq_no bigint, risk_score int, hour long"
)
_MATCH_METRICS = ("failures", "max_score", "last_failure")
_SLOT_KEY = ["address", "slot"]


def escalations_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the escalated alerts table. Metrics never decrease, so merges keep the maximum."""
    merge_fn = aggregate_by_key(
        ["alert_seq_no", "ip_address"], **expand_template("max({})", _MATCH_METRICS)
    )
    return MergeTable(spark, output, ESCALATION_SCHEMA, merge_fn)


def _union_alerts_and_failures(
    sessions: DataFrame, authentications: DataFrame
) -> DataFrame:
    """Union alerts (``alert_seq_no`` is set) with failures (``risk_score`` is set)."""
    alerts = session_feed.get_alerts(
        sessions, address=session_feed.CLIENT_IP, time=EVENT_TIME
    )
    scored = auth_feed.score_objects(
        authentications, address=Key("ip_address").non_empty_string(), time=EVENT_TIME
    )
    failures = scored.filter("is_failed_auth").select("address", "time", "risk_score")
    return (
        alerts.selectExpr("address", "time", "seq_no AS alert_seq_no")
        .unionByName(failures, allowMissingColumns=True)
        .filter("address IS NOT NULL AND time IS NOT NULL")
    )


def _assign_time_slots(events: DataFrame, look_back: dt.timedelta) -> DataFrame:
    """Assign time slots: alerts by event time, failures by both event time and expiry time."""
    kind_expr = "explode(if(alert_seq_no IS NULL, array('fails', 'lapses'), array('alert'))) AS kind"
    return (
        events.selectExpr("*", kind_expr)
        .withColumns(
            columns(
                moment=f"if(kind = 'lapses', {add_interval('time', look_back)}, time)"
            )
        )
        .withColumns(columns(slot=floor_timestamp("moment", look_back)))
    )


def _match_alerts_to_failures(slotted_events: DataFrame) -> DataFrame:
    """Match each alert to the failures that occur before it or expire after it within its slot.

    Events are pre-aggregated per millisecond to bound the size of each window partition.
    """
    alerts = slotted_events.filter("kind = 'alert'")
    aggregated = (
        lookup(
            slotted_events, alerts.select(_SLOT_KEY).distinct(), _SLOT_KEY, "left_semi"
        )
        .groupBy(*_SLOT_KEY, "moment", "kind")
        .agg(
            *to_aliased_columns(
                copies="count(*)", score="max(risk_score)", time="max(time)"
            )
        )
    )

    def build_window_exprs(agg_fn: str, col_name: str) -> list[str]:
        return [
            f"""{agg_fn}(if(kind = '{kind}', {col_name}, NULL))
                OVER (PARTITION BY address, slot ORDER BY moment {direction})"""
            for kind, direction in (("fails", "ASC"), ("lapses", "DESC"))
        ]

    metric_cols = to_aliased_columns(
        failures=" + ".join(
            f"coalesce({expr}, 0)" for expr in build_window_exprs("sum", "copies")
        ),
        max_score=f"greatest({', '.join(build_window_exprs('max', 'score'))})",
        last_failure=f"greatest({', '.join(build_window_exprs('max', 'time'))})",
    )
    join_keys = ["address", "moment", "kind"]
    matched = aggregated.select(*join_keys, *metric_cols).filter(
        "kind = 'alert' AND failures > 0"
    )
    return lookup(alerts, matched, join_keys, "inner").selectExpr(
        "alert_seq_no", "address AS ip_address", *_MATCH_METRICS
    )


def _epoch_hour(time_expr: str) -> str:
    return f"floor(unix_micros({time_expr}) / {to_micros(dt.timedelta(hours=1))})"


def _overlapping_hours(events: DataFrame, look_back: dt.timedelta) -> list[str]:
    """Return the hour partitions that may contain rows sharing a slot with the given events."""
    first, last = (
        _epoch_hour(add_interval("time", factor * look_back)) for factor in (-2, 2)
    )
    hours = events.selectExpr(f"explode(sequence({first}, {last}))").distinct()
    return [str(hour) for (hour,) in hours.collect()]


def start_alert_correlation(
    sessions: DataFrame,
    authentications: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    look_back: dt.timedelta = LOOK_BACK,
) -> StreamingQuery:
    """Maintain a table of alerts whose address failed authentication in the prior ``look_back``.

    Either side may arrive first, and the other may be arbitrarily late.
    """
    spark = sessions.sparkSession
    escalations = escalations_table(spark, output)
    history = TableSink(spark, progress.state("sightings"), _HISTORY_SCHEMA, "hour")

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        with cached(batch):
            new_events = _assign_time_slots(batch, look_back)
            candidates = history.read_partitions(
                _overlapping_hours(batch, look_back)
            ).drop("hour")
            affected_slots = new_events.select(_SLOT_KEY).distinct()
            stored_events = lookup(
                _assign_time_slots(candidates, look_back),
                affected_slots,
                _SLOT_KEY,
                "left_semi",
            )
            escalations.merge(
                _match_alerts_to_failures(new_events.union(stored_events)), load_id
            )
            with_hour = batch.withColumns(columns(hour=_epoch_hour("time")))
            history.write(with_hour.hint("rebalance", "hour"), load_id)

    return for_each_batch(
        _union_alerts_and_failures(sessions, authentications), progress, process_batch
    )


def stream_alert_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensitive-path alerts whose address failed authentication in the prior ten minutes.

    Each alert includes the failure count, the maximum risk score and the latest failure time.
    Both window bounds are inclusive, and resent records are not deduplicated.
    """
    feeds = [
        replay_table(spark, data_dir, table)
        for table in ("session_stream", "auth_stream")
    ]
    return escalations_table(spark, replay(start_alert_correlation, *feeds)).read()
