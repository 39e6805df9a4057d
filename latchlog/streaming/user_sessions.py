"""Incrementally sessionize user activity from the stream of typed events.

Spark's session windows require a watermark, which drops late events, and sort all of a user's
events in one task. This implementation accepts arbitrarily late events, which may merge sessions.
"""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import columns, expand_template, to_aliased_columns
from latchlog.functions.time import to_micros, micros_between, floor_timestamp
from latchlog.operators.events import IN_USER_HISTORY, score_events
from latchlog.storage.tables import MergeTable
from latchlog.streaming.first_seen import first_seen
from latchlog.streaming.replay import replay_table, replay
from latchlog.streaming.runner import StreamConfig, for_each_batch

SESSION_GAP = dt.timedelta(minutes=30)
SESSION_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, event_count bigint,"
    " failed_events bigint, score_sum bigint, max_score int"
)


def join_sessions(stretches: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's activity intervals that overlap or are at most ``gap`` apart.

    Intervals starting in the same ``gap``-wide time bucket always share a session and are
    pre-aggregated, so the window sees at most one row per bucket, even for high-volume users.
    """
    agg_exprs = {
        "session_start": "min(session_start)",
        "session_end": "max(session_end)",
        **expand_template("sum({})", ["event_count", "failed_events", "score_sum"]),
        "max_score": "max(max_score)",
    }
    window_prefix = (
        "PARTITION BY user_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    previous_end = f"max(session_end) OVER ({window_prefix} 1 PRECEDING)"
    is_new_session = (
        f"{micros_between(previous_end, 'session_start')} > {to_micros(gap)}"
    )
    return (
        stretches.groupBy(
            "user_id", *to_aliased_columns(slot=floor_timestamp("session_start", gap))
        )
        .agg(*to_aliased_columns(**agg_exprs))
        .withColumns(columns(after_break=is_new_session))
        .withColumns(
            columns(
                session_no=f"count_if(after_break) OVER ({window_prefix} CURRENT ROW)"
            )
        )
        .groupBy("user_id", "session_no")
        .agg(*to_aliased_columns(**agg_exprs))
        .drop("session_no")
    )


def sessions_table(
    spark: SparkSession, output: str, gap: dt.timedelta = SESSION_GAP
) -> MergeTable:
    """Return the user sessions table. A late event may extend a stored session or merge two."""
    return MergeTable(spark, output, SESSION_SCHEMA, partial(join_sessions, gap=gap))


def start_user_sessions(
    events: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    gap: dt.timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain a table of each user's activity sessions, with failure counts and risk scores."""
    table = sessions_table(events.sparkSession, output, gap)
    deduplicated_df = first_seen(
        score_events(events.filter(IN_USER_HISTORY)),
        ["log_id", "user_id", "event_time", "is_failed_auth", "risk_score"],
    )
    session_columns = to_aliased_columns(
        session_start="event_time",
        session_end="event_time",
        event_count="1",
        failed_events="int(is_failed_auth)",
        score_sum="risk_score",
        max_score="risk_score",
    )
    return for_each_batch(
        deduplicated_df.select("user_id", *session_columns),
        progress,
        table.merge,
        "update",
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions with failure counts and risk scores, using a 30-minute inactivity gap.

    A session spans its first to its last event, and sessions that may still be open are included.
    Duplicate events are counted once.
    """
    events = replay_table(spark, data_dir, "auth_events")
    return sessions_table(spark, replay(start_user_sessions, events)).read()
