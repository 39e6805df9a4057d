"""Detect hosts that stop sending logs, so a broken feed is not mistaken for low traffic."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.functions.time import add_interval, floor_timestamp
from latchlog.operators.events import IN_HOST_HISTORY
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import VersionedTable
from latchlog.storage.workspace import cached
from latchlog.streaming.replay import replay_table, replay
from latchlog.streaming.runner import StreamConfig, for_each_batch

MAX_SILENCE = dt.timedelta(hours=1)
SILENCE_SCHEMA = "hostname string, last_heard timestamp, heard_again timestamp"


def silences_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of gaps in host activity. Ongoing gaps have a null ``heard_again``."""
    return VersionedTable(spark, output, SILENCE_SCHEMA)


def start_silence_watch(
    events: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    quiet: dt.timedelta = MAX_SILENCE,
) -> StreamingQuery:
    """Maintain a table of gaps in which a host sent no events for longer than ``quiet``.

    Such a gap cannot fit in a time bucket of that width, so state holds only each bucket's first
    and last timestamp and grows with hosts and time, not event volume. The maximum event time across
    all hosts is used as the current time. A late event may shorten, split or remove a gap.
    """
    table = silences_table(events.sparkSession, output)
    host_activity_df = (
        events.filter(IN_HOST_HISTORY)
        .groupBy(
            "hostname", *to_aliased_columns(slot=floor_timestamp("event_time", quiet))
        )
        .agg(
            *to_aliased_columns(
                first_heard="min(event_time)", last_heard="max(event_time)"
            )
        )
    )

    def process_batch(buckets_df: DataFrame, load_id: LoadId) -> None:
        next_event_time = "lead(first_heard) OVER (PARTITION BY hostname ORDER BY slot)"
        with cached(buckets_df):
            (max_event_micros,) = buckets_df.selectExpr(
                "coalesce(unix_micros(max(last_heard)), 0)"
            ).first()
            gap_end = f"coalesce(heard_again, timestamp_micros({max_event_micros}))"
            table.replace(
                buckets_df.withColumns(columns(heard_again=next_event_time))
                .filter(f"{gap_end} > {add_interval('last_heard', quiet)}")
                .select("hostname", "last_heard", "heard_again")
            )

    return for_each_batch(host_activity_df, progress, process_batch, "complete")


def stream_silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of over an hour in each host's logs, which may indicate a broken feed."""
    events = replay_table(spark, data_dir, "auth_events")
    return silences_table(spark, replay(start_silence_watch, events)).read()
