"""Health reports for the hosts that serve sign-ins and ship logs."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.functions.time import hour_start, millis_between
from latchlog.operators import ordered
from latchlog.operators.events import IN_HOST_HISTORY, deduplicate_events, score_events
from latchlog.operators.joins import lookup
from latchlog.sources.tables import read_table
from latchlog.storage.workspace import materialize

LAG_PERCENTILES = (50, 95, 99)
LATE_AFTER_MS = 5000


def host_failure_spikes(
    spark: SparkSession, data_dir: str, least_failures: int = 5
) -> DataFrame:
    """Return the hours in which a host's failure rate exceeds 1.5 times its baseline.

    The baseline is the host's own trailing 24 hours, so hosts with different traffic compare
    fairly. Hours with fewer than ``least_failures`` failures, or without a baseline, are excluded.
    """
    events_df = score_events(
        read_table(spark, data_dir, "auth_events").filter(IN_HOST_HISTORY)
    )
    # The window processes one row per hour, regardless of the host's event volume.
    baseline_window = """OVER (PARTITION BY hostname ORDER BY unix_seconds(hour_start) div 3600
        RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)"""
    baseline_cols = columns(
        baseline_events=f"sum(event_count) {baseline_window}",
        baseline_failed=f"sum(failed_events) {baseline_window}",
    )
    # Multiply as decimals, since the product of two large counts can overflow a 64-bit integer.
    is_spike = (
        "2BD * failed_events * baseline_events > 3BD * baseline_failed * event_count"
    )
    return (
        deduplicate_events(
            events_df, "hostname", "is_failed_auth", hour_start=hour_start("event_time")
        )
        .groupBy("hostname", "hour_start")
        .agg(
            *to_aliased_columns(
                event_count="count(*)", failed_events="count_if(is_failed_auth)"
            )
        )
        .withColumns(baseline_cols)
        .filter(f"failed_events >= {least_failures} AND {is_spike}")
    )


def ingest_lag_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the lag from event time to send time, per host and day.

    Spark's exact percentile would hold a group's values in memory, so this uses a cumulative
    histogram instead. The p-th percentile is the largest lag with under p% of events below it.
    """
    events_df = read_table(spark, data_dir, "auth_events")
    group_cols = ["hostname", "event_day"]
    lags_df = deduplicate_events(
        events_df.filter(f"{IN_HOST_HISTORY} AND producer_meta.sent_at IS NOT NULL"),
        "hostname",
        event_day="date(event_time)",
        lag=millis_between("event_time", "producer_meta.sent_at"),
    )
    histogram_df = materialize(
        lags_df.groupBy(*group_cols, "lag").agg(*to_aliased_columns(events="count(*)"))
    )
    cumulative_df = ordered.running(
        histogram_df, group_cols, ["lag"], below=ordered.total("events")
    )
    totals_df = histogram_df.groupBy(*group_cols).agg(
        *to_aliased_columns(event_count="sum(events)")
    )
    percentile_exprs = {
        f"p{percentile}_ms": f"max(if(below * 100 < event_count * {percentile}, lag, NULL))"
        for percentile in LAG_PERCENTILES
    }
    agg_cols = to_aliased_columns(
        **percentile_exprs,
        max_ms="max(lag)",
        late_events=f"sum(if(lag > {LATE_AFTER_MS}, events, 0))",
        early_events="sum(if(lag < 0, events, 0))",
    )
    return (
        lookup(cumulative_df, totals_df, group_cols, "inner")
        .groupBy(*group_cols, "event_count")
        .agg(*agg_cols)
    )
