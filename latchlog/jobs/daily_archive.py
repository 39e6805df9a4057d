"""Query, expire and repartition the risk job's daily JSON archive."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.operators import auth_feed
from latchlog.operators.fields import EVENT_TIME
from latchlog.sinks.files import LineSink
from latchlog.sources.archive import (
    DAILY_COLUMNS,
    list_daily_partitions,
    every_file_read,
    read_archive,
    read_documents,
    read_lines,
    stream_lines,
)
from latchlog.storage.workspace import materialize, create_scratch_workspace
from latchlog.streaming.risk_scoring import archive_recorded
from latchlog.streaming.runner import StreamConfig, for_each_batch

RETENTION_DAYS = 30
REFILED_PARTITION_SCHEMA = "event_day string, arrival_day date"


def summarize_days(
    spark: SparkSession, archive: str, first: dt.date, last: dt.date
) -> DataFrame:
    """Aggregate line counts, failures and scores by partition and risk level.

    Error envelopes are counted under 'ERROR'.
    """
    schema = "riskLevel string, isFailedAuth boolean, riskScore int"
    group_columns = to_aliased_columns(
        folder_year="year",
        folder_month="month",
        folder_day="day",
        risk_level="coalesce(riskLevel, 'ERROR')",
    )
    aggregates = to_aliased_columns(
        line_count="count(*)",
        failed_lines="count_if(isFailedAuth)",
        score_sum="sum(coalesce(riskScore, 0))",
    )
    return (
        read_documents(spark, archive, schema, first, last)
        .groupBy(*group_columns)
        .agg(*aggregates)
    )


def archive_day_scan(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2025, 12, 29),
    last: dt.date = dt.date(2026, 1, 4),
) -> DataFrame:
    """Write the archive, then summarise a date range, reading only the partitions in that range."""
    archive = archive_recorded(create_scratch_workspace(spark, "day-scan"), data_dir)
    return summarize_days(spark, archive, first, last)


def find_expired_partitions(
    partitions: dict[dt.date, str], retention_days: int, today: dt.date
) -> dict[dt.date, str]:
    """Return the entries from ``list_daily_partitions`` that are at least ``retention_days`` old."""
    return {
        day: path
        for day, path in partitions.items()
        if (today - day).days >= retention_days
    }


def expire_partitions(
    spark: SparkSession,
    archive: str,
    delete_path: Callable[[str], None],
    retention_days: int = RETENTION_DAYS,
    today: dt.date | None = None,
) -> DataFrame:
    """Delete partitions that are at least ``retention_days`` old and report on all partitions.

    The caller supplies ``delete_path`` because the archive's owner is responsible for deletion.
    The report has each partition's line count before and after. ``today`` defaults to the date of
    the latest partition.
    """
    partitions = list_daily_partitions(spark, archive)
    today = today or max(partitions, default=dt.date.min)
    counts_before = _count_lines_per_day(spark, archive).withColumnRenamed(
        "count", "lines_before"
    )
    for location in find_expired_partitions(partitions, retention_days, today).values():
        delete_path(location)
    age_expr = f"date_diff(DATE '{today}', archive_day)"
    return counts_before.join(
        _count_lines_per_day(spark, archive), "archive_day", "left"
    ).selectExpr(
        "archive_day",
        f"{age_expr} AS age_days",
        f"{age_expr} >= {retention_days} AS expired",
        "lines_before",
        "coalesce(count, 0) AS lines_after",
    )


def _count_lines_per_day(spark: SparkSession, archive: str) -> DataFrame:
    """Return a snapshot of the archive's current line counts as (archive_day, count)."""
    paths = list(list_daily_partitions(spark, archive).values())
    lines = read_lines(spark, paths, DAILY_COLUMNS, archive)
    counts = lines.groupBy("year", "month", "day").count()
    return materialize(
        counts.selectExpr("make_date(year, month, day) AS archive_day", "count")
    )


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    retention_days: int = RETENTION_DAYS,
    today: dt.date | None = None,
) -> DataFrame:
    """Write the archive, delete its expired partitions and report what was deleted."""
    workspace = create_scratch_workspace(spark, "retention")
    return expire_partitions(
        spark,
        archive_recorded(workspace, data_dir),
        workspace.discard,
        retention_days,
        today,
    )


def repartition_by_event_day(spark: SparkSession, archive: str, output: str) -> None:
    """Copy lines unchanged into event_day=.../arrival_day=... partitions under ``output``.

    The archive is read as a file stream, so later runs append only new files and never modify a
    day's existing lines. Lines without a valid event time go under 'unknown'. If a file has
    changed since it was copied, ``UnprocessedFilesError`` is raised after all new files are
    processed.
    """
    sink = LineSink(spark, output, suffix=".json")
    lines = stream_lines(spark, archive, DAILY_COLUMNS).withColumnRenamed(
        "value", "payload"
    )
    partition_expr = """concat('event_day=', coalesce(string(date(time)), 'unknown'),
        '/arrival_day=', year, '-', month, '-', day)"""
    output_rows = auth_feed.parse_records(lines, time=EVENT_TIME).select(
        *to_aliased_columns(folder=partition_expr, value="payload")
    )
    stream_config = StreamConfig(sink.folder.path("_progress"))
    with every_file_read(spark, archive, stream_config.checkpoint):
        for_each_batch(output_rows, stream_config, sink.write).awaitTermination()


def summarize_late_arrivals(
    spark: SparkSession, repartitioned_archive: str
) -> DataFrame:
    """Count lines by event day and arrival day, and add the arrival delay in days."""
    return (
        read_archive(spark, repartitioned_archive, REFILED_PARTITION_SCHEMA)
        .groupBy("event_day", "arrival_day")
        .agg(*to_aliased_columns(line_count="count(*)"))
        .withColumns(
            columns(days_late="date_diff(arrival_day, try_cast(event_day AS date))")
        )
    )


def archive_refile_by_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive, then repartition it so late records are stored under their event day."""
    workspace = create_scratch_workspace(spark, "refile")
    repartition_by_event_day(
        spark, archive_recorded(workspace, data_dir), workspace.path("refiled")
    )
    return summarize_late_arrivals(spark, workspace.path("refiled"))
