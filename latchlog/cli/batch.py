"""CLI commands for batch jobs."""

import datetime as dt
from argparse import Namespace
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from latchlog.cli import options as shared
from latchlog.jobs import daily_archive, publishing
from latchlog.jobs.compaction import CompactedArchive
from latchlog.registry import QUERIES, TableQuery
from latchlog.sinks.files import MAX_FILE_BYTES
from latchlog.sources import synthetic
from latchlog.sources.archive import list_daily_partitions
from latchlog.sources.catalog import CatalogInventory, Request
from latchlog.sources.jdbc import read_remote_table
from latchlog.sources.tables import SCHEMAS

_PUBLISH_COMMANDS = {
    "events": ("auth_events", publishing.publish_events),
    "sessions": ("session_stream", publishing.publish_sessions),
}
_GENERATORS = {
    "auth": synthetic.auth_traffic,
    "session": synthetic.session_traffic,
    "ticks": synthetic.transaction_ticker,
}


def add_commands(subparsers: Any) -> None:
    _add_query_commands(subparsers)
    _add_archive_commands(subparsers)

    parser = shared.add_command(subparsers, "publish", publish, publish)
    parser.add_argument("kind", choices=_PUBLISH_COMMANDS)
    parser.add_argument("--input", required=True, help="a Parquet file or folder")
    parser.add_argument("--receipts", required=True, metavar="FOLDER")
    shared.add_publisher_options(parser)
    shared.add_client_options(parser)

    parser = shared.add_command(subparsers, "remote", read_remote, read_remote)
    parser.add_argument("--url", required=True, help="the JDBC URL")
    parser.add_argument("--schema", default=SCHEMAS["remote_customers"])
    parser.add_argument(
        "--split-column", default="id", help="a number column, or '' for none"
    )
    parser.add_argument("--connections", type=int, default=8)
    shared.add_database_options(parser)
    shared.add_result_options(parser)

    parser = shared.add_command(subparsers, "inventory", take_inventory, take_inventory)
    parser.add_argument("--catalog", help="default: the session's current catalog")
    parser.add_argument("--database", required=True)
    parser.add_argument("--fallback", help="a database to try if the first fails")
    parser.add_argument("--report", required=True, metavar="FOLDER")

    parser = shared.add_command(subparsers, "generate", generate, generate)
    parser.add_argument("kind", choices=_GENERATORS)
    parser.add_argument("--count", required=True, type=int)
    parser.add_argument("--output", required=True, metavar="FOLDER")
    parser.add_argument(
        "--start", default="2026-01-01 00:00:00", help="the first record's time"
    )
    parser.add_argument(
        "--rate", type=float, default=5, help="records per second of that time"
    )
    parser.add_argument("--seed", type=int, default=0)


def _add_query_commands(subparsers: Any) -> None:
    run_parser = subparsers.add_parser(
        "run", help="Run a report or job over a folder of tables."
    )
    query_subparsers = run_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(QUERIES.items()):
        parser = shared.add_command(
            query_subparsers, name, query, partial(_run_query, query)
        )
        parser.add_argument(
            "--data", required=True, metavar="FOLDER", help="holds NAME.parquet"
        )
        shared.add_result_options(parser)


def _add_archive_commands(subparsers: Any) -> None:
    archive_parser = subparsers.add_parser(
        "archive", help="Query and maintain written archives."
    )
    task_subparsers = archive_parser.add_subparsers(required=True, metavar="TASK")
    parsers = {
        task: shared.add_command(task_subparsers, task.__name__, task, task)
        for task in (scan, refile, compact, expired)
    }
    for parser in parsers.values():
        parser.add_argument("--archive", required=True, metavar="FOLDER")
    for bound in ("--first", "--last"):
        parsers[scan].add_argument(bound, required=True, type=dt.date.fromisoformat)
    for task in (compact, refile):
        parsers[task].add_argument("--output", required=True, metavar="FOLDER")
    shared.add_result_options(parsers[scan])
    parsers[compact].add_argument("--max-file-bytes", type=int, default=MAX_FILE_BYTES)
    parsers[expired].add_argument(
        "--days", type=int, default=daily_archive.RETENTION_DAYS
    )
    parsers[expired].add_argument(
        "--today", type=dt.date.fromisoformat, help="default: in UTC"
    )


def _run_query(query: TableQuery, spark: SparkSession, options: Namespace) -> None:
    shared.save_or_show(
        query(spark, options.data, **shared.get_function_kwargs(query, options)),
        options,
    )


def scan(spark: SparkSession, options: Namespace) -> None:
    """Summarize the risk job's archive over a date range."""
    summary_df = daily_archive.summarize_days(
        spark, options.archive, options.first, options.last
    )
    shared.save_or_show(summary_df, options)


def refile(spark: SparkSession, options: Namespace) -> None:
    """Copy new records from the risk job's archive into partitions by event date."""
    daily_archive.repartition_by_event_day(spark, options.archive, options.output)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact new files from an hourly topic archive into a few files per day."""
    CompactedArchive(spark, options.output, options.max_file_bytes).absorb(
        options.archive
    )


def expired(spark: SparkSession, options: Namespace) -> None:
    """List daily partitions that are past the retention period, without deleting them."""
    today = options.today or dt.datetime.now(dt.UTC).date()
    partitions = list_daily_partitions(spark, options.archive)
    for location in daily_archive.find_expired_partitions(
        partitions, options.days, today
    ).values():
        print(location)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish stored events or session records to Kinesis, writing a delivery receipt for each."""
    table, publish_fn = _PUBLISH_COMMANDS[options.kind]
    df = spark.read.schema(SCHEMAS[table]).parquet(options.input)
    stats = publish_fn(df, shared.build_publisher(spark, options), options.receipts)
    print(f"attempted {stats.attempted}, sent {stats.sent}, failed {stats.failed}")


def read_remote(spark: SparkSession, options: Namespace) -> None:
    """Preview or copy a remote database table over JDBC."""
    connection = shared.build_connection(options.url, options)
    # A preview needs only one connection and can skip the full-table query for partition bounds.
    partition_column = options.split_column if options.save else None
    df = read_remote_table(
        spark,
        connection,
        options.table,
        options.schema,
        partition_column,
        options.connections,
    )
    shared.save_or_show(df, options)


def take_inventory(spark: SparkSession, options: Namespace) -> None:
    """List a catalog's databases and tables, verify each table is readable, and write a report."""
    request = Request(options.database, options.fallback)
    report_df = CatalogInventory(spark, options.catalog).write_report(
        [request], options.report
    )
    report_df.groupBy("database_name", "status").count().show(truncate=False)


def generate(spark: SparkSession, options: Namespace) -> None:
    """Write synthetic traffic for load tests as a Parquet table."""
    interval = dt.timedelta(seconds=1 / options.rate)
    ticks_df = synthetic.range_ticks(spark, options.count, options.start, interval)
    _GENERATORS[options.kind](ticks_df, options.seed).write.parquet(options.output)
