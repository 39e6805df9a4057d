"""The ``stream`` command, which runs Structured Streaming jobs."""

import inspect
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from functools import partial
from itertools import cycle
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.cli import options as shared
from latchlog.functions.sql import literals
from latchlog.sources import folders, kafka, kinesis, synthetic
from latchlog.sources.jdbc import read_remote_table
from latchlog.sources.tables import SCHEMAS
from latchlog.streaming import (
    account_states,
    alert_correlation,
    alert_suppression,
    failure_bursts,
    failure_streaks,
    forwarding,
    heavy_addresses,
    message_tables,
    risk_scoring,
    risk_tables,
    session_alerts,
    silent_hosts,
    topics,
    user_sessions,
)
from latchlog.streaming.runner import StreamConfig

JOBS = {
    "risk-scoring": risk_scoring.start_risk_scoring,
    "session-alerts": session_alerts.start_session_alerts,
    "topic-archive": topics.start_topic_archive,
    "topic-echo": topics.start_topic_echo,
    "topic-tally": topics.start_consumption_tally,
    "topic-state": topics.start_keyed_state,
    "message-query": message_tables.start_message_query,
    "message-insert": message_tables.start_message_insert,
    "relay-to-folder": forwarding.start_relay,
    "relay-to-stream": forwarding.start_stream_relay,
    "drop-resends": forwarding.start_resend_filter,
    "publish-high-risk": forwarding.start_high_risk_publishing,
    "risk-upsert": risk_tables.start_risk_upsert,
    "risk-windows": risk_tables.start_risk_windows,
    "customer-enrichment": risk_tables.start_customer_enrichment,
    "heavy-addresses": heavy_addresses.start_address_tracking,
    "failure-bursts": failure_bursts.start_failure_bursts,
    "failure-streaks": failure_streaks.start_streak_alerts,
    "user-sessions": user_sessions.start_user_sessions,
    "silent-hosts": silent_hosts.start_silence_watch,
    "alert-correlation": alert_correlation.start_alert_correlation,
    "alert-suppression": alert_suppression.start_alert_suppression,
    "account-states": account_states.start_account_state_check,
}

_GENERATORS = {
    "synthetic:auth": synthetic.auth_traffic,
    "synthetic:session": synthetic.session_traffic,
}
_TICKER_SOURCE = "synthetic:ticks"


def open_records(
    spark: SparkSession, source: str, state: str, options: Namespace
) -> DataFrame:
    """Stream records from a directory, kinesis://NAME, synthetic:auth or synthetic:session."""
    if source in _GENERATORS:
        return _GENERATORS[source](synthetic.rate_ticks(spark, options.rate))
    if source.startswith(shared.KINESIS):
        stream_args = source.removeprefix(shared.KINESIS), shared.build_client_factory(
            options
        )
        read_args = options.start, options.batch_records
        consumer = kinesis.ShardConsumer(spark, *stream_args, state, *read_args)
        if options.once:
            consumer.drain()
        else:
            consumer.follow(options.interval)
        return consumer.records()
    return folders.stream_records(spark, source, state, options.start)


def open_messages(
    spark: SparkSession, source: str, state: str, options: Namespace
) -> DataFrame:
    """Stream topic messages from a directory, kafka://HOST:PORT or synthetic:ticks."""
    if source == _TICKER_SOURCE:
        return synthetic.transaction_ticker(synthetic.rate_ticks(spark, options.rate))
    if source.startswith(shared.KAFKA):
        brokers = shared.build_brokers(source, options)
        kafka_options = kafka.consumer_options(
            brokers, options.topics, options.start, options.group, options.batch_records
        )
        return kafka.stream_topics(spark, kafka_options)
    df = folders.stream_messages(spark, source, state, options.start)
    return df.filter(f"topic IN ({literals(options.topics)})") if options.topics else df


def open_events(
    spark: SparkSession, source: str, state: str, options: Namespace
) -> DataFrame:
    """Stream typed authentication events from a directory, starting with the oldest file."""
    return folders.stream_files(spark, source, SCHEMAS["auth_events"])


# Maps the name of a job's input stream parameter to its source reader.
_INPUT_READERS = {
    "records": open_records,
    "sessions": open_records,
    "authentications": open_records,
    "messages": open_messages,
    "events": open_events,
}


def add_commands(subparsers: Any) -> None:
    parser = subparsers.add_parser("stream", help="Run a continuous job.")
    job_subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, start in JOBS.items():
        _add_job_options(
            shared.add_command(job_subparsers, name, start, partial(_run_job, start)),
            start,
        )


def _add_job_options(parser: ArgumentParser, start: Callable) -> None:
    parameters = inspect.signature(start).parameters
    readers = {
        name: _INPUT_READERS[name] for name in parameters if name in _INPUT_READERS
    }
    for name, reader in readers.items():
        parser.add_argument(
            f"--{name}", required=True, metavar="SOURCE", help=reader.__doc__
        )
    parser.add_argument("--output", required=True, metavar="FOLDER")
    parser.add_argument("--checkpoint", required=True, metavar="FOLDER")
    parser.add_argument("--interval", default="60 seconds", help="default: 60 seconds")
    parser.add_argument(
        "--once", action="store_true", help="work off what has arrived, then end"
    )
    if "events" not in readers:
        positions = [folders.EARLIEST, folders.LATEST]
        parser.add_argument("--start", choices=positions, default=folders.EARLIEST)
        parser.add_argument(
            "--rate", type=int, default=5, help="synthetic records per second"
        )
        parser.add_argument(
            "--batch-records",
            type=int,
            default=kinesis.BATCH_RECORDS,
            help="the most that a batch takes from a service",
        )
    if open_records in readers.values():
        shared.add_client_options(parser)
    if "messages" in readers:
        parser.add_argument("--topics", nargs="+", default=[])
        parser.add_argument("--group", help="the Kafka consumer group")
        shared.add_broker_options(parser)
    if "brokers" in parameters:
        parser.add_argument("--brokers", metavar="HOST:PORT")
        shared.add_broker_options(parser)
    if "publisher" in parameters:
        shared.add_publisher_options(parser)
    if "customers" in parameters:
        parser.add_argument(
            "--customers", required=True, help="a JDBC URL or a Parquet table"
        )
        shared.add_database_options(parser)


def _read_customers(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.customers.startswith("jdbc:"):
        connection = shared.build_connection(options.customers, options)
        return read_remote_table(spark, connection, options.table)
    return spark.read.schema(SCHEMAS["remote_customers"]).parquet(options.customers)


def _run_job(start: Callable, spark: SparkSession, options: Namespace) -> None:
    parameters = inspect.signature(start).parameters
    config = StreamConfig(
        options.checkpoint, None if options.once else options.interval
    )
    kwargs = shared.get_function_kwargs(start, options)
    existing_run_ids = {query.runId for query in spark.streams.active}
    for name in parameters.keys() & _INPUT_READERS.keys():
        source = getattr(options, name)
        kwargs[name] = _INPUT_READERS[name](spark, source, config.state(name), options)
    if "brokers" in parameters and options.brokers:
        kwargs["brokers"] = shared.build_brokers(options.brokers, options)
    if "publisher" in parameters:
        kwargs["publisher"] = shared.build_publisher(spark, options)
    if "customers" in parameters:
        kwargs["customers"] = _read_customers(spark, options)
    upstream_queries = [
        query for query in spark.streams.active if query.runId not in existing_run_ids
    ]
    _await_termination(
        [start(output=options.output, progress=config, **kwargs), *upstream_queries]
    )


def _await_termination(queries: list[StreamingQuery]) -> None:
    """Block until any query ends or Ctrl-C, then stop all; restarts resume from the checkpoint."""
    interrupts = []
    previous_handler = signal.signal(
        signal.SIGINT, lambda signum, frame: interrupts.append(signum)
    )
    try:
        for query in cycle(queries):
            if query.awaitTermination(timeout=1) or interrupts:
                return
    finally:
        for query in queries:
            query.stop()
        signal.signal(signal.SIGINT, previous_handler)
