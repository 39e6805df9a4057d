"""Jobs that publish stored records to a Kinesis stream."""

import re

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.json import KEEP_NULLS_OPTION
from latchlog.functions.sql import literal, to_aliased_columns
from latchlog.functions.time import ISO_MICROS
from latchlog.operators.fields import Key
from latchlog.operators.records import parse_json_objects
from latchlog.sinks.kinesis import DEFAULT_PARTITION_KEY, PublishResult, Publisher
from latchlog.sinks.rehearsal import FileKinesisService
from latchlog.sources.tables import read_table
from latchlog.storage.workspace import create_scratch_workspace

NUM_ROUTING_KEYS = 100

# Reject one in fifty published events: those whose log_id ends in 00 or 50.
_SIMULATED_REJECTION_PATTERN = re.compile(
    rb'\{"log_id":"(?:[^"\\]*+\\(?:u....|.))*+[^"\\]*[05]0"'
)


def publish_events(
    events: DataFrame, publisher: Publisher, receipts: str
) -> PublishResult:
    """Publish all columns of each event as JSON, deriving the partition key from its record number."""
    key_expr = f"string(pmod(producer_meta.record_no, {NUM_ROUTING_KEYS}))"
    json_options = f"map('timestampFormat', {literal(ISO_MICROS)}, {KEEP_NULLS_OPTION})"
    record_columns = to_aliased_columns(
        partition_key=f"coalesce({key_expr}, '{DEFAULT_PARTITION_KEY}')",
        data=f"binary(to_json(struct(*), {json_options}))",
    )
    return publisher.publish(events.select("log_id", *record_columns), receipts)


def auth_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events to a simulated Kinesis service that rejects some, and return all receipts.

    Events are not deduplicated, and rejected events are not retried.
    """
    workspace = create_scratch_workspace(spark, "publish-events")
    service = FileKinesisService(
        workspace.path("stream"), refuses=_SIMULATED_REJECTION_PATTERN.match
    )
    publisher = Publisher("auth-logs", service.connect)
    events = read_table(spark, data_dir, "auth_events")
    receipts = publish_events(events, publisher, workspace.path("receipts")).receipts
    return receipts.select("log_id", "partition_key", "accepted")


def publish_sessions(
    records: DataFrame, publisher: Publisher, receipts: str
) -> PublishResult:
    """Publish session objects keyed by account number, so each account stays on one shard.

    Objects without an ``account_number`` key use the default partition key. Objects whose account
    number is not a usable string fail to publish.
    """
    account_key = Key("account_number", typed=True)
    parsed = parse_json_objects(
        records,
        has_account=account_key.is_present(),
        account=account_key.non_empty_string(),
    )
    keyed_records = parsed.filter("is_object").selectExpr(
        "seq_no",
        f"if(has_account, account, '{DEFAULT_PARTITION_KEY}') AS partition_key",
        "binary(payload) AS data",
    )
    return publisher.publish(keyed_records, receipts)


def session_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish session records by account to a simulated Kinesis service and return all receipts."""
    workspace = create_scratch_workspace(spark, "publish-sessions")
    publisher = Publisher(
        "session-logs", FileKinesisService(workspace.path("stream")).connect
    )
    records = read_table(spark, data_dir, "session_stream")
    receipts = publish_sessions(records, publisher, workspace.path("receipts")).receipts
    return receipts.selectExpr("seq_no", "partition_key AS routing_key", "accepted")
