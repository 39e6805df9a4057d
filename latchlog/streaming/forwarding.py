"""Jobs that forward records unchanged, deduplicated, or as alert messages for responders."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import columns, literal, to_aliased_columns
from latchlog.functions.text import decode_utf8
from latchlog.operators import auth_feed, ordered, session_feed
from latchlog.operators.fields import RECORD_ID
from latchlog.operators.joins import lookup
from latchlog.operators.rules import RISK_LEVEL_THRESHOLDS
from latchlog.sinks.files import TableSink
from latchlog.sinks.kafka import KafkaSink, file_topic_sink
from latchlog.sinks.kinesis import RESPONSE_SCHEMA, Publisher
from latchlog.sources.kafka import BrokerConfig
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import MergeTable, aggregate_by_key
from latchlog.streaming.first_seen import first_seen
from latchlog.streaming.replay import replay_table, replay_table_in_order, replay
from latchlog.streaming.runner import (
    StreamConfig,
    for_each_batch,
    for_each_batch_in_order,
)

log = logging.getLogger(__name__)

RELAY_SCHEMA = (
    "seq_no bigint, partition_key string, key_position bigint, payload string"
)
RECEIPT_SCHEMA = (
    f"seq_no bigint, partition_key string, {RESPONSE_SCHEMA}, accepted boolean"
)
FORWARDED_SCHEMA = "seq_no bigint, record_id string, arrived_at timestamp, is_suspicious boolean, payload string"
ALERT_TOPIC = "risk-alerts"
ALERT_VALUE_SCHEMA = "seq_no bigint, risk_score int, risk_level string, reasons string"


def relayed_table(spark: SparkSession, output: str) -> TableSink:
    """Return a file sink that emulates an output stream, ordered per key by ``key_position``."""
    return TableSink(spark, output, RELAY_SCHEMA)


def start_relay(
    records: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Forward records with a payload to a file sink, numbered sequentially per partition key."""
    spark = records.sparkSession
    sink = relayed_table(spark, output)
    keys = ["partition_key"]
    counters = MergeTable(
        spark,
        progress.state("key-counters"),
        "partition_key string, published bigint",
        aggregate_by_key(keys, published="sum(published)"),
        looked_up_by=keys,
    )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        if counters.has(load_id):
            return
        indexed = ordered.running(batch, keys, ["seq_no"], ahead=ordered.total("1"))
        numbered = lookup(
            indexed, counters.read_keys(batch.select(keys)), keys
        ).selectExpr(
            "seq_no",
            *keys,
            "coalesce(published, 0) + ahead + 1 AS key_position",
            "payload",
        )
        sink.write(numbered, load_id)
        counters.merge(batch.selectExpr(*keys, "1 AS published"), load_id)

    with_payload = records.filter("payload IS NOT NULL").select(
        "seq_no", *keys, "payload"
    )
    return for_each_batch_in_order(with_payload, progress, process_batch)


def start_stream_relay(
    records: DataFrame, output: str, progress: StreamConfig, *, publisher: Publisher
) -> StreamingQuery:
    """Forward records with a payload to Kinesis, writing delivery receipts to ``output``.

    Kinesis orders records by arrival, so one task sends each key's records sequentially; a key is
    limited to one shard's throughput anyway. A record that is repeatedly rejected fails the job,
    and a restart resends its whole batch. Kinesis does not accept empty partition keys, so those
    records are skipped and their receipts contain the error NO_KEY.
    """
    receipts = TableSink(records.sparkSession, output, RECEIPT_SCHEMA)
    with_payload = records.filter("payload IS NOT NULL")

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        sorted_batch = batch.repartition("partition_key").sortWithinPartitions("seq_no")
        receipts.write(publisher.sending(sorted_batch, keep_order=True), load_id)

    outgoing = with_payload.select(
        "seq_no", "partition_key", *to_aliased_columns(data="binary(payload)")
    )
    return for_each_batch_in_order(outgoing, progress, process_batch)


def stream_relay_job(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Relay the message stream unchanged and return each record with its per-key position."""
    records = replay_table_in_order(spark, data_dir, "message_stream", batches)
    return relayed_table(spark, replay(start_relay, records)).read()


def forwarded_table(spark: SparkSession, output: str) -> TableSink:
    return TableSink(spark, output, FORWARDED_SCHEMA)


def start_resend_filter(
    records: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Append the first valid session record per ID, dropping duplicates however late they arrive.

    The state store holds only IDs and a few scalars. Payloads bypass it and are joined to the
    deduplicated rows within the batch. Records without an ID are never treated as duplicates.
    """
    sink = forwarded_table(records.sparkSession, output)
    valid_records = session_feed.get_valid_records(records, record_id=RECORD_ID)
    deduplicated = first_seen(
        valid_records.withColumns(
            columns(unnamed="if(record_id IS NULL, seq_no, NULL)")
        ),
        ["record_id", "unnamed"],
        seq_no="min(seq_no)",
        is_suspicious="min_by(is_suspicious, seq_no)",
    )
    payloads = records.filter("payload IS NOT NULL").select(
        "seq_no", "arrived_at", "payload"
    )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        new_records = batch.filter("payload IS NULL").select(
            "seq_no", "record_id", "is_suspicious"
        )
        batch_payloads = batch.filter("payload IS NOT NULL").select(payloads.columns)
        sink.write(batch_payloads.join(new_records, "seq_no"), load_id)

    combined = deduplicated.drop("unnamed").unionByName(
        payloads, allowMissingColumns=True
    )
    return for_each_batch_in_order(combined, progress, process_batch, "update")


def stream_drop_resends(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return the session records after removing duplicates caused by producer retries."""
    records = replay_table_in_order(spark, data_dir, "session_stream", batches)
    return (
        forwarded_table(spark, replay(start_resend_filter, records))
        .read()
        .drop("payload")
    )


def start_high_risk_publishing(
    records: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    brokers: BrokerConfig | None = None,
    topic: str = ALERT_TOPIC,
) -> StreamingQuery:
    """Publish high- and critical-risk records to a topic as JSON messages keyed by user.

    ``output`` tracks delivered batches, or stores the messages themselves if ``brokers`` is unset.
    A delivery failure is logged and fails the job, so that the batch is retried on restart.
    """
    spark = records.sparkSession
    sink = (
        KafkaSink(spark, brokers, output) if brokers else file_topic_sink(spark, output)
    )
    scored = auth_feed.score_objects(records, user_id=auth_feed.USER_ID)
    message_cols = to_aliased_columns(
        topic=literal(topic),
        key="binary(user_id)",
        value="binary(to_json(struct(seq_no, risk_score, risk_level, reasons)))",
    )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        try:
            sink.write(batch, load_id)
        except Exception:
            log.error(
                "batch %d could not be delivered to topic %s", load_id.number, topic
            )
            raise

    high_risk = scored.filter(f"risk_score >= {RISK_LEVEL_THRESHOLDS['HIGH']}")
    return for_each_batch(high_risk.select(*message_cols), progress, process_batch)


def read_risk_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Read and decode the published messages as a consumer would."""
    value_expr = f"from_json({decode_utf8('value')}, '{ALERT_VALUE_SCHEMA}')"
    messages = file_topic_sink(spark, location).read()
    return messages.withColumns(
        columns(msg_key=decode_utf8("key"), value=value_expr)
    ).select(
        "value.seq_no",
        "topic",
        "msg_key",
        "value.risk_score",
        "value.risk_level",
        "value.reasons",
    )


def topic_publish_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the high-risk records to a topic and return the decoded messages."""
    records = replay_table(spark, data_dir, "auth_stream")
    return read_risk_alerts(spark, replay(start_high_risk_publishing, records))
