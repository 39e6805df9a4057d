"""Tests for external source and sink connectors. All names and credentials are fake."""

import json
import uuid
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from latchlog.jobs import publishing
from latchlog.sinks.files import TableSink
from latchlog.sinks.kafka import KafkaSink, producer_options
from latchlog.sinks.kinesis import Publisher
from latchlog.sinks.rehearsal import FileKinesisService
from latchlog.sources import folders, kafka, kinesis
from latchlog.sources.catalog import CatalogInventory, Request
from latchlog.sources.tables import RECORD_STREAM, read_table
from latchlog.storage.frames import create_small_df
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import MergeTable, current_snapshot
from latchlog.streaming import forwarding
from latchlog.streaming.replay import replay_table, replay
from latchlog.streaming.runner import StreamConfig, for_each_batch_in_order
from tests import by_hand
from tests.fake_streams import BatchSizeClient, FlakyClient, FileShardClient
from tests.support import (
    assert_rows,
    parse_utc,
    create_df,
    group_by,
    collect_rows,
    make_stream_rows,
    write_rows,
)


def drain_stream(stream, base_dir):
    """Process all available records and return the payloads from this and previous runs."""
    sink = TableSink(stream.sparkSession, str(base_dir / "read"), RECORD_STREAM)
    config = StreamConfig(str(base_dir / "progress"))
    for_each_batch_in_order(stream, config, sink.write).awaitTermination()
    return [
        payload
        for (payload,) in collect_rows(sink.read().orderBy("seq_no").select("payload"))
    ]


def drain_consumer(consumer, base_dir):
    consumer.drain()
    return drain_stream(consumer.records(), base_dir)


@pytest.mark.parametrize(("start", "backlog"), [("earliest", ["old"]), ("latest", [])])
def test_shards_are_read_once_in_order_and_restart_ignores_start_position(
    spark, tmp_path, start, backlog
):
    service = FileShardClient(tmp_path)

    def subscribe():
        return kinesis.ShardConsumer(
            spark, "logs", service.connect, f"{tmp_path}/landed", start
        )

    service.add("shard-0", b"old")
    consumer = subscribe()
    service.add("shard-1", b"a", b"b", b"caf\xe9")
    service.add("shard-0", b"c")
    expected = [*backlog, "a", "b", "caf\N{REPLACEMENT CHARACTER}", "c"]
    assert drain_consumer(consumer, tmp_path) == expected
    service.add("shard-2", b"while down")
    assert drain_consumer(subscribe(), tmp_path) == [*expected, "while down"]


def test_shards_resume_exactly_once_after_crash_shard_split_and_clock_skew(
    spark, tmp_path
):
    service = FileShardClient(tmp_path)
    landing_dir = f"{tmp_path}/landed"

    def subscribe():
        return kinesis.ShardConsumer(
            spark, "logs", service.connect, landing_dir, "earliest", 3
        )

    service.add("shard-1", b"a", b"b")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergeTable, "merge", lambda *args: 1 / 0)
        subscribe().drain()
    service.add("shard-1", b"c", b"d", seconds_late=60)
    service.add("shard-1", b"e", b"f", seconds_late=600)
    service.add("shard-1.half", b"g", seconds_late=6000)
    assert drain_consumer(subscribe(), tmp_path) == list("abcdefg")
    batch_sizes = (
        spark.read.parquet(f"{landing_dir}/records").groupBy("batch_no").count()
    )
    assert max(count for _, count in collect_rows(batch_sizes)) == 3


def test_file_source_from_latest_skips_only_initial_backlog(spark, tmp_path):
    def write_and_subscribe(seq_no):
        rows = make_stream_rows([f"record {seq_no}"], first=seq_no)
        write_rows(tmp_path / "in" / f"{seq_no}.parquet", "auth_stream", rows)
        return folders.stream_records(
            spark, str(tmp_path / "in"), str(tmp_path), folders.LATEST
        )

    assert drain_stream(write_and_subscribe(1), tmp_path) == []
    assert drain_stream(write_and_subscribe(2), tmp_path) == ["record 2"]


def create_keyed_df(spark, payloads):
    rows = [("key", payload) for payload in payloads]
    return create_small_df(spark, rows, "partition_key string, data binary").coalesce(1)


def test_publisher_limits_batch_size_and_isolates_failed_requests(spark, tmp_path):
    records = create_keyed_df(spark, [b"fine"] * 30 + [b"poison"] + [b"fine"] * 26)
    delivery = Publisher("logs", BatchSizeClient).publish(
        records, str(tmp_path / "receipts")
    )
    assert delivery[1:] == (57, 32, 25)
    responses = Counter(
        collect_rows(delivery.receipts.select("shard_id", "error_code"))
    )
    assert responses == {("25", None): 25, (None, "TimeoutError"): 25, ("7", None): 7}


def test_unreachable_stream_raises_unless_dry_run(spark, tmp_path):
    records = create_keyed_df(spark, [b"fine"])
    receipts_dir = str(tmp_path / "receipts")
    with pytest.raises(ConnectionError, match="missing"):
        Publisher("missing", BatchSizeClient).publish(records, receipts_dir)
    assert Publisher("missing", BatchSizeClient, dry_run=True).publish(
        records, receipts_dir
    )[1:] == (1, 0, 0)


@pytest.mark.parametrize("size", [0, 501])
def test_publisher_rejects_out_of_range_batch_size(size):
    with pytest.raises(ValueError, match="500"):
        Publisher("logs", BatchSizeClient, size)


def test_stream_contains_exactly_the_accepted_events(spark, tmp_path):
    service = FileKinesisService(
        str(tmp_path / "stream"), refuses=lambda data: b"unwanted" in data
    )
    nested_event = dict(
        log_id="é", session_ids=["1", None], producer_meta=dict(record_no=-3)
    )
    timed_event = dict(
        log_id="timed", event_time=parse_utc("2026-01-01 00:00:00.000001")
    )
    events = create_df(
        spark,
        "auth_events",
        [nested_event, nested_event, timed_event, dict(log_id="unwanted")],
    )
    publishing.publish_events(
        events, Publisher("logs", service.connect), str(tmp_path / "r")
    )

    nulls = dict.fromkeys(events.columns)
    expected_event = (
        nulls
        | nested_event
        | dict(producer_meta=dict(sent_at=None, record_no=-3, source=None))
    )
    assert [
        (key, json.loads(data))
        for key, data in sorted(collect_rows(service.read(spark)))
    ] == [
        ("97", expected_event),
        ("97", expected_event),
        (
            "default-partition",
            nulls | timed_event | dict(event_time="2026-01-01T00:00:00.000001Z"),
        ),
    ]


def test_sessions_are_published_with_account_as_partition_key(
    spark, awkward_tables, tmp_path
):
    service = FileKinesisService(str(tmp_path / "stream"))
    records = read_table(spark, awkward_tables.dir, "session_stream")
    publishing.publish_sessions(
        records, Publisher("logs", service.connect), str(tmp_path / "r")
    )
    keyed_rows = (
        (r.fields.get("account_number", "default-partition"), r.payload.encode())
        for r in by_hand.parse_json_records(awkward_tables, "session_stream")
    )
    assert_rows(
        service.read(spark),
        [row for row in keyed_rows if row[0] and isinstance(row[0], str)],
    )


def test_stream_relay_preserves_order_per_key(spark, awkward_tables, tmp_path):
    service = FileKinesisService(str(tmp_path / "stream"))
    records = replay_table(spark, awkward_tables.dir, "message_stream")
    publisher = Publisher("out", service.connect)
    output_dir = replay(forwarding.start_stream_relay, records, publisher=publisher)
    receipts = spark.read.parquet(output_dir)
    rows = [
        r
        for r in by_hand.in_order(awkward_tables, "message_stream")
        if r.payload is not None
    ]
    expected = [
        (row.partition_key, row.payload.encode()) for row in rows if row.partition_key
    ]
    actual = collect_rows(service.read(spark))
    assert group_by(actual, lambda row: row[0]) == group_by(
        expected, lambda row: row[0]
    )
    rejected = [(row.seq_no, "NO_KEY") for row in rows if not row.partition_key]
    assert_rows(
        receipts.filter("NOT accepted").select("seq_no", "error_code"), rejected
    )


def test_stream_relay_retries_rejected_record_before_sending_next(spark, tmp_path):
    write_rows(
        tmp_path / "in/records.parquet", "message_stream", make_stream_rows("abc")
    )

    def run_relay(num_rejections, output_path):
        records = folders.stream_files(spark, f"{tmp_path}/in", RECORD_STREAM)
        publisher = Publisher(
            "out", FlakyClient(output_path, num_rejections).connect, retry_pauses=(0,)
        )
        relay_args = f"{tmp_path}/receipts", StreamConfig(f"{tmp_path}/progress")
        forwarding.start_stream_relay(
            records, *relay_args, publisher=publisher
        ).awaitTermination()

    with pytest.raises(
        StreamingQueryException, match="keeps refusing a record: THROTTLED"
    ):
        run_relay(2, tmp_path / "first")
    run_relay(1, tmp_path / "second")
    assert set((tmp_path / "first").read_text()) == {"a"}
    assert (tmp_path / "second").read_text() == "abc"


def test_publisher_respects_request_size_limit(spark, tmp_path):
    records = create_keyed_df(spark, [b"x" * 30_000] * 200)
    delivery = Publisher("logs", BatchSizeClient, 500).publish(
        records, str(tmp_path / "receipts")
    )
    assert Counter(collect_rows(delivery.receipts.select("shard_id"))) == {
        ("174",): 174,
        ("26",): 26,
    }


def test_broker_options_include_security_settings_and_repr_hides_secrets():
    brokers = kafka.BrokerConfig(
        "broker.invalid:9093", "SSL", {"ssl.key.password": "made-up"}
    )
    connection_options = {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.security.protocol": "SSL",
        "kafka.ssl.key.password": "made-up",
    }
    consumer_options = {
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "kafka.group.id": "audit",
    }
    assert (
        kafka.consumer_options(brokers, ["a", "b"], "latest", "audit")
        == connection_options | consumer_options
    )
    assert (
        producer_options(brokers).items()
        >= (connection_options | {"kafka.acks": "all"}).items()
    )
    assert "made-up" not in repr(brokers)
    with pytest.raises(ValueError, match="start position"):
        kafka.consumer_options(brokers, ["a"], "yesterday")


def test_kafka_sink_skips_already_delivered_load(spark, tmp_path, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: save_calls.append(writer)
    )
    for batch_id in (0, 0, 1):
        sink = KafkaSink(
            spark, kafka.BrokerConfig("broker.invalid:9092"), str(tmp_path)
        )
        sink.write(spark.range(1), LoadId("job", batch_id))
    assert len(save_calls) == 2


def test_kafka_records_map_to_topic_messages_schema(spark):
    kafka_df = create_small_df(
        spark,
        [(b"k", b"v", "t", 1, 7, parse_utc("2026-01-01"))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    messages = kafka.as_topic_messages(kafka_df)
    assert messages.dtypes == create_df(spark, "topic_messages", []).dtypes
    assert_rows(messages, [(7, "t", 1, parse_utc("2026-01-01"), b"k", b"v")])


def test_failed_delivery_is_logged_and_fails_job(
    spark, awkward_tables, monkeypatch, caplog
):
    def failing_write(*args):
        raise OSError("brokers are down")

    monkeypatch.setattr(TableSink, "write", failing_write)
    records = replay_table(spark, awkward_tables.dir, "auth_stream")
    with pytest.raises(StreamingQueryException, match="brokers are down"):
        replay(forwarding.start_high_risk_publishing, records)
    assert "batch 0 could not be delivered to topic risk-alerts" in caplog.text


@pytest.fixture
def database(spark, tmp_path):
    name = f"logs_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/database'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_catalog_inventory_reports_failures_as_statuses(spark, database, tmp_path):
    for table in ("good", "broken"):
        spark.range(3).write.saveAsTable(f"{database}.{table}")
    spark.sql(f"CREATE TABLE {database}.unfilled (id bigint) USING parquet")
    (tmp_path / "database/broken/damaged.parquet").write_text("deliberately no Parquet")
    spark.range(1).createOrReplaceTempView("temporary")
    requests = [Request("gone"), Request("old", fallback=database)]
    for request_batch in (requests[:1], requests):
        CatalogInventory(spark).write_report(request_batch, str(tmp_path / "report"))
    report = current_snapshot(spark, str(tmp_path / "report"))

    columns = (
        "requested",
        "table_name",
        "status",
        "ordinal",
        "table_total",
        "row_count",
    )
    assert_rows(
        spark.read.json(report.path("tables")).select(*columns),
        [
            ("gone", "N/A", "not_found", 0, 0, 0),
            ("old", "broken", "error", 1, 3, 0),
            ("old", "good", "ok", 2, 3, 3),
            ("old", "unfilled", "ok", 3, 3, 0),
        ],
    )
    databases_df = spark.read.json(report.path("databases"))
    assert_rows(
        databases_df.select("database_name", "description", "catalog_id"),
        [
            (database, "N/A", "spark_catalog"),
            ("default", "default database", "spark_catalog"),
        ],
    )


def test_catalog_inventory_reports_access_denied_or_uses_fallback(
    spark, database, monkeypatch
):
    original_sql = spark.sql

    def restricted_sql(statement):
        if "secret" in statement:
            raise OSError("AccessDeniedException: not allowed")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", restricted_sql)
    inventory = CatalogInventory(spark).tables(
        [Request("secret"), Request("secret", database)]
    )
    statuses = inventory.select("database_name", "status")
    assert_rows(statuses, [("N/A", "denied"), (database, "empty")])
