"""Tests for the incremental output of streaming jobs. All events are synthetic."""

import json
from functools import partial
from itertools import count

import pytest

from latchlog.sources.folders import stream_files
from latchlog.sources.tables import SCHEMAS
from latchlog.streaming import failure_bursts, message_tables, risk_tables, silent_hosts
from latchlog.streaming.replay import replay_table_in_batches
from latchlog.streaming.risk_scoring import start_risk_scoring
from latchlog.streaming.runner import StreamConfig, for_each_batch
from latchlog.streaming.session_alerts import start_session_alerts
from latchlog.streaming.user_sessions import sessions_table, start_user_sessions
from tests.support import assert_rows, parse_utc, lines_in, make_stream_rows, write_rows


def time(clock):
    return parse_utc(f"2026-01-01 {clock}")


def events(*clock_times, **fields):
    return [
        dict(fields, log_id=f"{clock} {fields}", event_time=time(clock))
        for clock in clock_times
    ]


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that appends input rows, runs a job and returns its output directory."""
    file_ids = count()

    def run(start_job, rows, table="auth_events"):
        write_rows(tmp_path / "in" / f"{next(file_ids)}.parquet", table, rows)
        stream = stream_files(spark, f"{tmp_path}/in", SCHEMAS[table])
        output_dir = f"{tmp_path}/out"
        start_job(
            stream, output_dir, StreamConfig(f"{tmp_path}/progress")
        ).awaitTermination()
        return output_dir

    return run


def test_host_silence_is_opened_closed_then_retracted_by_late_event(spark, feed):
    def run_batch(rows):
        output_dir = feed(silent_hosts.start_silence_watch, rows)
        return silent_hosts.silences_table(spark, output_dir).read()

    initial_events = events("09:00", hostname="quiet") + events(
        "09:30", "10:30", hostname="steady"
    )
    assert_rows(run_batch(initial_events), [("quiet", time("09:00"), None)])
    recovery_events = events("10:45", hostname="quiet")
    assert_rows(run_batch(recovery_events), [("quiet", time("09:00"), time("10:45"))])
    assert_rows(run_batch(events("10:00", hostname="quiet")), [])


def test_failure_burst_is_written_at_threshold_then_updated(spark, feed):
    def run_batch(*clock_times):
        failures = events(*clock_times, ip_address="::1", auth_status="FAILED")
        output_dir = feed(failure_bursts.start_failure_bursts, failures)
        return (
            failure_bursts.bursts_table(spark, output_dir)
            .read()
            .select("window_start", "failures")
        )

    assert_rows(run_batch("09:01", "09:06", "09:06"), [])
    assert_rows(run_batch("09:01", "09:07"), [(time("09:00"), 3)])
    assert_rows(run_batch("09:08"), [(time("09:00"), 4), (time("09:05"), 3)])


def test_late_event_merges_two_existing_sessions(spark, feed):
    def run_batch(*clock_times):
        output_dir = feed(start_user_sessions, events(*clock_times, user_id="ann"))
        return (
            sessions_table(spark, output_dir)
            .read()
            .select("session_start", "event_count")
        )

    assert_rows(run_batch("09:00", "10:00"), [(time("09:00"), 1), (time("10:00"), 1)])
    assert_rows(run_batch("09:30"), [(time("09:00"), 3)])


def test_message_older_than_watermark_is_not_dropped(spark, feed):
    for seq_no, clock in enumerate(["12:00:00", "12:00:10", "09:00:00"]):
        rows = make_stream_rows(
            [json.dumps({"event_time": f"2026-01-01 {clock}"})], first=seq_no
        )
        output_dir = feed(message_tables.start_message_query, rows, "message_stream")
    assert_rows(spark.read.parquet(output_dir).select("seq_no"), [(0,), (1,), (2,)])


def test_records_without_valid_id_are_quarantined_with_raw_payload(spark, feed):
    rows = make_stream_rows(['{"id":"1"}', '{"id":1}', "not JSON", " "])
    output_dir = feed(risk_tables.start_risk_upsert, rows, "auth_stream")
    quarantined = risk_tables.quarantine_table(spark, output_dir).read()
    assert_rows(quarantined, [(1, "no_id", '{"id":1}'), (2, "not_object", "not JSON")])


def test_error_envelopes_can_be_routed_to_separate_archive(feed, tmp_path):
    job = partial(start_risk_scoring, errors=str(tmp_path / "errors"))
    output_dir = feed(job, make_stream_rows(['{"id":"1"}', "[]"]), "auth_stream")
    assert [json.loads(line)["id"] for line in lines_in(output_dir)] == ["1"]
    assert [
        json.loads(line)["rawPayload"] for line in lines_in(tmp_path / "errors")
    ] == ["[]"]


def test_session_output_supports_hourly_partitions_and_iso_dates(feed, tmp_path):
    options = dict(clock="arrived_at", hourly_folders=True, iso_dates=True)
    rows = make_stream_rows(
        ['{"Timestamp":"31-12-2025 10:00"}', '{"event_date":"30-12-2025"}']
    )
    job = partial(start_session_alerts, log=str(tmp_path / "log"), **options)
    lines = lines_in(f"{feed(job, rows, 'session_stream')}/bucket=2026-01-01--12")
    assert [json.loads(line)["event_date"] for line in lines] == [
        "2025-12-31",
        "30-12-2025",
    ]


def test_single_file_table_can_be_replayed_in_multiple_batches(
    spark, awkward_tables, tmp_path
):
    stream = replay_table_in_batches(spark, awkward_tables.dir, "topic_messages", 3)
    batch_sizes = []
    config = StreamConfig(str(tmp_path))
    for_each_batch(
        stream, config, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(
        awkward_tables.rows("topic_messages")
    )
