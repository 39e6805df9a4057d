"""Test that streaming results are unaffected by incremental input and restarts after crashes."""

import datetime as dt
import os
from collections import Counter
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from latchlog.registry import QUERIES
from latchlog.sinks.log import JobLog
from latchlog.sources.folders import stream_files
from latchlog.sources.tables import SCHEMAS, read_table
from latchlog.storage.folder import Folder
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
    runner,
    session_alerts,
    silent_hosts,
    topics,
    user_sessions,
)
from latchlog.streaming.replay import replay
from tests import by_hand, expected
from tests.expected import assert_result
from tests.support import (
    assert_rows,
    list_data_files,
    group_by,
    lines_in,
    collect_rows,
    make_stream_rows,
    write_rows,
)

NUM_DELIVERIES = 3


class Crash(Exception):
    pass


def crash_before_progress_is_saved(patch):
    original_scope = runner.scratch_scope

    @contextmanager
    def crashing_scope():
        with original_scope():
            yield
        raise Crash

    patch.setattr(runner, "scratch_scope", crashing_scope)


def crash_after_first_commit(patch):
    original_write_note = Folder.write_note

    def write_and_crash(*args):
        original_write_note(*args)
        raise Crash

    patch.setattr(Folder, "write_note", write_and_crash)


@pytest.fixture
def tables(awkward_tables, spread_out):
    return awkward_tables


@pytest.fixture
def run_roughly(spark, tables, tmp_path):
    """Provide a function that runs a job on three input chunks, crashing on the first two."""

    def stage_chunk(table, index, in_order):
        rows = [vars(row) for row in tables.rows(table)]
        if in_order:
            rows.sort(key=lambda row: row["seq_no"])
            chunk = rows[
                len(rows)
                * index
                // NUM_DELIVERIES : len(rows)
                * (index + 1)
                // NUM_DELIVERIES
            ]
        else:
            chunk = rows[index::NUM_DELIVERIES]
        write_rows(tmp_path / table / f"{index}.parquet", table, chunk)
        return stream_files(spark, str(tmp_path / table), SCHEMAS[table])

    def run_with_crashes(start_job, *input_tables, in_order=False):
        output = str(tmp_path / "output")
        config = runner.StreamConfig(str(tmp_path / "progress"))
        for index, inject_crash in enumerate(
            [crash_before_progress_is_saved, crash_after_first_commit]
        ):
            streams = [stage_chunk(table, index, in_order) for table in input_tables]
            with pytest.MonkeyPatch.context() as patch:
                inject_crash(patch)
                with pytest.raises(StreamingQueryException, match="Crash"):
                    start_job(*streams, output, config).awaitTermination()
        streams = [
            stage_chunk(table, NUM_DELIVERIES - 1, in_order) for table in input_tables
        ]
        start_job(*streams, output, config).awaitTermination()
        return output

    return run_with_crashes


def stored(table_factory):
    return lambda spark, output: table_factory(spark, output).read()


# Query name -> (job start function, output reader, input tables).
ORDER_INDEPENDENT_CASES = {
    "risk_table_upsert": (
        risk_tables.start_risk_upsert,
        stored(risk_tables.latest_versions_table),
        ["auth_stream"],
    ),
    "stream_risk_windows": (
        risk_tables.start_risk_windows,
        stored(risk_tables.risk_windows_table),
        ["auth_stream"],
    ),
    "topic_publish_high_risk": (
        forwarding.start_high_risk_publishing,
        forwarding.read_risk_alerts,
        ["auth_stream"],
    ),
    "stream_failure_bursts": (
        failure_bursts.start_failure_bursts,
        stored(failure_bursts.bursts_table),
        ["auth_events"],
    ),
    "stream_user_sessions": (
        user_sessions.start_user_sessions,
        stored(user_sessions.sessions_table),
        ["auth_events"],
    ),
    "stream_silent_hosts": (
        silent_hosts.start_silence_watch,
        stored(silent_hosts.silences_table),
        ["auth_events"],
    ),
    "stream_alert_correlation": (
        alert_correlation.start_alert_correlation,
        stored(alert_correlation.escalations_table),
        ["session_stream", "auth_stream"],
    ),
    "stream_account_state_check": (
        account_states.start_account_state_check,
        account_states.read_checked_payments,
        ["session_stream", "topic_messages"],
    ),
    "topic_latest_per_key": (
        topics.start_keyed_state,
        topics.read_live_keys,
        ["topic_messages"],
    ),
}
ORDER_DEPENDENT_CASES = {
    "stream_relay_job": (
        forwarding.start_relay,
        stored(forwarding.relayed_table),
        ["message_stream"],
    ),
    "stream_success_after_failures": (
        failure_streaks.start_streak_alerts,
        stored(failure_streaks.streak_alerts_table),
        ["auth_stream"],
    ),
}


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_CASES | ORDER_DEPENDENT_CASES)
def test_result_is_unaffected_by_batching_and_crashes(spark, tables, run_roughly, name):
    start_job, read_output, input_tables = (
        ORDER_INDEPENDENT_CASES | ORDER_DEPENDENT_CASES
    )[name]
    output = run_roughly(
        start_job, *input_tables, in_order=name in ORDER_DEPENDENT_CASES
    )
    assert_result(name, read_output(spark, output), tables)


def assert_logged_once(feed, log, tables):
    """Assert that the log has the feed's expected entries and batch counts sum to its totals."""
    assert_rows(
        log.entries(), (e for e in expected.operations_log_job(tables) if e[0] == feed)
    )
    daily_counts = [
        row[2:6] for row in expected.record_accounting(tables) if row[0] == feed
    ]
    batch_counts = collect_rows(log.batch_counts().drop("feed", "batch_no"))
    assert list(map(sum, zip(*batch_counts))) == list(
        map(sum, zip(*daily_counts, [0] * 4))
    )


def test_risk_job_archives_each_record_once_in_its_day_partition(
    spark, tables, run_roughly, tmp_path
):
    ledger = str(tmp_path / "ledger")
    job = partial(risk_scoring.start_risk_scoring, clock="arrived_at", ledger=ledger)
    output = run_roughly(job, "auth_stream")
    assert_result(
        "risk_scoring_job", risk_scoring.verdict_ledger(spark, ledger).read(), tables
    )
    partition_counts = Counter(row[1] for row in expected.risk_scoring_job(tables))
    assert {
        partition: len(lines_in(f"{output}/{partition}"))
        for partition in partition_counts
    } == partition_counts
    assert len(lines_in(output)) == partition_counts.total()
    assert_logged_once("auth", JobLog(spark, str(tmp_path / "progress/log")), tables)


def test_alert_job_archives_and_logs_each_record_once(
    spark, tables, run_roughly, tmp_path
):
    job = partial(session_alerts.start_session_alerts, log=str(tmp_path / "log"))
    output = run_roughly(job, "session_stream")
    assert all(
        file.match("output/banking-logs*.json") for file in list_data_files(output)
    )
    assert len(lines_in(output)) == len(by_hand.session_records(tables))
    assert_logged_once("session", JobLog(spark, str(tmp_path / "log")), tables)


def test_topic_archive_writes_and_echoes_each_value_once(
    spark, tables, run_roughly, tmp_path
):
    job = partial(
        topics.start_topic_archive, clock="produced_at", log=str(tmp_path / "log")
    )
    output = run_roughly(job, "topic_messages")
    assert_result("topic_archive_job", topics.count_archived(spark, output), tables)
    expected_lines = (
        line
        for m in by_hand.decode_topic_messages(tables)
        for line in f"MSG> {m.text}".split("\n")
    )
    assert Counter(lines_in(tmp_path / "log")) == Counter(expected_lines)


def test_enrichment_appends_each_record_once(spark, tables, run_roughly):
    customers_df = read_table(spark, tables.dir, "remote_customers")
    job = partial(risk_tables.start_customer_enrichment, customers=customers_df)
    enriched_df = risk_tables.enriched_table(
        spark, run_roughly(job, "auth_stream")
    ).read()
    assert_result("stream_customer_enrichment", enriched_df, tables)


def test_resend_filter_keeps_first_occurrence_with_original_payload(
    spark, tables, run_roughly
):
    output = run_roughly(
        forwarding.start_resend_filter, "session_stream", in_order=True
    )
    deduplicated_df = forwarding.forwarded_table(spark, output).read()
    assert_result("stream_drop_resends", deduplicated_df.drop("payload"), tables)
    source_rows = {(row.seq_no, row.payload) for row in tables.rows("session_stream")}
    assert set(collect_rows(deduplicated_df.select("seq_no", "payload"))) <= source_rows


def test_each_incident_triggers_one_notification(spark, tables, run_roughly):
    output = run_roughly(
        alert_suppression.start_alert_suppression, "session_stream", in_order=True
    )
    incidents_df = alert_suppression.incidents_table(spark, output).read()
    assert_result("stream_alert_suppression", incidents_df, tables)
    expected_df = incidents_df.select("account_number", "first_seq_no", "opened_at")
    notifications_df = alert_suppression.notifications_table(spark, output).read()
    assert Counter(collect_rows(notifications_df)) == Counter(collect_rows(expected_df))


def test_address_summary_respects_size_and_error_bounds(spark, tables, run_roughly):
    num_counters = 4
    job = partial(heavy_addresses.start_address_tracking, counters=num_counters)
    output = run_roughly(job, "auth_stream")
    summary = collect_rows(heavy_addresses.read_heavy_addresses(spark, output, share=0))
    exact_counts = Counter(
        r.address for r in by_hand.get_valid_auth_records(tables) if r.address
    )
    estimates = {address: estimate for address, estimate, _ in summary}
    assert len(summary) <= num_counters
    assert all(total == exact_counts.total() for *_, total in summary)
    for address, count in exact_counts.items():
        assert (
            0
            <= count - estimates.get(address, 0)
            <= exact_counts.total() / (num_counters + 1)
        )


def test_risk_job_partitions_by_processing_time_by_default(tables, run_roughly):
    started_at = dt.datetime.now(dt.UTC).replace(microsecond=0)
    output = run_roughly(risk_scoring.start_risk_scoring, "auth_stream")
    for file in list_data_files(output):
        (timestamp,) = {
            by_hand.parse_strict_json(line)["processingTimestamp"]
            for line in file.open("rt")
        }
        processed_at = dt.datetime.fromisoformat(timestamp)
        assert started_at <= processed_at <= dt.datetime.now(dt.UTC)
        assert file.match(f"{processed_at:year=%Y/month=%m/day=%d}/*.json")


@pytest.mark.parametrize(
    ("name", "start", "read", "table"),
    [
        (
            "message_table_insert",
            partial(message_tables.start_message_insert, clock="arrived_at"),
            message_tables.count_inserted,
            "message_stream",
        ),
        (
            "topic_echo_job",
            partial(topics.start_topic_echo, tag="MSG"),
            topics.read_echoed,
            "topic_messages",
        ),
    ],
    ids=["message_table_insert", "topic_echo_job"],
)
def test_stateless_jobs_resume_from_checkpoint(
    spark, tables, tmp_path, name, start, read, table
):
    rows = [vars(row) for row in tables.rows(table)]
    output = str(tmp_path / "output")
    for index, chunk in enumerate([rows[::2], rows[1::2], []]):
        write_rows(tmp_path / "in" / f"{index}.parquet", table, chunk)
        stream_df = stream_files(spark, str(tmp_path / "in"), SCHEMAS[table])
        start(
            stream_df, output, runner.StreamConfig(str(tmp_path / "progress"))
        ).awaitTermination()
    assert_result(name, read(spark, output), tables)


ORDERED_JOBS = {
    "stream_relay_job": (forwarding.start_relay, "message_stream"),
    "stream_drop_resends": (forwarding.start_resend_filter, "session_stream"),
    "stream_success_after_failures": (
        failure_streaks.start_streak_alerts,
        "auth_stream",
    ),
    "stream_alert_suppression": (
        alert_suppression.start_alert_suppression,
        "session_stream",
    ),
}


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_interleaved_files_replay_in_order_but_fail_live_job(
    spark, awkward_tables, tmp_path, name
):
    start_job, table = ORDERED_JOBS[name]
    table_dir = tmp_path / f"{table}.parquet"
    for shard, rows in group_by(
        awkward_tables.rows(table), lambda row: row.seq_no % 3
    ).items():
        write_rows(table_dir / f"{shard}.parquet", table, list(map(vars, rows)))
    assert_result(name, QUERIES[name](spark, str(tmp_path), batches=3), awkward_tables)

    stream_df = stream_files(spark, str(table_dir), SCHEMAS[table], files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        replay(start_job, stream_df)


def test_file_with_old_mtime_is_scored_once_and_log_level_is_respected(spark, tmp_path):
    config = runner.StreamConfig(f"{tmp_path}/progress")
    for index, age_days in enumerate([0, 30, 0]):
        file = tmp_path / "in" / f"{index}.parquet"
        write_rows(
            file,
            "auth_stream",
            make_stream_rows([f'{{"id":{index}}}', "", "{"], 3 * index),
        )
        os.utime(file, (0, file.stat().st_mtime - 86_400 * age_days))
        stream_df = stream_files(spark, f"{tmp_path}/in", SCHEMAS["auth_stream"])
        output = f"{tmp_path}/out"
        query = risk_scoring.start_risk_scoring(
            stream_df, output, config, log_level="ERROR"
        )
        query.awaitTermination()
    ids = [
        by_hand.parse_strict_json(line).get("id") for line in lines_in(tmp_path / "out")
    ]
    assert ids == [0, None, 1, None, 2, None]
    assert_rows(
        JobLog(spark, config.log).entries().select("kind"), [("malformed",)] * 3
    )
