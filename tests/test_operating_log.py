"""Test that the main jobs count and log each batch in one pass. All payloads are synthetic."""

import logging

import pytest
from pyspark.errors import StreamingQueryException

from latchlog.sinks.log import CONSOLE, JobLog
from latchlog.sources.folders import stream_files
from latchlog.sources.tables import RECORD_STREAM
from latchlog.streaming.risk_scoring import start_risk_scoring
from latchlog.streaming.runner import StreamConfig
from latchlog.streaming.session_alerts import start_session_alerts
from tests.support import assert_rows, count_spark_jobs, make_stream_rows, write_rows

JOBS = {"auth": start_risk_scoring, "session": start_session_alerts}
PAYLOADS = ['{"id":"1"}', '{"id":"1"}', None, "", " ", "{", "[]"]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a feed's job on payloads and returns the Spark job count."""

    def run_job(feed, payloads, log=f"{tmp_path}/log", **kwargs):
        write_rows(
            tmp_path / "in/0.parquet", f"{feed}_stream", make_stream_rows(payloads)
        )
        stream_df = stream_files(spark, f"{tmp_path}/in", RECORD_STREAM)
        config = StreamConfig(f"{tmp_path}/progress")
        query = JOBS[feed](stream_df, f"{tmp_path}/out", config, log=log, **kwargs)
        query.awaitTermination()
        return count_spark_jobs(spark, query)

    return run_job


@pytest.fixture
def written(spark, tmp_path):
    return JobLog(spark, f"{tmp_path}/log")


@pytest.mark.parametrize(
    ("feed", "counts"), [("auth", (7, 3, 0, 2)), ("session", (7, 3, 1, 1))]
)
def test_batch_is_scanned_once_for_archive_and_once_for_log(run, written, feed, counts):
    job_count = run(feed, PAYLOADS, log_level="ERROR")
    assert_rows(written.batch_counts(), [(feed, 0, *counts)])
    assert written.entries().count() == 1
    assert job_count == 2


@pytest.mark.parametrize("feed", JOBS)
@pytest.mark.parametrize("payloads", [[], ["{}"]])
def test_batch_without_log_entries_reports_counts(run, written, feed, payloads):
    run(feed, payloads, log_level="ERROR")
    assert_rows(written.batch_counts(), [(feed, 0, len(payloads), 0, 0, 0)])


def test_restart_after_partial_log_write_records_entries_and_counts_once(run, written):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(JobLog, "report", lambda *args: 1 / 0)
        with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
            run("auth", PAYLOADS)
    run("auth", PAYLOADS)
    assert_rows(written.batch_counts(), [("auth", 0, 7, 3, 0, 2)])
    assert_rows(written.entries().select("seq_no"), zip(range(2, 7)))


def test_console_log_reports_batch_counts(run, caplog):
    with caplog.at_level(logging.INFO, "latchlog.sinks.log"):
        run("session", PAYLOADS, log=CONSOLE)
    counts = dict(received=7, blank=3, dropped=1, envelopes=1)
    assert f"session batch 0: {counts}" in caplog.messages
