"""Test that replay task sizes stay bounded regardless of the input compression ratio."""

import json
from contextlib import contextmanager

import pytest

from latchlog.streaming import failure_streaks, forwarding, replay, runner
from tests.support import TableSet, assert_rows, collect_rows, make_stream_rows

TASK_BYTES = 50_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(replay, "BATCH_BYTES_PER_TASK", TASK_BYTES)


def make_padded_records(records):
    """Build synthetic stream rows, each padded with 1 KB of highly compressible text."""
    return make_stream_rows(
        json.dumps(record | {"message": "x" * 1000}) for record in records
    )


def test_cached_payload_bytes_per_task_stay_within_limit(spark, tmp_path, monkeypatch):
    tables = TableSet.write(
        tmp_path,
        session_stream=make_padded_records({"id": str(n % 250)} for n in range(300)),
    )
    sizes, original_cached = [], runner.cached

    @contextmanager
    def cached_spy(batch_df):
        with original_cached(batch_df):
            sizes_df = batch_df.selectExpr(
                "spark_partition_id() task", "octet_length(payload) size"
            )
            sizes.extend(
                size or 0
                for _, size in collect_rows(sizes_df.groupBy("task").sum("size"))
            )
            yield batch_df

    monkeypatch.setattr(runner, "cached", cached_spy)
    deduplicated_df = forwarding.stream_drop_resends(spark, tables.dir)
    assert_rows(
        deduplicated_df.select("seq_no", "record_id"), [(n, str(n)) for n in range(250)]
    )
    assert 0 < max(sizes) <= TASK_BYTES


def test_failure_streak_spans_size_bounded_ranges(spark, tmp_path, monkeypatch):
    statuses = ["FAILED"] * 299 + ["SUCCESS"]
    attempts = (
        dict(user_id="ann", auth_status=s, ip_address="192.0.2.1") for s in statuses
    )
    tables = TableSet.write(tmp_path, auth_stream=make_padded_records(attempts))
    sizes = []
    original_stream_files = replay.stream_files

    def stream_files_spy(spark, location, *args):
        ranges_df = spark.read.parquet(location)
        sizes_df = ranges_df.selectExpr(
            "input_file_name() file", "octet_length(payload) size"
        )
        sizes.extend(
            size for _, size in collect_rows(sizes_df.groupBy("file").sum("size"))
        )
        return original_stream_files(spark, location, *args)

    monkeypatch.setattr(replay, "stream_files", stream_files_spy)
    alerts_df = failure_streaks.stream_success_after_failures(spark, tables.dir)
    assert_rows(alerts_df, [(299, "ann", 299, 0, True)])
    assert 0 < max(sizes) <= TASK_BYTES


@pytest.fixture
def range_sizes(monkeypatch):
    """Collect the total payload size in bytes of each replayed file."""
    sizes = []
    original_stream_files = replay.stream_files

    def stream_files_spy(spark, location, *args):
        ranges_df = spark.read.parquet(location)
        sizes_df = ranges_df.selectExpr(
            "input_file_name() file", "octet_length(payload) size"
        )
        sizes.extend(
            size for _, size in collect_rows(sizes_df.groupBy("file").sum("size"))
        )
        return original_stream_files(spark, location, *args)

    monkeypatch.setattr(replay, "stream_files", stream_files_spy)
    return sizes


def make_failure_streak(lengths):
    """Build synthetic auth failures followed by one success, with the given message lengths."""
    statuses = ["FAILED"] * (len(lengths) - 1) + ["SUCCESS"]
    return make_stream_rows(
        json.dumps(
            dict(
                user_id="ann",
                auth_status=status,
                ip_address="192.0.2.1",
                message="x" * n,
            )
        )
        for status, n in zip(statuses, lengths, strict=True)
    )


def test_consecutive_large_payloads_are_split_across_ranges(
    spark, tmp_path, range_sizes
):
    tables = TableSet.write(
        tmp_path, auth_stream=make_failure_streak([0] * 500 + [5000] * 40 + [0] * 500)
    )
    alerts_df = failure_streaks.stream_success_after_failures(spark, tables.dir)
    assert_rows(alerts_df, [(1039, "ann", 1039, 0, True)])
    assert 0 < max(range_sizes) <= TASK_BYTES


@pytest.mark.parametrize("place", [0, 2, 4])
def test_single_large_payload_does_not_change_batch_count(
    spark, tmp_path, range_sizes, place
):
    lengths = [20_000 * (n == place) for n in range(5)]
    tables = TableSet.write(tmp_path, auth_stream=make_failure_streak(lengths))
    replay.replay_table_in_order(spark, tables.dir, "auth_stream", batches=4)
    assert len(range_sizes) == 4
