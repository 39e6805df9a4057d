"""Tests for sinks, mutable tables and scratch space, including retries and partial failures."""

import datetime as dt
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from latchlog.session import configure, overridden
from latchlog.sinks.files import LineSink
from latchlog.storage import workspace
from latchlog.storage.folder import Folder
from latchlog.storage.frames import create_small_df
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import (
    DayPartitionedTable,
    MergeTable,
    VersionedTable,
    aggregate_by_key,
)
from tests.support import assert_rows, list_data_files, lines_in

COUNTS_SCHEMA = "key string, total bigint"


def create_counts_table(spark, location):
    return MergeTable(
        spark,
        str(location),
        COUNTS_SCHEMA,
        aggregate_by_key(["key"], total="sum(total)"),
    )


def test_only_single_line_files_can_exceed_size_limit(spark, tmp_path):
    values = ["\ufeffmarked", "", "x" * 5000, "y" * 700]
    values += [f"é{number}\r" * (number % 40) for number in range(99)]
    df = create_small_df(
        spark, [(value, "a=1/b c") for value in values], "value string, folder string"
    )
    sink = LineSink(spark, str(tmp_path), "logs", ".json", 1000, typical_line_bytes=10)
    sink.write(df, LoadId("once"))
    assert Counter(lines_in(tmp_path)) == Counter(values)
    for file in list_data_files(tmp_path):
        assert file.match("a=1/b c/logs-*.json")
        assert 0 < file.stat().st_size <= 1000 or file.read_bytes().count(b"\n") == 1


@pytest.mark.parametrize("batch_rows", ["1", "7", "1000"])
def test_files_split_on_record_boundaries_and_preserve_order(
    spark, tmp_path, batch_rows
):
    rng = random.Random(1)
    values = [
        f"{99 - n} failed\n  at {'f' * rng.choice([9, 200, 480, 1500])}"
        for n in range(60)
    ]
    folders = rng.choices("ab", k=len(values))
    df = create_small_df(
        spark, list(zip(values, folders)), "value string, folder string"
    ).coalesce(1)
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        sink = LineSink(
            spark, str(tmp_path), max_file_bytes=1000, typical_line_bytes=10
        )
        sink.write(df, LoadId("once"))
    for folder in "ab":
        expected = []
        for line in (
            f"{value}\n"
            for value, row_folder in zip(values, folders)
            if row_folder == folder
        ):
            fits = expected and len(expected[-1] + line) <= 1000
            expected.append(expected.pop() + line if fits else line)
        assert [
            file.read_text() for file in list_data_files(tmp_path / folder)
        ] == expected


def test_failed_load_commits_nothing_and_retries_are_idempotent(spark, tmp_path):
    sink = LineSink(spark, str(tmp_path))
    numbers_df = spark.range(0, 30, 1, 3)
    with pytest.raises(Exception, match="unlucky"):
        sink.write(
            numbers_df.selectExpr("if(id = 29, raise_error('unlucky'), 'x') value"),
            LoadId("a"),
        )
    assert not list_data_files(tmp_path)
    for _ in range(2):
        sink.write(numbers_df.selectExpr("string(id) AS value"), LoadId("a"))
    assert sorted(map(int, lines_in(tmp_path))) == list(range(30))


def test_task_retry_does_not_duplicate_lines(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the machine is gone")

    df = spark.range(0, 50_000, 1, 2).selectExpr("string(id) AS value")
    LineSink(spark, str(tmp_path)).write(
        df.mapInArrow(fail_first_attempt, df.schema), LoadId("a")
    )
    assert sorted(map(int, lines_in(tmp_path))) == list(range(50_000))


def test_merge_is_idempotent_per_load_and_does_not_rewrite_large_parts(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    table.always_merge_bytes = 0
    table.merge(
        spark.range(20_000).selectExpr("string(id) AS key", "1 AS total"),
        LoadId("w", 0),
    )
    large_part = table.version().parts["0"]
    for batch_id in (1, 1, 2, 3, 0, 4, 5):
        table.merge(
            create_small_df(spark, [("7", 10), ("new", 1)], COUNTS_SCHEMA),
            LoadId("w", batch_id),
        )

    reopened = create_counts_table(spark, tmp_path)
    assert reopened.version().parts["0"] == large_part
    assert 1 < len(reopened.version().parts) < 6
    assert_rows(reopened.read().filter("total > 1"), [("7", 51), ("new", 5)])
    assert_rows(
        reopened.read_keys(create_small_df(spark, [("7",), ("7",)], "key string")),
        [("7", 51)],
    )


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    table = MergeTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        aggregate_by_key(["key"], total="sum(total)"),
        ["key"],
    )
    table.bucket_bytes = 10_000
    for _ in range(2):
        table.merge(spark.range(20_000).selectExpr("string(id) AS key", "1 AS total"))
    result_df = table.read_keys(
        create_small_df(spark, [("7",), ("absent",)], "key string")
    )
    assert_rows(result_df, [("7", 2)])
    assert len(result_df.inputFiles()) <= 2 < len(table.read().inputFiles())
    assert table.read().filter("total = 2").count() == 20_000


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    table.merge(create_small_df(spark, [("a", 1)], COUNTS_SCHEMA), LoadId("first"))
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(3).selectExpr("'a' AS key", "1 div id AS total"),
            LoadId("second"),
        )
    assert_rows(create_counts_table(spark, tmp_path).read(), [("a", 1)])
    assert not table.has(LoadId("second"))


def test_cleanup_deletes_old_versions_from_current_run_only(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    (previous_run_dir,) = tmp_path.glob("data-*")
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for _ in range(table.versions_kept + 3):
        table.commit({"all": table.new_data_folder().name})
    assert len(list(tmp_path.glob("data-*"))) == table.versions_kept + 1
    assert f"file:{previous_run_dir}" in table.unused_folders()


def test_replace_days_preserves_other_partitions_and_null_dates(spark, tmp_path):
    day1, day2, day3 = (dt.date(2026, 1, day) for day in (1, 2, 3))
    schema = "date date, note string"
    table = DayPartitionedTable(spark, str(tmp_path), schema)
    initial_df = create_small_df(
        spark, [(day, "old") for day in (day1, day2, day3, None)], schema
    )
    table.replace_days(initial_df, "date")
    table.replace_days(
        create_small_df(spark, [(day2, "new")], schema), "date", day2, day3
    )
    assert_rows(table.read(), [(day1, "old"), (day2, "new"), (None, "old")])
    assert len(table.read(day2, day2).inputFiles()) == 1
    with pytest.raises(ValueError, match="outside"):
        table.replace_days(initial_df, "date", day2, day3)


def test_metadata_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("commit.json", "first")
    with pytest.raises(FileExistsError):
        folder.write_note("commit.json", "second")
    assert folder.read_note("commit.json") == "first"


def test_workspace_rejects_deletes_outside_its_root(spark, tmp_path):
    scratch_workspace = workspace.Workspace(spark, str(tmp_path), "work")
    for outside_path in (
        str(tmp_path),
        f"{scratch_workspace.uri}/..",
        f"{scratch_workspace.uri}-sibling",
    ):
        with pytest.raises(PermissionError):
            scratch_workspace.discard(outside_path)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope():
        (file_uri,) = workspace.materialize(spark.range(0, 1, 1, 1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_shared_directory_does_not_fall_back_to_local_path_on_cluster(
    spark, monkeypatch
):
    settings = {"spark.sql.warehouse.dir": "/data/warehouse"}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, *default: settings.get(key)
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_directory(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    assert workspace.shared_directory(spark) == "file:/data/warehouse/latchlog-scratch"


def test_configure_preserves_user_tuning_but_forces_utc(spark):
    user_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": "2",
        "spark.sql.session.timeZone": "Japan",
    }
    with overridden(spark, user_conf):
        assert [configure(spark).conf.get(key) for key in user_conf] == ["2", "UTC"]
