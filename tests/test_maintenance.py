"""Archives and stored tables can be maintained again and again. All lines here are made up."""

import datetime as dt
import json
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from latchlog.jobs import cleaning, daily_archive, erasure, history
from latchlog.jobs.compaction import CompactedArchive
from latchlog.operators.rules import Rule
from latchlog.registry import QUERIES
from latchlog.sinks.files import LineSink
from latchlog.sources.archive import UnprocessedFilesError
from latchlog.storage.frames import create_small_df
from latchlog.storage.tables import MergeTable, current_snapshot
from latchlog.storage.workspace import create_scratch_workspace
from latchlog.streaming.runner import StreamConfig
from tests import by_hand
from tests.expected import assert_result
from tests.support import (
    TableSet,
    assert_rows,
    list_data_files,
    lines_in,
    collect_records,
    collect_rows,
    count_spark_jobs,
    make_stream_rows,
)


def write_lines(root, name, lines):
    file = Path(str(root).removeprefix("file:")) / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_day_partition(root, day, lines, name="part.json"):
    write_lines(
        root, f"{dt.date.fromisoformat(day):year=%Y/month=%m/day=%d}/{name}", lines
    )


def get_file_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in list_data_files(folder)}


def test_date_range_scan_prunes_partitions(spark, tmp_path):
    for day in ("2025-12-30", "2025-12-31", "2026-01-01", "2026-12-31"):
        write_day_partition(
            tmp_path, day, ['{"riskLevel":"LOW","riskScore":5,"isFailedAuth":true}']
        )
    date_range = dt.date(2025, 12, 31), dt.date(2026, 1, 2)
    summary_df = daily_archive.summarize_days(spark, str(tmp_path), *date_range)
    assert len(summary_df.inputFiles()) == 2
    metrics = ("LOW", 1, 1, 5)
    assert_rows(
        summary_df, [("2025", "12", "31", *metrics), ("2026", "01", "01", *metrics)]
    )


def test_retention_deletes_only_expired_partitions_and_is_idempotent(spark):
    workspace = create_scratch_workspace(spark, "archive")
    for day in ("2026-01-01", "2026-01-02", "2026-01-09"):
        write_day_partition(workspace.uri, day, ["a", "b"])
    write_lines(workspace.uri, "year=2025/notes.txt", ["not a day's folder"])
    retained = {
        file: mtime
        for file, mtime in get_file_mtimes(workspace.uri).items()
        if file.parent.name != "day=01"
    }

    def run_retention():
        return daily_archive.expire_partitions(
            spark, workspace.uri, workspace.discard, 7, dt.date(2026, 1, 8)
        )

    unexpired = [
        (dt.date(2026, 1, 2), 6, False, 2, 2),
        (dt.date(2026, 1, 9), -1, False, 2, 2),
    ]
    assert_rows(run_retention(), [(dt.date(2026, 1, 1), 7, True, 2, 0), *unexpired])
    assert_rows(run_retention(), unexpired)
    assert get_file_mtimes(workspace.uri) == retained


def test_repartition_appends_late_records_to_event_day_and_is_idempotent(
    spark, tmp_path
):
    archive = str(tmp_path / "archive")
    output = str(tmp_path / "refiled")
    early, late = (
        json.dumps({"@timestamp": "2026-01-01T09:00:00.000Z", "n": n}) for n in (1, 2)
    )
    write_day_partition(
        archive, "2026-01-01", [early, early, '{"processingError":true}']
    )
    daily_archive.repartition_by_event_day(spark, archive, output)
    initial_mtimes = get_file_mtimes(output)
    write_day_partition(archive, "2026-01-03", [late])
    for _ in range(2):
        daily_archive.repartition_by_event_day(spark, archive, output)
    assert lines_in(f"{output}/event_day=2026-01-01") == [early, early, late]
    assert len(lines_in(f"{output}/event_day=unknown")) == 1
    assert get_file_mtimes(output).items() > initial_mtimes.items()


def test_repartition_runs_one_spark_job_per_output(spark, tmp_path, monkeypatch):
    late = json.dumps({"@timestamp": "2025-12-30T09:00:00.000Z"})
    payloads = [late, late, '{"@timestamp":null}', "{", "", None]
    tables = TableSet.write(tmp_path, auth_stream=make_stream_rows(payloads))
    queries, original_start = [], StreamConfig.start

    def start_spy(config, writer):
        queries.append(original_start(config, writer))
        return queries[-1]

    monkeypatch.setattr(StreamConfig, "start", start_spy)
    summary_df = daily_archive.archive_refile_by_event_day(spark, tables.dir)
    day = dt.date(2026, 1, 1)
    assert_rows(summary_df, [("2025-12-30", day, 2, 2), ("unknown", day, 2, None)])
    archive_and_log_jobs, repartition_jobs = (
        count_spark_jobs(spark, query) for query in queries
    )
    assert (archive_and_log_jobs, repartition_jobs) == (2, 1)


def test_compaction_validates_before_commit_and_ingests_each_file_once(
    spark, tmp_path, monkeypatch
):
    hourly = tmp_path / "hourly"
    daily = CompactedArchive(spark, str(tmp_path / "daily"), 2000)
    initial_lines = ["\ufeffmarked", "", "a\r", *["same"] * 900]
    late_lines = ["late", "z" * 3000]
    write_lines(hourly, "bucket=2026-01-01--00/a.txt", initial_lines)
    write_lines(hourly, "bucket=2026-01-02--00/a.txt", ["\ufeffalone"])

    def count_compacted_lines():
        return Counter(
            value for (value,) in collect_rows(daily.lines().select("value"))
        )

    daily.absorb(str(hourly))
    write_lines(hourly, "bucket=2026-01-01--07/b.txt", late_lines)
    with monkeypatch.context() as patch:
        original_write = LineSink.write
        patch.setattr(
            LineSink,
            "write",
            lambda sink, df, load: original_write(sink, df.limit(1), load),
        )
        with pytest.raises(StreamingQueryException, match="LinesLost"):
            daily.absorb(str(hourly))
    assert count_compacted_lines() == Counter([*initial_lines, "\ufeffalone"])

    for _ in range(2):
        daily.absorb(str(hourly))
    assert count_compacted_lines() == Counter(
        [*initial_lines, *late_lines, "\ufeffalone"]
    )
    file_stats = collect_rows(daily.lines().groupBy("file", "file_bytes").count())
    assert all(size <= 2000 or line_count == 1 for _, size, line_count in file_stats)


def test_backfill_rescores_only_requested_date_range(spark, awkward_tables, tmp_path):
    data_dir = awkward_tables.dir
    output = str(tmp_path)
    day = dt.date(2026, 1, 4)
    original_rows = collect_records(history.risk_backfill(spark, data_dir, output))
    backfilled_df = history.risk_backfill(
        spark, data_dir, output, day, day, [Rule("ALWAYS", "true", 1)]
    )
    expected = [
        (row.log_id, 1 if row.event_day == day else row.risk_score)
        for row in original_rows
    ]
    assert any(row.event_day == day for row in original_rows)
    assert_rows(backfilled_df.select("log_id", "risk_score"), expected)


def test_profile_merge_is_idempotent(spark, awkward_tables, tmp_path):
    for _ in range(2):
        profiles_df = history.user_risk_profile_merge(
            spark, awkward_tables.dir, str(tmp_path)
        )
    assert_result("user_risk_profile_merge", profiles_df, awkward_tables)


def test_each_record_is_parsed_or_quarantined_with_raw_payload(
    spark, awkward_tables, tmp_path
):
    cleaning.auth_validation_quarantine(
        spark, awkward_tables.dir, str(tmp_path / "checked")
    )
    snapshot = current_snapshot(spark, str(tmp_path / "checked"))
    clean_rows, quarantined_rows = (
        collect_records(spark.read.parquet(snapshot.path(f"rows/verdict={verdict}")))
        for verdict in ("clean", "quarantine")
    )
    payloads = {row.seq_no: row.payload for row in awkward_tables.rows("auth_stream")}
    assert sorted(row.seq_no for row in clean_rows + quarantined_rows) == sorted(
        payloads
    )
    assert all(
        row.problems and row.payload == payloads[row.seq_no] for row in quarantined_rows
    )
    for row in clean_rows:
        fields = by_hand.parse_leading_object(payloads[row.seq_no])
        assert (row.id, row.event_time) == (fields["id"], by_hand.event_time(fields))
        assert (row.error_msg_id, row.amount) == (
            fields["ErrorMsgId"],
            fields.get("amount"),
        )


def test_dead_letter_replay_recovers_records_or_preserves_raw_payload(
    spark, awkward_tables, tmp_path
):
    cleaning.dead_letter_replay(spark, awkward_tables.dir, str(tmp_path / "retried"))
    payloads = {row.seq_no: row.payload for row in awkward_tables.rows("auth_stream")}
    snapshot = current_snapshot(spark, str(tmp_path / "retried"))
    for row in collect_records(spark.read.parquet(snapshot.path("rows"))):
        if row.verdict == "quarantine":
            assert row.payload == payloads[row.seq_no]
            continue
        wrapper = by_hand.parse_strict_json(payloads[row.seq_no])
        source_record = (
            wrapper[row.element_no - 1]
            if row.outcome == "array"
            else json.loads(wrapper)
        )
        expected = source_record | {
            "auth_status": row.auth_status,
            "riskScore": row.risk_score,
        }
        assert json.loads(row.document).items() >= expected.items()


def test_file_with_old_mtime_is_compacted_and_repartitioned(spark, tmp_path):
    daily = CompactedArchive(spark, f"{tmp_path}/compacted")
    for name, age_seconds in (("new", 0), ("restored", 30 * 86_400)):
        write_lines(tmp_path, f"hourly/bucket=2026-01-01--00/{name}", [name])
        write_day_partition(tmp_path / "daily", "2026-01-01", [name], name)
        for file in tmp_path.rglob(name):
            os.utime(file, (0, file.stat().st_mtime - age_seconds))
        daily.absorb(f"{tmp_path}/hourly")
        daily_archive.repartition_by_event_day(
            spark, f"{tmp_path}/daily", f"{tmp_path}/refiled"
        )
    assert_rows(daily.lines().select("value"), [("new",), ("restored",)])
    assert lines_in(tmp_path / "refiled") == ["new", "restored"]


@pytest.mark.parametrize("job", ["compact", "refile"])
def test_file_modified_after_ingestion_raises_error(spark, tmp_path, job):
    archive = tmp_path / "old archive é"
    output = f"{tmp_path}/output"
    partition = (
        "bucket=2026-01-01--00" if job == "compact" else "year=2026/month=01/day=01"
    )

    def run_job():
        if job == "refile":
            daily_archive.repartition_by_event_day(spark, str(archive), output)
            return lines_in(output)
        daily = CompactedArchive(spark, output)
        daily.absorb(str(archive))
        return sorted(row.value for row in collect_records(daily.lines()))

    write_lines(archive, f"{partition}/a 100%.txt", ["first"])
    write_lines(archive, f"{partition}/empty.txt", [])
    assert run_job() == ["first"]

    write_lines(archive, f"{partition}/a 100%.txt", ["second"])
    with pytest.raises(UnprocessedFilesError, match="read: 1, as .*/a%20100"):
        run_job()
    (archive / partition / "a 100%.txt").rename(archive / partition / "b.txt")
    assert run_job() == ["first", "second"]


def test_compacting_late_lines_does_not_rewrite_full_files(spark, tmp_path):
    daily = CompactedArchive(spark, f"{tmp_path}/daily", 2000)
    file_sets = []
    for name, lines in (("a", ["full"] * 600), ("b", ["late"]), ("c", ["later"])):
        write_lines(tmp_path, f"hourly/bucket=2026-01-01--00/{name}", lines)
        daily.absorb(f"{tmp_path}/hourly")
        file_sets.append(set(daily.lines().inputFiles()))
    assert file_sets[0] < file_sets[2] and len(file_sets[2]) == len(file_sets[0]) + 1
    assert daily.lines().count() == 602


def test_incremental_profile_merge_matches_full_load_regardless_of_cutoffs(
    spark, awkward_tables, tmp_path
):
    subset = [vars(row) for row in awkward_tables.rows("auth_events")[::2]]
    initial_tables = TableSet.write(tmp_path / "earlier", auth_events=subset)
    output = f"{tmp_path}/profiles"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergeTable, "merge", lambda *args: 1 / 0)
        history.user_risk_profile_merge(spark, initial_tables.dir, output)
    history.user_risk_profile_merge(spark, initial_tables.dir, output, cuts=[])
    profiles_df = history.user_risk_profile_merge(
        spark, awkward_tables.dir, output, ["2026-01-05"]
    )
    assert_result("user_risk_profile_merge", profiles_df, awkward_tables)


@pytest.mark.parametrize(
    "name",
    [
        "auth_outcome_cube",
        "auth_validation_quarantine",
        "dead_letter_replay",
        "fraud_classifier",
        "session_path_surprise",
        "user_behaviour_clusters",
    ],
)
def test_rerun_publishes_new_snapshot(spark, awkward_tables, tmp_path, name):
    first_rows = collect_rows(QUERIES[name](spark, awkward_tables.dir, str(tmp_path)))
    first_snapshot = current_snapshot(spark, str(tmp_path))
    assert_rows(QUERIES[name](spark, awkward_tables.dir, str(tmp_path)), first_rows)
    assert (
        current_snapshot(spark, str(tmp_path)).uri != first_snapshot.uri
        and first_snapshot.exists()
    )


def test_interrupted_erasure_resumes_and_preserves_unmatched_lines(spark):
    workspace = create_scratch_workspace(spark, "archive")
    erased = [
        {"user_id": "007"},
        {"user_id": -42},
        {"message": "a\t007."},
        {"raw_record": "(x.y)"},
    ]
    erased += [{"rawPayload": "u-7 x"}]
    retained = [
        {"user_id": "0071"},
        {"note": "007"},
        {"message": ["007"]},
        {"user_id": 42.5},
    ]
    retained += [{"message": "xzy u-71 é"}] * 2
    timestamp_field = {"processingTimestamp": "2026-01-01T00:00:00Z"}
    erased, retained = (
        [json.dumps(fields | timestamp_field) for fields in records]
        for records in (erased, retained)
    )
    files = {
        "a b%.json": retained[:3] + erased + retained[3:],
        "b.json": erased,
        "c.json": retained,
    }
    files["d.json"] = retained + erased
    for name, lines in files.items():
        write_day_partition(workspace.uri, "2026-01-01", lines, name)
    unaffected = {
        file: mtime
        for file, mtime in get_file_mtimes(workspace.uri).items()
        if file.name == "c.json"
    }
    identifiers_df = create_small_df(
        spark, [("007",), ("42",), ("x.y",), ("u-7",)], "identifier string"
    )

    def discard_and_interrupt(location):
        workspace.discard(location)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        erasure.erase(workspace.uri, identifiers_df, discard_and_interrupt)
    assert_rows(
        erasure.erase(workspace.uri, identifiers_df, workspace.discard),
        [(dt.date(2026, 1, 1), 18, 0, 18)],
    )
    assert lines_in(workspace.uri) == retained * 3 and not workspace.has("_*")
    assert get_file_mtimes(workspace.uri).items() > unaffected.items()


def test_erasure_scans_archive_twice_and_affected_files_once_more(spark, monkeypatch):
    workspace = create_scratch_workspace(spark, "archive")
    original_read_lines = erasure.read_lines
    write_lines(
        workspace.uri,
        "affected.json",
        ['{"user_id":"7"}', '{"user_id":"u-8"}', '{"user_id":"9"}'],
    )
    write_lines(workspace.uri, "spared.json", ['{"user_id":"9"}'] * 10)
    lines_read = spark.sparkContext.accumulator(0)
    count_udf = udf(
        lambda line: lines_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_lines_spy(*args, **kwargs):
        return original_read_lines(*args, **kwargs).filter(count_udf("value"))

    monkeypatch.setattr(erasure, "read_lines", read_lines_spy)
    identifiers_df = create_small_df(spark, [("7",), ("u-8",)], "identifier string")
    assert_rows(
        erasure.erase(workspace.uri, identifiers_df, workspace.discard),
        [(None, 13, 2, 11)],
    )
    assert lines_read.value == 13 + 3 + 11


@pytest.mark.parametrize("worded", [[], ["u-7", "v-7", "x y"]])
def test_erasure_counts_lines_with_multiple_matches_once(spark, spread_out, worded):
    workspace = create_scratch_workspace(spark, "archive")
    erased = [{"user_id": "7", "account_number": 4242, "message": "u-7 v-7 4242"}] * 3
    retained = [
        {"user_id": "42", "account_number": "42"},
        {"message": "x", "rawPayload": "y"},
    ]
    retained += [{"user_id": None, "message": ""}, {}, {}]
    timestamp_field = {"processingTimestamp": "2026-01-01T00:00:00Z"}
    erased, retained = (
        [json.dumps(fields | timestamp_field) for fields in records]
        for records in (erased, retained)
    )
    undated = ["", "7", '{"user_id":"7"']
    write_lines(
        workspace.uri, "a.json", [*erased, *retained, '{"user_id":"7"}', *undated]
    )
    write_lines(
        workspace.uri, "b.json", [erased[0], erased[0].replace("01-01", "01-02")]
    )
    identifiers = [
        (identifier,) for identifier in ["7", "7", "4242", "", None, *worded]
    ]
    report_df = erasure.erase(
        workspace.uri,
        create_small_df(spark, identifiers, "identifier string"),
        workspace.discard,
    )
    expected = [
        (dt.date(2026, 1, 1), 9, 4, 5),
        (dt.date(2026, 1, 2), 1, 1, 0),
        (None, 4, 1, 3),
    ]
    assert_rows(report_df, expected)
    assert lines_in(workspace.uri) == retained + undated

    mtimes = get_file_mtimes(workspace.uri)
    report_df = erasure.erase(
        workspace.uri,
        create_small_df(spark, [], "identifier string"),
        workspace.discard,
    )
    assert_rows(report_df, [(dt.date(2026, 1, 1), 5, 0, 5), (None, 3, 0, 3)])
    assert get_file_mtimes(workspace.uri) == mtimes


@pytest.mark.parametrize(
    ("names", "runs", "staying"),
    [
        (["4242", "55555", "bob", "", None], {"4242", "14242"}, ["9:30 14242", "u-7"]),
        (["4242", "u-7"], {"4242", "14242", "9", "30", "7"}, ["9:30 14242", "bob"]),
    ],
)
def test_erasure_joins_only_tokens_long_enough_to_match(
    spark, monkeypatch, names, runs, staying
):
    workspace = create_scratch_workspace(spark, "archive")
    original_lookup = erasure.lookup
    joined_tokens = set()
    messages = ["9:30 4242", "9:30 14242", "u-7", "bob"]
    write_lines(
        workspace.uri,
        "a.json",
        [json.dumps({"message": message}) for message in messages],
    )

    def lookup_spy(df, table, on, *how):
        if on == ["run"]:
            joined_tokens.update(
                token for (token,) in collect_rows(df.select("run")) if token.isdigit()
            )
        return original_lookup(df, table, on, *how)

    monkeypatch.setattr(erasure, "lookup", lookup_spy)
    erasure.erase(
        workspace.uri,
        create_small_df(spark, list(zip(names)), "identifier string"),
        workspace.discard,
    )
    assert [json.loads(line)["message"] for line in lines_in(workspace.uri)] == staying
    assert joined_tokens == runs
