"""Test helpers for reading and writing tables without Spark and for comparing results."""

import datetime as dt
import math
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_STREAM_SCHEMA = dict(
    seq_no=_LONG, shard_id=_TEXT, partition_key=_TEXT, arrived_at=_TIME, payload=_TEXT
)
TABLE_SCHEMAS = {
    "auth_stream": _STREAM_SCHEMA,
    "session_stream": _STREAM_SCHEMA,
    "message_stream": _STREAM_SCHEMA,
    "auth_events": dict(
        log_id=_TEXT,
        event_time=_TIME,
        **dict.fromkeys(["user_id", "event_type", "auth_status"], _TEXT),
        failed_attempts=_INT,
        error_msg_id=_INT,
        amount=pa.float64(),
        **dict.fromkeys(
            ["ip_address", "country", "app_url", "hostname", "jvm_id"], _TEXT
        ),
        **dict.fromkeys(["request_id", "auth_token"], _TEXT),
        session_ids=pa.list_(_TEXT),
        producer_meta=pa.struct(dict(sent_at=_TIME, record_no=_LONG, source=_TEXT)),
    ),
    "topic_messages": dict(
        offset_no=_LONG,
        topic=_TEXT,
        partition_no=_INT,
        produced_at=_TIME,
        msg_key=pa.binary(),
        msg_value=pa.binary(),
    ),
    "put_receipts": dict(
        **dict.fromkeys(["run_id", "record_no", "batch_no"], _LONG),
        sent_at=_TIME,
        shard_id=_TEXT,
        seq_no=_LONG,
        error_code=_TEXT,
    ),
    "remote_customers": dict(id=_LONG, data=_TEXT),
    "fraud_reviews": dict(
        review_id=_LONG, log_id=_TEXT, reviewed_at=_TIME, is_fraud=pa.bool_()
    ),
    "error_codes": dict(code=_LONG, detail=_TEXT),
}


def parse_utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def write_rows(path, table_name, rows):
    """Write dict rows to one Parquet file using the table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name])), path
    )


def make_stream_rows(payloads, first=0, arrived_at=parse_utc("2026-01-01 12:00")):
    return [
        dict(
            seq_no=seq_no,
            shard_id="s",
            partition_key="k",
            arrived_at=arrived_at,
            payload=payload,
        )
        for seq_no, payload in enumerate(payloads, first)
    ]


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name]))
    )


class TableSet:
    """A directory of Parquet tables."""

    def __init__(self, folder: Path):
        self.dir = str(folder)

    @classmethod
    def write(cls, folder, **tables):
        """Write every table in TABLE_SCHEMAS; tables that are not provided are written empty."""
        for name in TABLE_SCHEMAS:
            write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
        return cls(folder)

    def rows(self, name):
        table = pq.read_table(f"{self.dir}/{name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    def sql(self, statement):
        """Run a DuckDB query against the tables and return its column names and rows."""
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.dir}/{name}.parquet'"
                )
            result = connection.sql(statement)
            return result.columns, result.fetchall()


def collect_rows(df):
    """Collect a DataFrame as tuples, with timestamps in UTC regardless of the system time zone."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def collect_records(df):
    """Collect a DataFrame as objects with one attribute per column."""
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value


def _sort_key(row):
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b


def assert_rows(df, expected, schema=None):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    if schema:
        assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == schema
    actual_rows, expected_rows = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def list_data_files(folder):
    """List files recursively, skipping the "."- and "_"-prefixed paths that readers ignore."""
    root = Path(str(folder).removeprefix("file:"))
    files = (file for file in root.rglob("*") if file.is_file())
    return sorted(
        f for f in files if not any(p[0] in "._" for p in f.relative_to(root).parts)
    )


def lines_in(folder):
    contents = (file.read_bytes().decode() for file in list_data_files(folder))
    return [line for content in contents for line in content.split("\n")[:-1]]


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def count_spark_jobs(spark, query):
    """Return the number of Spark jobs a streaming query has run."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))
