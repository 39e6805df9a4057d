"""Streaming SQL over a typed table defined on a stream of JSON records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from latchlog.functions.sql import to_aliased_columns
from latchlog.functions.time import SQL_MILLIS
from latchlog.operators.message_feed import DECLARED_LATENESS_MS, parse_messages
from latchlog.streaming.replay import replay_table, replay
from latchlog.streaming.runner import WALL_CLOCK, StreamConfig

INPUT_TABLE = "input_messages"
INPUT_SCHEMA = "seq_no bigint, message string, event_time timestamp"
OUTPUT_SCHEMA = "message string, processed_time timestamp"


def register_message_view(
    records: DataFrame, view_name: str = INPUT_TABLE, clock: str = WALL_CLOCK
) -> None:
    """Register a streaming view (seq_no, message, event_time, clock) for SQL queries.

    The view has a five-second watermark on event_time. This only affects stateful queries, such
    as windowed aggregations; a plain SELECT still returns late rows.
    """
    messages = parse_messages(records).select(
        "seq_no", "message", "event_time", *to_aliased_columns(clock=clock)
    )
    watermark_delay = f"{DECLARED_LATENESS_MS} milliseconds"
    messages.withWatermark("event_time", watermark_delay).createOrReplaceTempView(
        view_name
    )


class JsonTable:
    """A typed table backed by JSON files, with explicit nulls and millisecond timestamps."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema)

    def start_insert(self, select_sql: str, progress: StreamConfig) -> StreamingQuery:
        """Continuously insert the results of a SQL query over streaming views, exactly once."""
        writer = self.spark.sql(select_sql).to(self.schema).writeStream.format("json")
        return progress.start(
            writer.options(
                path=self.location, timestampFormat=SQL_MILLIS, ignoreNullFields=False
            )
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).json(
            self.location, timestampFormat=SQL_MILLIS
        )


def start_message_query(
    records: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    sql: str = f"SELECT seq_no, message, event_time FROM {INPUT_TABLE}",
) -> StreamingQuery:
    """Run a streaming SQL query over the message table, appending the results as Parquet."""
    register_message_view(records)
    writer = records.sparkSession.sql(sql).writeStream
    return progress.start(writer.format("parquet").option("path", output))


def message_table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of a streaming query over the typed message table, including late rows."""
    output = replay(
        start_message_query, replay_table(spark, data_dir, "message_stream")
    )
    return spark.read.schema(INPUT_SCHEMA).parquet(output)


def start_message_insert(
    records: DataFrame, output: str, progress: StreamConfig, *, clock: str = WALL_CLOCK
) -> StreamingQuery:
    """Stream rows from the message table into the JSON table (message, processed_time)."""
    register_message_view(records, clock=clock)
    select_sql = f"SELECT message, clock AS processed_time FROM {INPUT_TABLE}"
    return JsonTable(records.sparkSession, output, OUTPUT_SCHEMA).start_insert(
        select_sql, progress
    )


def count_inserted(spark: SparkSession, output: str) -> DataFrame:
    """Count the occurrences of each distinct row in the output table."""
    inserted = JsonTable(spark, output, OUTPUT_SCHEMA).read()
    return inserted.groupBy("message", "processed_time").agg(
        *to_aliased_columns(copies="count(*)")
    )


def message_table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages with their processing time to a JSON table and count each distinct row."""
    records = replay_table(spark, data_dir, "message_stream")
    return count_inserted(
        spark, replay(start_message_insert, records, clock="arrived_at")
    )
