"""Jobs that consume broker topics: archive, echo, count and maintain the latest state per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import expand_template, to_aliased_columns
from latchlog.functions.text import decode_utf8, format_log_line
from latchlog.functions.time import HOURLY_PARTITION_FORMAT, format_timestamp, timestamp
from latchlog.operators.joins import lookup
from latchlog.sinks.files import MAX_FILE_BYTES, LineSink
from latchlog.sinks.log import CONSOLE, ConsoleSink, open_log
from latchlog.sources.archive import (
    HOURLY_COLUMNS,
    read_archive,
    restore_byte_order_marks,
)
from latchlog.sources.folders import LATEST, stream_messages
from latchlog.sources.tables import read_table
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import MergeTable, aggregate_by_key
from latchlog.storage.workspace import Workspace, materialize, create_scratch_workspace
from latchlog.streaming.replay import (
    ReplayInbox,
    replay_table,
    replay_table_in_batches,
    replay,
)
from latchlog.streaming.runner import WALL_CLOCK, StreamConfig, for_each_batch

LOG_TAG = "MSG"
ECHO_PREFIX = "Processed: "
PARTITION_KEY = ["topic", "partition_no"]
ECHO_SCHEMA = "topic string, partition_no int, offset_no bigint, line string"
CONSUMPTION_SCHEMA = "topic string, partition_no int, consumed bigint, value_bytes bigint, last_offset bigint"
KEYED_STATE_SCHEMA = (
    "topic string, partition_no int, msg_key binary, offset_no bigint, msg_value binary"
)


def start_topic_archive(
    messages: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    log: str | None = None,
    clock: str = WALL_CLOCK,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> StreamingQuery:
    """Archive non-null values as text, partitioned hourly by ``clock``, and echo them to ``log``.

    ``log`` is 'console' or a directory, by default under the checkpoint.
    """
    spark = messages.sparkSession
    is_backfill = clock != WALL_CLOCK
    size_options = dict(max_file_bytes=max_file_bytes, typical_line_bytes=256)
    archive_sink = LineSink(spark, output, many_folders=is_backfill, **size_options)
    log_sink = open_log(spark, log or progress.log)
    lines_df = messages.filter("msg_value IS NOT NULL").select(
        *to_aliased_columns(
            folder=format_timestamp(clock, HOURLY_PARTITION_FORMAT),
            value=decode_utf8("msg_value"),
        )
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        archive_sink.write(
            _repartition_by_folder(batch_df) if is_backfill else batch_df, load_id
        )
        log_sink.write(
            batch_df.select(
                *to_aliased_columns(value=format_log_line("value", LOG_TAG))
            ),
            load_id,
        )

    return for_each_batch(lines_df, progress, process_batch)


def _repartition_by_folder(lines_df: DataFrame) -> DataFrame:
    """Spread a backfill's hourly partitions across idle cores, salting the key to avoid skew."""
    cores = lines_df.sparkSession.sparkContext.defaultParallelism
    if 2 * lines_df.rdd.getNumPartitions() > cores:
        return lines_df
    return lines_df.repartition(cores, "folder", spark_partition_id())


def archive_recorded(workspace: Workspace, data_dir: str) -> str:
    """Archive all of ``topic_messages`` by producer timestamp and return the archive path."""
    start_topic_archive(
        replay_table(workspace.spark, data_dir, "topic_messages"),
        workspace.path("hourly"),
        StreamConfig(workspace.path("hourly-progress")),
        clock="produced_at",
    ).awaitTermination()
    return workspace.path("hourly")


def count_archived(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count the occurrences of each distinct line per hourly partition."""
    lines_df = restore_byte_order_marks(
        read_archive(spark, archive_path, HOURLY_COLUMNS)
    )
    return lines_df.groupBy("bucket", *to_aliased_columns(line="value")).agg(
        *to_aliased_columns(copies="count(*)")
    )


def topic_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topics as text in hourly partitions and count each distinct archived line."""
    return count_archived(
        spark,
        archive_recorded(create_scratch_workspace(spark, "topic-archive"), data_dir),
    )


def start_topic_echo(
    messages: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    prefix: str = ECHO_PREFIX,
    tag: str | None = None,
) -> StreamingQuery:
    """Echo non-null values to 'console', or to a directory as JSON lines that include the offset."""
    line_columns = to_aliased_columns(
        line=format_log_line(decode_utf8("msg_value"), tag, prefix)
    )
    lines_df = messages.filter("msg_value IS NOT NULL").select(
        *PARTITION_KEY, "offset_no", *line_columns
    )
    if output == CONSOLE:
        return for_each_batch(
            lines_df.selectExpr("line AS value"), progress, ConsoleSink().write
        )
    return progress.start(lines_df.writeStream.format("json").option("path", output))


def read_echoed(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ECHO_SCHEMA).json(output)


def topic_echo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Echo the topics to a log with a tag and a prefix to verify message delivery."""
    messages = replay_table(spark, data_dir, "topic_messages")
    return read_echoed(spark, replay(start_topic_echo, messages, tag=LOG_TAG))


def consumption_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of consumption metrics per topic partition."""
    sum_exprs = expand_template("sum({})", ["consumed", "value_bytes"])
    merge_fn = aggregate_by_key(
        PARTITION_KEY, **sum_exprs, last_offset="max(last_offset)"
    )
    return MergeTable(spark, output, CONSUMPTION_SCHEMA, merge_fn)


def start_consumption_tally(
    messages: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Count the messages and bytes read from each partition."""
    metric_columns = to_aliased_columns(
        consumed="1",
        value_bytes="coalesce(length(msg_value), 0)",
        last_offset="offset_no",
    )
    table = consumption_table(messages.sparkSession, output)
    return for_each_batch(
        messages.select(*PARTITION_KEY, *metric_columns), progress, table.merge
    )


def topic_consume_from_latest(
    spark: SparkSession,
    data_dir: str,
    joined_at: str = "2026-01-01 00:00:00",
    start: str = LATEST,
) -> DataFrame:
    """Consume topics from their latest offsets, stop, resume, and return consumption metrics.

    Each partition initially holds the messages produced before ``joined_at``. Half of the remaining
    offsets arrive after the consumer subscribes, and the rest while it is stopped.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    offset_aggs = to_aliased_columns(
        start_after=f"max(if(produced_at < {timestamp(joined_at)}, offset_no, NULL))",
        lowest="min(offset_no)",
        highest="max(offset_no)",
    )
    offset_bounds_df = materialize(messages.groupBy(*PARTITION_KEY).agg(*offset_aggs))
    delivery_expr = """CASE WHEN offset_no <= start_after THEN 0
        WHEN offset_no <= coalesce(start_after, lowest) / 2 + highest / 2 THEN 1 ELSE 2 END"""
    broker = ReplayInbox(
        lookup(messages, offset_bounds_df, PARTITION_KEY), delivery_expr
    )

    workspace = create_scratch_workspace(spark, "topic-consumer")
    stream_config = StreamConfig(workspace.path("progress"))
    broker.release(0)
    initial_stream = stream_messages(
        spark, broker.location, stream_config.checkpoint, start
    )
    broker.release(1)
    start_consumption_tally(
        initial_stream, workspace.path("tally"), stream_config
    ).awaitTermination()
    broker.release(2)
    resumed_stream = stream_messages(
        spark, broker.location, stream_config.checkpoint, start
    )
    start_consumption_tally(
        resumed_stream, workspace.path("tally"), stream_config
    ).awaitTermination()
    broker.close()

    return (
        offset_bounds_df.select(*PARTITION_KEY, "start_after")
        .join(
            consumption_table(spark, workspace.path("tally")).read(),
            PARTITION_KEY,
            "left",
        )
        .fillna(0, ["consumed", "value_bytes"])
    )


def keyed_state_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of each key's latest message. Tombstones are kept to suppress stale values."""
    merge_fn = aggregate_by_key(
        [*PARTITION_KEY, "msg_key"],
        offset_no="max(offset_no)",
        msg_value="max_by(msg_value, offset_no)",
    )
    return MergeTable(spark, output, KEYED_STATE_SCHEMA, merge_fn)


def start_keyed_state(
    messages: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Upsert messages by key, keeping the highest offset. A null value is a tombstone."""
    keyed_df = messages.filter("msg_key IS NOT NULL").select(
        *PARTITION_KEY, "msg_key", "offset_no", "msg_value"
    )
    return for_each_batch(
        keyed_df, progress, keyed_state_table(messages.sparkSession, output).merge
    )


def read_live_keys(spark: SparkSession, output: str) -> DataFrame:
    """Return the non-deleted keys, hex-encoded, with their decoded values."""
    live_df = keyed_state_table(spark, output).read().filter("msg_value IS NOT NULL")
    return live_df.selectExpr(
        *PARTITION_KEY,
        "lower(hex(msg_key)) AS key_hex",
        "offset_no",
        f"{decode_utf8('msg_value')} AS value_text",
    )


def topic_latest_per_key(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return the latest value per key after streaming the topics' updates and deletes.

    Keys are binary and scoped to a topic partition. Only null is a tombstone; empty values are kept.
    """
    messages = replay_table_in_batches(spark, data_dir, "topic_messages", batches)
    return read_live_keys(spark, replay(start_keyed_state, messages))
