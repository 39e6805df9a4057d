"""Streaming sources that read Parquet files as they arrive in a directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import to_aliased_columns
from latchlog.operators.joins import lookup
from latchlog.session import configure, task_count
from latchlog.sources.tables import RECORD_STREAM, TOPIC_MESSAGES
from latchlog.storage.folder import Folder
from latchlog.storage.tables import VersionedTable

EARLIEST, LATEST = "earliest", "latest"
# By default, Spark's file source ignores a new file that is a week older than one it has seen.
ANY_FILE_AGE = {"maxFileAge": "100000d"}
BATCH_BYTES_PER_TASK = 128 << 20


def validate_start_position(start: str) -> str:
    if start not in (EARLIEST, LATEST):
        raise ValueError(
            f"the start position is {EARLIEST!r} or {LATEST!r}, not {start!r}"
        )
    return start


def stream_files(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files, oldest first, or a single file.

    Unless ``files_per_batch`` is set, a backlog is processed in micro-batches whose size scales
    with the cluster.
    """
    reader = configure(spark).readStream.schema(schema).options(**ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * task_count(spark)
        )
    if Folder(spark, location).is_file():
        # The file source rejects a file path, but accepts a glob that matches only that file.
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.parquet(location)


def stream_records(
    spark: SparkSession, location: str, checkpoint: str, start: str = EARLIEST
) -> DataFrame:
    """Stream records from a directory, starting at each shard's earliest or latest record."""
    stream_df = stream_files(spark, location, RECORD_STREAM)
    return _apply_start_position(
        stream_df, location, checkpoint, start, ["shard_id"], "seq_no"
    )


def stream_messages(
    spark: SparkSession, location: str, checkpoint: str, start: str = EARLIEST
) -> DataFrame:
    """Stream messages from a directory, starting at each partition's earliest or latest offset."""
    stream_df = stream_files(spark, location, TOPIC_MESSAGES)
    partition_cols = ["topic", "partition_no"]
    return _apply_start_position(
        stream_df, location, checkpoint, start, partition_cols, "offset_no"
    )


def _apply_start_position(
    stream_df: DataFrame,
    location: str,
    checkpoint: str,
    start: str,
    partition_cols: Sequence[str],
    offset_col: str,
) -> DataFrame:
    """Skip the data that existed on the first run, if that run started from ``latest``.

    The start position and offsets are saved with the checkpoint. A restart reuses them and
    ignores ``start``, so it never skips data that arrived while the job was down.
    """
    spark = stream_df.sparkSession
    state_folder = Folder(spark, f"{checkpoint}/start")
    if not state_folder.exists("choice.json"):
        state_folder.write_note("choice.json", validate_start_position(start))
    if state_folder.read_note("choice.json") == EARLIEST:
        return stream_df

    schema = f"{stream_df.select(*partition_cols).schema.toDDL()}, start_after bigint"
    offsets_table = VersionedTable(spark, state_folder.path("positions"), schema)
    if not offsets_table.version().number:
        backlog_df = spark.read.schema(stream_df.schema).parquet(location)
        offsets_table.replace(
            backlog_df.groupBy(*partition_cols).agg(
                *to_aliased_columns(start_after=f"max({offset_col})")
            )
        )
    joined_df = lookup(stream_df, offsets_table.read(), partition_cols)
    return joined_df.filter(
        f"start_after IS NULL OR {offset_col} > start_after"
    ).select(stream_df.columns)
