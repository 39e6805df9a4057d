"""Replay recorded data through a streaming job to test it or rebuild its output."""

import math
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import columns
from latchlog.sinks.files import OrderedSink
from latchlog.sources.folders import BATCH_BYTES_PER_TASK, stream_files
from latchlog.sources.tables import SCHEMAS, read_table, table_path
from latchlog.storage.folder import Folder
from latchlog.storage.frames import write_parquet
from latchlog.storage.loads import LoadId
from latchlog.storage.workspace import create_scratch_workspace
from latchlog.streaming.runner import StreamConfig

# When cores would be idle, split a batch into ranges this many times smaller than the task limit.
_EARLY_SPREAD = 8
_SAMPLES_PER_RANGE = 256


def replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream an input table, for jobs that do not depend on row order."""
    return stream_files(spark, table_path(data_dir, table), SCHEMAS[table])


def replay_table_in_order(
    spark: SparkSession, data_dir: str, table: str, batches: int = 2
) -> DataFrame:
    """Stream a table in at least ``batches`` micro-batches ordered by seq_no, like a live feed.

    Source files may be partitioned arbitrarily, so they are first rewritten by seq_no range. Ranges
    are sized by decoded row bytes, since that is what a task shuffles and caches. A batch reads at
    most one range per core, so a larger input produces more batches rather than larger tasks.
    """
    source_df = read_table(spark, data_dir, table)
    row_sizes_df = source_df.selectExpr(
        "seq_no", f"{_estimate_row_bytes(source_df)} AS bytes"
    )
    total_bytes = row_sizes_df.selectExpr("sum(bytes)").first()[0] or 0
    cores = spark.sparkContext.defaultParallelism
    batches = max(math.ceil(total_bytes / (cores * BATCH_BYTES_PER_TASK)), batches)
    files_per_batch = min(
        total_bytes // (batches * (BATCH_BYTES_PER_TASK // _EARLY_SPREAD)) + 1, cores
    )
    location = create_scratch_workspace(spark, "replay").path(table)
    boundaries = _balanced_range_boundaries(
        row_sizes_df, total_bytes, batches * files_per_batch
    )
    ordered_sink = OrderedSink(
        spark, location, SCHEMAS[table], len(boundaries) + 1, cuts=boundaries
    )
    ordered_sink.write(source_df, LoadId("replay"))
    return stream_files(spark, location, SCHEMAS[table], files_per_batch)


def _estimate_row_bytes(rows: DataFrame) -> str:
    """Return SQL that estimates a row's in-memory size, which can far exceed its size on disk."""
    variable_width_columns = (
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    )
    size_exprs = [
        f"{8 * len(rows.columns)}L",
        *map("zeroifnull(octet_length({}))".format, variable_width_columns),
    ]
    return " + ".join(size_exprs)


def _balanced_range_boundaries(
    row_sizes_df: DataFrame, size: int, num_ranges: int
) -> list[int]:
    """Return seq_no boundaries that split ``size`` total bytes into roughly equal ranges.

    Sampling is weighted by ``bytes``, so runs of large rows get more boundaries.
    """
    bytes_per_sample = size // (num_ranges * _SAMPLES_PER_RANGE) + 1
    sample_df = row_sizes_df.filter(
        f"seq_no IS NOT NULL AND pmod(xxhash64(seq_no), {bytes_per_sample}) < bytes"
    )
    sample = sample_df.toArrow().sort_by("seq_no")
    weights = np.maximum(sample["bytes"].to_numpy(), bytes_per_sample)
    num_ranges = min(num_ranges, len(sample))
    range_ids = np.arange(1, num_ranges)
    start_indices = np.searchsorted(
        weights.cumsum() - weights / 2, range_ids / num_ranges * weights.sum()
    )
    # Avoid empty ranges when a single row is larger than several ranges combined.
    start_indices = (
        np.maximum.accumulate(
            np.clip(start_indices - range_ids, 0, len(sample) - num_ranges)
        )
        + range_ids
    )
    return np.unique(sample["seq_no"].to_numpy()[start_indices]).tolist()


def replay_table_in_batches(
    spark: SparkSession, data_dir: str, table: str, batches: int
) -> DataFrame:
    """Stream a table in several micro-batches, first copying it into more files if needed."""
    location = table_path(data_dir, table)
    source_df = read_table(spark, data_dir, table)
    if len(source_df.inputFiles()) < batches:
        location = create_scratch_workspace(spark, "replay").path(table)
        write_parquet(
            source_df,
            location,
            maxRecordsPerFile=math.ceil(source_df.count() / batches),
        )
        source_df = spark.read.schema(source_df.schema).parquet(location)
    files_per_batch = math.ceil(len(source_df.inputFiles()) / batches)
    return stream_files(spark, location, SCHEMAS[table], files_per_batch)


def replay(
    start: Callable[..., StreamingQuery], *streams: DataFrame, **job_options: Any
) -> str:
    """Run a job until all available input is processed and return its scratch output path."""
    workspace = create_scratch_workspace(streams[0].sparkSession, "job")
    output = workspace.path("output")
    start(
        *streams, output, StreamConfig(workspace.path("progress")), **job_options
    ).awaitTermination()
    return output


class ReplayInbox:
    """An input directory that receives recorded rows one numbered delivery at a time."""

    def __init__(self, rows: DataFrame, delivery: str):
        self._work = create_scratch_workspace(rows.sparkSession, "inbox")
        self._work.make("arrived")
        self.location = self._work.path("arrived")
        staged_df = rows.withColumns(columns(delivery=delivery))
        write_parquet(staged_df, self._work.path("held"), "delivery")

    def release(self, number: int) -> None:
        """Move one delivery's staged files into the input directory."""
        for staged_path in self._work.find(f"held/delivery={number}/part-*"):
            self._work.move(
                staged_path, f"arrived/{number}-{staged_path.rpartition('/')[2]}"
            )

    def close(self) -> None:
        self._work.close()
