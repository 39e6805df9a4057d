"""Compact the raw archive's many small hourly files into a few large files per day."""

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, literal, to_aliased_columns
from latchlog.session import task_count
from latchlog.sinks.files import MAX_FILE_BYTES, LineSink
from latchlog.sources.archive import (
    HOURLY_COLUMNS,
    every_file_read,
    read_lines,
    stream_lines,
    restore_byte_order_marks,
)
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import VersionedTable
from latchlog.storage.workspace import create_scratch_workspace
from latchlog.streaming.runner import StreamConfig, for_each_batch
from latchlog.streaming.topics import archive_recorded


class LinesLost(RuntimeError):
    """The compacted files' totals don't match the input. No files have been replaced."""


@dataclass(frozen=True)
class _DayStats:
    """Line count, total file size and total size of the lines as read, for one day."""

    lines: int
    stored_bytes: int
    read_bytes: int = field(compare=False)


class CompactedArchive:
    """A text archive partitioned by day and loaded from an archive partitioned by hour."""

    def __init__(
        self, spark: SparkSession, location: str, max_file_bytes: int = MAX_FILE_BYTES
    ):
        self.spark = spark
        self.max_file_bytes = max_file_bytes
        self._table = VersionedTable(spark, location, "value string")

    def absorb(self, hourly_archive: str) -> None:
        """Compact new hourly files with the same days' small files and commit atomically.

        The hourly archive is read as a file stream, so later runs never reprocess a file. Once
        this returns, the archive's owner may delete the files that existed when it started.
        Raises ``UnprocessedFilesError`` if any of them has changed since it was ingested.
        """
        new_lines = stream_lines(self.spark, hourly_archive, HOURLY_COLUMNS)
        lines_with_day = new_lines.selectExpr(
            "* EXCEPT (bucket)", "substring(bucket, 1, 10) AS day"
        )
        stream_config = StreamConfig(self._table.folder.path("_progress"))
        with every_file_read(self.spark, hourly_archive, stream_config.checkpoint):
            for_each_batch(
                lines_with_day, stream_config, self._absorb_lines
            ).awaitTermination()

    def lines(self) -> DataFrame:
        """Return all lines with their ``day``, source ``file`` and its size in ``file_bytes``."""
        return restore_byte_order_marks(self._read(self._table.version().parts))

    def summary(self) -> DataFrame:
        """Return line, byte and file counts per day, computed from the data files."""
        aggregates = to_aliased_columns(
            line_count="sum(lines)",
            total_bytes="sum(file_bytes)",
            file_count="count(*)",
            largest_file_bytes="max(file_bytes)",
        )
        file_stats = _aggregate_by_file(self._read(self._table.version().parts))
        return file_stats.groupBy(*to_aliased_columns(archive_day="date(day)")).agg(
            *aggregates
        )

    def _absorb_lines(self, new_lines: DataFrame, load_id: LoadId) -> None:
        if self._table.has(load_id):
            return
        files = self._table.version().parts
        affected_days = (
            {day for (day,) in new_lines.select("day").distinct().collect()}
            if files
            else ()
        )
        small_files = {
            label: name
            for label, name in files.items()
            if label.partition("/")[0] in affected_days
            and 4 * self._table.folder.size(name) < self.max_file_bytes
        }
        lines = new_lines.unionByName(self._read(small_files))
        day_stats = _collect_day_stats(lines)
        if not day_stats:
            return
        if any(stats.read_bytes < stats.stored_bytes for stats in day_stats.values()):
            lines = restore_byte_order_marks(lines)
        compacted_files = self._rewrite(lines, day_stats)
        if _collect_day_stats(self._read(compacted_files)) != day_stats:
            raise LinesLost(
                f"the rewritten days in {self._table.folder.uri} have other totals"
            )
        unchanged_files = {
            label: name for label, name in files.items() if label not in small_files
        }
        self._table.commit(unchanged_files | compacted_files, load_id)

    def _rewrite(
        self, lines: DataFrame, day_stats: dict[str, _DayStats]
    ) -> dict[str, str]:
        """Distribute each day's lines evenly across files of about half the maximum size."""
        files_per_day = {
            day: math.ceil(2 * stats.stored_bytes / self.max_file_bytes)
            for day, stats in day_stats.items()
        }
        map_entries = ", ".join(
            f"{literal(day)}, {count}" for day, count in files_per_day.items()
        )
        # Hash the row ID rather than the content, so heavily duplicated lines don't cause skew.
        bucket_expr = (
            f"pmod(xxhash64(monotonically_increasing_id()), map({map_entries})[day])"
        )
        bucketed = lines.select(
            "value", *to_aliased_columns(folder="day", piece=bucket_expr)
        )
        num_partitions = max(sum(files_per_day.values()), task_count(self.spark))

        output_folder = self._table.new_data_folder()
        max_bytes = self.max_file_bytes
        sink = LineSink(
            self.spark,
            output_folder.uri,
            max_file_bytes=max_bytes,
            typical_line_bytes=1,
        )
        sink.write(
            bucketed.repartition(num_partitions, "folder", "piece"),
            LoadId("compaction"),
        )
        return {
            label: f"{output_folder.name}/{label}"
            for label in output_folder.find("*/part-*")
        }

    def _read(self, files: dict[str, str]) -> DataFrame:
        lines = read_lines(
            self.spark, [self._table.folder.path(name) for name in files.values()]
        )
        return lines.withColumns(
            columns(day="substring(substring_index(file, '/', -2), 1, 10)")
        )


def _aggregate_by_file(lines: DataFrame) -> DataFrame:
    aggregates = to_aliased_columns(
        lines="count(*)", read_bytes="sum(octet_length(value) + 1)"
    )
    return lines.groupBy("day", "file", "file_bytes").agg(*aggregates)


def _collect_day_stats(lines: DataFrame) -> dict[str, _DayStats]:
    daily_totals = (
        _aggregate_by_file(lines)
        .groupBy("day")
        .sum("lines", "file_bytes", "read_bytes")
    )
    return {day: _DayStats(*totals) for day, *totals in daily_totals.collect()}


def archive_compaction(
    spark: SparkSession, data_dir: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Write the hourly topic archive, replace it with compacted daily files and summarise them."""
    workspace = create_scratch_workspace(spark, "compaction")
    hourly_archive = archive_recorded(workspace, data_dir)
    daily_archive = CompactedArchive(spark, workspace.path("daily"), max_file_bytes)
    daily_archive.absorb(hourly_archive)
    workspace.discard(hourly_archive)
    return daily_archive.summary()
