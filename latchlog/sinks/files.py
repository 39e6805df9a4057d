"""Append-only file sinks that write each load exactly once.

Spark first writes a load to a hidden staging directory. A commit marker then records each file's
destination, and only after that are the files moved. Retrying a load completes any pending moves
without rewriting data. The result is a plain directory of committed files that any tool can read.
Spark's built-in file sink doesn't provide this, and can't name files or limit their size in bytes.
"""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    expr,
    format_string,
    monotonically_increasing_id,
)

from latchlog.functions.sql import literals, to_aliased_columns
from latchlog.operators.ordered import bucket_index_sql
from latchlog.session import task_count
from latchlog.storage.folder import Folder
from latchlog.storage.frames import create_empty_df, write_parquet
from latchlog.storage.loads import LoadId
from latchlog.storage.workspace import Workspace

MAX_FILE_BYTES = 128 << 20
_MAX_CONCURRENT_MOVES = 64


class AppendSink(ABC):
    """Base class implementing the staging and commit protocol for file sinks."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.folder.make()

    @abstractmethod
    def _stage(self, rows: DataFrame, staging: Workspace, stem: str) -> dict[str, str]:
        """Write the rows to ``staging`` and map each file's relative path to its destination."""

    def finish(self, load_id: LoadId) -> bool:
        """Return whether the load is committed, completing any interrupted file moves."""
        if not self.folder.exists(_commit_marker_name(load_id)):
            return False
        moves = self.folder.read_note(_commit_marker_name(load_id))
        self._publish(
            {src: dst for src, dst in moves.items() if self.folder.exists(src)}
        )
        return True

    def write(self, rows: DataFrame, load_id: LoadId) -> None:
        if self.finish(load_id):
            return
        staging = Workspace(self.spark, self.folder.uri, "_staging")
        staged = self._stage(
            rows, staging, stem=f"{load_id.number:06d}-{staging.name[-16:]}"
        )
        moves = {f"{staging.name}/{src}": dst for src, dst in staged.items()}
        self.folder.write_note(_commit_marker_name(load_id), moves)
        self._publish(moves)
        staging.close()

    def _publish(self, moves: dict[str, str]) -> None:
        with ThreadPoolExecutor(
            min(task_count(self.spark), _MAX_CONCURRENT_MOVES)
        ) as pool:
            list(
                pool.map(
                    self.folder.make, {dst.rpartition("/")[0] for dst in moves.values()}
                )
            )
            list(pool.map(self.folder.rename, moves.keys(), moves.values()))


def _commit_marker_name(load_id: LoadId) -> str:
    return f"_loads/{load_id.writer}-{load_id.number}"


class TableSink(AppendSink):
    """An append-only Parquet table, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: str | None = None,
    ):
        super().__init__(spark, location)
        self.schema = schema
        self.partition_by = [partition_by] if partition_by else []

    def _stage(self, rows: DataFrame, staging: Workspace, stem: str) -> dict[str, str]:
        write_parquet(rows, staging.path("rows"), *self.partition_by)
        names = staging.find("rows/*/part-*" if self.partition_by else "rows/part-*")
        return {name: name.removeprefix("rows/") for name in names}

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder.uri)

    def read_partitions(self, partition_values: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing the others."""
        names = (f"{self.partition_by[0]}={value}" for value in partition_values)
        paths = [self.folder.path(name) for name in names if self.folder.exists(name)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder.uri)
        return reader.parquet(*paths)


class OrderedSink(TableSink):
    """A table that a file stream reads in ``seq_no`` order, regardless of batch size.

    Each load is split into up to ``num_files`` range partitions of similar row count, unless
    ``cuts`` gives the first ``seq_no`` of each subsequent range. Files are published in order,
    with increasing modification times.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        num_files: int,
        partition_by: str | None = None,
        cuts: Sequence[int] = (),
    ):
        super().__init__(spark, location, schema, partition_by)
        self.files = num_files
        self.cuts = sorted(cuts)

    def _stage(self, rows: DataFrame, staging: Workspace, stem: str) -> dict[str, str]:
        moves = super()._stage(self._in_ranges(rows), staging, stem)
        return {src: moves[src] for src in _sort_by_write_order(moves)}

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        if not self.cuts:
            return rows.repartitionByRange(self.files, "seq_no")
        bucket_sql = bucket_index_sql(
            "seq_no", f"array({literals(self.cuts)})", len(self.cuts)
        )
        return rows.repartitionById(len(self.cuts) + 1, expr(bucket_sql))

    def _publish(self, moves: dict[str, str]) -> None:
        for src, dst in moves.items():
            time.sleep(0.001)
            self.folder.set_modified(src, time.time_ns() // 1_000_000)
            self.folder.move(src, dst)


def _sort_by_write_order(names: Iterable[str]) -> list[str]:
    """Sort by length, then name, since Spark's part numbers can exceed their zero padding."""
    return sorted(names, key=lambda name: (len(name), name))


class LineSink(AppendSink):
    """Writes size-limited UTF-8 text files named ``<prefix>-...<suffix>``.

    Rows have a ``value`` column, an optional relative output ``folder`` and an optional ``piece``
    key; different pieces never share a file. Each task writes its rows in order, without a
    shuffle. Values are never split across files, so only a single-value file can exceed the limit.

    Files roll over at a record count estimated from ``typical_line_bytes``. Once this produces
    an oversized file, that load and all later ones are split by byte count instead. Set
    ``many_folders`` if a task may write to more than a few directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "part",
        suffix: str = ".txt",
        max_file_bytes: int = MAX_FILE_BYTES,
        typical_line_bytes: int = 2048,
        many_folders: bool = False,
    ):
        super().__init__(spark, location)
        self.prefix, self.suffix = prefix, suffix
        self.max_file_bytes = max_file_bytes
        self.lines_per_file = max(max_file_bytes // typical_line_bytes, 1)
        self.many_folders = many_folders
        self._counts_bytes = False

    def _stage(self, rows: DataFrame, staging: Workspace, stem: str) -> dict[str, str]:
        piece_sql, folder_sql = (
            name if name in rows.columns else "''" for name in ("piece", "folder")
        )
        lines = rows.select(
            "value",
            *to_aliased_columns(
                target=f"concat(string({piece_sql}), '@', {folder_sql})"
            ),
        )
        if not self._counts_bytes:
            names = self._write(lines, staging, "by-lines", self.lines_per_file)
            if staging.size("by-lines") > self.max_file_bytes:
                self._counts_bytes = any(
                    staging.size(name) > self.max_file_bytes for name in names
                )
        if self._counts_bytes:
            file_number = format_string(
                "%09d-", _assign_file_numbers(self.max_file_bytes)
            )
            lines = lines.withColumn("target", concat(file_number, "target"))
            names = self._write(lines, staging, "by-bytes", lines_per_file=0)
        return {
            name: self._final_name(name, f"{stem}-{i:05d}")
            for i, name in enumerate(names)
        }

    def _write(
        self, lines: DataFrame, staging: Workspace, subdir: str, lines_per_file: int
    ) -> list[str]:
        if self.many_folders or self._counts_bytes:
            # With this many targets the writer does its own sort, which doesn't preserve row order.
            indexed_df = lines.withColumn("place", monotonically_increasing_id())
            lines = indexed_df.sortWithinPartitions("target", "place").drop("place")
        writer = lines.write.option("maxRecordsPerFile", lines_per_file)
        writer.partitionBy("target").text(
            staging.path(subdir), compression="none", lineSep="\n"
        )
        return _sort_by_write_order(staging.find(f"{subdir}/*/part-*"))

    def _final_name(self, staged_path: str, stem: str) -> str:
        folder = unquote(staged_path.split("/")[1]).partition("@")[2]
        name = f"{self.prefix}-{stem}{self.suffix}"
        return f"{folder}/{name}" if folder else name


def _assign_file_numbers(max_bytes: int) -> Column:
    """Assign each value a file number per task and target. Python gets sizes, not the values."""

    @arrow_udf("long")
    def file_number_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        open_files: dict[str, tuple[int, int]] = {}
        for targets, sizes in batches:
            file_numbers = np.empty(len(sizes), np.int64)
            by_target = sizes.to_pandas().groupby(targets.fill_null("").to_pandas())
            for target, indices in by_target.indices.items():
                file_no, used_bytes = open_files.get(target, (0, 0))
                while len(indices):
                    end_offsets = used_bytes + sizes.take(indices).to_numpy().cumsum()
                    # An empty file always accepts one value, even if it exceeds the limit.
                    num_rows = max(
                        np.searchsorted(end_offsets, max_bytes, "right"),
                        0 if used_bytes else 1,
                    )
                    file_numbers[indices[:num_rows]] = file_no
                    indices = indices[num_rows:]
                    file_no, used_bytes = (
                        (file_no + 1, 0) if len(indices) else (file_no, end_offsets[-1])
                    )
                open_files[target] = file_no, used_bytes
            yield pa.array(file_numbers)

    return file_number_udf("target", expr("coalesce(octet_length(value), 0) + 1L"))
