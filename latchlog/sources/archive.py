"""Readers for the line-delimited archives written by the streaming jobs."""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.operators.joins import lookup
from latchlog.session import configure
from latchlog.sources.folders import ANY_FILE_AGE
from latchlog.storage.folder import Folder
from latchlog.storage.frames import create_empty_df

# Declare partition columns as strings so that month=01 isn't inferred as the integer 1.
DAILY_COLUMNS = "year string, month string, day string"
HOURLY_COLUMNS = "bucket string"

_FILE_METADATA = {
    "file": "_metadata.file_path",
    "file_bytes": "_metadata.file_size",
    "block_start": "_metadata.file_block_start",
}
_FILE_METADATA_COLUMNS = "file string, file_bytes bigint, block_start bigint"


class UnprocessedFilesError(RuntimeError):
    """Raised when an archive has unprocessed or modified files, which must be retained."""


def read_lines(
    spark: SparkSession,
    paths: list[str],
    folder_columns: str = "",
    root: str | None = None,
) -> DataFrame:
    """Read lines from files or directories as ``value``, with ``file`` and ``file_bytes`` metadata.

    ``folder_columns`` is the schema of the partition columns under ``root``. Lines are split on
    LF only.
    """
    schema = _line_schema(folder_columns)
    if not paths:
        return create_empty_df(spark, f"{schema}, {_FILE_METADATA_COLUMNS}")
    reader = (
        configure(spark)
        .read.schema(schema)
        .options(**({"basePath": root} if root else {}))
    )
    return reader.text(paths, lineSep="\n").withColumns(columns(**_FILE_METADATA))


def read_archive(spark: SparkSession, archive: str, folder_columns: str) -> DataFrame:
    """Like ``read_lines``, but read an entire archive, which may be empty."""
    paths = [archive] if Folder(spark, archive).has("*=*") else []
    return read_lines(spark, paths, folder_columns, archive)


def stream_lines(spark: SparkSession, archive: str, folder_columns: str) -> DataFrame:
    """Like ``read_lines``, but stream an archive's files as they arrive."""
    reader = configure(spark).readStream.schema(_line_schema(folder_columns))
    lines = reader.options(**ANY_FILE_AGE).text(archive, lineSep="\n")
    return lines.withColumns(columns(**_FILE_METADATA))


@contextmanager
def every_file_read(
    spark: SparkSession, archive: str, checkpoint: str
) -> Iterator[None]:
    """On exit, raise unless the job at ``checkpoint`` has processed every file listed on entry.

    A file stream tracks files by path, so it skips any that were overwritten or appended to. This
    compares paths and modification times with the source's metadata log, without reading data.
    To ingest such a file's new lines, write them to a new file and delete the old one.
    """
    # file:/a and file:///a refer to the same file.
    normalize_uri = "regexp_replace({}, '^([^/]*):/+', '$1:/')".format
    files_df = configure(spark).read.load(
        archive, "binaryFile", recursiveFileLookup=True
    )
    key_cols = to_aliased_columns(
        path=normalize_uri("_metadata.file_path"),
        timestamp="unix_millis(modificationTime)",
    )
    pending_df = files_df.filter("length > 0").select(*key_cols)
    yield
    source_log = Folder(spark, f"{checkpoint}/sources/0")
    if source_log.exists():
        processed_df = spark.read.schema("path string, timestamp bigint").json(
            source_log.uri
        )
        processed_df = processed_df.withColumns(columns(path=normalize_uri("path")))
        pending_df = pending_df.join(processed_df, ["path", "timestamp"], "left_anti")
    pending_count, example_path = pending_df.selectExpr("count(*)", "min(path)").first()
    if pending_count:
        raise UnprocessedFilesError(
            f"files unread or changed since they were read: {pending_count}, as {example_path}"
        )


def _line_schema(folder_columns: str) -> str:
    return ", ".join(filter(None, ["value string", folder_columns]))


def restore_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Restore the BOM (U+FEFF) that Spark's line reader strips from the start of a file.

    Affected files are detected by their size exceeding the total bytes read from them.
    """
    file_stats_df = lines.groupBy("file").agg(
        *to_aliased_columns(unread="max(file_bytes) - sum(octet_length(value) + 1)")
    )
    bom_files_df = file_stats_df.filter("unread > 0")
    if bom_files_df.isEmpty():
        return lines
    indexed_df = lines.withColumns(columns(number="monotonically_increasing_id()"))
    first_lines_df = (
        lookup(
            indexed_df.filter("block_start = 0"), bom_files_df, ["file"], "left_semi"
        )
        .groupBy(*(name for name in lines.columns if name != "value"))
        .agg(*to_aliased_columns(value="min_by(value, number)"))
        .select(lines.columns)
    )
    restored_df = first_lines_df.withColumns(
        columns(value="concat(string(x'EFBBBF'), value)")
    )
    return lines.exceptAll(first_lines_df).union(restored_df)


def list_daily_partitions(spark: SparkSession, archive: str) -> dict[dt.date, str]:
    """Return the paths of an archive's year=/month=/day= partitions, keyed by date."""
    folder = Folder(spark, archive)
    names = folder.find("year=[0-9][0-9][0-9][0-9]/month=[0-1][0-9]/day=[0-3][0-9]")
    path_format = "year=%Y/month=%m/day=%d"
    return {
        dt.datetime.strptime(name, path_format).date(): folder.path(name)
        for name in names
    }


def read_documents(
    spark: SparkSession,
    archive: str,
    schema: str,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Read JSON lines in an inclusive date range as typed rows, listing only those days' files."""
    paths = [
        path
        for day, path in list_daily_partitions(spark, archive).items()
        if start_date <= day <= end_date
    ]
    schema = f"{schema}, {DAILY_COLUMNS}"
    if not paths:
        return create_empty_df(spark, schema)
    reader = configure(spark).read.schema(schema).option("basePath", archive)
    return reader.json(paths, lineSep="\n")
