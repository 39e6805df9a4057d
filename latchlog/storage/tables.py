"""Versioned tables with atomic commits and snapshot isolation for readers.

Spark writes every change to a new directory. A small numbered manifest then lists the directories
that make up the table, and creating that manifest is the commit. Readers therefore never see a
partial change, and an interrupted write leaves the previous version intact.
A table supports only one writer at a time.
"""

import datetime as dt
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.storage.folder import Folder
from latchlog.storage.frames import create_empty_df, write_parquet, write_table
from latchlog.storage.loads import LoadId
from latchlog.storage.workspace import Workspace

UNDATED = "undated"
_MAX_BUCKETS = 4096


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its directories by part name, and each writer's last load number."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A Parquet table with a declared schema whose contents are replaced atomically."""

    # Directories written by this run are deleted once unreferenced for this many versions.
    versions_kept = 10

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, location)
        self._known = TableVersion()
        self._recent: deque[TableVersion] = deque(maxlen=self.versions_kept)
        self._written: list[Workspace] = []

    def version(self) -> TableVersion:
        """Return the latest committed version, using exponential search to avoid a full listing."""
        version_no, step = self._known.number, 1
        while step:
            if self.folder.exists(_manifest_name(version_no + step)):
                version_no, step = version_no + step, step * 2
            else:
                step //= 2
        if version_no != self._known.number:
            self._known = TableVersion(
                **self.folder.read_note(_manifest_name(version_no))
            )
        return self._known

    def has(self, load_id: LoadId) -> bool:
        """Return whether a load has already been applied."""
        return self.version().loads.get(load_id.writer, -1) >= load_id.number

    def read(self) -> DataFrame:
        return self._scan(self.version().parts.values())

    def replace(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self.commit({"all": self._write(rows)}, load_id)

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest version, for cleanup after old runs."""
        referenced = _data_folders([self.version()])
        return [
            self.folder.path(name)
            for name in self.folder.find("data-*")
            if name not in referenced
        ]

    def new_data_folder(self) -> Workspace:
        """Allocate a directory for the next version's data files."""
        self._written.append(Workspace(self.spark, self.folder.uri, "data"))
        return self._written[-1]

    def commit(self, parts: dict[str, str], load_id: LoadId | None = None) -> None:
        """Commit a version made of ``parts``, whose paths are relative to the table root."""
        previous = self.version()
        loads = (
            {**previous.loads, load_id.writer: load_id.number}
            if load_id
            else previous.loads
        )
        version = TableVersion(previous.number + 1, parts, loads)
        self.folder.write_note(_manifest_name(version.number), asdict(version))
        self._known = version
        self._recent.append(version)
        referenced = _data_folders(self._recent)
        for expired in [
            folder for folder in self._written if folder.name not in referenced
        ]:
            expired.close()
            self._written.remove(expired)

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        name = f"{self.new_data_folder().name}/rows"
        write_parquet(rows, self.folder.path(name), *partition_by)
        return name

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [self.folder.path(name) for name in folders]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


@contextmanager
def new_edition(spark: SparkSession, location: str) -> Iterator[Folder]:
    """Yield a directory for a report or model, committed as the current snapshot on success."""
    table = VersionedTable(spark, location, schema="")
    folder = table.new_data_folder()
    yield folder
    table.commit({"all": folder.name})


def current_snapshot(spark: SparkSession, location: str) -> Folder:
    """Return the directory most recently committed by ``new_edition`` at ``location``."""
    table = VersionedTable(spark, location, schema="")
    if not table.version().number:
        raise FileNotFoundError(f"nothing has been published in {location}")
    return Folder(spark, table.folder.path(table.version().parts["all"]))


def publish(rows: DataFrame, location: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as a new snapshot and return a DataFrame that reads the written files."""
    with new_edition(rows.sparkSession, location) as folder:
        return write_table(rows, folder.path("rows"), *partition_by)


def aggregate_by_key(
    keys: Sequence[str], **agg_exprs: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``MergeTable`` combine function with one aggregate per non-key column."""
    return lambda rows: rows.groupBy(*keys).agg(*to_aliased_columns(**agg_exprs))


class MergeTable(VersionedTable):
    """A table that upserts loads using ``combine``, which merges rows with the same key.

    ``combine`` must be associative and commutative. A load is merged only with the table's small,
    recent parts, and a large part is compacted once a comparable amount of newer data has
    accumulated. The cost of a load therefore scales with its own size rather than the table's,
    and the number of parts a reader must combine grows only logarithmically.

    If ``looked_up_by`` is set, large parts are hash-bucketed by those columns, and ``read_keys``
    scans only the buckets of the requested keys.
    """

    always_merge_bytes = 32 << 20
    bucket_bytes = 32 << 20

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        looked_up_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, schema)
        self.combine = combine
        self.looked_up_by = looked_up_by

    def merge(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Merge ``rows`` into the table, unless this load has already been applied."""
        if load_id and self.has(load_id):
            return
        folders = list(self.version().parts.values())
        sizes = [self.folder.size(name) for name in folders]
        compact_from = 0
        while compact_from < len(sizes) and sizes[
            compact_from
        ] > self.always_merge_bytes + sum(sizes[compact_from + 1 :]):
            compact_from += 1
        if folders[compact_from:]:
            rows = rows.unionByName(self._scan(folders[compact_from:]))
        folders = [
            *folders[:compact_from],
            self._write_part(self.combine(rows), sum(sizes[compact_from:])),
        ]
        self.commit({str(index): name for index, name in enumerate(folders)}, load_id)

    def _write_part(self, rows: DataFrame, expected_bytes: int) -> str:
        num_buckets = min(expected_bytes // self.bucket_bytes, _MAX_BUCKETS)
        if num_buckets < 2 or not self.looked_up_by:
            return self._write(rows)
        bucketed_df = rows.withColumns(columns(bucket=self._bucket(num_buckets))).hint(
            "rebalance", "bucket"
        )
        name = self._write(bucketed_df, "bucket")
        self.folder.write_note(f"{name}/_buckets", num_buckets)
        return name

    def _bucket(self, num_buckets: int) -> str:
        return f"pmod(xxhash64({', '.join(self.looked_up_by)}), {num_buckets})"

    def _folders_with(self, keys: DataFrame, part: str) -> list[str]:
        if not self.folder.exists(f"{part}/_buckets"):
            return [part]
        bucket_ids_df = keys.selectExpr(
            self._bucket(self.folder.read_note(f"{part}/_buckets"))
        )
        bucket_paths = (
            f"{part}/bucket={bucket}"
            for (bucket,) in bucket_ids_df.distinct().collect()
        )
        return list(filter(self.folder.exists, bucket_paths))

    def read(self) -> DataFrame:
        folders = self.version().parts.values()
        df = self._scan(folders)
        return self.combine(df).select(df.columns) if len(folders) > 1 else df

    def is_empty(self) -> bool:
        """Return True if nothing has been merged yet."""
        return not self.version().parts

    def read_keys(self, keys: DataFrame, predicate: str = "true") -> DataFrame:
        """Return rows whose key columns match a row of ``keys``; ``predicate`` prunes the scan."""
        parts = self.version().parts.values()
        df = self._scan(
            name for part in parts for name in self._folders_with(keys, part)
        )
        df = df.filter(predicate)
        return self.combine(df.join(keys.distinct(), keys.columns, "left_semi"))


class DayPartitionedTable(VersionedTable):
    """A table with one partition per day, plus one for null dates, overwritten by partition."""

    def replace_days(
        self,
        rows: DataFrame,
        date_expr: str,
        start_date: dt.date | None = None,
        end_date: dt.date | None = None,
    ) -> None:
        """Overwrite the partitions from ``start_date`` to ``end_date``, inclusive, with ``rows``.

        ``date_expr`` is the SQL expression for a row's date. Other partitions are left unchanged.
        The undated partition is overwritten only when neither bound is set.
        """
        with_day_df = rows.withColumns(
            columns(day=f"coalesce(string({date_expr}), '{UNDATED}')")
        )
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        output_path = self._write(with_day_df.hint("rebalance", "day"), "day")
        new_parts = {
            name.rpartition("=")[2]: name
            for name in self.folder.find(f"{output_path}/day=*")
        }
        out_of_range = [
            day for day in new_parts if not _in_date_range(day, start_date, end_date)
        ]
        if out_of_range:
            raise ValueError(
                f"rows for {out_of_range} lie outside the days being replaced"
            )
        existing_parts = self.version().parts
        self.commit(
            {
                day: name
                for day, name in existing_parts.items()
                if not _in_date_range(day, start_date, end_date)
            }
            | new_parts
        )

    def read(
        self, start_date: dt.date | None = None, end_date: dt.date | None = None
    ) -> DataFrame:
        """Read an inclusive date range, scanning only the matching partitions."""
        parts = self.version().parts
        return self._scan(
            name
            for day, name in parts.items()
            if _in_date_range(day, start_date, end_date)
        )


def _manifest_name(version_no: int) -> str:
    return f"_versions/{version_no:012d}.json"


def _data_folders(versions: Iterable[TableVersion]) -> set[str]:
    return {
        name.partition("/")[0]
        for version in versions
        for name in version.parts.values()
    }


def _in_date_range(
    day: str, start_date: dt.date | None, end_date: dt.date | None
) -> bool:
    if start_date is None and end_date is None:
        return True
    return day != UNDATED and str(start_date or dt.date.min) <= day <= str(
        end_date or dt.date.max
    )
