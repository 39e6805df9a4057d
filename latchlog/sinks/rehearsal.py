"""A fake Kinesis service backed by a shared directory, for testing publishing jobs."""

import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_SCHEMA = pa.schema([("PartitionKey", pa.string()), ("Data", pa.binary())])
_RECORDS_PER_WRITE = 10_000


@dataclass(frozen=True)
class FileKinesisService:
    """Creates clients for a ``Publisher`` that store accepted records in ``location``.

    ``refuses`` is an optional predicate that selects records to reject, to simulate failures.
    """

    location: str
    refuses: Callable[[bytes], Any] | None = None
    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    def connect(self) -> "_FolderClient":
        return _FolderClient(self)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records stored by the service."""
        return spark.read.schema("PartitionKey string, Data binary").parquet(
            self.location
        )


def _as_uri(location: str) -> str:
    """Percent-encode an unescaped Hadoop URI for Arrow, leaving bare paths unchanged."""
    return location if location.startswith("/") else quote(location, safe=":/@")


class _FolderClient:
    """Writes a task's records to a single file, which a task retry overwrites."""

    def __init__(self, service: FileKinesisService):
        context = TaskContext.get()
        self.service = service
        self.shard = (
            f"shard-{context.stageId()}-{context.partitionId()}" if context else None
        )
        self.files, self.folder = FileSystem.from_uri(_as_uri(service.location))
        self.draft = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        self.writer: pq.ParquetWriter | None = None
        self.pending: list[dict] = []
        self.taken = 0

    def describe_stream_summary(self, **request: Any) -> dict:
        self.files.create_dir(self.folder)
        return {"StreamDescriptionSummary": {"StreamStatus": "ACTIVE", **request}}

    def put_records(self, **request: Any) -> dict:
        responses = [self._take(record) for record in request["Records"]]
        if len(self.pending) >= _RECORDS_PER_WRITE:
            self._flush()
        return {"Records": responses}

    def close(self) -> None:
        self._flush()
        self.writer.close()
        self.files.move(
            self.draft, f"{self.folder}/{self.service.run}-{self.shard}.parquet"
        )

    def _take(self, record: dict) -> dict:
        if self.service.refuses and self.service.refuses(record["Data"]):
            return {"ErrorCode": "REFUSED"}
        self.pending.append(record)
        self.taken += 1
        return {"ShardId": self.shard, "SequenceNumber": str(self.taken)}

    def _flush(self) -> None:
        self.writer = self.writer or pq.ParquetWriter(
            self.draft,
            _RECORD_SCHEMA,
            self.files,
            use_dictionary=False,
            write_statistics=False,
        )
        self.writer.write_table(pa.Table.from_pylist(self.pending, _RECORD_SCHEMA))
        self.pending = []
