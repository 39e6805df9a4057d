"""The calls with which a task reads one shard of a Kinesis stream."""

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Tasks then carry this module's code, and executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A shard's clock is its latest arrival time so far, since arrival times can go back.
FETCHED_SCHEMA = (
    "shard_id string, partition_key string, arrived_at timestamp, payload string,"
    " shard_position bigint, sequence_no string, shard_clock timestamp"
)
# The service allows five reads per shard and second, each of at most so many records.
_READ_PAUSE_SECONDS = 0.2
_MOST_PAGE_RECORDS = 10_000
_TIME = pa.timestamp("us", "UTC")


def aws_client(region: str | None = None) -> Any:
    """A client with the credentials, and by default the region, of where it runs."""
    try:
        import boto3
    except ImportError as missing:
        raise RuntimeError(
            "install boto3 on all machines, or supply your own client"
        ) from missing
    return boto3.client("kinesis", region_name=region)


class ShardRequest(NamedTuple):
    """Up to ``count`` records: ``after`` a sequence number, ``since`` a time, or the oldest."""

    shard_id: str
    count: int
    read_before: int = 0
    after: str | None = None
    since: str | None = None

    def start(self) -> dict:
        if self.after is not None:
            return dict(
                ShardIteratorType="AFTER_SEQUENCE_NUMBER",
                StartingSequenceNumber=self.after,
            )
        if self.since is not None:
            since = dt.datetime.fromisoformat(self.since)
            return dict(ShardIteratorType="AT_TIMESTAMP", Timestamp=since)
        return dict(ShardIteratorType="TRIM_HORIZON")


@dataclass(frozen=True)
class ShardReader:
    stream_name: str
    connect: Callable[[], Any]

    def shards(self) -> dict[str, set[str]]:
        """Every listed shard, with those that it was split or merged from."""
        client = self.connect()
        request = {"StreamName": self.stream_name}
        shards = {}
        while request:
            page = client.list_shards(**request)
            for shard in page["Shards"]:
                parents = {
                    shard.get("ParentShardId"),
                    shard.get("AdjacentParentShardId"),
                }
                shards[shard["ShardId"]] = parents - {None}
            request = (
                {"NextToken": page["NextToken"]} if page.get("NextToken") else None
            )
        return shards

    def fetching(self, requests: Sequence[ShardRequest]) -> Callable:
        """A function for ``mapInArrow`` that serves the requests whose numbers it is given."""

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number in batch[0].to_pylist():
                    yield from self._fetch(requests[number])

        return fetch

    def _fetch(self, request: ShardRequest) -> Iterator[pa.RecordBatch]:
        position, clock = request.read_before, []
        for records in self._pages(request):
            times = [record["ApproximateArrivalTimestamp"] for record in records]
            clock = list(accumulate(clock[-1:] + times, max))[-len(times) :]
            yield pa.record_batch(
                {
                    "shard_id": pa.repeat(request.shard_id, len(records)),
                    "partition_key": pa.array(
                        [r["PartitionKey"] for r in records], pa.string()
                    ),
                    "arrived_at": pa.array(times, _TIME),
                    "payload": pa.array(
                        [_decode_utf8(r["Data"]) for r in records], pa.string()
                    ),
                    "shard_position": pa.array(
                        range(position + 1, position + 1 + len(records))
                    ),
                    "sequence_no": pa.array(
                        [r["SequenceNumber"] for r in records], pa.string()
                    ),
                    "shard_clock": pa.array(clock, _TIME),
                }
            )
            position += len(records)

    def _pages(self, request: ShardRequest) -> Iterator[list[dict]]:
        client, wanted = self.connect(), request.count
        shard = dict(StreamName=self.stream_name, ShardId=request.shard_id)
        cursor = client.get_shard_iterator(**shard, **request.start())["ShardIterator"]
        while True:
            page = client.get_records(
                ShardIterator=cursor, Limit=min(wanted, _MOST_PAGE_RECORDS)
            )
            records = page["Records"]
            cursor = page.get("NextShardIterator")
            if records:
                yield records
            wanted -= len(records)
            if not wanted or not cursor or not (records or page["MillisBehindLatest"]):
                return
            time.sleep(_READ_PAUSE_SECONDS)


def _decode_utf8(data: bytes | None) -> str | None:
    return None if data is None else data.decode("utf-8", "replace")
