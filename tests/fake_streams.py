"""Fake clients that simulate a record stream service. No real service or data is used."""

import datetime as dt
import json
import time
from dataclasses import dataclass
from pathlib import Path

PAGE_SIZE = 2


@dataclass
class FileShardClient:
    """Fake client that reads shards from JSON Lines files and paginates like the real service.

    A shard named NAME.x is a child shard split from the parent shard NAME.
    """

    folder: Path

    def add(self, shard_id, *payloads, seconds_late=0):
        arrival_ms = int((time.time() - seconds_late) * 1000)
        with (self.folder / shard_id).open("a") as file:
            file.writelines(
                f"{json.dumps([arrival_ms, payload.hex()])}\n" for payload in payloads
            )
        time.sleep(0.01)

    def connect(self):
        return self

    def list_shards(self, **request):
        shards = sorted(self.folder.glob("shard*"))
        start = int(request.get("NextToken", 0))
        entries = [
            dict(ShardId=s.name, ParentShardId=s.stem if s.suffix else None)
            for s in shards
        ]
        page = {"Shards": entries[start : start + PAGE_SIZE]}
        return page | (
            {"NextToken": str(start + PAGE_SIZE)} if shards[start + PAGE_SIZE :] else {}
        )

    def get_shard_iterator(self, **request):
        records = self._records(request["ShardId"])
        offset = 0
        if request["ShardIteratorType"] == "AT_TIMESTAMP":
            offset = sum(
                r["ApproximateArrivalTimestamp"] < request["Timestamp"] for r in records
            )
        if request["ShardIteratorType"] == "AFTER_SEQUENCE_NUMBER":
            offset = sum(
                r["SequenceNumber"] <= request["StartingSequenceNumber"]
                for r in records
            )
        return {"ShardIterator": (request["ShardId"], offset)}

    def get_records(self, **request):
        shard_id, offset = request["ShardIterator"]
        page = self._records(shard_id)[
            offset : offset + min(PAGE_SIZE, request["Limit"])
        ]
        next_iterator = shard_id, offset + len(page)
        return dict(Records=page, NextShardIterator=next_iterator, MillisBehindLatest=0)

    def _records(self, shard_id):
        entries = map(json.loads, (self.folder / shard_id).read_text().splitlines())
        return [
            dict(
                ApproximateArrivalTimestamp=dt.datetime.fromtimestamp(
                    arrival_ms / 1000, dt.UTC
                ),
                SequenceNumber=str(10**55 + 7 * index),
                PartitionKey="key",
                Data=bytes.fromhex(data),
            )
            for index, (arrival_ms, data) in enumerate(entries)
        ]


class BatchSizeClient:
    """Fake client that accepts records and reports the batch size as each record's ShardId."""

    def describe_stream_summary(self, **request):
        if request["StreamName"] == "missing":
            raise LookupError("no such stream")

    def put_records(self, **request):
        records = request["Records"]
        if any(b"poison" in record["Data"] for record in records):
            raise TimeoutError
        return {
            "Records": [{"ShardId": str(len(records)), "SequenceNumber": "1"}]
            * len(records)
        }

    def close(self):
        pass


@dataclass
class FlakyClient:
    """Appends each batch to a file in reverse and throttles "b" the first `refusals` times."""

    file: Path
    refusals: int

    def connect(self):
        return self

    def describe_stream_summary(self, **request):
        pass

    def put_records(self, **request):
        return {
            "Records": [self._take(record) for record in request["Records"][::-1]][::-1]
        }

    def _take(self, record):
        if record["Data"] == b"b" and self.refusals:
            self.refusals -= 1
            return {"ErrorCode": "THROTTLED"}
        with self.file.open("ab") as file:
            file.write(record["Data"])
        return {"ShardId": "shard", "SequenceNumber": "1"}

    def close(self):
        pass


def create_shard_client(region):
    """Create a fake client for the CLI, using `region` as the shard directory."""
    return FileShardClient(Path(region))
