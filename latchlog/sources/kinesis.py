"""Kinesis streaming source that fetches records with one task per shard.

Kinesis can't report a shard's latest position without returning its records, so a batch can't be
planned in advance and replayed exactly. Records are therefore ingested into a landing table in
batches, and each shard resumes after its last ingested sequence number. Jobs read that table.

The client is injected: ``connect`` returns an object that implements boto3's Kinesis client API.
"""

import datetime as dt
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import columns, expand_template
from latchlog.operators import ordered
from latchlog.session import configure, task_count
from latchlog.sinks.files import OrderedSink
from latchlog.sources.folders import LATEST, validate_start_position, stream_files
from latchlog.sources.shards import FETCHED_SCHEMA, ShardReader, ShardRequest
from latchlog.sources.tables import RECORD_STREAM
from latchlog.storage.folder import Folder
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import MergeTable, aggregate_by_key
from latchlog.storage.workspace import (
    materialize,
    create_scratch_workspace,
    scratch_scope,
)

BATCH_RECORDS = 1_000_000

_LANDED_SCHEMA = (
    f"{RECORD_STREAM}, shard_position bigint, sequence_no string, batch_no bigint"
)
_POSITION_SCHEMA = (
    "shard_id string, shard_position bigint, seq_no bigint, sequence_no string"
)
_RECORDS_PER_FILE = 100_000


class ShardConsumer:
    """Ingests a Kinesis stream into ``location``, at most ``batch_records`` records per batch.

    ``start`` applies only on the first run, and only to the shards listed at that time. Any other
    shard is read from its oldest record once its parent shards are fully consumed. Kinesis
    sequence numbers overflow ``seq_no``, so records are renumbered by arrival time, preserving
    the order within each shard. Set ``keep_numbers`` if the service's numbers fit in a bigint.
    """

    def __init__(
        self,
        spark: SparkSession,
        stream_name: str,
        connect: Callable[[], Any],
        location: str,
        start: str = LATEST,
        batch_records: int = BATCH_RECORDS,
        keep_numbers: bool = False,
    ):
        self.spark = configure(spark)
        self.batch_records = batch_records
        self.keep_numbers = keep_numbers
        self._reader = ShardReader(stream_name, connect)
        num_files = min(task_count(spark), 1 + batch_records // _RECORDS_PER_FILE)
        self._landed = OrderedSink(
            spark, f"{location}/records", _LANDED_SCHEMA, num_files, "batch_no"
        )
        latest_aggs = expand_template(
            "max_by({}, shard_position)", ["shard_position", "seq_no", "sequence_no"]
        )
        get_latest_positions = aggregate_by_key(["shard_id"], **latest_aggs)
        self._positions = MergeTable(
            spark, f"{location}/shards", _POSITION_SCHEMA, get_latest_positions
        )

        folder = Folder(spark, location)
        if not folder.exists("start.json"):
            shards_from_latest = (
                self._reader.shards()
                if validate_start_position(start) == LATEST
                else ()
            )
            now = dt.datetime.now(dt.UTC).isoformat()
            folder.write_note("start.json", dict.fromkeys(shards_from_latest, now))
        self._joined_at = folder.read_note("start.json")

    def records(self) -> DataFrame:
        """Stream the ingested records, including their 1-based ``shard_position``."""
        landed_df = stream_files(self.spark, self._landed.folder.uri, _LANDED_SCHEMA)
        return landed_df.drop("sequence_no", "batch_no")

    def drain(self) -> None:
        """Ingest batches until every listed shard is caught up."""
        pending_shards = self._reader.shards()
        while pending_shards:
            ready_shards = [
                shard
                for shard, parents in pending_shards.items()
                if not parents & pending_shards.keys()
            ]
            with scratch_scope():
                for shard in self._land(ready_shards[: self.batch_records]):
                    del pending_shards[shard]

    def follow(self, interval: str) -> StreamingQuery:
        """Start a query that drains the stream once per interval until stopped."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.foreachBatch(lambda batch_df, batch_id: self.drain())
        checkpoint = create_scratch_workspace(self.spark, "ticks").uri
        return writer.trigger(processingTime=interval).start(
            checkpointLocation=checkpoint
        )

    def _land(self, shards: list[str]) -> list[str]:
        """Ingest one batch from the given shards and return those that are caught up."""
        load_id = LoadId("consumer", self._positions.version().number)
        if self._landed.finish(load_id):
            self._advance(load_id)
            return []
        # Safe to collect: one row per shard.
        positions = {row.shard_id: row for row in self._positions.read().collect()}
        shard_limit = self.batch_records // len(shards)
        requests = [
            (
                ShardRequest(
                    shard,
                    shard_limit,
                    positions[shard].shard_position,
                    positions[shard].sequence_no,
                )
                if shard in positions
                else ShardRequest(shard, shard_limit, since=self._joined_at.get(shard))
            )
            for shard in shards
        ]
        tasks_df = self.spark.range(0, len(requests), 1, len(requests))
        fetched_df = materialize(
            tasks_df.mapInArrow(self._reader.fetching(requests), FETCHED_SCHEMA)
        )
        counts = dict(fetched_df.groupBy("shard_id").count().collect())
        if counts:
            last_seq_no = max((row.seq_no for row in positions.values()), default=0)
            self._landed.write(
                self._numbered(fetched_df, last_seq_no, load_id), load_id
            )
            self._advance(load_id)
        return [shard for shard in shards if counts.get(shard, 0) < shard_limit]

    def _numbered(
        self, fetched_df: DataFrame, last_seq_no: int, load_id: LoadId
    ) -> DataFrame:
        seq_no_expr = "bigint(sequence_no)"
        if not self.keep_numbers:
            order_by = ["shard_clock", "shard_id", "shard_position"]
            fetched_df = ordered.running(
                fetched_df, [], order_by, ahead=ordered.total("1")
            )
            seq_no_expr = f"{last_seq_no} + ahead + 1"
        numbered_df = fetched_df.withColumns(
            columns(seq_no=seq_no_expr, batch_no=str(load_id.number))
        )
        return numbered_df.drop("shard_clock", "ahead")

    def _advance(self, load_id: LoadId) -> None:
        """Update positions from the landing table, since a refetch after a restart may differ."""
        landed_df = self._landed.read_partitions([str(load_id.number)])
        self._positions.merge(landed_df.select(self._positions.read().columns), load_id)
