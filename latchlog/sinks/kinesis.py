"""Publish keyed records to a Kinesis stream from parallel tasks, with delivery receipts.

The client is injected: ``connect`` returns an object implementing the ``describe_stream_summary``,
``put_records`` and ``close`` methods of boto3's Kinesis client.
"""

import logging
import sys
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

DEFAULT_BATCH_SIZE, MAX_BATCH_SIZE = 25, 500
# Kinesis size limit for one PutRecords request, including partition keys and data.
MAX_CALL_BYTES = 5 << 20
DEFAULT_PARTITION_KEY = "default-partition"
RESPONSE_SCHEMA = "shard_id string, sequence_no string, error_code string"
_RESPONSE_KEYS = {
    "shard_id": "ShardId",
    "sequence_no": "SequenceNumber",
    "error_code": "ErrorCode",
}


class PublishResult(NamedTuple):
    """The stored delivery receipts and record counts of a publish run."""

    receipts: DataFrame
    attempted: int
    sent: int
    failed: int


@dataclass(frozen=True)
class Publisher:
    """Sends up to ``batch_size`` records per request. A dry run only writes the receipts.

    ``retry_pauses`` gives the backoff in seconds before each retry, for ordered delivery only.
    """

    stream_name: str
    connect: Callable[[], Any]
    batch_size: int = DEFAULT_BATCH_SIZE
    dry_run: bool = False
    retry_pauses: tuple[float, ...] = (0.1, 0.5, 2, 8)

    def __post_init__(self) -> None:
        if not 1 <= self.batch_size <= MAX_BATCH_SIZE:
            raise ValueError(f"the batch size must lie between 1 and {MAX_BATCH_SIZE}")

    def check_reachable(self) -> None:
        try:
            self.connect().describe_stream_summary(StreamName=self.stream_name)
        except Exception as exc:
            raise ConnectionError(
                f"stream {self.stream_name} is not reachable"
            ) from exc

    def sending(self, records: DataFrame, keep_order: bool = False) -> DataFrame:
        """Lazily send each row's ``data`` under its ``partition_key`` and return the receipts.

        Records are sent when the result is evaluated. A receipt has every input column except
        ``data``, plus the Kinesis response and ``accepted``. Rejected records and failed requests
        are logged without retrying or failing the run. Only a Spark task retry resends records.

        With ``keep_order``, a record is sent only after the previous one with the same key has
        been accepted. Rejected records are retried, and the task fails once retries are exhausted.
        """
        if not self.dry_run:
            self.check_reachable()
        passthrough_schema = records.drop("data").schema.toDDL()
        send = partial(self._send_partition, keep_order=keep_order)
        responses_df = records.mapInArrow(
            send, f"{passthrough_schema}, {RESPONSE_SCHEMA}"
        )
        return responses_df.selectExpr("*", "sequence_no IS NOT NULL AS accepted")

    def publish(self, records: DataFrame, receipts_path: str) -> PublishResult:
        """Send the records and write their delivery receipts to a new Parquet table."""
        observation = Observation()
        count_exprs = (
            "count(*) attempted",
            "count(sequence_no) sent",
            "count(error_code) failed",
        )
        df = self.sending(records).observe(observation, *map(expr, count_exprs))
        df.write.parquet(receipts_path)
        log.info("published to %s: %s", self.stream_name, observation.get)
        return PublishResult(
            df.sparkSession.read.schema(df.schema).parquet(receipts_path),
            **observation.get,
        )

    def _send_partition(
        self, batches: Iterator[pa.RecordBatch], keep_order: bool
    ) -> Iterator[pa.RecordBatch]:
        client = None if self.dry_run else self.connect()
        send = self._insist if keep_order else self._send
        for batch in batches:
            pairs = zip(
                batch["partition_key"].to_pylist(),
                batch["data"].to_pylist(),
                strict=True,
            )
            records = [{"PartitionKey": key, "Data": data} for key, data in pairs]
            responses = [{"ErrorCode": "NO_KEY"}] * len(records)
            for indices in self._calls(records, keep_order):
                results = send(client, [records[i] for i in indices])
                for i, response in zip(indices, results, strict=True):
                    responses[i] = response
            errors = [
                response["ErrorCode"]
                for response in responses
                if "ErrorCode" in response
            ]
            if errors:
                log.warning(
                    "%d sends to %s failed: %s",
                    len(errors),
                    self.stream_name,
                    set(errors),
                )
            receipts = batch.drop_columns(["data"])
            for name, key in _RESPONSE_KEYS.items():
                values = pa.array(
                    [response.get(key) for response in responses], pa.string()
                )
                receipts = receipts.append_column(name, values)
            yield receipts
        if client:
            client.close()

    def _calls(self, records: list[dict], keep_order: bool) -> Iterator[list[int]]:
        """Yield each request's record indices, skipping keyless records that would fail it.

        Kinesis preserves order across requests but not within one. With ``keep_order``, each
        key's first record is therefore sent in the first round, its second in the next, and so on.
        """
        round_by_key, pending = Counter(), []
        for i, record in enumerate(records):
            if key := record["PartitionKey"]:
                pending.append(
                    (
                        round_by_key[key],
                        i,
                        len(key.encode()) + len(record["Data"] or b""),
                    )
                )
                round_by_key[key] += keep_order
        indices, request_round, request_bytes = [], 0, 0
        for round_no, i, size in sorted(pending):
            is_full = (
                len(indices) == self.batch_size or request_bytes + size > MAX_CALL_BYTES
            )
            if indices and (is_full or round_no != request_round):
                yield indices
                indices, request_bytes = [], 0
            indices.append(i)
            request_round = round_no
            request_bytes = request_bytes + size
        if indices:
            yield indices

    def _send(self, client: Any, records: list[dict]) -> list[dict]:
        """Send one PutRecords request and return one response per record."""
        if not client:
            return [{}] * len(records)
        try:
            return client.put_records(StreamName=self.stream_name, Records=records)[
                "Records"
            ]
        except Exception as exc:
            return [{"ErrorCode": type(exc).__name__}] * len(records)

    def _insist(self, client: Any, records: list[dict]) -> list[dict]:
        """Like ``_send``, but retry failed records with backoff and raise if any still fail."""
        responses, pending = {}, range(len(records))
        for delay in (0, *self.retry_pauses):
            time.sleep(delay)
            responses.update(
                zip(pending, self._send(client, [records[i] for i in pending]))
            )
            pending = [i for i in pending if "ErrorCode" in responses[i]]
            if not pending:
                return list(responses.values())
        error_code = responses[pending[0]]["ErrorCode"]
        raise ConnectionError(
            f"stream {self.stream_name} keeps refusing a record: {error_code}"
        )
