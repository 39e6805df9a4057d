"""Start streaming queries that write micro-batches to the library's sinks and tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from latchlog.session import configure, overridden
from latchlog.storage.folder import Folder
from latchlog.storage.loads import LoadId
from latchlog.storage.workspace import cached, scratch_scope

# In a streaming query this is the batch timestamp, which is stable across retries.
WALL_CLOCK = "current_timestamp()"


class OutOfOrder(RuntimeError):
    """Raised when an order-dependent job receives a seq_no at or below its high-water mark."""


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    With an ``interval`` such as '60 seconds' the job runs until stopped. Without one it processes
    all available data and then terminates.
    """

    checkpoint: str
    interval: str | None = None

    def state(self, name: str) -> str:
        """Return the path of an internal state table under the checkpoint directory."""
        return f"{self.checkpoint}/tables/{name}"

    @property
    def log(self) -> str:
        """The job's default log directory."""
        return f"{self.checkpoint}/log"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    stream: DataFrame,
    progress: StreamConfig,
    batch_handler: Callable[[DataFrame, LoadId], None],
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch with a load ID that is stable across retries.

    The handler runs with adaptive query execution, which Spark disables for stateful streams. Any
    scratch space it uses is cleaned up when the batch ends.
    """
    checkpoint_dir = Folder(configure(stream.sparkSession), progress.checkpoint)
    may_be_stateful_retry = mode != "append" and checkpoint_dir.exists("offsets")

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_stateful_retry
        if may_be_stateful_retry:
            # State is committed only if the batch is fully read, even if every sink already has it.
            batch_df.count()
            may_be_stateful_retry = False
        # The query ID has the same lifetime as the checkpoint, and therefore as its batch IDs.
        load_id = LoadId(checkpoint_dir.read_note("metadata")["id"], batch_id)
        aqe_conf = {"spark.sql.adaptive.enabled": "true"}
        with overridden(batch_df.sparkSession, aqe_conf), scratch_scope():
            batch_handler(batch_df, load_id)

    return progress.start(stream.writeStream.outputMode(mode).foreachBatch(run_batch))


def for_each_batch_in_order(
    stream: DataFrame,
    progress: StreamConfig,
    batch_handler: Callable[[DataFrame, LoadId], None],
    mode: str = "append",
) -> StreamingQuery:
    """Like ``for_each_batch``, but cache each batch and require ``seq_no`` to increase across them.

    An out-of-order batch raises ``OutOfOrder`` before any of its rows are written.
    """
    high_water_marks = Folder(stream.sparkSession, progress.state("high-water-marks"))

    def validate_and_process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        previous_file = f"{load_id.number - 1}.json"
        current_file = f"{load_id.number}.json"
        previous_max = (
            high_water_marks.read_note(previous_file)
            if high_water_marks.exists(previous_file)
            else None
        )
        with cached(batch_df):
            min_seq_no, max_seq_no = batch_df.selectExpr(
                "min(seq_no)", "max(seq_no)"
            ).first()
            if None not in (min_seq_no, previous_max) and min_seq_no <= previous_max:
                raise OutOfOrder(
                    f"seq_no {min_seq_no} came after the job had passed {previous_max}"
                )
            batch_handler(batch_df, load_id)
        if not high_water_marks.exists(current_file):
            high_water_marks.write_note(
                current_file, previous_max if max_seq_no is None else max_seq_no
            )

    return for_each_batch(stream, progress, validate_and_process_batch, mode)
