"""Console and file sinks for operational logs."""

import logging
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from latchlog.functions.sql import literals, to_aliased_columns
from latchlog.sinks.files import LineSink
from latchlog.storage.folder import Folder
from latchlog.storage.frames import create_empty_df
from latchlog.storage.loads import LoadId, Sink

log = logging.getLogger(__name__)

CONSOLE = "console"
LEVELS = ("INFO", "WARNING", "ERROR")
ENTRY_SCHEMA = "feed string, seq_no bigint, kind string, level string, message string, raw_text string"
COUNTS_SCHEMA = "feed string, batch_no bigint, received bigint, blank bigint, dropped bigint, envelopes bigint"


class ConsoleSink:
    """Prints lines to the log of the executor that computed them, one Arrow batch at a time.

    Spark's console sink would collect the whole batch on the driver and show only its first
    rows. A load that is retried after a failure is printed again.
    """

    def write(self, rows: DataFrame, load_id: LoadId) -> None:
        def print_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lines = pa.ListArray.from_arrays(
                    [0, len(batch)], batch["value"].fill_null("")
                )
                sys.stdout.write(f"{pc.binary_join(lines, '\n')[0]}\n")
                sys.stdout.flush()
            yield from ()

        print_df = rows.select("value").mapInArrow(print_lines, "value string")
        print_df.write.format("noop").mode("append").save()


def open_log(spark: SparkSession, target: str, typical_line_bytes: int = 256) -> Sink:
    """Return a sink that writes ``value`` to 'console', or exactly once to a directory."""
    if target == CONSOLE:
        return ConsoleSink()
    return LineSink(spark, target, "log", ".log", typical_line_bytes=typical_line_bytes)


def _outcome_counts() -> list[Column]:
    count_exprs = {
        outcome: f"count_if(fate = '{outcome}')"
        for outcome in ("blank", "dropped", "envelopes")
    }
    return to_aliased_columns(received="count(*)", **count_exprs)


class JobLog:
    """Writes a job's log entries as JSON lines, along with per-batch record counts by outcome.

    ``target`` is 'console' or a directory with one subdirectory per level, so that warnings and
    errors can be routed separately. Entries below ``min_level`` are filtered out.
    """

    def __init__(self, spark: SparkSession, target: str, min_level: str = LEVELS[0]):
        if min_level not in LEVELS:
            raise ValueError(
                f"the log level is one of {', '.join(LEVELS)}, not {min_level!r}"
            )
        self.spark = spark
        self._levels = LEVELS[LEVELS.index(min_level) :]
        self._lines = open_log(spark, target, typical_line_bytes=2048)
        self._folder = None if target == CONSOLE else Folder(spark, target)

    def log_batch(
        self,
        feed: str,
        records: DataFrame,
        to_entries: Callable[[DataFrame], DataFrame],
        load_id: LoadId,
    ) -> None:
        """Write a batch's log entries and report record counts observed in the same pass.

        Entries committed before a restart aren't rewritten, so the counts are computed separately.
        """
        observation = None
        if not (self._folder and self._lines.finish(load_id)):
            observation = Observation()
            self.write(
                to_entries(records.observe(observation, *_outcome_counts())), load_id
            )
        self.report(feed, records, load_id, observation)

    def write(self, entries: DataFrame, load_id: LoadId) -> None:
        line_cols = to_aliased_columns(
            folder="lower(level)", value="to_json(struct(*))"
        )
        self._lines.write(
            entries.filter(f"level IN ({literals(self._levels)})").select(*line_cols),
            load_id,
        )

    def report(
        self,
        feed: str,
        records: DataFrame,
        load_id: LoadId,
        observation: Observation | None = None,
    ) -> None:
        """Report record counts by outcome (``fate``), so feed problems show at any log level."""
        counts = (
            observation.get
            if observation
            else records.agg(*_outcome_counts()).first().asDict()
        )
        log.info("%s batch %d: %s", feed, load_id.number, counts)
        counts_file = f"counts/{load_id.writer}-{load_id.number}.json"
        if self._folder and not self._folder.exists(counts_file):
            self._folder.write_note(
                counts_file, {"feed": feed, "batch_no": load_id.number, **counts}
            )

    def entries(self) -> DataFrame:
        return self._read(ENTRY_SCHEMA, *map(str.lower, self._levels))

    def batch_counts(self) -> DataFrame:
        return self._read(COUNTS_SCHEMA, "counts")

    def _read(self, schema: str, *subdirs: str) -> DataFrame:
        paths = [
            self._folder.path(subdir)
            for subdir in subdirs
            if self._folder.exists(subdir)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).json(paths, lineSep="\n")
