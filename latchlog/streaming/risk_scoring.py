"""The main job: score the authentication stream and archive it by day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import columns, expand_template, to_aliased_columns
from latchlog.functions.time import DAILY_PARTITION_FORMAT, format_timestamp
from latchlog.operators import auth_feed
from latchlog.operators.rules import (
    STANDARD_RULES,
    VERDICT_COLUMNS,
    VERDICT_SCHEMA,
    Rule,
)
from latchlog.sinks.files import MAX_FILE_BYTES, LineSink, TableSink
from latchlog.sinks.log import JobLog
from latchlog.storage.loads import LoadId
from latchlog.storage.workspace import Workspace, cached, create_scratch_workspace
from latchlog.streaming.replay import replay_table
from latchlog.streaming.runner import WALL_CLOCK, StreamConfig, for_each_batch

LEDGER_SCHEMA = f"seq_no bigint, folder string, is_error boolean, {VERDICT_SCHEMA}"


def verdict_ledger(spark: SparkSession, location: str) -> TableSink:
    """Return the audit table of each record's verdict and output partition, keyed by seq_no."""
    return TableSink(spark, location, LEDGER_SCHEMA)


def start_risk_scoring(
    records: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    clock: str = WALL_CLOCK,
    rules: Sequence[Rule] = STANDARD_RULES,
    host: str = auth_feed.DEFAULT_HOST,
    max_file_bytes: int = MAX_FILE_BYTES,
    errors: str | None = None,
    ledger: str | None = None,
    log: str | None = None,
    log_level: str = "INFO",
) -> StreamingQuery:
    """Score non-blank records and write them as JSON lines, partitioned by the date of ``clock``.

    Error envelopes go to ``output`` unless ``errors`` specifies a separate archive. ``ledger`` is
    an optional ``verdict_ledger`` path. ``clock`` is a SQL expression, such as arrived_at.
    Skipped records and error envelopes are logged to ``log``: 'console' or a directory, by default
    under the checkpoint.
    """
    spark = records.sparkSession
    routes = {"fate != 'blank'": output}
    if errors:
        routes = {"fate = 'enriched'": output, "fate = 'envelopes'": errors}
    archive_sinks = {
        predicate: LineSink(
            spark, location, suffix=".json", max_file_bytes=max_file_bytes
        )
        for predicate, location in routes.items()
    }
    ledger_sink = verdict_ledger(spark, ledger) if ledger else None
    job_log = JobLog(spark, log or progress.log, log_level)
    scored_df = (
        auth_feed.with_documents(
            auth_feed.classify_records(records, rules), clock, host
        )
        .withColumns(
            columns(
                folder=format_timestamp(clock, DAILY_PARTITION_FORMAT), value="document"
            )
        )
        .select(
            "folder",
            "value",
            "seq_no",
            "is_error",
            "fate",
            "kind",
            *to_aliased_columns(payload="if(is_error, payload, NULL)"),
            *to_aliased_columns(
                **expand_template("if(is_error, NULL, {})", VERDICT_COLUMNS)
            ),
        )
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            for predicate, sink in archive_sinks.items():
                sink.write(batch_df.filter(predicate), load_id)
            if ledger_sink:
                archived_df = batch_df.filter("fate != 'blank'")
                ledger_sink.write(
                    archived_df.select(
                        "seq_no", "folder", "is_error", *VERDICT_COLUMNS
                    ),
                    load_id,
                )
            job_log.log_batch("auth", batch_df, auth_feed.log_entries, load_id)

    return for_each_batch(scored_df, progress, process_batch)


def archive_recorded(
    workspace: Workspace, data_dir: str, ledger: str | None = None
) -> str:
    """Score and archive all of ``auth_stream`` by arrival time and return the archive path."""
    start_risk_scoring(
        replay_table(workspace.spark, data_dir, "auth_stream"),
        workspace.path("archive"),
        StreamConfig(workspace.path("archive-progress")),
        clock="arrived_at",
        ledger=ledger,
    ).awaitTermination()
    return workspace.path("archive")


def risk_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and archive the authentication stream; return each record's verdict and partition."""
    workspace = create_scratch_workspace(spark, "risk-scoring")
    archive_recorded(workspace, data_dir, ledger=workspace.path("ledger"))
    return verdict_ledger(spark, workspace.path("ledger")).read()
