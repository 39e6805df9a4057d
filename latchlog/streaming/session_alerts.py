"""The alert job: flag failed sign-ins on financial transaction paths in the session stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import to_aliased_columns
from latchlog.functions.time import HOURLY_PARTITION_FORMAT, format_timestamp
from latchlog.operators import session_feed
from latchlog.sinks.files import MAX_FILE_BYTES, LineSink, TableSink
from latchlog.sinks.log import JobLog
from latchlog.storage.loads import LoadId
from latchlog.storage.workspace import cached, create_scratch_workspace
from latchlog.streaming.replay import replay_table, replay
from latchlog.streaming.runner import WALL_CLOCK, StreamConfig, for_each_batch

FILE_PREFIX = "banking-logs"
FLAGS = ("is_error", "is_failed_auth", "is_successful", "is_suspicious")
LEDGER_SCHEMA = f"seq_no bigint, {' boolean, '.join(FLAGS)} boolean, event_date string"


def flag_ledger(spark: SparkSession, location: str) -> TableSink:
    """Return the audit table of each record's flags, keyed by seq_no."""
    return TableSink(spark, location, LEDGER_SCHEMA)


def start_session_alerts(
    records: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    log: str | None = None,
    log_level: str = "INFO",
    clock: str = WALL_CLOCK,
    hourly_folders: bool = False,
    iso_dates: bool = False,
    max_file_bytes: int = MAX_FILE_BYTES,
    ledger: str | None = None,
) -> StreamingQuery:
    """Write each JSON record, flagged or wrapped as an error, to files named banking-logs*.json.

    Audit lines, alerts and rejected records go to ``log``: 'console' or a folder, by default with
    the checkpoint. ``ledger`` names an optional ``flag_ledger``.

    A missing event_date is cut from the record's time as that spells it, which may be day first;
    ``iso_dates`` makes it yyyy-MM-dd.
    """
    spark = records.sparkSession
    output_sink = LineSink(spark, output, FILE_PREFIX, ".json", max_file_bytes)
    job_log = JobLog(spark, log or progress.log, log_level)
    ledger_sink = flag_ledger(spark, ledger) if ledger else None
    partition_expr = (
        format_timestamp(clock, HOURLY_PARTITION_FORMAT) if hourly_folders else "''"
    )
    flagged_df = session_feed.classify_records(records, **session_feed.LOG_FIELDS)
    if iso_dates:
        flagged_df = session_feed.with_iso_dates(flagged_df)
    documents_df = session_feed.with_documents(flagged_df, clock).select(
        *to_aliased_columns(
            folder=partition_expr,
            value="document",
            payload="if(is_error, payload, NULL)",
        ),
        "seq_no",
        "fate",
        "status",
        "event_date",
        *FLAGS,
        *session_feed.LOG_FIELDS,
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            output_df = batch_df.filter("fate IN ('enriched', 'envelopes')")
            output_sink.write(output_df, load_id)
            if ledger_sink:
                ledger_sink.write(
                    output_df.select("seq_no", *FLAGS, "event_date"), load_id
                )
            job_log.log_batch("session", batch_df, session_feed.log_entries, load_id)

    return for_each_batch(documents_df, progress, process_batch)


def session_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and archive the session stream, log its alerts, and return each record's flags."""
    workspace = create_scratch_workspace(spark, "session-alerts")
    replay(
        start_session_alerts,
        replay_table(spark, data_dir, "session_stream"),
        clock="arrived_at",
        ledger=workspace.path("ledger"),
    )
    return flag_ledger(spark, workspace.path("ledger")).read()
