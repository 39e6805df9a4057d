"""Batch reports for inspecting the per-record output of the two main jobs."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, literal
from latchlog.functions.time import parse_sql_time
from latchlog.operators import auth_feed, session_feed
from latchlog.operators.fields import Key
from latchlog.sources.tables import read_table

# Regex for the raw log line in an authentication record. The capture groups are day, month, year,
# time of day, slot, event type, user, IP address and the trailing fields.
_WORD, _BRACKETED = r"[^\s\\]++", r"\[[^\]]*+\]"
_LOG_LINE = (
    rf"(?s)\A(\d\d)-(\d\d)-(\d{{4}}) (\d\d:\d\d:\d\d\.\d{{3}}) ({_WORD})  ({_WORD})\\t{_WORD}"
    rf"\t N/A\t({_WORD}) {_BRACKETED} {_BRACKETED} \[([^\]]*+)\] {_BRACKETED} {_BRACKETED} (.*)"
)
_FIXED_TRAILING_FIELDS = 5


def auth_rule_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently extract the risk rule inputs from each authentication object.

    An invalid field never fails a record. Missing text gets a default, numbers may be coerced from
    strings or booleans, and unparseable numbers default to 0, so no column is null.
    """
    records_df = read_table(spark, data_dir, "auth_stream")
    objects_df = auth_feed.parse_records(records_df, **auth_feed.RULE_INPUTS).filter(
        "is_object"
    )
    return objects_df.select("seq_no", *auth_feed.RULE_INPUTS)


def auth_output_documents(
    spark: SparkSession, data_dir: str, host: str = auth_feed.DEFAULT_HOST
) -> DataFrame:
    """Return the risk job's JSON line for each record: enriched, or an untruncated error envelope.

    ``kind`` is 'enriched', 'not_object' for other valid JSON, or 'malformed'. ``field_names``
    lists the line's keys. Arrival time is used as the processing time.
    """
    scored_df = auth_feed.score_records(read_table(spark, data_dir, "auth_stream"))
    return auth_feed.with_documents(scored_df, "arrived_at", host).selectExpr(
        "seq_no",
        "kind",
        "field_names",
        "processing_timestamp",
        "if(is_error, payload, NULL) AS raw_payload",
        "document",
    )


def session_output_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert job's JSON line for each record: flagged, or a truncated error envelope.

    Payloads that aren't valid JSON are dropped. ``field_names`` lists the line's keys. Arrival
    time is used as the processing time.
    """
    flagged_df = session_feed.get_flagged_records(
        read_table(spark, data_dir, "session_stream")
    )
    return session_feed.with_documents(flagged_df, "arrived_at").selectExpr(
        "seq_no",
        "is_error",
        "field_names",
        "processing_timestamp",
        "raw_record",
        "document",
    )


def session_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit, warning and alert lines of the session feed's operational log."""
    records_df = read_table(spark, data_dir, "session_stream")
    return session_feed.build_log_lines(
        session_feed.classify_records(records_df, **session_feed.LOG_FIELDS)
    )


def auth_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw log line into columns and check whether its status matches the record's.

    A stack trace may follow the log line, so only the first line of the message is parsed.
    """
    records_df = auth_feed.parse_records(
        read_table(spark, data_dir, "auth_stream"),
        message=Key("message").string(),
        record_status=auth_feed.RULE_INPUTS["auth_status"],
    )
    # Extract all capture groups in one match, delimited by newlines, which the line can't contain.
    capture_groups = rf"""split(regexp_replace(substring_index(message, '\n', 1), {literal(_LOG_LINE)},
        '$3-$2-$1 $4\n$5\n$6\n$7\n$8\n$9'), '\n')"""
    is_parsed = (
        f"time IS NOT NULL AND coalesce(array_size(tail), 0) > {_FIXED_TRAILING_FIELDS}"
    )
    column_exprs = {
        "logged_at": "time",
        "slot": "groups[1]",
        "event_type": "groups[2]",
        "user_id": "groups[3]",
        "ip_address": "groups[4]",
        "country": "tail[0]",
        "auth_status": "tail[1]",
        "app_url": "element_at(tail, -1)",
        "session_count": f"array_size(tail) - {_FIXED_TRAILING_FIELDS}",
        "status_agrees": "tail[1] = record_status",
    }
    return (
        records_df.filter("message IS NOT NULL")
        .withColumns(columns(groups=capture_groups))
        .withColumns(
            columns(time=parse_sql_time("groups[0]"), tail="split(get(groups, 5), ';')")
        )
        .withColumns(columns(parsed=is_parsed))
        .selectExpr(
            "seq_no",
            "parsed",
            *(f"if(parsed, {sql}, NULL) {name}" for name, sql in column_exprs.items()),
        )
    )
