"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.session import configure

RECORD_STREAM = "seq_no bigint, shard_id string, partition_key string, arrived_at timestamp, payload string"
TOPIC_MESSAGES = (
    "offset_no bigint, topic string, partition_no int, produced_at timestamp,"
    " msg_key binary, msg_value binary"
)
SCHEMAS = {
    "auth_stream": RECORD_STREAM,
    "session_stream": RECORD_STREAM,
    "message_stream": RECORD_STREAM,
    "topic_messages": TOPIC_MESSAGES,
    "auth_events": (
        "log_id string, event_time timestamp, user_id string, event_type string,"
        " auth_status string, failed_attempts int, error_msg_id int, amount double,"
        " ip_address string, country string, app_url string, hostname string, jvm_id string,"
        " request_id string, auth_token string, session_ids array<string>,"
        " producer_meta struct<sent_at: timestamp, record_no: bigint, source: string>"
    ),
    "put_receipts": (
        "run_id bigint, record_no bigint, batch_no bigint, sent_at timestamp, shard_id string,"
        " seq_no bigint, error_code string"
    ),
    "remote_customers": "id bigint, data string",
    "fraud_reviews": "review_id bigint, log_id string, reviewed_at timestamp, is_fraud boolean",
    "error_codes": "code bigint, detail string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_combined_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the auth and session streams, adding a ``feed`` column that identifies the source."""
    auth_df, session_df = (
        read_table(spark, data_dir, f"{feed}_stream").selectExpr(
            "*", f"'{feed}' AS feed"
        )
        for feed in ("auth", "session")
    )
    return auth_df.union(session_df)


def remote_table_preview(
    spark: SparkSession, data_dir: str, table: str = "remote_customers", count: int = 5
) -> DataFrame:
    """Return up to ``count`` arbitrary rows to verify access without a full table scan."""
    return read_table(spark, data_dir, table).limit(count)
