"""Tables maintained incrementally from the scored authentication stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import columns, expand_template, literal, to_aliased_columns
from latchlog.operators import auth_feed
from latchlog.operators.customers import get_latest_profiles
from latchlog.operators.fields import EVENT_TIME, RECORD_ID, Key
from latchlog.operators.joins import lookup
from latchlog.sinks.files import TableSink
from latchlog.sources.tables import read_table
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import MergeTable, aggregate_by_key
from latchlog.storage.workspace import cached, materialize
from latchlog.streaming.replay import replay_table, replay_table_in_batches, replay
from latchlog.streaming.runner import StreamConfig, for_each_batch

VERSION_SCHEMA = (
    "record_id string, first_seq_no bigint, last_seq_no bigint, deliveries bigint,"
    " auth_status string, risk_score int, risk_level string"
)
QUARANTINE_SCHEMA = "seq_no bigint, problem string, payload string"
WINDOW_SCHEMA = (
    "window_start timestamp, risk_level string, record_count bigint, failed_records bigint,"
    " score_sum bigint, max_score int"
)
ENRICHED_SCHEMA = (
    "seq_no bigint, user_id string, risk_score int, known_customer boolean, segment string,"
    " home_country string, is_abroad boolean"
)
_VERSION_COLUMNS = ("auth_status", "risk_score", "risk_level")
_WINDOW_METRICS = {
    "record_count": "count(*)",
    "failed_records": "count_if(is_failed_auth)",
    "score_sum": "sum(risk_score)",
    "max_score": "max(risk_score)",
}


def latest_versions_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of the latest scored version and delivery count per record ID."""
    merge_fn = aggregate_by_key(
        ["record_id"],
        first_seq_no="min(first_seq_no)",
        last_seq_no="max(last_seq_no)",
        deliveries="sum(deliveries)",
        **expand_template("max_by({}, last_seq_no)", _VERSION_COLUMNS),
    )
    return MergeTable(spark, f"{output}/latest", VERSION_SCHEMA, merge_fn)


def quarantine_table(spark: SparkSession, output: str) -> TableSink:
    """Return the quarantine table, which stores the full payloads of records without an ID."""
    return TableSink(spark, f"{output}/set_aside", QUARANTINE_SCHEMA)


def start_risk_upsert(
    records: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Upsert scored records by ID, keeping the version with the highest seq_no."""
    spark = records.sparkSession
    versions_table = latest_versions_table(spark, output)
    quarantine_sink = quarantine_table(spark, output)
    scored_df = auth_feed.score_records(records, record_id=RECORD_ID).selectExpr(
        "seq_no",
        "record_id",
        "if(record_id IS NULL, if(is_error, 'not_object', 'no_id'), NULL) AS problem",
        "if(record_id IS NULL, payload, NULL) AS payload",
        *_VERSION_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        delivery_columns = to_aliased_columns(
            first_seq_no="seq_no", last_seq_no="seq_no", deliveries="1"
        )
        with cached(batch_df):
            missing_id_df = batch_df.filter("record_id IS NULL")
            valid_df = batch_df.filter("record_id IS NOT NULL")
            quarantine_sink.write(
                missing_id_df.select("seq_no", "problem", "payload"), load_id
            )
            versions_table.merge(
                valid_df.select("record_id", *delivery_columns, *_VERSION_COLUMNS),
                load_id,
            )

    return for_each_batch(scored_df, progress, process_batch)


def risk_table_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return the latest scored version of each record after all redeliveries and corrections."""
    records = replay_table_in_batches(spark, data_dir, "auth_stream", batches)
    return latest_versions_table(spark, replay(start_risk_upsert, records)).read()


def risk_windows_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the metrics table by window and risk level. A higher record_count marks a newer row."""
    metric_exprs = expand_template("max_by({}, record_count)", _WINDOW_METRICS)
    merge_fn = aggregate_by_key(["window_start", "risk_level"], **metric_exprs)
    return MergeTable(spark, output, WINDOW_SCHEMA, merge_fn)


def start_risk_windows(
    records: DataFrame, output: str, progress: StreamConfig, *, width: str = "5 minutes"
) -> StreamingQuery:
    """Aggregate counts and scores by risk level and event-time window.

    Records without an event time fall back to arrival time. There is no watermark, so late records
    always update their window. State grows by five rows per window, regardless of record volume.
    """
    window_start = f"window(coalesce(time, arrived_at), {literal(width)}).start"
    metrics_df = (
        auth_feed.score_objects(records, time=EVENT_TIME)
        .withColumns(columns(window_start=window_start))
        .groupBy("window_start", "risk_level")
        .agg(*to_aliased_columns(**_WINDOW_METRICS))
    )
    table = risk_windows_table(records.sparkSession, output)
    return for_each_batch(metrics_df, progress, table.merge, "update")


def stream_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and scores per risk level in five-minute windows, for a live dashboard."""
    records = replay_table(spark, data_dir, "auth_stream")
    return risk_windows_table(spark, replay(start_risk_windows, records)).read()


def enriched_table(spark: SparkSession, output: str) -> TableSink:
    return TableSink(spark, output, ENRICHED_SCHEMA)


def start_customer_enrichment(
    records: DataFrame, output: str, progress: StreamConfig, *, customers: DataFrame
) -> StreamingQuery:
    """Enrich scored records with the user's segment and home country and append them to a table.

    ``customers`` is materialized once at startup to avoid querying the remote database per batch.
    """
    enriched_sink = enriched_table(records.sparkSession, output)
    profiles_df = materialize(
        get_latest_profiles(
            customers, "user_id", "segment", "home_country"
        ).withColumns(
            columns(home_country="upper(home_country)", known_customer="true")
        )
    )
    scored_df = auth_feed.score_objects(
        records, user_id=auth_feed.USER_ID, seen_in=Key("country").non_empty_string()
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        flag_columns = columns(
            known_customer="coalesce(known_customer, false)",
            is_abroad="upper(seen_in) != home_country",
        )
        joined_df = lookup(batch_df, profiles_df, ["user_id"])
        enriched_sink.write(
            joined_df.withColumns(flag_columns).drop("seen_in"), load_id
        )

    projected_df = scored_df.select("seq_no", "user_id", "risk_score", "seen_in")
    return for_each_batch(projected_df, progress, process_batch)


def stream_customer_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored records with the customer's segment, home country and ``is_abroad`` flag.

    Records with no matching profile are kept, with ``known_customer`` false. ``is_abroad`` is
    null unless both countries are known.
    """
    output = replay(
        start_customer_enrichment,
        replay_table(spark, data_dir, "auth_stream"),
        customers=read_table(spark, data_dir, "remote_customers"),
    )
    return enriched_table(spark, output).read()
