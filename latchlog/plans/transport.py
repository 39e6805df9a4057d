"""Operational reports on streams and topics: delivery, throughput and offsets."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, expand_template, to_aliased_columns
from latchlog.functions.text import decode_utf8
from latchlog.functions.time import hour_start
from latchlog.operators import ordered
from latchlog.sources.tables import read_combined_feeds, read_table
from latchlog.storage.workspace import materialize

PARTITION = ["topic", "partition_no"]


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted, sent and failed records per batch, per producer run and in total.

    ``grain`` is 'batch', 'run' or 'total'. A record counts as sent if its receipt has no error
    code. Duplicate receipts are counted once.
    """
    batch_aggs = to_aliased_columns(
        attempted="count(*)",
        sent="count_if(is_sent)",
        failed="count_if(NOT is_sent)",
        first_record_no="min(record_no)",
        last_record_no="max(record_no)",
    )
    total_aggs = to_aliased_columns(
        **expand_template("coalesce(sum({}), 0)", ["attempted", "sent", "failed"]),
        first_record_no="min(first_record_no)",
        last_record_no="max(last_record_no)",
    )
    batches = (
        read_table(spark, data_dir, "put_receipts")
        .selectExpr("run_id", "batch_no", "record_no", "error_code IS NULL AS is_sent")
        .distinct()
        .groupBy("run_id", "batch_no")
        .agg(*batch_aggs)
    )
    # Unlike a rollup, this produces a grand total even when there are no receipts.
    runs = (
        batches.groupBy("run_id").agg(*total_aggs).withColumns(columns(grain="'run'"))
    )
    grand_total = batches.agg(*total_aggs).withColumns(columns(grain="'total'"))
    return (
        batches.selectExpr("'batch' AS grain", "*")
        .unionByName(runs, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that were acknowledged but never arrived, or arrived without an acknowledgement.

    ``finding`` is 'lost', with the send time, or 'unacknowledged', with the arrival time.
    Unacknowledged records usually follow a timeout and would be duplicated by a producer retry.
    """
    arrivals = read_table(spark, data_dir, "auth_stream").select("seq_no", "arrived_at")
    return (
        read_table(spark, data_dir, "put_receipts")
        .filter("seq_no IS NOT NULL AND error_code IS NULL")
        .groupBy("seq_no")
        .agg(*to_aliased_columns(sent_at="min(sent_at)"))
        .join(arrivals, "seq_no", "full")
        .filter("sent_at IS NULL OR arrived_at IS NULL")
        .selectExpr(
            "seq_no",
            "if(arrived_at IS NULL, 'lost', 'unacknowledged') AS finding",
            "coalesce(sent_at, arrived_at) AS seen_at",
        )
    )


def shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records and bytes per shard and hour, with peak throughput and the hottest key.

    Stream services throttle per shard per second, so ``peak_second_bytes`` shows how close a shard
    came to its limit. ``record_share`` is the shard's fraction of its feed's records in that hour.
    """
    shard_hour_keys = ["feed", "shard_id", "hour_start"]
    hour_column = columns(hour_start=hour_start("arrived_at"))
    records = read_combined_feeds(spark, data_dir).withColumns(hour_column)
    byte_stats = (
        records.groupBy(
            *shard_hour_keys,
            *to_aliased_columns(second="date_trunc('second', arrived_at)"),
        )
        .agg(*to_aliased_columns(bytes="sum(coalesce(octet_length(payload), 0))"))
        .groupBy(*shard_hour_keys)
        .agg(
            *to_aliased_columns(
                payload_bytes="sum(bytes)", peak_second_bytes="max(bytes)"
            )
        )
    )
    key_counts = records.groupBy(*shard_hour_keys, "partition_key").agg(
        *to_aliased_columns(records="count(*)")
    )
    key_stats = key_counts.groupBy(*shard_hour_keys).agg(
        *to_aliased_columns(
            record_count="sum(records)",
            top_key="min(struct(-records, partition_key)).partition_key",
            top_key_records="max(records)",
        )
    )
    return key_stats.join(byte_stats, shard_hour_keys).selectExpr(
        *shard_hour_keys,
        "record_count",
        "payload_bytes",
        "peak_second_bytes",
        "record_count / sum(record_count) OVER (PARTITION BY feed, hour_start) AS record_share",
        "top_key",
        "top_key_records",
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset gaps, out-of-order timestamps and resent messages per topic partition.

    Gaps and out-of-order timestamps are detected between consecutive messages in offset order. A
    resend is a message with the same timestamp, key and value as one at a lower offset.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    with_previous = ordered.running(
        messages.select(*PARTITION, "offset_no", "produced_at"),
        PARTITION,
        ["offset_no"],
        previous_offset=ordered.running_max("offset_no"),
        previous_time=ordered.latest("produced_at"),
    )
    gap_size = "coalesce(offset_no - previous_offset - 1, 0)"
    offset_stats = with_previous.groupBy(*PARTITION).agg(
        *to_aliased_columns(
            message_count="count(*)",
            first_offset="min(offset_no)",
            last_offset="max(offset_no)",
            gaps=f"count_if({gap_size} > 0)",
            largest_gap=f"max({gap_size})",
            missing_offsets=f"sum({gap_size})",
            time_reversals="count_if(produced_at < previous_time)",
        )
    )
    # Shuffle hashes instead of raw bytes. Null hashes to null, so it differs from an empty value.
    hashes = to_aliased_columns(
        key="unhex(sha2(msg_key, 256))", value="unhex(sha2(msg_value, 256))"
    )
    distinct_messages = messages.select(*PARTITION, "produced_at", *hashes).distinct()
    distinct_counts = distinct_messages.groupBy(*PARTITION).agg(
        *to_aliased_columns(originals="count(*)")
    )
    return offset_stats.join(distinct_counts, PARTITION).selectExpr(
        "* EXCEPT (originals)", "message_count - originals AS resends"
    )


def topic_peek(
    spark: SparkSession, data_dir: str, count: int = 5, width: int = 300
) -> DataFrame:
    """Preview each topic's first ``count`` messages, decoded and truncated to ``width`` characters."""
    # Spark applies a limit on row_number before the shuffle, so no task processes a whole topic.
    rank_expr = (
        "row_number() OVER (PARTITION BY topic ORDER BY partition_no, offset_no)"
    )
    messages = read_table(spark, data_dir, "topic_messages")
    join_keys = [*PARTITION, "offset_no"]
    ranked = messages.select(*join_keys, *to_aliased_columns(place=rank_expr))
    first_offsets = materialize(ranked.filter(f"place <= {count}"))
    # Predicate pushdown on these bounds lets the scan skip nearly all message values.
    max_partition, max_offset = (
        first_offsets.selectExpr("max(partition_no)", "max(offset_no)")
        .fillna(0)
        .first()
    )
    candidates = messages.filter(
        f"partition_no <= {max_partition} AND offset_no <= {max_offset}"
    )
    preview_expr = f"substring({decode_utf8('msg_value')}, 1, {width}) AS preview"
    return (
        candidates.selectExpr(*join_keys, preview_expr)
        .join(first_offsets, join_keys)
        .select("topic", "place", "partition_no", "offset_no", "preview")
    )
