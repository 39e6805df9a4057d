"""Track the addresses that send the most records (heavy hitters) in a fixed-size summary.

Uses a Misra-Gries summary, merged as in Agarwal et al., "Mergeable summaries" (2012).
With k counters, each count is underestimated by at most total / (k + 1), regardless of how the
stream is ordered or batched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.operators import auth_feed
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import VersionedTable
from latchlog.streaming.replay import replay_table, replay
from latchlog.streaming.runner import StreamConfig, for_each_batch

NUM_COUNTERS = 2000
HEAVY_HITTER_SHARE = 0.001

# The row with a null ip_address holds the exact total record count.
SUMMARY_SCHEMA = "ip_address string, records bigint"


def start_address_tracking(
    records: DataFrame,
    output: str,
    progress: StreamConfig,
    *,
    counters: int = NUM_COUNTERS,
) -> StreamingQuery:
    """Merge each micro-batch's counts into a stored summary of at most ``counters`` addresses."""
    summary_table = VersionedTable(records.sparkSession, output, SUMMARY_SCHEMA)
    parsed_df = auth_feed.parse_records(
        records, ip_address=auth_feed.RULE_INPUTS["ip_address"]
    )
    increments_df = parsed_df.filter("ip_address != ''").selectExpr(
        "explode(array(ip_address, NULL)) AS ip_address", "1L AS records"
    )

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if summary_table.has(load_id):
            return
        # When over capacity, subtract the (k + 1)-th largest address count from every address.
        window = "OVER (PARTITION BY ip_address IS NULL)"
        decrement = (
            f"if(count(ip_address) {window} > {counters}, min(records) {window}, 0)"
        )
        merged_df = (
            batch_df.union(summary_table.read())
            .groupBy("ip_address")
            .agg(*to_aliased_columns(records="sum(records)"))
            .orderBy("records", "ip_address", ascending=[False, True])
            .limit(counters + 2)
            .withColumns(columns(records=f"records - {decrement}"))
        )
        summary_table.replace(merged_df.filter("records > 0"), load_id)

    return for_each_batch(increments_df, progress, merge_batch)


def read_heavy_addresses(
    spark: SparkSession, output: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the addresses known to have sent at least ``share`` of all records."""
    summary_df = VersionedTable(spark, output, SUMMARY_SCHEMA).read()
    return (
        summary_df.filter("ip_address IS NOT NULL")
        .withColumnRenamed("records", "estimated_records")
        .withColumn("total_records", summary_df.selectExpr("max(records)").scalar())
        .filter(f"estimated_records >= {share} * total_records")
    )


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses account for at least 0.1% of the authentication stream.

    Counts are never overestimated, and are underestimated by at most 0.05% of ``total_records``.
    """
    records = replay_table(spark, data_dir, "auth_stream")
    return read_heavy_addresses(spark, replay(start_address_tracking, records))
