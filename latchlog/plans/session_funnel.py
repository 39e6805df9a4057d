"""Session funnel analysis from sign-in through payment to sign-out."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, expand_template, to_aliased_columns
from latchlog.operators import session_feed
from latchlog.operators.joins import lookup
from latchlog.sources.tables import read_table
from latchlog.storage.workspace import materialize

# Funnel stages after sign-in, each mapped to (record filter, time condition).
_STAGES = {
    "attempted": ("is_sensitive", "time > signed_in"),
    "paid": ("is_sensitive AND status = 'IN'", "time >= attempted"),
    "signed_out": ("status = 'OUT'", "time > paid"),
}


def session_payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day that sign in, attempt a payment, pay and sign out, in that order.

    Each stage is the earliest matching record after the previous stage, so sessions of any length
    need only aggregation and are never sorted or collected.
    """
    records = session_feed.get_session_steps(
        read_table(spark, data_dir, "session_stream")
    )
    steps = materialize(records.select("session_id", "time", "status", "is_sensitive"))
    sessions = steps.groupBy("session_id").agg(
        *to_aliased_columns(
            start_day="date(min(time))", signed_in="min(if(status = 'IN', time, NULL))"
        )
    )
    stages = sessions.withColumns(columns(session_count="true"))
    sessions_at_stage = sessions.filter("signed_in IS NOT NULL")
    for stage, (record_filter, time_condition) in _STAGES.items():
        sessions_at_stage = (
            lookup(
                steps.filter(record_filter), sessions_at_stage, ["session_id"], "inner"
            )
            .filter(time_condition)
            .groupBy("session_id", "start_day")
            .agg(*to_aliased_columns(**{stage: "min(time)"}))
        )
        stages = stages.unionByName(sessions_at_stage, allowMissingColumns=True)
    counts = expand_template("count({})", ["session_count", "signed_in", *_STAGES])
    return stages.groupBy("start_day").agg(*to_aliased_columns(**counts))
