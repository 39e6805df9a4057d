"""Risk score monitoring: drift, score corrections and analyst review coverage."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, literals, to_aliased_columns
from latchlog.functions.time import micros_between
from latchlog.operators import auth_feed, ordered
from latchlog.operators.events import LATEST_VERDICT, deduplicate_events, score_events
from latchlog.operators.fields import RECORD_ID
from latchlog.operators.rules import RISK_LEVEL_THRESHOLDS
from latchlog.sources.tables import read_table
from latchlog.storage.workspace import materialize

_MICROS_PER_HOUR = 3_600_000_000


def risk_level_drift(
    spark: SparkSession, data_dir: str, baseline_days: int = 7
) -> DataFrame:
    """Measure drift in each day's risk level distribution against the preceding ``baseline_days``.

    ``drift`` is the population stability index (PSI): 0.1 warrants review and 0.25 indicates a
    significant shift, such as an attack or an upstream field change. Add-one smoothing keeps it
    finite when a level is empty. Days without a baseline are omitted.
    """
    timestamped_events = read_table(spark, data_dir, "auth_events").filter(
        "event_time IS NOT NULL"
    )
    baseline_window = f"""OVER (PARTITION BY level ORDER BY unix_date(event_day)
        RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    share_template = "({0} + 1) / sum({0} + 1) OVER (PARTITION BY event_day)"
    psi_term = "(share - usual_share) * ln(share / usual_share)"
    return (
        deduplicate_events(
            score_events(timestamped_events), "risk_level", event_day="date(event_time)"
        )
        .groupBy("event_day", "risk_level")
        .count()
        .selectExpr("*", f"explode(array({literals(RISK_LEVEL_THRESHOLDS)})) AS level")
        .groupBy("event_day", "level")
        .agg(*to_aliased_columns(events="sum(if(level = risk_level, count, 0))"))
        .withColumns(columns(usual=f"sum(events) {baseline_window}"))
        .filter("usual IS NOT NULL")
        .withColumns(
            columns(
                share=share_template.format("events"),
                usual_share=share_template.format("usual"),
            )
        )
        .groupBy("event_day")
        .agg(
            *to_aliased_columns(
                event_count="sum(events)",
                baseline_events="sum(usual)",
                drift=f"sum({psi_term})",
            )
        )
    )


def risk_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records resent with the same ID but a different score, whose alerts may be stale."""
    records = read_table(spark, data_dir, "auth_stream")
    deliveries = materialize(
        auth_feed.score_objects(records, record_id=RECORD_ID)
        .filter("record_id IS NOT NULL")
        .select("record_id", "seq_no", "risk_score", "risk_level")
    )
    previous_delivery = ordered.latest("struct(seq_no, risk_score, risk_level)")
    return (
        ordered.running(
            deliveries, ["record_id"], ["seq_no"], previous=previous_delivery
        )
        .filter("risk_score != previous.risk_score")
        .selectExpr(
            *deliveries.columns,
            "previous.seq_no AS previous_seq_no",
            "previous.risk_score AS previous_score",
            "previous.risk_level AS previous_level",
        )
    )


def verdict_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report analyst review coverage, review latency and conflicting verdicts per risk level.

    The ML jobs train only on reviewed events, so this shows where labels are sparse or noisy.
    """
    verdicts = (
        read_table(spark, data_dir, "fraud_reviews")
        .filter("is_fraud IS NOT NULL")
        .groupBy("log_id")
        .agg(
            *to_aliased_columns(
                label=LATEST_VERDICT,
                is_disputed="bool_or(is_fraud) != bool_and(is_fraud)",
                first_judged="min(reviewed_at)",
            )
        )
    )
    review_latency_micros = micros_between("event_time", "first_judged")
    aggs = to_aliased_columns(
        event_count="count(*)",
        judged_events="count(label)",
        fraud_events="count_if(label)",
        disputed_events="count_if(is_disputed)",
        mean_hours_to_verdict=f"avg({review_latency_micros}) / {_MICROS_PER_HOUR}",
    )
    scored = score_events(read_table(spark, data_dir, "auth_events"))
    events = deduplicate_events(scored, "risk_level", "event_time")
    return events.join(verdicts, "log_id", "left").groupBy("risk_level").agg(*aggs)
