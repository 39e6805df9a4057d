"""Reports for tuning risk rules: rule hits, overlap, change impact and threshold backtests."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, literal, to_aliased_columns, struct
from latchlog.operators.events import (
    fraud_labels,
    deduplicate_events,
    normalize_rule_inputs,
)
from latchlog.operators.rules import (
    STANDARD_RULES,
    STRICT_RULES,
    Rule,
    fired_rules_bitmask,
    risk_level,
    risk_score,
)
from latchlog.sources.tables import read_table


def _read_rule_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_rule_inputs(read_table(spark, data_dir, "auth_events"))


def risk_rule_hits(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return one row per event and fired rule, with the rule's points and reason."""
    rule_structs = ", ".join(
        struct(
            {
                "rule": literal(rule.name),
                "points": rule.awarded(),
                "reason": rule.reason(),
            }
        )
        for rule in rules
    )
    rule_results = _read_rule_inputs(spark, data_dir).selectExpr(
        "log_id", f"inline(array({rule_structs}))"
    )
    return deduplicate_events(
        rule_results.filter("reason IS NOT NULL"), "rule", "points", "reason"
    )


def risk_rule_overlap(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Count how often each rule fires alone and with each other rule, to identify redundant rules.

    Events are pre-aggregated by fired-rule bitmask, so only the counts are expanded per rule pair.
    """
    rules = sorted(rules, key=lambda rule: rule.name)
    events = deduplicate_events(
        _read_rule_inputs(spark, data_dir), fired=fired_rules_bitmask(rules)
    )
    # A zero-count placeholder row ensures every pair appears even when there are no events.
    bitmask_counts = events.groupBy("fired").count().union(spark.sql("SELECT 0L, 0L"))
    pair_structs = ", ".join(
        struct(
            {
                "rule_a": literal(rule_a.name),
                "rule_b": literal(rule_b.name),
                "pair": f"{mask_a | mask_b}L",
            }
        )
        for (mask_a, rule_a), (mask_b, rule_b) in combinations_with_replacement(
            [(1 << bit, rule) for bit, rule in enumerate(rules)], 2
        )
    )
    aggs = to_aliased_columns(
        both_count="sum(if((fired & pair) = pair, count, 0))",
        either_count="sum(if((fired & pair) != 0, count, 0))",
        only_count="sum(if(fired = pair, count, 0))",
    )
    return (
        bitmask_counts.selectExpr("*", f"inline(array({pair_structs}))")
        .groupBy("rule_a", "rule_b")
        .agg(*aggs)
        .withColumns(columns(overlap="try_divide(both_count, either_count)"))
    )


def risk_rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    old_rules: Sequence[Rule] = STANDARD_RULES,
    new_rules: Sequence[Rule] = STRICT_RULES,
) -> DataFrame:
    """Compare the risk levels of historical events under two rule sets.

    Returns one row per observed pair of old and new levels. ``changed_events`` also counts
    events whose score changes within the same level.
    """
    aggs = to_aliased_columns(
        event_count="count(*)",
        changed_events="count_if(old != new)",
        score_change="sum(new - old)",
    )
    return (
        deduplicate_events(
            _read_rule_inputs(spark, data_dir),
            old=risk_score(old_rules),
            new=risk_score(new_rules),
        )
        .groupBy(
            *to_aliased_columns(
                old_level=risk_level("old"), new_level=risk_level("new")
            )
        )
        .agg(*aggs)
    )


def risk_threshold_backtest(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Compute precision and recall at every score threshold, using analyst verdicts as labels.

    Each observed score is evaluated as an inclusive threshold. ``flagged`` is the resulting review
    workload across all events; the other metrics cover only labelled events.
    """
    labels = fraud_labels(read_table(spark, data_dir, "fraud_reviews"))
    # These unpartitioned windows process one row per distinct score, a few dozen at most.
    cumulative_window = "OVER (ORDER BY threshold DESC)"
    counts = to_aliased_columns(
        flagged=f"sum(events) {cumulative_window}",
        true_positives=f"sum(fraud) {cumulative_window}",
        false_positives=f"sum(honest) {cumulative_window}",
        false_negatives=f"sum(fraud) OVER () - sum(fraud) {cumulative_window}",
    )
    rates = columns(
        precision_rate="try_divide(true_positives, true_positives + false_positives)",
        recall_rate="try_divide(true_positives, true_positives + false_negatives)",
    )
    return (
        deduplicate_events(
            _read_rule_inputs(spark, data_dir), threshold=risk_score(rules)
        )
        .join(labels, "log_id", "left")
        .groupBy("threshold")
        .agg(
            *to_aliased_columns(
                events="count(*)", fraud="count_if(label)", honest="count_if(NOT label)"
            )
        )
        .select("threshold", *counts)
        .withColumns(rates)
    )
