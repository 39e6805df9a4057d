"""Risk rule weights, fitted to analyst review labels with logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import to_aliased_columns
from latchlog.operators.events import (
    fraud_labels,
    deduplicate_events,
    normalize_rule_inputs,
)
from latchlog.operators.joins import lookup
from latchlog.operators.rules import STANDARD_RULES, Rule, fired_rules_bitmask
from latchlog.sources.tables import read_table
from latchlog.storage.frames import create_small_df, create_empty_df

WEIGHT_SCHEMA = "term string, odds_ratio double, fired bigint"


def rule_weight_fit(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = STANDARD_RULES,
    penalty: float = 0.005,
) -> DataFrame:
    """Estimate each rule's fraud odds ratio, for comparison with its manually assigned points.

    The logistic regression loss depends only on the event and fraud counts per combination of
    fired rules. Spark aggregates those in one pass; seven rules give at most 128 rows.
    """
    events = normalize_rule_inputs(read_table(spark, data_dir, "auth_events"))
    labels = fraud_labels(read_table(spark, data_dir, "fraud_reviews"))
    event_bitmasks = events.select(
        "log_id", *to_aliased_columns(fired=fired_rules_bitmask(rules))
    )
    bitmask_counts = (
        deduplicate_events(
            lookup(event_bitmasks, labels, ["log_id"], "inner"), "fired", "label"
        )
        .groupBy("fired")
        .agg(*to_aliased_columns(events="count(*)", frauds="count_if(label)"))
    )
    bitmasks, event_counts, fraud_counts = (
        np.array(sorted(bitmask_counts.collect()), dtype=np.int64).reshape(-1, 3).T
    )
    if not 0 < fraud_counts.sum() < event_counts.sum():
        return create_empty_df(spark, WEIGHT_SCHEMA)

    features = np.column_stack(
        [np.ones_like(bitmasks), (bitmasks[:, None] >> np.arange(len(rules))) & 1]
    )
    terms = ["INTERCEPT", *(rule.name for rule in rules)]
    odds_ratios = np.exp(
        _fit_logistic_regression(features, event_counts, fraud_counts, penalty)
    )
    rows = zip(
        terms, odds_ratios.tolist(), (event_counts @ features).tolist(), strict=True
    )
    return create_small_df(spark, list(rows), WEIGHT_SCHEMA)


def _fit_logistic_regression(
    features: np.ndarray,
    event_counts: np.ndarray,
    fraud_counts: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise mean log loss plus an L2 ``penalty`` on all weights except the intercept."""
    event_share = event_counts / event_counts.sum()
    fraud_share = fraud_counts / event_counts.sum()
    ridge = np.append(0.0, np.full(features.shape[1] - 1, penalty))

    def loss(weights: np.ndarray) -> float:
        margin = features @ weights
        return (
            event_share @ np.logaddexp(0, margin)
            - fraud_share @ margin
            + ridge @ weights**2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (event_share * probs - fraud_share) + 2 * ridge * weights
        )
        hessian = (
            features.T * event_share * probs * (1 - probs)
        ) @ features + 2 * np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        # Backtracking line search: a full Newton step can overshoot far from the optimum.
        while np.abs(step).max() > 1e-3 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            return weights
