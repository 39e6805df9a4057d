"""Fraud classifier for auth events, trained on analyst review labels."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.functions.text import network_prefix
from latchlog.functions.time import timestamp
from latchlog.operators.events import (
    fraud_labels,
    deduplicate_events,
    normalize_rule_inputs,
)
from latchlog.operators.joins import lookup
from latchlog.operators.rules import STANDARD_RULES, risk_score
from latchlog.sources.tables import read_table
from latchlog.storage.tables import new_edition
from latchlog.storage.workspace import materialize, create_scratch_workspace

log = logging.getLogger(__name__)

TRAINING_CUTOFF = "2026-01-12 00:00:00"
_PROBABILITY_DIGITS = 6
_EXAMPLES_PER_TASK = 250_000

# Low-cardinality features derived from the event alone, so many events share one training example.
_ACTION = "substring_index(upper(event_type), '-', -1)"
FRAUD_FEATURES = {
    "action": _ACTION,
    "outcome": f"concat({_ACTION}, '/', auth_status)",
    "attempts": "string(least(greatest(failed_attempts, 0), 5))",
    "error": "string(error_msg_id)",
    "size": "string(floor(2 * log10(greatest(amount, 1))))",
    "is_large": "string(amount >= 1000)",
    "origin": "country",
    "network": network_prefix("ip_address", parts=1),
    "part_of_day": "string(hour(event_time) div 3)",
    "night_outcome": "concat(hour(event_time) < 6, '/', auth_status)",
}


def train_fraud_model(events: DataFrame, labels: DataFrame) -> PipelineModel:
    """Fit a logistic regression on labelled events, weighting distinct examples by their count."""
    labelled = lookup(normalize_rule_inputs(events), labels, ["log_id"], "inner")
    # One all-null example per class keeps the fit finite when a class is missing or very rare.
    prior = events.sparkSession.sql("SELECT explode(array(0, 1)) AS label, 1L AS count")
    examples = materialize(
        deduplicate_events(labelled, label="int(label)", **FRAUD_FEATURES)
        .groupBy(*FRAUD_FEATURES, "label")
        .count()
        .unionByName(prior, allowMissingColumns=True)
    )
    # Repartition and sort by content so the fit doesn't depend on the input partitioning.
    num_partitions = examples.count() // _EXAMPLES_PER_TASK + 1
    train_df = examples.repartition(
        num_partitions, *FRAUD_FEATURES
    ).sortWithinPartitions(*FRAUD_FEATURES, "label")
    stages = [
        FeatureHasher(
            inputCols=list(FRAUD_FEATURES), outputCol="features", numFeatures=1 << 14
        ),
        LogisticRegression(
            weightCol="count", regParam=0.002, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score_fraud(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Return (log_id, risk_score, fraud_probability) for each distinct event."""
    features = deduplicate_events(
        normalize_rule_inputs(events),
        risk_score=risk_score(STANDARD_RULES),
        **FRAUD_FEATURES,
    )
    scored = model.transform(features)
    probability = f"round(chances[1], {_PROBABILITY_DIGITS}) AS fraud_probability"
    return scored.withColumn(
        "chances", vector_to_array(scored["probability"])
    ).selectExpr("log_id", "risk_score", probability)


def compute_roc_auc(scored: DataFrame, *score_cols: str) -> dict[str, float | None]:
    """Compute the ROC AUC of each score column, counting ties as half.

    The window processes one row per distinct score, so scores must be integers or rounded.
    """
    negatives_below = "sum(honest) OVER (PARTITION BY name ORDER BY value) - honest / 2"
    auc_df = (
        scored.filter("label IS NOT NULL")
        .unpivot("label", score_cols, "name", "value")
        .groupBy("name", "value")
        .agg(
            *to_aliased_columns(
                fraud="double(count_if(label))", honest="count_if(NOT label)"
            )
        )
        .withColumns(columns(wins=f"fraud * ({negatives_below})"))
        .groupBy("name")
        .agg(
            *to_aliased_columns(area="try_divide(sum(wins), sum(fraud) * sum(honest))")
        )
    )
    return dict.fromkeys(score_cols) | dict(auc_df.collect())


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a fraud model on the data available before a cutoff and score the later events.

    Writes a new version of ``output`` containing ``model`` and ``evaluation.json``, which reports
    the ROC AUC of both the model and the rule-based risk score.
    """
    events = read_table(spark, data_dir, "auth_events")
    reviews = read_table(spark, data_dir, "fraud_reviews")
    train_labels = fraud_labels(reviews.filter(f"reviewed_at < {timestamp(cut)}"))
    model = train_fraud_model(
        events.filter(f"event_time < {timestamp(cut)}"), train_labels
    )
    with new_edition(
        spark, output or create_scratch_workspace(spark, "fraud").uri
    ) as folder:
        model.save(folder.path("model"))
        saved_model = PipelineModel.load(folder.path("model"))
        predictions = score_fraud(
            events.filter(f"event_time >= {timestamp(cut)}"), saved_model
        )
        scored = materialize(predictions.join(fraud_labels(reviews), "log_id", "left"))
        auc_by_score = compute_roc_auc(scored, "fraud_probability", "risk_score")
        log.info("area under the ROC curve: %s", auc_by_score)
        folder.write_note("evaluation.json", {"area_under_roc": auc_by_score})
    return scored.drop("risk_score")
