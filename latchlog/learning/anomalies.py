"""Unsupervised anomaly scoring of events against each user's behavioural baseline.

The unit of observation is a visit: a user's events on one day with the same feature values. Each
event is scored against the user's other visits only (leave-one-out), so that an intruder's events
don't make one another look normal.
"""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.numbers import is_finite
from latchlog.functions.sql import columns, expand_template, to_aliased_columns
from latchlog.functions.text import network_prefix
from latchlog.operators.events import deduplicate_events, score_events
from latchlog.operators.joins import lookup
from latchlog.sources.tables import read_table
from latchlog.storage.workspace import materialize

# Categorical behaviour features, as strings that are null when the event lacks the value.
BEHAVIOUR_FEATURES = {
    "hour": "string(hour(event_time) div 4)",
    "country": "nullif(upper(trim(country)), '')",
    "network": f"nullif({network_prefix('trim(ip_address)', parts=2)}, '')",
}
# Number of visits or payments at which a user's history has the same weight as the global prior.
_PRIOR_WEIGHT = 2
# Variance floor for log amounts, which covers users who always pay the same amount.
_MIN_VARIANCE = 0.25

_VISIT_KEY = ["user_id", "day", *BEHAVIOUR_FEATURES]
# Sufficient statistics for the mean and variance of ``size``, the log of an amount.
_SPENDING_AGGREGATES = {
    "payments": "count(size)",
    "size_sum": "sum(coalesce(size, 0))",
    "square_sum": "sum(coalesce(size * size, 0))",
}


def _compute_feature_surprisal(visits: DataFrame) -> DataFrame:
    """Compute the leave-one-out surprisal (negative log probability) per user, feature and value.

    The estimate is smoothed towards the value's global frequency when the user has few visits.
    """
    user_counts = materialize(
        visits.unpivot("user_id", list(BEHAVIOUR_FEATURES), "habit", "value")
        .filter("value IS NOT NULL")
        .groupBy("user_id", "habit", "value")
        .agg(*to_aliased_columns(own="count(*)"))
    )
    keys_by_total = {
        "of_user": ["user_id", "habit"],
        "of_value": ["habit", "value"],
        "of_all": ["habit"],
    }
    with_totals = user_counts
    for name, keys in keys_by_total.items():
        with_totals = lookup(
            with_totals,
            user_counts.groupBy(*keys).agg(*to_aliased_columns(**{name: "sum(own)"})),
            keys,
            "inner",
        )
    surprisal_expr = f"ln((of_user - 1 + {_PRIOR_WEIGHT}) / (own - 1 + {_PRIOR_WEIGHT} * of_value / of_all))"
    return with_totals.select(
        "user_id", "habit", "value", *to_aliased_columns(surprise=surprisal_expr)
    )


def _score_visits(visits: DataFrame) -> DataFrame:
    """Return each visit's feature surprisals and the spending totals of the user's other visits."""
    surprisals = materialize(_compute_feature_surprisal(visits))
    user_aggregates = {f"all_{name}": f"sum({name})" for name in _SPENDING_AGGREGATES}
    scored = lookup(
        visits,
        visits.groupBy("user_id").agg(*to_aliased_columns(**user_aggregates)),
        ["user_id"],
    )
    for feature in BEHAVIOUR_FEATURES:
        feature_surprisals = surprisals.filter(f"habit = '{feature}'").drop("habit")
        renamed = feature_surprisals.toDF("user_id", feature, f"{feature}_surprise")
        scored = lookup(scored, renamed, ["user_id", feature])
    surprisal_exprs = expand_template(
        "coalesce({}, 0)", [f"{feature}_surprise" for feature in BEHAVIOUR_FEATURES]
    )
    return scored.select(
        *_VISIT_KEY,
        *to_aliased_columns(
            **surprisal_exprs, **expand_template("all_{0} - {0}", _SPENDING_AGGREGATES)
        ),
    )


def _amount_surprisal() -> str:
    """Build SQL for half the squared z-score of a log amount relative to the user's other visits.

    Only deviations above the mean count.
    """
    mean = f"((size_sum + {_PRIOR_WEIGHT} * usual.mean) / (payments + {_PRIOR_WEIGHT}))"
    mean_square = f"((square_sum + {_PRIOR_WEIGHT} * usual.square) / (payments + {_PRIOR_WEIGHT}))"
    variance = f"greatest({mean_square} - pow({mean}, 2), {_MIN_VARIANCE}D)"
    return f"pow(greatest(size - {mean}, 0), 2) / (2 * {variance})"


def event_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event's deviation from its user's usual hours, locations and amounts.

    No labels are needed. Each component is a surprisal in nats, or 0 if the field is missing.
    ``anomaly_score`` is their sum and ``main_factor`` names the largest. A high score with a
    ``risk_score`` of 0 indicates an anomaly that the static rules miss.
    """
    scored = score_events(
        read_table(spark, data_dir, "auth_events").filter("user_id != ''")
    )
    log_amount = f"if(amount > 0 AND {is_finite('amount')}, ln(amount), NULL)"
    events = materialize(
        deduplicate_events(
            scored,
            "user_id",
            "risk_score",
            day="date(event_time)",
            size=log_amount,
            **BEHAVIOUR_FEATURES,
        )
    )
    visits = materialize(
        events.groupBy(*_VISIT_KEY).agg(*to_aliased_columns(**_SPENDING_AGGREGATES))
    )
    global_moments = visits.selectExpr(
        """struct(try_divide(sum(size_sum), sum(payments)) AS mean,
            try_divide(sum(square_sum), sum(payments)) AS square)"""
    )

    factors = [*BEHAVIOUR_FEATURES, "amount"]
    surprisal_columns = [f"{factor}_surprise" for factor in factors]
    factor_structs = ", ".join(
        f"struct({name}_surprise AS part, '{name}' AS factor)" for name in factors
    )
    return (
        lookup(events, _score_visits(visits), _VISIT_KEY)
        .withColumn("usual", global_moments.scalar())
        .withColumns(columns(amount_surprise=_amount_surprisal()))
        .selectExpr(
            "log_id",
            "user_id",
            *surprisal_columns,
            f"{' + '.join(surprisal_columns)} AS anomaly_score",
            f"greatest({factor_structs}).factor AS main_factor",
            "risk_score",
        )
    )
