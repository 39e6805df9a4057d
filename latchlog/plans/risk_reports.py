"""Summaries of scored traffic for dashboards and analysts."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import (
    columns,
    expand_template,
    literal,
    literals,
    to_aliased_columns,
)
from latchlog.operators import auth_feed
from latchlog.operators.events import IN_USER_HISTORY, deduplicate_events, score_events
from latchlog.operators.joins import lookup
from latchlog.operators.rules import RISK_LEVEL_THRESHOLDS
from latchlog.sources.tables import read_table
from latchlog.storage.tables import publish
from latchlog.storage.workspace import create_scratch_workspace

CUBE_DIMENSIONS = ("event_day", "hostname", "event_type", "country")
PATTERN_COLUMNS = (
    "hostname",
    "jvm_id",
    "event_type",
    "country",
    "app_url",
    "ip_address",
)


def risk_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authentication records, failures and users per risk level.

    Every level has a row, even if empty. Resent records are not deduplicated, matching the risk
    job's output. Blank records and errors are excluded.
    """
    records = read_table(spark, data_dir, "auth_stream")
    scored = auth_feed.score_objects(records, user_id=auth_feed.USER_ID)
    # Placeholder rows with null scores ensure every level appears without affecting the counts.
    levels = spark.sql(
        f"SELECT explode(array({literals(RISK_LEVEL_THRESHOLDS)})) AS risk_level"
    )
    aggs = to_aliased_columns(
        record_count="count(risk_score)",
        failed_records="count_if(is_failed_auth)",
        score_sum="coalesce(sum(risk_score), 0)",
        user_count="count(DISTINCT user_id)",
    )
    return (
        scored.select("risk_level", "risk_score", "is_failed_auth", "user_id")
        .unionByName(levels, allowMissingColumns=True)
        .groupBy("risk_level")
        .agg(*aggs)
    )


def top_risk_users_daily(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return each day's top users by total risk score, with each user's highest-scoring event.

    This is the analysts' work queue. Ties on total score are broken by user_id, and ties on event
    score by the earliest event.
    """
    scored = score_events(
        read_table(spark, data_dir, "auth_events").filter(IN_USER_HISTORY)
    )
    aggs = to_aliased_columns(
        score_sum="sum(risk_score)",
        suspicious_events="count(*)",
        worst="min(struct(-risk_score, event_time, log_id, reasons))",
    )
    # Spark applies a limit on row_number before the shuffle, so no task processes a whole day.
    rank_expr = "row_number() OVER (PARTITION BY event_day ORDER BY score_sum DESC, user_id) AS place"
    return (
        deduplicate_events(
            scored.filter("is_suspicious"),
            "user_id",
            "event_time",
            "risk_score",
            "reasons",
        )
        .groupBy(*to_aliased_columns(event_day="date(event_time)"), "user_id")
        .agg(*aggs)
        .selectExpr(
            "event_day",
            rank_expr,
            "user_id",
            "score_sum",
            "suspicious_events",
            "worst.log_id AS worst_log_id",
            "worst.reasons AS worst_reasons",
        )
        .filter(f"place <= {size}")
    )


def build_outcome_cube(events: DataFrame) -> DataFrame:
    """Count events, failures and users for every grouping set of the cube's dimensions.

    An exact distinct user count in a plain cube would shuffle 16 copies of the input. Instead,
    events are pre-aggregated to one row per cell and user, even for high-volume users. The result
    is repartitioned by user so that all 16 grouping sets are aggregated locally for each user.
    """
    sum_aggs = to_aliased_columns(
        **expand_template("sum({})", ["events", "failed", "suspicious", "score"])
    )
    deduplicated = deduplicate_events(
        score_events(events),
        "hostname",
        "event_type",
        "is_failed_auth",
        "risk_score",
        event_day="date(event_time)",
        country="upper(country)",
        user_id="nullif(user_id, '')",
    )
    user_cells = deduplicated.groupBy(*CUBE_DIMENSIONS, "user_id").agg(
        *to_aliased_columns(
            events="count(*)",
            failed="count_if(is_failed_auth)",
            suspicious="count_if(risk_score > 0)",
            score="sum(risk_score)",
        )
    )
    grouping_conditions = {
        name: f"bit_get(subset, {bit}) = 1" for bit, name in enumerate(CUBE_DIMENSIONS)
    }
    grouping_values = {
        name: f"if({is_grouped}, {name}, NULL)"
        for name, is_grouped in grouping_conditions.items()
    }
    grouping_names = ", ".join(
        f"if({is_grouped}, '{name}', NULL)"
        for name, is_grouped in grouping_conditions.items()
    )
    return (
        user_cells.repartition("user_id")
        .selectExpr(
            "*", f"explode(sequence(0, {2 ** len(CUBE_DIMENSIONS) - 1})) AS subset"
        )
        .groupBy("subset", "user_id", *to_aliased_columns(**grouping_values))
        .agg(*sum_aggs)
        .groupBy("subset", *CUBE_DIMENSIONS)
        .agg(*sum_aggs, *to_aliased_columns(user_count="count(user_id)"))
        .selectExpr(
            f"if(subset = 0, 'all', concat_ws(',', {grouping_names})) AS grouped_by",
            *CUBE_DIMENSIONS,
            "events AS event_count",
            "failed AS failed_events",
            "suspicious AS suspicious_events",
            "user_count",
            "score / events AS mean_score",
        )
    )


def auth_outcome_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write dashboard metrics for every combination of day, host, event type and country.

    ``grouped_by`` lists a row's grouping dimensions, which distinguishes subtotals from null
    dimension values. ``user_count`` is an exact distinct count and is not additive across rows.
    """
    cube = build_outcome_cube(read_table(spark, data_dir, "auth_events"))
    return publish(
        cube, output or create_scratch_workspace(spark, "cube").path("metrics")
    )


def failure_patterns(
    spark: SparkSession, data_dir: str, least_events: int = 5, least_percent: int = 1
) -> DataFrame:
    """Find frequent combinations of host, process, event type, country, path and IP in failures.

    A combination can be frequent only if each of its values is (the Apriori property), and a column
    has at most 100 / ``least_percent`` frequent values. Infrequent values are set to null before
    events are aggregated, and only the aggregated counts are expanded into grouping sets.
    """
    scored = score_events(read_table(spark, data_dir, "auth_events"))
    total_failures, top_values = _top_failure_values(scored, 100 // least_percent)
    min_support = max(least_events, (total_failures * least_percent + 99) // 100)
    frequent_values = {name: ["NULL"] for name in PATTERN_COLUMNS}
    for name, value, failures in top_values:
        if failures >= min_support:
            frequent_values[name].append(literal(value))
    frequent_or_null = {
        c: f"if({c} IN ({', '.join(values)}), {c}, NULL)"
        for c, values in frequent_values.items()
    }

    grouping_sets = [
        list(subset)
        for size in range(1, len(PATTERN_COLUMNS) + 1)
        for subset in combinations(PATTERN_COLUMNS, size)
    ]
    is_pattern = " AND ".join(
        f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in PATTERN_COLUMNS
    )
    return (
        deduplicate_events(scored, "is_failed_auth", **frequent_or_null)
        .groupBy(*PATTERN_COLUMNS)
        .agg(
            *to_aliased_columns(
                failed_events="count_if(is_failed_auth)", event_count="count(*)"
            )
        )
        .groupingSets(grouping_sets, *PATTERN_COLUMNS)
        .agg(
            *to_aliased_columns(
                **expand_template("sum({})", ["failed_events", "event_count"]),
                is_pattern=is_pattern,
            )
        )
        .filter(f"is_pattern AND failed_events >= {min_support}")
        .selectExpr(
            "* EXCEPT (is_pattern)", "failed_events / event_count AS failure_rate"
        )
    )


def _top_failure_values(scored: DataFrame, top_n: int) -> tuple[int, list[tuple]]:
    """Return the total failure count and (column, value, failures) for each column's top values."""
    rank_expr = "row_number() OVER (PARTITION BY name ORDER BY failures DESC)"
    rows = (
        deduplicate_events(
            scored.filter("is_failed_auth"), *PATTERN_COLUMNS, overall="'all'"
        )
        .unpivot([], [*PATTERN_COLUMNS, "overall"], "name", "value")
        .filter("value != ''")
        .groupBy("name", "value")
        .agg(*to_aliased_columns(failures="count(*)"))
        .withColumns(columns(place=rank_expr))
        .filter(f"place <= {top_n}")
        .drop("place")
        .collect()
    )
    total_failures = sum(row.failures for row in rows if row.name == "overall")
    return total_failures, [row for row in rows if row.name != "overall"]


def error_detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with error descriptions and flag codes missing from the lookup table.

    ``outcome`` is 'no_error' for a code that is null or 0, and otherwise 'known' or 'unknown'.
    """
    events = deduplicate_events(
        read_table(spark, data_dir, "auth_events"), "error_msg_id"
    )
    error_codes = read_table(spark, data_dir, "error_codes").filter("code != 0")
    outcome_expr = """CASE WHEN coalesce(error_msg_id, 0) = 0 THEN 'no_error'
        WHEN error_detail IS NOT NULL THEN 'known' ELSE 'unknown' END"""
    enriched = lookup(
        events, error_codes.toDF("error_msg_id", "error_detail"), ["error_msg_id"]
    )
    return enriched.withColumns(columns(outcome=outcome_expr))
