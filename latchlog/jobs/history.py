"""Build score, user profile and daily summary tables from the typed event history."""

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import expand_template, to_aliased_columns
from latchlog.functions.time import timestamp
from latchlog.operators.events import (
    filter_date_range,
    deduplicate_events,
    score_events,
)
from latchlog.operators.rules import (
    STANDARD_RULES,
    VERDICT_COLUMNS,
    VERDICT_SCHEMA,
    Rule,
)
from latchlog.sinks.files import TableSink
from latchlog.sources.tables import read_table
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import DayPartitionedTable, MergeTable, aggregate_by_key
from latchlog.storage.workspace import create_scratch_workspace

LOAD_CUTOFFS = ("2026-01-01 00:00:00", "2026-01-10 00:00:00")

_PROFILE_SCHEMA = (
    "user_id string, event_count bigint, failed_events bigint, score_sum bigint, max_score int,"
    " first_seen timestamp,"
    " latest struct<event_time: timestamp, log_id: string, auth_status: string>"
)
_LEDGER_SCHEMA = f"log_id string, sent_at timestamp, {_PROFILE_SCHEMA}, load_no bigint"

# Each sketch has 2 ** 15 registers, uses about 16 KiB and has a relative error of about 0.6%.
_HLL_LG_CONFIG_K = 15
_SKETCH_COLUMNS = {"users": "user_id", "addresses": "ip_address"}
_UNION_ESTIMATE_SQL = "hll_sketch_estimate(hll_union_agg({}))"


def scored_history_table(spark: SparkSession, location: str) -> DayPartitionedTable:
    return DayPartitionedTable(
        spark, location, f"log_id string, event_day date, {VERDICT_SCHEMA}"
    )


def risk_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Backfill risk scores into a table partitioned by event day, using the streaming job's rules.

    Only the days from ``first`` to ``last`` are read and overwritten. The default is all days.
    """
    table = scored_history_table(
        spark, output or create_scratch_workspace(spark, "backfill").uri
    )
    scored = score_events(
        filter_date_range(read_table(spark, data_dir, "auth_events"), first, last),
        rules,
    )
    deduplicated = deduplicate_events(
        scored, *VERDICT_COLUMNS, event_day="date(event_time)"
    )
    table.replace_days(deduplicated, "event_day", first, last)
    return table.read()


def _profiles_table(spark: SparkSession, location: str) -> MergeTable:
    merge_fn = aggregate_by_key(
        ["user_id"],
        **expand_template("sum({})", ["event_count", "failed_events", "score_sum"]),
        max_score="max(max_score)",
        first_seen="min(first_seen)",
        latest="max(latest)",
    )
    return MergeTable(spark, location, _PROFILE_SCHEMA, merge_fn)


def merge_profiles(
    events: DataFrame, location: str, sent_at_filter: str = "true"
) -> None:
    """Merge a load's previously unprocessed events into the stored profiles.

    New events are recorded in a ledger first, so loads may overlap, be replayed or gain events.
    ``sent_at_filter`` is a predicate on ``sent_at`` that selects the load and restricts the
    ledger ID lookup to the same time range.
    """
    profiles = _profiles_table(events.sparkSession, location)
    ledger = TableSink(
        events.sparkSession, f"{location}/ledger", _LEDGER_SCHEMA, "load_no"
    )

    def get_next_load_id() -> LoadId:
        return LoadId("events", profiles.version().number)

    def merge_load(load_id: LoadId) -> None:
        ledger_entries = ledger.read_partitions([str(load_id.number)])
        profiles.merge(ledger_entries.drop("log_id", "sent_at", "load_no"), load_id)

    if ledger.finish(get_next_load_id()):
        merge_load(get_next_load_id())
    scored = score_events(events.filter("user_id != ''")).select(
        "*", "producer_meta.sent_at"
    )
    event_columns = (
        "user_id",
        "sent_at",
        "event_time",
        "auth_status",
        "is_failed_auth",
        "risk_score",
    )
    processed_ids = ledger.read().filter(sent_at_filter).select("log_id")
    new_events = deduplicate_events(scored.filter(sent_at_filter), *event_columns).join(
        processed_ids, "log_id", "left_anti"
    )
    load_id = get_next_load_id()
    profile_columns = to_aliased_columns(
        event_count="1L",
        failed_events="bigint(is_failed_auth)",
        score_sum="bigint(risk_score)",
        max_score="risk_score",
        first_seen="event_time",
        latest="struct(event_time, log_id, auth_status)",
        load_no=str(load_id.number),
    )
    ledger.write(
        new_events.select("log_id", "sent_at", "user_id", *profile_columns), load_id
    )
    merge_load(load_id)


def read_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Return each user's totals with the time and status of their latest event."""
    latest_columns = (
        "latest.event_time AS last_seen",
        "latest.auth_status AS last_status",
    )
    return (
        _profiles_table(spark, location)
        .read()
        .selectExpr("* EXCEPT (latest)", *latest_columns)
    )


def user_risk_profile_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Build a stored risk profile per user by merging loads incrementally.

    ``cuts`` are the ``sent_at`` cutoffs that split the events into loads. Events with a null
    ``sent_at`` go in the last load.
    """
    output = output or create_scratch_workspace(spark, "profiles").uri
    events = read_table(spark, data_dir, "auth_events")
    for start, end in pairwise([None, *cuts, None]):
        start_filter = (
            f"(sent_at >= {timestamp(start)} OR sent_at IS NULL)" if start else "true"
        )
        end_filter = f"sent_at < {timestamp(end)}" if end else "true"
        merge_profiles(events, output, f"{start_filter} AND {end_filter}")
    return read_profiles(spark, output)


def _sketches_table(spark: SparkSession, location: str) -> MergeTable:
    merge_fn = aggregate_by_key(
        ["event_day"], **expand_template("hll_union_agg({})", _SKETCH_COLUMNS)
    )
    return MergeTable(
        spark, location, "event_day date, users binary, addresses binary", merge_fn
    )


def merge_activity_sketches(events: DataFrame, location: str) -> None:
    """Merge events into the stored daily HyperLogLog sketches. Duplicate values count once."""
    sketch_exprs = {
        name: f"hll_sketch_agg(binary(nullif({column}, '')), {_HLL_LG_CONFIG_K})"
        for name, column in _SKETCH_COLUMNS.items()
    }
    events_by_day = events.filter("event_time IS NOT NULL").groupBy(
        *to_aliased_columns(event_day="date(event_time)")
    )
    table = _sketches_table(events.sparkSession, location)
    table.merge(events_by_day.agg(*to_aliased_columns(**sketch_exprs)))


def read_active_counts(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct users and addresses per day and trailing week using only stored sketches."""
    estimate_templates = {
        "day": "max(if(event_day = week_end, hll_sketch_estimate({}), NULL))",
        "week": _UNION_ESTIMATE_SQL,
    }
    count_exprs = {
        f"{name}_{period}": template.format(name)
        for period, template in estimate_templates.items()
        for name in _SKETCH_COLUMNS
    }
    return (
        _sketches_table(spark, location)
        .read()
        .selectExpr(
            "*", "explode(sequence(event_day, date_add(event_day, 6))) AS week_end"
        )
        .groupBy("week_end")
        .agg(*to_aliased_columns(**count_exprs))
        .filter("users_day IS NOT NULL")
        .withColumnRenamed("week_end", "event_day")
    )


def count_active(
    spark: SparkSession, location: str, first: dt.date, last: dt.date
) -> DataFrame:
    """Return one row with the estimated distinct ``users`` and ``addresses`` in a date range."""
    sketches = _sketches_table(spark, location).read()
    in_range = sketches.filter(f"event_day BETWEEN DATE '{first}' AND DATE '{last}'")
    return in_range.agg(
        *to_aliased_columns(**expand_template(_UNION_ESTIMATE_SQL, _SKETCH_COLUMNS))
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users and addresses per day and per trailing week.

    Distinct counts aren't additive across days, but the daily sketches in ``output`` can be
    merged.
    """
    location = output or create_scratch_workspace(spark, "activity").uri
    merge_activity_sketches(read_table(spark, data_dir, "auth_events"), location)
    return read_active_counts(spark, location)
