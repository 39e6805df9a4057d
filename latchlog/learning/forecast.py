"""Forecast each host's hourly traffic for stream and cluster capacity planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.functions.time import hour_start, timestamp
from latchlog.operators.events import IN_HOST_HISTORY, deduplicate_events
from latchlog.sources.tables import read_table
from latchlog.storage.workspace import materialize

FORECAST_FROM = "2026-01-12 00:00:00"
HALF_LIFE_DAYS = 28

_CALENDAR_FEATURES = {"hour": "hour(hour_start)", "weekday": "weekday(hour_start)"}


def forecast_hours(history: DataFrame, start: str, hours: int) -> DataFrame:
    """Forecast hourly traffic per host, returning (hostname, hour_start, forecast).

    ``history`` holds the (hostname, hour_start, events) counts before ``start``.

    Each forecast is the product of the weekday's mean volume, the hour's share of daily traffic
    and the host's share of all traffic. Daily and weekly seasonality are pooled across hosts to
    reduce noise from low-traffic hosts. Weights decay exponentially with age so that the level
    tracks growth.
    """
    weight_expr = (
        f"pow(0.5, date_diff({timestamp(start)}, hour_start) / {HALF_LIFE_DAYS})"
    )
    weighted = history.withColumns(
        columns(weight=weight_expr, day="date(hour_start)", **_CALENDAR_FEATURES)
    )
    volume_expr = "sum(weight * events)"
    host_volumes = weighted.groupBy("hostname").agg(
        *to_aliased_columns(of_host=volume_expr)
    )
    daily_seasonality = weighted.groupBy("hour").agg(
        *to_aliased_columns(of_hour=volume_expr)
    )
    daily_volumes = weighted.groupBy("weekday", "day", "weight").agg(
        *to_aliased_columns(volume=volume_expr)
    )
    daily_mean_expr = "try_divide(sum(volume), sum(weight))"
    weekly_seasonality = daily_volumes.groupBy("weekday").agg(
        *to_aliased_columns(day_volume=daily_mean_expr)
    )
    overall_stats = daily_volumes.selectExpr(
        f"struct(sum(volume) AS volume, {daily_mean_expr} AS day_volume)"
    )

    horizon_expr = f"explode(sequence(0, {hours - 1})) AS ahead"
    forecast_expr = """coalesce(day_volume, overall.day_volume)
        * try_divide(of_hour, overall.volume) * try_divide(of_host, overall.volume)"""
    # Broadcast the seasonality tables, which have only 24 and 7 rows.
    return (
        host_volumes.selectExpr("*", horizon_expr)
        .withColumns(
            columns(hour_start=f"timestampadd(HOUR, ahead, {timestamp(start)})")
        )
        .withColumns(
            {**columns(**_CALENDAR_FEATURES), "overall": overall_stats.scalar()}
        )
        .join(broadcast(daily_seasonality), "hour", "left")
        .join(broadcast(weekly_seasonality), "weekday", "left")
        .selectExpr(
            "hostname", "hour_start", f"coalesce({forecast_expr}, 0) AS forecast"
        )
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, start: str = FORECAST_FROM, hours: int = 168
) -> DataFrame:
    """Return each host's hourly forecast alongside the actual counts, for one week by default."""
    events = read_table(spark, data_dir, "auth_events").filter(IN_HOST_HISTORY)
    hourly_counts = materialize(
        deduplicate_events(events, "hostname", hour_start=hour_start("event_time"))
        .groupBy("hostname", "hour_start")
        .agg(*to_aliased_columns(events="count(*)"))
    )
    return (
        forecast_hours(
            hourly_counts.filter(f"hour_start < {timestamp(start)}"), start, hours
        )
        .join(hourly_counts, ["hostname", "hour_start"], "left")
        .selectExpr(
            "hostname", "hour_start", "forecast", "coalesce(events, 0) AS actual"
        )
    )
