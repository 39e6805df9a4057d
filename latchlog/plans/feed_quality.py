"""Data quality reports on the contents and processing outcomes of the JSON feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from latchlog.functions import json
from latchlog.functions.sql import (
    columns,
    expand_template,
    literals,
    to_aliased_columns,
)
from latchlog.functions.time import millis_between
from latchlog.operators import auth_feed, ordered, session_feed
from latchlog.operators.fields import Key
from latchlog.operators.message_feed import DECLARED_LATENESS_MS, parse_messages
from latchlog.operators.records import parse_json_members
from latchlog.sources.tables import read_combined_feeds, read_table
from latchlog.storage.workspace import materialize

_ARRIVAL_DAY = "date(arrived_at) AS arrival_day"
_OUTCOMES = ("blank", "dropped", "envelopes", "enriched")


def record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per feed and day by outcome: blank, dropped, error envelope or enriched.

    The four outcomes sum to ``received``, so every record is accounted for. Only the session feed
    drops records. ``suspicious`` uses each feed's own definition.
    """
    auth_df = auth_feed.classify_records(read_table(spark, data_dir, "auth_stream"))
    session_df = session_feed.classify_records(
        read_table(spark, data_dir, "session_stream")
    )
    common_cols = _ARRIVAL_DAY, "fate", "is_suspicious"
    count_cols = to_aliased_columns(
        received="count(*)",
        **expand_template("count_if(fate = '{}')", _OUTCOMES),
        suspicious="count_if(is_suspicious)",
    )
    return (
        auth_df.selectExpr("'auth' AS feed", *common_cols)
        .union(session_df.selectExpr("'session' AS feed", *common_cols))
        .groupBy("feed", "arrival_day")
        .agg(*count_cols)
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's JSON keys and types, with counts and first and last seen dates.

    This reveals schema drift, as producers add keys and change types without notice. ``share`` is
    the fraction of the feed's objects with that key and type. An explicit null is a separate type.
    """
    members_df = (
        parse_json_members(read_combined_feeds(spark, data_dir))
        .selectExpr("feed", _ARRIVAL_DAY, "members")
        .selectExpr(
            "feed", "arrival_day", "posexplode_outer(members) AS (place, key, value)"
        )
        .withColumns(columns(type="substring_index(schema_of_variant(value), '<', 1)"))
    )
    # Count each object once: at its first member, or at the null row emitted for an empty object.
    agg_cols = to_aliased_columns(
        record_count="count(*)",
        objects="count_if(coalesce(place, 0) = 0)",
        first_day="min(arrival_day)",
        last_day="max(arrival_day)",
    )
    group_cols = to_aliased_columns(field_name="key", json_type=json.type_name("type"))
    profile_df = materialize(members_df.groupBy("feed", *group_cols).agg(*agg_cols))
    # Safe to broadcast: one row for each of the two feeds.
    feed_totals_df = profile_df.groupBy("feed").agg(
        *to_aliased_columns(feed_objects="sum(objects)")
    )
    return (
        profile_df.filter("field_name IS NOT NULL")
        .join(broadcast(feed_totals_df), "feed")
        .selectExpr(
            "feed",
            "field_name",
            "json_type",
            "record_count",
            "record_count / feed_objects AS share",
            "first_day",
            "last_day",
        )
    )


def failed_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the producer, the risk job and the alert rule classify failed sign-ins.

    Dashboards built on different definitions can be reconciled with these counts. ``by_sender`` is
    null if the record has no boolean flag, in which case ``agree`` compares the other two.
    """
    scored_df = auth_feed.score_objects(
        read_table(spark, data_dir, "auth_stream"),
        by_sender=Key("is_failed_auth", typed=True).boolean(),
    )
    derived_flags = to_aliased_columns(
        by_risk_job="is_failed_auth",
        by_alert_rule=f"auth_status IN ({literals(session_feed.FAILED_STATUSES)})",
    )
    failure_flags = "by_sender, by_risk_job, by_alert_rule"
    return (
        scored_df.groupBy("auth_status", "by_sender", *derived_flags)
        .agg(*to_aliased_columns(record_count="count(*)"))
        .withColumns(
            columns(agree=f"least({failure_flags}) = greatest({failure_flags})")
        )
    )


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the messages that arrive out of order or exceed the declared lateness.

    Lateness is how far a message's event time trails the maximum event time seen earlier in the
    whole stream. The ``late`` messages are those that a watermark could drop from a windowed job.
    """
    messages_df = parse_messages(read_table(spark, data_dir, "message_stream"))
    running_max_df = ordered.running(
        materialize(messages_df.selectExpr("seq_no", _ARRIVAL_DAY, "event_time")),
        keys=[],
        order=["seq_no"],
        newest=ordered.running_max("event_time"),
    )
    lateness_ms = f"greatest({millis_between('event_time', 'newest')}, 0)"
    return running_max_df.groupBy("arrival_day").agg(
        *to_aliased_columns(
            row_count="count(*)",
            untimed="count_if(event_time IS NULL)",
            out_of_order=f"count_if({lateness_ms} > 0)",
            late=f"count_if({lateness_ms} > {DECLARED_LATENESS_MS})",
            max_behind_ms=f"max({lateness_ms})",
        )
    )
