"""Test the physical plan properties that keep queries efficient at scale."""

import datetime as dt
import re

import pytest

from latchlog.operators import auth_feed, session_feed
from latchlog.operators.events import filter_date_range
from latchlog.plans import transport
from latchlog.registry import QUERIES
from latchlog.sources.tables import read_table
from tests.support import get_executed_plan

# The corrupt-record option identifies full parses, which run on every record.
FULL_PARSE_MARKER = "columnNameOfCorruptRecord"


def explain_plan(df, mode="formatted"):
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, mode)


@pytest.mark.parametrize(
    "name",
    [
        "auth_rule_inputs",
        "auth_output_documents",
        "auth_message_parse",
        "session_output_documents",
        "session_log_lines",
    ],
)
def test_record_transforms_parse_once_with_codegen_and_no_shuffle(
    spark, awkward_tables, name
):
    result_df = QUERIES[name](spark, awkward_tables.dir)
    plan = explain_plan(result_df)
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count(FULL_PARSE_MARKER) == 1
    method_sizes = re.findall(
        r"maxMethodCodeSize:(-?\d+)", explain_plan(result_df, "codegen")
    )
    assert method_sizes and all(0 < int(size) < 8000 for size in method_sizes)


def test_filters_on_derived_columns_do_not_duplicate_parsing(spark, awkward_tables):
    records_df = read_table(spark, awkward_tables.dir, "auth_stream")
    high_risk_df = auth_feed.score_objects(records_df).filter(
        "risk_level = 'HIGH' AND is_failed_auth"
    )
    for result_df in (high_risk_df, session_feed.get_alerts(records_df)):
        assert explain_plan(result_df).count(FULL_PARSE_MARKER) == 1


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("country_hops", {"log_id", "event_time", "user_id", "auth_status", "country"}),
        ("error_detail_lookup", {"log_id", "error_msg_id", "code", "detail"}),
        ("delivery_reconciliation", {"seq_no", "sent_at", "error_code", "arrived_at"}),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_tables, name, wanted):
    schemas = re.findall(
        r"ReadSchema: (.*)", explain_plan(QUERIES[name](spark, awkward_tables.dir))
    )
    assert set(re.findall(r"(\w+):", "".join(schemas))) == wanted


def test_date_range_filter_is_pushed_down(spark, awkward_tables):
    events_df = read_table(spark, awkward_tables.dir, "auth_events")
    day = dt.date(2026, 1, 4)
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", explain_plan(filter_date_range(events_df, day, day))
    )
    assert (
        "GreaterThanOrEqual(event_time" in pushed_filters
        and "LessThan(event_time" in pushed_filters
    )


@pytest.fixture
def in_one_plan(monkeypatch):
    """Disable materialization in the transport reports so all steps appear in a single plan."""
    monkeypatch.setattr(transport, "materialize", lambda df: df)


@pytest.mark.parametrize("name", ["top_risk_users_daily", "topic_peek"])
def test_top_n_applies_partial_limit_before_shuffle(
    spark, awkward_tables, in_one_plan, name
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_tables.dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("name", ["topic_offset_audit", "topic_peek"])
def test_message_values_are_neither_sorted_nor_shuffled(
    spark, awkward_tables, in_one_plan, name
):
    plan = explain_plan(QUERIES[name](spark, awkward_tables.dir))
    sort_and_shuffle_inputs = re.findall(r"\) (?:Sort|Exchange)\nInput (.*)", plan)
    assert sort_and_shuffle_inputs and "msg_value" not in " ".join(
        sort_and_shuffle_inputs
    )


def test_preview_applies_row_limit(spark, awkward_tables):
    preview_df = QUERIES["remote_table_preview"](spark, awkward_tables.dir)
    assert "CollectLimit 5" in get_executed_plan(preview_df)
    unmatched_rows = [
        (row.id, row.data) for row in awkward_tables.rows("remote_customers")
    ]
    rows = preview_df.collect()
    assert len(rows) == 5
    for row in rows:
        unmatched_rows.remove(tuple(row))
