"""Test each query with an exact result against its SQL or brute-force reference implementation."""

import pytest

from latchlog.registry import QUERIES
from tests.expected import REFERENCE_QUERIES, SQL_STATEMENTS, assert_result


@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES | SQL_STATEMENTS))
def test_query_returns_expected_rows(spark, tables, name):
    assert_result(name, QUERIES[name](spark, tables.dir), tables)


@pytest.mark.parametrize(
    "name", ["risk_scoring_job", "session_alert_job", "risk_backfill"]
)
def test_main_jobs_on_recorded_traffic(spark, recorded, name):
    tables = recorded("sf0.01")
    assert_result(name, QUERIES[name](spark, tables.dir), tables)


@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES | SQL_STATEMENTS))
def test_reference_results_are_non_empty_for_edge_case_tables(awkward_tables, name):
    if name in SQL_STATEMENTS:
        assert awkward_tables.sql(SQL_STATEMENTS[name])[1]
    else:
        assert list(REFERENCE_QUERIES[name][1](awkward_tables))
