"""Tests for synthetic traffic: determinism, value distributions and compatibility with the jobs."""

import datetime as dt
import json
import re
from collections import Counter

import pytest

from latchlog.jobs.cleaning import validate_records
from latchlog.operators import session_feed
from latchlog.registry import QUERIES
from latchlog.sources import synthetic
from tests.support import assert_rows, create_df, collect_rows


@pytest.fixture
def ticks(spark):
    return synthetic.range_ticks(
        spark, 5000, "2026-01-01", dt.timedelta(milliseconds=200)
    )


@pytest.mark.parametrize(
    "generate",
    [synthetic.auth_traffic, synthetic.session_traffic, synthetic.transaction_ticker],
)
def test_output_depends_on_seed_but_not_partitioning(ticks, generate):
    sample_df = ticks.filter("seq_no < 200")
    baseline_rows = set(collect_rows(generate(sample_df, seed=1)))
    assert baseline_rows == set(
        collect_rows(generate(sample_df.repartition(5), seed=1))
    )
    assert not baseline_rows & set(collect_rows(generate(sample_df, seed=2)))


def test_auth_traffic_matches_configured_distribution(ticks):
    payloads = collect_rows(synthetic.auth_traffic(ticks).select("payload"))
    records = [json.loads(payload) for (payload,) in payloads]
    status_counts = Counter(record["auth_status"] for record in records)
    percentages = {
        status: 100 * count / len(records) for status, count in status_counts.items()
    }
    assert percentages == pytest.approx(synthetic.AUTH_STATUS_WEIGHTS, abs=2)
    internal_ip_count = sum(
        record["ip_address"].startswith(("10.", "192.168.")) for record in records
    )
    assert internal_ip_count / len(records) == pytest.approx(0.4, abs=0.03)
    for record in records:
        assert 2 <= len(record["session_ids"]) <= 4
        failure_indicators = (
            record["failed_attempts"],
            record["ErrorMsgId"],
            record["error_detail"],
        )
        assert set(map(bool, failure_indicators)) == {record["is_failed_auth"]}


def test_auth_traffic_passes_validation_and_its_log_lines_parse(spark, ticks, tmp_path):
    synthetic.auth_traffic(ticks).write.parquet(str(tmp_path / "auth_stream.parquet"))
    error_codes_df = create_df(
        spark, "error_codes", [dict(code=code) for code in synthetic.ERROR_CODES]
    )
    validated_df = validate_records(
        spark.read.parquet(str(tmp_path / "auth_stream.parquet")), error_codes_df
    )
    assert_rows(validated_df.groupBy("verdict").count(), [("clean", 5000)])
    parsed_df = QUERIES["auth_message_parse"](spark, str(tmp_path))
    assert parsed_df.filter("parsed AND status_agrees").count() == 5000


def test_session_traffic_produces_expected_alert_rate(ticks):
    valid_df = session_feed.get_valid_records(synthetic.session_traffic(ticks))
    valid_count, alert_count = valid_df.selectExpr(
        "count(*)", "count_if(is_suspicious)"
    ).first()
    assert valid_count == 5000 and alert_count / valid_count == pytest.approx(
        3 / 5 * 2 / 7, abs=0.02
    )


def test_ticker_lines_contain_offset_and_amount_below_1000(ticks):
    rows = collect_rows(
        synthetic.transaction_ticker(ticks).selectExpr("offset_no", "string(msg_value)")
    )
    assert len(rows) == 5000
    for offset, line in rows:
        assert re.fullmatch(rf"Transaction-{offset} \| Amount: \d{{1,3}}\.\d\d?", line)
