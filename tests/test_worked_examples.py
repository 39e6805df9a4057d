"""Query tests with hand-computed expected results. All users, addresses and records are fictional."""

import datetime as dt
import math

from latchlog.registry import QUERIES
from tests.support import TableSet, assert_rows, parse_utc, make_stream_rows


def event(log_id, time, user_id="ann", auth_status="SUCCESS", **extra_fields):
    fields = dict(log_id=log_id, user_id=user_id, auth_status=auth_status)
    return dict(event_time=parse_utc(f"2026-01-{time}"), **fields, **extra_fields)


def run_query(name, spark, folder, **tables):
    return QUERIES[name](spark, TableSet.write(folder, **tables).dir)


def test_risk_score_is_broken_down_by_rule(spark, tmp_path):
    events = [
        event("a", "01", auth_status="LOCKED", failed_attempts=4),
        event("b", "01"),
    ]
    hits_df = run_query("risk_rule_hits", spark, tmp_path, auth_events=events)
    expected = [("a", 20, "REPEATED_FAILED_AUTH:4"), ("a", 25, "ACCOUNT_LOCKED")]
    assert_rows(hits_df.select("log_id", "points", "reason"), expected)


def test_lockout_causes_risk_level_drift_from_previous_day(spark, tmp_path):
    events = [event("a", "01"), event("b", "02", auth_status="LOCKED")]
    drift_df = run_query("risk_level_drift", spark, tmp_path, auth_events=events)
    # With add-one smoothing over five risk levels, two levels swap proportions of 2/6 and 1/6.
    assert_rows(drift_df, [(dt.date(2026, 1, 2), 1, 1, 2 / 6 * math.log(2))])


def test_resent_event_is_a_correction_only_if_score_changes(spark, tmp_path):
    payloads = [
        '{"id":"x"}',
        '{"id":"x"}',
        '{"id":"x","country":"IR"}',
        '{"id":"y","amount":1e4}',
    ]
    result_df = run_query(
        "risk_score_corrections",
        spark,
        tmp_path,
        auth_stream=make_stream_rows(payloads),
    )
    assert_rows(result_df, [("x", 2, 40, "HIGH", 1, 0, "NONE")])


def test_overturned_verdict_is_disputed_and_latency_uses_first_review(spark, tmp_path):
    reviews = [
        dict(
            review_id=hour,
            log_id="a",
            reviewed_at=parse_utc(f"2026-01-01 0{hour}"),
            is_fraud=hour > 2,
        )
        for hour in (2, 5)
    ]
    tables = dict(
        auth_events=[event("a", "01"), event("b", "01")], fraud_reviews=reviews
    )
    assert_rows(
        run_query("verdict_coverage", spark, tmp_path, **tables),
        [("NONE", 2, 1, 1, 1, 2.0)],
    )


def test_flags_logins_within_one_day_after_password_spray(spark, tmp_path):
    source = dict(ip_address="203.0.113.9")
    events = [
        event(f"f{n}", "01 10:30", f"user{n}", "FAILED", **source) for n in range(5)
    ]
    events += [
        event("in", "02 10:59", **source),
        event("later", "02 11:00", "bob", **source),
    ]
    events += [event("before", "01 09:59", "cem", **source)]
    result_df = run_query(
        "sprayed_account_entries", spark, tmp_path, auth_events=events
    )
    assert_rows(
        result_df,
        [
            (
                "ann",
                "203.0.113.9",
                parse_utc("2026-01-02 10:59"),
                "in",
                parse_utc("2026-01-01 10"),
            )
        ],
    )


def test_dormant_user_return_requires_14_days_without_successful_login(spark, tmp_path):
    events = [event("a", "01", country="GB"), event("f", "09", auth_status="FAILED")]
    events += [event("b", "15", country="fr"), event("c", "28 23:59")]
    result_df = run_query("dormant_user_returns", spark, tmp_path, auth_events=events)
    assert_rows(
        result_df,
        [("b", "ann", parse_utc("2026-01-01"), parse_utc("2026-01-15"), True)],
    )


def test_flags_payments_within_30_minutes_after_same_user_profile_change(
    spark, tmp_path
):
    payment_fields = dict(event_type="WEB-TXN", amount=50.0)
    events = [
        event("change", "01 10:00", event_type="WEB-PROFILE"),
        event("p", "01 10:30", **payment_fields),
    ]
    events += [
        event("late", "01 10:31", **payment_fields),
        event("other", "01 10:05", "bob", **payment_fields),
    ]
    result_df = run_query(
        "payments_after_profile_change", spark, tmp_path, auth_events=events
    )
    assert_rows(result_df, [("p", "ann", 50.0, "change", 1_800_000)])


def test_rule_inputs_clamp_double_overflow_and_uppercase_unicode(spark, tmp_path):
    payloads = ['{"failed_attempts":1e999,"ErrorMsgId":-1e999,"country":"ⱟ"}']
    payloads += [r'{"failed_attempts":"\"Infinity\"","ErrorMsgId":"Infinity"}']
    inputs_df = run_query(
        "auth_rule_inputs", spark, tmp_path, auth_stream=make_stream_rows(payloads)
    )
    expected = [(2**31 - 1, -(2**31), "Ⱟ"), (0, 0, "")]
    assert_rows(
        inputs_df.select("failed_attempts", "error_msg_id", "country"), expected
    )


def test_non_string_message_preserves_numeric_precision(spark, tmp_path):
    values = ["1e999", "0.12345678901234567890123", '{"a":[-1e999,"7"]}', "true"]
    records = make_stream_rows(f'{{"message": {value}}}' for value in values)
    messages_df = run_query(
        "message_table_select", spark, tmp_path, message_stream=records
    )
    assert_rows(messages_df.select("seq_no", "message"), enumerate(values))
