"""Test auth risk scores and session flags on hand-picked records. All records are synthetic."""

import json

import pytest

from latchlog.operators import auth_feed, session_feed
from latchlog.operators.events import score_events
from latchlog.operators.rules import (
    STANDARD_RULES,
    STRICT_RULES,
    Rule,
    load_rules,
    with_conditions,
)
from tests.support import create_df, collect_rows, make_stream_rows

TRANSACTION_EVENT = {"event_type": "APP-TXN"}
MAX_RISK_EVENT = dict(
    TRANSACTION_EVENT,
    auth_status="LOCKED",
    failed_attempts=10,
    ErrorMsgId=1200,
    amount=10000,
    country="NK",
    ip_address="10.0.0.1",
)

# Each case is (record, is_failed_auth, risk_score, risk_level, reasons).
SCORING_CASES = [
    ({}, False, 0, "NONE", ""),
    (dict(amount=9999.99), False, 0, "NONE", ""),
    (dict(amount=10000), False, 30, "MEDIUM", "HIGH_TRANSACTION_AMOUNT:10000.0"),
    (dict(amount=1e23), False, 30, "MEDIUM", "HIGH_TRANSACTION_AMOUNT:1.0E23"),
    (dict(country="ir"), False, 40, "HIGH", "RESTRICTED_COUNTRY:IR"),
    (dict(country="K"), False, 40, "HIGH", "RESTRICTED_COUNTRY:K"),
    (dict(country="KP"), False, 0, "NONE", ""),
    (
        dict(failed_attempts=3, ErrorMsgId=1101),
        True,
        15,
        "LOW",
        "REPEATED_FAILED_AUTH:3",
    ),
    (dict(failed_attempts=12), True, 50, "HIGH", "REPEATED_FAILED_AUTH:12"),
    (
        dict(TRANSACTION_EVENT, ip_address="172.200.0.1"),
        False,
        10,
        "LOW",
        "INTERNAL_IP_ON_TXN:172.200.0.1",
    ),
    (dict(TRANSACTION_EVENT, ip_address="172.32.0.1"), False, 0, "NONE", ""),
    (
        dict(TRANSACTION_EVENT, auth_status="failed"),
        True,
        20,
        "MEDIUM",
        "FAILED_TRANSACTION",
    ),
    (dict(event_type="app-txn", auth_status="FAILED"), True, 0, "NONE", ""),
    (
        dict(auth_status="TIMEOUT", ErrorMsgId=9999),
        False,
        15,
        "LOW",
        "TRANSACTION_ERROR_CODE:9999",
    ),
    (dict(auth_status="LOCKED"), True, 25, "MEDIUM", "ACCOUNT_LOCKED"),
    (dict(auth_status="SUCCESS", ErrorMsgId=1104), True, 0, "NONE", ""),
    (
        dict(amount=10_000_000, country="CU"),
        *(False, 70, "CRITICAL"),
        "HIGH_TRANSACTION_AMOUNT:1.0E7; RESTRICTED_COUNTRY:CU",
    ),
    (
        MAX_RISK_EVENT,
        *(True, 170, "CRITICAL"),
        "HIGH_TRANSACTION_AMOUNT:10000.0; RESTRICTED_COUNTRY:NK; REPEATED_FAILED_AUTH:10;"
        " INTERNAL_IP_ON_TXN:10.0.0.1; TRANSACTION_ERROR_CODE:1200; ACCOUNT_LOCKED",
    ),
]
SCORING_COLUMNS = ("is_failed_auth", "risk_score", "risk_level", "reasons")

PAYMENT_PATH = "/olb/payment/neft.do"
ISO_TIME = {"@timestamp": "2026-02-19T14:23:11.432Z"}
ERROR = (None, None, None, None)

# Each case is (record, is_failed_auth, is_successful, is_suspicious, event_date).
FLAGGING_CASES = [
    ({}, False, False, False, "unknown"),
    (
        dict(ISO_TIME, auth_status="FAILED", url_path=PAYMENT_PATH),
        True,
        False,
        True,
        "2026-02-19",
    ),
    (dict(auth_status="in"), False, True, False, "unknown"),
    (dict(auth_status="LOCKED", url_path=PAYMENT_PATH), False, False, False, "unknown"),
    (
        dict(auth_status="TIMEOUT", url_path=f"{PAYMENT_PATH}?x=1"),
        True,
        False,
        False,
        "unknown",
    ),
    (
        dict(ISO_TIME, Timestamp="19-02-2026 14:23:11.432"),
        False,
        False,
        False,
        "19-02-2026",
    ),
    (dict(ISO_TIME, Timestamp=None), False, False, False, "unknown"),
    (dict(Timestamp=0.0), False, False, False, "unknown"),
    (dict(Timestamp="0"), False, False, False, "0"),
    (dict(event_date=None, Timestamp=5), False, False, False, None),
    (dict(Timestamp=5), *ERROR),
    (dict(auth_status=None), *ERROR),
    (dict(auth_status=7), *ERROR),
    (42, *ERROR),
    (None, *ERROR),
]


def create_auth_stream_df(spark, records):
    return create_df(spark, "auth_stream", make_stream_rows(map(json.dumps, records)))


def verdicts(spark, records, rules=STANDARD_RULES):
    scored_df = auth_feed.score_objects(create_auth_stream_df(spark, records), rules)
    return collect_rows(scored_df.orderBy("seq_no").select(*SCORING_COLUMNS))


def test_stream_records_are_scored_by_standard_rules(spark):
    assert verdicts(spark, [case[0] for case in SCORING_CASES]) == [
        case[1:] for case in SCORING_CASES
    ]


def test_typed_event_scores_match_stream_record_scores(spark):
    rows = [
        dict(record, log_id=f"{index:02d}", error_msg_id=record.get("ErrorMsgId"))
        for index, (record, *_) in enumerate(SCORING_CASES)
    ]
    scored_df = score_events(create_df(spark, "auth_events", rows)).orderBy("log_id")
    assert collect_rows(scored_df.select(*SCORING_COLUMNS)) == [
        case[1:] for case in SCORING_CASES
    ]


def test_session_records_are_flagged_by_session_rules(spark):
    flagged_df = session_feed.get_flagged_records(
        create_auth_stream_df(spark, [case[0] for case in FLAGGING_CASES])
    )
    flag_columns = ("is_failed_auth", "is_successful", "is_suspicious", "event_date")
    assert collect_rows(flagged_df.orderBy("seq_no").select(*flag_columns)) == [
        case[1:] for case in FLAGGING_CASES
    ]


def test_strict_rules_exclude_only_loose_matches(spark):
    loose_match = dict(
        TRANSACTION_EVENT, country="K", ip_address="172.200.0.1", ErrorMsgId=9999
    )
    assert [
        score
        for _, score, *_ in verdicts(spark, [loose_match, MAX_RISK_EVENT], STRICT_RULES)
    ] == [0, 170]


def test_rules_load_from_json_file(spark, tmp_path):
    rule = dict(
        name="O'CLOCK", condition="amount > 1", points="amount * 2", detail="country"
    )
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    rules = load_rules(str(tmp_path / "rules.json"))
    assert rules == (Rule(**rule),)
    (result,) = verdicts(spark, [dict(amount=4, country="fr")], rules)
    assert result == (False, 8, "LOW", "O'CLOCK:FR")


def test_empty_rule_set_scores_zero(spark):
    assert verdicts(spark, [MAX_RISK_EVENT], rules=[]) == [(True, 0, "NONE", "")]


def test_overriding_unknown_rule_raises_error():
    with pytest.raises(ValueError, match="TYPO"):
        with_conditions(STANDARD_RULES, TYPO="true")
