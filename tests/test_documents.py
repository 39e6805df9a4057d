"""Tests for the JSON Lines output of the auth and session jobs. All payloads are synthetic."""

import json
from decimal import Decimal

import pytest

from latchlog.operators import auth_feed, session_feed
from latchlog.operators.fields import Key
from latchlog.operators.records import parse_json_objects
from latchlog.plans import documents
from tests import awkward, by_hand
from tests.support import create_df, collect_records, make_stream_rows


def parse_and_check_document(row):
    """Parse a row's document, asserting it is one line with unique keys matching `field_names`."""
    assert "\n" not in row.document and "\r" not in row.document
    keys = [key for key, _ in json.loads(row.document, object_pairs_hook=list)]
    assert len(keys) == len(set(keys))
    assert row.field_names == ",".join(sorted(keys))
    return by_hand.parse_strict_json(row.document)


def json_equal(a, b):
    """Compare two values as serialized JSON, so that True does not equal 1."""
    return json.dumps(a, sort_keys=True) == json.dumps(b, sort_keys=True)


def test_auth_documents_preserve_all_keys_or_wrap_payload_in_error_envelope(
    spark, tables
):
    result = documents.auth_output_documents(spark, tables.dir, host="it's ${me}")
    rows = sorted(collect_records(result), key=lambda row: row.seq_no)
    for row, ref in zip(rows, by_hand.auth_records(tables), strict=True):
        actual = parse_and_check_document(row)
        timestamp = f"{ref.arrived_at:%Y-%m-%dT%H:%M:%SZ}"
        assert (row.seq_no, row.processing_timestamp) == (ref.seq_no, timestamp)
        if ref.is_error:
            is_json = by_hand.parse_strict_json(ref.payload) is not by_hand.INVALID
            assert row.kind == ("not_object" if is_json else "malformed")
            assert row.raw_payload == ref.payload
            error_message = "not a JSON object" if is_json else "malformed JSON"
            expected = dict(
                processingError=True, errorMessage=error_message, rawPayload=ref.payload
            )
        else:
            assert (row.kind, row.raw_payload) == ("enriched", None)
            expected = ref.fields | dict(
                auth_status=ref.status,
                isFailedAuth=ref.failed,
                isSuspicious=ref.suspicious,
                suspiciousReasons=ref.reasons,
                riskScore=ref.score,
                riskLevel=ref.level,
                appVersion="1.0.0",
                processingHost="it's ${me}",
            )
        assert json_equal(
            actual, expected | {"processingTimestamp": timestamp}
        ), row.document


def test_session_documents_add_flags_or_become_truncated_error_envelopes(spark, tables):
    result = documents.session_output_documents(spark, tables.dir)
    rows = sorted(collect_records(result), key=lambda row: row.seq_no)
    for row, ref in zip(rows, by_hand.session_records(tables), strict=True):
        actual = parse_and_check_document(row)
        timestamp = f"{ref.arrived_at:%Y-%m-%dT%H:%M:%S.%fZ}"
        assert (row.seq_no, row.is_error, row.processing_timestamp) == (
            ref.seq_no,
            ref.is_error,
            timestamp,
        )
        if ref.is_error:
            assert (
                actual.pop("processing_error") and row.raw_record == ref.payload[:500]
            )
            expected = dict(raw_record=ref.payload[:500], status="PROCESSING_FAILED")
        else:
            assert row.raw_record is None and type(actual["task_id"]) is int
            flags = dict(
                is_failed_auth=ref.failed,
                is_successful=ref.status == "IN",
                is_suspicious=ref.suspicious,
            )
            expected = {
                "event_date": ref.date,
                **ref.fields,
                **flags,
                "task_id": actual["task_id"],
            }
        assert json_equal(
            actual, expected | {"processing_timestamp": timestamp}
        ), row.document


def build_auth_documents(spark, payloads):
    scored = auth_feed.score_records(
        create_df(spark, "auth_stream", make_stream_rows(payloads))
    )
    return collect_records(
        auth_feed.with_documents(scored, "arrived_at").orderBy("seq_no")
    )


def test_numeric_precision_is_preserved_even_when_object_is_reserialized(spark):
    numbers = f"[{'9' * 60},0.{'3' * 50},-1e400,1.10]"
    payloads = [f'{{"n":{numbers}}}', f'{{"n":0,"n":{numbers}}} and more']
    parse_options = dict(parse_float=Decimal)
    for row in build_auth_documents(spark, payloads):
        assert json.loads(row.document, **parse_options)["n"] == json.loads(
            numbers, **parse_options
        )


def test_large_payloads_are_not_truncated(spark):
    record = {
        "auth_status": "failed",
        "note": '"1\\ é' * 200_000,
        "n": list(range(50_000)),
    }
    (row,) = build_auth_documents(spark, [json.dumps(record)])
    assert (
        json.loads(row.document).items() >= (record | {"auth_status": "FAILED"}).items()
    )


def test_reading_key_as_both_typed_and_text_raises(spark):
    records = create_df(spark, "auth_stream", [])
    with pytest.raises(ValueError, match="typed or as text"):
        parse_json_objects(
            records, a=Key("id").string(), b=Key("id", typed=True).string()
        )


def test_number_in_string_field_is_formatted_as_shortest_plain_decimal(spark):
    expected_by_literal = {
        "100.0": "100",
        "-2.50": "-2.5",
        "1e-7": "0.0000001",
        "3222442045404682.5": "3222442045404682.5",
        "3.360777107126339e+16": "33607771071263390",
        "1e23": "1" + "0" * 23,
        "9" * 50: "9" * 50,
        "1e999": "Infinity",
    }
    rows = build_auth_documents(
        spark, [f'{{"event_type":{literal}}}' for literal in expected_by_literal]
    )
    assert [row.event_type for row in rows] == list(expected_by_literal.values())


def test_fuzzed_auth_payloads_match_strict_parser(spark):
    payloads = list(awkward.generate_fuzz_payloads(4000))
    for row, payload in zip(
        build_auth_documents(spark, payloads), payloads, strict=True
    ):
        fields = by_hand.parse_leading_object(payload)
        assert row.is_error == (fields is None), payload
        if fields is not None:
            ref = by_hand.judge(fields)
            assert (row.country, row.amount) == (ref.country, ref.amount), payload
            actual = json.loads(row.document)
            assert by_hand.sanitize_utf8(actual["auth_status"]) == ref.status, payload
            expected = fields | {
                "auth_status": actual["auth_status"],
                "riskScore": ref.score,
            }
            assert actual.items() >= expected.items(), payload


def test_fuzzed_session_payloads_match_strict_parser(spark):
    payloads = list(awkward.generate_fuzz_payloads(4000))
    flagged = session_feed.get_flagged_records(
        create_df(spark, "session_stream", make_stream_rows(payloads))
    )
    valid = [
        payload
        for payload in payloads
        if by_hand.parse_strict_json(payload) is not by_hand.INVALID
    ]
    for row, payload in zip(
        collect_records(flagged.orderBy("seq_no")), valid, strict=True
    ):
        expected_flags = by_hand.compute_flags(by_hand.parse_strict_json(payload))
        assert (row.payload, row.is_error) == (payload, expected_flags is None)
