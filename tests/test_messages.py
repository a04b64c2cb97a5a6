"""Tests for message decoding and encoding. All malformed messages are synthetic."""

import json
import math
from datetime import datetime

import pytest

from railwatch import schemas
from railwatch.operators.messages import (
    decode_alerts,
    decode_payments,
    encode_alerts,
    encode_payments,
    parse_payments,
    get_malformed_messages,
)
from railwatch.plans.core import publish_payments
from railwatch.sources.data_folder import DataFolder
from tests.compare import assert_rows
from tests.made_up import at, create_df, payment, payment_body

VALID_BODY = payment_body(payment(1.123, bank_code="SBI", amount=100.5))
VALID_JSON = json.dumps(VALID_BODY)


def make_payload(**overrides: object) -> bytes:
    return json.dumps({**VALID_BODY, **overrides}).encode()


def create_messages_df(spark, payloads):
    rows = (
        {"topic_partition": 0, "log_offset": offset, "msg_value": value}
        for offset, value in enumerate(payloads)
    )
    return create_df(spark, rows, schemas.MESSAGES)


def parsed_column(spark, payloads, column):
    return [
        row[column]
        for row in parse_payments(create_messages_df(spark, payloads))
        .orderBy("log_offset")
        .collect()
    ]


def test_decodes_six_typed_fields_and_ignores_unknown_fields(spark):
    nested_payload = make_payload(
        previous={"status": "FAILED", "amount": 1.0}, Status="FAILED"
    )
    decoded_df = decode_payments(
        create_messages_df(spark, [VALID_JSON.encode(), nested_payload])
    )
    assert_rows(
        decoded_df,
        [
            (0, offset, "p", "SBI", 100.5, "NEFT", "SUCCESS", at(1.123))
            for offset in (0, 1)
        ],
    )


def test_timestamps_are_converted_to_utc_and_truncated_to_milliseconds(spark):
    cases = {
        "2025-03-10T00:00:01": at(1),
        "2025-03-10 00:00:01.5": at(1.5),
        "2025-03-10T00:00:01.12Z": at(1.12),
        "2025-03-10T00:00:01.999999999999Z": at(1.999),
        "2025-03-10T05:30:01.123456+05:30": at(1.123),
        "2025-03-09T21:00:01-03:00": at(1),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "1969-12-31T23:59:59.9999": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "2024-02-29T00:00:00": datetime(2024, 2, 29),
    }
    assert parsed_column(
        spark, [make_payload(event_time=text) for text in cases], "event_time"
    ) == list(cases.values())


def test_amount_accepts_only_json_numbers(spark):
    cases = [
        (7, 7.0),
        (-0.5, -0.5),
        (1e20, 1e20),
        ("12.5", None),
        ("NaN", None),
        ("", None),
        (True, None),
        ([1], None),
    ]
    payloads = [make_payload(amount=raw_amount) for raw_amount, _ in cases]
    assert parsed_column(spark, payloads, "amount") == [
        expected for _, expected in cases
    ]
    assert set(parsed_column(spark, payloads, "status")) == {"SUCCESS"}


def test_malformed_messages_include_reason_and_raw_payload(spark):
    payloads_by_reason = {
        "empty": [None, b""],
        "not_json_object": [
            b" ",
            b"null",
            b"7",
            b'"text"',
            b"[]",
            b"\xff\x00",
            VALID_JSON[:-1].encode(),
            VALID_JSON.replace('"', "'").encode(),
            VALID_JSON.replace("100.5", "NaN").encode(),
            VALID_JSON.encode().replace(b"SBI", b"S\xc3"),
            f"[{VALID_JSON}]".encode(),
            f"{VALID_JSON} junk".encode(),
            f"{VALID_JSON}]".encode(),
            f"{VALID_JSON},{VALID_JSON}".encode(),
        ],
        "no_event_time": [
            b"{}",
            b'{"amount": "abc"}',
            make_payload(event_time=None),
            VALID_JSON.replace("event_time", "Event_Time").encode(),
        ],
        "bad_event_time": [
            make_payload(event_time=text)
            for text in (
                "",
                "now",
                "2025",
                "2025-02-29T00:00:00",
                "2025-03-10T24:00:00",
                "2025-03-10T00:00:01\n",
                {},
            )
        ],
    }
    cases = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    messages_df = create_messages_df(spark, [payload for payload, _ in cases])
    assert_rows(
        get_malformed_messages(messages_df).select("msg_value", "reason"), cases
    )
    assert decode_payments(messages_df).isEmpty()


def test_encoded_payment_is_keyed_by_bank_and_includes_null_fields(spark):
    rows = [
        payment(1.1209, bank_code="Zö"),
        payment(None, None, bank_code=None, amount=math.inf),
    ]
    keyed, unkeyed = encode_payments(create_df(spark, rows, schemas.PAYMENTS)).collect()
    assert keyed.msg_key == "Zö".encode()
    assert json.loads(keyed.msg_value) == {
        **payment_body(rows[0]),
        "event_time": "2025-03-10T00:00:01.120",
    }
    assert unkeyed.msg_key is None
    assert json.loads(unkeyed.msg_value) == payment_body(rows[1])


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_published_payments_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        payment_body(row.asDict())
        for row in DataFolder(spark, data_dir).payments().collect()
    ]
    published = publish_payments(spark, data_dir).collect()
    assert_rows([row[2:] for row in published], [body.values() for body in expected])
    for row in published:
        assert row.msg_key == row.bank_code
        assert json.loads(row.msg_value) == {
            name: row[name] for name in schemas.PUBLISHED_PAYMENT.names
        }


def test_alerts_round_trip(spark):
    alerts = [{"bank_code": None, "window_end": at(10), "failure_rate": 0.5}]
    messages_df = encode_alerts(create_df(spark, alerts, schemas.ALERTS))
    assert messages_df.columns == ["msg_value"]
    assert (
        messages_df.first()[0]
        == b'{"bank_code":null,"window_end":"2025-03-10 00:00:10","failure_rate":0.5}'
    )
    assert_rows(decode_alerts(messages_df).drop("msg_value"), [(None, at(10), 0.5)])


@pytest.mark.parametrize(
    "ending",
    [",{}] junk", ",{}]", ',{"seal":1}]', ",{}", "] junk", ',{"a":[', ',{"a":"'],
)
def test_payload_cannot_escape_parser_wrapper_array(spark, ending):
    # Deliberately malformed: a valid JSON object with trailing text.
    malformed_df = create_df(
        spark,
        [{"msg_value": ('{"event_time":"2025-03-10T08:00:00"}' + ending).encode()}],
        schemas.MESSAGES,
    )
    assert [row.reason for row in parse_payments(malformed_df).collect()] == [
        "not_json_object"
    ]
