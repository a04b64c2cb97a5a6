"""Tests for excluded records: skipped message counts, quarantine redrive and the clock skew guard."""

import json
from datetime import datetime, timedelta

import pytest

from railwatch import schemas
from railwatch.operators.messages import SKIP_COUNTS_METRIC, SKIP_REASONS
from railwatch.sources.quarantine import Quarantine
from railwatch.sources.tables import FolderTable
from railwatch.sources.versioned import VersionedTable
from railwatch.streaming.clock_guard import EXCLUDED_PAYMENTS, start_clock_guard
from railwatch.streaming.payment_job import JobSettings
from tests.compare import assert_rows
from tests.made_up import at, create_df, payment, payment_message
from tests.test_payment_job import Site
from tests.test_streams import StreamHarness


def logged(
    *payloads: bytes | dict | None, seconds: float = 3, first_offset: int = 0
) -> list[dict]:
    """Build consecutive records for one topic partition from test payloads, which may be deliberately malformed."""
    encoded = (
        json.dumps(payload).encode() if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return [
        {
            "topic_partition": 0,
            "log_offset": offset,
            "appended_at": at(seconds),
            "msg_value": value,
        }
        for offset, value in enumerate(encoded, first_offset)
    ]


def make_payload(seconds, **fields) -> bytes:
    return payment_message(payment(seconds, **fields))["msg_value"]


RECOVERABLE = [
    {"payment_id": "p", "bank_code": "A", "amount": 2, "status": "FAILED"},
    {
        "payment_id": "",
        "bank_code": "B",
        "amount": "4",
        "event_time": "2025-02-30T00:00:00",
    },
]
UNRECOVERABLE = [
    None,
    b'{"payment_id": "p"',
    b"{'payment_id': 'p'}",
    {"payment_id": 7},
    {"Payment_id": "p"},
    b"[{}]",
]
AFTER_REDRIVE = [("A", at(0), 102.0, 1, 1, 1), ("B", at(0), None, 0, 0, 1)]


@pytest.fixture
def quarantine(spark, tmp_path):
    store = Quarantine(str(tmp_path))
    store.take_in(
        create_df(
            spark,
            logged(make_payload(1), *RECOVERABLE, *UNRECOVERABLE),
            schemas.MESSAGES,
        ),
        "first",
    )
    return store


def figures(spark, quarantine):
    return quarantine.metrics.read(spark).drop("window_end", "window_date")


def test_each_batch_reports_skip_counts_by_reason_in_single_pass(spark, tmp_path):
    site, reports = Site(spark, str(tmp_path)), []
    for payloads in (
        [
            make_payload(1),
            None,
            b"",
            b"junk",
            {},
            {"event_time": "soon"},
            make_payload(9),
        ],
        [make_payload(2), b"[]"],
    ):
        site.topic.publish(create_df(spark, logged(*payloads), schemas.MESSAGES))
        reports += site.work_off(
            JobSettings(max_lead=timedelta(seconds=5))
        ).recentProgress
    batch_counts = [
        (report.numInputRows, report.observedMetrics[SKIP_COUNTS_METRIC])
        for report in reports
        if report.numInputRows
    ]
    assert [
        (input_rows, [skips[reason] for reason in SKIP_REASONS])
        for input_rows, skips in batch_counts
    ] == [
        (7, [2, 1, 1, 1, 1]),
        (2, [0, 1, 0, 0, 0]),
    ]


def test_redrive_is_idempotent_and_marks_recovered_messages(spark, quarantine):
    assert_rows(figures(spark, quarantine), [("A", at(0), 100.0, 1, 0, 0)])
    for _ in range(2):
        quarantine.redrive(spark)
        assert_rows(figures(spark, quarantine), AFTER_REDRIVE)
    messages = logged(*RECOVERABLE, *UNRECOVERABLE, first_offset=1)
    expected = [
        (row["log_offset"], at(3), row["msg_value"], row["log_offset"] <= 2)
        for row in messages
    ]
    assert_rows(
        quarantine.marked(spark).select(
            "log_offset", "appended_at", "msg_value", "recovered"
        ),
        expected,
    )


def test_interrupted_redrive_keeps_messages_quarantined_and_completes_on_retry(
    spark, quarantine, monkeypatch
):
    def crash(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(VersionedTable, "replace", crash)
        quarantine.redrive(spark)
    assert quarantine.held(spark).count() == len(RECOVERABLE) + len(UNRECOVERABLE)

    second_batch_df = create_df(
        spark, logged(RECOVERABLE[0], seconds=86_400, first_offset=50), schemas.MESSAGES
    )
    for _ in range(2):
        quarantine.take_in(second_batch_df, "second")
    quarantine.redrive(spark)
    assert_rows(
        figures(spark, quarantine), [*AFTER_REDRIVE, ("A", at(86_400), 2.0, 0, 1, 1)]
    )
    assert quarantine.held(spark).count() == len(UNRECOVERABLE)


def test_future_dated_payments_do_not_close_windows_and_lateness_depends_on_watermark(
    spark, tmp_path
):
    metrics = FolderTable(f"{tmp_path}/metrics", schemas.METRICS)
    excluded = FolderTable(f"{tmp_path}/left-out", EXCLUDED_PAYMENTS)
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda df, run: start_clock_guard(df, metrics, excluded, run),
        schemas.MESSAGES,
    )
    old_time = datetime(1901, 1, 1)

    query = harness(
        *logged(
            make_payload(0, event_time=old_time),
            make_payload(8),
            make_payload(8.001),
            make_payload(3600),
            b"junk",
            seconds=2.9995,
        )
    )
    assert sum(report.numInputRows for report in query.recentProgress) == 5
    harness(
        *logged(
            make_payload(9),
            make_payload(15),
            make_payload(0, event_time=old_time),
            seconds=15,
            first_offset=5,
        )
    )
    harness(*logged(make_payload(9.999), make_payload(10), seconds=16, first_offset=8))

    assert_rows(
        metrics.read(spark).select("window_start", "success_count"),
        [(old_time, 1), (at(0), 2)],
    )
    old_lead_ms = (old_time - at(15)) // timedelta(milliseconds=1)
    assert_rows(
        excluded.read(spark).select("log_offset", "lead_ms", "reason"),
        [
            (2, 5001, "ahead"),
            (3, 3_597_000, "ahead"),
            (7, old_lead_ms, "late"),
            (8, -6001, "late"),
        ],
    )
