"""Boundary tests for each job, using small inputs and hand-computed expected results."""

import json
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from railwatch.plans import alerting, quality, reports
from tests.compare import assert_rows
from tests.made_up import at, payment, payment_message, window, write_tables

DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


# The first three arrive together, so none is late. The watermark then closes windows ending at 10, but not at 20.
ARRIVALS = [
    payment(15, received_at=at(20)),
    payment(1, received_at=at(20), payment_id="tied"),
    payment(None, received_at=at(20)),
    payment(9.999, "FAILED", received_at=at(21), payment_id="late", bank_code=None),
    payment(9.999, "FAILED", received_at=at(21), payment_id="late", bank_code=None),
    payment(10, received_at=at(21)),
    payment(24.999, received_at=at(22)),
    payment(11, received_at=at(23), payment_id="old but open"),
]


def test_late_payments(run):
    df = run(quality.late_payments, payments=ARRIVALS).select(
        "payment_id", "bank_code", "window_end", "newest_seen"
    )
    assert_rows(df, [("late", None, at(10), at(15))] * 2)


def test_watermark_delay_sweep(run):
    dropped_by_delay = {0: (3, 2, 2, 3 / 7), 1: (3, 2, 2, 3 / 7), 5: (2, 2, 1, 2 / 7)}
    expected = [
        (delay, *dropped_by_delay.get(delay, (0, 0, 0, 0.0)))
        for delay in (0, 1, 5, 10, 30, 60, 300)
    ]
    assert_rows(run(quality.watermark_delay_sweep, payments=ARRIVALS), expected)


def test_alert_episodes_span_midnight_and_end_at_healthy_null_rate_or_missing_window(
    run,
):
    counts = {
        -20: (1, 1),
        -10: (0, 3),
        0: (9, 1),
        10: (19, 1),
        20: (1, 1),
        30: (0, 0),
        40: (1, 1),
        60: (1, 1),
    }
    metrics = [
        window(at(start), *pair, bank=None) for start, pair in counts.items()
    ] + [window(at(0), 0, 1, bank=None)]
    isolated = [(None, at(start), at(start + 10), 1, 1, 0.5) for start in (20, 40, 60)]
    assert_rows(
        run(alerting.alert_episodes, payment_metrics=metrics),
        [(None, at(-20), at(10), 3, 5, 1.0), *isolated],
    )


def test_alert_cooldown_ends_after_exactly_a_minute_and_is_not_extended(run):
    def make_alert(bank, seconds):
        return {
            "msg_value": json.dumps(
                {"bank_code": bank, "window_end": str(at(seconds))}
            ).encode()
        }

    alerts = [
        make_alert(None, seconds) for seconds in (-30, -30, 10, 29, 30, 89, 91)
    ] + [make_alert("A", 0)]
    expected = [
        (None, at(-30), 2),
        (None, at(30), 1),
        (None, at(91), 0),
        ("A", at(0), 0),
    ]
    assert_rows(run(alerting.alert_cooldown, alert_messages=alerts), expected)


def test_failure_streaks_order_success_first_on_timestamp_ties(run):
    def make_failure(seconds, payment_id="p"):
        return payment(seconds, "FAILED", bank_code=None, payment_id=payment_id)

    rows = [
        make_failure(-1),
        make_failure(1),
        make_failure(1),
        make_failure(1, "q"),
        payment(2, "PENDING", bank_code=None),
        payment(5, bank_code=None),
    ]
    rows += [
        make_failure(5),
        make_failure(6),
        make_failure(2 * DAY),
        payment(6),
        *[payment(1, "FAILED", bank_code="B")] * 3,
    ]
    expected = [(None, at(-1), at(1), 3, at(5)), (None, at(5), at(2 * DAY), 3, None)]
    assert_rows(run(alerting.failure_streaks, payments=rows), expected)


def test_peak_throughput_window_spans_midnight_and_excludes_one_second_boundary(run):
    rows = [
        payment(None, received_at=at(seconds), bank_code=None)
        for seconds in (-5, -5, -0.5, 0, 0.499, 0.5, 1, 1)
    ]
    expected = [
        (at(-1).date(), None, 3, 3, at(-0.5)),
        (at(0).date(), None, 5, 4, at(0.499)),
    ]
    assert_rows(run(reports.peak_throughput, payments=rows), expected)


def test_silent_spans_require_thirty_second_gap_and_count_other_banks_windows(run):
    metrics = [window(at(start), 1, 0) for start in (-50, -20, 20, 20, 100)]
    metrics += [window(at(start), None, None, "B") for start in (-10, 20)] + [
        window(at(50), 1, 0, None)
    ]
    expected = [("A", at(-10), at(20), 1), ("A", at(30), at(100), 0)]
    assert_rows(run(reports.bank_silent_spans, payment_metrics=metrics), expected)


def test_topic_partition_health(run):
    valid = payment_message(payment(1))
    # The keys are deliberately wrong, and one message also has a truncated payload.
    messages = {
        3: valid,
        4: {**valid, "msg_key": None},
        8: {**valid, "msg_key": b"a"},
        10: {"msg_key": b"B", "msg_value": b'{"bank_code": "A"'},
    }
    log = [
        {**message, "topic_partition": 0, "log_offset": offset}
        for offset, message in messages.items()
    ]
    log.append({**valid, "topic_partition": 7, "log_offset": 0})
    assert_rows(
        run(quality.topic_partition_health, payment_messages=log),
        [(0, 4, 3, 10, 4, 3, 1, 1), (7, 1, 0, 0, 0, 0, 0, 0)],
    )


def test_fast_clock_impact(run):
    # A clock 20 seconds ahead closes the first two windows at t=5. Without clock skew, only the first closes, at t=16.
    payments = [
        payment(25, received_at=at(5), bank_code="FAST"),
        payment(4, received_at=at(5)),
        payment(6),
        payment(16),
        payment(7, received_at=at(17)),
    ]
    assert_rows(
        run(quality.fast_clock_impact, payments=payments),
        [("FAST", 1, 1, 20_000, 0, 0), ("A", 4, 0, 0, 3, 2)],
    )


def test_unlisted_bank_codes(run):
    payments = [payment(0, bank_code=code) for code in ("A", " a ", " a ", "Z", None)]
    actual_df = run(
        quality.unlisted_bank_codes, payments=payments, banks=[{"bank_code": "A"}]
    )
    expected = [(" a ", 200.0, "A"), ("Z", 100.0, None), (None, 100.0, None)]
    assert_rows(actual_df.select("bank_code", "total_amount", "likely_code"), expected)


def test_pending_resolution_times(run):
    events_by_id = {
        "resent": [(0, "PENDING"), (0, "PENDING"), (90, "SUCCESS"), (95, "FAILED")],
        "tied": [(5, "PENDING"), (5, "SUCCESS"), (5, "FAILED")],
        "answered before": [(9, "SUCCESS"), (10, "PENDING")],
        None: [(0, "PENDING")],
    }
    payments = [
        payment(*event, payment_id=payment_id)
        for payment_id, events in events_by_id.items()
        for event in events
    ]
    assert_rows(
        run(reports.pending_resolution_times, payments=payments),
        [("A", 3, 1, 1, 1, 45_000.0, 90_000)],
    )


# The outage overlaps the windows starting at 10 and 20. Those starting at 0 and 30 are only adjacent to it.
OUTAGE_TABLES = {
    "payment_metrics": [
        window(at(10 * n), 10 - failed, failed) for n, failed in enumerate((0, 6, 2, 2))
    ]
    + [window(at(10), 2, 1, "B")],
    "bank_outages": [
        {"outage_id": 1, "bank_code": "A", "started_at": at(10), "ended_at": at(30)}
    ],
    "banks": [{"bank_code": "A"}, {"bank_code": "B"}],
}


def test_outage_failure_cost(run):
    assert_rows(
        run(alerting.outage_failure_cost, **OUTAGE_TABLES), [("A", 2, 20, 8, 0.1, 6.0)]
    )


def test_bank_threshold_advice(run):
    assert_rows(
        run(alerting.bank_threshold_advice, **OUTAGE_TABLES),
        [("A", 20, 2, 0, 2, 1), ("B", 34, 1, 0, 0, 0)],
    )


def test_counts_malformed_messages_by_sender(run):
    # Deliberately malformed test payloads and one non-UTF-8 key. The second day has only a valid message.
    valid = payment_message(payment(0))
    messages = [
        valid,
        *({**valid, "msg_value": value} for value in (b"", b"[]", b"{}")),
    ]
    messages.append({"msg_key": b"\xff", "msg_value": b'{"event_time": "soon"}'})
    log = [{**message, "appended_at": at(DAY - 0.001)} for message in messages] + [
        {**valid, "appended_at": at(DAY)}
    ]
    expected = [
        (at(0).date(), "A", 4, 1, 1, 1, 0, 0.75),
        (at(0).date(), None, 1, 0, 0, 0, 1, 1.0),
    ]
    assert_rows(run(quality.unreadable_by_sender, payment_messages=log), expected)


def test_alert_delivery_latency(run):
    def make_alert(bank, lag):
        payload = {
            "bank_code": bank,
            "window_end": "2025-03-10 00:00:10",
            "failure_rate": 0.5,
        }
        return {"msg_value": json.dumps(payload).encode(), "appended_at": at(10 + lag)}

    log = [
        make_alert("A", 15),
        make_alert("A", DAY),
        make_alert("B", 15.001),
        make_alert(None, -0.001),
    ]
    assert_rows(
        run(quality.alert_delivery_latency, alert_messages=log),
        [(at(0).date(), 3, 1, 1, 10_000.0, 15_001)],
    )


def test_co_failing_groups_with_thousands_of_banks_and_network_wide_outage(run):
    rng = random.Random(3)
    codes = [f"B{i:04d}" for i in range(2000)]
    severe_windows = {
        code: {0, 1} | {2 + i // 5 * 9 + rng.randrange(12) for _ in range(i % 9)}
        for i, code in enumerate(codes)
    }
    severe_windows |= {code: {0, 1, 9000} for code in codes[::90]}
    neighbors = defaultdict(set)
    for a, b in combinations(codes, 2):
        if (
            overlap := len(severe_windows[a] & severe_windows[b])
        ) >= 3 and 5 * overlap >= len(severe_windows[a] | severe_windows[b]):
            neighbors[a].add(b)
            neighbors[b].add(a)
    components = {}
    for code in codes:
        stack = [code]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = code
                stack += neighbors[node]
    sizes = Counter(components.values())
    metrics = [
        window(at(10 * index - 500), 0, 3, code)
        for code in codes
        for index in severe_windows[code]
    ]
    df = run(
        alerting.co_failing_bank_groups,
        payment_metrics=metrics,
        banks=[{"bank_code": code} for code in codes],
    )
    assert_rows(
        df,
        [
            (code, components[code], sizes[components[code]], len(neighbors[code]))
            for code in codes
        ],
    )
