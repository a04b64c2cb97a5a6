"""Tests for the secondary streaming jobs across multiple micro-batches, restarts and crashes."""

import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from railwatch import schemas
from railwatch.operators import joins
from railwatch.plans import streams, streams_sql
from railwatch.session import session_settings
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import FolderTopic
from railwatch.sources.versioned import VersionedTable
from railwatch.streaming import queries, upserts, windows
from railwatch.streaming.accounting import Ledger, start_accounting
from railwatch.streaming.catch_up import start_catching_up
from railwatch.streaming.corrections import Revisions, start_corrections
from railwatch.streaming.queries import Run
from railwatch.streaming.replay import deliveries, replay_live
from railwatch.streaming.timeouts import TIMEOUTS, start_pending_timeouts
from railwatch.streaming.transitions import TRANSITIONS, start_alert_transitions
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import (
    MIDNIGHT,
    at,
    create_df,
    payment,
    payment_message,
    write_tables,
)


class StreamHarness:
    """Append rows to a streaming job's source and run the job until all available input is processed."""

    def __init__(self, spark, folder, start, schema=schemas.PAYMENTS):
        self.spark, self.start = spark, start
        self.inbox = FolderTable(f"{folder}/inbox", schema)
        self.run = Run(f"{folder}/checkpoint")

    def __call__(self, *rows):
        if rows:
            self.inbox.append(create_df(self.spark, rows, self.inbox.schema))
        query = self.start(self.inbox.stream(self.spark), self.run)
        query.awaitTermination()
        return query


@pytest.fixture(params=["before", "after"])
def crash_once(request, monkeypatch):
    """Return a helper that crashes a job just before or after its next versioned table write, then restarts it."""
    original_replace = VersionedTable.replace

    def replace_with_crash(table, rows, load=None):
        monkeypatch.setattr(VersionedTable, "replace", original_replace)
        if request.param == "after":
            original_replace(table, rows, load)
        raise OSError("made-up crash")

    def crash_and_restart(harness, *rows):
        monkeypatch.setattr(VersionedTable, "replace", replace_with_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            harness(*rows)
        harness()

    return crash_and_restart


def test_replay_splits_log_into_batches_without_losing_rows(spark):
    arrival_times = (None, at(0), at(9.999), at(10), at(20))
    payments_df = create_df(
        spark,
        [payment(0, received_at=time) for time in arrival_times],
        schemas.PAYMENTS,
    )
    assert [
        batch_df.count()
        for batch_df in deliveries(payments_df, "received_at", [at(10), at(20)])
    ] == [3, 1, 1]
    assert [
        batch_df.count() for batch_df in deliveries(payments_df, "received_at", [])
    ] == [5]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_continuous_metrics_drop_only_payments_whose_window_could_have_closed(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = [
        row
        for row in DataFolder(spark, data_dir).payments().collect()
        if row.event_time
    ]
    rows.sort(key=lambda row: row.event_time, reverse=True)
    watermark = rows[0].event_time - timedelta(seconds=5)
    rows.sort(key=lambda row: row.received_at)

    min_counts = Counter()
    max_counts = Counter()
    max_event_time = rows[0].event_time
    for row in rows:
        max_event_time = max(max_event_time, row.event_time)
        window_end = (
            row.event_time
            - (row.event_time - MIDNIGHT) % timedelta(seconds=10)
            + timedelta(seconds=10)
        )
        if window_end <= watermark:
            max_counts[row.bank_code, window_end, row.status] += 1
            min_counts[
                row.bank_code, window_end, row.status
            ] += window_end > max_event_time - timedelta(seconds=5)

    emitted = streams.stream_continuous_metrics(spark, data_dir).collect()
    emitted_by_key = {(row.bank_code, row.window_end): row for row in emitted}
    assert len(emitted_by_key) == len(emitted)
    assert (
        {key[:2] for key in +min_counts}
        <= set(emitted_by_key)
        <= {key[:2] for key in max_counts}
    )
    for key, row in emitted_by_key.items():
        assert (
            min_counts[*key, "SUCCESS"]
            <= row.success_count
            <= max_counts[*key, "SUCCESS"]
        )
        assert (
            min_counts[*key, "FAILED"] <= row.failed_count <= max_counts[*key, "FAILED"]
        )


def test_deduplicates_across_restart_and_evicts_expired_state(spark, tmp_path):
    table = FolderTable(f"{tmp_path}/metrics", schemas.METRICS)
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda rows, run: windows.start_deduplicated_metrics(rows, table, run),
    )
    harness(payment(1), payment(1), payment(14))
    query = harness(
        payment(1), payment(1, payment_id="behind the watermark"), payment(25)
    )
    assert_rows(
        table.read(spark).select("window_start", "success_count"),
        [(at(0), 2), (at(10), 1)],
    )
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1


def test_failure_burst_spans_exact_thirty_second_gap_and_restart(spark, tmp_path):
    table = FolderTable(f"{tmp_path}/bursts", windows.BURSTS)
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda rows, run: windows.start_failure_bursts(rows, table, run),
    )
    harness(payment(0, "FAILED"), payment(30, "FAILED"), payment(1000))
    harness(
        payment(60, "FAILED"),
        payment(90.001, "FAILED"),
        payment(125.001, "FAILED", bank_code=None),
    )
    assert_rows(
        table.read(spark),
        [("A", at(0), at(60), 3, 300.0), ("A", at(90.001), at(90.001), 1, 100.0)],
    )


def test_per_bank_thresholds_apply_when_lookup_is_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        alerts_df = streams.stream_bank_threshold_alerts(spark, awkward_dir)
    assert_matches_sql(
        alerts_df, streams_sql.STREAM_BANK_THRESHOLD_ALERTS_SQL, awkward_dir
    )


def test_pending_timeouts_handle_out_of_order_events_and_are_emitted_once(
    spark, tmp_path, crash_once
):
    table = FolderTable(f"{tmp_path}/timeouts", TIMEOUTS)
    harness = StreamHarness(
        spark, tmp_path, lambda rows, run: start_pending_timeouts(rows, table, run)
    )
    harness(
        payment(0, "PENDING", payment_id="unanswered"),
        payment(0, "PENDING", payment_id="answered later"),
        payment(40, payment_id="answered first"),
        payment(65, None, payment_id=None),
    )
    assert table.read(spark).isEmpty()
    crash_once(
        harness,
        payment(60, "FAILED", payment_id="answered later"),
        payment(30, "PENDING", payment_id="answered first"),
        payment(200, "PENDING", payment_id="young"),
    )
    harness(payment(0, "PENDING", payment_id="unanswered"), payment(201, "other"))
    assert_rows(table.read(spark), [("unanswered", at(0), at(60), "A")])

    state_df = spark.read.parquet(
        str(max(tmp_path.glob("checkpoint/recent_events/version=*")))
    )
    assert_rows(
        state_df.select("payment_id", "event_time"),
        [("young", at(200)), (None, at(201))],
    )


def test_alert_state_survives_restarts_and_crashes(spark, tmp_path, crash_once):
    table = FolderTable(f"{tmp_path}/transitions", TRANSITIONS)
    harness = StreamHarness(
        spark, tmp_path, lambda rows, run: start_alert_transitions(rows, table, run)
    )
    harness(payment(1), payment(11, "FAILED"), payment(25, "PENDING"))
    crash_once(harness, payment(31, "FAILED"), payment(41), payment(55, "FAILED"))
    harness(payment(65))
    expected = [
        ("A", at(20), "raised", 1.0),
        ("A", at(50), "cleared", 0.0),
        ("A", at(60), "raised", 1.0),
    ]
    assert_rows(table.read(spark), expected)


def test_running_job_retains_only_recent_state_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "RECENT_VERSIONS", 1)
    source = FolderTable(f"{tmp_path}/inbox", schemas.PAYMENTS)
    ledger = Ledger(f"{tmp_path}/ledger")
    query = start_accounting(
        source.stream(spark), ledger, Run(f"{tmp_path}/checkpoint", every=timedelta(0))
    )
    replay_live(
        [create_df(spark, [payment(seconds)], source.schema) for seconds in (1, 15, 2)],
        source.append,
        query,
    )
    assert_rows(ledger.balance(spark), [("A", 1, 1, 1, 0)])
    assert len(list(tmp_path.glob("ledger/open/version=*"))) == 1


def test_ledger_reconciles_after_crash_and_records_dropped_payments(
    spark, tmp_path, crash_once
):
    ledger = Ledger(f"{tmp_path}/ledger")
    harness = StreamHarness(
        spark, tmp_path, lambda rows, run: start_accounting(rows, ledger, run)
    )
    harness(payment(1), payment(15))
    crash_once(
        harness,
        payment(2, payment_id="late"),
        payment(10),
        payment(None, payment_id="untimed"),
        payment(25),
    )
    assert_rows(ledger.balance(spark), [("A", 3, 1, 1, 1)])
    dropped_df = ledger.dropped.read(spark).select("payment_id", "reason")
    assert_rows(dropped_df, [("late", "dropped_late"), ("untimed", "no_time")])


def test_batch_merges_into_open_windows_with_one_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_cached = queries.Batch.cached
    ledger = Ledger(f"{tmp_path}/ledger")

    def explain_and_cache(batch, df):
        df.explain()
        return original_cached(batch, df)

    harness = StreamHarness(
        spark, tmp_path, lambda rows, run: start_accounting(rows, ledger, run)
    )
    harness(payment(1))
    monkeypatch.setattr(queries.Batch, "cached", explain_and_cache)
    # Force multiple tasks, since a single-partition batch would hide a shuffle.
    monkeypatch.setattr(queries, "_ROWS_PER_TASK", 1)
    harness.inbox.append(create_df(spark, [payment(2)], schemas.PAYMENTS))
    harness(payment(15))
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and plan.count("HashAggregate") == 2
    )
    assert_rows(ledger.balance(spark), [("A", 2, 0, 1, 0)])


def test_open_windows_preserve_totals_across_edge_case_batches(spark, tmp_path):
    ledger = Ledger(f"{tmp_path}/ledger")
    harness = StreamHarness(
        spark, tmp_path, lambda rows, run: start_accounting(rows, ledger, run)
    )
    null_payment = payment(3, None, payment_id=None, bank_code=None, amount=None)
    harness(
        payment(1),
        payment(1),
        payment(2, "FAILED"),
        null_payment,
        payment(4, "FAILED", bank_code=""),
        payment(14),
    )
    harness(payment(None))
    harness(
        payment(5),
        payment(6, "FAILED", amount=None),
        null_payment,
        payment(11, "PENDING"),
        payment(15, bank_code="B"),
    )
    assert_rows(
        ledger.closed.read(spark).drop("window_end"),
        [
            ("A", at(0), 400.0, 3, 2, 5),
            (None, at(0), None, 0, 0, 2),
            ("", at(0), 100.0, 0, 1, 1),
        ],
    )
    assert_rows(
        ledger.open.read(spark).drop("window_end"),
        [("A", at(10), 200.0, 1, 0, 2, at(14)), ("B", at(10), 100.0, 1, 0, 1, at(15))],
    )


def test_bursts_and_sliding_windows_handle_pre_epoch_failures(spark, tmp_path):
    pre_epoch = MIDNIGHT.replace(year=1969)
    data_dir = write_tables(
        tmp_path,
        payments=[
            payment(0, "FAILED", event_time=pre_epoch),
            payment(0, "FAILED"),
            payment(3600, "FAILED"),
        ],
    )
    assert_rows(
        streams.stream_failure_bursts(spark, data_dir).select("first_failure"),
        [(pre_epoch,), (MIDNIGHT,)],
    )
    window_starts = [
        (time - timedelta(seconds=10 * slides),)
        for time in (pre_epoch, MIDNIGHT)
        for slides in range(6)
    ]
    assert_rows(
        streams.stream_sliding_failure_rate(spark, data_dir).select("window_start"),
        window_starts,
    )


def test_late_payments_revise_windows_once_despite_a_crash(spark, tmp_path, crash_once):
    tables = Revisions(f"{tmp_path}/out")
    alerts = FolderTopic(f"{tmp_path}/alerts")
    harness = StreamHarness(
        spark, tmp_path, lambda rows, run: start_corrections(rows, tables, alerts, run)
    )
    harness(payment(1, "FAILED"), payment(2, bank_code=None, amount=None), payment(15))
    crash_once(
        harness, *[payment(3)] * 19, payment(4, "FAILED", bank_code=None), payment(None)
    )
    initial = [("A", 1, 100.0, 0, 1, "raise"), (None, 1, None, 1, 0, "none")]
    revised = [("A", 2, 2000.0, 19, 1, "withdraw"), (None, 2, 100.0, 1, 1, "raise")]
    assert_rows(
        tables.change_log.read(spark).drop("window_start", "window_end"),
        initial + revised,
    )
    assert_rows(
        tables.metrics.read(spark).select("bank_code", "revision", "total_amount"),
        [row[:3] for row in revised],
    )
    published_alerts = [
        json.loads(row.msg_value) for row in alerts.read(spark).collect()
    ]
    assert_rows(
        [
            (alert["bank_code"], alert["revision"], alert["alert_action"])
            for alert in published_alerts
        ],
        [("A", 1, "raise"), ("A", 2, "withdraw"), (None, 2, "raise")],
    )


def test_small_correction_writes_only_changed_windows(spark, tmp_path):
    tables = Revisions(f"{tmp_path}/out")
    alerts = FolderTopic(f"{tmp_path}/alerts")
    harness = StreamHarness(
        spark, tmp_path, lambda rows, run: start_corrections(rows, tables, alerts, run)
    )
    harness(
        *(payment(10 * i, bank_code=bank) for i in range(1001) for bank in ("", None)),
        payment(10_005),
    )
    harness(payment(501, bank_code=""), payment(701, bank_code="B"))
    row_counts = [
        spark.read.parquet(str(folder)).count()
        for folder in sorted(tmp_path.glob("out/metrics/0*"))
    ]
    assert row_counts == [2000, 2]
    assert_rows(
        tables.metrics.read(spark).groupBy("revision").count(), [(1, 2000), (2, 1)]
    )


def test_windows_wait_for_slowest_partition_and_do_not_reopen(
    spark, tmp_path, crash_once
):
    def create_message(partition, seconds):
        return {**payment_message(payment(seconds)), "topic_partition": partition}

    table = FolderTable(f"{tmp_path}/metrics", schemas.METRICS)
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda rows, run: start_catching_up(rows, table, run),
        schemas.MESSAGES,
    )
    harness(
        create_message(0, 1),
        create_message(0, 11),
        create_message(0, 900),
        create_message(1, 15),
    )
    crash_once(
        harness, create_message(1, 12), create_message(1, 25), create_message(2, 2)
    )
    assert_rows(table.read(spark).select("window_start", "success_count"), [(at(0), 1)])
    harness(create_message(2, 3), create_message(2, 25))
    assert_rows(
        table.read(spark).select("window_start", "success_count"),
        [(at(0), 1), (at(10), 3)],
    )


def test_long_running_alert_inbox_retains_bounded_number_of_versions(spark, tmp_path):
    alert_template = b'{"bank_code": "A", "window_end": "2025-%02d-10 00:00:00"}'
    source = FolderTable(f"{tmp_path}/inbox", schemas.MESSAGES)
    table = upserts.alert_inbox_table(f"{tmp_path}/alerts", keep=2)
    query = upserts.start_alert_inbox(
        source.stream(spark), table, Run(f"{tmp_path}/checkpoint", every=timedelta(0))
    )
    replay_live(
        [
            create_df(spark, [{"msg_value": alert_template % month}], source.schema)
            for month in (1, 2, 2, 2, 2, 2)
        ],
        source.append,
        query,
    )
    assert len(list(tmp_path.glob("alerts/version=*"))) == 3
    assert_rows(table.read(spark).select("deliveries"), [(1,), (5,)])


def test_running_totals_are_idempotent_on_batch_retry(spark, tmp_path, crash_once):
    table = VersionedTable(f"{tmp_path}/totals", upserts.RUNNING_TOTALS)
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda rows, run: upserts.start_running_totals(rows, table, run),
    )
    harness(payment(5), payment(None, bank_code=None))
    crash_once(harness, payment(1, "FAILED"))
    assert_rows(
        table.read(spark),
        [("A", "NEFT", 2, 200.0, 1, 1, at(5)), (None, "NEFT", 1, 100.0, 1, 0, None)],
    )


def test_alert_inbox_is_idempotent_on_batch_retry(spark, tmp_path, crash_once):
    def create_alert(seconds, failure_rate):
        value = f'{{"bank_code":"A","window_end":"2025-03-10 00:00:10","failure_rate":{failure_rate}}}'
        return {
            "topic_partition": 0,
            "log_offset": seconds,
            "appended_at": at(seconds),
            "msg_value": value.encode(),
        }

    table = upserts.alert_inbox_table(f"{tmp_path}/alerts")
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda rows, run: upserts.start_alert_inbox(rows, table, run),
        schemas.MESSAGES,
    )
    harness(create_alert(15, "null"))
    crash_once(harness, create_alert(9_000_000, 0.5))
    assert_rows(
        table.read(spark).select("failure_rate", "first_seen", "deliveries"),
        [(None, at(15), 2)],
    )


def test_landing_partitions_by_date_and_quarantines_invalid_messages_unchanged(
    spark, tmp_path
):
    table = upserts.landing_table(f"{tmp_path}/payments")
    quarantine = FolderTable(f"{tmp_path}/quarantine", schemas.QUARANTINED_MESSAGES)
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda rows, run: upserts.start_landing(rows, table, quarantine, run),
        schemas.MESSAGES,
    )
    # The second message is intentionally malformed.
    harness(
        {**payment_message(payment(-1)), "log_offset": 1},
        {"log_offset": 2, "msg_key": b"k", "msg_value": b"\xff{"},
    )
    harness({**payment_message(payment(0)), "log_offset": 3})
    assert_rows(
        table.read(spark).select("log_offset", "event_time"), [(1, at(-1)), (3, at(0))]
    )
    partitions = sorted(path.name for path in tmp_path.glob("payments/*/event_date=*"))
    assert partitions == ["event_date=2025-03-09", "event_date=2025-03-10"]
    assert_rows(
        quarantine.read(spark), [(None, 2, None, b"k", b"\xff{", "not_json_object")]
    )


@pytest.mark.parametrize(
    "name", ["stream_running_totals", "stream_land_payments", "stream_alert_inbox"]
)
def test_results_are_independent_of_restart_points(spark, awkward_dir, name):
    result_df = getattr(streams, name)(
        spark, awkward_dir, stops=[at(-86_400 * 30), at(3), at(86_405)]
    )
    assert_matches_sql(
        result_df, getattr(streams_sql, f"{name.upper()}_SQL"), awkward_dir
    )


def test_backlog_is_fully_ingested_in_size_limited_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "_BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(
        streams, "working_folder", lambda spark, purpose: f"{tmp_path}/{purpose}"
    )
    topic = FolderTopic(f"{tmp_path}/data/payment_messages.parquet")
    for seconds in (1, 2, 3):
        topic.publish(
            create_df(
                spark, [payment_message(payment(seconds))], schemas.MESSAGES
            ).coalesce(1)
        )
    assert_rows(
        streams.stream_land_payments(spark, f"{tmp_path}/data", stops=[]),
        [(MIDNIGHT.date(), "A", 3, 300.0)],
    )
    assert len(list(tmp_path.glob("landing/payments/load=*"))) == 3
