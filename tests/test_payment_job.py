"""Tests for the main streaming job: watermarking, restarts, recovery and its three sinks."""

import json
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from railwatch import schemas
from railwatch.functions.timestamps import EPOCH
from railwatch.plans.main_job import (
    folder_outputs,
    payment_stream_job,
    stream_failure_alerts,
    stream_progress_monitor,
)
from railwatch.plans.main_job_sql import (
    PAYMENT_STREAM_JOB_SQL,
    STREAM_FAILURE_REPORT_SQL,
)
from railwatch.session import session_settings
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.database import JdbcTable
from railwatch.sources.dated import DatedTable
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import FolderTopic
from railwatch.streaming.backlog_run import publish_process_check, with_retries
from railwatch.streaming.monitoring import PROGRESS, ProgressMonitor, flatten_progress
from railwatch.streaming.payment_job import (
    JobOutputs,
    JobSettings,
    start_payment_job,
    start_recording_ignored,
)
from railwatch.streaming.queries import Run
from railwatch.streaming.recovery_drill import crash_and_recover, count_rows_per_output
from railwatch.streaming.replay import replay_live
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import at, create_df, payment, payment_message

# Closes the first two windows: one that triggers an alert and one that does not.
BACKLOG = [payment(1, "FAILED"), payment(2), payment(11), payment(25)]


@dataclass
class Site:
    """Test harness that keeps a topic, sinks and a checkpoint under one folder."""

    spark: object
    folder: str

    def __post_init__(self):
        self.topic = FolderTopic(f"{self.folder}/topic")
        self.outputs = folder_outputs(self.folder)
        self.run = Run(f"{self.folder}/checkpoint")

    def send(self, *payments):
        self.topic.publish(
            create_df(self.spark, map(payment_message, payments), schemas.MESSAGES)
        )

    def work_off(self, settings=None):
        query = start_payment_job(
            self.spark, self.topic, self.outputs, self.run, settings
        )
        query.awaitTermination()
        return query

    def totals(self):
        return self.outputs.metrics.read(self.spark).select(
            "window_start", "total_amount"
        )


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, str(tmp_path))


def test_window_accepts_late_payments_until_watermark_reaches_window_end(site):
    # Amounts are powers of two, so a total shows which payments were counted.
    site.send(payment(1, amount=1.0), payment(14.999, amount=2.0))
    site.work_off()
    assert_rows(site.totals(), [])

    site.send(payment(2, amount=4.0), payment(15, bank_code="B", amount=8.0))
    site.work_off()
    assert_rows(site.totals(), [(at(0), 5.0)])

    site.send(
        payment(3, amount=16.0),
        payment(4, bank_code="C", amount=32.0),
        payment(10, amount=64.0),
        payment(25),
    )
    query = site.work_off()
    assert_rows(site.totals(), [(at(0), 5.0), (at(10), 66.0), (at(10), 8.0)])
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_counts_payment_in_micro_batch_that_closes_its_window(site):
    # One file per micro-batch. Amounts are powers of two, so a total shows which payments were counted.
    site.topic = replace(site.topic, stream_options={"maxFilesPerTrigger": "1"})
    for batch in (
        [(1, 1.0), (14.999, 2.0)],
        [(2, 4.0)],
        [(15, 8.0)],
        [(3, 16.0)],
        [(4, 32.0)],
        [(25, 64.0)],
    ):
        messages = [
            payment_message(payment(seconds, amount=amount))
            for seconds, amount in batch
        ]
        site.topic.publish(
            create_df(site.spark, messages, schemas.MESSAGES).coalesce(1)
        )
    query = site.work_off()
    assert_rows(site.totals(), [(at(0), 21.0), (at(10), 10.0)])
    assert (
        sum(
            progress.stateOperators[0].numRowsDroppedByWatermark
            for progress in query.recentProgress
        )
        == 1
    )

    site.send(payment(35, amount=128.0))
    site.work_off()
    assert_rows(site.totals(), [(at(0), 21.0), (at(10), 10.0), (at(20), 64.0)])


def test_counts_pre_epoch_payments_until_window_closes(site):
    event_times = [
        EPOCH + timedelta(seconds=seconds) for seconds in (-19_800, -0.001, -10, 0)
    ]
    site.send(*(payment(0, event_time=time) for time in event_times), payment(1))
    site.work_off()
    site.send(payment(0, event_time=event_times[0]))
    site.work_off()
    assert_rows(
        site.totals(),
        [(event_times[0], 100.0), (event_times[2], 200.0), (EPOCH, 100.0)],
    )


@pytest.mark.parametrize("start", [datetime(1, 1, 1), datetime(1969, 6, 1)])
def test_pre_epoch_only_input_closes_windows_across_restart(site, start):
    def make_payments(*seconds):
        return [
            payment(0, event_time=start + timedelta(seconds=second))
            for second in seconds
        ]

    site.send(*make_payments(1, 15))
    site.work_off()
    assert_rows(site.totals(), [(start, 100.0)])
    site.send(*make_payments(2, 16, 25))
    site.work_off()
    assert_rows(site.totals(), [(start, 100.0), (start + timedelta(seconds=10), 200.0)])


def test_custom_duration_windows_are_epoch_aligned(site):
    site.send(
        *(
            payment(0, event_time=EPOCH + timedelta(seconds=seconds))
            for seconds in (-1, 0, 12, 13, 99)
        )
    )
    site.work_off(JobSettings(window=timedelta(seconds=13)))
    starts = [EPOCH + timedelta(seconds=seconds) for seconds in (-13, 0, 13)]
    assert_rows(site.totals(), zip(starts, (100.0, 200.0, 100.0), strict=True))


def test_records_payments_ignored_for_exceeding_max_lead(site):
    messages = [
        {**payment_message(payment(lead)), "appended_at": at(0), "log_offset": n}
        for n, lead in enumerate((5, 5.001))
    ]
    site.topic.publish(create_df(site.spark, messages, schemas.MESSAGES))
    ignored = FolderTable(f"{site.folder}/ignored", schemas.LOGGED_PAYMENT)
    start_recording_ignored(
        site.spark, site.topic, ignored, site.run, timedelta(seconds=5)
    ).awaitTermination()
    assert_rows(
        ignored.read(site.spark).select("log_offset", "event_time", "appended_at"),
        [(1, at(5.001), at(0))],
    )


def test_date_filter_prunes_metrics_partitions(site):
    site.send(payment(1), payment(86_401), payment(2 * 86_400))
    site.work_off()
    second_day_df = site.outputs.metrics.read_days(
        site.spark, date(2025, 3, 11), date(2025, 3, 11)
    )
    for file in Path(site.folder).glob("metrics/day=2025-03-10/*/*.parquet"):
        file.write_bytes(b"deliberately corrupted for the test")
    assert [row.window_start for row in second_day_df.collect()] == [at(86_400)]


def test_restart_without_new_messages_writes_nothing(site, tmp_path):
    site.send(*BACKLOG)
    site.work_off()
    loads_before = sorted(tmp_path.glob("**/load=*"))
    site.work_off()
    assert sorted(tmp_path.glob("**/load=*")) == loads_before


def test_new_checkpoint_appends_to_existing_table(site):
    site.send(*BACKLOG)
    site.work_off()
    site.run = Run(f"{site.folder}/another-checkpoint")
    site.work_off()
    assert site.totals().count() == 4


def test_window_delay_and_threshold_are_configurable(site):
    site.send(payment(1, "FAILED"), payment(22), payment(31, "FAILED"), payment(60))
    site.work_off(
        JobSettings(window=timedelta(seconds=30), delay=timedelta(0), threshold=0.5)
    )
    assert_rows(site.totals(), [(at(0), 200.0), (at(30), 100.0)])
    (alert,) = site.outputs.alerts.read(site.spark).collect()
    assert alert.msg_key is None
    assert json.loads(alert.msg_value) == {
        "bank_code": "A",
        "window_end": "2025-03-10 00:01:00",
        "failure_rate": 1.0,
    }


@pytest.mark.parametrize(
    ("max_lead", "totals"), [(None, [100.0]), (timedelta(hours=1), [200.0])]
)
def test_future_dated_payment_advances_watermark_unless_max_lead_is_set(
    site, max_lead, totals
):
    future_message = {**payment_message(payment(10**8)), "appended_at": at(1)}
    site.topic.publish(
        create_df(
            site.spark, [payment_message(payment(1)), future_message], schemas.MESSAGES
        )
    )
    site.work_off(JobSettings(max_lead=max_lead))
    site.send(payment(2), payment(15))
    site.work_off(JobSettings(max_lead=max_lead))
    assert [row.total_amount for row in site.totals().collect()] == totals


@pytest.mark.parametrize(
    "settings", [{"window": timedelta(seconds=1.5)}, {"delay": timedelta(seconds=-1)}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        JobSettings(**settings)


def test_every_closed_window_is_logged_once_by_default(site, capsys):
    site.outputs = JobOutputs()
    site.send(payment(1, "FAILED"), *(payment(10 * i) for i in range(451)))
    site.work_off()
    site.send(payment(4515))
    site.work_off()
    log_files = Path(site.run.checkpoint).glob("report-log/*/*/*.txt")
    records = sorted(
        (
            json.loads(line)
            for file in log_files
            for line in file.read_text().splitlines()
        ),
        key=lambda record: record["window_end"],
    )
    assert [datetime.fromisoformat(record["window_end"]) for record in records] == [
        at(10 * i) for i in range(1, 452)
    ]
    assert [
        records[0][name]
        for name in ("bank_code", "success_count", "failed_count", "failure_rate")
    ] == ["A", 1, 1, 0.5]
    assert "batch 1 closed 449 windows" in capsys.readouterr().err


def test_jdbc_sink_has_no_duplicates_after_crash_between_sinks(site):
    jdbc_table = JdbcTable(
        "jdbc:derby:memory:recovery;create=true", "payment_metrics", schemas.METRICS
    )
    outputs = replace(site.outputs, metrics=jdbc_table)
    site.send(*BACKLOG)
    crash_and_recover(site.spark, site.topic, outputs, site.run)
    assert_rows(
        count_rows_per_output(site.spark, outputs),
        [("A", at(10), 1, 1, 1, 1, 1), ("A", at(20), 1, 0, 1, 1, 0)],
    )


def test_folder_sink_has_no_duplicates_after_post_write_crash(site):
    class FailAfterWriteTable(DatedTable):
        def append(self, df, load=None):
            super().append(df, load)
            raise OSError("made-up crash")

    site.send(*BACKLOG)
    failing_outputs = JobOutputs(
        metrics=FailAfterWriteTable(site.outputs.metrics.path, schemas.METRICS)
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_payment_job(
            site.spark, site.topic, failing_outputs, site.run
        ).awaitTermination()
    site.send(payment(35))
    site.work_off()
    assert_rows(site.totals(), [(at(0), 200.0), (at(10), 100.0), (at(20), 100.0)])


def test_micro_batch_is_recomputed_for_remaining_sinks_after_cache_loss(site):
    class CacheClearingTable(FolderTable):
        def append(self, df, load=None):
            super().append(df, load)
            df.sparkSession.catalog.clearCache()

    site.outputs = replace(
        site.outputs,
        metrics=CacheClearingTable(site.outputs.metrics.path, schemas.METRICS),
    )
    site.send(*BACKLOG)
    site.work_off()
    site.send(payment(35))
    site.work_off()
    counts_df = count_rows_per_output(site.spark, site.outputs).drop(
        "bank_code", "success_count", "failed_count"
    )
    assert_rows(counts_df, [(at(10), 1, 1, 1), (at(20), 1, 1, 0), (at(30), 1, 1, 0)])


def test_run_settings_apply_without_leaking_into_session(site):
    original_conf = site.spark.conf.getAll
    site.run = replace(site.run, settings={"spark.sql.shuffle.partitions": "3"})
    site.send(*BACKLOG)
    assert site.work_off().lastProgress.stateOperators[0].numShufflePartitions == 3
    assert site.spark.conf.getAll == original_conf


def test_backlog_run_retries_failed_step_without_publishing_duplicates(site):
    attempts = []

    class TimeoutOnceTopic(FolderTopic):
        def publish(self, messages_df, load=None):
            super().publish(messages_df, load)
            attempts.append(load)
            if len(attempts) == 1:
                raise OSError("made-up timeout")

    payments_df = create_df(site.spark, [*BACKLOG, payment(None)], schemas.PAYMENTS)
    counts_df = publish_process_check(
        payments_df, TimeoutOnceTopic(site.topic.path), site.outputs, site.run
    )
    assert len(attempts) == 2
    assert_rows(counts_df, [(5, 2, 1)])


def test_with_retries_raises_after_second_failure():
    calls = []
    with pytest.raises(ZeroDivisionError):
        with_retries("step", lambda: calls.append(1) or 1 / 0)
    assert len(calls) == 2


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_alert_messages_match_report_rows_above_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    alerts_df = stream_failure_alerts(spark, data_dir)
    sql = f"SELECT bank_code, window_end, failure_rate FROM ({STREAM_FAILURE_REPORT_SQL}) WHERE failure_rate > 0.05"
    assert assert_matches_sql(alerts_df.drop("msg_value"), sql, data_dir) > 0
    for bank, end, rate, payload in alerts_df.collect():
        assert json.loads(payload) == {
            "bank_code": bank,
            "window_end": str(end),
            "failure_rate": rate,
        }


def test_payment_stream_job_resumes_in_custom_folder(spark, awkward_dir, tmp_path):
    for _ in range(2):
        metrics_df = payment_stream_job(spark, awkward_dir, folder=str(tmp_path))
        assert_matches_sql(metrics_df, PAYMENT_STREAM_JOB_SQL, awkward_dir)
    assert len({folder.name for folder in tmp_path.glob("metrics/day=*/load=*")}) == 1


def test_monitor_tracks_backlog_until_drained(spark, awkward_dir):
    progress_rows = (
        stream_progress_monitor(spark, awkward_dir).orderBy("batch_id").collect()
    )
    expected_backlog = DataFolder(spark, awkward_dir).payment_messages().count()
    assert [row.batch_id for row in progress_rows] == list(range(len(progress_rows)))
    for row in progress_rows:
        expected_backlog -= row.input_rows
        assert row.backlog_rows == expected_backlog
        assert row.state_bytes > 0 and json.loads(row.saved_offsets)
    assert expected_backlog == 0
    watermarks = [row.watermark for row in progress_rows[1:]]
    assert progress_rows[0].watermark is None and watermarks == sorted(watermarks)
    assert sum(row.late_groups_dropped for row in progress_rows) > 0


def test_monitor_records_batches_beyond_recent_progress_limit(site):
    run = Run(
        site.run.checkpoint,
        timedelta(0),
        {"spark.sql.streaming.numRecentProgressUpdates": "2"},
    )
    progress_table = FolderTable(f"{site.folder}/health", PROGRESS)
    batches = [
        create_df(site.spark, [payment_message(payment(20 * i))], schemas.MESSAGES)
        for i in range(4)
    ]
    with session_settings(site.spark, run.settings):
        query = start_payment_job(site.spark, site.topic, JobOutputs(), run)
        with ProgressMonitor(site.spark, query, progress_table, expected_rows=4):
            replay_live(batches, site.topic.publish, query)
    rows = progress_table.read(site.spark).orderBy("batch_id").collect()
    assert [row.batch_id for row in rows] == list(range(len(rows))) and len(
        rows
    ) >= 4 > len(query.recentProgress)
    assert rows[-1].backlog_rows == 0 and rows[-1].watermark in (at(35), at(55))


def test_monitor_computes_kafka_backlog_from_offsets():
    # Synthetic progress report in the Kafka source's format.
    source = {
        "description": "KafkaV2[Subscribe[payments]]",
        "endOffset": {"payments": {"0": 10, "1": 5}},
        "latestOffset": {"payments": {"0": 25, "1": 5, "2": 3}},
    }
    progress = {
        "batchId": 4,
        "timestamp": "2025-03-10T00:00:01.500Z",
        "durationMs": {"triggerExecution": 80},
        "numInputRows": 15,
        "sources": [source],
        "stateOperators": [],
    }
    record = flatten_progress(progress)
    assert (record["backlog_rows"], record["started_at"], record["watermark"]) == (
        18,
        at(1.5),
        None,
    )
