"""Tests for checkpoint compatibility checks, window size cutover and open window inspection."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from railwatch import schemas
from railwatch.functions.timestamps import MINUTE
from railwatch.operators.messages import decode_payments
from railwatch.operators.metrics import window_metrics
from railwatch.plans.operations import stream_open_windows
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.dated import DatedTable
from railwatch.streaming import live
from railwatch.streaming.checkpoints import CheckpointMismatch
from railwatch.streaming.cutover import switch_over
from railwatch.streaming.payment_job import JobOutputs, JobSettings, start_payment_job
from railwatch.streaming.queries import start_appending
from railwatch.streaming.state import open_windows, read_stored_and_open_windows
from railwatch.streaming.windows import closed_window_metrics
from tests.compare import assert_rows
from tests.made_up import at, payment
from tests.test_payment_job import Site

MINUTE_WINDOW_SETTINGS = JobSettings(window=MINUTE)


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, str(tmp_path))


def snapshot_folder(folder) -> dict[Path, bytes | None]:
    return {
        path: path.read_bytes() if path.is_file() else None
        for path in Path(folder).rglob("*")
    }


def make_traceable_payments(*pairs):
    """Build payments from (seconds, amount) pairs. Use power-of-two amounts so each total identifies its payments."""
    return [payment(seconds, amount=float(amount)) for seconds, amount in pairs]


def assert_windows(df, *expected):
    expected_rows = [
        (at(start), at(end), float(total)) for start, end, total in expected
    ]
    assert_rows(df.select("window_start", "window_end", "total_amount"), expected_rows)


def crash_after_storing(site):
    class CrashAfterWriteTable(DatedTable):
        def append(self, df, load=None):
            super().append(df, load)
            raise OSError("made-up crash")

    failing_outputs = JobOutputs(
        metrics=CrashAfterWriteTable(site.outputs.metrics.path, schemas.METRICS)
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_payment_job(
            site.spark, site.topic, failing_outputs, site.run
        ).awaitTermination()


def test_restart_with_different_window_or_delay_is_rejected_without_side_effects(site):
    site.send(*make_traceable_payments((1, 1), (16, 2)))
    site.work_off()
    site.send(*make_traceable_payments((17, 4), (25, 8)))
    before = snapshot_folder(site.folder)
    with pytest.raises(CheckpointMismatch, match="window is 10.0, not 60.0"):
        site.work_off(MINUTE_WINDOW_SETTINGS)
    with pytest.raises(CheckpointMismatch, match="delay is 5.0, not 30.0"):
        site.work_off(JobSettings(delay=timedelta(seconds=30)))
    assert snapshot_folder(site.folder) == before

    site.work_off(JobSettings(threshold=0.5))
    assert_windows(site.outputs.metrics.read(site.spark), (0, 10, 1), (10, 20, 6))


def test_checkpoint_from_another_job_is_rejected(site):
    site.send(payment(1))
    live.late_accounting(
        site.topic.stream(site.spark), f"{site.folder}/ledger", site.run
    ).awaitTermination()
    with pytest.raises(CheckpointMismatch, match="screened windows"):
        site.work_off()
    with pytest.raises(
        CheckpointMismatch, match="job is 'screened windows', not 'partition catch-up'"
    ):
        live.partition_catch_up(
            site.topic.stream(site.spark), f"{site.folder}/caught-up", site.run
        )
    with pytest.raises(CheckpointMismatch):
        open_windows(site.spark, site.run.checkpoint)


def test_checkpoint_without_recorded_settings_is_rejected_until_adopted(site):
    site.send(*make_traceable_payments((1, 1)))
    metrics_df = closed_window_metrics(decode_payments(site.topic.stream(site.spark)))
    start_appending(metrics_df, site.outputs.metrics, site.run).awaitTermination()
    site.send(*make_traceable_payments((2, 2), (15, 4)))
    with pytest.raises(CheckpointMismatch, match="does not say which settings"):
        site.work_off()
    site.run = replace(site.run, adopt=True)
    site.work_off()
    assert_windows(site.outputs.metrics.read(site.spark), (0, 10, 3))
    with pytest.raises(CheckpointMismatch, match="window"):
        site.work_off(MINUTE_WINDOW_SETTINGS)


def test_cutover_preserves_open_windows_and_selects_window_size_by_event_time(site):
    site.send(*make_traceable_payments((1, 1), (12, 2), (21, 4)))
    site.work_off()
    for _ in range(2):
        assert switch_over(site.spark, site.run.checkpoint, MINUTE) == at(60)
    with pytest.raises(CheckpointMismatch, match="window is 60.0, not 10.0"):
        site.work_off()

    site.send(
        *make_traceable_payments(
            (2, 8), (13, 16), (59.999, 32), (60, 64), (119, 128), (125, 256)
        )
    )
    site.work_off(MINUTE_WINDOW_SETTINGS)
    stored_windows = [
        (0, 10, 1),
        (10, 20, 18),
        (20, 30, 4),
        (50, 60, 32),
        (60, 120, 192),
    ]
    assert_windows(site.outputs.metrics.read(site.spark), *stored_windows)

    # The boundaries of 45-second and 60-second windows align every three minutes.
    new_settings = JobSettings(window=timedelta(seconds=45), delay=timedelta(0))
    assert switch_over(
        site.spark, site.run.checkpoint, new_settings.window, new_settings.delay
    ) == at(180)
    site.send(*make_traceable_payments((179, 512), (180, 1024), (225, 2048)))
    site.work_off(new_settings)
    assert_windows(
        site.outputs.metrics.read(site.spark),
        *stored_windows,
        (120, 180, 768),
        (180, 225, 1024),
    )
    assert_windows(open_windows(site.spark, site.run.checkpoint), (225, 270, 2048))


@pytest.mark.parametrize(("newest", "switch"), [(59.999, 60), (60, 120), (None, None)])
def test_cutover_is_at_first_minute_boundary_strictly_after_latest_event(
    site, newest, switch
):
    site.send(payment(newest))
    site.work_off()
    assert switch_over(site.spark, site.run.checkpoint, MINUTE) == (
        switch and at(switch)
    )


def test_mid_batch_failure_does_not_duplicate_windows_and_blocks_cutover(site):
    site.send(*make_traceable_payments((1, 1), (16, 2)))
    crash_after_storing(site)
    windows_df = read_stored_and_open_windows(
        site.spark, site.run.checkpoint, site.outputs.metrics
    )
    assert_rows(
        windows_df.select("window_start", "window_state"),
        [(at(0), "stored"), (at(10), "open")],
    )
    with pytest.raises(CheckpointMismatch, match="within batch 1"):
        switch_over(site.spark, site.run.checkpoint, MINUTE)
    site.work_off()
    assert switch_over(site.spark, site.run.checkpoint, MINUTE) == at(60)


def test_inspecting_open_windows_does_not_read_source_or_modify_files(site):
    site.send(
        payment(1),
        payment(16, "FAILED", amount=2.0),
        payment(17, bank_code=None, amount=None),
    )
    site.work_off()
    for file in Path(site.topic.path).rglob("*.parquet"):
        file.write_bytes(b"deliberately corrupted for the test")
    before = snapshot_folder(site.folder)
    expected = [("A", at(10), at(20), 2.0, 0, 1), (None, at(10), at(20), None, 1, 0)]
    assert_rows(open_windows(site.spark, site.run.checkpoint), expected)
    assert_rows(
        open_windows(site.spark, site.run.checkpoint, batch=0),
        [*expected, ("A", at(0), at(10), 100.0, 1, 0)],
    )
    assert snapshot_folder(site.folder) == before

    site.send(*make_traceable_payments((18, 4), (25, 8)))
    site.work_off()
    assert_rows(site.totals(), [(at(0), 100.0), (at(10), 6.0), (at(10), None)])


def test_union_of_stored_and_open_windows_matches_batch_metrics(spark, awkward_dir):
    windows_df = stream_open_windows(spark, awkward_dir)
    assert {row.window_state for row in windows_df.collect()} == {"stored", "open"}
    assert_rows(
        windows_df.drop("window_state"),
        window_metrics(DataFolder(spark, awkward_dir).payments()).collect(),
    )
