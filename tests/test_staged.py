"""Tests for chained streaming stages that read upstream tables through the file sink metadata log."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from railwatch import schemas
from railwatch.plans.main_job import folder_outputs
from railwatch.sources.topics import FolderTopic
from railwatch.streaming import live
from railwatch.streaming.checkpoints import CheckpointMismatch
from railwatch.streaming.payment_job import start_payment_job
from railwatch.streaming.queries import Run
from railwatch.streaming.staged import STAGES, StagedRollup
from tests.compare import assert_rows
from tests.made_up import at, create_df, payment, payment_message


@pytest.fixture
def rollup(tmp_path):
    return StagedRollup(FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/tables")


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/checkpoints")


def send(spark, topic, *payments):
    topic.publish(
        create_df(spark, map(payment_message, payments), schemas.MESSAGES).coalesce(1)
    )


def write_orphan_file(table_path: str) -> None:
    """Add a data file that is missing from the table's metadata log, as left behind by a failed batch."""
    shutil.copy(
        max(Path(table_path).glob("*.parquet"), key=lambda file: file.stat().st_size),
        f"{table_path}/stray.parquet",
    )


def test_hour_is_finalized_once_a_stored_window_reaches_its_end(spark, rollup, run):
    send(
        spark,
        rollup.source,
        payment(1, "FAILED"),
        payment(2),
        payment(3595),
        payment(3604.999, bank_code=None),
    )
    rollup.run(spark, run)
    assert rollup.table("hours").read(spark).count() == 0

    send(spark, rollup.source, payment(3), payment(3599), payment(3605, bank_code=None))
    rollup.run(spark, run)
    assert rollup.table("payments").read(spark).count() == 7
    assert_rows(rollup.table("hours").read(spark), [("A", at(0), 2, 400.0, 3, 1)])


def test_stage_restarts_independently_and_reads_only_newly_committed_files(
    spark, rollup, run
):
    def run_and_count_input_rows(stage):
        query = rollup.start(spark, stage, run)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    assert run_and_count_input_rows("windows") == 0
    send(spark, rollup.source, payment(1), payment(15))
    assert (
        run_and_count_input_rows("payments") == run_and_count_input_rows("windows") == 2
    )
    for seconds in (3590, 3605):
        send(spark, rollup.source, payment(seconds))
        assert run_and_count_input_rows("payments") == 1
    for stage in STAGES[:2]:
        write_orphan_file(rollup.table(stage).path)
    assert [
        run_and_count_input_rows(stage) for stage in ("windows", "hours", "hours")
    ] == [2, 3, 0]
    assert_rows(
        rollup.table("hours").read(spark).select("window_count", "total_amount"),
        [(3, 300.0)],
    )
    assert rollup.table("payments").read(spark).count() == 4


def test_running_stages_propagate_new_records(spark, rollup, run):
    queries = [
        rollup.start(spark, stage, Run(run.checkpoint, timedelta(0)))
        for stage in reversed(STAGES)
    ]
    try:
        send(spark, rollup.source, payment(3599), payment(3605))
        for query in reversed(queries):
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows(
        rollup.table("hours").read(spark).select("hour_start", "window_count"),
        [(at(0), 1)],
    )


def test_main_job_ignores_orphan_files_in_archived_topic(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    archived = FolderTopic(f"{tmp_path}/archive")
    outputs = folder_outputs(str(tmp_path))
    for batch in ((1, 12), (13, 25)):
        send(spark, topic, *map(payment, batch))
        live.archive(
            topic.stream(spark), archived.path, Run(f"{tmp_path}/archiving")
        ).awaitTermination()
        write_orphan_file(archived.path)
        start_payment_job(
            spark, archived, outputs, Run(f"{tmp_path}/checkpoint")
        ).awaitTermination()
    assert archived.read(spark).count() == 4
    assert_rows(
        outputs.metrics.read(spark).select("window_start", "success_count"),
        [(at(0), 1), (at(10), 2)],
    )


def test_rejects_writes_that_metadata_log_would_silently_drop_or_hide(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    archived = FolderTopic(f"{tmp_path}/archive")
    run = Run(f"{tmp_path}/run")
    send(spark, topic, payment(1))
    live.archive(topic.stream(spark), archived.path, run).awaitTermination()
    with pytest.raises(CheckpointMismatch, match="another checkpoint"):
        live.archive(topic.stream(spark), archived.path, Run(f"{tmp_path}/another-run"))
    with pytest.raises(CheckpointMismatch, match="another table"):
        live.archive(topic.stream(spark), f"{tmp_path}/another-archive", run)
    with pytest.raises(ValueError, match="never see"):
        send(spark, archived, payment(2))
    with pytest.raises(ValueError, match="hide"):
        live.archive(archived.stream(spark), topic.path, Run(f"{tmp_path}/third-run"))


def test_rejects_windows_that_cross_hour_boundaries(rollup):
    with pytest.raises(ValueError, match="whole number"):
        StagedRollup(rollup.source, rollup.path, window=timedelta(seconds=7))
