"""Tests for publishing through the file sink's metadata log: idempotent per load, without listing earlier loads."""

import shutil
from pathlib import Path

import pytest

from railwatch import schemas
from railwatch.cli import resolve_topic
from railwatch.sources import logged
from railwatch.sources.dated import DatedTable
from railwatch.sources.folders import WrittenFolder
from railwatch.sources.logged import LoggedTopic
from railwatch.sources.topics import FolderTopic
from railwatch.streaming.payment_job import JobOutputs, start_payment_job
from railwatch.streaming.queries import Run
from tests.compare import assert_rows
from tests.made_up import at, create_df, payment, payment_message


@pytest.fixture
def topic(tmp_path):
    return LoggedTopic(f"{tmp_path}/topic")


def create_messages_df(spark, *seconds):
    return create_df(
        spark,
        [payment_message(payment(second)) for second in seconds],
        schemas.MESSAGES,
    )


def crash(*_):
    raise InterruptedError("made-up crash")


def test_deduplicates_loads_but_keeps_duplicate_messages(spark, topic):
    topic.create(spark)
    assert topic.read(spark).count() == 0
    for load_id in ("first", "second", "first"):
        topic.publish(create_messages_df(spark, 1, 1).select("msg_value"), load_id)
    topic.publish(create_messages_df(spark), "empty")
    assert topic.read(spark).count() == FolderTopic(topic.path).read(spark).count() == 4
    assert not list(Path(topic.path, "_publisher/outbox").iterdir())


@pytest.mark.parametrize(
    "step", [(logged, "_deliver"), (WrittenFolder, "remove")], ids=["before", "after"]
)
def test_publishes_exactly_once_despite_crash_before_or_after_delivery(
    spark, topic, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, crash)
        topic.publish(create_messages_df(spark, 1, 2), "first")
    topic.publish(create_messages_df(spark, 3), "second")
    assert topic.read(spark).count() == 3
    topic.publish(create_messages_df(spark, 1, 2), "first")
    assert topic.read(spark).count() == 3


def test_stopped_delivery_retains_load_for_retry(spark, topic, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="was stopped"
    ):
        patch.setattr(logged, "_deliver", lambda _: 0)
        topic.publish(create_messages_df(spark, 1, 2), "first")
    topic.publish(create_messages_df(spark, 1, 2), "first")
    assert topic.read(spark).count() == 2


def test_cli_resolves_logged_topic(topic):
    assert resolve_topic(f"logged:{topic.path}", {}) == topic


def test_payment_job_reads_only_committed_files_across_restarts(spark, topic, tmp_path):
    metrics = DatedTable(f"{tmp_path}/metrics", schemas.METRICS)
    run = Run(f"{tmp_path}/checkpoint")
    for seconds in [(1, 11), (12, 25)]:
        topic.publish(create_messages_df(spark, *seconds))
        for file in list(Path(topic.path).glob("part-*.parquet")):
            shutil.copy(file, file.with_name(f"stray-{file.name}"))
        start_payment_job(
            spark, topic, JobOutputs(metrics=metrics), run
        ).awaitTermination()
    assert_rows(
        metrics.read(spark).select("window_start", "success_count"),
        [(at(0), 1), (at(10), 2)],
    )


def test_rejects_folders_owned_by_other_writers(spark, topic, tmp_path):
    folder_topic = FolderTopic(f"{tmp_path}/plain")
    folder_topic.publish(create_messages_df(spark, 1))
    with pytest.raises(ValueError, match="would hide"):
        LoggedTopic(folder_topic.path).publish(create_messages_df(spark, 2))

    writer = folder_topic.stream(spark).writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.trigger(availableNow=True).start(topic.path).awaitTermination()
    with pytest.raises(ValueError, match="another stream"):
        topic.publish(create_messages_df(spark, 2))
