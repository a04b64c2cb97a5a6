"""Entry points that run the main streaming job over a stored topic."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.defaults import DELAY
from railwatch.functions.timestamps import MINUTE
from railwatch.operators.joins import join_null_safe
from railwatch.operators.messages import decode_alerts
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.dated import DatedTable
from railwatch.sources.folders import working_folder
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import FolderTopic, Topic
from railwatch.streaming.backlog_run import publish_process_check
from railwatch.streaming.monitoring import PROGRESS, ProgressMonitor
from railwatch.streaming.payment_job import (
    JobOutputs,
    JobSettings,
    start_payment_job,
    start_recording_ignored,
)
from railwatch.streaming.queries import Run
from railwatch.streaming.recovery_drill import crash_and_recover, count_rows_per_output
from railwatch.streaming.replay import deliveries, compute_split_points, replay_live


def folder_outputs(folder: str) -> JobOutputs:
    """Return the job's sinks, each backed by a subfolder of ``folder``."""
    return JobOutputs(
        metrics=DatedTable(f"{folder}/metrics", schemas.METRICS),
        report=DatedTable(f"{folder}/report", schemas.FAILURE_REPORT),
        alerts=FolderTopic(f"{folder}/alerts"),
        log=f"{folder}/report-log",
    )


def _process_topic_backlog(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings | None = None,
    folder: str | None = None,
    alerts: Topic | None = None,
) -> JobOutputs:
    folder = folder or working_folder(spark, "payment-job")
    outputs = folder_outputs(folder)
    source = DataFolder(spark, data_dir).payment_topic()
    outputs = replace(outputs, alerts=alerts or outputs.alerts)
    start_payment_job(
        spark, source, outputs, Run(f"{folder}/checkpoint"), settings
    ).awaitTermination()
    return outputs


def payment_stream_job(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stream the raw topic into metrics, a failure report and alerts, and return the metrics.

    The outputs and the checkpoint are written under ``folder``. Reusing a folder resumes from its checkpoint.
    """
    return _process_topic_backlog(spark, data_dir, settings, folder).metrics.read(spark)


def stream_failure_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the main job and return its report: the counts and failure rate of every closed window."""
    return _process_topic_backlog(spark, data_dir, folder=folder).report.read(spark)


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    alerts: Topic | None = None,
) -> DataFrame:
    """Run the main job and return its alert messages with their decoded fields."""
    alerts_df = decode_alerts(
        _process_topic_backlog(
            spark, data_dir, folder=folder, alerts=alerts
        ).alerts.read(spark)
    )
    return alerts_df.select(*schemas.ALERTS.names, F.col("msg_value").cast("string"))


def stream_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with one-minute windows, and flag the windows for which an alert was published."""
    outputs = _process_topic_backlog(spark, data_dir, JobSettings(window=MINUTE))
    join_keys = ["bank_code", "window_end"]
    alerts_df = decode_alerts(outputs.alerts.read(spark)).select(
        *join_keys, F.lit(True).alias("alerted")
    )
    return join_null_safe(
        outputs.metrics.read(spark), alerts_df, join_keys, "left"
    ).fillna({"alerted": False})


def stream_guarded_metrics(
    spark: SparkSession,
    data_dir: str,
    max_lead: timedelta = DELAY,
    folder: str | None = None,
) -> DataFrame:
    """Run the main job with a clock skew limit, so future-dated payments cannot close other banks' windows early.

    Payments that exceed the limit are written to the ``ignored`` table under ``folder``.
    """
    folder = folder or working_folder(spark, "guarded-job")
    metrics_table = _process_topic_backlog(
        spark, data_dir, JobSettings(max_lead=max_lead), folder
    ).metrics
    source = DataFolder(spark, data_dir).payment_topic()
    ignored_table = FolderTable(f"{folder}/ignored", schemas.LOGGED_PAYMENT)
    start_recording_ignored(
        spark, source, ignored_table, Run(f"{folder}/ignored-checkpoint"), max_lead
    ).awaitTermination()
    return metrics_table.read(spark)


def stream_restart_resume(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[datetime] = (datetime(2025, 3, 11),),
) -> DataFrame:
    """Restart the main job from its checkpoint at each of ``stops``, recording which run wrote each window."""
    folder = working_folder(spark, "restart")
    topic = FolderTopic(f"{folder}/topic")
    run = Run(f"{folder}/checkpoint")
    table = DatedTable(
        f"{folder}/metrics",
        schemas.extended(schemas.METRICS, run_no=schemas.SMALL_COUNT),
    )
    outputs = replace(folder_outputs(folder), metrics=table)
    batches = deliveries(
        DataFolder(spark, data_dir).payment_messages(), "appended_at", stops
    )
    for run_no, batch_df in enumerate(batches, start=1):
        topic.publish(batch_df)
        start_payment_job(
            spark, topic, outputs, run, JobSettings(stamp={"run_no": run_no})
        ).awaitTermination()
    return table.read(spark)


def stream_sink_failure_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the main job between sink writes, restart it, and count each window's rows in all three sinks."""
    folder = working_folder(spark, "recovery-drill")
    outputs = folder_outputs(folder)
    crash_and_recover(
        spark,
        DataFolder(spark, data_dir).payment_topic(),
        outputs,
        Run(f"{folder}/checkpoint"),
    )
    return count_rows_per_output(spark, outputs)


def publish_process_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payments, process the backlog with the main job, and count the output rows."""
    folder = working_folder(spark, "backlog-run")
    topic = FolderTopic(f"{folder}/topic")
    run = Run(f"{folder}/checkpoint")
    return publish_process_check(
        DataFolder(spark, data_dir).payments(), topic, folder_outputs(folder), run
    )


def stream_progress_monitor(
    spark: SparkSession, data_dir: str, parts: int = 3
) -> DataFrame:
    """Replay the topic into the running main job, and record its progress metrics after every micro-batch."""
    folder = working_folder(spark, "monitored-job")
    messages_df = DataFolder(spark, data_dir).payment_messages()
    topic = FolderTopic(f"{folder}/topic")
    progress_table = FolderTable(f"{folder}/health", PROGRESS)
    batches = deliveries(
        messages_df,
        "appended_at",
        compute_split_points(messages_df, "appended_at", parts),
    )
    expected_rows = messages_df.count()
    query = start_payment_job(
        spark,
        topic,
        folder_outputs(folder),
        Run(f"{folder}/checkpoint", every=timedelta(0)),
    )
    with ProgressMonitor(spark, query, progress_table, expected_rows) as monitor:
        replay_live(batches, topic.publish, query, monitor.record)
    return progress_table.read(spark)
