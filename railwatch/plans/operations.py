"""Operational jobs: table maintenance, configuration changes, state inspection and handling of excluded records."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.defaults import MAX_LEAD
from railwatch.functions.timestamps import MINUTE
from railwatch.operators.joins import join_lookup
from railwatch.operators.messages import PARSE_ERROR_REASONS
from railwatch.plans.main_job import folder_outputs
from railwatch.plans.streams import ONE_STOP, TWO_STOPS
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.dated import DatedTable
from railwatch.sources.folders import working_folder
from railwatch.sources.named import MetricsStore
from railwatch.sources.quarantine import Quarantine
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import FolderTopic
from railwatch.streaming.clock_guard import EXCLUDED_PAYMENTS, start_clock_guard
from railwatch.streaming.cutover import switch_over
from railwatch.streaming.monitoring import PROGRESS, ProgressMonitor
from railwatch.streaming.payment_job import start_payment_job
from railwatch.streaming.queries import Run
from railwatch.streaming.replay import deliveries, replay_with_restarts
from railwatch.streaming.staged import StagedRollup
from railwatch.streaming.state import read_stored_and_open_windows
from railwatch.streaming.windowing import start_window_metrics


def metrics_store_upkeep(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load a named metrics table in batches, compact completed partitions, and read its report from another session.

    The stored metrics are split into six batches by ten-second bucket of ``window_start`` within the minute. The
    first batch is replayed after compaction, which is a no-op because appends are idempotent. Each row reports
    whether its date partition is ``finished`` and how many files that partition now contains.
    """
    table = DatedTable(
        folder or working_folder(spark, "metrics-store"),
        schemas.METRICS,
        dated_by="window_start",
    )
    store = MetricsStore(name or f"payment_metrics_{uuid.uuid4().hex}", table)
    metrics_df = DataFolder(spark, data_dir).stored_metrics()
    time_bucket = F.coalesce(F.floor(F.second("window_start") / 10), F.lit(0))

    def append_batch(batch_id: int) -> None:
        store.append(metrics_df.filter(time_bucket == batch_id), f"load-{batch_id}")

    store.create(spark)
    for batch_id in range(6):
        append_batch(batch_id)
    store.compact(spark)
    append_batch(0)

    reader_session = spark.newSession()
    day_summary_df = _stored(
        store.day_summary(reader_session),
        working_folder(spark, "store-days"),
        reader_session,
    )
    latest_date = F.lit(
        day_summary_df.agg(F.max("window_date").cast("string")).first()[0]
    ).cast("date")
    is_finished = F.coalesce(F.col("window_date") < latest_date, F.lit(False)).alias(
        "finished"
    )
    day_summary_df = day_summary_df.select("window_date", is_finished, "day_files")
    report_df = join_lookup(
        reader_session.table(store.report_view), day_summary_df, ["window_date"]
    )
    return _stored(report_df, working_folder(spark, "store-report"), spark)


def _stored(rows: DataFrame, path: str, reader_session: SparkSession) -> DataFrame:
    table = FolderTable(path, rows.schema)
    table.append(rows)
    return table.read(reader_session)


def stream_window_cutover(
    spark: SparkSession,
    data_dir: str,
    stop: datetime = ONE_STOP[0],
    size: timedelta = MINUTE,
) -> DataFrame:
    """Stop a job with ten-second windows and cut over to one-minute windows, without a gap or an overlap."""
    folder = working_folder(spark, "window-cutover")
    input_table = FolderTable(f"{folder}/inbox", schemas.METRICS_INPUT)
    metrics_table = DatedTable(f"{folder}/metrics", schemas.METRICS)
    run = Run(f"{folder}/checkpoint")
    pre_cutover_df, post_cutover_df = deliveries(
        DataFolder(spark, data_dir).payments(), "received_at", [stop]
    )
    input_table.append(pre_cutover_df)
    start_window_metrics(
        input_table.stream(spark), metrics_table, run
    ).awaitTermination()
    switch_over(spark, run.checkpoint, size)
    input_table.append(post_cutover_df)
    start_window_metrics(
        input_table.stream(spark), metrics_table, run, size
    ).awaitTermination()
    return metrics_table.read(spark)


def stream_open_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the payments and stop, then return the stored windows and those still open in the state store."""
    folder = folder or working_folder(spark, "open-windows")
    table = DatedTable(f"{folder}/metrics", schemas.METRICS)
    run = Run(f"{folder}/checkpoint")
    start_window_metrics(
        DataFolder(spark, data_dir).payment_stream(), table, run
    ).awaitTermination()
    return read_stored_and_open_windows(spark, run.checkpoint, table)


def stream_staged_rollup(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime] = ONE_STOP
) -> DataFrame:
    """Roll up the raw topic into final hourly totals with three streaming queries chained through tables."""
    folder = working_folder(spark, "staged-rollup")
    rollup = StagedRollup(FolderTopic(f"{folder}/topic"), folder)
    for batch_df in deliveries(
        DataFolder(spark, data_dir).payment_messages(), "appended_at", stops
    ):
        rollup.source.publish(batch_df)
        rollup.run(spark, Run(f"{folder}/checkpoints"))
    return rollup.table("hours").read(spark)


def stream_skip_counts(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime] = ONE_STOP
) -> DataFrame:
    """Run the main job and return the input row count and skip counts by reason for each non-empty micro-batch."""
    folder = working_folder(spark, "skip-counts")
    topic = FolderTopic(f"{folder}/topic")
    progress_table = FolderTable(f"{folder}/health", PROGRESS)
    for batch_df in deliveries(
        DataFolder(spark, data_dir).payment_messages(), "appended_at", stops
    ):
        topic.publish(batch_df)
        query = start_payment_job(
            spark, topic, folder_outputs(folder), Run(f"{folder}/checkpoint")
        )
        with ProgressMonitor(spark, query, progress_table):
            query.awaitTermination()
    progress_df = progress_table.read(spark).filter(F.col("input_rows") > 0)
    return progress_df.select(
        "input_rows", *(f"skipped_{reason}" for reason in PARSE_ERROR_REASONS)
    )


def quarantine_redrive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the topic, then redrive quarantined payments that lack only a valid event time, using log append time."""
    quarantine = Quarantine(folder or working_folder(spark, "redrive"))
    quarantine.take_in(DataFolder(spark, data_dir).payment_messages(), "topic")
    quarantine.redrive(spark)
    return quarantine.metrics.read(spark).drop("window_date")


def stream_clock_quarantine(
    spark: SparkSession,
    data_dir: str,
    max_lead: timedelta = MAX_LEAD,
    stops: Sequence[datetime] = TWO_STOPS,
) -> DataFrame:
    """Stream metrics from senders with clock skew, and return every payment excluded as future-dated or late."""
    folder = working_folder(spark, "clock-guard")
    topic = FolderTopic(f"{folder}/topic")
    run = Run(f"{folder}/checkpoint")
    metrics_table = FolderTable(f"{folder}/metrics", schemas.METRICS)
    excluded_table = FolderTable(f"{folder}/left-out", EXCLUDED_PAYMENTS)
    replay_with_restarts(
        deliveries(
            DataFolder(spark, data_dir).clock_fault_messages(), "appended_at", stops
        ),
        topic.publish,
        lambda: start_clock_guard(
            topic.stream(spark), metrics_table, excluded_table, run, max_lead
        ),
    )
    return excluded_table.read(spark)
