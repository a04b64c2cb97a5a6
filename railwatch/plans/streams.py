"""Additional streaming jobs that replay stored logs. ``stops`` are the arrival times at which a job restarts."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railwatch import schemas
from railwatch.functions.timestamps import time_literal
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.dated import DatedTable
from railwatch.sources.folders import working_folder
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import FolderTopic
from railwatch.sources.versioned import VersionedTable
from railwatch.streaming import live, upserts, windows
from railwatch.streaming.accounting import Ledger, start_accounting
from railwatch.streaming.catch_up import start_catching_up
from railwatch.streaming.corrections import Revisions, start_corrections
from railwatch.streaming.queries import Run, start_appending
from railwatch.streaming.replay import (
    deliveries,
    compute_split_points,
    replay_live,
    replay_with_restarts,
)
from railwatch.streaming.timeouts import TIMEOUTS, start_pending_timeouts
from railwatch.streaming.transitions import TRANSITIONS, start_alert_transitions

ONE_STOP = (datetime(2025, 3, 11),)
TWO_STOPS = (datetime(2025, 3, 11), datetime(2025, 3, 12))

# Prune the replayed input to the columns these jobs need.
_METRICS_INPUT = schemas.METRICS_INPUT.names

# A micro-batch is cached while it is written, so jobs that retain every row process a backlog in size-limited batches.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def _process_backlog(stream: DataFrame, purpose: str) -> DataFrame:
    """Write all available data from ``stream`` to a new table and return the table's contents."""
    spark = stream.sparkSession
    folder = working_folder(spark, purpose)
    table = FolderTable(f"{folder}/table", stream.schema)
    start_appending(stream, table, Run(f"{folder}/checkpoint")).awaitTermination()
    return table.read(spark)


def _replay(
    parts: Sequence[DataFrame],
    folder: str,
    start: Callable[[DataFrame, Run], StreamingQuery],
    whole: bool = True,
) -> None:
    """Replay ``parts`` in order, running the query created by ``start`` to completion for each one.

    With ``whole``, each part is read as a single micro-batch, since splitting it could let the watermark drop rows.
    """
    source_table = FolderTable(f"{folder}/inbox", parts[0].schema)
    spark = parts[0].sparkSession
    run = Run(f"{folder}/checkpoint")
    options = (
        {}
        if whole
        else {
            "maxBytesPerTrigger": str(
                _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
            )
        }
    )
    replay_with_restarts(
        parts,
        source_table.append,
        lambda: start(source_table.stream(spark, options), run),
    )


def _split_payment_batches(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime], *columns: str
) -> list[DataFrame]:
    return [
        df.select(*columns)
        for df in deliveries(
            DataFolder(spark, data_dir).payments(), "received_at", stops
        )
    ]


def stream_continuous_metrics(
    spark: SparkSession, data_dir: str, parts: int = 4
) -> DataFrame:
    """Replay payments to a running query in arrival order, dropping those that arrive after their window closes."""
    folder = working_folder(spark, "continuous-metrics")
    split_points = compute_split_points(
        DataFolder(spark, data_dir).payments(), "received_at", parts
    )
    source_table = FolderTable(
        f"{folder}/inbox", schemas.subset(schemas.PAYMENTS, *_METRICS_INPUT)
    )
    table = FolderTable(f"{folder}/metrics", schemas.METRICS)
    run = Run(f"{folder}/checkpoint", every=timedelta(0))
    batches = _split_payment_batches(spark, data_dir, split_points, *_METRICS_INPUT)
    replay_live(
        batches,
        source_table.append,
        start_appending(
            windows.closed_window_metrics(source_table.stream(spark)), table, run
        ),
    )
    return table.read(spark)


def stream_late_accounting(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime] = TWO_STOPS
) -> DataFrame:
    """Reconcile all streamed payments per bank: counted, dropped as late, in an open window, or missing event time."""
    folder = working_folder(spark, "late-accounting")
    tables = Ledger(f"{folder}/ledger")
    batches = _split_payment_batches(spark, data_dir, stops, "*")
    _replay(
        batches, folder, lambda payments, run: start_accounting(payments, tables, run)
    )
    return tables.balance(spark)


def stream_late_corrections(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime] = TWO_STOPS
) -> DataFrame:
    """Update stored windows with late payments, and return every revision with the alert it raises or withdraws."""
    folder = working_folder(spark, "late-corrections")
    tables = Revisions(folder)
    alert_topic = FolderTopic(f"{folder}/alerts")
    batches = _split_payment_batches(spark, data_dir, stops, *_METRICS_INPUT)
    _replay(
        batches,
        folder,
        lambda payments, run: start_corrections(payments, tables, alert_topic, run),
    )
    return tables.change_log.read(spark)


def stream_partition_catch_up(
    spark: SparkSession,
    data_dir: str,
    even_stop: datetime = TWO_STOPS[1],
    odd_stop: datetime = TWO_STOPS[0],
) -> DataFrame:
    """Consume a topic whose odd partitions lag behind the even ones, without dropping their payments as late."""
    folder = working_folder(spark, "catch-up")
    topic = FolderTopic(f"{folder}/topic")
    run = Run(f"{folder}/checkpoint")
    table = DatedTable(
        f"{folder}/metrics",
        schemas.extended(schemas.METRICS, delivery_no=schemas.SMALL_COUNT),
    )
    messages = DataFolder(spark, data_dir).payment_messages()
    cutoff = F.when(
        F.col("topic_partition") % 2 == 0, time_literal(even_stop)
    ).otherwise(time_literal(odd_stop))
    is_before_cutoff = F.col("appended_at") < cutoff
    for batch_no, batch in enumerate(
        (messages.filter(is_before_cutoff), messages.filter(~is_before_cutoff)), start=1
    ):
        topic.publish(batch)
        start_catching_up(
            topic.stream(spark), table, run, stamp={"delivery_no": batch_no}
        ).awaitTermination()
    return table.read(spark)


def stream_land_payments(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime] = ONE_STOP
) -> DataFrame:
    """Ingest the raw topic exactly once into a typed, date-partitioned table, and return daily totals per bank."""
    folder = working_folder(spark, "landing")
    batches = deliveries(
        DataFolder(spark, data_dir).payment_messages(), "appended_at", stops
    )
    _replay(
        batches,
        folder,
        lambda messages, run: live.landing(messages, folder, run),
        whole=False,
    )
    by_date_and_bank = (
        upserts.landing_table(f"{folder}/payments")
        .read(spark)
        .groupBy("event_date", "bank_code")
    )
    return by_date_and_bank.agg(
        F.count("*").alias("payment_count"), F.sum("amount").alias("total_amount")
    )


def stream_sliding_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each bank's failure rate over a one-minute window that slides every ten seconds."""
    return _process_backlog(
        windows.sliding_failure_rate(DataFolder(spark, data_dir).payment_stream()),
        "sliding-rate",
    )


def stream_dedup_metrics(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime] = ONE_STOP
) -> DataFrame:
    """Stream window metrics over deduplicated payments, dropping duplicates even if they arrive after a restart."""
    folder = working_folder(spark, "deduplicated-metrics")
    table = FolderTable(f"{folder}/metrics", schemas.METRICS)
    batches = _split_payment_batches(
        spark, data_dir, stops, "payment_id", *_METRICS_INPUT
    )
    _replay(
        batches,
        folder,
        lambda payments, run: windows.start_deduplicated_metrics(payments, table, run),
    )
    return table.read(spark)


def stream_running_totals(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime] = TWO_STOPS
) -> DataFrame:
    """Maintain a table of running totals per bank and payment type as payments arrive."""
    folder = working_folder(spark, "running-totals")
    table = VersionedTable(f"{folder}/totals", upserts.RUNNING_TOTALS)
    batches = _split_payment_batches(
        spark, data_dir, stops, "payment_type", *_METRICS_INPUT
    )
    _replay(
        batches,
        folder,
        lambda payments, run: upserts.start_running_totals(payments, table, run),
    )
    return table.read(spark)


def stream_bank_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts using per-bank thresholds, enriched with the bank name."""
    data = DataFolder(spark, data_dir)
    return _process_backlog(
        windows.bank_threshold_alerts(data.payment_stream(), data.banks()),
        "bank-alerts",
    )


def stream_alert_transitions(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime] = ONE_STOP
) -> DataFrame:
    """Stream each bank's alert state transitions (raised or cleared)."""
    folder = working_folder(spark, "alert-transitions")
    table = FolderTable(f"{folder}/transitions", TRANSITIONS)
    batches = _split_payment_batches(spark, data_dir, stops, *_METRICS_INPUT)
    _replay(
        batches,
        folder,
        lambda payments, run: start_alert_transitions(payments, table, run),
    )
    return table.read(spark)


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each bank's failure bursts as session windows with a thirty-second inactivity gap."""
    folder = working_folder(spark, "failure-bursts")
    table = FolderTable(f"{folder}/bursts", windows.BURSTS)
    payments = DataFolder(spark, data_dir).payment_stream()
    windows.start_failure_bursts(
        payments, table, Run(f"{folder}/checkpoint")
    ).awaitTermination()
    return table.read(spark)


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending payments that do not reach a terminal status within one minute."""
    folder = working_folder(spark, "pending-timeouts")
    table = FolderTable(f"{folder}/timeouts", TIMEOUTS)
    payments = DataFolder(spark, data_dir).payment_stream()
    start_pending_timeouts(
        payments, table, Run(f"{folder}/checkpoint")
    ).awaitTermination()
    return table.read(spark)


def stream_alert_inbox(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[datetime] = (datetime(2025, 2, 10),),
) -> DataFrame:
    """Consume the alert topic into a table with one row per alert, deduplicating repeated deliveries."""
    folder = working_folder(spark, "alert-inbox")
    table = upserts.alert_inbox_table(f"{folder}/alerts")
    batches = deliveries(
        DataFolder(spark, data_dir).alert_messages(), "appended_at", stops
    )
    _replay(
        batches,
        folder,
        lambda messages, run: upserts.start_alert_inbox(messages, table, run),
        whole=False,
    )
    return table.read(spark).select(*schemas.ALERTS.names, "first_seen", "deliveries")
