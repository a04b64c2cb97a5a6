"""The main job, which reads raw payment messages and writes metrics, a failure report and alerts."""

import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railwatch.defaults import ALERT_THRESHOLD, DELAY, WINDOW
from railwatch.functions.timestamps import SECOND, day_of
from railwatch.operators.messages import (
    decode_with_skip_counts,
    encode_alerts,
    get_future_dated_payments,
)
from railwatch.operators.metrics import failure_alerts, failure_report
from railwatch.sources.dated import append_by_day
from railwatch.sources.tables import Table
from railwatch.sources.topics import Topic
from railwatch.streaming.queries import Batch, Run, start_appending, start_fan_out
from railwatch.streaming.windowing import Windowing


@dataclass(frozen=True)
class JobSettings:
    """Windowing and alerting settings. A restart with a different ``window`` or ``delay`` is rejected.

    To change those two, use :func:`railwatch.streaming.cutover.switch_over`. The others may change at any restart.

    A single payment dated far in the future advances the watermark for all banks and makes valid
    payments late. ``max_lead`` prevents this by ignoring payments whose event time exceeds their log
    append time by more than that duration. Use :func:`start_recording_ignored` to record them.

    ``stamp`` provides constant values for additional columns of the metrics table.
    """

    window: timedelta = WINDOW
    delay: timedelta = DELAY
    threshold: float = ALERT_THRESHOLD
    max_lead: timedelta | None = None
    stamp: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.window < SECOND or self.window % SECOND:
            raise ValueError(
                "the window must be a whole number of seconds, as alerts name its end to the second"
            )
        if self.delay < timedelta(0):
            raise ValueError("the delay must not be negative")


@dataclass(frozen=True)
class JobOutputs:
    """The sinks for closed windows. ``metrics``, ``report`` and ``alerts`` are each optional.

    The report is always logged as text to the ``log`` folder, which defaults to ``report-log`` in the checkpoint.
    """

    metrics: Table | None = None
    report: Table | None = None
    alerts: Topic | None = None
    log: str | None = None


def start_payment_job(
    spark: SparkSession,
    source: Topic,
    outputs: JobOutputs,
    run: Run,
    settings: JobSettings | None = None,
) -> StreamingQuery:
    """Start the job on ``source``, from its earliest message or from the run's checkpoint.

    Malformed messages are skipped and counted by reason in each batch's progress report. All outputs share a single
    read of the stream and a single copy of the window state, and are created if they do not exist.
    """
    settings = settings or JobSettings()
    windowing = Windowing.of_run(spark, run, settings.window, settings.delay)
    constant_columns = {name: F.lit(value) for name, value in settings.stamp.items()}

    def write_metrics(batch: Batch) -> None:
        outputs.metrics.append(batch.rows.withColumns(constant_columns), batch.load)

    def write_report(batch: Batch) -> None:
        outputs.report.append(failure_report(batch.rows), batch.load)

    def publish_alerts(batch: Batch) -> None:
        outputs.alerts.publish(
            encode_alerts(failure_alerts(batch.rows, settings.threshold)), batch.load
        )

    writers: dict[str, Callable[[Batch], None]] = {}
    for name, output, write in (
        ("metrics", outputs.metrics, write_metrics),
        ("report", outputs.report, write_report),
        ("alerts", outputs.alerts, publish_alerts),
    ):
        if output is not None:
            output.create(spark)
            writers[name] = write
    writers["log"] = lambda batch: log_report(
        batch, outputs.log or f"{run.checkpoint}/report-log"
    )

    payments = decode_with_skip_counts(source.stream(spark), settings.max_lead)
    return start_fan_out(windowing.closed_metrics(payments), writers, run)


def log_report(batch: Batch, folder: str) -> None:
    """Log one JSON line per closed window and print the log location to stderr.

    Executors write the lines, partitioned by window end date, so a backlog is never collected to the driver.
    """
    report = failure_report(batch.rows)
    line = F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"})
    append_by_day(
        report.select(line.alias("line"), day_of("window_end").alias("day")),
        folder,
        batch.load,
        "text",
    )
    print(
        f"failure report: batch {batch.number} closed {batch.size} windows, logged in {folder}",
        file=sys.stderr,
    )


def start_recording_ignored(
    spark: SparkSession, source: Topic, table: Table, run: Run, max_lead: timedelta
) -> StreamingQuery:
    """Append the future-dated payments that a job with this ``max_lead`` ignores to ``table``, with their log positions.

    This runs as a separate query with its own checkpoint, because the main job's batches contain only closed windows.
    """
    return start_appending(
        get_future_dated_payments(source.stream(spark), max_lead), table, run
    )
