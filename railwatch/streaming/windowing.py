"""A job's event-time window configuration and window size history, as stored in its checkpoint."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railwatch.defaults import DELAY, WINDOW
from railwatch.functions.timestamps import floor_time, time_literal
from railwatch.sources.tables import Table
from railwatch.streaming.checkpoints import Checkpoint, CheckpointMismatch
from railwatch.streaming.clock import (
    CLOCK_OFFSET_YEARS,
    with_watermark,
    with_window_between,
)
from railwatch.streaming.queries import Run, start_appending
from railwatch.streaming.windows import closed_window_metrics, aggregate_metrics

_JOB = "window metrics"


@dataclass(frozen=True)
class Windowing:
    """Tumbling windows of length ``size`` with a watermark delay of ``delay``.

    ``earlier`` lists previous window sizes as ``(cutoff, size)`` pairs, oldest first. Each applies to event times
    before its cutoff, so a payment's window size depends on its event time, not its arrival time.
    """

    size: timedelta = WINDOW
    delay: timedelta = DELAY
    earlier: tuple[tuple[datetime, timedelta], ...] = ()

    def __post_init__(self) -> None:
        if self.size <= timedelta(0) or self.delay < timedelta(0):
            raise ValueError(
                "a window must have a length, and the delay must not be negative"
            )

    @classmethod
    def saved_in(cls, checkpoint: Checkpoint) -> Self:
        """Load the configuration from a window metrics checkpoint. Raise ``CheckpointMismatch`` for any other."""
        saved = checkpoint.settings() or {}
        if (saved.get("job"), saved.get("clock_years_ahead")) != (
            _JOB,
            CLOCK_OFFSET_YEARS,
        ):
            raise CheckpointMismatch(
                f"{checkpoint.path} is no checkpoint of {_JOB}; its record is {saved or 'absent'}"
            )
        history = (
            (datetime.fromisoformat(cutoff), timedelta(seconds=size))
            for cutoff, size in saved["earlier_windows"]
        )
        return cls(
            timedelta(seconds=saved["window"]),
            timedelta(seconds=saved["delay"]),
            tuple(history),
        )

    @classmethod
    def of_run(
        cls,
        spark: SparkSession,
        run: Run,
        window_size: timedelta = WINDOW,
        delay: timedelta = DELAY,
    ) -> Self:
        """Build a run's configuration, including its window size history, and validate it against the checkpoint."""
        checkpoint = Checkpoint(spark, run.checkpoint)
        windowing = cls(
            window_size,
            delay,
            cls.saved_in(checkpoint).earlier if checkpoint.settings() else (),
        )
        checkpoint.hold_to(windowing.as_settings(), run.adopt)
        return windowing

    def as_settings(self) -> dict[str, object]:
        """Serialize to checkpoint settings, with durations in seconds."""
        return {
            "job": _JOB,
            "window": self.size.total_seconds(),
            "delay": self.delay.total_seconds(),
            "clock_years_ahead": CLOCK_OFFSET_YEARS,
            "earlier_windows": [
                [cutoff.isoformat(), size.total_seconds()]
                for cutoff, size in self.earlier
            ],
        }

    def closed_metrics(self, payments_df: DataFrame) -> DataFrame:
        """Stream per-bank metrics for each window as it closes.

        State is keyed by window bounds regardless of size, so open windows are preserved across a size change.
        """
        if not self.earlier:
            return closed_window_metrics(payments_df, self.size, self.delay)
        start = floor_time("event_time", self.size)
        duration = F.lit(self.size)
        for cutoff, size in reversed(self.earlier):
            is_before_cutoff = F.col("event_time") < time_literal(cutoff)
            start = F.when(is_before_cutoff, floor_time("event_time", size)).otherwise(
                start
            )
            duration = F.when(is_before_cutoff, F.lit(size)).otherwise(duration)
        windowed_df = with_window_between(
            with_watermark(payments_df, self.delay), start, start + duration
        )
        return aggregate_metrics(windowed_df.groupBy("window", "bank_code"))


def start_window_metrics(
    payments_df: DataFrame,
    table: Table,
    run: Run,
    window_size: timedelta = WINDOW,
    delay: timedelta = DELAY,
) -> StreamingQuery:
    """Append closed-window metrics for typed payments to ``table``, using the same state layout as the main job."""
    windowing = Windowing.of_run(payments_df.sparkSession, run, window_size, delay)
    return start_appending(windowing.closed_metrics(payments_df), table, run)
