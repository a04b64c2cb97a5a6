"""Migrate a job to a new window size or watermark delay without gaps or double counting.

The cutover happens at an event time that no window covers yet and that is a boundary for both window sizes. The old
size still applies before the cutover, so open windows keep their payments and continue to accept late arrivals. The
job reuses its checkpoint: no offsets are migrated and no state is rewritten.
"""

import math
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from railwatch.functions.timestamps import EPOCH, MICROSECOND
from railwatch.streaming.checkpoints import Checkpoint, CheckpointMismatch
from railwatch.streaming.state import open_windows
from railwatch.streaming.windowing import Windowing


def switch_over(
    spark: SparkSession,
    checkpoint_path: str,
    window_size: timedelta,
    delay: timedelta | None = None,
) -> datetime | None:
    """Reconfigure a stopped job to use ``window_size`` and, optionally, ``delay``. Return the cutover time.

    The cutover is the first boundary shared by both window sizes after the latest event. If the job has seen no
    events, the new size applies to all event times and None is returned. This operation is idempotent.

    A job that stopped mid-batch is rejected, since its outputs may contain that batch's windows at the old size.
    """
    checkpoint = Checkpoint(spark, checkpoint_path)
    current = Windowing.saved_in(checkpoint)
    updated = replace(
        current, size=window_size, delay=current.delay if delay is None else delay
    )
    if updated != current:
        if checkpoint.started_batch() != checkpoint.finished_batch():
            raise CheckpointMismatch(
                f"the job of {checkpoint_path} is within batch {checkpoint.started_batch()}. Let it work off its backlog with"
                " the old settings, and then switch it over."
            )
        if window_size != current.size:
            updated = replace(
                updated,
                earlier=_build_size_history(
                    spark, checkpoint_path, current, window_size
                ),
            )
        checkpoint.record(updated.as_settings())
    return updated.earlier[-1][0] if updated.earlier else None


def _build_size_history(
    spark: SparkSession, checkpoint_path: str, current: Windowing, new_size: timedelta
) -> tuple[tuple[datetime, timedelta], ...]:
    # The latest event's window is always open, so the open windows show how far event time has advanced.
    max_window_end = (
        open_windows(spark, checkpoint_path).agg(F.max("window_end")).first()[0]
    )
    if max_window_end is None:
        return ()
    earliest_cutover = max(
        [max_window_end, *(cutover for cutover, _ in current.earlier)]
    )
    common_period = (
        math.lcm(current.size // MICROSECOND, new_size // MICROSECOND) * MICROSECOND
    )
    return (
        *current.earlier,
        (earliest_cutover + (EPOCH - earliest_cutover) % common_period, current.size),
    )
