"""Bank health dashboard views built from the stored metrics."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railwatch.defaults import ALERT_THRESHOLD, WINDOW
from railwatch.functions.outcomes import failure_rate, is_alerting
from railwatch.functions.timestamps import (
    DAY,
    MICROSECOND,
    SECOND,
    day_of,
    epoch_micros,
    floor_div,
    micros_between,
)
from railwatch.operators.history import (
    bank_days,
    is_aligned_window,
    deduplicate_windows,
)
from railwatch.operators.ordered import (
    assign_overlapping_blocks,
    with_preceding_aggregate,
)
from railwatch.sources.folders import materialize


def build_status_board(
    metrics: DataFrame, banks: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each listed bank's latest window, its lag behind the latest window overall, and its last alert time."""
    latest = (
        deduplicate_windows(metrics)
        .groupBy("bank_code")
        .agg(
            F.max(F.struct("window_end", failure_rate().alias("failure_rate"))).alias(
                "latest"
            ),
            F.max(F.when(is_alerting(threshold), F.col("window_end"))).alias(
                "last_alert_end"
            ),
        )
        .select("bank_code", "latest.*", "last_alert_end")
    )
    latest = materialize(latest, "latest-windows")
    max_window_end = latest.agg(F.max("window_end")).scalar()
    age = floor_div(micros_between("window_end", max_window_end), SECOND // MICROSECOND)
    return banks.join(latest, "bank_code", "left").select(
        "bank_code",
        "bank_name",
        "window_end",
        "failure_rate",
        age.alias("age_seconds"),
        "last_alert_end",
    )


def with_trailing_counts(
    windows: DataFrame, spans: Mapping[str, timedelta]
) -> DataFrame:
    """Add ``<name>_windows``, ``<name>_success`` and ``<name>_failed`` for each span of up to a day.

    The counts cover the same bank's windows that start in ``(window_start - span, window_start]``.
    """
    lookback_micros = {name: span // MICROSECOND - 1 for name, span in spans.items()}
    with_position = windows.withColumn("position", epoch_micros("window_start"))
    day_blocks = assign_overlapping_blocks(
        with_position, "position", DAY // MICROSECOND, -max(lookback_micros.values())
    )
    window_spec = Window.partitionBy("block", "bank_code").orderBy("position")
    trailing_counts = {}
    for name, lookback in lookback_micros.items():
        frame = window_spec.rangeBetween(-lookback, Window.currentRow)
        trailing_counts[f"{name}_windows"] = F.count("*").over(frame)
        trailing_counts[f"{name}_success"] = F.sum("success_count").over(frame)
        trailing_counts[f"{name}_failed"] = F.sum("failed_count").over(frame)
    return (
        day_blocks.withColumns(trailing_counts)
        .filter("is_own")
        .select(*windows.columns, *trailing_counts)
    )


def rolling_failure_rate(
    metrics: DataFrame, span: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Compute the failure rate over the trailing ``span``. The frame is time-based, so gaps reduce its row count."""
    return with_trailing_counts(deduplicate_windows(metrics), {"rolling": span}).select(
        "bank_code",
        "window_start",
        F.col("rolling_windows").alias("window_count"),
        "rolling_success",
        "rolling_failed",
        failure_rate("rolling_failed", "rolling_success").alias("rolling_rate"),
    )


def find_activity_gaps(
    metrics: DataFrame, min_gap: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Find gaps between a bank's consecutive windows, which failure rate alerts cannot detect.

    ``active_windows`` counts the windows in the gap for which other banks have data. A value of 0 means
    that no bank reported, which suggests a job outage rather than a bank outage.
    """
    ordering = {"order": ["window_start"], "blocks": [day_of("window_start")]}
    windows = (
        metrics.filter(F.col("bank_code").isNotNull() & is_aligned_window())
        .select("bank_code", "window_start")
        .distinct()
    )

    # Index the distinct window starts so that the windows in a gap can be counted by subtraction.
    start_index = with_preceding_aggregate(
        windows.select("window_start").distinct(),
        "number",
        F.sum,
        F.lit(1),
        keys=[],
        **ordering,
    )
    start_index = materialize(start_index.fillna({"number": 0}), "window-numbers")

    lagged = with_preceding_aggregate(
        windows,
        "previous_start",
        F.max,
        F.col("window_start"),
        keys=["bank_code"],
        **ordering,
    )
    gaps = lagged.filter(
        F.col("previous_start") + (WINDOW + min_gap) <= F.col("window_start")
    )
    return (
        gaps.join(start_index, "window_start")
        .join(start_index.toDF("previous_start", "previous_number"), "previous_start")
        .select(
            "bank_code",
            (F.col("previous_start") + WINDOW).alias("silent_from"),
            F.col("window_start").alias("silent_until"),
            (F.col("number") - F.col("previous_number") - 1).alias("active_windows"),
        )
    )


def daily_availability(
    metrics: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute daily availability (the share of non-alerting windows) and rank each day's banks by failure rate.

    Ties share a rank. ``previous_rate`` is the failure rate on the previous calendar day.
    """
    daily_stats = bank_days(
        deduplicate_windows(metrics),
        F.count_if(is_alerting(threshold)).alias("alert_windows"),
    )
    daily_stats = daily_stats.withColumn("failure_rate", failure_rate())
    previous_day_spec = (
        Window.partitionBy("bank_code")
        .orderBy(F.unix_date("window_date"))
        .rangeBetween(-1, -1)
    )
    rank_spec = Window.partitionBy("window_date").orderBy(F.desc("failure_rate"))
    return daily_stats.select(
        "window_date",
        "bank_code",
        "rated_windows",
        "alert_windows",
        (
            (F.col("rated_windows") - F.col("alert_windows")) / F.col("rated_windows")
        ).alias("availability"),
        "failure_rate",
        F.rank().over(rank_spec).cast("long").alias("worst_rank"),
        F.max("failure_rate").over(previous_day_spec).alias("previous_rate"),
    )
