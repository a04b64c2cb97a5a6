"""Deduplicate the metrics table to one row per bank and window, and roll it up to coarser grains.

The table has no primary key: replays append exact duplicates, and interrupted runs append partial
aggregates for the same window. Analyses therefore start from :func:`deduplicate_windows`. That leaves
at most 8,640 windows per bank and day regardless of traffic, so partitioning by bank and day is safe.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.defaults import WINDOW
from railwatch.functions.outcomes import failure_rate, total_outcome_count, sum_columns
from railwatch.functions.timestamps import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    floor_time,
    is_aligned,
    time_literal,
)
from railwatch.operators.joins import join_null_safe, join_lookup

METRIC_COLUMNS = ("total_amount", "success_count", "failed_count")
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def is_aligned_window(size: timedelta = WINDOW) -> Column:
    """Check whether a row's bounds match an epoch-aligned window of length ``size``."""
    return (F.col("window_end") == F.col("window_start") + size) & is_aligned(
        "window_start", size
    )


def has_valid_counts() -> Column:
    """Check whether the success and failure counts are non-null and non-negative."""
    return (F.col("success_count") >= 0) & (F.col("failed_count") >= 0)


def filter_valid_metrics(metrics: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Return the rows with aligned window bounds and valid counts."""
    return metrics.filter(has_valid_counts() & is_aligned_window(size))


def filter_invalid_metrics(metrics: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_metrics`."""
    return metrics.filter(
        ~F.coalesce(has_valid_counts() & is_aligned_window(size), F.lit(False))
    )


def compact_metrics(metrics: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Return the most complete valid row per bank and window, with the number of valid rows in ``copies``.

    Selects the maximum by success count, then failure count, then total amount. Duplicates are never summed.
    """
    return _select_most_complete(metrics, size, "total_amount").select(
        *schemas.METRICS.names, "copies"
    )


def deduplicate_windows(metrics: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Deduplicate like :func:`compact_metrics` for count-only analyses, without reading ``total_amount``."""
    return _select_most_complete(metrics, size).drop("copies")


def _select_most_complete(
    metrics: DataFrame, size: timedelta, *tie_breakers: str
) -> DataFrame:
    most_complete = F.max(F.struct("success_count", "failed_count", *tie_breakers))
    # Spark uses sort-based aggregation for structs, which is fastest with the higher-cardinality key first.
    grouped = filter_valid_metrics(metrics, size).groupBy("window_start", "bank_code")
    return grouped.agg(
        most_complete.alias("best"), F.count("*").alias("copies")
    ).select(
        "bank_code",
        "window_start",
        (F.col("window_start") + size).alias("window_end"),
        "best.*",
        "copies",
    )


def bank_days(windows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate windows with at least one outcome by bank and ``window_date``, counting them as ``rated_windows``."""
    grouped = windows.filter(total_outcome_count() > 0).groupBy(
        "bank_code", day_of("window_start").alias("window_date")
    )
    return grouped.agg(
        F.count("*").alias("rated_windows"),
        *sum_columns("success_count", "failed_count"),
        *extra_aggs
    )


def roll_up(metrics: DataFrame) -> DataFrame:
    """Roll up deduplicated windows by minute, hour and day. Rates are recomputed from the sums, not averaged."""
    minute_totals = (
        compact_metrics(metrics)
        .groupBy("bank_code", floor_time("window_start", MINUTE).alias("minute"))
        .agg(F.count("*").alias("window_count"), *sum_columns(*METRIC_COLUMNS))
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("minute", duration).alias("period_start"),
        )
        for grain, duration in GRAINS.items()
    ]
    return (
        minute_totals.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "bank_code", "period_start")
        .agg(*sum_columns("window_count", *METRIC_COLUMNS))
        .withColumn("failure_rate", failure_rate())
    )


def downsample_old_windows(metrics: DataFrame, detail_days: int = 7) -> DataFrame:
    """Downsample old windows to hourly rows and keep recent ones at full resolution, as indicated by ``grain``.

    The cutoff is ``detail_days`` before the date of the latest valid window, so the result does not
    depend on when the job runs.
    """
    latest_start = filter_valid_metrics(metrics).agg(F.max("window_start")).first()[0]
    is_recent = (
        F.col("window_start")
        >= floor_time(time_literal(latest_start), DAY) - detail_days * DAY
    )
    recent = compact_metrics(metrics.filter(is_recent)).select(
        *schemas.METRICS.names, F.lit("10s").alias("grain")
    )
    hourly = (
        compact_metrics(metrics.filter(~is_recent))
        .groupBy("bank_code", floor_time("window_start", HOUR).alias("window_start"))
        .agg(*sum_columns(*METRIC_COLUMNS))
        .withColumns({"window_end": F.col("window_start") + HOUR, "grain": F.lit("1h")})
    )
    return recent.unionByName(hourly)


def replace_windows(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` into ``stored``, replacing all rows with the same bank and window bounds.

    The inputs have the same columns except for ``origin``: retained stored rows keep their value, and
    fresh rows are marked ``replaced`` or ``inserted``.
    """
    keys = ["bank_code", "window_start", "window_end"]
    unchanged = join_lookup(stored, fresh.select(keys), keys, "left_anti")
    existing_keys = (
        stored.select(keys).distinct().withColumn("origin", F.lit("replaced"))
    )
    upserted = join_null_safe(fresh, existing_keys, keys, "left").fillna(
        {"origin": "inserted"}
    )
    return unchanged.unionByName(upserted)
