"""Core payment aggregates per bank and window, and the failure report and alerts derived from them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.defaults import ALERT_THRESHOLD, WINDOW
from railwatch.functions.outcomes import failure_rate, is_alerting, payment_totals
from railwatch.functions.timestamps import EPOCH, format_duration, time_literal

METRICS_VIEW = "payment_aggregates"
REPORT_VIEW = "failure_report"
ALERTS_VIEW = "failure_alerts"


def filter_with_event_time(payments: DataFrame) -> DataFrame:
    """Keep the payments that have an event time."""
    return payments.filter(F.col("event_time").isNotNull())


def with_window(payments: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Add the bounds of each payment's epoch-aligned tumbling window, dropping payments with a null event time.

    The window start is inclusive and the end is exclusive.
    """
    windowed = payments.withColumn(
        "window", F.window("event_time", format_duration(size))
    )
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return windowed.withColumns(bounds).drop("window")


def filter_to_period(
    payments: DataFrame, since: datetime, until: datetime, size: timedelta = WINDOW
) -> DataFrame:
    """Keep payments whose window starts in ``[since, until)``, which avoids partial windows."""
    lower_bound, upper_bound = (
        time_literal(time + (EPOCH - time) % size) for time in (since, until)
    )
    return payments.filter(
        (F.col("event_time") >= lower_bound) & (F.col("event_time") < upper_bound)
    )


def window_metrics(payments: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Aggregate the total amount and the success and failure counts for each bank and non-empty window.

    Payments are not deduplicated, and null bank codes form their own group. Partial aggregation runs
    before the single shuffle, so skew toward one bank or window adds no cost.
    """
    grouped = with_window(payments, size).groupBy(
        "bank_code", "window_start", "window_end"
    )
    return grouped.agg(*payment_totals())


def failure_report(metrics: DataFrame) -> DataFrame:
    """Return each window's counts and failure rate. The rate is null if there are no successes or failures."""
    return metrics.withColumn("failure_rate", failure_rate()).select(
        schemas.FAILURE_REPORT.names
    )


def failure_alerts(metrics: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return the windows whose failure rate is strictly above ``threshold``, regardless of volume."""
    return (
        failure_report(metrics)
        .filter(is_alerting(threshold))
        .select(schemas.ALERTS.names)
    )


def register_metrics_view(payments: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Let SQL users query the window metrics as ``payment_aggregates``, and return that view.

    The views ``failure_report`` and ``failure_alerts`` are derived from it.
    """
    window_metrics(payments, size).createOrReplaceTempView(METRICS_VIEW)
    view = payments.sparkSession.table(METRICS_VIEW)
    failure_report(view).createOrReplaceTempView(REPORT_VIEW)
    failure_alerts(view).createOrReplaceTempView(ALERTS_VIEW)
    return view


def summarize_metrics_by_bank(
    metrics: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Count each bank's stored windows, windows with a failure rate and alerting windows, and sum its amounts."""
    return metrics.groupBy("bank_code").agg(
        F.count("*").alias("metrics_rows"),
        F.count(failure_rate()).alias("rated_rows"),
        F.count_if(is_alerting(threshold)).alias("alert_rows"),
        F.sum("total_amount").alias("total_amount"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))
