"""Definitions of success, failure and alert conditions shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railwatch.defaults import ALERT_THRESHOLD, FAILED, SUCCESS


def is_success() -> Column:
    """Return whether a payment's status is exactly SUCCESS."""
    return F.col("status") == SUCCESS


def is_failure() -> Column:
    """Return whether a payment's status is exactly FAILED."""
    return F.col("status") == FAILED


def has_outcome() -> Column:
    """Return whether a payment's status is either SUCCESS or FAILED."""
    return F.col("status").isin(SUCCESS, FAILED)


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def outcome_counts() -> list[Column]:
    """Aggregate payments into ``success_count`` and ``failed_count``."""
    return [
        F.count_if(is_success()).alias("success_count"),
        F.count_if(is_failure()).alias("failed_count"),
    ]


def payment_totals() -> list[Column]:
    """Aggregate payments into ``total_amount`` and both outcome counts.

    The total is attempted volume: it includes payments of every status.
    """
    return [F.sum("amount").alias("total_amount"), *outcome_counts()]


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each column, preserving its name, to combine partial aggregates."""
    return [F.sum(name).alias(name) for name in column_names]


def total_outcome_count() -> Column:
    """Return the number of payments with an outcome, the denominator of the failure rate."""
    return F.col("success_count") + F.col("failed_count")


def failure_rate(
    failed_col: str = "failed_count", success_col: str = "success_count"
) -> Column:
    """Return ``failures / (failures + successes)``, or null when both counts are zero."""
    failed_count = F.col(failed_col).cast("double")
    return F.try_divide(failed_count, failed_count + F.col(success_col))


def is_alerting(threshold: Column | float = ALERT_THRESHOLD) -> Column:
    """Return whether the failure rate is strictly above ``threshold``, or false if the rate is null."""
    return F.coalesce(failure_rate() > threshold, F.lit(False))
