"""Evaluate alerts against operator-recorded outages."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railwatch.defaults import WINDOW
from railwatch.functions.outcomes import total_outcome_count
from railwatch.functions.timestamps import (
    MICROSECOND,
    SECOND,
    day_of,
    floor_time,
    millis_between,
    time_slot,
)
from railwatch.operators.history import deduplicate_windows
from railwatch.operators.joins import filter_listed_banks
from railwatch.operators.messages import decode_alerts
from railwatch.operators.ordered import with_preceding_aggregate
from railwatch.operators.ranges import count_and_min_in_ranges


def filter_valid_outages(outages: DataFrame) -> DataFrame:
    """Keep the outages that have a bank code and end after they start."""
    return outages.filter(
        F.col("bank_code").isNotNull() & (F.col("started_at") < F.col("ended_at"))
    )


def with_down_flag(windows: DataFrame, outages: DataFrame) -> DataFrame:
    """Add a ``down`` flag indicating whether the window overlaps an outage of its bank.

    A window overlaps if the latest end among the outages started so far is after the window start.
    This uses a running maximum, so long or overlapping outages cost no more than short ones.
    """
    outage_starts = (
        filter_valid_outages(outages)
        .groupBy("bank_code", floor_time("started_at", WINDOW).alias("window_start"))
        .agg(F.max("ended_at").alias("ended_at"))
    )
    timeline = windows.unionByName(outage_starts, allowMissingColumns=True).withColumn(
        "is_window", F.col("ended_at").isNull()
    )
    with_outage_end = with_preceding_aggregate(
        timeline,
        "down_until",
        F.max,
        F.col("ended_at"),
        keys=["bank_code"],
        order=["window_start", "is_window"],
        blocks=[day_of("window_start")],
    )
    is_down = F.coalesce(F.col("down_until") > F.col("window_start"), F.lit(False))
    return with_outage_end.filter("is_window").select(
        *windows.columns, is_down.alias("down")
    )


def backtest_alert_rules(
    metrics: DataFrame,
    outages: DataFrame,
    thresholds_pct: Sequence[int] = (5, 10, 20, 40),
    min_volumes: Sequence[int] = (1, 10, 50),
) -> DataFrame:
    """Backtest every combination of threshold and minimum volume in one pass, reporting precision and recall."""
    rule_structs = []
    for percent, min_volume in product(thresholds_pct, min_volumes):
        is_alert = (total_outcome_count() >= min_volume) & (
            F.col("failed_count") * 100 > total_outcome_count() * percent
        )
        rule_structs.append(
            F.struct(
                F.lit(percent).alias("threshold_pct"),
                F.lit(min_volume).alias("min_payments"),
                F.count_if(is_alert).alias("alert_count"),
                F.count_if(is_alert & F.col("down")).alias("true_alerts"),
                F.count_if("down").alias("down_windows"),
            )
        )
    rule_counts = with_down_flag(deduplicate_windows(metrics), outages).agg(
        F.array(*rule_structs).alias("rules")
    )
    return rule_counts.select(F.inline("rules")).withColumns(
        {
            "alert_precision": F.try_divide("true_alerts", "alert_count"),
            "alert_recall": F.try_divide("true_alerts", "down_windows"),
        }
    )


def recommend_thresholds(
    metrics: DataFrame, outages: DataFrame, banks: DataFrame, fpr_denominator: int = 100
) -> DataFrame:
    """Find each listed bank's lowest whole-percent threshold that meets a target false positive rate.

    The rate must be at most ``1 / fpr_denominator``. ``false_alerts`` and ``caught_windows`` count the healthy
    and outage windows that would have alerted. Banks with no healthy window that has a failure rate are omitted.
    A threshold of 100 means that no threshold is sufficient alone: volume is so low that isolated failures
    dominate a window, and the bank needs a minimum volume. Use :func:`backtest_alert_rules` to choose one.

    Windows are first bucketed by the lowest threshold at which they do not alert, leaving at most 101 rows per bank.
    """
    rated_windows = filter_listed_banks(deduplicate_windows(metrics), banks).filter(
        total_outcome_count() > 0
    )
    ceil_pct = F.call_function(
        "div",
        F.col("failed_count") * 100 + total_outcome_count() - 1,
        total_outcome_count(),
    )
    histogram = (
        with_down_flag(rated_windows, outages)
        .groupBy("bank_code", ceil_pct.cast("int").alias("threshold_pct"))
        .agg(
            F.count_if(~F.col("down")).alias("healthy"),
            F.count_if("down").alias("down"),
        )
    )
    bank_window = Window.partitionBy("bank_code")
    cumulative_window = bank_window.orderBy(F.desc("threshold_pct"))
    counts = {
        "healthy_windows": F.sum("healthy").over(bank_window),
        "false_alerts": F.sum("healthy").over(cumulative_window) - F.col("healthy"),
        "down_windows": F.sum("down").over(bank_window),
        "caught_windows": F.sum("down").over(cumulative_window) - F.col("down"),
    }
    meets_target = (F.col("healthy_windows") > 0) & (
        F.col("false_alerts") * fpr_denominator <= F.col("healthy_windows")
    )
    lowest = F.min(F.struct("threshold_pct", *counts)).alias("lowest")
    return (
        histogram.withColumns(counts)
        .filter(meets_target)
        .groupBy("bank_code")
        .agg(lowest)
        .select("bank_code", "lowest.*")
    )


def estimate_outage_cost(metrics: DataFrame, outages: DataFrame) -> DataFrame:
    """Estimate the number of payment failures caused by recorded outages for each bank.

    ``excess_failures`` is the failure count in outage windows minus the count expected at the bank's
    baseline rate across all other windows. Banks with no outage windows are omitted.
    """

    def sum_if_down(value: Column, is_down: bool = True) -> Column:
        return F.sum(F.when(F.col("down") == is_down, value))

    failures = F.col("failed_count")
    bank_totals = (
        with_down_flag(deduplicate_windows(metrics), outages)
        .groupBy("bank_code")
        .agg(
            F.count_if("down").alias("down_windows"),
            sum_if_down(total_outcome_count()).alias("payment_count"),
            sum_if_down(failures).alias("failed_count"),
            F.try_divide(
                sum_if_down(failures, False), sum_if_down(total_outcome_count(), False)
            ).alias("usual_rate"),
        )
    )
    excess_failures = failures - F.col("payment_count") * F.col("usual_rate")
    return bank_totals.filter(F.col("down_windows") > 0).withColumn(
        "excess_failures", excess_failures
    )


def detection_delays(outages: DataFrame, alert_messages: DataFrame) -> DataFrame:
    """Count the alerted windows that overlap each outage, and measure the delay from its start to the first alert."""
    valid_outages = filter_valid_outages(outages)
    # Alert window ends have second precision. Match those after the outage start and less than one window past its end.
    ranges = valid_outages.withColumns(
        {
            "low": time_slot("started_at", SECOND) + 1,
            "high": time_slot(F.col("ended_at") + (WINDOW - MICROSECOND), SECOND),
        }
    )
    alerts = (
        decode_alerts(alert_messages)
        .groupBy("bank_code", time_slot("window_end", SECOND).alias("position"))
        .agg(F.min("appended_at").alias("value"))
    )
    matches = count_and_min_in_ranges(
        ranges, alerts, range_id="outage_id", key="bank_code"
    )
    return valid_outages.join(matches, "outage_id", "left").select(
        "outage_id",
        "bank_code",
        F.coalesce("point_count", F.lit(0)).alias("alert_windows"),
        F.col("least_value").alias("first_alert_at"),
        millis_between("started_at", "least_value").alias("delay_ms"),
    )
