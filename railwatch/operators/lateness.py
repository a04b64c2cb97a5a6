"""Late-arriving payment metrics and watermark impact analysis."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.defaults import DELAY, WINDOW
from railwatch.functions.outcomes import is_failure, sum_columns
from railwatch.functions.timestamps import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    SECOND,
    day_of,
    floor_time,
    from_epoch_micros,
    millis_between,
    time_slot,
)
from railwatch.operators.joins import join_lookup
from railwatch.operators.metrics import filter_with_event_time, with_window
from railwatch.operators.ordered import with_preceding_aggregate
from railwatch.sources.folders import materialize

CANDIDATE_DELAYS_SECONDS = (0, 1, 5, 10, 30, 60, 300)

# The rank error of percentile_approx is at most the row count divided by this value.
_LAG_ACCURACY = 2000


def find_late_payments(
    payments: DataFrame, size: timedelta = WINDOW, delay: timedelta = DELAY
) -> DataFrame:
    """Return payments that arrived after their window closed, with the maximum event time seen before each.

    A payment is not late while its window is open, regardless of its age. Payments with the same
    arrival time do not advance the watermark for each other. Only distinct arrival times are sorted,
    never payments, and a coarse pre-filter removes most on-time payments before the exact check.
    """
    closes_at = F.col("window_end") + delay
    late_times = _find_late_arrival_times(payments, size, delay)
    period = time_slot("received_at", size).alias("period")
    bounds = materialize(
        late_times.groupBy(period).agg(F.max("newest_seen").alias("newest_in_period")),
        "period-bounds",
    )
    with_bounds = join_lookup(
        with_window(payments, size).select("*", period), bounds, ["period"]
    )
    candidates = with_bounds.filter(closes_at <= F.col("newest_in_period"))
    late_payments = join_lookup(candidates, late_times, ["received_at"]).filter(
        closes_at <= F.col("newest_seen")
    )
    return late_payments.select(
        "payment_id",
        "bank_code",
        "amount",
        "status",
        "event_time",
        "received_at",
        "window_end",
        "newest_seen",
    )


def _find_late_arrival_times(
    payments: DataFrame, size: timedelta, delay: timedelta
) -> DataFrame:
    """Return arrival times that have a late payment, with the maximum event time seen before each."""
    min_max = F.min("event_time").alias("oldest"), F.max("event_time").alias("newest")
    arrivals = materialize(
        filter_with_event_time(payments).groupBy("received_at").agg(*min_max),
        "arrival-instants",
    )
    with_running_max = with_preceding_aggregate(
        arrivals,
        "newest_seen",
        F.max,
        F.col("newest"),
        keys=[],
        order=["received_at"],
        blocks=[time_slot("received_at", HOUR), time_slot("received_at", SECOND)],
    )
    late_times = with_running_max.filter(
        floor_time("oldest", size) + (size + delay) <= F.col("newest_seen")
    )
    return materialize(
        late_times.select("received_at", "newest_seen"), "overdue-instants"
    )


def window_closing_times(
    payments: DataFrame,
    delays: Sequence[timedelta],
    size: timedelta = WINDOW,
    clock: Column | str = "event_time",
) -> DataFrame:
    """Compute when a record-at-a-time job would close each window, as ``closed_<i>`` for the i-th delay.

    A window closes on the first arrival whose ``clock`` is at or after the window end plus the delay;
    null means it never closes. The result grows with the time range rather than the payment volume, so
    using it to determine lateness avoids sorting all payments by arrival time.
    """
    tick_us = math.gcd(*(duration // MICROSECOND for duration in (size, *delays)))
    grouped = with_window(payments, size).groupBy(
        time_slot(clock, tick_us * MICROSECOND).alias("tick"), "window_end"
    )
    ticks = materialize(
        grouped.agg(F.min("received_at").alias("received_at")), "first-arrivals"
    )

    arrivals = ticks.select(
        from_epoch_micros(F.col("tick") * tick_us).alias("instant"), "received_at"
    )
    deadlines = F.posexplode(
        F.array(*(F.col("window_end") + delay for delay in delays))
    )
    deadline_rows = (
        ticks.select("window_end")
        .distinct()
        .select("window_end", deadlines.alias("delay_no", "instant"))
    )
    timeline = arrivals.unionByName(deadline_rows, allowMissingColumns=True)
    closing_times = with_preceding_aggregate(
        timeline.withColumn("is_arrival", F.col("window_end").isNull()),
        "closed_at",
        F.min,
        F.col("received_at"),
        keys=[],
        order=["instant", "is_arrival"],
        blocks=[day_of("instant")],
        descending=True,
    ).filter(~F.col("is_arrival"))
    closing_aggs = [
        F.min(F.when(F.col("delay_no") == index, F.col("closed_at"))).alias(
            f"closed_{index}"
        )
        for index in range(len(delays))
    ]
    return materialize(
        closing_times.groupBy("window_end").agg(*closing_aggs), "closing-times"
    )


def sweep_watermark_delays(
    payments: DataFrame,
    delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS,
    size: timedelta = WINDOW,
) -> DataFrame:
    """Count the dropped payments and affected windows for each candidate watermark delay."""
    closing_times = window_closing_times(
        payments, [seconds * SECOND for seconds in delays_seconds], size
    )
    window_aggs = []
    total_aggs = []
    delay_structs = []
    for index, seconds in enumerate(delays_seconds):
        is_late = F.col("received_at") > F.col(f"closed_{index}")
        late_col = f"late_{index}"
        failed_col = f"failed_{index}"
        windows_col = f"windows_{index}"
        window_aggs += [
            F.count_if(is_late).alias(late_col),
            F.count_if(is_late & is_failure()).alias(failed_col),
        ]
        total_aggs += [
            *sum_columns(late_col, failed_col),
            F.count_if(F.col(late_col) > 0).alias(windows_col),
        ]
        delay_structs.append(
            F.struct(
                F.lit(seconds).alias("delay_seconds"),
                F.coalesce(late_col, F.lit(0)).alias("late_count"),
                F.coalesce(failed_col, F.lit(0)).alias("late_failed"),
                F.col(windows_col).alias("affected_windows"),
                F.try_divide(late_col, "payment_count").alias("late_share"),
            )
        )
    return (
        join_lookup(with_window(payments, size), closing_times, ["window_end"])
        .groupBy("bank_code", "window_end")
        .agg(F.count("*").alias("payment_count"), *window_aggs)
        .agg(*sum_columns("payment_count"), *total_aggs)
        .select(F.inline(F.array(*delay_structs)))
    )


def fast_clock_impact(
    payments: DataFrame, size: timedelta = WINDOW, delay: timedelta = DELAY
) -> DataFrame:
    """Report each bank's forward clock skew and how many of its payments are late due to any sender's skew.

    ``late_count`` counts the payments that a record-at-a-time job would drop. ``late_by_fast_clocks``
    counts the subset that would have been on time if no event time were later than its arrival time.
    """
    actual = window_closing_times(payments, [delay], size)
    capped = window_closing_times(
        payments, [delay], size, clock=F.least("event_time", "received_at")
    )
    closing_times = actual.toDF("window_end", "closed_at").join(
        capped.toDF("window_end", "fairly_closed_at"), "window_end"
    )

    lead_ms = millis_between("received_at", "event_time")
    is_late = F.col("received_at") > F.col("closed_at")
    is_late_without_skew = F.coalesce(
        F.col("received_at") > F.col("fairly_closed_at"), F.lit(False)
    )
    return (
        join_lookup(with_window(payments, size), closing_times, ["window_end"])
        .groupBy("bank_code")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(lead_ms > 0).alias("ahead_count"),
            F.greatest(F.max(lead_ms), F.lit(0)).alias("max_lead_ms"),
            F.count_if(is_late).alias("late_count"),
            F.count_if(is_late & ~is_late_without_skew).alias("late_by_fast_clocks"),
        )
    )


def arrival_lag(payments: DataFrame, delay: timedelta = DELAY) -> DataFrame:
    """Summarize event-to-arrival lag in milliseconds per bank and arrival date.

    Counts and the maximum are exact. Percentiles are observed values taken from a bounded-size,
    mergeable sketch, with a rank error of at most 0.05% of the row count.
    """
    with_lag = filter_with_event_time(payments).withColumn(
        "lag", millis_between("event_time", "received_at")
    )
    summary = with_lag.groupBy(
        day_of("received_at").alias("received_date"), "bank_code"
    ).agg(
        F.count("*").alias("payment_count"),
        F.count_if(F.col("lag") > delay // MILLISECOND).alias("over_delay"),
        F.max("lag").alias("max_ms"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], _LAG_ACCURACY).alias(
            "percentiles"
        ),
    )
    percentile_cols = {
        name: F.col("percentiles")[index]
        for index, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
    }
    return summary.withColumns(percentile_cols).drop("percentiles")
