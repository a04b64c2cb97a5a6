"""Group alerts and failures into actionable incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railwatch.defaults import ALERT_THRESHOLD, WINDOW
from railwatch.functions.outcomes import (
    failure_rate,
    is_alerting,
    is_failure,
    is_success,
    total_outcome_count,
    sum_columns,
)
from railwatch.functions.timestamps import MINUTE, SECOND, day_of, time_slot
from railwatch.operators.history import deduplicate_windows
from railwatch.operators.joins import join_null_safe, join_lookup, filter_listed_banks
from railwatch.operators.messages import decode_alerts
from railwatch.operators.metrics import (
    failure_alerts,
    filter_with_event_time,
    window_metrics,
    with_window,
)
from railwatch.operators.ordered import (
    assign_overlapping_blocks,
    with_preceding_aggregate,
)
from railwatch.operators.resetting import resetting_sum
from railwatch.sources.folders import materialize


def find_alert_episodes(
    metrics: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Merge each bank's consecutive alerting windows into episodes.

    Uses gaps and islands: within an episode, the window index and the count of earlier alerts both
    increase by one per row, so their difference identifies the episode.
    """
    alerting = with_preceding_aggregate(
        deduplicate_windows(metrics).filter(is_alerting(threshold)),
        "earlier_alerts",
        F.sum,
        F.lit(1),
        keys=["bank_code"],
        order=["window_start"],
        blocks=[day_of("window_start")],
    )
    episode_id = time_slot("window_start", WINDOW) - F.coalesce(
        "earlier_alerts", F.lit(0)
    )
    episodes = alerting.groupBy("bank_code", episode_id.alias("episode")).agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count("*").alias("window_count"),
        *sum_columns("failed_count"),
        F.max(failure_rate()).alias("peak_rate"),
    )
    return episodes.drop("episode")


def throttle_alerts(
    alert_messages: DataFrame, cooldown: timedelta = MINUTE
) -> DataFrame:
    """Throttle alerts into notifications, suppressing a bank's alerts for ``cooldown`` after each notification.

    Suppressed alerts do not extend the cooldown, so the time since the last notification is a running
    sum of the gaps between alerts that resets whenever it reaches ``cooldown``.
    """
    limit = cooldown // SECOND
    day_seconds = timedelta(days=1) // SECOND
    alerts = decode_alerts(alert_messages).select("bank_code", "window_end").distinct()
    day_blocks = assign_overlapping_blocks(
        alerts.withColumn("second", time_slot("window_end", SECOND)),
        "second",
        day_seconds,
        -limit,
    )
    previous_second = F.lag("second").over(
        Window.partitionBy("block", "bank_code").orderBy("second")
    )
    gaps = day_blocks.withColumn(
        "gap", F.least(F.col("second") - previous_second, F.lit(limit))
    ).filter("is_own")

    gap_sums = resetting_sum(
        gaps, keys=["bank_code"], time="window_end", step=F.col("gap"), limit=limit
    )
    elapsed = F.col("entered_with") + F.col("step")
    notified_at = F.timestamp_add(
        "SECOND", F.when(elapsed < limit, -elapsed).otherwise(0), "window_end"
    )
    return gap_sums.groupBy("bank_code", notified_at.alias("window_end")).agg(
        (F.count("*") - 1).alias("suppressed_count")
    )


def detect_network_wide_failures(
    metrics: DataFrame,
    banks: DataFrame,
    min_banks: int = 3,
    share_denominator: int = 3,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Find windows where at least ``min_banks`` and at least ``1 / share_denominator`` of active listed banks alert.

    ``worst_bank`` is the alerting bank with the most failures, with ties broken by the lowest bank code.
    """
    active = filter_listed_banks(deduplicate_windows(metrics), banks).filter(
        total_outcome_count() > 0
    )
    worst_bank = F.min(
        F.when(is_alerting(threshold), F.struct(-F.col("failed_count"), "bank_code"))
    )
    network_stats = active.groupBy("window_start").agg(
        F.count("*").alias("rated_banks"),
        F.count_if(is_alerting(threshold)).alias("alerting_banks"),
        (F.sum("failed_count") / F.sum(total_outcome_count())).alias("network_rate"),
        worst_bank["bank_code"].alias("worst_bank"),
    )
    num_alerting = F.col("alerting_banks")
    return network_stats.filter(
        (num_alerting >= min_banks)
        & (num_alerting * share_denominator >= F.col("rated_banks"))
    )


def alert_drilldown(
    payments: DataFrame, size: timedelta = WINDOW, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the failed payments in each alerting window, with the window's failure count for their payment type.

    The statistics are aggregated and joined back, because a window function would sort all payments of
    a high-volume window in a single task.
    """
    keys = ["bank_code", "window_end"]
    alerts = failure_alerts(window_metrics(payments, size), threshold)
    failed = with_window(payments.filter(is_failure()), size)
    failures_by_type = failed.groupBy(*keys, "payment_type").agg(
        F.count("*").alias("type_failures")
    )
    alert_stats = materialize(
        join_null_safe(failures_by_type, alerts, keys), "alert-figures"
    )
    return join_lookup(failed, alert_stats, [*keys, "payment_type"]).select(
        *keys,
        "failure_rate",
        "payment_id",
        "payment_type",
        "amount",
        "event_time",
        "type_failures",
    )


def find_failure_streaks(payments: DataFrame, min_length: int = 3) -> DataFrame:
    """Find each bank's streaks of failures with no success in between, ignoring window boundaries.

    Resent payments are deduplicated, and successes sort before failures with the same timestamp. All
    failures in a streak share the same next success, so its timestamp is used as the grouping key.
    """
    events = filter_with_event_time(payments)
    failures = (
        events.filter(is_failure())
        .select("bank_code", "event_time", "payment_id")
        .distinct()
        .groupBy("bank_code", "event_time")
        .agg(F.count("*").alias("failures"))
    )
    successes = events.filter(is_success()).select("bank_code", "event_time").distinct()
    timeline = materialize(
        failures.unionByName(successes.withColumn("failures", F.lit(0))),
        "outcome-timeline",
    )
    with_next_success = with_preceding_aggregate(
        timeline,
        "recovered_at",
        F.min,
        F.when(F.col("failures") == 0, F.col("event_time")),
        keys=["bank_code"],
        order=["event_time", "failures"],
        blocks=[day_of("event_time"), time_slot("event_time", WINDOW)],
        descending=True,
    )
    streaks = (
        with_next_success.filter(F.col("failures") > 0)
        .groupBy("bank_code", "recovered_at")
        .agg(
            F.min("event_time").alias("streak_start"),
            F.max("event_time").alias("streak_end"),
            F.sum("failures").alias("streak_length"),
        )
    )
    return streaks.filter(F.col("streak_length") >= min_length).select(
        "bank_code", "streak_start", "streak_end", "streak_length", "recovered_at"
    )
