"""Anomaly detection beyond a fixed threshold: baseline outliers, sustained shifts and correlated bank failures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railwatch.defaults import WINDOW
from railwatch.functions.outcomes import total_outcome_count
from railwatch.functions.timestamps import day_of, time_slot
from railwatch.operators.components import connected_components
from railwatch.operators.history import bank_days, deduplicate_windows
from railwatch.operators.joins import join_null_safe, filter_listed_banks
from railwatch.operators.ordered import with_preceding_aggregate
from railwatch.operators.overlaps import find_similar_sets
from railwatch.operators.resetting import resetting_sum
from railwatch.sources.folders import materialize


def detect_baseline_anomalies(
    metrics: DataFrame, lookback_days: int = 7, min_z: float = 4.0
) -> DataFrame:
    """Return windows whose failure count has a z-score above ``min_z``, given their volume and the bank's baseline.

    The baseline rate covers the preceding ``lookback_days`` calendar days. Laplace smoothing (one extra
    failure and one extra success) ensures that it is never 0 or 1.
    """
    windows = deduplicate_windows(metrics).filter(total_outcome_count() > 0)
    lookback = (
        Window.partitionBy("bank_code")
        .orderBy(F.unix_date("window_date"))
        .rangeBetween(-lookback_days, -1)
    )
    rate = (F.sum("failed_count").over(lookback) + 1) / (
        F.sum(total_outcome_count()).over(lookback) + 2
    )
    baselines = bank_days(windows).select(
        "bank_code", "window_date", rate.alias("baseline_rate")
    )

    with_date = windows.withColumn("window_date", day_of("window_start"))
    expected = total_outcome_count() * F.col("baseline_rate")
    z_score = (F.col("failed_count") - expected) / F.sqrt(
        expected * (1 - F.col("baseline_rate"))
    )
    scored = join_null_safe(with_date, baselines, ["bank_code", "window_date"]).select(
        "bank_code",
        "window_start",
        total_outcome_count().alias("payment_count"),
        "failed_count",
        "baseline_rate",
        z_score.alias("z_score"),
    )
    return scored.filter(F.col("z_score") > min_z)


def detect_failure_shifts(
    metrics: DataFrame, rate_denominator: int = 20, min_excess: int = 10
) -> DataFrame:
    """Emit a signal whenever a bank accumulates ``min_excess`` failures above a rate of ``1 / rate_denominator``.

    Uses a one-sided CUSUM that resets after each signal, scaled by ``rate_denominator`` for integer
    arithmetic. ``rising_since`` is the start of the latest window that began with a cumulative sum of zero.
    """
    limit = rate_denominator * min_excess
    step = (rate_denominator - 1) * F.col("failed_count") - F.col("success_count")
    cusum = resetting_sum(
        deduplicate_windows(metrics),
        keys=["bank_code"],
        time="window_start",
        step=step,
        limit=limit,
    )
    score = F.col("entered_with") + F.col("step")
    starts_at_zero = F.col("entered_with") == 0
    change_points = materialize(
        cusum.filter((starts_at_zero & (score > 0)) | (score >= limit)), "chart-turns"
    )

    shift_start = F.when(starts_at_zero, F.col("window_start"))
    with_shift_start = with_preceding_aggregate(
        change_points,
        "last_rise",
        F.max,
        shift_start,
        keys=["bank_code"],
        order=["window_start"],
        blocks=[day_of("window_start")],
    )
    return with_shift_start.filter(score >= limit).select(
        "bank_code",
        "window_start",
        F.coalesce(shift_start, "last_rise").alias("rising_since"),
        (score / rate_denominator).alias("excess_failures"),
    )


def find_co_failing_groups(
    metrics: DataFrame,
    banks: DataFrame,
    min_shared: int = 3,
    jaccard_denominator: int = 5,
) -> DataFrame:
    """Group listed banks into connected components based on simultaneous severe failures.

    A window is severe if it has at least three failures and a failure rate above 20%. Two banks are
    linked if they share at least ``min_shared`` severe windows and the Jaccard similarity of their
    severe windows is at least ``1 / jaccard_denominator``.
    """
    failures = F.col("failed_count")
    severe = filter_listed_banks(deduplicate_windows(metrics), banks).filter(
        (failures >= 3) & (failures * 5 > total_outcome_count())
    )
    severe_slots = severe.select(
        F.col("bank_code").alias("owner"),
        time_slot("window_start", WINDOW).alias("member"),
    )
    bank_nodes, edges = find_similar_sets(severe_slots, min_shared, jaccard_denominator)
    degrees = edges.groupBy("node").agg(F.sum("neighbour_twins").alias("partners"))
    components = bank_nodes.join(
        connected_components(edges.select("node", "neighbour")).join(degrees, "node"),
        "node",
        "left",
    )
    members = banks.join(
        components.withColumnRenamed("owner", "bank_code"), "bank_code", "left"
    ).select(
        "bank_code",
        F.coalesce("component", "node", "bank_code").alias("group_code"),
        (
            F.coalesce("partners", F.lit(0)) + F.coalesce(F.col("twins") - 1, F.lit(0))
        ).alias("link_count"),
    )
    group_size = F.count("*").over(Window.partitionBy("group_code"))
    return members.select(
        "bank_code", "group_code", group_size.alias("group_size"), "link_count"
    )
