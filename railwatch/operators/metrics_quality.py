"""Data-quality checks on the streaming job's stored metrics and published alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.defaults import ALERT_THRESHOLD, WINDOW
from railwatch.functions.timestamps import (
    MILLISECOND,
    day_of,
    floor_time,
    is_aligned,
    millis_between,
    time_literal,
)
from railwatch.operators.history import (
    compact_metrics,
    has_valid_counts,
    deduplicate_windows,
    filter_valid_metrics,
)
from railwatch.operators.joins import join_null_safe, with_listed_flag
from railwatch.operators.messages import decode_alerts
from railwatch.operators.metrics import failure_alerts, window_metrics

# Absolute tolerance for treating two monetary totals as equal.
AMOUNT_TOLERANCE = 0.005


def count_integrity_violations(metrics: DataFrame, banks: DataFrame) -> DataFrame:
    """Count violations of nine integrity constraints that the table does not enforce, in a single scan."""
    bank = F.col("bank_code")
    start = F.col("window_start")
    end = F.col("window_end")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")))

    versions = metrics.groupBy(schemas.METRICS.names).agg(F.count("*").alias("copies"))
    windows = versions.groupBy(bank, start, end).agg(
        F.count("*").alias("versions"),
        F.sum("copies").alias("copies"),
        count_rows_where(~F.coalesce(has_valid_counts(), F.lit(False))).alias(
            "bad_counts"
        ),
        count_rows_where(F.col("total_amount").isNull()).alias("null_totals"),
    )
    checks = {
        "null_bank": count_rows_where(bank.isNull()),
        "unknown_bank": count_rows_where(bank.isNotNull() & ~F.col("is_listed")),
        "missing_bound": count_rows_where(start.isNull() | end.isNull()),
        "bad_span": count_rows_where(end != start + WINDOW),
        "misaligned": count_rows_where(~is_aligned(start, WINDOW)),
        "bad_count": F.sum("bad_counts"),
        "null_total": F.sum("null_totals"),
        "repeated_row": F.sum(F.col("copies") - F.col("versions")),
        "conflicting_window": F.count_if(F.col("versions") > 1),
    }
    totals = with_listed_flag(windows, banks).agg(
        *(
            F.coalesce(violations, F.lit(0)).alias(name)
            for name, violations in checks.items()
        )
    )
    check_results = totals.unpivot([], list(checks), "check_name", "violations")
    return check_results.withColumn("passed", F.col("violations") == 0)


def reconcile_with_payments(metrics: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare stored metrics with metrics recomputed from payments, over the period that both cover.

    The period bounds are computed first so that neither side aggregates rows outside them.
    """
    min_start = payments.agg(floor_time(F.min("event_time"), WINDOW)).first()[0]
    max_start = filter_valid_metrics(metrics).agg(F.max("window_start")).first()[0]
    stored = compact_metrics(
        metrics.filter(F.col("window_start") >= time_literal(min_start))
    )
    recomputed = window_metrics(
        payments.filter(F.col("event_time") < time_literal(max_start) + WINDOW)
    )

    def prefix_metrics(windows: DataFrame, prefix: str) -> DataFrame:
        return windows.select(
            "bank_code",
            "window_start",
            F.col("total_amount").alias(f"{prefix}_amount"),
            F.col("success_count").alias(f"{prefix}_success"),
            F.col("failed_count").alias(f"{prefix}_failed"),
        )

    same_counts = (F.col("stored_success") == F.col("fresh_success")) & (
        F.col("stored_failed") == F.col("fresh_failed")
    )
    same_amount = F.col("stored_amount").eqNullSafe(F.col("fresh_amount")) | (
        F.abs(F.col("stored_amount") - F.col("fresh_amount")) <= AMOUNT_TOLERANCE
    )
    match_status = (
        F.when(F.col("stored_success").isNull(), "missing")
        .when(F.col("fresh_success").isNull(), "orphan")
        .when(~same_counts, "counts_differ")
        .when(same_amount, "equal")
        .otherwise("amount_differs")
    )
    join_keys = ["bank_code", "window_start"]
    metric_cols = [
        f"{prefix}_{metric}"
        for metric in ("amount", "success", "failed")
        for prefix in ("stored", "fresh")
    ]
    joined = join_null_safe(
        prefix_metrics(stored, "stored"),
        prefix_metrics(recomputed, "fresh"),
        join_keys,
        "full",
    )
    return joined.select(*join_keys, *metric_cols, match_status.alias("verdict"))


def audit_alert_delivery(
    metrics: DataFrame, alert_messages: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Reconcile expected and sent alerts, labeling each ``delivered``, ``lost``, ``repeated`` or ``unfounded``."""
    expected = failure_alerts(deduplicate_windows(metrics), threshold).select(
        "bank_code", "window_end", F.lit(True).alias("due")
    )
    sent = decode_alerts(alert_messages).select(
        "bank_code", "window_end", F.lit(False).alias("due")
    )
    delivery_count = F.count_if(~F.col("due"))
    delivery_status = (
        F.when(~F.bool_or("due"), "unfounded")
        .when(delivery_count == 0, "lost")
        .when(delivery_count == 1, "delivered")
        .otherwise("repeated")
    )
    grouped = expected.unionByName(sent).groupBy("bank_code", "window_end")
    return grouped.agg(
        delivery_count.alias("deliveries"), delivery_status.alias("verdict")
    )


def delivery_latency(
    alert_messages: DataFrame, target: timedelta = timedelta(seconds=15)
) -> DataFrame:
    """Summarize daily latency from window end to first alert, in milliseconds. Duplicate alerts count once.

    ``timely_count`` counts alerts sent within ``target``. ``early_count`` counts alerts sent before
    their window ended, which indicates forward clock skew at a sender.
    """
    first_alerts = (
        decode_alerts(alert_messages)
        .groupBy("bank_code", "window_end")
        .agg(F.min("appended_at").alias("sent_at"))
    )
    latency_ms = millis_between("window_end", "sent_at")
    return first_alerts.groupBy(day_of("window_end").alias("window_date")).agg(
        F.count("*").alias("alert_count"),
        F.count_if(latency_ms < 0).alias("early_count"),
        F.count_if(latency_ms.between(0, target // MILLISECOND)).alias("timely_count"),
        F.avg(latency_ms).alias("mean_ms"),
        F.max(latency_ms).alias("max_ms"),
    )


def find_lost_alerts(
    metrics: DataFrame, alert_messages: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return alerts expected from the stored metrics that have no matching alert message."""
    join_keys = ["bank_code", "window_end"]
    sent = decode_alerts(alert_messages).select(join_keys).distinct()
    return join_null_safe(
        failure_alerts(deduplicate_windows(metrics), threshold),
        sent,
        join_keys,
        "left_anti",
    )
