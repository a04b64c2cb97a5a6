"""Event-time aggregates over a stream of payments. Each result is emitted once, when it is final.

The watermark is the maximum event time across all banks minus ``delay``. A window closes and is evicted
from state when the watermark reaches its end. Until then it accepts payments however late they are;
afterwards they are dropped. Partial aggregation runs before every shuffle, so data skew towards one bank
does not overload the task that holds its state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railwatch import schemas
from railwatch.defaults import ALERT_THRESHOLD, DELAY, WINDOW
from railwatch.functions.outcomes import (
    failure_rate,
    is_alerting,
    is_failure,
    outcome_counts,
    payment_totals,
    sum_columns,
)
from railwatch.functions.timestamps import MINUTE, format_duration
from railwatch.operators.joins import join_lookup
from railwatch.operators.payment_quality import DEDUP_KEY
from railwatch.sources.tables import Table
from railwatch.streaming.clock import (
    CLOCK_COLUMN,
    clock_window,
    to_event_time,
    with_watermark,
)
from railwatch.streaming.queries import Run, start_appending

# Use RocksDB to keep per-payment state on disk rather than on the executor heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Unlike other aggregates, session windows are merged before the shuffle only if explicitly enabled.
_SESSION_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

BURSTS = schemas.columns(
    bank_code=schemas.TEXT,
    first_failure=schemas.TIME,
    last_failure=schemas.TIME,
    failed_count=schemas.COUNT,
    failed_amount=schemas.NUMBER,
)


def _group_by_window(
    payments_df: DataFrame, window_size: timedelta, delay: timedelta, *keys: str
) -> GroupedData:
    return with_watermark(payments_df, delay).groupBy(
        clock_window(CLOCK_COLUMN, window_size), *keys
    )


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``window_end`` by converting ``window`` from the stream's clock to event time."""
    return df.withColumns(
        {
            f"window_{bound}": to_event_time(f"window.{bound}")
            for bound in ("start", "end")
        }
    )


def aggregate_metrics(grouped: GroupedData) -> DataFrame:
    """Aggregate metrics for payments grouped by ``window`` and ``bank_code``."""
    return with_window_bounds(grouped.agg(*payment_totals())).select(
        schemas.METRICS.names
    )


def closed_window_metrics(
    payments_df: DataFrame, window_size: timedelta = WINDOW, delay: timedelta = DELAY
) -> DataFrame:
    """Stream per-bank metrics for each window as it closes."""
    return aggregate_metrics(
        _group_by_window(payments_df, window_size, delay, "bank_code")
    )


def start_deduplicated_metrics(
    payments_df: DataFrame,
    table: Table,
    run: Run,
    window_size: timedelta = WINDOW,
    delay: timedelta = DELAY,
) -> StreamingQuery:
    """Deduplicate payments and append their closed-window metrics to ``table``.

    A payment stays in state exactly as long as its window is open. ``dropDuplicates`` is unsuitable:
    it drops rows behind the watermark even while their window is open, and shuffles every duplicate.
    """
    deduplicated_df = _group_by_window(
        payments_df, window_size, delay, *DEDUP_KEY
    ).count()
    metrics_df = aggregate_metrics(deduplicated_df.groupBy("window", "bank_code"))
    run = run.fixing("deduplicated metrics", window=window_size, delay=delay)
    return start_appending(metrics_df, table, run.with_defaults(_LARGE_STATE_SETTINGS))


def sliding_failure_rate(
    payments_df: DataFrame,
    length: timedelta = MINUTE,
    slide: timedelta = WINDOW,
    delay: timedelta = DELAY,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Stream each bank's failure rate over sliding windows of ``length`` that advance by ``slide``.

    Payments are pre-aggregated per slide interval, so only the counts are replicated into overlapping windows.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    slide_counts_df = _group_by_window(payments_df, slide, delay, "bank_code").agg(
        *outcome_counts()
    )
    window_counts_df = slide_counts_df.groupBy(
        "bank_code", clock_window("window", length, slide)
    ).agg(*sum_columns("success_count", "failed_count"))
    return with_window_bounds(window_counts_df).select(
        "bank_code",
        "window_start",
        "window_end",
        "success_count",
        "failed_count",
        failure_rate().alias("failure_rate"),
        is_alerting(threshold).alias("alerting"),
    )


def bank_threshold_alerts(
    payments_df: DataFrame,
    banks_df: DataFrame,
    window_size: timedelta = WINDOW,
    delay: timedelta = DELAY,
    default_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Stream alerts using per-bank thresholds, enriched with the bank name.

    The bank lookup table is joined to closed windows, not to individual payments. Banks that are missing
    from it or have a null threshold use ``default_threshold``.
    """
    threshold = F.coalesce("alert_threshold", F.lit(default_threshold))
    enriched_df = join_lookup(
        closed_window_metrics(payments_df, window_size, delay),
        banks_df,
        ["bank_code"],
        "left",
    )
    return enriched_df.filter(is_alerting(threshold)).select(
        "bank_code",
        "bank_name",
        "window_end",
        failure_rate().alias("failure_rate"),
        threshold.alias("threshold"),
    )


def start_failure_bursts(
    payments_df: DataFrame,
    table: Table,
    run: Run,
    gap: timedelta = timedelta(seconds=30),
    delay: timedelta = DELAY,
) -> StreamingQuery:
    """Sessionize each bank's failures that are at most ``gap`` apart and append the closed sessions to ``table``.

    Only failures advance the watermark.
    """
    failures_df = with_watermark(payments_df.filter(is_failure()), delay)
    bursts_df = failures_df.groupBy(
        "bank_code", F.session_window(CLOCK_COLUMN, format_duration(gap))
    ).agg(
        F.min("event_time").alias("first_failure"),
        F.max("event_time").alias("last_failure"),
        F.count("*").alias("failed_count"),
        F.sum("amount").alias("failed_amount"),
    )
    run = run.fixing("failure bursts", gap=gap, delay=delay)
    return start_appending(
        bursts_df.drop("session_window"), table, run.with_defaults(_SESSION_SETTINGS)
    )
