"""Window metrics that account for every payment, including those dropped by the watermark.

Spark's built-in window aggregation silently drops late rows. This job keeps its open windows in a
state table instead, so the same check that excludes a payment also routes it to the side output.
"""

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from railwatch import schemas
from railwatch.defaults import DELAY, WINDOW
from railwatch.functions.outcomes import payment_totals, sum_columns
from railwatch.functions.timestamps import floor_time, time_literal
from railwatch.operators.metrics import with_window
from railwatch.sources.tables import FolderTable, Table
from railwatch.sources.versioned import VersionedTable
from railwatch.streaming.queries import Batch, Run, start_with_state_table

CLOSED_WINDOWS = schemas.extended(schemas.METRICS, payment_count=schemas.COUNT)
OPEN_WINDOWS = schemas.extended(CLOSED_WINDOWS, newest_event=schemas.TIME)


@dataclass(frozen=True)
class Ledger:
    """The three tables under ``path`` that together account for every payment the job has read.

    ``payments`` is the schema of the columns retained for dropped payments.
    """

    path: str
    payments: StructType = field(default_factory=lambda: schemas.PAYMENTS)

    @property
    def closed(self) -> FolderTable:
        """Finalised windows."""
        return FolderTable(f"{self.path}/closed", CLOSED_WINDOWS)

    @property
    def open(self) -> VersionedTable:
        """Windows that still accept payments."""
        return VersionedTable(f"{self.path}/open", OPEN_WINDOWS)

    @property
    def dropped(self) -> FolderTable:
        """Excluded payments, with the reason: ``dropped_late`` or ``no_time``."""
        return FolderTable(
            f"{self.path}/dropped", schemas.extended(self.payments, reason=schemas.TEXT)
        )

    def balance(self, spark: SparkSession) -> DataFrame:
        """Count each bank's payments by processing outcome, for reconciliation."""
        entries = (
            self.dropped.read(spark)
            .select("bank_code", "reason", F.lit(1).alias("payment_count"))
            .union(
                self.closed.read(spark).select(
                    "bank_code", F.lit("counted"), "payment_count"
                )
            )
            .union(
                self.open.read(spark).select(
                    "bank_code", F.lit("still_open"), "payment_count"
                )
            )
        )
        return entries.groupBy("bank_code").agg(
            *(
                F.sum(
                    F.when(
                        F.col("reason") == outcome, F.col("payment_count")
                    ).otherwise(0)
                ).alias(outcome)
                for outcome in ("counted", "dropped_late", "still_open", "no_time")
            )
        )


@dataclass(frozen=True)
class ExclusionPolicy:
    """Rules for excluding payments from windows, and the table that stores them with their ``reason``.

    ``fault`` evaluates to the reason for excluding a payment regardless of arrival time, or null. ``late`` is the
    reason recorded for any other payment whose window was closed by an earlier batch.
    """

    fault: Column
    late: str
    table: Table


def start_accounting(
    payments: DataFrame,
    tables: Ledger,
    run: Run,
    size: timedelta = WINDOW,
    delay: timedelta = DELAY,
) -> StreamingQuery:
    """Start a query that accounts for every payment in one of ``tables``."""
    policy = ExclusionPolicy(
        F.when(F.col("event_time").isNull(), "no_time"), "dropped_late", tables.dropped
    )
    return start_filtered_windows(
        payments, policy, tables.closed, tables.open, run, size, delay
    )


def start_filtered_windows(
    payments: DataFrame,
    policy: ExclusionPolicy,
    closed_table: Table,
    state_table: VersionedTable,
    run: Run,
    size: timedelta = WINDOW,
    delay: timedelta = DELAY,
) -> StreamingQuery:
    """Start a query that, after each batch, closes windows ending at least ``delay`` before the latest accepted event.

    Closed windows are appended to ``closed_table``. The rest stay in ``state_table``, with schema ``OPEN_WINDOWS``.
    """

    def compute_watermark(windows: DataFrame) -> Column:
        # The latest event's window is always open, so the watermark can be derived from the open windows.
        return time_literal(windows.agg(F.max("newest_event")).first()[0]) - delay

    def process_batch(batch: Batch, state_df: DataFrame) -> DataFrame:
        is_late = floor_time("event_time", size) + size <= compute_watermark(state_df)
        classified_df = batch.rows.withColumn(
            "reason", F.coalesce(policy.fault, F.when(is_late, policy.late))
        )
        policy.table.append(
            classified_df.filter(F.col("reason").isNotNull()), batch.load
        )

        accepted_df = with_window(classified_df.filter(F.col("reason").isNull()), size)
        windows = batch.cached(_add_payments(state_df, accepted_df))
        is_closed = F.col("window_end") <= compute_watermark(windows)
        closed_table.append(windows.filter(is_closed), batch.load)
        return windows.filter(~is_closed)

    closed_table.create(payments.sparkSession)
    policy.table.create(payments.sparkSession)
    return start_with_state_table(
        payments,
        state_table,
        process_batch,
        run.fixing("screened windows", window=size, delay=delay),
    )


def _add_payments(windows: DataFrame, payments: DataFrame) -> DataFrame:
    """Merge windowed ``payments`` into open ``windows`` in one aggregation, so subtotals are shuffled only once.

    Each open window is treated as a payment with a null status, with its existing counts in separate columns.
    """
    keys = ["bank_code", "window_start", "window_end"]
    prior_cols = {
        "success_count": "earlier_successes",
        "failed_count": "earlier_failures",
    }
    state_df = windows.withColumnsRenamed(
        {"total_amount": "amount", "newest_event": "event_time", **prior_cols}
    )
    incoming_df = payments.select(
        *keys, "amount", "status", "event_time", F.lit(1).alias("payment_count")
    )
    totals_df = (
        state_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            *payment_totals(),
            *sum_columns("payment_count", *prior_cols.values()),
            F.max("event_time").alias("newest_event"),
        )
    )
    updated_counts = {
        name: F.col(name) + F.coalesce(prior_col, F.lit(0))
        for name, prior_col in prior_cols.items()
    }
    return totals_df.withColumns(updated_counts).select(OPEN_WINDOWS.names)
