"""Window metrics with a watermark that tracks the slowest topic partition.

Spark derives its watermark from the maximum event time across all partitions. When a backlog is consumed unevenly,
this closes windows for which a lagging partition still has unread payments. This job therefore stores its open windows
in a state table, along with the event-time progress of each partition.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railwatch import schemas
from railwatch.defaults import DELAY, WINDOW
from railwatch.functions.outcomes import payment_totals, sum_columns
from railwatch.functions.timestamps import time_literal
from railwatch.operators.messages import decode_payments
from railwatch.operators.metrics import with_window
from railwatch.sources.tables import Table
from railwatch.sources.versioned import VersionedTable
from railwatch.streaming.queries import Batch, Run, start_with_state_table

# Each row is either an open window or a partition's progress. Partition rows store their maximum event time
# (``newest_event``) and the high-water mark of the minimum of those times across partitions (``reached``).
_STATE_SCHEMA = schemas.extended(
    schemas.METRICS,
    topic_partition=schemas.COUNT,
    newest_event=schemas.TIME,
    reached=schemas.TIME,
)

_WINDOW_KEYS = ["bank_code", "window_start", "window_end"]


def start_catching_up(
    messages: DataFrame,
    table: Table,
    run: Run,
    window_size: timedelta = WINDOW,
    delay: timedelta = DELAY,
    stamp: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Append windows to ``table`` once they end at least ``delay`` before every partition's latest event.

    A partition is tracked from its first payment. Closed windows are never reopened, even if a partition with more lag
    appears later, and their late payments are dropped. An idle partition prevents any further window from closing.
    ``stamp`` provides constant values for additional table columns.
    """

    def update_state(batch: Batch, state: DataFrame) -> DataFrame:
        by_partition = with_window(batch.rows, window_size).groupBy(
            "topic_partition", *_WINDOW_KEYS
        )
        batch_totals = batch.cached(
            by_partition.agg(
                *payment_totals(), F.max("event_time").alias("newest_event")
            )
        )
        is_partition_row = F.col("window_start").isNull()
        partitions = (
            state.filter(is_partition_row)
            .unionByName(batch_totals, allowMissingColumns=True)
            .groupBy("topic_partition")
        )
        partitions = batch.cached(
            partitions.agg(
                *(F.max(name).alias(name) for name in ("newest_event", "reached"))
            )
        )
        prev_progress, min_progress = map(
            time_literal,
            partitions.agg(F.max("reached"), F.min("newest_event")).first(),
        )
        progress = F.greatest(prev_progress, min_progress)

        on_time = batch_totals.filter(
            F.coalesce(F.col("window_end") > prev_progress - delay, F.lit(True))
        )
        windows = (
            state.filter(~is_partition_row)
            .unionByName(on_time, allowMissingColumns=True)
            .groupBy(_WINDOW_KEYS)
        )
        windows = batch.cached(
            windows.agg(*sum_columns("total_amount", "success_count", "failed_count"))
        )
        is_closed = F.col("window_end") <= progress - delay
        constant_columns = {name: F.lit(value) for name, value in (stamp or {}).items()}
        table.append(
            windows.filter(is_closed).withColumns(constant_columns), batch.load
        )
        return windows.filter(~is_closed).unionByName(
            partitions.withColumn("reached", progress), allowMissingColumns=True
        )

    table.create(messages.sparkSession)
    payments = decode_payments(messages).select(
        "topic_partition", "bank_code", "amount", "status", "event_time"
    )
    run = run.fixing("partition catch-up", window=window_size, delay=delay)
    return start_with_state_table(
        payments,
        VersionedTable(f"{run.checkpoint}/carried", _STATE_SCHEMA),
        update_state,
        run,
    )
