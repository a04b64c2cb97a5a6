"""Window metrics that tolerate clock skew, with an audit table of all excluded payments."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from railwatch import schemas
from railwatch.defaults import DELAY, MAX_LEAD, WINDOW
from railwatch.functions.timestamps import MILLISECOND, millis_between
from railwatch.operators.messages import observe_skip_counts, parse_payments
from railwatch.operators.metrics import filter_with_event_time
from railwatch.sources.tables import Table
from railwatch.sources.versioned import VersionedTable
from railwatch.streaming.accounting import (
    OPEN_WINDOWS,
    ExclusionPolicy,
    start_filtered_windows,
)
from railwatch.streaming.queries import Run

_POSITION_SCHEMA = schemas.subset(
    schemas.MESSAGES, "topic_partition", "log_offset", "appended_at"
)

EXCLUDED_PAYMENTS = schemas.extended(
    StructType([*_POSITION_SCHEMA, *schemas.DECODED_PAYMENT]),
    lead_ms=schemas.COUNT,
    reason=schemas.TEXT,
)


def start_clock_guard(
    messages: DataFrame,
    metrics_table: Table,
    excluded_table: Table,
    run: Run,
    max_lead: timedelta = MAX_LEAD,
    window_size: timedelta = WINDOW,
    delay: timedelta = DELAY,
) -> StreamingQuery:
    """Append closed windows to ``metrics_table`` and excluded payments to ``excluded_table`` from a single read.

    ``lead_ms`` is a payment's event time minus its log append time, in whole milliseconds. Payments that exceed
    ``max_lead`` are excluded as "ahead" and never close a window. Others are excluded as "late" only if an earlier
    batch closed their window, regardless of their age. Messages without a log append time are never "ahead".
    """
    payments = filter_with_event_time(
        observe_skip_counts(parse_payments(messages))
    ).select(
        *schemas.LOGGED_PAYMENT.names,
        millis_between("appended_at", "event_time").alias("lead_ms"),
    )
    policy = ExclusionPolicy(
        F.when(F.col("lead_ms") > max_lead // MILLISECOND, "ahead"),
        "late",
        excluded_table,
    )
    state_table = VersionedTable(f"{run.checkpoint}/open_windows", OPEN_WINDOWS)
    return start_filtered_windows(
        payments, policy, metrics_table, state_table, run, window_size, delay
    )
