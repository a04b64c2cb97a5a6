"""Window metrics corrected by late payments, notifying alert consumers when a correction changes the alert status.

Allowed lateness is unbounded, so closed windows can never be evicted. They are stored in a keyed table, where each
batch reads and upserts only the windows it changes. Only open windows are kept as state between batches.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railwatch import schemas
from railwatch.defaults import ALERT_THRESHOLD, DELAY, WINDOW
from railwatch.functions.json_values import serialize_json_object
from railwatch.functions.outcomes import (
    failure_rate,
    is_alerting,
    payment_totals,
    sum_columns,
)
from railwatch.functions.timestamps import epoch_micros, time_literal
from railwatch.operators.messages import ALERT_TIME_FORMAT
from railwatch.operators.metrics import with_window
from railwatch.sources.keyed import KeyedTable
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import Topic
from railwatch.sources.versioned import VersionedTable
from railwatch.streaming.queries import Batch, Run, start_with_state_table

_WINDOW_KEYS = ["bank_code", "window_start", "window_end"]
_METRIC_COLUMNS = ("total_amount", "success_count", "failed_count")

# Maximum number of window starts to look up with an IN list; beyond this, a range filter is used.
_MAX_IN_LIST_SIZE = 200

CHANGES = schemas.extended(
    schemas.subset(schemas.METRICS, *_WINDOW_KEYS),
    revision=schemas.SMALL_COUNT,
    **{name: schemas.METRICS[name].dataType for name in _METRIC_COLUMNS},
    alert_action=schemas.TEXT,
)
LATEST_REVISIONS = schemas.extended(
    schemas.METRICS, revision=schemas.SMALL_COUNT, window_key=schemas.TEXT
)
_OPEN_WINDOWS = schemas.extended(schemas.METRICS, newest_event=schemas.TIME)


@dataclass(frozen=True)
class Revisions:
    """The tables that the corrections job maintains under ``path``."""

    path: str

    @cached_property
    def change_log(self) -> FolderTable:
        """Every published version of each window, numbered by ``revision``."""
        return FolderTable(f"{self.path}/changes", CHANGES)

    @cached_property
    def metrics(self) -> KeyedTable:
        """The latest revision of each closed window."""
        return KeyedTable(
            f"{self.path}/metrics",
            LATEST_REVISIONS,
            "window_key",
            ordered_by="window_start",
        )


def start_corrections(
    payments: DataFrame,
    tables: Revisions,
    alert_topic: Topic,
    run: Run,
    window_size: timedelta = WINDOW,
    delay: timedelta = DELAY,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """After each batch, publish newly closed windows and closed windows updated by late payments.

    A message is sent to ``alert_topic`` whenever a revision raises or withdraws an alert. The change log is written
    first and the other outputs are derived from it, so a batch retried after a failure is not double-counted.
    """

    def apply_corrections(batch: Batch, state: DataFrame) -> DataFrame:
        max_event_time = F.max("newest_event").alias("newest_event")
        incoming = (
            with_window(batch.rows, window_size)
            .withColumn("newest_event", F.col("event_time"))
            .groupBy(_WINDOW_KEYS)
        )
        unpublished = state.unionByName(
            incoming.agg(*payment_totals(), max_event_time)
        ).groupBy(_WINDOW_KEYS)
        unpublished = batch.cached(
            unpublished.agg(*sum_columns(*_METRIC_COLUMNS), max_event_time)
        )
        # The latest event's window is always open, so the state always retains the maximum event time.
        is_closed = (
            F.col("window_end")
            <= time_literal(unpublished.agg(max_event_time).first()[0]) - delay
        )
        increments = _with_window_key(unpublished.filter(is_closed))
        existing = tables.metrics.rows_for(
            increments, _build_window_start_filter(increments)
        )
        tables.change_log.append(
            _compute_revisions(existing, increments, threshold), batch.load
        )

        changes = tables.change_log.read_load(batch.spark, batch.load)
        alert_topic.publish(_encode_actions(changes), batch.load)
        tables.metrics.upsert(_with_window_key(changes))
        return unpublished.filter(~is_closed)

    if run.adopt:
        raise ValueError(
            "version 0.2 kept its revisions in another layout, so its checkpoints cannot be adopted"
        )
    tables.change_log.create(payments.sparkSession)
    alert_topic.create(payments.sparkSession)
    run = run.fixing("late corrections", window=window_size, delay=delay)
    return start_with_state_table(
        payments,
        VersionedTable(f"{tables.path}/open", _OPEN_WINDOWS),
        apply_corrections,
        run,
    )


def _with_window_key(windows: DataFrame) -> DataFrame:
    """Add a composite key of window start and bank. A null bank omits the slash, so it differs from an empty one."""
    return windows.withColumn(
        "window_key", F.concat_ws("/", epoch_micros("window_start"), "bank_code")
    )


def _build_window_start_filter(windows: DataFrame) -> Column:
    """Build a pushdown predicate that matches all ``windows`` and lets the Parquet reader skip unrelated history."""
    start = F.col("window_start")
    distinct_starts = [
        row[0] for row in windows.select(start).distinct().take(_MAX_IN_LIST_SIZE + 1)
    ]
    if len(distinct_starts) <= _MAX_IN_LIST_SIZE:
        return (
            start.isin(*map(time_literal, distinct_starts))
            if distinct_starts
            else F.lit(False)
        )
    return start.between(
        *map(time_literal, windows.agg(F.min(start), F.max(start)).first())
    )


def _compute_revisions(
    existing: DataFrame, increments: DataFrame, threshold: float
) -> DataFrame:
    """Add ``increments`` to each window's latest revision and derive the resulting alert action."""
    previous = existing.withColumn("alerted", is_alerting(threshold))
    combined = previous.unionByName(increments, allowMissingColumns=True)
    revised = combined.groupBy(_WINDOW_KEYS).agg(
        *sum_columns(*_METRIC_COLUMNS),
        (F.coalesce(F.max("revision"), F.lit(0)) + 1).alias("revision"),
        F.coalesce(F.max("alerted"), F.lit(False)).alias("alerted"),
    )
    is_alert = is_alerting(threshold)
    was_alert = F.col("alerted")
    action = (
        F.when(is_alert & ~was_alert, "raise")
        .when(was_alert & ~is_alert, "withdraw")
        .otherwise("none")
    )
    return revised.withColumn("alert_action", action)


def _encode_actions(changes: DataFrame) -> DataFrame:
    """Encode alert actions as messages, keyed by bank so an alert and its withdrawal stay ordered in one partition."""
    fields = [
        "bank_code",
        "window_end",
        failure_rate().alias("failure_rate"),
        "revision",
        "alert_action",
    ]
    return changes.filter(F.col("alert_action") != "none").select(
        F.col("bank_code").cast("binary").alias("msg_key"),
        serialize_json_object(fields, ALERT_TIME_FORMAT).alias("msg_value"),
    )
