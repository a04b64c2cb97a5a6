"""Derive the current state of each payment from a log of payment events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.defaults import FAILED, PENDING, SUCCESS
from railwatch.functions.outcomes import has_outcome
from railwatch.functions.timestamps import MINUTE, millis_between, time_slot
from railwatch.operators.joins import join_lookup
from railwatch.operators.metrics import filter_with_event_time
from railwatch.operators.ordered import with_preceding_aggregate
from railwatch.sources.folders import materialize

# Sort order for selecting a payment's latest event. All other fields act as tie-breakers, so the
# result is deterministic regardless of input order.
LOG_PRECEDENCE = (
    "event_time",
    "received_at",
    "status",
    "bank_code",
    "amount",
    "payment_type",
    "currency",
)
STATE_PRECEDENCE = ("event_time", "status", "bank_code", "amount", "payment_type")

PAYMENT_STATES = schemas.extended(schemas.DECODED_PAYMENT, last_action=schemas.TEXT)


def _get_latest_per_id(payments: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    """Return the latest row per payment ID. Unlike window ranking, aggregation reduces hot keys before the shuffle."""
    grouped = payments.filter(F.col("payment_id").isNotNull()).groupBy("payment_id")
    latest = grouped.agg(
        F.max(F.struct(*order_columns)).alias("winner"), F.count("*").alias("row_count")
    )
    return latest.select("payment_id", "winner.*", "row_count")


def get_latest_events(payments: DataFrame) -> DataFrame:
    """Return the full latest event for each payment ID, with the ID's input ``row_count``. Nulls sort lowest."""
    return _get_latest_per_id(payments, LOG_PRECEDENCE).select(
        *schemas.PAYMENTS.names, "row_count"
    )


def get_current_states(payments: DataFrame) -> DataFrame:
    """Deduplicate payments that have an ID and event time to one row per ID, for :func:`get_state_changes`."""
    return _get_latest_per_id(
        filter_with_event_time(payments), STATE_PRECEDENCE
    ).select(schemas.DECODED_PAYMENT.names)


def get_state_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert: those with a new ID, and those strictly later than the stored row.

    ``last_action`` distinguishes inserts from updates. Rows already stored are skipped, so the merge is idempotent.
    """
    stored_times = stored.select("payment_id", F.col("event_time").alias("stored_time"))
    action = F.when(F.col("stored_time").isNull(), "inserted").when(
        F.col("event_time") > F.col("stored_time"), "updated"
    )
    changes = incoming.join(stored_times, "payment_id", "left").withColumn(
        "last_action", action
    )
    return changes.filter(F.col("last_action").isNotNull()).select(PAYMENT_STATES.names)


def summarize_pending_resolutions(payments: DataFrame) -> DataFrame:
    """Summarise the outcomes and resolution times of pending payments per bank.

    A wait is a distinct payment ID and event time with status PENDING, attributed to its smallest bank code.
    It is resolved by the ID's first outcome at or after that time; failures take precedence on ties.
    """
    events = filter_with_event_time(payments).filter(F.col("payment_id").isNotNull())
    pending_groups = events.filter(F.col("status") == PENDING).groupBy(
        "payment_id", "event_time"
    )
    pending = materialize(
        pending_groups.agg(F.min("bank_code").alias("bank_code")), "waits"
    )
    outcomes = (
        join_lookup(
            events.filter(has_outcome()),
            pending.select("payment_id").distinct(),
            ["payment_id"],
            "left_semi",
        )
        .groupBy("payment_id", "event_time")
        .agg(F.min("status").alias("status"))
    )
    timeline = pending.unionByName(outcomes, allowMissingColumns=True)
    resolutions = with_preceding_aggregate(
        timeline.withColumn("is_outcome", F.col("status").isNotNull()),
        "outcome",
        F.min,
        F.when(F.col("is_outcome"), F.struct("event_time", "status")),
        keys=["payment_id"],
        order=["event_time", "is_outcome"],
        blocks=[time_slot("event_time", MINUTE)],
        descending=True,
    ).filter(~F.col("is_outcome"))
    wait_ms = millis_between("event_time", "outcome.event_time")
    return resolutions.groupBy("bank_code").agg(
        F.count("*").alias("wait_count"),
        F.count_if(F.col("outcome.status") == SUCCESS).alias("succeeded_count"),
        F.count_if(F.col("outcome.status") == FAILED).alias("failed_count"),
        F.count_if(F.col("outcome").isNull()).alias("unresolved_count"),
        F.avg(wait_ms).alias("mean_wait_ms"),
        F.max(wait_ms).alias("max_wait_ms"),
    )
