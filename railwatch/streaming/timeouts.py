"""Detect pending payments that time out without an outcome, which the failure rate does not count.

A stream-stream join would pair every pending event with every outcome of the same ID in one task,
and would pass all outcomes through the state store. This job instead aggregates outcomes to the first
and last per ID and time bucket, and keeps only the most recent events as state between batches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railwatch import schemas
from railwatch.defaults import DELAY, PENDING
from railwatch.functions.outcomes import has_outcome
from railwatch.functions.timestamps import MINUTE, time_literal, time_slot
from railwatch.operators.metrics import filter_with_event_time
from railwatch.sources.tables import Table
from railwatch.sources.versioned import VersionedTable
from railwatch.streaming.queries import Batch, Run, start_with_state_table

TIMEOUTS = schemas.columns(
    payment_id=schemas.TEXT,
    pending_time=schemas.TIME,
    deadline=schemas.TIME,
    bank_code=schemas.TEXT,
)

# ``kind`` is "wait" (pending), "outcome", or null for an event that only advances event time.
_EVENTS = schemas.columns(
    kind=schemas.TEXT,
    payment_id=schemas.TEXT,
    event_time=schemas.TIME,
    bank_code=schemas.TEXT,
)


def find_unresolved_payments(
    pending_df: DataFrame, outcomes_df: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return deduplicated pending events with no outcome for the same ID within ``timeout`` (bounds inclusive).

    Event time is split into buckets of length ``timeout``. A matching outcome must fall in the pending event's
    bucket, where only the last outcome needs checking, or in the next bucket, where only the first does.
    """
    bucket = time_slot("event_time", timeout)
    outcome_bounds_df = outcomes_df.groupBy("payment_id", bucket.alias("period")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    deduplicated_df = pending_df.groupBy("payment_id", "event_time").agg(
        F.min("bank_code").alias("bank_code")
    )
    exploded_df = deduplicated_df.withColumn(
        "period", F.explode(F.array(bucket, bucket + 1))
    )
    is_resolved = (F.col("last") >= F.col("event_time")) & (
        F.col("first") <= F.col("event_time") + timeout
    )
    return (
        exploded_df.join(outcome_bounds_df, ["payment_id", "period"], "left")
        .groupBy(deduplicated_df.columns)
        .agg(F.count_if(is_resolved).alias("resolutions"))
        .filter(F.col("resolutions") == 0)
        .drop("resolutions")
    )


def start_pending_timeouts(
    payments_df: DataFrame,
    table: Table,
    run: Run,
    timeout: timedelta = MINUTE,
    delay: timedelta = DELAY,
) -> StreamingQuery:
    """Append each timed-out event to ``table`` once, when its deadline is more than ``delay`` behind the latest event.

    Resolved and reported pending events are evicted from state. A pending event that arrives after its reporting
    time is dropped as late data, since the outcomes that could have resolved it have already been evicted.
    """
    is_pending = F.col("kind") == "wait"
    is_outcome = F.col("kind") == "outcome"

    def process_batch(batch: Batch, state_df: DataFrame) -> DataFrame:
        events_df = state_df.unionByName(batch.rows)
        prev_max_time, max_time = (
            time_literal(df.agg(F.max("event_time")).first()[0])
            for df in (state_df, events_df)
        )
        expires_at = F.col("event_time") + (timeout + delay)

        pending_df = events_df.filter(
            is_pending & F.coalesce(expires_at >= prev_max_time, F.lit(True))
        )
        unresolved_df = batch.cached(
            find_unresolved_payments(pending_df, events_df.filter(is_outcome), timeout)
        )
        time_columns = {
            "pending_time": F.col("event_time"),
            "deadline": F.col("event_time") + timeout,
        }
        table.append(
            unresolved_df.filter(expires_at < max_time).withColumns(time_columns),
            batch.load,
        )
        return (
            events_df.filter(is_outcome & (expires_at >= max_time))
            .distinct()
            .unionByName(
                unresolved_df.filter(expires_at >= max_time).withColumn(
                    "kind", F.lit("wait")
                )
            )
            .unionByName(
                batch.spark.range(1).select(max_time.alias("event_time")),
                allowMissingColumns=True,
            )
        )

    kind = F.when(F.col("status") == PENDING, "wait").when(has_outcome(), "outcome")
    events_df = filter_with_event_time(payments_df).select(
        F.when(F.col("payment_id").isNotNull(), kind).alias("kind"),
        "payment_id",
        "event_time",
        F.when(F.col("status") == PENDING, F.col("bank_code")).alias("bank_code"),
    )
    table.create(payments_df.sparkSession)
    run = run.fixing("pending timeouts", timeout=timeout, delay=delay)
    return start_with_state_table(
        events_df,
        VersionedTable(f"{run.checkpoint}/recent_events", _EVENTS),
        process_batch,
        run,
    )
