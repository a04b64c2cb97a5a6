"""Alert on a bank's state transitions instead of on every window that breaches the threshold."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from railwatch import schemas
from railwatch.defaults import ALERT_THRESHOLD, DELAY, WINDOW
from railwatch.functions.outcomes import failure_rate, is_alerting, total_outcome_count
from railwatch.functions.timestamps import day_of
from railwatch.operators.ordered import with_preceding_aggregate
from railwatch.sources.tables import Table
from railwatch.sources.versioned import VersionedTable
from railwatch.streaming.queries import Batch, Run, start_with_state_table
from railwatch.streaming.windows import closed_window_metrics

TRANSITIONS = schemas.columns(
    bank_code=schemas.TEXT,
    window_end=schemas.TIME,
    transition=schemas.TEXT,
    failure_rate=schemas.NUMBER,
)
BANK_STATES = schemas.columns(
    bank_code=schemas.TEXT, window_end=schemas.TIME, is_raised=BooleanType()
)


def start_alert_transitions(
    payments_df: DataFrame,
    table: Table,
    run: Run,
    window_size: timedelta = WINDOW,
    delay: timedelta = DELAY,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Append a ``raised`` or ``cleared`` row to ``table`` whenever a closed window crosses ``threshold``.

    Banks start in the cleared state, and windows without a failure rate are ignored. Each bank's latest state is
    persisted with the checkpoint and unioned into the next batch as an extra window. Unlike a stateful function
    keyed by bank, this lets one bank's large backlog be distributed across many tasks.
    """

    def process_batch(batch: Batch, state_df: DataFrame) -> DataFrame:
        timeline_df = batch.rows.unionByName(state_df, allowMissingColumns=True)
        with_previous_df = with_preceding_aggregate(
            timeline_df,
            "previous",
            F.max,
            F.struct("window_end", "is_raised"),
            keys=["bank_code"],
            order=["window_end"],
            blocks=[day_of("window_end")],
        )
        is_new = F.col("failure_rate").isNotNull()
        changes_df = with_previous_df.filter(
            is_new
            & (F.col("is_raised") != F.coalesce("previous.is_raised", F.lit(False)))
        )
        transition = F.when(F.col("is_raised"), "raised").otherwise("cleared")
        table.append(changes_df.withColumn("transition", transition), batch.load)

        latest_aggs = F.max("window_end").alias("window_end"), F.max_by(
            "is_raised", "window_end"
        ).alias("is_raised")
        return timeline_df.groupBy("bank_code").agg(*latest_aggs)

    table.create(payments_df.sparkSession)
    metrics_df = closed_window_metrics(payments_df, window_size, delay)
    rates_df = metrics_df.filter(total_outcome_count() > 0).select(
        "bank_code",
        "window_end",
        failure_rate().alias("failure_rate"),
        is_alerting(threshold).alias("is_raised"),
    )
    run = run.fixing("alert transitions", window=window_size, delay=delay)
    return start_with_state_table(
        rates_df,
        VersionedTable(f"{run.checkpoint}/bank_states", BANK_STATES),
        process_batch,
        run,
    )
