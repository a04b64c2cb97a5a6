"""Build daily settlement statements per bank from raw messages, counting each payment once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from railwatch import schemas
from railwatch.defaults import MAX_AMOUNT, MIN_AMOUNT
from railwatch.functions.outcomes import has_outcome, is_failure, is_success
from railwatch.functions.timestamps import day_of
from railwatch.operators.joins import with_listed_flag
from railwatch.operators.messages import parse_payments

POSITION_COLUMNS = ["topic_partition", "log_offset"]

LEDGER = schemas.extended(schemas.LOGGED_PAYMENT, is_current=BooleanType())
QUARANTINE = schemas.extended(
    schemas.LOGGED_PAYMENT, msg_value=schemas.BYTES, reason=schemas.TEXT
)
STATEMENT = schemas.columns(
    event_date=DateType(),
    bank_code=schemas.TEXT,
    settled_count=schemas.COUNT,
    settled_amount=schemas.NUMBER,
    failed_count=schemas.COUNT,
    unresolved_count=schemas.COUNT,
    superseded_count=schemas.COUNT,
    rejected_count=schemas.COUNT,
)


def validate_messages(messages: DataFrame, banks: DataFrame) -> DataFrame:
    """Parse the messages and set a rejection ``reason`` on those that are malformed or fail validation.

    Only rejected messages keep their raw ``msg_value``.
    """
    is_in_range = F.coalesce(
        F.col("amount").between(MIN_AMOUNT, MAX_AMOUNT), F.lit(False)
    )
    rejection_reason = (
        F.when(F.coalesce("payment_id", F.lit("")) == "", "no_payment_id")
        .when(~F.col("is_listed"), "unlisted_bank")
        .when(~is_in_range, "amount_out_of_range")
    )
    validated = with_listed_flag(parse_payments(messages), banks).withColumn(
        "reason", F.coalesce("reason", rejection_reason)
    )
    return validated.withColumn(
        "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    ).select(QUARANTINE.names)


def mark_current(accepted: DataFrame) -> DataFrame:
    """Add ``is_current``, flagging the latest row per payment ID by event time, append time, partition and offset.

    The latest rows are found by aggregation and joined back on partition and offset, avoiding skew from hot IDs.
    """
    latest = F.max(F.struct("event_time", "appended_at", *POSITION_COLUMNS)).alias(
        "latest"
    )
    latest_positions = (
        accepted.groupBy("payment_id")
        .agg(latest)
        .select(*(f"latest.{name}" for name in POSITION_COLUMNS))
    )
    flagged = accepted.join(
        latest_positions.withColumn("is_current", F.lit(True)), POSITION_COLUMNS, "left"
    )
    return flagged.fillna({"is_current": False}).select(LEDGER.names)


def build_daily_statement(ledger: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count parsed payments per day and bank, each as one of settled, failed, unresolved, superseded or rejected."""
    payments = ledger.unionByName(
        quarantine.filter(F.col("event_time").isNotNull()), allowMissingColumns=True
    )
    is_current = F.col("is_current")
    return payments.groupBy(day_of("event_time").alias("event_date"), "bank_code").agg(
        F.count_if(is_current & is_success()).alias("settled_count"),
        F.sum(F.when(is_current & is_success(), F.col("amount")).otherwise(0.0)).alias(
            "settled_amount"
        ),
        F.count_if(is_current & is_failure()).alias("failed_count"),
        F.count_if(is_current & ~F.coalesce(has_outcome(), F.lit(False))).alias(
            "unresolved_count"
        ),
        F.count_if(~is_current).alias("superseded_count"),
        F.count("reason").alias("rejected_count"),
    )


def find_unreconciled_positions(
    messages: DataFrame, ledger: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return the partition/offset pairs that do not occur exactly once in the input and once across both outputs."""
    output_positions = (
        ledger.select(POSITION_COLUMNS)
        .union(quarantine.select(POSITION_COLUMNS))
        .withColumn("is_booked", F.lit(True))
    )
    grouped = output_positions.union(
        messages.select(*POSITION_COLUMNS, F.lit(False))
    ).groupBy(POSITION_COLUMNS)
    counts = grouped.agg(
        F.count_if(~F.col("is_booked")).alias("received"),
        F.count_if("is_booked").alias("booked"),
    )
    return counts.filter((F.col("received") != 1) | (F.col("booked") != 1))
