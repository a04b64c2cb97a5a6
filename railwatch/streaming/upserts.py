"""Streaming jobs that append to or upsert into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from railwatch import schemas
from railwatch.functions.outcomes import payment_totals, sum_columns
from railwatch.functions.timestamps import day_of, month_of
from railwatch.operators.joins import join_null_safe
from railwatch.operators.messages import decode_alerts, parse_payments
from railwatch.sources.tables import FolderTable, Table
from railwatch.sources.versioned import RECENT_VERSIONS, VersionedTable
from railwatch.streaming.queries import Batch, Run, start_batches, start_fan_out

LANDED_PAYMENTS = schemas.extended(
    schemas.DECODED_PAYMENT,
    topic_partition=schemas.COUNT,
    log_offset=schemas.COUNT,
    event_date=DateType(),
)

RUNNING_TOTALS = schemas.columns(
    bank_code=schemas.TEXT,
    payment_type=schemas.TEXT,
    payment_count=schemas.COUNT,
    total_amount=schemas.NUMBER,
    success_count=schemas.COUNT,
    failed_count=schemas.COUNT,
    last_event_time=schemas.TIME,
)

# Store the partition and offset of an alert's first message to break ties with later messages.
ALERT_INBOX = schemas.extended(
    schemas.ALERTS,
    first_seen=schemas.TIME,
    deliveries=schemas.COUNT,
    topic_partition=schemas.COUNT,
    log_offset=schemas.COUNT,
    window_month=DateType(),
)


def landing_table(path: str) -> FolderTable:
    """Return the table of typed payments, partitioned by event date."""
    return FolderTable(path, LANDED_PAYMENTS, partition_by=("event_date",))


def alert_inbox_table(path: str, keep: int = RECENT_VERSIONS) -> VersionedTable:
    """Return the table of deduplicated alerts, partitioned by month to limit how much each batch rewrites."""
    return VersionedTable(path, ALERT_INBOX, partition="window_month", keep=keep)


def start_landing(
    messages_df: DataFrame, payments_table: Table, quarantine_table: Table, run: Run
) -> StreamingQuery:
    """Write every parseable message as a typed payment, however late, and quarantine malformed messages unchanged.

    Messages are parsed once and nothing is shuffled.
    """
    is_malformed = F.col("reason").isNotNull()
    raw_if_malformed = {
        name: F.when(is_malformed, F.col(name)) for name in ("msg_key", "msg_value")
    }

    def write_payments(batch: Batch) -> None:
        payments_table.append(
            batch.rows.filter(~is_malformed).withColumn(
                "event_date", day_of("event_time")
            ),
            batch.load,
        )

    def write_quarantine(batch: Batch) -> None:
        quarantine_table.append(batch.rows.filter(is_malformed), batch.load)

    payments_table.create(messages_df.sparkSession)
    quarantine_table.create(messages_df.sparkSession)
    parsed_df = parse_payments(messages_df).withColumns(raw_if_malformed)
    return start_fan_out(
        parsed_df, {"payments": write_payments, "quarantine": write_quarantine}, run
    )


def start_running_totals(
    payments_df: DataFrame, table: VersionedTable, run: Run
) -> StreamingQuery:
    """Upsert all-time totals per bank and payment type into ``table``, including payments with a null event time."""
    keys = ["bank_code", "payment_type"]

    def upsert(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return join_null_safe(stored_df, updates_df, keys, "left_anti").unionByName(
            updates_df
        )

    totals_df = payments_df.groupBy(keys).agg(
        F.count("*").alias("payment_count"),
        *payment_totals(),
        F.max("event_time").alias("last_event_time")
    )
    return start_batches(
        totals_df,
        lambda batch: table.merge(batch.rows, upsert, batch.load),
        run,
        "update",
    )


def start_alert_inbox(
    messages_df: DataFrame, table: VersionedTable, run: Run
) -> StreamingQuery:
    """Deduplicate alerts into ``table``, keeping the earliest message of each and counting its deliveries.

    Duplicates can arrive months apart, so deduplication uses the table rather than the query's state store.
    """

    def deduplicate_alerts(alerts_df: DataFrame) -> DataFrame:
        earliest = F.min(
            F.struct("first_seen", "topic_partition", "log_offset", "failure_rate")
        )
        grouped = alerts_df.groupBy("window_end", "bank_code", "window_month")
        return (
            grouped.agg(earliest.alias("first"), *sum_columns("deliveries"))
            .select("*", "first.*")
            .drop("first")
        )

    def upsert(batch: Batch) -> None:
        table.merge(
            batch.rows,
            lambda stored_df, new_df: deduplicate_alerts(stored_df.unionByName(new_df)),
            batch.load,
        )

    alerts_df = decode_alerts(messages_df).withColumns(
        {
            "first_seen": F.col("appended_at"),
            "deliveries": F.lit(1),
            "window_month": month_of("window_end"),
        }
    )
    return start_batches(alerts_df.select(ALERT_INBOX.names), upsert, run)
