"""Table maintenance jobs, such as compaction, retention, backfills and upserts. Source tables are never modified."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from railwatch import schemas
from railwatch.functions.timestamps import month_of
from railwatch.operators import history, payment_states, settlement, volumes
from railwatch.operators.messages import decode_alerts, decode_payments, encode_alerts
from railwatch.operators.metrics import window_metrics
from railwatch.operators.metrics_quality import find_lost_alerts
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.folders import materialize, working_folder
from railwatch.sources.keyed import KeyedTable
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import FolderTopic, Topic
from railwatch.sources.versioned import VersionedTable
from railwatch.streaming.replay import deliveries

# Partition by month: a day of metrics is only megabytes, so daily partitions would be too small.
BACKFILLED_METRICS = schemas.extended(
    schemas.METRICS, origin=schemas.TEXT, window_month=DateType()
)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    table = FolderTable(path, rows.schema)
    table.append(rows)
    return table.read(rows.sparkSession)


def dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event log, keeping the current state of each payment."""
    return payment_states.get_latest_events(DataFolder(spark, data_dir).payments())


def merge_messages(table: KeyedTable, messages: DataFrame) -> None:
    """Upsert the payments in raw ``messages`` into a payment state table, writing only new or changed rows."""
    incoming = materialize(
        payment_states.get_current_states(decode_payments(messages)), "incoming-states"
    )
    table.upsert(payment_states.get_state_changes(table.rows_for(incoming), incoming))


def payments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a payment state table from the typed payments, then upsert the raw topic into it."""
    data = DataFolder(spark, data_dir)
    table = KeyedTable(
        working_folder(spark, "payment-states"),
        payment_states.PAYMENT_STATES,
        "payment_id",
    )
    table.upsert(
        payment_states.get_current_states(data.payments()).withColumn(
            "last_action", F.lit("kept")
        )
    )
    merge_messages(table, data.payment_messages())
    return table.read(spark)


def metrics_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the metrics without duplicates from replays and interrupted runs, quarantining invalid rows."""
    metrics = DataFolder(spark, data_dir).stored_metrics()
    folder = working_folder(spark, "compaction")
    FolderTable(f"{folder}/rejected", schemas.METRICS).append(
        history.filter_invalid_metrics(metrics)
    )
    return _stored(history.compact_metrics(metrics), f"{folder}/metrics")


def backfill_metrics(table: VersionedTable, payments: DataFrame) -> None:
    """Recompute the windows of ``payments`` and upsert them into ``table``, rewriting only the affected months."""
    table.merge(
        window_metrics(payments).withColumn("window_month", month_of("window_start")),
        history.replace_windows,
    )


def metrics_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute windows from all payments, including late arrivals, and upsert them into the stored metrics."""
    data = DataFolder(spark, data_dir)
    table = VersionedTable(
        working_folder(spark, "backfill"), BACKFILLED_METRICS, partition="window_month"
    )
    stored = data.stored_metrics().withColumns(
        {"origin": F.lit("stored"), "window_month": month_of("window_start")}
    )
    table.replace(stored)
    backfill_metrics(table, data.payments())
    return table.read(spark).drop("window_month")


def metrics_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the metrics, retaining one week at full resolution and downsampling older windows to hourly grain."""
    return _stored(
        history.downsample_old_windows(DataFolder(spark, data_dir).stored_metrics()),
        working_folder(spark, "retention"),
    )


def refresh_daily_totals(
    table: VersionedTable, payments: DataFrame, load_id: str
) -> None:
    """Merge new ``payments`` into ``table``, rewriting only the affected dates. Idempotent per ``load_id``."""
    table.merge(volumes.daily_totals(payments), volumes.add_daily_totals, load_id)


def daily_totals_refresh(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2025, 3, 12)
) -> DataFrame:
    """Build daily totals from the payments received before ``cut``, then load the rest incrementally."""
    initial_load, incremental_load = deliveries(
        DataFolder(spark, data_dir).payments(), "received_at", [cut]
    )
    table = VersionedTable(
        working_folder(spark, "daily-totals"),
        volumes.DAILY_TOTALS,
        partition="event_date",
    )
    table.replace(
        volumes.daily_totals(initial_load).withColumn("refreshed", F.lit(False))
    )
    refresh_daily_totals(table, incremental_load, f"from-{cut:%Y%m%dT%H%M%S}")
    return table.read(spark)


def close_books(messages: DataFrame, banks: DataFrame, folder: str) -> FolderTable:
    """Split ``messages`` into ``ledger`` and ``quarantine`` tables and publish a ``statement``, all under ``folder``.

    The statement is published only if the two written tables together contain every message exactly once. Writes are
    idempotent, so rerunning with the same folder completes an interrupted run and leaves a completed one unchanged.
    """
    spark, load_id = messages.sparkSession, "close"
    ledger = FolderTable(f"{folder}/ledger", settlement.LEDGER)
    quarantine = FolderTable(f"{folder}/quarantine", settlement.QUARANTINE)
    validated = materialize(
        settlement.validate_messages(messages, banks), "screened-messages"
    )
    quarantine.append(validated.filter(F.col("reason").isNotNull()), load_id)
    ledger.append(
        settlement.mark_current(validated.filter(F.col("reason").isNull())), load_id
    )

    written_dfs = ledger.read(spark), quarantine.read(spark)
    if unreconciled := settlement.find_unreconciled_positions(
        messages, *written_dfs
    ).take(3):
        raise ValueError(
            f"the books in {folder} do not hold every message exactly once, for example {unreconciled}"
        )
    statement = FolderTable(f"{folder}/statement", settlement.STATEMENT)
    statement.append(settlement.build_daily_statement(*written_dfs), load_id)
    return statement


def daily_settlement_close(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build a reconciled settlement statement per bank and day from raw messages, counting each payment once."""
    data = DataFolder(spark, data_dir)
    return close_books(
        data.payment_messages(),
        data.banks(),
        folder or working_folder(spark, "settlement"),
    ).read(spark)


def publish_lost_alerts(
    metrics: DataFrame, sent_messages: DataFrame, topic: Topic
) -> None:
    """Publish the expected alerts missing from both ``sent_messages`` and ``topic``, so reruns are idempotent."""
    topic.create(metrics.sparkSession)
    all_sent_messages = sent_messages.unionByName(topic.read(metrics.sparkSession))
    topic.publish(encode_alerts(find_lost_alerts(metrics, all_sent_messages)))


def resend_lost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alerts expected from the stored metrics but missing from the alert topic, and read them back."""
    data = DataFolder(spark, data_dir)
    topic = FolderTopic(working_folder(spark, "resent-alerts"))
    publish_lost_alerts(data.stored_metrics(), data.alert_messages(), topic)
    return decode_alerts(topic.read(spark)).select(schemas.ALERTS.names)
