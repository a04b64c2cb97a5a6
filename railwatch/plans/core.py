"""The steps of the main job in batch form, for backfills and checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.functions.timestamps import MINUTE
from railwatch.operators import messages, metrics
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.folders import working_folder
from railwatch.sources.synthetic import generate_payments
from railwatch.sources.tables import FolderTable, Table
from railwatch.sources.topics import FolderTopic, Topic


def decode_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into typed payments, skipping malformed messages and setting unparseable amounts to null."""
    return messages.decode_payments(DataFolder(spark, data_dir).payment_messages())


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed messages that the main job would skip silently, and list them with their reasons."""
    quarantine = FolderTable(
        working_folder(spark, "quarantine"), schemas.QUARANTINED_MESSAGES
    )
    quarantine.append(
        messages.get_malformed_messages(DataFolder(spark, data_dir).payment_messages())
    )
    value_bytes = F.coalesce(F.length("msg_value"), F.lit(0)).cast("long")
    return quarantine.read(spark).select(
        "topic_partition", "log_offset", "reason", value_bytes.alias("value_bytes")
    )


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts, successes and failures per bank and ten-second window, including late payments."""
    return metrics.window_metrics(DataFolder(spark, data_dir).payments())


def minute_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts, successes and failures per bank and minute, to backfill a job with one-minute windows."""
    return metrics.window_metrics(DataFolder(spark, data_dir).payments(), MINUTE)


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and failure rate of every bank and window, recomputed from the payments."""
    return metrics.failure_report(window_metrics(spark, data_dir))


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every bank and window whose failure rate is above 5%."""
    return metrics.failure_alerts(window_metrics(spark, data_dir))


def stored_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the failure report from the stored metrics, with one output row per stored row."""
    return metrics.failure_report(DataFolder(spark, data_dir).stored_metrics())


def metrics_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer the metrics as the SQL view ``payment_aggregates``, and summarise what its readers see per bank."""
    return metrics.summarize_metrics_by_bank(
        metrics.register_metrics_view(DataFolder(spark, data_dir).payments())
    )


def metrics_table_append(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Load the stored metrics into a table, append newly computed windows, and return the full table."""
    table = table or FolderTable(working_folder(spark, "metrics"), schemas.METRICS)
    table.create(spark)
    table.append(DataFolder(spark, data_dir).stored_metrics())
    table.append(window_metrics(spark, data_dir))
    return table.read(spark)


def stored_metrics_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the stored metrics table. Fails if the table does not exist."""
    return metrics.row_count(DataFolder(spark, data_dir).stored_metrics())


def publish_payments(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish the payments as JSON messages keyed by bank, and read them back from the topic for inspection."""
    topic = topic or FolderTopic(working_folder(spark, "payment-topic"))
    topic.publish(messages.encode_payments(DataFolder(spark, data_dir).payments()))
    return messages.inspect_payment_messages(topic.read(spark))


def synthetic_payments(
    spark: SparkSession,
    data_dir: str,
    rows: int | None = None,
    seed: int = 42,
    start: datetime = datetime(2025, 3, 10),
    per_second: int = 100,
) -> DataFrame:
    """Write a deterministic table of valid payments for load tests. ``rows`` defaults to the real table's row count."""
    data = DataFolder(spark, data_dir)
    table = FolderTable(
        working_folder(spark, "synthetic-payments"), schemas.PUBLISHED_PAYMENT
    )
    rows = data.payments().count() if rows is None else rows
    table.append(
        generate_payments(
            data.banks(), rows, start=start, seed=seed, per_second=per_second
        )
    )
    return table.read(spark)
