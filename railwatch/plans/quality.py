"""Data-quality checks and reconciliations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.operators import (
    lateness,
    metrics_quality,
    payment_quality,
    sampling,
    topic_quality,
)
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.folders import working_folder
from railwatch.sources.tables import FolderTable


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate field values, split the payments into clean and quarantine tables, and return the quarantined rows."""
    data = DataFolder(spark, data_dir)
    folder = working_folder(spark, "validation")
    checked_df = payment_quality.check_payments(data.payments(), data.banks())
    quarantine = FolderTable(f"{folder}/quarantine", checked_df.schema)
    FolderTable(f"{folder}/clean", schemas.PAYMENTS).append(
        checked_df.filter(F.col("failed_fields") == "")
    )
    quarantine.append(checked_df.filter(F.col("failed_fields") != ""))
    return quarantine.read(spark)


def unlisted_bank_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payments with unknown or misspelled bank codes, and suggest the most likely matching bank."""
    data = DataFolder(spark, data_dir)
    return payment_quality.summarize_unlisted_codes(data.payments(), data.banks())


def payment_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payment feed per day: null and distinct counts for each column."""
    return payment_quality.profile_columns(DataFolder(spark, data_dir).payments())


def payment_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payment IDs whose events conflict on bank, amount or outcome."""
    return payment_quality.find_id_conflicts(DataFolder(spark, data_dir).payments())


def duplicate_impact_on_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where duplicate payments distort failure rates, and which alerts they trigger or suppress."""
    return payment_quality.duplicate_impact(DataFolder(spark, data_dir).payments())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 20 successful and 20 failed payments per bank."""
    data = DataFolder(spark, data_dir)
    return sampling.audit_sample(data.payments(), data.banks())


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments that a five-second watermark would drop if it advanced after every record."""
    return lateness.find_late_payments(DataFolder(spark, data_dir).payments())


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped payments and affected windows for each candidate watermark delay."""
    return lateness.sweep_watermark_delays(DataFolder(spark, data_dir).payments())


def fast_clock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which senders' clocks run ahead, and whose payments are dropped when that skew advances the watermark."""
    return lateness.fast_clock_impact(DataFolder(spark, data_dir).payments())


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the lag from event time to arrival, per bank and day."""
    return lateness.arrival_lag(DataFolder(spark, data_dir).payments())


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by reporting the fields and JSON types in the raw messages per day."""
    return topic_quality.detect_schema_drift(
        DataFolder(spark, data_dir).payment_messages()
    )


def unreadable_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed messages the main job skips by day, sender and reason, to identify which bank to contact."""
    return topic_quality.count_malformed_by_sender(
        DataFolder(spark, data_dir).payment_messages()
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the payment topic for load, offset gaps and incorrect keys."""
    return topic_quality.partition_health(
        DataFolder(spark, data_dir).payment_messages()
    )


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw topic with the typed table at the payment level."""
    data = DataFolder(spark, data_dir)
    return topic_quality.reconcile_with_table(data.payment_messages(), data.payments())


def stored_metrics_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored metrics for nulls, invalid window bounds, invalid counts and duplicates from replays."""
    data = DataFolder(spark, data_dir)
    return metrics_quality.count_integrity_violations(
        data.stored_metrics(), data.banks()
    )


def metrics_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored metrics with metrics recomputed from the payments."""
    data = DataFolder(spark, data_dir)
    return metrics_quality.reconcile_with_payments(
        data.stored_metrics(), data.payments()
    )


def alert_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the alert topic against the stored metrics for missing, duplicate or spurious alerts."""
    data = DataFolder(spark, data_dir)
    return metrics_quality.audit_alert_delivery(
        data.stored_metrics(), data.alert_messages()
    )


def alert_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from window end to each alert's first delivery to the topic, per day."""
    return metrics_quality.delivery_latency(
        DataFolder(spark, data_dir).alert_messages()
    )
