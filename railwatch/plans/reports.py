"""Reports and dashboard feeds."""

from pyspark.sql import DataFrame, SparkSession

from railwatch.operators import amounts, bank_health, history, payment_states, volumes
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.exports import CsvExport
from railwatch.sources.folders import working_folder
from railwatch.sources.tables import FolderTable


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed windows in the stored metrics and roll them up to minute, hour and day grain."""
    return history.roll_up(DataFolder(spark, data_dir).stored_metrics())


def daily_bank_report_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each bank's attempted, settled and failed volume as date-partitioned CSV, and read it back."""
    data = DataFolder(spark, data_dir)
    export = CsvExport(
        folder or working_folder(spark, "daily-report"),
        volumes.DAILY_REPORT,
        partition="event_date",
    )
    export.write(volumes.daily_report(data.payments(), data.banks()))
    return export.read(spark)


def payment_type_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and failure rate by bank and payment type, with subtotals and a grand total."""
    return volumes.type_subtotals(DataFolder(spark, data_dir).payments())


def approx_distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compact sketch of payment IDs per bank and day, and estimate distinct counts from the sketches alone."""
    sketch_table = FolderTable(
        working_folder(spark, "id-sketches"), volumes.ID_SKETCHES
    )
    sketch_table.append(volumes.id_sketches(DataFolder(spark, data_dir).payments()))
    return volumes.estimate_distinct_payments(sketch_table.read(spark))


def peak_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's daily peak throughput over a sliding one-second window."""
    return volumes.peak_throughput(DataFolder(spark, data_dir).payments())


def bank_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored window, its age and the last alert time for each bank in the reference table."""
    data = DataFolder(spark, data_dir)
    return bank_health.build_status_board(data.stored_metrics(), data.banks())


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's rolling failure rate over the trailing two minutes."""
    return bank_health.rolling_failure_rate(
        DataFolder(spark, data_dir).stored_metrics()
    )


def bank_silent_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each bank's activity and distinguish them from job downtime."""
    return bank_health.find_activity_gaps(DataFolder(spark, data_dir).stored_metrics())


def bank_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank banks by daily failure rate, with their share of non-alerting windows and the previous day's rate."""
    return bank_health.daily_availability(DataFolder(spark, data_dir).stored_metrics())


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p95 and p99 amounts per bank and payment type."""
    return amounts.exact_percentiles(DataFolder(spark, data_dir).payments())


def amount_band_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate by payment type and amount band."""
    return amounts.count_failures_by_band(DataFolder(spark, data_dir).payments())


def largest_failed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest failed payments per bank and day."""
    return amounts.rank_largest_failures(DataFolder(spark, data_dir).payments())


def frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent exact amounts per payment type, which may indicate fixed fees or retry loops."""
    return amounts.frequent_amounts(DataFolder(spark, data_dir).payments())


def pending_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes and resolution times of pending payments per bank, to help choose a timeout."""
    return payment_states.summarize_pending_resolutions(
        DataFolder(spark, data_dir).payments()
    )
