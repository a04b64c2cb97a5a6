"""Jobs for investigating and tuning alerts."""

from pyspark.sql import DataFrame, SparkSession

from railwatch.operators import anomalies, incidents, outages
from railwatch.sources.data_folder import DataFolder


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each bank's consecutive alerting windows into episodes with their duration and severity."""
    return incidents.find_alert_episodes(DataFolder(spark, data_dir).stored_metrics())


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle the alert topic into notifications, with a one-minute cooldown per bank after each."""
    return incidents.throttle_alerts(DataFolder(spark, data_dir).alert_messages())


def network_wide_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows in which many banks alert at once, which suggests a common cause."""
    data = DataFolder(spark, data_dir)
    return incidents.detect_network_wide_failures(data.stored_metrics(), data.banks())


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed payments that contributed to each alert."""
    return incidents.alert_drilldown(DataFolder(spark, data_dir).payments())


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive failures per bank, regardless of window boundaries."""
    return incidents.find_failure_streaks(DataFolder(spark, data_dir).payments())


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twelve combinations of threshold and minimum volume against the recorded outages."""
    data = DataFolder(spark, data_dir)
    return outages.backtest_alert_rules(data.stored_metrics(), data.outages())


def bank_threshold_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the lowest threshold for each bank at which at most 1% of its healthy windows would alert."""
    data = DataFolder(spark, data_dir)
    return outages.recommend_thresholds(
        data.stored_metrics(), data.outages(), data.banks()
    )


def outage_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether an alert was published for each recorded outage, and the detection delay."""
    data = DataFolder(spark, data_dir)
    return outages.detection_delays(data.outages(), data.alert_messages())


def outage_failure_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bank's excess failures during recorded outages, relative to its baseline failure rate."""
    data = DataFolder(spark, data_dir)
    return outages.estimate_outage_cost(data.stored_metrics(), data.outages())


def baseline_failure_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows whose failure rate is far above the bank's baseline, adjusting for volume."""
    return anomalies.detect_baseline_anomalies(
        DataFolder(spark, data_dir).stored_metrics()
    )


def failure_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained failure rates above the 5% allowance using a CUSUM of each bank's excess failures."""
    return anomalies.detect_failure_shifts(DataFolder(spark, data_dir).stored_metrics())


def co_failing_bank_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group banks that tend to fail in the same windows, which suggests shared infrastructure."""
    data = DataFolder(spark, data_dir)
    return anomalies.find_co_failing_groups(data.stored_metrics(), data.banks())
