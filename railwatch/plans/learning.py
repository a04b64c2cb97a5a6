"""Jobs that train models on historical data and score the data from ``train_before`` onward."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.functions.outcomes import total_outcome_count
from railwatch.functions.timestamps import time_literal
from railwatch.models.failure_risk import FailureRiskModel, label_completed_payments
from railwatch.models.outage_classifier import OutageClassifier, with_outage_features
from railwatch.models.peer_groups import cluster_bank_days
from railwatch.models.volume_forecast import VolumeForecast
from railwatch.operators.history import deduplicate_windows
from railwatch.operators.outages import with_down_flag
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.folders import materialize


def _split_by_time(
    rows: DataFrame, time: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(time) < time_literal(cutoff)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def failure_risk_model(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 3, 12)
) -> DataFrame:
    """Train a payment failure risk model and return the scored test payments with their actual outcomes."""
    train_df, test_df = _split_by_time(
        label_completed_payments(DataFolder(spark, data_dir).payments()),
        "event_time",
        train_before,
    )
    scoring_df = test_df.select(
        "payment_id", "bank_code", "payment_type", "amount", "event_time", "failed"
    )
    return FailureRiskModel.fit(train_df).predict(scoring_df)


def window_volume_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 2, 10)
) -> DataFrame:
    """Fit each bank's daily and weekly volume seasonality, and compare the forecast with the test windows."""
    train_df, test_df = _split_by_time(
        deduplicate_windows(DataFolder(spark, data_dir).stored_metrics()),
        "window_start",
        train_before,
    )
    actuals_df = test_df.select(
        "bank_code", "window_start", total_outcome_count().alias("actual_volume")
    )
    return VolumeForecast.fit(train_df).predict(actuals_df)


def outage_window_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 2, 10)
) -> DataFrame:
    """Train a classifier on windows labeled with recorded outages, and predict outages in the test windows."""
    data = DataFolder(spark, data_dir)
    labeled_df = with_outage_features(
        with_down_flag(deduplicate_windows(data.stored_metrics()), data.outages())
    )
    train_df, test_df = _split_by_time(
        materialize(labeled_df, "labelled-windows"), "window_start", train_before
    )
    return (
        OutageClassifier.fit(train_df)
        .predict(test_df)
        .select("bank_code", "window_start", "down", "predicted_down")
    )


def bank_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bank-days into four peer groups by traffic and failure rate."""
    return cluster_bank_days(DataFolder(spark, data_dir).stored_metrics())
