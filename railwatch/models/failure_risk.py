"""Predict the probability that a payment fails from its bank, type, amount and time of day."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.defaults import MAX_AMOUNT, MIN_AMOUNT
from railwatch.functions.outcomes import has_outcome, is_failure
from railwatch.models.training import (
    fit_logistic,
    positive_probability,
    with_both_labels,
)
from railwatch.operators.joins import join_lookup
from railwatch.operators.metrics import filter_with_event_time
from railwatch.sources.folders import materialize

_FEATURES = ["bank_code", "payment_type", "size", "size_is_usual", "quarter_of_day"]
_HASHED_FEATURES = 2**15
_PRIOR_DEVIATION = 0.4


def label_completed_payments(payments: DataFrame) -> DataFrame:
    """Filter to payments that have an event time and either succeeded or failed, and add the ``failed`` label."""
    return (
        filter_with_event_time(payments)
        .filter(has_outcome())
        .withColumn("failed", is_failure())
    )


def _with_features(payments: DataFrame) -> DataFrame:
    """Add features, binned to keep cardinality low. ``size`` is the rounded log2 ratio to a typical amount."""
    is_in_range = F.coalesce(
        F.col("amount").between(MIN_AMOUNT, MAX_AMOUNT), F.lit(False)
    )
    log2_ratio = F.round(F.log2(F.col("amount") / (MIN_AMOUNT * MAX_AMOUNT) ** 0.5))
    return payments.withColumns(
        {
            "size": F.when(is_in_range, log2_ratio).otherwise(0.0),
            "size_is_usual": is_in_range,
            "quarter_of_day": F.floor(F.hour("event_time") / 6).cast("string"),
        }
    )


def _hash_features(df: DataFrame) -> DataFrame:
    """Hash the features into a vector. No bank or type vocabulary is needed; null and unseen values have no effect."""
    return FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    ).transform(df)


@dataclass(frozen=True)
class FailureRiskModel:
    """A logistic regression with a coefficient per bank, type and quarter of the day, and a slope on the log amount."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, payments: DataFrame) -> "FailureRiskModel":
        """Fit the model on the output of :func:`label_completed_payments`."""
        groups = _with_features(payments).groupBy(
            *_FEATURES, F.col("failed").cast("double").alias("label")
        )
        training_df = groups.agg(F.count("*").alias("weight"))
        training_df = with_both_labels(training_df).orderBy(
            *_FEATURES, "label", "weight"
        )
        return cls(
            fit_logistic(
                _hash_features(materialize(training_df, "risk-cells")), _PRIOR_DEVIATION
            )
        )

    def predict(self, payments: DataFrame) -> DataFrame:
        """Add ``risk``, the failure probability. Each distinct feature combination is scored once and joined back."""
        features_df = _with_features(payments)
        scored = self.regression.transform(
            _hash_features(features_df.select(_FEATURES).distinct())
        )
        risks = materialize(
            scored.select(*_FEATURES, positive_probability().alias("risk")),
            "cell-risks",
        )
        return join_lookup(features_df, risks, _FEATURES).select(
            *payments.columns, "risk"
        )
