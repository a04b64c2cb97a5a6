"""Classifier that distinguishes outages from noise, trained on operator-recorded outages."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.defaults import ALERT_THRESHOLD, WINDOW
from railwatch.models.training import (
    fit_logistic,
    positive_probability,
    with_both_labels,
)
from railwatch.operators.bank_health import with_trailing_counts
from railwatch.sources.folders import materialize

_SPANS = {
    "now": WINDOW,
    "recent": timedelta(seconds=30),
    "minute": timedelta(seconds=60),
}
_FEATURES = [f"{span}_odds" for span in _SPANS] + ["now_volume"]

# Pseudo-count that smooths low-volume windows towards the prior failure rate.
_PRIOR_PAYMENTS = 4
_FEATURE_STEP = 0.25
_PRIOR_DEVIATION = 1.0
_CUTOFFS = [percent / 100 for percent in range(5, 100, 5)]


def with_outage_features(windows: DataFrame) -> DataFrame:
    """Add log volume and the current and trailing failure log odds to each deduplicated window.

    Features never use future windows. Values are quantised so that many windows aggregate into one training row.
    """
    features = {"now_volume": F.log1p(F.col("now_success") + F.col("now_failed"))}
    for span in _SPANS:
        failed = F.col(f"{span}_failed") + _PRIOR_PAYMENTS * ALERT_THRESHOLD
        succeeded = F.col(f"{span}_success") + _PRIOR_PAYMENTS * (1 - ALERT_THRESHOLD)
        features[f"{span}_odds"] = F.log(failed / succeeded)
    rounded = (
        (F.round(value / _FEATURE_STEP) * _FEATURE_STEP).alias(name)
        for name, value in features.items()
    )
    return with_trailing_counts(windows, _SPANS).select(*windows.columns, *rounded)


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(df)


def _f1_score(cutoff: float) -> Column:
    """Return an aggregate expression for the F1 score, treating scores above ``cutoff`` as predicted outages."""
    actual = F.col("label")
    predicted = (F.col("score") > cutoff).cast("int")
    return (
        2
        * F.sum(F.col("weight") * actual * predicted)
        / F.sum(F.col("weight") * (actual + predicted))
    )


@dataclass(frozen=True)
class OutageClassifier:
    """A logistic regression model and the probability threshold for classifying a window as an outage."""

    regression: LogisticRegressionModel
    cutoff: float

    @classmethod
    def fit(cls, windows: DataFrame) -> "OutageClassifier":
        """Train on windows with features and a ``down`` label, and select the cutoff that maximises training F1."""
        grouped = windows.groupBy(
            *_FEATURES, F.col("down").cast("double").alias("label")
        )
        training = with_both_labels(
            grouped.agg(F.count("*").alias("weight")), **dict.fromkeys(_FEATURES, 0.0)
        )
        training = _assemble_features(
            materialize(training.orderBy(*_FEATURES, "label", "weight"), "outage-cells")
        )
        model = fit_logistic(training, _PRIOR_DEVIATION)

        scored = model.transform(training).select(
            "label", "weight", positive_probability().alias("score")
        )
        f1_scores = scored.agg(*map(_f1_score, _CUTOFFS)).first()
        return cls(model, max(zip(f1_scores, _CUTOFFS, strict=True))[1])

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add ``predicted_down`` to windows that already have the feature columns."""
        scored = self.regression.transform(_assemble_features(windows))
        return scored.select(
            *windows.columns,
            (positive_probability() > self.cutoff).alias("predicted_down"),
        )
