"""Forecast each bank's expected volume from daily and weekly seasonality."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.functions.outcomes import total_outcome_count, sum_columns
from railwatch.functions.timestamps import day_of
from railwatch.operators.joins import join_null_safe, join_lookup
from railwatch.sources.folders import materialize

# Daily seasonality is modelled by Fourier terms with one and two cycles per day.
_HARMONICS = (1, 2)
# The ridge penalty is this value divided by the squared number of distinct hours observed. It prevents
# overfitting when few hours are observed and becomes negligible once the whole day is covered.
_RIDGE_PENALTY = 8


def _with_calendar_features(windows: DataFrame) -> DataFrame:
    return windows.withColumns(
        {
            "hour": F.hour("window_start"),
            "is_weekend": F.weekday(day_of("window_start")) >= 5,
        }
    )


def _seasonal_terms() -> list[Column]:
    angle = (F.col("hour") + 0.5) * (2 * math.pi / 24)
    fourier_terms = [
        trig_fn(angle * harmonic)
        for harmonic in _HARMONICS
        for trig_fn in (F.sin, F.cos)
    ]
    return [*fourier_terms, F.col("is_weekend").cast("double")]


def _seasonal_factor(coefficients: tuple[float, ...]) -> Column:
    return F.exp(
        sum(
            (
                term * weight
                for term, weight in zip(_seasonal_terms(), coefficients, strict=True)
            ),
            F.lit(0.0),
        )
    )


@dataclass(frozen=True)
class VolumeForecast:
    """Volume model that multiplies a per-bank level by a seasonal factor shared across banks.

    Seasonality is fitted by Poisson regression on Fourier terms and a weekend indicator, so it generalises
    to hours missing from the training data. Unseen banks fall back to the overall level.
    """

    coefficients: tuple[float, ...]
    levels: DataFrame
    overall_level: float

    @classmethod
    def fit(cls, windows: DataFrame) -> "VolumeForecast":
        """Fit the model on deduplicated windows."""
        grouped = _with_calendar_features(windows).groupBy(
            "bank_code", "hour", "is_weekend"
        )
        bank_volumes = grouped.agg(
            F.count("*").alias("windows"), F.sum(total_outcome_count()).alias("volume")
        )
        bank_volumes = materialize(bank_volumes, "volume-cells")
        coefficients = _fit_seasonality(bank_volumes)
        level = (
            F.sum("volume") / F.sum(F.col("windows") * _seasonal_factor(coefficients))
        ).alias("level")
        levels = materialize(
            bank_volumes.groupBy("bank_code").agg(level), "bank-levels"
        )
        return cls(coefficients, levels, bank_volumes.agg(level).first()[0] or 0.0)

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add ``expected_volume``, which depends only on ``bank_code`` and ``window_start``."""
        expected = F.coalesce("level", F.lit(self.overall_level)) * _seasonal_factor(
            self.coefficients
        )
        with_levels = join_lookup(
            _with_calendar_features(windows), self.levels, ["bank_code"], "left"
        )
        return with_levels.select(*windows.columns, expected.alias("expected_volume"))


def _fit_seasonality(bank_volumes: DataFrame) -> tuple[float, ...]:
    """Regress hourly volume, normalised by the contributing banks' mean volume, on the seasonal terms."""
    bank_means = bank_volumes.groupBy("bank_code").agg(
        (F.sum("volume") / F.sum("windows")).alias("mean")
    )
    hourly = (
        join_null_safe(bank_volumes, bank_means, ["bank_code"])
        .groupBy("hour", "is_weekend")
        .agg(
            *sum_columns("volume"),
            F.sum(F.col("windows") * F.col("mean")).alias("usual"),
        )
        .filter(F.col("volume") > 0)
    )
    terms = {f"term_{index}": term for index, term in enumerate(_seasonal_terms())}
    hourly = materialize(
        hourly.withColumns({**terms, "label": F.col("volume") / F.col("usual")}),
        "volume-hours",
    )
    observed_hours = hourly.count()
    if observed_hours < 2:
        return (0.0,) * len(terms)
    penalty = _RIDGE_PENALTY / observed_hours**2
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="usual", regParam=penalty, tol=1e-3
    )
    model = regression.fit(
        VectorAssembler(inputCols=list(terms), outputCol="features").transform(hourly)
    )
    return tuple(model.coefficients.toArray().tolist())
