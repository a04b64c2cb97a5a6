"""Weighted logistic regression on pre-aggregated training rows, shared by the classifiers."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_both_labels(cells: DataFrame, **feature_defaults: object) -> DataFrame:
    """Append one positive and one negative pseudo-observation, with features set to ``feature_defaults`` or null.

    This allows fitting when a class is missing from the data and prevents predicted probabilities of 0 or 1.
    """
    features = (F.lit(value).alias(name) for name, value in feature_defaults.items())
    pseudo_observations = cells.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(1).alias("weight"), *features
    )
    return cells.unionByName(pseudo_observations, allowMissingColumns=True)


def fit_logistic(cells: DataFrame, prior_stddev: float) -> LogisticRegressionModel:
    """Fit a logistic regression of ``label`` on ``features``, using ``weight`` as the sample weight.

    The L2 penalty corresponds to a Gaussian prior on the coefficients with standard deviation ``prior_stddev``.
    It shrinks the coefficients of rare features towards zero and weakens as the data grows.
    """
    total_weight = cells.agg(F.sum("weight")).first()[0]
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (prior_stddev**2 * total_weight),
        standardization=False,
        tol=1e-5,
    )
    return regression.fit(cells)


def positive_probability() -> Column:
    """Return the probability of label 1 from a fitted model's output."""
    return vector_to_array(F.col("probability"))[1]
