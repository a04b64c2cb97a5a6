"""Logistic regression training with MLlib, for models that are then applied as plain column expressions."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LinearModel:
    """Per-class intercepts and feature weights. Features whose weights are all zero are omitted."""

    intercepts: list[float]
    weights: dict[str, list[float]]


def fit_logistic(
    examples: DataFrame, penalty: float, l1_share: float = 0.0, max_iter: int = 40
) -> LinearModel:
    """Fit a multinomial logistic regression of a zero-based ``label`` on the presence of each string in ``features``.

    ``examples`` must fit in a single partition, which avoids the overhead of scheduling many tasks per iteration.
    """
    examples = (
        examples.select("features", "label")
        .repartition(1)
        .sortWithinPartitions("label", "features")
    )
    vectorizer = CountVectorizer(
        inputCol="features", outputCol="vector", binary=True
    ).fit(examples)
    regression = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=max_iter,
        standardization=False,
    )
    model = regression.fit(vectorizer.transform(examples))
    coefficients = model.coefficientMatrix.toArray().T.round(4)
    weights = {
        feature: coef.tolist()
        for feature, coef in zip(vectorizer.vocabulary, coefficients, strict=True)
        if coef.any()
    }
    return LinearModel(model.interceptVector.toArray().round(4).tolist(), weights)
