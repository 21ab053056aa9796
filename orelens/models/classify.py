"""Feature engineering and logistic regression helpers shared by the stop models."""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.numbers import finite

_REGULARIZATION = 0.003
_MAX_ITERATIONS = 25
# Score magnitudes below the first threshold are ignored, and those above the last are capped.
_SCORE_THRESHOLDS = (0.5, 2.0, 5.0)


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble a ``features`` array column, replacing null and non-finite values with 0."""
    values = F.array(*features).cast("array<double>")
    imputed = F.transform(values, lambda value: F.coalesce(finite(value), F.lit(0.0)))
    return imputed.alias("features")


def expand_score_features(score: str) -> list[Column]:
    """Expand a score into piecewise-linear features.

    This lets a linear model weight small and large, positive and negative scores separately.
    """
    return [
        F.expr(f"least(greatest({sign}{score} - {low}D, 0D), {high - low}D)")
        for sign in "+-"
        for low, high in zip(_SCORE_THRESHOLDS, _SCORE_THRESHOLDS[1:], strict=False)
    ]


def fit_classifier(
    train_df: DataFrame, classes: int
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression that predicts ``label`` (0 to ``classes - 1``) from ``features``.

    Returns a function that adds a ``chances`` array of class probabilities to a DataFrame with
    ``features``. If the training data has fewer than two distinct labels, it falls back to the
    Laplace-smoothed class priors.
    """
    label_counts = dict(train_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        smoothed_total = sum(label_counts.values()) + classes
        priors = [
            (label_counts.get(label, 0) + 1) / smoothed_total
            for label in range(classes)
        ]
        return lambda df: df.withColumn("chances", F.lit(priors).cast("array<double>"))

    estimator = LogisticRegression(
        featuresCol="vector",
        regParam=_REGULARIZATION,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(
        train_df.select(array_to_vector("features").alias("vector"), "label")
    )

    def predict(df: DataFrame) -> DataFrame:
        scored = model.transform(df.withColumn("vector", array_to_vector("features")))
        return scored.select(
            *df.columns, vector_to_array("probability").alias("chances")
        )

    return predict
