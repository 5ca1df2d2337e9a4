"""Logistic regression training and scoring shared by the spam and bot models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from foliowatch.scratch import materialize

DEFAULT_SCORE = 0.5
MAX_ITERATIONS = 20
TOLERANCE = 1e-4


def train_classifier(
    examples: DataFrame, regularization: float
) -> LogisticRegressionModel | None:
    """Fit a classifier for a boolean ``label`` from ``features``. Return None unless both classes are present."""
    training = materialize(
        examples.select("features", col("label").cast("double")).hint("rebalance"),
        "examples",
    )
    if training.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(
        maxIter=MAX_ITERATIONS, regParam=regularization, tol=TOLERANCE
    ).fit(training)


def with_score(
    model: LogisticRegressionModel | None, df: DataFrame, output_col: str
) -> DataFrame:
    """Replace ``features`` with the positive-class probability, or ``DEFAULT_SCORE`` if ``model`` is None."""
    if model is None:
        return df.withColumn(output_col, lit(DEFAULT_SCORE)).drop("features")
    return (
        model.transform(df)
        .select(*df.columns, vector_to_array("probability")[1].alias(output_col))
        .drop("features")
    )
