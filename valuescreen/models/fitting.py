"""Fit linear models with MLlib and return them as plain column expressions.

This keeps scoring inside whole-stage codegen and avoids a vector column. Features are numeric or
boolean expressions; nulls are treated as 0.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.workspace import cached

# A small ridge penalty, which also prevents collinear features from making the fit singular.
_RIDGE_PENALTY = 1e-3


def fit_linear(
    examples: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Return the least-squares prediction of ``label``, or ``fallback`` without training data."""
    with cached(_build_training_set(examples, features, label)) as train_df:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return fallback if min_label is None else F.lit(min_label)
        model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(train_df)
    return _linear_predictor(model, features)


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the probability of ``label``, or a smoothed base rate if either class is missing."""
    with cached(_build_training_set(examples, features, label)) as train_df:
        total, positives = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positives in (0, total):
            return F.lit((positives + 1) / (total + 2))
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5).fit(train_df)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def _cast_features(features: Sequence[Column]) -> list[Column]:
    return [F.zeroifnull(feature.cast("double")) for feature in features]


def _build_training_set(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*_cast_features(features)))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    weights = model.coefficients.toArray().tolist()
    return sum(
        (w * x for w, x in zip(weights, _cast_features(features))),
        F.lit(model.intercept),
    )
