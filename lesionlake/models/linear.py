"""A class-weighted logistic regression on image embeddings and metadata, fitted by MLlib."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.losses import balanced_loss
from lesionlake.functions.numbers import sigmoid
from lesionlake.models.fusion import Model

# Multiplier on the sum of squared weights in the objective. The intercept is not regularised.
L2_PENALTY = 0.00005


def fit_linear_model(
    train_df: DataFrame, class_counts: Mapping[int, int], penalty: float = L2_PENALTY
) -> tuple[Model, float]:
    """Fit to convergence on the `inputs` array and `true_label`. Return the model and its final objective value."""
    weight = balanced_loss(class_counts).weight(F.col("true_label"))
    weighted_df = train_df.select(
        array_to_vector(F.col("inputs")).alias("features"),
        "true_label",
        weight.alias("weight"),
    )
    lr_model = LogisticRegression(
        labelCol="true_label",
        weightCol="weight",
        regParam=2 * penalty,
        standardization=False,
        maxIter=2000,
        tol=1e-9,
    ).fit(weighted_df)
    weights = (
        np.array([lr_model.coefficients.toArray()], np.float32),
        np.array([lr_model.intercept], np.float32),
    )
    return Model("linear", {"linear": weights}), lr_model.summary.objectiveHistory[-1]


def linear_score(model: Model, inputs_col: str = "inputs") -> Column:
    (coefficients,), (intercept,) = (
        param.tolist() for param in model.weights["linear"]
    )
    terms = F.zip_with(
        inputs_col, F.lit(coefficients), lambda value, coefficient: value * coefficient
    )
    return sigmoid(F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term))
