"""Numerical tests for training losses and their gradients."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pytest import approx

from lesionlake.execution import create_local_dataframe
from lesionlake.functions.losses import FOCAL_PRESETS, balanced_loss, smoothed_loss
from lesionlake.operators.images.recipes import EVAL_TRANSFORMS
from lesionlake.plans.epochs import epoch_batch_plan

LOSSES = [
    *FOCAL_PRESETS.values(),
    smoothed_loss({0: 8, 1: 2}),
    balanced_loss({0: 8, 1: 2}),
]


def directional_derivative(
    function, point: np.ndarray, direction: np.ndarray, step: float = 1e-7
) -> float:
    return (function(point + step * direction) - function(point - step * direction)) / (
        2 * step
    )


def examples(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "id AS example_id",
        "int(id % 5 = 0) AS true_label",
        "named_struct('values', array(float(id % 3)), 'ones', array(1)) AS metadata",
        "array(float(id % 5 = 0), float(sin(id))) AS image",
    )


@pytest.mark.parametrize("loss", LOSSES)
def test_loss_gradients_match_finite_differences(loss):
    margins = np.array([-3.0, -0.2, 0.0, 1.5, 40.0, -900.0])
    targets = np.array([0.0, 1.0, 0.3, 1.0, 0.0, 1.0])
    expected = [
        directional_derivative(
            lambda m: loss.of_batch(m, targets)[0], margins, unit_vector
        )
        for unit_vector in np.eye(6)
    ]
    assert_allclose(loss.of_batch(margins, targets)[1], expected, atol=1e-6)


@pytest.mark.parametrize("loss", LOSSES)
def test_training_loss_matches_reported_loss(spark, loss):
    rows = [(-3.0, 0.0), (0.4, 1.0), (0.0, 0.25), (800.0, 0.0), (-800.0, 0.0)]
    margins, targets = np.array(rows).T
    df = create_local_dataframe(spark, rows, "margin DOUBLE, target DOUBLE")
    total_loss = df.agg(F.sum(loss.of_row(F.col("margin"), F.col("target")))).first()[0]
    divisor = loss.weight(targets).sum() if loss.per_batch_weight else len(rows)
    assert loss.of_batch(margins, targets)[0] == approx(total_loss / divisor)
