"""End-to-end tests for the training and scoring jobs: held-out metrics, early stopping and output files."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lesionlake.execution import create_local_dataframe
from lesionlake.operators.thresholds import (
    COARSE_GRID,
    select_best_recall,
    sweep_thresholds,
)
from lesionlake.plans import features
from lesionlake.plans.evaluation import evaluate_checkpoint
from lesionlake.sources.tables import read_table
from tests.photos import make_skin_photo, with_disc


def auc(pdf: pd.DataFrame, label_col: str = "true_label") -> float:
    positives, negatives = (
        pdf.loc[pdf[label_col] == label, "score"].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def f1_score(pdf: pd.DataFrame, predictions: pd.Series) -> float:
    return (
        2
        * (predictions & (pdf["true_label"] == 1)).sum()
        / (predictions.sum() + pdf["true_label"].sum())
    )


def read_csv_folder(directory) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(directory.rglob("*.csv"))))


def make_lesion_photo(seed: int, label: int) -> np.ndarray:
    """Generate a synthetic lesion image, with a larger and darker lesion for melanoma."""
    return with_disc(
        make_skin_photo(12, 12, seed, 8),
        6,
        6,
        5 if label else 2,
        (40, 30, 60) if label else (150, 110, 90),
    )


@pytest.mark.parametrize(
    ("preferred", "expected"), [(0.8, 0.8), (0.1, 0.21), (None, 0.21)]
)
def test_preferred_threshold_is_used_unless_below_min_precision(
    spark, preferred, expected
):
    scores = [("test", 0.9, 1), ("test", 0.4, 1), *[("test", 0.2, 0)] * 9]
    sweep_df = sweep_thresholds(
        create_local_dataframe(
            spark, scores, "split STRING, score DOUBLE, true_label INT"
        ),
        ["split"],
        COARSE_GRID,
    )
    assert (
        select_best_recall(sweep_df, ["split"], [0.4], preferred).first().threshold
        == expected
    )
