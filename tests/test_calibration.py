"""Tests for calibrating model scores into risk probabilities."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from lesionlake.execution import create_local_dataframe
from lesionlake.models.calibration import RiskCalibrator
from lesionlake.plans import portable
from tests.test_training import read_csv_folder

SCORED_SCHEMA = "split STRING, true_label INT, score DOUBLE, embedding ARRAY<DOUBLE>"


def fit_platt_scaling(val_pdf: pd.DataFrame) -> np.ndarray:
    """Fit Platt scaling with Newton's method and return the slope and intercept."""
    labels = val_pdf["true_label"].to_numpy()
    x = np.c_[np.log(val_pdf["score"] / (1 - val_pdf["score"])), np.ones(len(val_pdf))]
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    )
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (p - targets))
    return weights


def test_calibrates_inflated_scores_using_only_validation_rows(spark):
    rng = np.random.default_rng(0)
    log_odds = rng.normal(-2, 1.5, 4000)
    true_risks, scores = 1 / (1 + np.exp([-log_odds, -2 * log_odds - 3]))
    val_pdf = pd.DataFrame(
        {"true_label": (rng.random(4000) < true_risks).astype(int), "score": scores}
    )
    val_rows = [("val", *row, [0.0]) for row in val_pdf.itertuples(index=False)]
    excluded_rows = [
        ("test", 0, 0.99, [0.0]),
        ("train", 0, 0.99, [0.0]),
        ("val", 1, 0.5, None),
    ] * 300
    scored_df = create_local_dataframe(spark, val_rows + excluded_rows, SCORED_SCHEMA)
    model = RiskCalibrator().fit(scored_df)
    assert_allclose(
        [model.getOrDefault("slope"), model.getOrDefault("intercept")],
        fit_platt_scaling(val_pdf),
        atol=1e-4,
    )
    predicted_risks = model.transform(scored_df).toPandas()["risk"]
    assert (
        np.abs(predicted_risks[:4000] - true_risks).mean()
        < 0.015
        < 0.15
        < np.abs(scores - true_risks).mean()
    )
    assert predicted_risks.iloc[-1] == pytest.approx(
        (val_pdf["true_label"].sum() + 1) / 4002
    )


@pytest.mark.parametrize(
    ("rows", "risks"),
    [
        ([("test", 1, 0.7)], [0.7]),
        ([("val", 0, 0.2), ("val", 0, 0.9)], [1 / 4, 1 / 4]),
        ([("val", 0, 0.0), ("val", 1, 1.0)], [1 / 3, 2 / 3]),
        ([("val", 0, 0.8), ("val", 1, 0.8)], [1 / 2, 1 / 2]),
    ],
    ids=["no validation", "one class", "saturated", "constant"],
)
def test_avoids_extreme_risks_with_degenerate_validation_data(spark, rows, risks):
    scored_df = create_local_dataframe(
        spark, [(*row, [0.0]) for row in rows], SCORED_SCHEMA
    )
    assert [
        row.risk
        for row in RiskCalibrator().fit(scored_df).transform(scored_df).collect()
    ] == pytest.approx(risks, 1e-3)


def test_calibrated_model_supports_scoring_and_explanation(spark, small_dir, tmp_path):
    calibrated_pdf = (
        portable.calibrate_portable_model(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("example_id")
    )
    applied_pdf = (
        portable.apply_portable_model(spark, small_dir, f"{tmp_path}/model")
        .toPandas()
        .set_index("example_id")
    )
    assert_allclose(
        applied_pdf.loc[calibrated_pdf.index],
        calibrated_pdf[["score", "threshold", "pred_label", "risk"]],
        atol=1e-12,
    )
    assert (
        portable.explain_wide_head(
            spark, small_dir, model_dir=f"{tmp_path}/model"
        ).count()
        > 20
    )

    test_pdf = calibrated_pdf[calibrated_pdf["split"] == "test"]
    bins = read_csv_folder(tmp_path / "reliability/split=test")
    for estimate in ("score", "risk"):
        bin_numbers = np.digitize(test_pdf[estimate], np.arange(10) / 10)
        groups = test_pdf.assign(
            error=(test_pdf[estimate] - test_pdf["true_label"]) ** 2
        ).groupby(bin_numbers)
        means = groups[[estimate, "true_label", "error"]].mean()
        assert_allclose(
            bins[bins["estimate"] == estimate].iloc[:, 1:],
            np.c_[means.index, groups.size(), means],
        )
    val_pdf = calibrated_pdf[calibrated_pdf["split"] == "val"]
    assert val_pdf["risk"].mean() == pytest.approx(
        val_pdf["true_label"].mean(), abs=0.02
    )
