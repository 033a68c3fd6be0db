"""Tests for MLlib classifier heads on sparse vectors, and for saving and loading pipelines as a single model."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from lesionlake.execution import create_local_dataframe
from lesionlake.models.stages import (
    BalancedPerceptron,
    FeatureEncoder,
    SoftLabelRegression,
    ThresholdTuner,
)
from lesionlake.plans import features, portable
from lesionlake.workspace import materialize
from tests.tables import add_rows, read_table_rows
from tests.test_training import auc


def minimize_with_newton(
    x: np.ndarray, labels: np.ndarray, smoothing: float
) -> tuple[np.ndarray, float]:
    """Minimize class-weighted, L2-regularized cross-entropy and return the weights (intercept last) and the loss."""
    sample_weights = (
        2 * (labels * (1 - labels.mean()) + (1 - labels) * labels.mean()) / len(labels)
    )
    targets = (1 - smoothing) * labels + smoothing / 2
    penalty = np.append(np.full(x.shape[1] - 1, 1e-4), 0)
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (sample_weights * p * (1 - p)) @ x + np.diag(penalty)
        weights -= 0.5 * np.linalg.solve(
            hessian, x.T @ (sample_weights * (p - targets)) + penalty * weights
        )
    margins = x @ weights
    return (
        weights,
        sample_weights @ (np.logaddexp(0, margins) - targets * margins)
        + penalty @ weights**2 / 2,
    )


def make_synthetic_examples(spark, n_rows: int):
    """Generate rows with a single-channel embedding that predicts the label and a unique patient ID per row."""
    label_expr = "int(id % 5 = 0)"
    columns = (
        "id AS example_id",
        "'train' AS split",
        "string(id) AS record_id",
        f"{label_expr} AS true_label",
    )
    return spark.range(0, n_rows, 1, 4).selectExpr(
        *columns, f"array({label_expr} + sin(id)) AS embedding"
    )


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("portable")
    predictions = portable.train_portable_model(
        spark, small_dir, str(output_dir)
    ).toPandas()
    return predictions.set_index("example_id").sort_index(), str(output_dir / "model")


def test_saved_model_is_not_overwritten(spark, small_dir, trained):
    with pytest.raises(FileExistsError):
        portable.fit_wide_head(spark, small_dir, str(Path(trained[1]).parent))


def test_new_process_applies_model_to_rows_without_label_or_split(
    small_dir, trained, tmp_path
):
    predictions, model_dir = trained
    expected = predictions.iloc[::7]
    unlabeled = pd.read_parquet(f"{small_dir}/split_rows.parquet").drop(
        columns=["split", "true_label"]
    )
    unlabeled[unlabeled["example_id"].isin(expected.index)].to_parquet(
        tmp_path / "split_rows.parquet"
    )
    data_dir = add_rows(
        tmp_path, feature_maps=read_table_rows(small_dir, "feature_maps")
    )
    command = [
        "-m",
        "lesionlake",
        "apply",
        model_dir,
        "--data",
        data_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    subprocess.run(
        [sys.executable, *command],
        check=True,
        cwd=Path(__file__).parents[1],
        timeout=600,
    )
    actual = (
        pd.read_parquet(tmp_path / "out/result").set_index("example_id").sort_index()
    )
    assert_allclose(actual, expected[actual.columns], atol=1e-12)


def test_model_is_independent_of_test_split_and_row_order(
    spark, small_dir, trained, tmp_path
):
    rows = read_table_rows(small_dir, "split_rows")[::-1]
    modified_rows = [
        (
            row | {"true_label": 0, "age": 1.0, "race": "new"}
            if row["split"] == "test"
            else row
        )
        for row in rows
    ]
    data_dir = add_rows(
        tmp_path,
        split_rows=modified_rows,
        feature_maps=read_table_rows(small_dir, "feature_maps")[::-1] * 2,
    )
    val_predictions = (
        portable.train_portable_model(spark, data_dir)
        .where("split = 'val'")
        .toPandas()
        .set_index("example_id")
    )
    assert_allclose(
        val_predictions[["score", "threshold"]],
        trained[0].loc[val_predictions.index, ["score", "threshold"]],
        atol=1e-6,
    )


def test_soft_label_pipeline_matches_newton_solution(spark):
    soft_label_df = make_synthetic_examples(spark, 300).withColumn(
        "mixed", F.expr("abs(true_label - example_id % 4 / 7)")
    )
    head = SoftLabelRegression(labelCol="mixed", smoothing=0.0)
    model = Pipeline(
        stages=[FeatureEncoder(numChannels=1), head, ThresholdTuner()]
    ).fit(soft_label_df)
    rows = soft_label_df.toPandas()
    scored_df = model.transform(soft_label_df)
    weights, min_loss = minimize_with_newton(
        np.c_[list(rows["embedding"]), np.ones(300)], rows["mixed"].to_numpy(), 0.0
    )
    assert_allclose(
        [*model.stages[1].coefficients, model.stages[1].intercept], weights, atol=1e-4
    )
    assert (
        head.objective(model.stages[1], scored_df) == pytest.approx(min_loss)
        and scored_df.first().threshold == 0.5
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        head.fit(
            model.stages[0].transform(
                soft_label_df.withColumn("mixed", F.col("mixed") * 1.5)
            )
        )


def test_high_cardinality_feature_is_fitted_with_sparse_vectors(
    spark, tmp_path, capsys
):
    examples_df = make_synthetic_examples(spark, 120_000)
    encoder = FeatureEncoder(categories=["record_id"], numChannels=1).fit(examples_df)
    encoder.transform(examples_df).explain()
    assert "Python" not in capsys.readouterr().out
    encoded_df = materialize(encoder.transform(examples_df))
    vector_struct = F.unwrap_udt("features")
    assert encoded_df.agg(
        F.max(F.size(vector_struct["values"])),
        F.count_distinct(vector_struct["indices"][1]),
    ).first() == (2, 120_000)

    PipelineModel([encoder, SoftLabelRegression(maxIter=15).fit(encoded_df)]).save(
        str(tmp_path / "model")
    )
    reloaded_encoder, head = PipelineModel.load(str(tmp_path / "model")).stages
    labels = [int(record_id) % 5 == 0 for record_id in sorted(map(str, range(120_000)))]
    assert_array_equal(head.coefficients.toArray()[1:] > 0, labels)
    raw_df = create_local_dataframe(
        spark,
        [("10", [0.5]), ("unseen", None)],
        "record_id STRING, embedding ARRAY<DOUBLE>",
    )
    vectors = dict(
        reloaded_encoder.transform(raw_df).select("record_id", "features").collect()
    )
    assert vectors == {
        "10": SparseVector(120_001, {0: 0.5, 3: 1}),
        "unseen": SparseVector(120_001, {0: 0}),
    }


def test_encoder_rejects_wrong_embedding_length(spark):
    examples_df = make_synthetic_examples(spark, 5)
    with pytest.raises(Exception, match="embeddings of 16 values"):
        FeatureEncoder().fit(examples_df).transform(examples_df).collect()


def test_unfitted_pipeline_params_round_trip(spark, tmp_path):
    stages = [
        FeatureEncoder(categories=["race"]),
        BalancedPerceptron(hiddenUnits=[4, 3]),
        ThresholdTuner(beta=2),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "plan"))
    loaded_stages = Pipeline.load(str(tmp_path / "plan")).getStages()
    assert [stage.explainParams() for stage in loaded_stages] == [
        stage.explainParams() for stage in stages
    ]


@pytest.mark.parametrize("job", [portable.train_portable_model, portable.fit_wide_head])
def test_single_class_input_returns_empty_result(spark, tiny_dir, tmp_path, job):
    negatives = [
        row | {"true_label": 0} for row in read_table_rows(tiny_dir, "split_rows")
    ]
    data_dir = add_rows(
        tmp_path,
        split_rows=negatives,
        feature_maps=read_table_rows(tiny_dir, "feature_maps"),
    )
    assert job(spark, data_dir).isEmpty()
