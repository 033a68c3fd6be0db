"""Tests for tuning, explaining and streaming portable models, including models that take raw image files."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from lesionlake.execution import create_local_dataframe
from lesionlake.models.checkpoints import CheckpointError, load_first_backbone
from lesionlake.models.stages import PhotoEmbedder, SoftLabelRegression
from lesionlake.models.tuning import (
    cross_validate,
    folds_have_both_classes,
    assign_patient_folds,
)
from lesionlake.plans import portable
from lesionlake.sources.tables import read_table
from lesionlake.streaming.monitoring import stream_decisions
from tests import slow_pictures as slow
from tests.files import encode_png
from tests.tables import add_rows, index_by_key, read_table_rows
from tests.test_portable import make_synthetic_examples, minimize_with_newton
from tests.test_training import auc, read_csv_folder, make_lesion_photo


def load_mean_colour():
    """Return an identity network, so each embedding is the per-channel mean."""
    return lambda batch: batch


def scores_by_example(df) -> dict[int, float]:
    return {
        example_id: row["score"]
        for example_id, row in index_by_key(df, "example_id").items()
    }


@pytest.fixture(scope="module")
def tuned(spark, small_dir, tmp_path_factory):
    """Run the tuning job and return its predictions, output directory and the saved model's score per example."""
    output_dir = tmp_path_factory.mktemp("tuned")
    predictions_pdf = portable.tune_wide_head(
        spark, small_dir, str(output_dir)
    ).toPandas()
    return (
        predictions_pdf,
        output_dir,
        scores_by_example(
            portable.apply_portable_model(spark, small_dir, f"{output_dir}/model")
        ),
    )


def test_cross_validation_groups_by_patient_and_matches_reference_auc(spark):
    column_exprs = (
        "string(example_id % 41) AS record_id",
        "array(embedding[0], cos(example_id)) AS embedding",
    )
    examples_df = make_synthetic_examples(spark, 300).selectExpr(
        "example_id", "split", "true_label", *column_exprs
    )
    folds_pdf = assign_patient_folds(examples_df).toPandas()
    assert set(folds_pdf.groupby("record_id")["fold"].nunique()) == {1} and set(
        folds_pdf["fold"]
    ) == {0, 1, 2}
    x = np.c_[list(folds_pdf["embedding"]), np.ones(300)]
    expected_aucs = []
    for _, held_out_pdf in folds_pdf.groupby("fold"):
        train_index = folds_pdf.index.difference(held_out_pdf.index)
        weights, _ = minimize_with_newton(
            x[train_index], folds_pdf.loc[train_index, "true_label"].to_numpy(), 0.05
        )
        expected_aucs.append(
            auc(held_out_pdf.assign(score=x[held_out_pdf.index] @ weights))
        )

    mislabeled_test_df = examples_df.selectExpr(
        "example_id", "'test'", "1 - true_label", "record_id", "embedding"
    )
    features_df = examples_df.union(mislabeled_test_df).withColumn(
        "features", array_to_vector("embedding")
    )
    cv_model = cross_validate(features_df, SoftLabelRegression(), {"penalty": [5e-5]})
    assert_allclose(
        [*cv_model.avgMetrics, *cv_model.stdMetrics],
        [np.mean(expected_aucs), np.std(expected_aucs)],
        atol=1e-3,
    )
    assert folds_have_both_classes(examples_df)
    assert not folds_have_both_classes(
        examples_df.where("true_label = 0 OR record_id = '0'")
    )


def test_tuning_saves_penalty_with_best_cv_auc(small_dir, tuned):
    predictions_pdf, output_dir, batch_scores = tuned
    held_out_ids = [
        row["example_id"]
        for row in read_table_rows(small_dir, "split_rows")
        if row["split"] != "train"
    ]
    auc_by_penalty = read_csv_folder(output_dir / "search").set_index("penalty")[
        "fold_auc"
    ]
    assert (
        sorted(predictions_pdf["example_id"]) == sorted(held_out_ids)
        and tuple(auc_by_penalty.index) == portable.L2_PENALTIES
    )
    assert_allclose(
        predictions_pdf[["penalty", "fold_auc"]].drop_duplicates(),
        [[auc_by_penalty.idxmax(), auc_by_penalty.max()]],
    )
    assert_allclose(
        predictions_pdf["score"],
        predictions_pdf["example_id"].map(batch_scores),
        atol=1e-12,
    )
    assert auc(predictions_pdf[predictions_pdf["split"] == "test"]) >= 0.7


def test_resumed_stream_scores_each_example_once_and_matches_batch(
    spark, small_dir, tuned, tmp_path
):
    _, tuning_dir, batch_scores = tuned
    feature_maps = read_table_rows(small_dir, "feature_maps")
    data_dir = add_rows(tmp_path, split_rows=read_table_rows(small_dir, "split_rows"))
    for micro_batch in (feature_maps[::2], feature_maps):
        add_rows(data_dir, feature_maps=micro_batch)
        ingested_ids = {
            row["example_id"]
            for row in micro_batch
            if (row["branch"], row["view_no"]) == ("whole", 0)
        }
        stream_scores = scores_by_example(
            stream_decisions(
                spark, data_dir, f"{tmp_path}/out", model_dir=f"{tuning_dir}/model"
            )
        )
        assert stream_scores == pytest.approx(
            {
                example_id: batch_scores[example_id]
                for example_id in ingested_ids & batch_scores.keys()
            },
            abs=1e-12,
        )


def test_reloaded_embedder_preserves_backbone_and_passthrough_columns(
    spark, tiny_dir, tmp_path
):
    backbone = load_first_backbone(read_table(spark, tiny_dir, "checkpoint_layers"))
    photo = make_lesion_photo(1, 1)
    PhotoEmbedder(backbone).save(f"{tmp_path}/stage")
    files_df = create_local_dataframe(
        spark,
        [("tall", encode_png(photo)), ("short", None)],
        "height STRING, file_bytes BINARY",
    )
    embedded_rows = index_by_key(
        PhotoEmbedder.load(f"{tmp_path}/stage").transform(files_df), "height"
    )
    expected = backbone.feature_maps(slow.to_tensor(slow.resize(photo))[None])[0].mean(
        axis=1
    )
    assert_allclose(embedded_rows["tall"]["embedding"], expected, atol=1e-3)
    assert embedded_rows["short"] == {
        "height": "short",
        "readable": False,
        "embedding": None,
    }
    with pytest.raises(ValueError, match="either a backbone or a loader"):
        PhotoEmbedder().transform(files_df)


def test_saved_pipeline_scores_raw_image_bytes_end_to_end(spark, tmp_path):
    files = {f"{n}.png": encode_png(make_lesion_photo(n, n % 2)) for n in range(18)} | {
        "19.png": b"\x89PNG"
    }
    rows = [
        {
            "example_id": n,
            "split": ("train", "val", "test")[n % 3],
            "true_label": n % 2,
            "image_path": f"{n}.png",
        }
        for n in range(21)
    ]
    data_dir = add_rows(
        tmp_path, split_rows=rows, photo_files=[(*file, None) for file in files.items()]
    )
    predictions_pdf = portable.train_photo_model(
        spark, data_dir, str(tmp_path), f"{__name__}:load_mean_colour"
    ).toPandas()
    readable_pdf = predictions_pdf[predictions_pdf["readable"]]
    unreadable_pdf = predictions_pdf[~predictions_pdf["readable"]]
    assert len(readable_pdf) == 12 and auc(readable_pdf) == 1
    assert unreadable_pdf.set_index("example_id")["score"].to_dict() == {
        19: 0.5,
        20: 0.5,
    }

    model_dir = f"{tmp_path}/model"
    batch_scores = scores_by_example(
        portable.apply_portable_model(spark, data_dir, model_dir)
    )
    assert_allclose(
        predictions_pdf["example_id"].map(batch_scores),
        predictions_pdf["score"],
        atol=1e-6,
    )
    photos_df = spark.createDataFrame(
        pd.DataFrame(files.items(), columns=["image_path", "file_bytes"])
    )
    raw_df = (
        read_table(spark, data_dir, "split_rows")
        .drop("split", "true_label")
        .join(photos_df, "image_path", "left")
    )
    pipeline_scores_df = (
        PipelineModel.load(model_dir).transform(raw_df).select("example_id", "score")
    )
    assert scores_by_example(pipeline_scores_df) == pytest.approx(
        batch_scores, abs=1e-6
    )
    with pytest.raises(CheckpointError, match="apply it to photos"):
        stream_decisions(spark, data_dir, model_dir=model_dir)
