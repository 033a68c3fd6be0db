"""Tests for fitted feature state: exactness on larger data, no leakage from held-out rows, and persistence."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.sql import functions as F
from pytest import approx

from lesionlake.models.scoring import gather_metadata
from lesionlake.operators.features import ONE_HOT, ORDINAL, FeatureState, fit_features
from lesionlake.operators.imputation import (
    impute_from_split,
    fit_scaling_params,
    compute_approx_medians,
)
from lesionlake.operators.vocabulary import Vocabulary
from lesionlake.plans.features import approx_train_medians
from lesionlake.sources.tables import read_table
from tests.tables import add_rows, assert_same_rows, index_by_key, collect_rows


@pytest.fixture(scope="module")
def many_numbers(spark):
    """Generate numeric columns: continuous ones, one constant in a third of the rows, and one with a gap at its median."""
    return spark.range(0, 400_000, 1, 16).selectExpr(
        "'train' AS split",
        "exp(xxhash64(id) / 2e18) AS age",
        "if(id % 3 = 0, 0.25D, xxhash64(id) / 1e19) AS distance",
        "id + 1e9 * (id % 2) AS length_mm",
        "if(id % 7 = 0, NULL, sqrt(id)) AS width_mm",
    )


def test_medians_stay_exact_beyond_quantile_sketch_accuracy(many_numbers):
    values = many_numbers.toPandas()
    for column, scaling in fit_scaling_params(many_numbers)["train"].items():
        imputed = values[column].fillna(values[column].median())
        assert scaling.fill_value == values[column].median()
        assert (scaling.center, scaling.scale) == approx(
            (imputed.mean(), imputed.std(ddof=0))
        )


def test_medians_are_exact_across_split_sizes(spark):
    sizes = [
        *range(1, 41),
        *(
            base + offset
            for base in (1666, 3333, 5000, 10_000, 20_000)
            for offset in (-1, 0, 1, 2)
        ),
    ]
    df = (
        spark.range(0, max(sizes), 1, 5)
        .withColumn("size", F.explode(F.lit(sizes)))
        .where("id < size")
    )
    df = df.selectExpr(
        "string(size) AS split", "xxhash64(id, size) / 1e18 AS age"
    ).repartition(5, "age")
    medians = {
        split: params["age"].fill_value
        for split, params in fit_scaling_params(df, ["age"]).items()
    }
    assert medians == df.toPandas().groupby("split")["age"].median().to_dict()


def test_approx_medians_are_within_rank_error_tolerance(many_numbers):
    values = many_numbers.toPandas()
    for row in compute_approx_medians(many_numbers).collect():
        column = values[row.feature].dropna()
        assert (row.n_present, row.n_missing, row.dropped) == (
            len(column),
            len(values) - len(column),
            False,
        )
        assert (
            max(
                (column < row.approx_median).mean(), (column > row.approx_median).mean()
            )
            <= 0.501
        )


def test_column_without_training_values_is_flagged_and_dropped(spark, tmp_path, caplog):
    rows = [
        {"split": "train", "age": float("nan"), "distance": 2.0},
        {"split": "val", "age": 50.0},
    ]
    data_dir = add_rows(tmp_path, split_rows=rows)
    assert tuple(approx_train_medians(spark, data_dir).first()) == (
        "age",
        0,
        1,
        True,
        None,
    )
    examples_df = read_table(spark, data_dir, "split_rows")
    imputed_df = impute_from_split(
        examples_df, fit_scaling_params(examples_df)["train"]
    )
    assert imputed_df.select("age", "distance").distinct().collect() == [(None, 2.0)]
    assert "dropping age" in caplog.text


def test_constant_column_scales_to_zero(spark):
    df = spark.range(0, 999, 1, 7).selectExpr(
        "'train' AS split", "0.1D AS age", "'x' AS gender"
    )
    state, df = fit_features(df, ORDINAL)
    assert state.with_features(df).select("features").distinct().collect() == [
        ([0.0, 0.0],)
    ]


def test_missing_metadata_columns_are_skipped(spark):
    state, df = fit_features(
        spark.range(2).selectExpr("'train' AS split", "double(id) AS width_mm"), ONE_HOT
    )
    assert sorted(row.features for row in state.with_features(df).collect()) == [
        [-1.0],
        [1.0],
    ]


def test_large_vocabulary_is_indexed_in_sorted_order(spark):
    df = spark.range(240_000).selectExpr(
        "if(id % 3 = 0, 'common', hex(xxhash64(id))) AS note"
    )
    vocabulary = Vocabulary.fit(df, ["note"], "missing")
    encoded = vocabulary.encode(df.withColumn("text", F.col("note"))).toPandas()
    assert_array_equal(
        encoded["note"],
        np.unique(encoded["text"].to_numpy(str), return_inverse=True)[1],
    )
    stats = vocabulary.stats["note"]
    assert (stats.size, stats.center, stats.scale) == approx(
        (160_001, encoded["note"].mean(), encoded["note"].std(ddof=0))
    )


def to_dense(metadata, n_features: int) -> np.ndarray:
    gathered = gather_metadata(metadata.combine_chunks())
    dense = np.zeros((len(metadata), n_features), np.float32)
    dense[:, gathered.columns] = gathered.values
    return dense


def test_one_hot_encoding_creates_one_model_input_per_category(spark):
    state, df = fit_features(
        spark.range(3000).selectExpr("id", "'train' AS split", "string(id) AS race"),
        ONE_HOT,
    )
    assert state.n_inputs == 3000
    sparse, dense = (
        encode(df).toArrow().sort_by("id")
        for encode in (state.with_model_inputs, state.with_features)
    )
    assert_array_equal(
        to_dense(sparse["metadata"], 3000), np.stack(dense["features"].to_numpy())
    )


@pytest.mark.parametrize("encoding", [ONE_HOT, ORDINAL])
def test_restored_state_produces_same_features_and_model_inputs(
    spark, small_dir, tmp_path, encoding
):
    state, examples_df = fit_features(
        read_table(spark, small_dir, "split_rows"), encoding
    )
    state.save(str(tmp_path))
    restored = FeatureState.load(spark, str(tmp_path))
    expected = index_by_key(state.with_features(examples_df), "example_id")
    assert index_by_key(restored.with_features(examples_df), "example_id") == expected

    sparse = restored.with_model_inputs(examples_df).toArrow()
    dense = to_dense(sparse["metadata"], restored.n_inputs)
    assert_array_equal(
        dense,
        [
            expected[example_id]["features"]
            for example_id in sparse["example_id"].to_pylist()
        ],
    )


def test_held_out_rows_do_not_leak_into_feature_state(spark, small_dir):
    examples_df = read_table(spark, small_dir, "split_rows")
    modified_df = examples_df.withColumns(
        {
            "age": F.expr("if(split = 'train', age, 1e6)"),
            "race": F.expr("if(split = 'train', race, 'new')"),
        }
    )
    assert_same_rows(
        *[
            collect_rows(fit_features(df, ORDINAL)[0].describe())
            for df in (examples_df, modified_df)
        ]
    )
