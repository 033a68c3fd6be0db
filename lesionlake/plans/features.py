"""Jobs that build model features from the metadata of the shared split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lesionlake.columns import TRAIN_FILTER, NUMERIC_COLUMNS, ORDINAL_COLUMNS
from lesionlake.operators.features import (
    ONE_HOT,
    ORDINAL,
    ORDINAL_MISSING_TOKEN,
    FeatureState,
    fit_features,
)
from lesionlake.operators.images.frames import join_frames, filter_valid_frames
from lesionlake.operators.imputation import (
    impute_per_split,
    impute_from_split,
    fit_scaling_params,
    compute_approx_medians,
)
from lesionlake.operators.vocabulary import Vocabulary
from lesionlake.sources.tables import read_table
from lesionlake.workspace import output_folder


def impute_train_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in every split with the exact training median. Dropped columns are logged."""
    examples = read_table(spark, data_dir, "split_rows").select(
        "example_id", "split", *NUMERIC_COLUMNS
    )
    return impute_from_split(
        examples, fit_scaling_params(examples.filter(TRAIN_FILTER)).get("train", {})
    )


def impute_split_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the exact median of each example's own split."""
    examples = read_table(spark, data_dir, "split_rows").select(
        "example_id", "split", *NUMERIC_COLUMNS
    )
    return impute_per_split(examples, fit_scaling_params(examples))


def approx_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate training medians in a single scan, and flag numeric columns with no training values."""
    return compute_approx_medians(
        read_table(spark, data_dir, "split_rows").filter(TRAIN_FILTER)
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its index in the training vocabulary, reserving one extra index for unseen values."""
    examples = read_table(spark, data_dir, "split_rows")
    vocabulary = Vocabulary.fit(
        examples.filter(TRAIN_FILTER), ORDINAL_COLUMNS, ORDINAL_MISSING_TOKEN
    )
    return vocabulary.encode(examples.select("example_id", *ORDINAL_COLUMNS))


def _with_features(spark: SparkSession, data_dir: str, encoding: str) -> DataFrame:
    state, examples = fit_features(read_table(spark, data_dir, "split_rows"), encoding)
    return state.with_features(examples)


def features_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vectors of standardised numeric features followed by one-hot categories, fitted on the training split."""
    return _with_features(spark, data_dir, ONE_HOT).select(
        "example_id", "split", "features"
    )


def features_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve standardised metadata features that the saved models expect."""
    return _with_features(spark, data_dir, ORDINAL).select(
        "example_id", "split", "features"
    )


def fitted_state_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the one-hot state to `features` so later jobs reuse the training encoding, then reload and describe it."""
    folder = f"{output_folder(spark, 'fitted_state_roundtrip', output_dir)}/features"
    state, _ = fit_features(read_table(spark, data_dir, "split_rows"), ONE_HOT)
    state.save(folder)
    return FeatureState.load(spark, folder).describe()


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the photo, ordinal features and label for each example that has a valid frame."""
    examples = _with_features(spark, data_dir, ORDINAL).select(
        "example_id", "split", "true_label", "features"
    )
    assembled = join_frames(
        examples, filter_valid_frames(read_table(spark, data_dir, "photo_frames"))
    )
    return assembled.select(
        "example_id", "split", "true_label", "height", "width", "pixels", "features"
    )
