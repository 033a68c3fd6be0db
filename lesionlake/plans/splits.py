"""Jobs that split the lesion records by patient and report the class balance of the splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.columns import TRAIN_FILTER, NUMERIC_COLUMNS
from lesionlake.execution import run_concurrently
from lesionlake.operators.balancing import (
    class_shares,
    compute_loss_weights,
    with_sampling_weights,
)
from lesionlake.operators.cleaning import coerce_numerics, fill_missing_categories
from lesionlake.operators.imputation import impute_from_split, fit_scaling_params
from lesionlake.operators.matching import build_search_index, validate_records
from lesionlake.operators.splitting import (
    split_by_group,
    split_by_hash,
    compute_split_sizes,
)
from lesionlake.plans.shared import read_train_labels
from lesionlake.sinks.csv_files import write_csv, write_csv_by
from lesionlake.sources.tables import read_table
from lesionlake.workspace import output_folder, write_and_reload


def publish_splits(records: DataFrame, photos: DataFrame, folder: str) -> DataFrame:
    """Clean raw lesion records, keep those with a photo, split them by patient and impute missing values.

    Writes the records to `splits`, the label counts after each filter to `label_counts`, and the size and class
    distribution of each split to `class_shares`. Numeric columns with no training values are omitted from the export.
    All records with a valid label, including those without a photo, are written to `labelled_lines`.
    """
    labelled = validate_records(records, build_search_index(photos)).filter(
        "status IN ('accepted', 'no_photo')"
    )
    labelled = write_and_reload(
        fill_missing_categories(coerce_numerics(labelled)), f"{folder}/labelled_lines"
    )
    split_records = split_by_group(
        labelled.filter("status = 'accepted'").drop("status")
    )
    scaling_params = fit_scaling_params(split_records.filter(TRAIN_FILTER)).get(
        "train", {}
    )
    prepared = impute_from_split(split_records, scaling_params)

    exported = prepared.drop(
        *set(NUMERIC_COLUMNS).difference(scaling_params)
    ).withColumnRenamed("label", "label_encoded")
    label_counts = labelled.groupBy("label").agg(
        F.expr("count(*) AS after_label_cleaning"),
        F.expr("count(image_path) AS after_photo_matching"),
    )
    run_concurrently(
        records.sparkSession,
        lambda: write_csv_by(exported, f"{folder}/splits", ["split"]),
        lambda: write_csv(label_counts, f"{folder}/label_counts"),
        lambda: write_csv(class_shares(prepared, "label"), f"{folder}/class_shares"),
    )
    return prepared


def prepare_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build train, val and test files with no patient overlap from the raw lesion records and photos."""
    records = read_table(spark, data_dir, "lesion_records")
    photos = read_table(spark, data_dir, "photo_files")
    prepared = publish_splits(
        records, photos, output_folder(spark, "prepare_splits", output_dir)
    )
    return prepared.select(
        "row_id",
        "record_id",
        "split",
        "label",
        "image_path",
        *NUMERIC_COLUMNS,
        "body_site",
    )


def group_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the records 70/15/15 by patient, with exact patient counts, which are written to `split_sizes`."""
    split_records = split_by_group(
        read_table(spark, data_dir, "lesion_records").select("row_id", "record_id")
    )
    write_csv(
        compute_split_sizes(split_records),
        f"{output_folder(spark, 'group_split', output_dir)}/split_sizes",
    )
    return split_records


def group_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records roughly 70/15/15 by patient hash, so assignments stay stable as records are added."""
    return split_by_hash(
        read_table(spark, data_dir, "lesion_records").select("row_id", "record_id")
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and proportions, per split and overall."""
    return class_shares(read_table(spark, data_dir, "split_rows")).drop("split_size")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and normalised class weights for the loss functions from the training split."""
    return compute_loss_weights(read_train_labels(spark, data_dir))


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training example's sampling weights for full and partial class rebalancing."""
    return with_sampling_weights(read_train_labels(spark, data_dir))
