"""Input table readers. Each table is a Parquet file or folder `<name>.parquet`, read with an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lesionlake.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, SHEET_COLUMNS
from lesionlake.sources.folders import LISTING_SCHEMA
from lesionlake.workspace import matching_paths

PHOTO_LISTING = "photo_listing"

# Limit the input per core in each micro-batch, so that a large backlog is processed in resumable steps.
STREAM_BYTES_PER_CORE = 512 * 2**20


def _columns_ddl(columns: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{column} {data_type}" for column in columns)


SCHEMAS = {
    "lesion_records": f"row_id BIGINT, {_columns_ddl(SHEET_COLUMNS, 'STRING')}",
    "workbook_files": "file_path STRING, file_bytes BINARY",
    "split_files": "file_path STRING, file_bytes BINARY",
    "photo_files": "file_path STRING, file_bytes BINARY, modified_at TIMESTAMP",
    "split_rows": (
        "example_id BIGINT, split STRING, record_id STRING, true_label INT, image_path STRING, "
        f"{_columns_ddl(NUMERIC_COLUMNS, 'DOUBLE')}, {_columns_ddl(CATEGORICAL_COLUMNS, 'STRING')}"
    ),
    "photo_frames": "example_id BIGINT, height INT, width INT, pixels BINARY",
    "feature_maps": "example_id BIGINT, branch STRING, view_no INT, activations ARRAY<FLOAT>",
    "view_scores": (
        "run_id BIGINT, example_id BIGINT, view_no INT, split STRING, true_label INT, score FLOAT, "
        "scored_at TIMESTAMP"
    ),
    "epoch_logits": (
        "batch_id BIGINT, slot INT, run_id BIGINT, epoch INT, split STRING, example_id BIGINT, true_label INT, "
        "soft_label FLOAT, logit_0 FLOAT, logit_1 FLOAT"
    ),
    "trial_history": (
        "log_id BIGINT, trial_id BIGINT, epoch INT, train_loss DOUBLE, train_acc DOUBLE, val_loss DOUBLE, "
        "val_acc DOUBLE, val_auc DOUBLE, val_f1 DOUBLE, threshold DOUBLE, logged_at TIMESTAMP"
    ),
    "checkpoint_layers": (
        "checkpoint_id BIGINT, kind STRING, layer STRING, n_out INT, n_in INT, weights ARRAY<FLOAT>, "
        "biases ARRAY<FLOAT>"
    ),
    "model_runs": "run_id BIGINT, run_name STRING, ensemble_id BIGINT, weight DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. If `photo_files` is missing, fall back to the photo folder listing when there is one."""
    if name == "photo_files" and not matching_paths(
        spark, f"{data_dir}/{name}.parquet"
    ):
        if matching_paths(spark, listing_path := f"{data_dir}/{PHOTO_LISTING}.parquet"):
            return spark.read.schema(LISTING_SCHEMA).parquet(listing_path)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream. The path is a glob so that it can match a single file or a folder."""
    pattern = f"{data_dir}/{{{name}.parquet}}"
    if not matching_paths(spark, pattern):
        raise FileNotFoundError(f"there is no table {name}.parquet in {data_dir}")
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
