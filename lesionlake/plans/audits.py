"""Jobs that validate externally created splits before they are used to train or evaluate a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import repartition_small_scan
from lesionlake.functions.text import normalise_text
from lesionlake.operators.joins import lookup_join
from lesionlake.operators.leakage import count_train_overlap
from lesionlake.operators.matching import HIGH_CONFIDENCE_RULES, repair_paths
from lesionlake.sinks.audit import with_checksums
from lesionlake.sources.folders import filter_files
from lesionlake.sources.split_files import SplitExports
from lesionlake.sources.tables import read_table
from lesionlake.workspace import materialize


def audit_split_rows(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Report whether each row of the exported split CSVs would be loaded, and the rejection reason if not.

    One malformed row makes a whole file unreadable, so all are reported in one run. `status` is 'loaded', or the first
    that applies of 'damaged' (with an `error`), 'file_rejected', 'bad_label' and 'no_photo'. `surplus_cells` is the
    row's field count minus the header's. Rows with a mismatch still load, but an unquoted comma may have shifted their
    values. Files are read from the `split_files` table, or from `csv_dir`, which has no file size limit.
    """
    if csv_dir:
        exports = SplitExports.of_folder(spark, csv_dir)
    else:
        exports = SplitExports.of_table(
            repartition_small_scan(
                read_table(spark, data_dir, "split_files"), "file_path"
            )
        )
    key_columns = ("file_path", "row_no", "split")
    detail_columns = ("error", "surplus_cells", "raw_label", "raw_path")
    rows = exports.checked_rows().select(*key_columns, "fault", *detail_columns)
    repaired = repair_paths(
        rows, read_table(spark, data_dir, "photo_files"), "raw_path"
    )
    status_expr = (
        "coalesce(fault, if(photo_path IS NULL, 'no_photo', 'loaded')) AS status"
    )
    return repaired.selectExpr(*key_columns, status_expr, *detail_columns, "photo_path")


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag val and test examples whose patient or photo also appears in train, since leakage inflates every metric.

    Patient IDs are trimmed and compared case-insensitively. Photos are compared by checksum, so renamed copies match;
    empty files and low-confidence path matches are ignored. A duplicate with a conflicting label suggests mislabelling.
    """
    photos = read_table(spark, data_dir, "photo_files")
    example_columns = ("example_id", "split", "true_label", "record_id")
    split_rows = read_table(spark, data_dir, "split_rows").select(
        *example_columns, "image_path"
    )
    examples = materialize(
        repair_paths(split_rows, photos, rules=HIGH_CONFIDENCE_RULES).select(
            *example_columns, "photo_path"
        )
    )
    if (
        "file_bytes" not in photos.columns
    ):  # File tables are hashed during the scan to avoid shuffling their bytes.
        photos = filter_files(
            photos, examples.selectExpr("photo_path AS file_path").distinct()
        )
    checksums = with_checksums(photos.filter("length(file_bytes) > 0")).select(
        "file_path", "sha256"
    )
    hashed = materialize(
        lookup_join(examples, F.col("photo_path"), checksums, "file_path")
    )
    match_keys = {
        "patient": F.nullif(normalise_text("record_id"), F.lit("")),
        "photo": F.col("sha256"),
    }
    return count_train_overlap(hashed, match_keys).drop("sha256")
