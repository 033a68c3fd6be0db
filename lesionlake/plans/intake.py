"""Jobs that ingest source files, clean the metadata and match its records to photo files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from lesionlake.execution import run_concurrently, repartition_small_scan
from lesionlake.functions.paths import has_image_extension
from lesionlake.operators import matching
from lesionlake.operators.cleaning import (
    validate_labels,
    coerce_numerics,
    fill_missing_categories,
)
from lesionlake.operators.sampling import sample_without_replacement
from lesionlake.sinks.csv_files import write_csv
from lesionlake.sources.folders import list_folder, with_contents
from lesionlake.sources.pictures import decode_pictures
from lesionlake.sources.sheets import workbook_sheets
from lesionlake.sources.split_files import SplitExports
from lesionlake.sources.tables import read_table
from lesionlake.sources.workbooks import extract_metadata_rows, unreadable_workbooks
from lesionlake.workspace import materialize, output_folder, write_and_reload

# Formats supported by any image viewer.
_PREVIEW_EXTENSIONS = ("jpg", "jpeg", "png", "bmp")


def _read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, name), "file_path")


def scan_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Read the rows of workbooks with varying headers into a single DataFrame of strings.

    Corrupt workbooks yield no rows and are listed in `unreadable_workbooks`. The input is the `workbook_files`
    table or, if `workbook_dir` is set, the .xlsx files under it, listed recursively and read in place.
    """
    folder = output_folder(spark, "scan_workbooks", output_dir)
    if workbook_dir:
        files = with_contents(list_folder(spark, workbook_dir, "extension = 'xlsx'"))
    else:
        files = _read_files(spark, data_dir, "workbook_files")
    sheets = materialize(workbook_sheets(files))
    write_csv(
        unreadable_workbooks(sheets).hint("rebalance"), f"{folder}/unreadable_workbooks"
    )
    return extract_metadata_rows(sheets)


def validate_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each exported split CSV and the sources of its label and photo path."""
    layouts = SplitExports.of_table(_read_files(spark, data_dir, "split_files")).layouts
    return layouts.select(
        "file_path", "status", "label_source", "path_source", "n_rows", "n_features"
    )


def load_split_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all exported split CSVs and return the labelled rows whose photo path resolves.

    Writes all labelled rows and their metadata to `rows` (`photo_path` is null if unresolved), skipped files to
    `rejected_files`, and the unresolved, positive and negative row counts per split to `resolution_counts`.
    """
    folder = output_folder(spark, "load_split_files", output_dir)
    exports = SplitExports.of_table(_read_files(spark, data_dir, "split_files"))
    resolved = resolve_exports(
        exports, read_table(spark, data_dir, "photo_files"), folder
    )
    return resolved.select(
        "file_path", "split", "record_id", "label", "raw_path", "photo_path"
    )


def resolve_exports(
    exports: SplitExports,
    photos: DataFrame,
    folder: str,
    rules: Sequence[str] = tuple(matching.MATCH_RULES),
) -> DataFrame:
    """Return the labelled rows whose `photo_path` resolves under `rules`, and write the `load_split_files` outputs."""
    repaired = matching.repair_paths(
        coerce_numerics(exports.labelled_rows()), photos, "raw_path", rules
    )
    rows = write_and_reload(repaired, f"{folder}/rows")
    run_concurrently(
        rows.sparkSession,
        lambda: write_csv(
            exports.rejected_files().hint("rebalance"), f"{folder}/rejected_files"
        ),
        lambda: write_csv(
            matching.resolution_counts(rows, "label"), f"{folder}/resolution_counts"
        ),
    )
    return rows.filter("photo_path IS NOT NULL")


def file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index photos by case-folded file name, for looking up moved or renamed files."""
    return matching.build_name_index(read_table(spark, data_dir, "photo_files"))


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image file to RGB pixels, add a checksum for lossless formats, and flag unreadable files."""
    files = _read_files(spark, data_dir, "photo_files")
    images = decode_pictures(
        with_contents(files.filter(has_image_extension("file_path"))).select(
            "file_path", "file_bytes"
        )
    )
    return images.withColumn(
        "lossless_sha256", F.expr("if(file_format = 'jpeg', NULL, sha2(pixels, 256))")
    )


def sample_files(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Sample `n` photos for preview, uniformly and without replacement."""
    candidates = read_table(spark, data_dir, "photo_files").filter(
        has_image_extension("file_path", _PREVIEW_EXTENSIONS)
    )
    return sample_without_replacement(candidates, "file_path", n)


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metadata row's label as 0 or 1, or the reason the row was rejected."""
    validated = validate_labels(read_table(spark, data_dir, "lesion_records"))
    return validated.selectExpr(
        "row_id", "record_id", "status", "if(status = 'kept', label, NULL) AS label"
    )


def coerce_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the metadata columns, setting unparseable numbers to null and missing categories to 'missing'."""
    records = read_table(spark, data_dir, "lesion_records")
    return fill_missing_categories(coerce_numerics(records)).select(
        "row_id", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
    )


def resolve_by_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each metadata row to the first existing path among its 14 candidates."""
    index = matching.build_search_index(read_table(spark, data_dir, "photo_files"))
    resolved = matching.resolve_image_paths(
        read_table(spark, data_dir, "lesion_records"), index
    )
    return resolved.select("row_id", "image_path", "candidate_no")


def resolve_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each example's possibly stale path to a photo by exact path, root folder, file name or stem."""
    examples = read_table(spark, data_dir, "split_rows")
    photos = read_table(spark, data_dir, "photo_files")
    return matching.repair_paths(examples, photos).select(
        "example_id", "matched_by", "photo_path"
    )


def resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report path resolution counts, class counts of the resolved rows and three sample paths per split."""
    examples = read_table(spark, data_dir, "split_rows")
    photos = read_table(spark, data_dir, "photo_files")
    counts = matching.resolution_counts(matching.repair_paths(examples, photos))
    audit = counts.join(matching.sample_paths(examples, photos), "split", "left")
    return audit.withColumns(
        {
            name: F.expr(f"coalesce({name}, array())")
            for name in ("sample_paths", "sample_exists")
        }
    )


def keep_existing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the examples whose photo exists at the exact recorded path, and write counts per split to `kept_rows`."""
    examples = read_table(spark, data_dir, "split_rows").select(
        "example_id", "split", "true_label", "image_path"
    )
    matched = matching.filter_existing_paths(
        examples, read_table(spark, data_dir, "photo_files")
    )
    write_csv(
        matched.groupBy("split").count(),
        f"{output_folder(spark, 'keep_existing', output_dir)}/kept_rows",
    )
    return matched
