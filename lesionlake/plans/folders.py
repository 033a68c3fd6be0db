"""Jobs that process CSV files and photo directories in place, without importing them first.

Ingestion jobs write a table to their output directory, so it can be used as the `data_dir` of downstream jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.columns import CLASS_NAMES
from lesionlake.operators.joins import lookup_join
from lesionlake.operators.matching import (
    MATCH_RULES,
    HIGH_CONFIDENCE_RULES,
    build_name_index,
    filter_image_files,
    repair_paths,
)
from lesionlake.plans.datasets import store_examples
from lesionlake.plans.intake import resolve_exports
from lesionlake.sinks.audit import audit_release, with_checksums
from lesionlake.sinks.csv_files import write_csv
from lesionlake.sinks.loose_files import publish_files, publishable
from lesionlake.sources.folders import fetch_files, list_folder, with_contents
from lesionlake.sources.pictures import decode_pictures
from lesionlake.sources.split_files import SplitExports
from lesionlake.sources.tables import PHOTO_LISTING, read_table
from lesionlake.workspace import materialize, output_folder, write_and_reload

# Image loaders index class folders alphabetically, so each name is prefixed with its label.
CLASS_FOLDERS = [
    f"{label}_{name.replace(' ', '_')}" for label, name in enumerate(CLASS_NAMES)
]


def scan_photo_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    photo_dir: str | None = None,
) -> DataFrame:
    """List and index a directory's images without opening them; `indexed` flags the file each name resolves to.

    If `photo_dir` is omitted, `photo_files` is first published as individual files in a new release under `photos`.
    The full file listing is written to `photo_listing.parquet`, which other jobs accept in place of `photo_files`.
    """
    folder = output_folder(spark, "scan_photo_folder", output_dir)
    if not photo_dir:
        photos = with_contents(read_table(spark, data_dir, "photo_files")).select(
            "file_path", "file_bytes"
        )
        photo_dir = publish_files(publishable(photos), f"{folder}/photos").files_dir
    listing = write_and_reload(
        list_folder(spark, photo_dir), f"{folder}/{PHOTO_LISTING}.parquet"
    )
    name_index = build_name_index(listing).withColumnRenamed(
        "file_path", "indexed_path"
    )
    images = lookup_join(filter_image_files(listing), F.col("name"), name_index, "name")
    return images.selectExpr(
        "file_path",
        "n_bytes",
        "name",
        "stem",
        "n_files",
        "file_path = indexed_path AS indexed",
    )


def export_class_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the examples' photos as `<split>/<class>/<example_id>.<format>`, the layout that image loaders expect.

    File contents are unchanged, and the extension matches the detected format. Files are published atomically as a new
    release under `dataset`. Returns its manifest, with each file's `status` verified by reading it back. Examples with
    no high-confidence photo match or an undecodable photo would break training, so they are listed in `left_out`.
    """
    folder = output_folder(spark, "export_class_folders", output_dir)
    photos = read_table(spark, data_dir, "photo_files")
    example_columns = ("example_id", "split", "true_label")
    split_rows = read_table(spark, data_dir, "split_rows").select(
        *example_columns, "image_path"
    )
    examples = materialize(
        repair_paths(split_rows, photos, rules=HIGH_CONFIDENCE_RULES)
    )

    referenced_photos = fetch_files(
        examples.select("photo_path").distinct(), photos, "photo_path"
    )
    decoded = decode_pictures(
        with_checksums(referenced_photos).withColumn("content", F.col("file_bytes"))
    )
    readable = decoded.filter("readable").selectExpr(
        "photo_path", "file_format", "sha256", "content AS file_bytes"
    )
    class_folder = F.get(F.lit(CLASS_FOLDERS), "true_label")
    target_path = F.format_string(
        "%s/%s/%d.%s", "split", class_folder, "example_id", F.lower("file_format")
    )
    matched = examples.join(readable.hint("merge"), "photo_path")
    files = matched.select(
        *example_columns,
        "photo_path",
        target_path.alias("file_path"),
        "sha256",
        "file_bytes",
    )
    release = publish_files(files, f"{folder}/dataset")

    excluded = examples.join(release.manifest(), "example_id", "left_anti")
    reason_expr = "if(photo_path IS NULL, 'no_photo', 'unreadable') AS reason"
    write_csv(
        excluded.selectExpr(*example_columns, "image_path", reason_expr),
        f"{folder}/left_out",
    )
    return audit_release(release)


def load_split_folder(
    spark: SparkSession,
    csv_dir: str,
    photos: DataFrame,
    output_dir: str | None = None,
    rules: Sequence[str] = tuple(MATCH_RULES),
) -> DataFrame:
    """Load the examples with a match in `photos` from the `<split>_split.csv` files (of any size) in `csv_dir`.

    Rows are filtered, numbered and reported as in `import_split_examples`, and written to `split_rows.parquet`.
    `photos` is a file table or a listing, and `rules` names the matching rules used to repair stale paths.
    """
    folder = output_folder(spark, "load_split_folder", output_dir)
    return store_examples(
        resolve_exports(SplitExports.of_folder(spark, csv_dir), photos, folder, rules),
        folder,
    )
