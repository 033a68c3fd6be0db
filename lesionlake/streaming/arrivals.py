"""Streaming ingestion of sheet rows, photo files and frames. See `StreamRun` for `output_dir` and `interval`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import bucketed, cached
from lesionlake.operators.images.frames import IS_VALID_FRAME, run_transforms
from lesionlake.operators.images.lesion import CROP_PRESETS, FindRegions
from lesionlake.operators.images.records import FRAME
from lesionlake.operators.matching import (
    prune_search_index,
    filter_image_files,
    build_search_index,
    validate_records,
)
from lesionlake.sinks.tables import AppendOnlyTable
from lesionlake.sources.tables import SCHEMAS, read_table, stream_table
from lesionlake.streaming.runner import StreamRun
from lesionlake.workspace import output_folder


def stream_record_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean incoming sheet rows and match them against the photos that exist when the run starts.

    Valid rows are appended to `accepted` and the rest to `rejected`, with the rejection reason as their status.
    Each micro-batch looks up its entries in the bucketed index without shuffling the index, and is then matched as a
    batch job so that adaptive query execution can handle skewed file names.
    """
    run = StreamRun(output_folder(spark, "stream_record_intake", output_dir), interval)
    records = stream_table(spark, data_dir, "lesion_records")
    schema = f"{SCHEMAS['lesion_records']}, label INT, status STRING, image_path STRING"
    accepted, rejected = (
        AppendOnlyTable(spark, f"{run.folder}/{name}", schema)
        for name in ("accepted", "rejected")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(prune_search_index(batch, index)) as entries, cached(
            validate_records(batch, entries)
        ) as validated:
            accepted.append(validated.filter("status = 'accepted'"), batch_id)
            rejected.append(validated.filter("status != 'accepted'"), batch_id)

    with bucketed(
        build_search_index(read_table(spark, data_dir, "photo_files")), "relative_path"
    ) as index:
        run.for_each_batch(records, process_batch)
    return (
        accepted.read()
        .union(rejected.read())
        .select("row_id", "status", "label", "image_path")
    )


def stream_photo_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain an `index` of the most recently modified file for each photo name, regardless of arrival order."""
    run = StreamRun(output_folder(spark, "stream_photo_index", output_dir), interval)
    index = (
        filter_image_files(stream_table(spark, data_dir, "photo_files"))
        .groupBy("name")
        .agg(
            F.expr(
                "min(struct(-unix_micros(modified_at), file_path)).file_path AS file_path"
            ),
            F.expr("max(modified_at) AS modified_at"),
            F.expr("count(*) AS n_files"),
        )
    )
    return run.upsert(index, "index", ["name"])


def stream_image_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Crop incoming frames to the lesion once and append them to `crops`, which later epochs can read as frames.

    Incomplete frames are kept and flagged with `complete` set to false.
    """
    run = StreamRun(output_folder(spark, "stream_image_prepare", output_dir), interval)
    frames = stream_table(spark, data_dir, "photo_frames").withColumns(
        {
            "complete": F.expr(f"({IS_VALID_FRAME}) IS TRUE"),
            "pixels": F.expr(f"if({IS_VALID_FRAME}, pixels, NULL)"),
        }
    )
    crop = CROP_PRESETS["tight"]
    crops = run.append(run_transforms(frames, [FindRegions(), crop, *FRAME]), "crops")
    return crops.selectExpr(
        "example_id", "complete", *crop.columns, "sha2(pixels, 256) AS crop_sha256"
    )
