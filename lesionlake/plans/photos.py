"""Image processing jobs that run on every complete frame: geometry, colour, lesion masks, edges and hair removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.operators.images.color import Clahe, Grayscale, RandomGamma
from lesionlake.operators.images.edges import CannyEdges
from lesionlake.operators.images.filters import GaussianBlur
from lesionlake.operators.images.frames import SideBranch, run_branches, run_transforms
from lesionlake.operators.images.geometry import (
    Flip,
    RandomShear,
    RandomResizeCrop,
    Resize,
    Rotate,
)
from lesionlake.operators.images.hair import Blackhat, HairMask, RemoveHair
from lesionlake.operators.images.lesion import (
    CLEAN_MASK_TRANSFORMS,
    CROP_PRESETS,
    RAW_MASK_TRANSFORMS,
    REGIONS,
    MorphologicalClose,
    FindRegions,
    MorphologicalOpen,
)
from lesionlake.operators.images.recipes import STANDARD_JITTER
from lesionlake.operators.images.records import (
    FRAME,
    MEAN_VALUE,
    PIXELS,
    record_mask_count,
    record_pixels,
)
from lesionlake.operators.images.variants import render_variants
from lesionlake.plans.shared import read_frames
from lesionlake.sinks.csv_files import write_csv
from lesionlake.sinks.loose_files import publish_files
from lesionlake.sinks.png_files import EncodePng
from lesionlake.workspace import output_folder


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each photo to the model's input size using bilinear interpolation with antialiasing."""
    return run_transforms(read_frames(spark, data_dir), [Resize(), *FRAME, MEAN_VALUE])


def image_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a horizontal and a vertical flip of each photo."""
    return run_transforms(
        read_frames(spark, data_dir),
        [
            SideBranch(Flip(direction), record_pixels(direction))
            for direction in ("hflip", "vflip")
        ],
    )


def image_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate each photo by 10 degrees, using reflection padding to avoid black corners."""
    return run_transforms(read_frames(spark, data_dir), [Rotate(), PIXELS, MEAN_VALUE])


def image_random_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each photo to slightly above the model's input size, then randomly crop it to the input size."""
    crops = run_transforms(read_frames(spark, data_dir), [RandomResizeCrop(), *FRAME])
    return crops.selectExpr(
        "example_id", "height", "width", "window_x AS x", "window_y AS y", "pixels"
    )


def image_shear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shear each photo horizontally by a random angle of up to 10 degrees."""
    return run_transforms(
        read_frames(spark, data_dir), [RandomShear(), PIXELS]
    ).withColumnRenamed("shear_angle", "angle")


def image_color_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jitter each photo's brightness, contrast and saturation, and record the sampled parameters."""
    return run_transforms(read_frames(spark, data_dir), [STANDARD_JITTER, PIXELS])


def image_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a small random gamma correction to some photos and return the rest unchanged."""
    return run_transforms(read_frames(spark, data_dir), [RandomGamma(), PIXELS])


def image_clahe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each photo's lighting with contrast-limited adaptive histogram equalisation (CLAHE)."""
    return run_transforms(read_frames(spark, data_dir), [Clahe(), PIXELS, MEAN_VALUE])


def image_gray_blur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each photo in grayscale, along with its 3x3 and 5x5 Gaussian blurs."""
    blurs = [
        SideBranch(GaussianBlur(size), record_pixels(f"blur{size}")) for size in (3, 5)
    ]
    return run_transforms(
        read_frames(spark, data_dir), [Grayscale(), record_pixels("gray"), *blurs]
    )


def image_otsu_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each photo's dark regions from the skin using Otsu thresholding."""
    return run_transforms(
        read_frames(spark, data_dir),
        [*RAW_MASK_TRANSFORMS, record_pixels("mask"), record_mask_count("mask_pixels")],
    )


def image_mask_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoise each lesion mask by morphological opening (`opened`), then fill small holes by closing (`closed`)."""
    opening = (
        MorphologicalOpen(),
        record_pixels("opened"),
        record_mask_count("opened_pixels"),
    )
    closing = (
        MorphologicalClose(),
        record_pixels("closed"),
        record_mask_count("closed_pixels"),
    )
    masks = run_transforms(
        read_frames(spark, data_dir), [*RAW_MASK_TRANSFORMS, *opening, *closing]
    )
    return masks.select(
        "example_id",
        "height",
        "width",
        "opened",
        "closed",
        "opened_pixels",
        "closed_pixels",
    )


def image_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outer region of each cleaned lesion mask, with its area and bounding box."""
    return (
        run_transforms(read_frames(spark, data_dir), [*CLEAN_MASK_TRANSFORMS, REGIONS])
        .select("example_id", F.posexplode("regions").alias("place", "region"))
        .selectExpr("example_id", "place + 1 AS region_no", "region.*")
    )


def image_auto_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each photo to its lesion with each preset, falling back to the full image if no lesion is detected."""
    presets = {name: (crop, PIXELS) for name, crop in CROP_PRESETS.items()}
    return run_branches(
        read_frames(spark, data_dir), [FindRegions()], "preset", presets
    ).drop("height", "width")


def image_auto_canny(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Canny edge detection on each photo, with thresholds derived from its median intensity."""
    transforms = [
        CannyEdges(),
        record_pixels("edges"),
        record_mask_count("edge_pixels"),
    ]
    return run_transforms(read_frames(spark, data_dir), transforms).drop(
        "height", "width"
    )


def image_hair_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a mask of the thin dark hairs in each photo and the fraction of pixels it covers."""
    transforms = [
        Blackhat(),
        record_pixels("blackhat"),
        HairMask(),
        record_pixels("mask"),
        record_mask_count("covered"),
    ]
    masks = run_transforms(read_frames(spark, data_dir), transforms)
    return masks.withColumn("coverage", F.expr("covered / (height * width)")).drop(
        "covered"
    )


def image_remove_hair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hair from each photo by inpainting from the surrounding skin."""
    return run_transforms(read_frames(spark, data_dir), [RemoveHair(), PIXELS])


def image_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 17 variants of each photo as `<method>/<example_id>.png` and return the release manifest.

    The images are published together as a new release under `pictures`, replacing the previous release.
    The number of files per method is written to `file_counts`.
    """
    folder = output_folder(spark, "image_variants", output_dir)
    stat_cols = ("height", "width", "mean_value")
    path_expr = "format_string('%s/%d.png', method, example_id) AS file_path"
    variants = render_variants(read_frames(spark, data_dir), [EncodePng()])
    files = variants.selectExpr(
        "example_id", "method", "partner_id", *stat_cols, path_expr, "file_bytes"
    )
    manifest = publish_files(files, f"{folder}/pictures").manifest()
    write_csv(manifest.groupBy("method").count(), f"{folder}/file_counts")
    return manifest.selectExpr(
        "example_id", "method", "partner_id", "file_path AS file_name", *stat_cols
    )
