"""Jobs that convert every valid frame into input tensors for image networks.

A tensor is about a megabyte, so these jobs build it within the task and return its shape and summary statistics.
Pass `with_tensor=True` to also return its values in the `tensor` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lesionlake.operators.images import recipes, records
from lesionlake.operators.images.frames import Transform, run_transforms
from lesionlake.operators.images.table_function import (
    register_view_udtf,
    sample_view_params,
)
from lesionlake.operators.images.tensors import Normalize, RandomErase
from lesionlake.plans.shared import read_frames

_VIEW_PARAM_COLUMNS = (
    "hflip",
    "vflip",
    "angle",
    "brightness",
    "contrast",
    "saturation",
    "step_order",
)
_LIGHT_PARAM_COLUMNS = (
    "hflip",
    "angle",
    "brightness",
    "contrast",
    "step_order",
    "gamma",
)
_CROP_COLUMNS = ("fallback", "x", "y", "crop_width", "crop_height")

_LATERAL_VIEWS = """
    SELECT example_id, view_no, shape, hflip, vflip, angle, brightness, contrast, saturation, step_order, quadrant_means
    FROM {frames}, LATERAL measured_views(height, width, pixels, draws)
"""


def _recorded(with_tensor: bool, *stat_steps: Transform) -> list[Transform]:
    return [*(records.TENSOR if with_tensor else [records.SHAPE]), *stat_steps]


def _select_output_columns(tensors: DataFrame, *columns: str) -> DataFrame:
    return tensors.selectExpr(
        "example_id", *columns, *{"tensor"}.intersection(tensors.columns)
    )


def image_normalize(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Convert each photo, without resizing, to a channel-first tensor normalised for pretrained networks."""
    steps = [
        Normalize(),
        *_recorded(with_tensor, *records.MIN_MAX, records.LAYOUT_CHECKSUM),
    ]
    return _select_output_columns(
        run_transforms(read_frames(spark, data_dir), steps),
        "shape",
        "min_value",
        "max_value",
        "layout_check",
    )


def image_edge_channel(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Convert each photo, without resizing, to a tensor with three normalised colour channels and an edge channel."""
    steps = [
        Normalize(edge_channel=True),
        *_recorded(with_tensor, records.EDGE_SHARE, records.LAYOUT_CHECKSUM),
    ]
    return _select_output_columns(
        run_transforms(read_frames(spark, data_dir), steps),
        "shape",
        "edge_share",
        "layout_check",
    )


def image_erase(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Convert each photo to a normalised tensor and apply random erasing with probability 0.25."""
    steps = [Normalize(), RandomErase(), *_recorded(with_tensor, records.CHANNEL_MEANS)]
    erased = run_transforms(read_frames(spark, data_dir), steps)
    return _select_output_columns(
        erased,
        "shape",
        "erased_box IS NOT NULL AS erased",
        "erased_box.*",
        "channel_means",
    )


def evaluation_tensors(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Build validation and test tensors by resizing and normalising, without augmentation."""
    steps = [*recipes.EVAL_TRANSFORMS, *_recorded(with_tensor, records.QUADRANT_MEANS)]
    return _select_output_columns(
        run_transforms(read_frames(spark, data_dir), steps), "shape", "quadrant_means"
    )


def augment_light(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_steps: Sequence[Transform] = (),
    with_tensor: bool = False,
) -> DataFrame:
    """Build small training tensors with mild flips, rotation, lighting and gamma; `extra_steps` precede normalisation."""
    *augmentations, normalize = recipes.LIGHT_TRANSFORMS
    steps = [
        *augmentations,
        *extra_steps,
        normalize,
        *_recorded(with_tensor, records.QUADRANT_MEANS),
    ]
    return _select_output_columns(
        run_transforms(read_frames(spark, data_dir), steps),
        "shape",
        *_LIGHT_PARAM_COLUMNS,
        "quadrant_means",
    )


def augment_standard(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Build the main model's training tensors with flips, rotation, colour jitter and random grayscale."""
    steps = [
        *recipes.STANDARD_TRANSFORMS,
        *_recorded(with_tensor, records.QUADRANT_MEANS),
    ]
    return _select_output_columns(
        run_transforms(read_frames(spark, data_dir), steps),
        "shape",
        *_VIEW_PARAM_COLUMNS,
        "grayed",
        "quadrant_means",
    )


def augment_heavy(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Apply heavy augmentation, adding random crop, hue jitter, shear and erasing, and report all sampled parameters."""
    steps = [*recipes.HEAVY_TRANSFORMS, *_recorded(with_tensor, records.QUADRANT_MEANS)]
    param_columns = (
        "window_x",
        "window_y",
        *_VIEW_PARAM_COLUMNS,
        "hue",
        "grayed",
        "shear_angle",
    )
    erase_columns = ("erased_box IS NOT NULL AS erased", "erased_box.*")
    return _select_output_columns(
        run_transforms(read_frames(spark, data_dir), steps),
        "shape",
        *param_columns,
        *erase_columns,
        "quadrant_means",
    )


def tta_views(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Build one unaugmented and seven random views per photo, whose scores are averaged for test-time augmentation."""
    views = recipes.expand_tta_views(
        read_frames(spark, data_dir), _recorded(with_tensor, records.QUADRANT_MEANS)
    )
    return _select_output_columns(
        views, "view_no", "shape", *_VIEW_PARAM_COLUMNS, "quadrant_means"
    )


def tta_views_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same result as `tta_views` in SQL, expanding each photo with a lateral join to a UDTF."""
    register_view_udtf(spark, "measured_views", [records.SHAPE, records.QUADRANT_MEANS])
    return spark.sql(
        _LATERAL_VIEWS,
        frames=read_frames(spark, data_dir).withColumn("draws", sample_view_params()),
    )


def lesion_crop_tensors(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Build lesion-centred tensors by cropping, equalising and resizing each photo and adding an edge channel."""
    crops = recipes.build_lesion_views(
        read_frames(spark, data_dir), _recorded(with_tensor, records.EDGE_SHARE)
    )
    return _select_output_columns(
        crops, *_CROP_COLUMNS, "pixels", "shape", "edge_share"
    )


def augment_lesion_crops(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Build the training variant of `lesion_crop_tensors`, with light augmentation before edge detection."""
    output_steps = _recorded(with_tensor, records.CHANNEL_MEANS)
    crops = recipes.build_lesion_views(
        read_frames(spark, data_dir), output_steps, training=True
    )
    return _select_output_columns(
        crops, *_CROP_COLUMNS, *_LIGHT_PARAM_COLUMNS, "shape", "channel_means"
    )


def dual_view_tensors(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Build two tensors per photo, the whole image and the lesion crop, after hair removal and equalisation."""
    views = recipes.build_dual_views(
        read_frames(spark, data_dir), _recorded(with_tensor, records.CHANNEL_MEANS)
    )
    bbox_columns = ("x", "y", "width AS view_width", "height AS view_height")
    return _select_output_columns(
        views,
        "branch",
        "filled_pixels",
        *bbox_columns,
        "pixels",
        "shape",
        "channel_means",
    )


def augment_dual_views(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Build the training variant of `dual_view_tensors`, augmenting the two views independently."""
    output_steps = _recorded(with_tensor, records.CHANNEL_MEANS)
    views = recipes.build_dual_views(
        read_frames(spark, data_dir), output_steps, training=True
    )
    return _select_output_columns(
        views, "branch", *_LIGHT_PARAM_COLUMNS, "shape", "channel_means"
    )
