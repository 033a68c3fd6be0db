"""Transform pipelines for model training and scoring.

The augmentation pipelines produce a tensor. Append `records.TENSOR` to output it as a column, or any other `Record`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.draws import KeyedRandom
from lesionlake.operators.images.color import (
    ColorJitter,
    Clahe,
    RandomGamma,
    RandomGrayscale,
)
from lesionlake.operators.images.frames import (
    SideBranch,
    Transform,
    run_branches,
    run_transforms,
)
from lesionlake.operators.images.geometry import (
    MODEL_INPUT_SIZE,
    Flip,
    RandomRotate,
    RandomShear,
    RandomResizeCrop,
    Resize,
)
from lesionlake.operators.images.hair import RemoveHair
from lesionlake.operators.images.lesion import CROP_PRESETS, FindRegions
from lesionlake.operators.images.networks import ImageNetwork, NetworkLoader
from lesionlake.operators.images.records import FRAME, PIXELS, TENSOR
from lesionlake.operators.images.tensors import Embed, Normalize, RandomErase

N_VIEWS = 8

STANDARD_JITTER = ColorJitter(brightness=0.08, contrast=0.08, saturation=0.05)
LIGHT_AUGMENTATIONS = (
    Flip("hflip", 0.5),
    RandomRotate(5),
    ColorJitter(brightness=0.05, contrast=0.05),
    RandomGamma(),
)
TTA_AUGMENTATIONS = (
    Flip("hflip", 0.5),
    Flip("vflip", 0.3),
    RandomRotate(10),
    ColorJitter(brightness=0.1, contrast=0.1, saturation=0.05),
)

PREPROCESSING_TRANSFORMS = (RemoveHair(), Clahe())

EVAL_TRANSFORMS = (Resize(), Normalize())
LIGHT_TRANSFORMS = (Resize(224), *LIGHT_AUGMENTATIONS, Normalize())
STANDARD_TRANSFORMS = (
    Resize(),
    Flip("hflip", 0.5),
    Flip("vflip", 0.2),
    RandomRotate(10),
    STANDARD_JITTER,
    RandomGrayscale(0.02),
    Normalize(),
)
HEAVY_TRANSFORMS = (
    RandomResizeCrop(),
    Flip("hflip", 0.5),
    Flip("vflip", 0.3),
    RandomRotate(15),
    ColorJitter(brightness=0.2, contrast=0.2, saturation=0.15, hue=0.05),
    RandomGrayscale(0.05),
    RandomShear(),
    Normalize(),
    RandomErase(MODEL_INPUT_SIZE),
)

# No-op parameter values reported for the unaugmented view.
IDENTITY_PARAMS = {
    "hflip": "false",
    "vflip": "false",
    "angle": "0",
    "brightness": "1",
    "contrast": "1",
    "saturation": "1",
    "step_order": "'bcs'",
}


def expand_tta_views(
    frames_df: DataFrame,
    records: Sequence[Transform] = TENSOR,
    n_views: int = N_VIEWS,
    key: str = "example_id",
) -> DataFrame:
    """Build test-time augmentation (TTA) tensors: `view_no` 0 is unaugmented and the rest are randomly augmented."""
    output_steps = (Normalize(), *records)
    views = {
        view_no: (*TTA_AUGMENTATIONS, *output_steps) if view_no else output_steps
        for view_no in range(n_views)
    }
    views_df = run_branches(frames_df, [Resize()], "view_no", views, KeyedRandom(key))
    identity_overrides = {
        name: F.expr(f"if(view_no = 0, {value}, {name})")
        for name, value in IDENTITY_PARAMS.items()
    }
    return views_df.withColumns(identity_overrides) if n_views > 1 else views_df


def build_lesion_views(
    frames_df: DataFrame,
    records: Sequence[Transform] = TENSOR,
    *,
    training: bool = False,
) -> DataFrame:
    """Build a four-channel tensor from each image's equalised lesion crop, and output the crop's `pixels`.

    In training, augmentation runs before edge detection so the edge channel matches the colour channels.
    """
    augmentations = LIGHT_AUGMENTATIONS if training else ()
    preprocessing_steps = (
        FindRegions(),
        CROP_PRESETS["tight"],
        Clahe(),
        Resize(),
        *augmentations,
    )
    return run_transforms(
        frames_df,
        [*preprocessing_steps, PIXELS, Normalize(edge_channel=True), *records],
    )


def compute_branch_embeddings(
    frames_df: DataFrame, loader: NetworkLoader, *, edge_channel: bool = False
) -> DataFrame:
    """Compute the `embedding` of both `build_dual_views` branches, unflipped (`view_no` 0) and flipped (1)."""
    crop = CROP_PRESETS["wide"]
    tensor_steps = (Resize(), Normalize(edge_channel))
    embed = Embed(loader)
    views = {
        "whole 0": (*tensor_steps, embed),
        "whole 1": (*tensor_steps, Flip("hflip"), embed),
        "crop 0": (crop, *tensor_steps, embed),
        "crop 1": (crop, *tensor_steps, Flip("hflip"), embed),
    }
    embeddings_df = run_branches(
        frames_df, [*PREPROCESSING_TRANSFORMS, FindRegions()], "view", views
    )
    return embeddings_df.selectExpr(
        "*", "split(view, ' ')[0] AS branch", "int(split(view, ' ')[1]) AS view_no"
    ).drop("view")


def compute_paired_embeddings(
    frames_df: DataFrame,
    loader: NetworkLoader,
    records: Sequence[Transform] = (),
    *,
    edge_channel: bool = False,
) -> DataFrame:
    """Like `compute_branch_embeddings`, but return one row per frame to avoid a shuffle when pairing the branches.

    `views` is an array of (`view_no`, `whole`, `crop`) structs. Each row also includes the crop's bounding box and
    the outputs of `records` for the preprocessed image.
    """
    network = ImageNetwork.of(loader)

    def build_embedding_steps(branch: str) -> list[Transform]:
        embed_original, embed_flipped = (
            Embed(network, column=f"{branch}_{view_no}") for view_no in (0, 1)
        )
        return [
            Resize(),
            Normalize(edge_channel),
            embed_original,
            Flip("hflip"),
            embed_flipped,
        ]

    steps = [
        *PREPROCESSING_TRANSFORMS,
        *records,
        SideBranch(*build_embedding_steps("whole")),
        FindRegions(),
        CROP_PRESETS["wide"],
        *build_embedding_steps("crop"),
    ]
    views = [
        F.expr(f"struct({n} AS view_no, whole_{n} AS whole, crop_{n} AS crop)")
        for n in (0, 1)
    ]
    return (
        run_transforms(frames_df, steps)
        .withColumn("views", F.array(*views))
        .drop("whole_0", "whole_1", "crop_0", "crop_1")
    )


def build_dual_views(
    frames_df: DataFrame,
    records: Sequence[Transform] = TENSOR,
    *,
    training: bool = False,
) -> DataFrame:
    """Build two four-channel tensors per image (`branch` 'whole' and 'crop'), each with its source frame.

    Hair removal and equalisation run once for both branches. In training, each branch is augmented independently.
    """
    output_steps = (
        *FRAME,
        Resize(),
        *(LIGHT_AUGMENTATIONS if training else ()),
        Normalize(edge_channel=True),
        *records,
    )
    branches = {
        "whole": output_steps,
        "crop": (FindRegions(), CROP_PRESETS["wide"], *output_steps),
    }
    return run_branches(frames_df, PREPROCESSING_TRANSFORMS, "branch", branches).fillna(
        0, ["x", "y"]
    )
