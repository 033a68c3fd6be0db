"""Jobs that plan training epochs: sampling, batching and image mixing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from lesionlake.columns import TRAIN_FILTER
from lesionlake.execution import flat_map_rows
from lesionlake.models.recipes import (
    AFFINE_FOCAL,
    FINETUNE,
    LATE_FUSION,
    MIXED_BATCHES,
    Recipe,
)
from lesionlake.operators.features import fit_features
from lesionlake.operators.images.batches import render_batches, with_augmentation_draws
from lesionlake.operators.images.frames import (
    Transform,
    join_frames,
    filter_valid_frames,
)
from lesionlake.operators.images.mixing import (
    Blend,
    PasteBox,
    mix_frames,
    plan_cutmix,
    plan_mixup,
    with_mix_amounts,
)
from lesionlake.operators.images.records import (
    BLOCK_MEANS,
    QUADRANT_MEANS,
    TENSOR,
    TENSOR_BYTES,
    decode_tensor,
)
from lesionlake.operators.sampling import (
    assign_batches,
    resample_epochs,
    pair_within_batches,
    assign_mix_modes,
    shuffle_epochs,
)
from lesionlake.plans.shared import read_train_labels
from lesionlake.sources.tables import read_table
from lesionlake.workspace import materialize, output_folder

_BOX_COLUMNS = ("x1", "y1", "x2", "y2")


def balanced_resample(
    spark: SparkSession, data_dir: str, recipe: Recipe = AFFINE_FOCAL
) -> DataFrame:
    """Sample each epoch with replacement so that both classes are equally likely."""
    samples_df = resample_epochs(
        read_train_labels(spark, data_dir),
        recipe.epochs,
        recipe.balance,
        recipe.draw_percent,
    )
    return samples_df.selectExpr(
        "epoch", "position AS draw_no", "example_id", "true_label"
    )


def shuffle_batches(
    spark: SparkSession, data_dir: str, recipe: Recipe = LATE_FUSION
) -> DataFrame:
    """Shuffle the training examples for each epoch and assign them to batches."""
    shuffled_df = shuffle_epochs(read_train_labels(spark, data_dir), recipe.epochs)
    return assign_batches(shuffled_df, recipe.batch_size).select(
        "epoch", "batch_no", "slot", "batch_size", "example_id"
    )


def epoch_batch_plan(
    spark: SparkSession, data_dir: str, recipe: Recipe = MIXED_BATCHES
) -> DataFrame:
    """Plan all epochs of the main model: partially rebalanced samples with their batches, mix modes and partners."""
    samples_df = resample_epochs(
        read_train_labels(spark, data_dir),
        recipe.epochs,
        recipe.balance,
        recipe.draw_percent,
    )
    paired_df = pair_within_batches(
        assign_batches(samples_df, recipe.batch_size), ["epoch", "batch_no"]
    )
    return assign_mix_modes(paired_df, recipe.mixing).select(
        "epoch",
        "batch_no",
        "slot",
        "example_id",
        "true_label",
        "mix_mode",
        "partner_slot",
        "partner_id",
    )


def export_training_epoch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epoch: int = 6,
    recipe: Recipe = FINETUNE,
) -> DataFrame:
    """Export one epoch of sampled, augmented and mixed images with `features` and `soft_label` for an external trainer.

    Writes Parquet to `batches/epoch=<epoch>` with one row per sample and one row group per batch, in slot order. The
    `tensor` column holds little-endian float32 values laid out according to `shape`. Re-exporting an epoch leaves the
    other epoch partitions unchanged. The fitted feature state is also saved to `features`.

    Returns the samples read back from Parquet, with `quadrant_means` in place of `tensor`.
    """
    if not 1 <= epoch <= recipe.epochs:
        raise ValueError(f"the recipe has epochs 1 to {recipe.epochs}, not {epoch}")
    if not (recipe.augmentation and recipe.mixing) or recipe.balance is None:
        raise ValueError("the recipe must draw, augment and mix photos")
    folder = output_folder(spark, "export_training_epoch", output_dir)
    seed = recipe.seed
    feature_state, split_df = fit_features(
        read_table(spark, data_dir, "split_rows"), recipe.encoding
    )
    feature_state.save(f"{folder}/features")
    frames_df = filter_valid_frames(read_table(spark, data_dir, "photo_frames"))
    train_df = feature_state.with_features(split_df.filter(TRAIN_FILTER)).select(
        "example_id", "true_label", "features"
    )
    train_df = materialize(
        train_df.join(frames_df.select("example_id"), "example_id", "left_semi")
    )

    samples_df = resample_epochs(
        train_df, 1, recipe.balance, recipe.draw_percent, seed, first_epoch=epoch
    )
    paired_df = pair_within_batches(
        assign_batches(samples_df, recipe.batch_size), ["epoch", "batch_no"], seed
    )
    mix_plan_df = with_mix_amounts(
        assign_mix_modes(paired_df, recipe.mixing, seed), recipe.mixing, seed
    )
    augment_plan_df = with_augmentation_draws(mix_plan_df, recipe.augmentation, seed)
    joined_df = join_frames(
        augment_plan_df.join(train_df.drop("true_label"), "example_id"), frames_df
    )
    batches_df = render_batches(
        joined_df,
        train_df.count() // recipe.batch_size,
        recipe.augmentation,
        TENSOR_BYTES,
    ).selectExpr(
        *(
            "batch_no",
            "slot",
            "example_id",
            "true_label",
            "mix_mode",
            "partner_slot",
            "partner_id",
        ),
        *[
            column
            for column in augment_plan_df.columns
            if column not in mix_plan_df.columns
        ],
        *[f"coalesce(box.{coord}, 0) AS {coord}" for coord in _BOX_COLUMNS],
        *(
            "lam",
            "lam * true_label + (1 - lam) * coalesce(partner_label, 0) AS soft_label",
        ),
        *("features", "shape", "tensor"),
    )
    exported_df = _write_batches(
        batches_df, recipe.batch_size, f"{folder}/batches/epoch={epoch}"
    )
    summary_df = flat_map_rows(
        exported_df, _measure, "quadrant_means ARRAY<DOUBLE>", ["tensor"]
    )
    return summary_df.selectExpr(f"{epoch} AS epoch", "*")


def _write_batches(batches_df: DataFrame, batch_size: int, folder: str) -> DataFrame:
    """Write the batches to Parquet and read them back.

    Row groups are split by row count only, and there is no limit on records per file.
    """
    layout_options = {
        "parquet.block.row.count.limit": batch_size,
        "parquet.block.size": 2**30,
        "maxRecordsPerFile": 0,
    }
    page_options = {
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    batches_df.write.options(**layout_options, **page_options).parquet(
        folder, mode="overwrite"
    )
    return batches_df.sparkSession.read.schema(batches_df.schema).parquet(folder)


def _measure(draw: dict) -> Iterator[dict]:
    QUADRANT_MEANS.apply(decode_tensor(draw), stats := {})
    yield stats


def _build_mixed_images(
    spark: SparkSession,
    data_dir: str,
    plan: Callable[[DataFrame], DataFrame],
    mix: Transform,
    with_tensor: bool,
) -> DataFrame:
    """Build a mixing plan for the training examples that have a valid frame, then mix their frames."""
    frames_df = filter_valid_frames(read_table(spark, data_dir, "photo_frames"))
    train_df = read_train_labels(spark, data_dir).join(
        frames_df.select("example_id"), "example_id", "left_semi"
    )
    mixed_df = mix_frames(
        plan(materialize(train_df)),
        frames_df,
        mix,
        [BLOCK_MEANS, *(TENSOR if with_tensor else ())],
    )
    return mixed_df.drop("height", "width")


def cutmix(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Paste a patch from a batch partner into each training image and weight the labels by area.

    The mixed image is summarised as `block_means`; `with_tensor` also includes the full tensor.
    """
    return _build_mixed_images(spark, data_dir, plan_cutmix, PasteBox(), with_tensor)


def mixup(
    spark: SparkSession, data_dir: str, *, with_tensor: bool = False
) -> DataFrame:
    """Blend each training image and its label with those of a batch partner. See `cutmix` for the output format."""
    return _build_mixed_images(spark, data_dir, plan_mixup, Blend(), with_tensor)
