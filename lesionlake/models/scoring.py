"""Batch inference on DataFrames of image views.

A view is a row with `view_no`, the `whole` embedding, the `crop` embedding for models that need it, and the
example's `metadata` as produced by `FeatureState.with_model_inputs`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import repartition_by_keys
from lesionlake.functions.numbers import NEUTRAL_SCORE, sigmoid
from lesionlake.models.checkpoints import broadcast_model
from lesionlake.models.fusion import ARCHITECTURES, Model
from lesionlake.models.layers import SparseBatch, ForwardContext
from lesionlake.operators.images.networks import ImageNetwork
from lesionlake.operators.images.recipes import (
    expand_tta_views,
    compute_paired_embeddings,
)
from lesionlake.operators.images.tensors import Embed
from lesionlake.operators.pooling import pivot_branch_embeddings
from lesionlake.sources.folders import fetch_files
from lesionlake.sources.pictures import decode_pictures
from lesionlake.workspace import ship_package

# Rows per matrix multiplication: large enough to amortise call overhead, small enough to keep activations in cache.
_CHUNK_ROWS = 128


def build_example_views(
    examples_df: DataFrame,
    feature_maps_df: DataFrame,
    model_kinds: Iterable[str],
    n_channels: int,
) -> DataFrame:
    """Build each example's views from stored feature maps. An example with no feature maps gets one null view."""
    with_crop = any(ARCHITECTURES[kind].with_crop for kind in model_kinds)
    views_df = pivot_branch_embeddings(
        feature_maps_df, ("whole", "crop") if with_crop else ("whole",), n_channels
    )
    return repartition_by_keys(examples_df, "example_id").join(
        views_df.hint("merge"), "example_id", "left"
    )


def decode_photos(examples_df: DataFrame, photos_df: DataFrame) -> DataFrame:
    """Decode one image frame per distinct `image_path` in the examples, with a `readable` flag."""
    return decode_pictures(
        fetch_files(examples_df.select("image_path").distinct(), photos_df)
    )


def build_photo_views(
    examples_df: DataFrame,
    photos_df: DataFrame,
    network: ImageNetwork,
    n_views: int,
    with_crop: bool = False,
) -> DataFrame:
    """Build views from the photo at each example's `image_path`, with a `readable` flag.

    Unreadable photos produce null views. Each photo is decoded and embedded once, even if several examples share it.
    `with_crop` applies hair removal and embeds both the whole photo and the lesion crop, unaugmented and mirrored.
    """
    frames_df = decode_photos(examples_df, photos_df)
    if with_crop:
        paired_df = compute_paired_embeddings(
            frames_df, network, edge_channel=network.takes_edges
        )
        embeddings_df = paired_df.selectExpr(
            "image_path", "readable", f"inline(slice(views, 1, {n_views}))"
        )
    else:
        views_df = expand_tta_views(frames_df, [Embed(network)], n_views, "image_path")
        embeddings_df = views_df.selectExpr(
            "image_path", "readable", "view_no", "embedding AS whole"
        )
    return examples_df.join(embeddings_df.hint("merge"), "image_path")


def image_input(model_kind: str) -> Column:
    """Return the input embedding for `model_kind`, or null for views that the model cannot use.

    Only the unaugmented and mirrored views apply the same transform to both branches, so only those are paired.
    """
    paired_expr = "if(view_no IN (0, 1), concat(whole, crop), NULL)"
    return F.expr(paired_expr if ARCHITECTURES[model_kind].with_crop else "whole")


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length, non-null lists to a NumPy matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), len(list_array[0]))


def gather_metadata(metadata: pa.StructArray) -> SparseBatch:
    """Convert a metadata batch to a `SparseBatch`, omitting unused one-hot inputs so cardinality does not affect its size."""
    values = to_matrix(metadata.field("values"))
    one_hot_indices = metadata.field("ones")
    active_indices, column_indices = np.unique(
        one_hot_indices.flatten().to_numpy(), return_inverse=True
    )
    one_hot = np.zeros((len(metadata), len(active_indices)), np.float32)
    one_hot[pc.list_parent_indices(one_hot_indices).to_numpy(), column_indices] = 1
    return SparseBatch(
        np.hstack([values, one_hot]),
        np.concatenate([np.arange(values.shape[1]), active_indices]),
    )


def _margin(spark: SparkSession, model: Model) -> Column:
    model_broadcast = broadcast_model(spark, model, np.float64)
    architecture = model.architecture
    embedding_dim = model.n_channels * (1 + architecture.with_crop)

    @F.arrow_udf("double")
    def classifier_margin(image: pa.Array, metadata: pa.Array) -> pa.Array:
        context = ForwardContext(model_broadcast.value.weights)
        valid_mask = image.is_valid()
        image = image.filter(valid_mask)
        metadata = metadata.filter(valid_mask)
        margins = [np.empty(0)]
        if len(image) and len(image[0]) != embedding_dim:
            raise ValueError(
                f"the model takes embeddings of {embedding_dim} values, not {len(image[0])}"
            )
        for start in range(0, len(image), _CHUNK_ROWS):
            metadata_batch = gather_metadata(metadata.slice(start, _CHUNK_ROWS))
            margins.append(
                architecture.margins(
                    to_matrix(image.slice(start, _CHUNK_ROWS)), metadata_batch, context
                )[0]
            )
        return pc.replace_with_mask(
            pa.nulls(len(valid_mask), pa.float64()),
            valid_mask,
            pa.array(np.concatenate(margins)),
        )

    return classifier_margin(image_input(model.kind), "metadata")


def score_views(views_df: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Return one row per view and `checkpoint_id` with `margin` and `probability`, both null for unusable views.

    The views are serialised to the Python workers once, regardless of the number of models.
    """
    spark = views_df.sparkSession
    ship_package(spark)
    map_entries = [
        column
        for checkpoint_id, model in models.items()
        for column in (F.lit(checkpoint_id), _margin(spark, model))
    ]
    margins = F.create_map(*map_entries).cast("map<bigint, double>")
    return (
        views_df.select("*", F.explode(margins).alias("checkpoint_id", "margin"))
        .withColumn("probability", sigmoid(F.col("margin")))
        .drop("whole", "crop", "metadata")
    )


def aggregate_view_scores(
    scored_views_df: DataFrame, example_cols: Sequence[str] = ("example_id",)
) -> DataFrame:
    """Aggregate view scores per checkpoint and example.

    `n_views` counts the scored views, `single_score` is the unaugmented view's score and `tta_score` is the mean.
    Missing scores default to the neutral score. `example_cols` may include descriptive columns as well as the key.
    """
    return scored_views_df.groupBy("checkpoint_id", *example_cols).agg(
        F.expr("int(count(probability)) AS n_views"),
        F.expr(
            f"coalesce(max(if(view_no = 0, probability, NULL)), {NEUTRAL_SCORE}) AS single_score"
        ),
        F.expr(f"coalesce(avg(probability), {NEUTRAL_SCORE}) AS tta_score"),
        F.expr("coalesce(max(if(view_no = 0, margin, NULL)), 0) AS single_margin"),
    )
