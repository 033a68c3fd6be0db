"""Global average pooling of stored image feature maps into embeddings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_CHANNELS = 16
FEATURE_MAP_KEY = ("example_id", "branch", "view_no")


def pool_feature_maps(
    feature_maps_df: DataFrame, n_channels: int = N_CHANNELS
) -> DataFrame:
    """Replace `activations` with `n_positions` and `embedding`, the per-channel means. Both are null for invalid maps.

    A feature map is valid if its length is a positive multiple of `n_channels` and all its values are finite. A
    null, NaN or infinite value propagates to its channel's mean, so only the means need checking.
    """
    n_positions_sql = f"if(size(activations) % {n_channels} = 0, nullif(int(size(activations) / {n_channels}), 0), NULL)"
    # Fetch values by index because `slice` copies the whole feature map on every call.
    mean_sql = "aggregate(positions, 0D, (total, position) -> total + get(activations, start + position)) / n"
    passthrough_cols = [
        column for column in feature_maps_df.columns if column != "activations"
    ]
    return feature_maps_df.selectExpr(
        *passthrough_cols,
        f"{n_positions_sql} AS n",
        "sequence(0, n - 1) AS positions",
        f"transform(sequence(0, size(activations) - n, size(positions)), start -> {mean_sql}) AS means",
        "abs(aggregate(means, 0D, (total, mean) -> total + mean)) < double('inf') AS sound",
    ).selectExpr(
        *passthrough_cols,
        "if(sound, n, NULL) AS n_positions",
        "if(sound, means, NULL) AS embedding",
    )


def compute_distinct_embeddings(
    feature_maps_df: DataFrame, n_channels: int = N_CHANNELS
) -> DataFrame:
    """Pool and deduplicate feature maps, adding the validity flag `sound`.

    Pooling runs first so that the shuffle moves embeddings instead of full feature maps.
    """
    return (
        pool_feature_maps(feature_maps_df, n_channels)
        .dropDuplicates(list(FEATURE_MAP_KEY))
        .withColumn("sound", F.isnotnull("embedding"))
    )


def pivot_branch_embeddings(
    feature_maps_df: DataFrame,
    branches: Sequence[str] = ("whole",),
    n_channels: int = N_CHANNELS,
) -> DataFrame:
    """Pivot to one row per example and view, with an embedding column per branch (null if missing or invalid)."""
    pooled_df = pool_feature_maps(
        feature_maps_df.filter(F.col("branch").isin(*branches)), n_channels
    )
    embedding_cols = [
        F.expr(f"first(embedding) FILTER (WHERE branch = '{branch}') AS {branch}")
        for branch in branches
    ]
    return pooled_df.groupBy("example_id", "view_no").agg(*embedding_cols)
