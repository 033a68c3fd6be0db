"""Read and write models as one row per layer, using the `checkpoint_layers` schema."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import collect_summary, create_local_dataframe
from lesionlake.models.fusion import ARCHITECTURES, BACKBONE_KIND, BACKBONE_LAYER, Model
from lesionlake.sources.tables import SCHEMAS

# Every scoring task gets a copy of its models, so their size is checked before they are collected.
MAX_WEIGHTS = 50_000_000


class CheckpointError(ValueError):
    """Raised when a checkpoint is missing or its layers are incompatible with its kind or inputs."""


def select_checkpoints(
    layers: DataFrame, checkpoint_ids: Sequence[int], kinds: Sequence[str]
) -> DataFrame:
    """Return the layers of the given checkpoints, each of which must exist and have one of the given `kinds`."""
    selected = layers.filter(
        F.col("checkpoint_id").isin(*checkpoint_ids) & F.col("kind").isin(*kinds)
    )
    found_ids = {
        row.checkpoint_id
        for row in collect_summary(selected.select("checkpoint_id").distinct())
    }
    if missing := sorted(set(checkpoint_ids) - found_ids):
        raise CheckpointError(f"no checkpoints {missing} of the kinds {list(kinds)}")
    return selected


def load_models(layers: DataFrame, kinds: Sequence[str]) -> dict[int, Model]:
    """Load the models of the given kinds, keyed by checkpoint id in ascending order."""
    selected = layers.filter(F.col("kind").isin(*kinds))
    n_weights = (
        selected.agg(F.expr("sum(size(weights) + size(biases))")).first()[0] or 0
    )
    if n_weights > MAX_WEIGHTS:
        raise CheckpointError(
            f"{n_weights} weights are too many to send to every task; select fewer checkpoints"
        )
    models: dict[int, Model] = {}
    for row in sorted(
        selected.collect(), key=lambda row: (row.checkpoint_id, row.layer)
    ):
        matrix = np.array(row.weights, np.float32)
        biases = np.array(row.biases, np.float32)
        sizes_match = (matrix.size, biases.size) == (row.n_out * row.n_in, row.n_out)
        if not (
            sizes_match and np.isfinite(matrix).all() and np.isfinite(biases).all()
        ):
            raise CheckpointError(
                f"checkpoint {row.checkpoint_id}: layer {row.layer} is not whole and finite"
            )
        model = models.setdefault(row.checkpoint_id, Model(row.kind, {}))
        model.weights[row.layer] = (matrix.reshape(row.n_out, row.n_in), biases)
    return models


def broadcast_model(
    spark: SparkSession, model: Model, dtype: type = np.float32
) -> Broadcast[Model]:
    """Broadcast a model to the executors with its weights cast to `dtype`."""
    n_weights = sum(param.size for params in model.weights.values() for param in params)
    if n_weights > MAX_WEIGHTS:
        raise CheckpointError(
            f"{n_weights} weights are too many to send to every task; use fewer or narrower inputs"
        )
    weights = {
        name: tuple(param.astype(dtype) for param in params)
        for name, params in model.weights.items()
    }
    return spark.sparkContext.broadcast(Model(model.kind, weights))


def load_backbones(layers: DataFrame) -> dict[int, Model]:
    backbones = load_models(layers, [BACKBONE_KIND])
    for checkpoint_id, backbone in backbones.items():
        n_in = (
            backbone.weights[BACKBONE_LAYER][0].shape[1]
            if BACKBONE_LAYER in backbone.weights
            else 0
        )
        if not n_in or 3 * math.isqrt(n_in // 3) ** 2 != n_in:
            raise CheckpointError(
                f"checkpoint {checkpoint_id} has no layer {BACKBONE_LAYER} over square RGB patches"
            )
    return backbones


def load_first_backbone(layers: DataFrame) -> Model:
    """Load the backbone with the lowest checkpoint id."""
    for backbone in load_backbones(layers).values():
        return backbone
    raise CheckpointError("there is no backbone checkpoint")


def validate_layers(
    models: Mapping[int, Model], n_channels: int, n_metadata: int
) -> None:
    """Check that each classifier has exactly the layers of its kind, with shapes matching each other and the inputs."""
    for checkpoint_id, model in models.items():
        if model.kind not in ARCHITECTURES:
            raise CheckpointError(
                f"checkpoint {checkpoint_id} is of kind {model.kind}, which is no classifier"
            )
        actual = {
            name: matrix.shape
            for name, (matrix, _) in model.weights.items()
            if name != BACKBONE_LAYER
        }
        n_image = n_channels * (1 + model.architecture.with_crop)
        expected = model.architecture.shapes(
            n_image, n_metadata, {name: shape[0] for name, shape in actual.items()}
        )
        if mismatched := sorted(
            name
            for name in actual.keys() | expected.keys()
            if actual.get(name) != expected.get(name)
        ):
            raise CheckpointError(
                f"checkpoint {checkpoint_id}: layers {mismatched} do not fit kind {model.kind}"
            )


def save_model(
    spark: SparkSession, model: Model, path: str, **extra_columns: float
) -> None:
    """Overwrite the checkpoint at `path`. `extra_columns`, such as the epoch and threshold, are added to every row."""
    rows = [
        (0, model.kind, name, *matrix.shape, matrix.ravel(), biases)
        for name, (matrix, biases) in model.weights.items()
    ]
    layers = create_local_dataframe(spark, rows, SCHEMAS["checkpoint_layers"]).coalesce(
        1
    )
    layers.withColumns(
        {name: F.lit(value) for name, value in extra_columns.items()}
    ).write.parquet(path, mode="overwrite")


def restore_model(spark: SparkSession, path: str) -> tuple[Model, dict[str, float]]:
    """Load the model and extra column values written by `save_model`."""
    layers = spark.read.parquet(path)
    extra_columns = (
        layers.drop("checkpoint_id", "layer", "n_out", "n_in", "weights", "biases")
        .first()
        .asDict()
    )
    return load_models(layers, [extra_columns.pop("kind")])[0], extra_columns
