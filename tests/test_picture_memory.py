"""Tests that image processing memory usage stays bounded regardless of the number of images."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose, assert_array_equal

from lesionlake.execution import flat_map_rows
from lesionlake.models.fusion import Model
from lesionlake.operators.images.geometry import Rotate
from lesionlake.operators.images.hair import inpaint
from lesionlake.operators.images.recipes import EVAL_TRANSFORMS
from lesionlake.operators.images.tensors import Embed

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TENSOR_BYTES = 3 * 300 * 300 * 4


def test_arrow_batch_size_is_capped_unless_set_in_session(spark, settings):
    images_df = spark.range(0, 40, 1, 1).selectExpr(
        "binary(repeat(string(id % 10), 1000000)) AS pixels"
    )

    def get_max_batch_size() -> int:
        flat_map_rows(images_df, lambda row: [row], "n INT")
        sizes_df = images_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n BIGINT",
        )
        return max(row.n for row in sizes_df.collect())

    settings({BATCH_BYTES: "64m"})
    assert get_max_batch_size() == 40
    spark.conf.unset(BATCH_BYTES)
    assert get_max_batch_size() <= 4


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def embed_levels(embed: Embed, rows: list[dict]) -> None:
    for level, row in enumerate(rows):
        embed.apply(np.full((3, 300, 300), level, np.float32), row)
    embed.finish()


def test_backbone_embedding_does_not_stack_tensors():
    backbone = Model(
        "backbone", {"patch": (np.ones((2, 300), np.float32), np.zeros(2, np.float32))}
    )
    rows = [{} for _ in range(11)]
    assert (
        measure_peak_bytes(lambda: embed_levels(Embed(backbone.network), rows))
        < 3 * TENSOR_BYTES
    )
    assert [row["embedding"].tolist() for row in rows] == [
        [300 * level] * 2 for level in range(11)
    ]


def test_custom_network_batch_is_not_duplicated_in_memory():
    rows, batch_sizes = [{} for _ in range(11)], []

    def network(tensors):
        batch_sizes.append(len(tensors))
        return tensors[:, :, 0, 0]

    assert (
        measure_peak_bytes(lambda: embed_levels(Embed(lambda: network), rows))
        < 10 * TENSOR_BYTES
    )
    assert batch_sizes == [8, 3]
    assert [row["embedding"].tolist() for row in rows] == [
        [level] * 3 for level in range(11)
    ]


def test_rotating_resized_image_does_not_recompute_source_coordinates():
    image = np.random.default_rng(0).integers(256, size=(3, 300, 300), dtype=np.uint8)
    assert_allclose(
        Rotate(90).apply(image, {})[:, 1:], np.rot90(image, axes=(1, 2))[:, :-1], atol=0
    )
    assert measure_peak_bytes(lambda: Rotate(90).apply(image, {})) < 2 * TENSOR_BYTES


def test_inpainting_computes_gradients_only_near_hair_mask():
    image = np.full((3, 300, 300), 180, np.uint8)
    hair_mask = np.eye(300, dtype=bool)
    assert_array_equal(inpaint(image * ~hair_mask, hair_mask, 3), image)
    assert measure_peak_bytes(lambda: inpaint(image, hair_mask, 3)) < 4 * TENSOR_BYTES


def test_backbone_extracts_patches_one_tensor_at_a_time():
    rng = np.random.default_rng(0)
    weights = rng.standard_normal((16, 300), np.float32)
    biases = rng.standard_normal(16, np.float32)
    tensors = rng.standard_normal((8, 3, 300, 300), np.float32)[..., ::-1]
    tracemalloc.start()
    try:
        feature_maps = Model("backbone", {"patch": (weights, biases)}).feature_maps(
            tensors
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < tensors.nbytes / 2
    assert_allclose(
        feature_maps[5, :, 32],
        np.maximum(weights @ tensors[5, :, 10:20, 20:30].ravel() + biases, 0),
        atol=1e-4,
    )
