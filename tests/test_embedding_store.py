"""Tests for keeping embeddings in sync with a photo folder. The photos and their changes are synthetic."""

from __future__ import annotations

import os

from numpy.testing import assert_allclose

from lesionlake.models.checkpoints import load_first_backbone
from lesionlake.models.stages import PhotoEmbedder
from lesionlake.plans.portable import refresh_photo_embeddings
from lesionlake.sinks.embeddings import EmbeddingStore
from lesionlake.sources.tables import read_table
from tests import slow_pictures as slow
from tests.files import encode_bmp
from tests.tables import add_rows, index_by_key, read_table_rows
from tests.test_training import make_lesion_photo

LOADER = "tests.test_portable_uses:load_mean_colour"
PHOTOS = [make_lesion_photo(seed, seed % 2) for seed in range(3)]


def test_weight_change_invalidates_all_file_table_embeddings(spark, tiny_dir, tmp_path):
    files = [("a.bmp", encode_bmp(PHOTOS[0]), None), ("null.jpg", None, None)]
    data_dir = add_rows(
        tmp_path,
        photo_files=files,
        checkpoint_layers=read_table_rows(tiny_dir, "checkpoint_layers"),
    )
    rows = index_by_key(
        refresh_photo_embeddings(spark, data_dir, f"{tmp_path}/out"), "file_path"
    )
    backbone = load_first_backbone(read_table(spark, data_dir, "checkpoint_layers"))
    expected = backbone.feature_maps(slow.to_tensor(slow.resize(PHOTOS[0]))[None])[
        0
    ].mean(axis=1)
    assert_allclose(rows["a.bmp"]["embedding"], expected, atol=1e-3)

    store = EmbeddingStore(spark, f"{tmp_path}/out/embeddings")
    photos_df = read_table(spark, data_dir, "photo_files")
    assert dict(
        store.changes(photos_df, PhotoEmbedder(backbone)).collect()
    ) == dict.fromkeys(rows, "unchanged")
    for _, biases in backbone.weights.values():
        biases += 1
    assert dict(
        store.changes(photos_df, PhotoEmbedder(backbone)).collect()
    ) == dict.fromkeys(rows, "changed")
