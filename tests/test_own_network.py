"""Tests for per-worker caching of user-supplied networks and for TTA views in SQL. All photos are synthetic."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pytest import approx
from lesionlake.operators.images.frames import filter_valid_frames, run_transforms
from lesionlake.operators.images.networks import ImageNetwork
from lesionlake.operators.images.recipes import expand_tta_views
from lesionlake.operators.images.records import TENSOR_BYTES, decode_tensor
from lesionlake.operators.images.table_function import (
    register_view_udtf,
    sample_view_params,
)
from lesionlake.operators.images.tensors import Embed
from lesionlake.plans import tensors
from lesionlake.plans.evaluation import evaluate_network
from lesionlake.sources.tables import read_table
from tests.photos import INCOMPLETE_FRAMES, frame_rows
from tests.tables import add_rows, index_by_key
from tests.test_training import auc, make_lesion_photo

PHOTOS = {n: make_lesion_photo(n, n % 2) for n in range(1, 7)}


def load_cell_network():
    """Return a network that max-pools the red channel over a 4x4 grid, producing 16 outputs."""
    return (
        lambda batch: batch[:, 0]
        .reshape(-1, 4, 75, 4, 75)
        .max(axis=(2, 4))
        .reshape(-1, 16)
    )


def with_load_counter(marker_dir: Path, loader):
    def counting_loader():
        (marker_dir / f"{os.getpid()}.{uuid.uuid4().hex}").touch()
        return loader()

    return counting_loader


def loads_per_worker(marker_dir: Path) -> list[int]:
    return list(Counter(path.stem for path in marker_dir.iterdir()).values())


def test_network_is_loaded_once_per_worker_across_tasks_and_jobs(spark, tmp_path):
    network = ImageNetwork(with_load_counter(tmp_path, lambda: lambda batch: batch))
    frames_df = spark.range(0, 100, 1, 100).selectExpr(
        "id AS example_id", "1 AS height", "1 AS width", "X'010203' pixels"
    )
    for _ in range(2):
        assert [
            row.embedding
            for row in run_transforms(frames_df, [Embed(network)]).collect()
        ] == [[1, 2, 3]] * 100
    assert (
        set(loads_per_worker(tmp_path)) == {1} and len(loads_per_worker(tmp_path)) < 100
    )


def test_lateral_query_matches_tta_views_job(spark, tiny_dir):
    lateral_df = tensors.tta_views_lateral(spark, tiny_dir)
    direct_df = tensors.tta_views(spark, tiny_dir)
    assert lateral_df.dtypes == direct_df.dtypes
    assert index_by_key(lateral_df, "example_id", "view_no") == index_by_key(
        direct_df, "example_id", "view_no"
    )


def test_udtf_returns_full_tensors_for_selected_views_of_valid_frames(spark, tmp_path):
    data_dir = add_rows(
        tmp_path, photo_frames=[*frame_rows({1: PHOTOS[1]}), *INCOMPLETE_FRAMES]
    )
    frames_df = read_table(spark, data_dir, "photo_frames")
    register_view_udtf(spark)
    query = "SELECT v.* FROM {frames}, LATERAL photo_views(height, width, pixels, array(draws[0], draws[5])) v"
    actual = index_by_key(
        spark.sql(query, frames=frames_df.withColumn("draws", sample_view_params())),
        "view_no",
    )
    expected = index_by_key(
        expand_tta_views(filter_valid_frames(frames_df), TENSOR_BYTES), "view_no"
    )
    assert actual.keys() == {0, 5}
    for view_no, view in actual.items():
        assert_array_equal(decode_tensor(view), decode_tensor(expected[view_no]))
