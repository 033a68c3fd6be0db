"""Tests for two-branch scoring of photo files, against reference loops and SQL run on the cleaned photos it returns."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from lesionlake.models.checkpoints import CheckpointError
from lesionlake.plans.shared import Classifiers
from tests.files import encode_png
from tests.photos import frame_rows, make_skin_photo, with_disc
from tests.tables import add_rows, read_table_rows

PHOTO = with_disc(make_skin_photo(70, 170), 30, 35, 16)
PATHS = {1: "d/a.png", 2: "E:\\old\\A.PNG", 3: "cut.png", 4: "d/a.jpg", 5: None}
SPLITS = {1: "train", 2: "val", 3: "test", 4: "train", 5: "train"}
BOX_COLUMNS = ("x", "y", "view_width", "view_height")


@pytest.fixture(scope="module")
def data_dir(spark, tiny_dir, tmp_path_factory):
    examples = [
        {
            "example_id": i,
            "split": SPLITS[i],
            "true_label": i % 2,
            "image_path": path,
            "age": 9.0 * i,
        }
        for i, path in PATHS.items()
    ]
    return add_rows(
        tmp_path_factory.mktemp("photos"),
        split_rows=examples,
        # The truncated file is synthetic test data.
        photo_files=[
            ("d/a.png", encode_png(PHOTO), None),
            ("cut.png", b"\x89PNG", None),
        ],
        photo_frames=frame_rows({1: PHOTO}),
        checkpoint_layers=read_table_rows(tiny_dir, "checkpoint_layers"),
    )


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("out")


def test_rejects_single_branch_model(spark, data_dir, tmp_path):
    with pytest.raises(CheckpointError, match="two-branch"):
        Classifiers.from_table(spark, data_dir, ["late"]).score_cleaned_photos(
            str(tmp_path)
        )
