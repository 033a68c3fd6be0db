"""Tests for caller-provided Spark sessions: shared storage, multiple sessions and threads, and task retries."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from lesionlake.operators.images.frames import Transform
from lesionlake.plans.intake import decode_images
from lesionlake.plans.tensors import augment_light
from lesionlake.workspace import output_folder, shared_folder
from tests.tables import index_by_key


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs://made-up/shared/")
    assert output_folder(session, "job").startswith(
        "hdfs://made-up/shared/lesionlake/job-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://made-up/shared/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session(master, None))


def test_local_mode_creates_default_shared_dir():
    assert Path(shared_folder(make_mock_session("local[2]", None))).is_dir()


def test_decode_images_works_in_new_session_on_another_thread(spark, tiny_dir):
    expected = index_by_key(decode_images(spark, tiny_dir), "file_path")
    with ThreadPoolExecutor(1) as pool:
        new_session_df = pool.submit(
            decode_images, spark.newSession(), tiny_dir
        ).result()
    assert index_by_key(new_session_df, "file_path") == expected


def test_augmentation_is_deterministic_across_task_retries(spark, tiny_dir):
    class FailFirstAttempt(Transform):
        def apply(self, image, row):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a lost executor, made up for the test")
            return image

    retried_df = augment_light(spark, tiny_dir, extra_steps=[FailFirstAttempt()])
    assert index_by_key(retried_df, "example_id") == index_by_key(
        augment_light(spark, tiny_dir), "example_id"
    )
