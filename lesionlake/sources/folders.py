"""Expose folders as file tables without copying the files.

A folder listing can be used in place of a table such as `photo_files`. It has a `folder` URI instead of `file_bytes`,
so contents are loaded lazily and only for the files that a job needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import (
    flat_map_rows,
    repartition_by_keys,
    get_target_parallelism,
)
from lesionlake.operators.images.frames import join_frames
from lesionlake.sources.listing import FolderListing
from lesionlake.workspace import (
    TaskFolder,
    materialize,
    qualified_uri,
    register_source,
    session_setting,
)

LISTING_SCHEMA = (
    "file_path STRING, n_bytes BIGINT, modified_at TIMESTAMP, folder STRING"
)

_open_folder = lru_cache(maxsize=16)(TaskFolder)


def list_folder(
    spark: SparkSession, root: str, predicate: Column | str = "true"
) -> DataFrame:
    """Return a materialized listing of the files under `root`, including empty and hidden ones, in `LISTING_SCHEMA`.

    `predicate` may also reference the lowercase file `extension`. Folders excluded by a prefix filter on `file_path`
    are not scanned.
    """
    uri = qualified_uri(spark, root)
    reader = spark.read.format(register_source(spark, FolderListing)).options(
        tasks=get_target_parallelism(spark), pushdown=True
    )
    with session_setting(spark, "spark.sql.python.filterPushdown.enabled", "true"):
        files = materialize(reader.load(uri).filter(predicate).drop("extension"))
    return files.withColumn("folder", F.lit(uri))


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all files recursively, returning `file_path` (relative to `root`), `file_bytes` and `modified_at`."""
    return with_contents(list_folder(spark, root)).select(
        "file_path", "file_bytes", "modified_at"
    )


def with_contents(files: DataFrame) -> DataFrame:
    """Ensure a file table or listing has `file_bytes`. The value is null for files deleted since they were listed."""
    if "file_bytes" in files.columns:
        return files
    return flat_map_rows(
        repartition_by_keys(files, "file_path"),
        _read_file,
        "file_bytes BINARY",
        ["folder"],
    )


def with_sizes(files: DataFrame) -> DataFrame:
    """Ensure a file table or listing has `n_bytes`, without opening any files."""
    return (
        files
        if "n_bytes" in files.columns
        else files.withColumn("n_bytes", F.length("file_bytes").cast("long"))
    )


def filter_files(files: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the rows of a file table or listing whose `file_path` is in `paths`, with `file_bytes`."""
    return with_contents(files.join(paths, "file_path", "left_semi"))


def fetch_files(
    df: DataFrame, files: DataFrame, path_col: str = "image_path"
) -> DataFrame:
    """Inner join `df` to a file table or listing on `path_col` to add `file_bytes`. Only matching files are opened."""
    if "file_bytes" in files.columns:
        return join_frames(
            df, files.selectExpr(f"file_path AS {path_col}", "file_bytes"), path_col
        )
    matched = df.join(
        files.select("file_path", "folder"), F.col(path_col) == F.col("file_path")
    )
    return with_contents(matched).drop("file_path")


def _read_file(file: dict) -> Iterator[dict]:
    folder = _open_folder(file["folder"])
    try:
        with folder.file_system.open_input_stream(
            folder.path(file["file_path"]), compression=None
        ) as stream:
            content = stream.read()
    except FileNotFoundError:
        content = None
    yield {"file_bytes": content}
