"""Shared storage for checkpoints, default job outputs and code shipped to executors.

The directory is set by `spark.checkpoint.dir`, so its contents survive executor loss.
"""

from __future__ import annotations

import io
import logging
import posixpath
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

log = logging.getLogger(__name__)

_PACKAGE = Path(__file__).parent
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_sources_by_session: WeakKeyDictionary[SparkSession, set[type[DataSource]]] = (
    WeakKeyDictionary()
)
_settings_lock = threading.Lock()
_sources_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp directory if it is unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="lesionlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return the job's output path: `output_dir` if given, otherwise a unique path under the shared directory."""
    folder = (
        output_dir
        or f"{shared_folder(spark)}/lesionlake/{job_name}-{uuid.uuid4().hex[:12]}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder.rstrip("/")


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Checkpoint `df` to the shared directory so that multiple actions can reuse the result.

    With `free_shuffles`, Spark deletes the shuffle files as soon as the computation finishes. Otherwise they occupy
    executor disks until the next garbage collection. Use it only for plans without joins: adaptive query execution
    may leave one side of a join running, which would then wait for the deleted files.
    """
    shared_folder(df.sparkSession)
    if free_shuffles:
        # A DataFrame captures this setting at creation, so create a new one.
        with session_setting(
            df.sparkSession,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ):
            df = df.select("*")
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike a checkpoint, the result supports column pruning."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TaskFolder:
    """A directory that Python tasks read or write directly, on any file system that PyArrow supports."""

    def __init__(self, uri: str):
        self._uri = re.sub(r"^s3[an]:", "s3:", uri)

    @cached_property
    def _opened(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self._uri)

    @property
    def file_system(self) -> FileSystem:
        return self._opened[0]

    def path(self, name: str) -> str:
        """Return the path of `name` in this directory, in the format that `file_system` expects."""
        return posixpath.join(self._opened[1], name)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, on any file system that Spark can read."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def publish_archive(
    spark: SparkSession, extension: str, members: Mapping[str, bytes]
) -> str:
    """Write a uniquely named zip archive to the shared directory and return its URI."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member, data in members.items():
            archive.writestr(member, data)
    path = f"{shared_folder(spark)}/lesionlake/code/lesionlake-{uuid.uuid4().hex[:12]}.{extension}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return qualified_uri(spark, path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not it is installed on the executors."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    source_files = (
        path for path in _PACKAGE.rglob("*.py") if not path.stem.endswith("_sql")
    )
    modules = {
        path.relative_to(_PACKAGE.parent).as_posix(): path.read_bytes()
        for path in source_files
    }
    sc.addPyFile(publish_archive(spark, "zip", modules))
    _contexts_with_package.add(sc)


def register_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register one of this package's data sources with the session, and return its format name."""
    ship_package(spark)
    # Spark resolves data sources through the thread's active session, which is unset in a new thread.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    with _sources_lock:
        if source not in (registered := _sources_by_session.setdefault(spark, set())):
            spark.dataSource.register(source)
            registered.add(source)
    return source.name()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    with _settings_lock:
        original_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Fully qualify `path` for the catalog, which resolves relative paths against the warehouse directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a URI, using Spark's default scheme and authority if it has none."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
