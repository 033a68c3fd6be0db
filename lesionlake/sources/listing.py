"""The `folder_listing` data source: lists a folder's files recursively and in parallel, without opening them.

Spark's binary file source holds the whole listing in one process, and it skips empty files and names that start with
'_' or '.', which cameras produce. This source scans only the top of the directory tree to plan its partitions.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import batched, islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType, LocalFileSystem
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lesionlake.workspace import TaskFolder

_TIME = pa.timestamp("us", "UTC")
_ROW = pa.schema(
    {
        "file_path": pa.string(),
        "extension": pa.string(),
        "n_bytes": pa.int64(),
        "modified_at": _TIME,
    }
)
_BATCH_ROWS = 10_000

# Limits for partition planning: the number of folders scanned and the number of entries read from each.
MAX_PLANNED_FOLDERS = 200
MAX_PLANNED_ENTRIES = 1000


class FolderListing(DataSource):
    """A data source with one row per file: relative `file_path`, lowercase `extension`, `n_bytes` and `modified_at`.

    Options:
        path: the URI of the folder.
        tasks: the maximum number of input partitions.
        pushdown: 'true' to push down filters on `file_path` and `extension`. Spark 4.1 reuses one query's filters
            for all later queries on the same DataFrame, so the DataFrame must be queried only once.
    """

    @classmethod
    def name(cls):
        return "folder_listing"

    def schema(self):
        return from_arrow_schema(_ROW)

    def reader(self, schema):
        reader_cls = (
            PruningReader if self.options.get("pushdown") == "true" else ListingReader
        )
        return reader_cls(
            TaskFolder(self.options["path"]), int(self.options.get("tasks", 8))
        )


class ListingPartition(NamedTuple):
    """The entries of `folder` that hash to shard `number` of `n_shares`, listed recursively if `descend` is set."""

    folder: str
    descend: bool = True
    number: int = 0
    n_shares: int = 1


class ListingReader(DataSourceReader):
    """Lists the files under a root folder. Folder paths are relative and end in '/'; the root is the empty string."""

    def __init__(self, root: TaskFolder, n_tasks: int):
        self._root, self._n_tasks = root, n_tasks
        # A file must match at least one value in every prefix group and in every extension group.
        self._prefixes: list[tuple[str, ...]] = []
        self._extensions: list[tuple[str, ...]] = []

    def partitions(self) -> Sequence[InputPartition]:
        """Plan partitions by expanding small folders breadth-first and sharding large ones over all tasks by hash."""
        shards, queue = [], deque([""])
        for _ in range(MAX_PLANNED_FOLDERS):
            if not queue:
                break
            folder = queue.popleft()
            entries = list(islice(self._entries(folder), MAX_PLANNED_ENTRIES))
            if len(entries) == MAX_PLANNED_ENTRIES:
                shards += [
                    ListingPartition(folder, True, shard_id, self._n_tasks)
                    for shard_id in range(self._n_tasks)
                ]
            else:
                shards.append(ListingPartition(folder, descend=False))
                queue += [
                    path
                    for path, _ in entries
                    if path.endswith("/") and self._is_wanted(path)
                ]
        shards += map(ListingPartition, queue)
        return [
            InputPartition(shards[task :: self._n_tasks])
            for task in range(min(self._n_tasks, len(shards)))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            (row for shard in partition.value for row in self._files(shard)),
            _BATCH_ROWS,
        ):
            yield pa.record_batch(list(zip(*rows)), schema=_ROW)

    def _files(self, shard: ListingPartition) -> Iterator[tuple]:
        for path, info in self._entries(shard.folder):
            if zlib.crc32(
                path.encode()
            ) % shard.n_shares != shard.number or not self._is_wanted(path):
                continue
            if path.endswith("/"):
                yield from self._files(ListingPartition(path)) if shard.descend else ()
            elif (
                info := info
                or self._root.file_system.get_file_info(self._root.path(path))
            ).is_file:
                yield path, _extension(path), info.size, info.mtime

    def _entries(self, folder: str) -> Iterator[tuple[str, FileInfo | None]]:
        """Yield the path of each entry, with its metadata if the listing provides it.

        Local folders are streamed by name so that task memory does not grow with folder size, and directory symlinks
        are not followed. Other file systems can only return a folder's full listing at once.
        """
        if isinstance(self._root.file_system, LocalFileSystem):
            with os.scandir(self._root.path(folder).encode()) as entries:
                for entry in entries:
                    yield folder + entry.name.decode(
                        errors="replace"
                    ) + "/" * entry.is_dir(follow_symlinks=False), None
        else:
            for info in self._root.file_system.get_file_info(
                FileSelector(self._root.path(folder))
            ):
                yield folder + info.base_name + "/" * (
                    info.type == FileType.Directory
                ), info

    def _is_wanted(self, path: str) -> bool:
        if path.endswith("/"):
            return all(
                any(
                    path.startswith(prefix) or prefix.startswith(path)
                    for prefix in group
                )
                for group in self._prefixes
            )
        matches_prefixes = all(path.startswith(group) for group in self._prefixes)
        return matches_prefixes and all(
            _extension(path) in group for group in self._extensions
        )


class PruningReader(ListingReader):
    """Uses filter pushdown to avoid scanning excluded folders or fetching metadata for excluded files."""

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        for condition in filters:
            match condition:
                case StringStartsWith(attribute=("file_path",)) | EqualTo(
                    attribute=("file_path",)
                ):
                    self._prefixes.append((condition.value,))
                case In(attribute=("file_path",)):
                    self._prefixes.append(tuple(filter(None, condition.value)))
                case EqualTo(attribute=("extension",)):
                    self._extensions.append((condition.value,))
                case In(attribute=("extension",)):
                    self._extensions.append(tuple(condition.value))
        return filters  # The filters are used only for pruning, so Spark must still evaluate them all.


def _extension(path: str) -> str:
    _, dot, extension = path.rpartition("/")[2].rpartition(".")
    return extension.lower() if dot else ""
