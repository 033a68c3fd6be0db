"""Appends and upserts on plain Parquet folders, written as numbered batches by a single writer.

Each batch is written to its own folder and is committed once Spark writes the `_SUCCESS` marker. A crash therefore
cannot corrupt the table, and replaying a batch with the same ID is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import create_local_dataframe
from lesionlake.operators.ordering import top_n_per_group
from lesionlake.workspace import matching_paths


def _write_batch(df: DataFrame, folder: str) -> None:
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        folder, mode="overwrite"
    )


def _list_committed_batches(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        marker.split("/")[-2]
        for marker in matching_paths(spark, f"{folder}/*/_SUCCESS")
    )


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table containing the rows of all committed batches."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        _write_batch(df, f"{self.folder}/{batch_id:012d}")

    def read(self) -> DataFrame:
        folders = [
            f"{self.folder}/{name}"
            for name in _list_committed_batches(self.spark, self.folder)
        ]
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one row per key.

    A batch normally stores only its own rows, so the cost of an upsert is proportional to the rows it changes.
    After `max_changes` incremental batches, the next one compacts the table into a full snapshot. Folders older than
    that snapshot are never read again and can be removed by a retention policy.

    Attributes:
        recency: ordering columns; the row with the highest values is kept for each key. On ties, or if there are no
            ordering columns, the row from the latest batch is kept.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    recency: Sequence[str] = ()
    max_changes: int = 16

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace the rows of `df`, which must be unique by key. `batch_id` defaults to the next ID."""
        prior_batches = self._live_folders(before=batch_id)
        if batch_id is None:
            batch_id = max(prior_batches, default=-1) + 1
        df = df.withColumn("delivery", F.lit(batch_id).cast("long"))
        is_snapshot = not 0 < len(prior_batches) <= self.max_changes
        if is_snapshot and prior_batches:
            df = self._merge(self._scan(prior_batches).unionByName(df))
        _write_batch(
            df,
            f"{self.folder}/{batch_id:012d}-{'snapshot' if is_snapshot else 'changes'}",
        )

    def read(self) -> DataFrame:
        folders = self._live_folders()
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        df = self._scan(folders)
        return (self._merge(df) if len(folders) > 1 else df).drop("delivery")

    def _live_folders(self, before: int | None = None) -> dict[int, str]:
        """Return the folders of the latest committed snapshot and all later committed batches, keyed by batch ID."""
        folders = {}
        for name in _list_committed_batches(self.spark, self.folder):
            batch_id, batch_type = name.split("-")
            if before is not None and int(batch_id) >= before:
                break
            if batch_type == "snapshot":
                folders.clear()
            folders[int(batch_id)] = f"{self.folder}/{name}"
        return folders

    def _scan(self, folders: Mapping[int, str]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, delivery BIGINT").parquet(
            *folders.values()
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(df, self.keys, *map(F.desc, (*self.recency, "delivery")))
