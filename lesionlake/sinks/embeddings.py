"""An embedding table synced incrementally with a photo folder, so that the image network embeds each file only once.

Changes are detected by file size and modification time. A refresh compares only this metadata, reads the files that
differ, and commits the changes atomically as one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import repartition_small_scan
from lesionlake.functions.paths import has_image_extension
from lesionlake.models.stages import PhotoEmbedder
from lesionlake.sinks.tables import KeyedTable
from lesionlake.sources.folders import filter_files, with_sizes
from lesionlake.workspace import materialize

_VERSION_COLUMNS = ("n_bytes", "modified_at", "network")

# A deleted file is stored as a tombstone: every column except its path is null.
_SCHEMA = "file_path STRING, n_bytes BIGINT, modified_at TIMESTAMP, network STRING, readable BOOLEAN, embedding ARRAY<FLOAT>"


class EmbeddingStore:
    """An embedding table stored in `folder`. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _SCHEMA, ["file_path"])

    def read(self) -> DataFrame:
        """Return one row per image, with its `embedding` (null unless `readable`) and the `network` that made it."""
        return self._table.read().filter("network IS NOT NULL")

    def changes(self, files: DataFrame, embedder: PhotoEmbedder) -> DataFrame:
        """Return `file_path` and `change` for each image in the store or in `files`, without opening listed files.

        `change` is 'added', 'removed', 'unchanged' or 'changed'. An embedding from another network counts as 'changed'.
        """
        images = with_sizes(files.filter(has_image_extension("file_path"))).withColumn(
            "network", F.lit(embedder.networkName)
        )
        current = images.select("file_path", F.struct(*_VERSION_COLUMNS).alias("now"))
        stored = self.read().select(
            "file_path", F.struct(*_VERSION_COLUMNS).alias("before")
        )
        change_expr = """
            CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
                 WHEN now <=> before THEN 'unchanged' ELSE 'changed' END AS change
        """
        return current.join(stored, "file_path", "full").selectExpr(
            "file_path", change_expr
        )

    def refresh(self, files: DataFrame, embedder: PhotoEmbedder) -> DataFrame:
        """Sync the store with a file table or listing and return the detected `changes`."""
        changes = materialize(self.changes(files, embedder))
        if changes.filter("change != 'unchanged'").isEmpty():
            return changes
        changed_files = filter_files(
            files, changes.filter("change IN ('added', 'changed')").select("file_path")
        )
        # Use the size of the bytes actually read, so a file that was deleted or grew after listing is retried.
        sized_files = with_sizes(
            changed_files.select("file_path", "file_bytes", "modified_at")
        )
        embeddings = embedder.transform(
            repartition_small_scan(sized_files, "file_path")
        ).withColumn("network", F.lit(embedder.networkName))
        tombstones = changes.filter("change = 'removed'").select("file_path")
        self._table.upsert(embeddings.unionByName(tombstones, allowMissingColumns=True))
        return changes
