"""Verify a published release against its manifest, for example after copying it to other storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.sinks.loose_files import Release
from lesionlake.sources.folders import list_folder, with_contents

INTACT = "intact"


def with_checksums(files: DataFrame) -> DataFrame:
    """Add the `sha256` checksum of `file_bytes`. Publishing it with the files lets an audit verify their contents."""
    return files.withColumn("sha256", F.sha2("file_bytes", 256))


def audit_release(release: Release) -> DataFrame:
    """Return the manifest with a `status` per file: 'intact', 'missing' or 'changed'.

    Files that are not in the manifest are included as 'unlisted'. Sizes come from the listing. A file is read only if
    the manifest has a `sha256` column and the file size matches.
    """
    manifest = release.manifest()
    listing = list_folder(release.spark, release.files_dir)
    actual = listing.selectExpr("file_path", "n_bytes AS _found_bytes")
    is_intact = F.expr("n_bytes = _found_bytes")
    if "sha256" in manifest.columns:
        checksums = with_checksums(
            with_contents(listing.join(manifest, ["file_path", "n_bytes"], "left_semi"))
        )
        actual = actual.join(
            checksums.selectExpr("file_path", "sha256 AS _found_sha256"),
            "file_path",
            "left",
        )
        is_intact &= F.expr("sha256 = _found_sha256")
    status = (
        F.when(F.isnull("n_bytes"), "unlisted")
        .when(F.isnull("_found_bytes"), "missing")
        .when(is_intact, INTACT)
        .otherwise("changed")
    )
    return manifest.join(actual, "file_path", "full").select(
        *manifest.columns, status.alias("status")
    )
