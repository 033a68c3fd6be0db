"""Column expressions for parsing and joining file paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recognised image file extensions.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tif", "tiff")


def has_image_extension(
    path: Column | str, extensions: Sequence[str] = IMAGE_EXTENSIONS
) -> Column:
    """Check whether the path ends in one of `extensions` (case-insensitive)."""
    return F.rlike(
        F.right(path, F.lit(1 + max(map(len, extensions)))),
        F.lit(rf"(?i)\.({'|'.join(extensions)})\z"),
    )


def file_name(path: Column | str) -> Column:
    """Return the path segment after the last '/'."""
    return F.substring_index(path, "/", -1)


def base_name(path: Column | str) -> Column:
    """Return the segment after the last '/' or backslash, supporting both POSIX and Windows paths."""
    return F.substring_index(file_name(path), "\\", -1)


def stem(name: Column | str) -> Column:
    """Remove the last extension from a file name, if it has one."""
    return F.regexp_replace(name, r"\.[^.]*+\z", "")


def join_path(*parts: Column) -> Column:
    """Join path parts with '/', treating backslashes as separators and dropping empty and '.' segments."""
    segments = F.split(
        F.replace(F.concat_ws("/", *parts), F.lit("\\"), F.lit("/")), "/"
    )
    return F.array_join(F.array_remove(F.array_remove(segments, ""), "."), "/")
