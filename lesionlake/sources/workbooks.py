"""Extract metadata rows from a batch of workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lesionlake.columns import SHEET_COLUMNS
from lesionlake.sources.sheets import heading_of, sheet_lines


def extract_metadata_rows(
    sheets: DataFrame, columns: Sequence[str] = SHEET_COLUMNS
) -> DataFrame:
    """Return `file_path`, `row_no` and the string values of `columns`, skipping rows where all `columns` are blank."""
    return (
        sheet_lines(sheets, {column: heading_of(column) for column in columns})
        .filter("NOT blank")
        .drop("blank")
    )


def unreadable_workbooks(sheets: DataFrame) -> DataFrame:
    return sheets.filter("error IS NOT NULL").select("file_path", "error")
