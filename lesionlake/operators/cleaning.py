"""Validation and cleaning of the manually entered metadata sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from lesionlake.functions.text import parse_label, parse_number

MISSING_TOKEN = "missing"


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the `columns` present in `df`, since source files may omit some metadata columns."""
    return [column for column in columns if column in df.columns]


def validate_labels(df: DataFrame) -> DataFrame:
    """Add `label`, parsed from `melanoma`, and a `status` of 'no_record', 'no_label', 'bad_label' or 'kept'."""
    status_expr = """
        CASE WHEN record_id IS NULL THEN 'no_record'
             WHEN melanoma IS NULL THEN 'no_label'
             WHEN label IS NULL THEN 'bad_label'
             ELSE 'kept' END
    """
    return df.withColumn("label", parse_label("melanoma")).withColumn(
        "status", F.expr(status_expr)
    )


def coerce_numerics(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Parse string columns as numbers. Values that are not finite decimal numbers become null."""
    return df.withColumns(
        {column: parse_number(column) for column in get_existing_columns(df, columns)}
    )


def fill_missing_categories(
    df: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    token: str = MISSING_TOKEN,
) -> DataFrame:
    """Fill nulls with `token` so that they form their own category. Other values are left unchanged."""
    return df.fillna(token, get_existing_columns(df, columns))
