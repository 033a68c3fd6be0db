"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lesionlake.sources.tables import SCHEMAS


def add_rows(data_dir: Path | str, **tables: Iterable[Mapping | Sequence]) -> str:
    """Append a Parquet file to each named table. Rows are dicts (missing columns become null) or full tuples."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(schema.names, row, strict=True))
            )
            for row in rows
        ]
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | list[dict], *key_columns: str) -> dict:
    """Index rows by one column's value, or by a tuple for a composite key. The key must be unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[column] for column in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is no key"
    return rows_by_key


def run_sql(sql: str, data_dir: str, *extra_tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*SCHEMAS, *extra_tables):
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-7
) -> None:
    """Assert that rows match in any order. Floats may differ by `tolerance`; the rest must match in value and type."""

    def sort_key(row: dict) -> str:
        return repr(
            [
                None if isinstance(value, float | list) else value
                for value in row.values()
            ]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert _values_match(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(collect_rows(df), run_sql(sql, data_dir).to_pylist())


def read_output_text(folder: Path) -> str:
    """Return the concatenated text of all Spark part files under `folder`."""
    return "".join(path.read_text() for path in sorted(folder.rglob("part-*")))


def read_folder_files(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of all files under a local folder, keyed by relative path."""
    root = Path(str(folder).removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def final_plan(df: DataFrame, capsys) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
