"""CSV output in the common dialect: a header row, quotes escaped by doubling, and no whitespace trimming."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import collect_summary, create_local_dataframe
from lesionlake.workspace import escape_glob, matching_paths

# The partition name Spark uses for null or empty values.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write `rows` as CSV, overwriting `folder`."""
    rows.write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite")


def write_csv_by(
    rows: DataFrame, folder: str, by: Sequence[str], *, keep_others: bool = False
) -> None:
    """Write CSV partitioned by the `by` columns. With `keep_others`, overwrite only the partitions present in `rows`.

    Rebalancing produces one file for a small partition and splits a large one across multiple tasks.
    """
    mode = "dynamic" if keep_others else "static"
    writer = rows.hint("rebalance", *by).write.options(
        partitionOverwriteMode=mode, **_CSV_OPTIONS
    )
    writer.partitionBy(*by).csv(folder, mode="overwrite")


def overwrite_partitions(
    rows: DataFrame, folder: str, group_col: str, subpartition_col: str
) -> None:
    """Write CSV partitioned by `group_col` and `subpartition_col`, fully replacing only the groups present in `rows`.

    Group values must be integers, and `rows` should be cheap to recompute. All groups are written in a single dynamic
    partition overwrite. Any group left with a stale subpartition is then rewritten by overwriting its own folder.
    """
    spark = rows.sparkSession
    write_csv_by(rows, folder, [group_col, subpartition_col], keep_others=True)
    paths = matching_paths(
        spark, f"{escape_glob(folder)}/{group_col}=*/{subpartition_col}=*"
    )
    keys = [
        [unquote(segment.partition("=")[2]) for segment in path.split("/")[-2:]]
        for path in paths
    ]
    existing = create_local_dataframe(
        spark,
        [(int(group_id), name) for group_id, name in keys],
        f"{group_col} BIGINT, stored STRING",
    )
    subpartition_name = F.coalesce(
        F.nullif(F.col(subpartition_col).cast("string"), F.lit("")),
        F.lit(_DEFAULT_PARTITION),
    )
    expected = rows.groupBy(group_col).agg(
        F.collect_set(subpartition_name).alias("parts")
    )
    stale_groups = (
        existing.join(expected, group_col)
        .filter("NOT array_contains(parts, stored)")
        .select(group_col)
        .distinct()
    )
    for (group_id,) in collect_summary(stale_groups, len(paths)):
        write_csv_by(
            rows.filter(F.col(group_col) == group_id).drop(group_col),
            f"{folder}/{group_col}={group_id}",
            [subpartition_col],
        )


def write_sorted_csv(
    summary: DataFrame, folder: str, by: Sequence[str], order: Sequence[str]
) -> None:
    """Write one sorted file per `by` partition. Intended for small summaries, such as one row per epoch."""
    writer = (
        summary.repartition(*by)
        .sortWithinPartitions(*by, *order)
        .write.options(**_CSV_OPTIONS)
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(*by).csv(
        folder, mode="overwrite"
    )


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read CSV files written by this module. Empty fields are read as null."""
    return spark.read.schema(schema).options(multiLine=True, **_CSV_OPTIONS).csv(folder)
