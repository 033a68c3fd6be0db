"""Many-to-one lookup join shared by the other operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20


def lookup_join(
    df: DataFrame,
    key: Column,
    table: DataFrame,
    lookup_col: str,
    table_bytes: int | None = None,
) -> DataFrame:
    """Left join `table` where `lookup_col` equals `key`, adding its other columns (null for unmatched rows).

    `lookup_col` must be unique and non-null. The table is broadcast if its measured size, `table_bytes`, is given
    and is at most `MAX_BROADCAST_BYTES`.

    Otherwise adaptive query execution (AQE) splits skewed partitions. It does so only when both sides come
    directly from a shuffle, which is not the case for a table just aggregated by `lookup_col`. Null-safe equality
    matches the same rows here and forces a new shuffle on each side of the join.
    """
    table = table.withColumnRenamed(lookup_col, "_lookup_key")
    if table_bytes is not None and table_bytes <= MAX_BROADCAST_BYTES:
        joined_df = df.join(F.broadcast(table), key == F.col("_lookup_key"), "left")
    else:
        joined_df = df.join(table, F.equal_null(key, "_lookup_key"), "left")
    return joined_df.drop("_lookup_key")
