"""Running totals and ranks over groups of any size.

A window function processes an entire group in one task. To avoid that, the caller supplies a `bucket` expression
that is non-decreasing in the sort order. Each bucket is sorted as its own window partition and gets context from
other buckets through one or two synthetic rows, derived from per-bucket aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionlake.functions.draws import DEFAULT_SEED, KeyedRandom

BUCKETS_PER_DOUBLING = 32
HASH_BUCKET_BITS = 12


def magnitude_bucket(value: Column) -> Column:
    """Map a finite number to a logarithmic bucket. Each bucket holds fewer than 400,000 distinct FLOAT values."""
    shifted_log2 = (
        F.log2(F.abs(value)) + 1075
    )  # The smallest positive double is 2 to the power of -1074.
    return F.coalesce(
        F.signum(value).cast("long") * F.ceil(shifted_log2 * BUCKETS_PER_DOUBLING),
        F.lit(0),
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each named measure, add its running total including the current row, and its group total as `total_<name>`."""
    bucketed_df = df.withColumns({"_band": bucket, "_is_row": F.lit(True), **measures})
    group_window = Window.partitionBy(*group_cols).orderBy("_band")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *group_cols,
            "_band",
            F.lit(False).alias("_is_row"),
            *[F.sum(name).over(preceding_window).alias(name) for name in measures],
            *[
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {name: F.sum(name).over(running_window) for name in measures}
    group_totals = {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in measures
    }
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .filter("_is_row")
        .drop("_band", "_is_row")
    )


def with_lag_and_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    bucket: Column,
    column: str,
) -> DataFrame:
    """Add `previous` and `next`, the lag and lead of `column` within each group (null at the group boundaries)."""
    bucketed_df = df.withColumns({"_band": bucket, "_side": F.lit(0)})
    group_window = Window.partitionBy(*group_cols).orderBy("_band")
    boundaries_df = (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(
            F.min_by(column, order_by).alias("head"),
            F.max_by(column, order_by).alias("tail"),
        )
        .withColumns(
            {
                "before": F.lag("tail").over(group_window),
                "after": F.lead("head").over(group_window),
            }
        )
        .selectExpr(
            *group_cols, "_band", f"stack(2, -1, before, 1, after) AS (_side, {column})"
        )
    )
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy("_side", order_by)
    return (
        bucketed_df.unionByName(boundaries_df, allowMissingColumns=True)
        .withColumns(
            {
                "previous": F.lag(column).over(bucket_window),
                "next": F.lead(column).over(bucket_window),
            }
        )
        .filter("_side = 0")
        .drop("_band", "_side")
    )


def with_random_positions(
    df: DataFrame,
    key_col: str,
    group_cols: Sequence[str] = (),
    *,
    purpose: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a reproducible random order within each group, adding a zero-based `position` and `group_size`.

    `key_col` must be unique within a group.
    """
    hashed_df = df.withColumn(
        "_lot", KeyedRandom(*group_cols, key_col, seed=seed).bits(purpose)
    )
    ranked_df = with_running_totals(
        hashed_df,
        group_cols,
        ["_lot", key_col],
        F.shiftright("_lot", 64 - HASH_BUCKET_BITS),
        {"seen": F.lit(1)},
    )
    return ranked_df.select(
        *df.columns, F.expr("seen - 1 AS position"), F.expr("total_seen AS group_size")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column | str, n: int = 1
) -> DataFrame:
    """Return the first `n` rows per group. Spark also applies the limit before the shuffle, so skewed groups are safe."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")
