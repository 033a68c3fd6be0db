"""Median imputation and scaling statistics for numeric metadata. Null, NaN and infinity count as missing."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lesionlake.columns import NUMERIC_COLUMNS
from lesionlake.execution import collect_summary, create_local_dataframe
from lesionlake.functions.numbers import finite_or_null
from lesionlake.operators.ordering import with_running_totals

log = logging.getLogger(__name__)

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 3 / SKETCH_ACCURACY
_BUCKETS_PER_BRACKET = 2**16


@dataclass(frozen=True)
class ScalingParams:
    """Parameters to impute a numeric column with `fill_value`, then standardise it with `center` and `scale`."""

    fill_value: float
    center: float
    scale: float


def fit_scaling_params(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> dict[str, dict[str, ScalingParams]]:
    """Compute the exact median and the post-imputation mean and population standard deviation per split and column.

    Columns with no finite values in a split are omitted for that split. This takes two scans and no global sort:
    the first bounds the median with a quantile sketch, and the second counts the few distinct values in that range.
    """
    if not columns:
        return {}
    long_df = df.unpivot("split", list(columns), "feature", "value")
    long_df = long_df.withColumn("value", finite_or_null(F.col("value")))
    quantiles = [0.5 - _BRACKET_MARGIN, 0.5 + _BRACKET_MARGIN]
    moments = collect_summary(
        long_df.groupBy("split", "feature")
        .agg(
            F.expr("count(value) / count(*) AS present_share"),
            F.expr("avg(value) AS mean"),
            F.expr("var_pop(value) AS variance"),
            F.expr("min(value) = max(value) AS constant"),
            F.percentile_approx("value", quantiles, SKETCH_ACCURACY).alias("bracket"),
        )
        .filter("present_share > 0")
    )
    medians = _compute_exact_medians(
        long_df, {(row.split, row.feature): row.bracket for row in moments}
    )
    params_by_split: dict[str, dict[str, ScalingParams]] = {}
    for row in moments:
        params_by_split.setdefault(row.split, {})[row.feature] = (
            _compute_imputed_scaling(row, medians[row.split, row.feature])
        )
    return params_by_split


def _compute_exact_medians(
    long_df: DataFrame, brackets: Mapping[tuple, Sequence[float]]
) -> dict[tuple, float]:
    """Compute the exact median per split and feature, given a lower and upper bound for each.

    Clamping values to the bounds preserves the median and leaves few distinct values. Their number still grows
    with the table, so they are ranked in equal-width buckets rather than in a single task.
    """
    medians = {group: low for group, (low, high) in brackets.items() if low == high}
    unresolved_brackets = [
        (*group, *bracket)
        for group, bracket in brackets.items()
        if group not in medians
    ]
    if not unresolved_brackets:
        return medians
    bounds_df = create_local_dataframe(
        long_df.sparkSession,
        unresolved_brackets,
        "split STRING, feature STRING, low DOUBLE, high DOUBLE",
    )
    counts_df = (
        long_df.filter("value IS NOT NULL")
        .join(F.broadcast(bounds_df), ["split", "feature"])
        .groupBy(
            "split",
            "feature",
            "low",
            "high",
            F.expr("least(greatest(value, low), high) AS value"),
        )
        .agg(F.expr("count(*) AS n"))
    )
    bucket = F.expr(
        f"floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * {_BUCKETS_PER_BRACKET})"
    )
    medians_df = (
        with_running_totals(
            counts_df, ["split", "feature"], ["value"], bucket, {"reached": F.col("n")}
        )
        .filter("2 * reached >= total_reached AND 2 * (reached - n) <= total_reached")
        .groupBy("split", "feature")
        .agg(F.expr("min(value) / 2 + max(value) / 2 AS median"))
    )
    return medians | {
        (row.split, row.feature): row.median for row in collect_summary(medians_df)
    }


def _compute_imputed_scaling(moments: Row, median: float) -> ScalingParams:
    """Derive scaling parameters for the imputed column, a mixture of observed values and a point mass at the median."""
    if moments.constant:
        return ScalingParams(median, median, 1.0)
    observed_frac = moments.present_share
    delta = median - moments.mean
    stddev = math.sqrt(
        observed_frac * moments.variance
        + observed_frac * (1 - observed_frac) * delta * delta
    )
    return ScalingParams(
        median, moments.mean + (1 - observed_frac) * delta, stddev or 1.0
    )


def impute_from_split(
    df: DataFrame,
    params: Mapping[str, ScalingParams],
    columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Impute missing values in all rows with one split's medians. Columns without a median become entirely null."""
    imputed_cols = {}
    for column in columns:
        if column in params:
            imputed_cols[column] = F.coalesce(
                finite_or_null(F.col(column)), F.lit(params[column].fill_value)
            )
        else:
            log.warning("dropping %s: it has no value to take a median of", column)
            imputed_cols[column] = F.lit(None).cast("double")
    return df.withColumns(imputed_cols)


def impute_per_split(
    df: DataFrame,
    params_by_split: Mapping[str, Mapping[str, ScalingParams]],
    columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Impute missing values with the median of each row's own split, or null if that split has no median."""
    imputed_cols = {}
    for column in columns:
        medians = [
            F.when(F.col("split") == split, params[column].fill_value)
            for split, params in params_by_split.items()
            if column in params
        ]
        imputed_cols[column] = F.coalesce(finite_or_null(F.col(column)), *medians)
    return df.withColumns(imputed_cols)


def compute_approx_medians(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return one row per column with its present and missing counts and approximate median, using a single scan."""
    finite_df = df.select(
        *[finite_or_null(F.col(column)).alias(column) for column in columns]
    )
    summaries = [
        F.struct(
            F.lit(column).alias("feature"),
            F.expr(f"count({column}) AS n_present"),
            F.expr(f"count(*) - count({column}) AS n_missing"),
            F.expr(f"count({column}) = 0 AS dropped"),
            F.expr(
                f"percentile_approx({column}, 0.5, {SKETCH_ACCURACY}) AS approx_median"
            ),
        )
        for column in columns
    ]
    return finite_df.agg(F.array(*summaries).alias("summaries")).selectExpr(
        "inline(summaries)"
    )
