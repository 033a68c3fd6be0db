"""Exact ranking metrics: the ROC and precision-recall curves and the areas under them.

All metrics start from positive and negative counts per distinct score. This aggregates ties before sorting,
and the remaining rows are sorted within score buckets, so no single task processes an entire run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionlake.functions.numbers import safe_divide
from lesionlake.operators.ordering import (
    magnitude_bucket,
    with_running_totals,
    with_lag_and_lead,
)


def count_by_score(
    scored_df: DataFrame, group_cols: Sequence[str], **extra_sums: Column
) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct `score`, and sum each of `extra_sums`."""
    return scored_df.groupBy(*group_cols, "score").agg(
        F.expr("count_if(true_label = 1) AS positives"),
        F.expr("count_if(true_label = 0) AS negatives"),
        *[F.sum(expr).alias(name) for name, expr in extra_sums.items()],
    )


def count_by_score_bin(
    scored_df: DataFrame, group_cols: Sequence[str], bins_per_unit: int = 1024
) -> DataFrame:
    """Count labels per score bin to bound the output size. Scores less than 1 / `bins_per_unit` apart may tie."""
    return count_by_score(
        scored_df.withColumn("score", F.expr(f"rint(double(score) * {bins_per_unit})")),
        group_cols,
    )


def confusion_cell_exprs(predicts_positive: Column) -> dict[str, Column]:
    """Return a score count row's contribution to each confusion matrix cell, given a predicate on `score`."""
    return {
        "tp": F.when(predicts_positive, F.col("positives")).otherwise(0),
        "fp": F.when(predicts_positive, F.col("negatives")).otherwise(0),
        "fn": F.when(predicts_positive, 0).otherwise(F.col("positives")),
        "tn": F.when(predicts_positive, 0).otherwise(F.col("negatives")),
    }


def count_concordant_pairs(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    extra_sums: Mapping[str, Column] | None = None,
    interval_cols: Sequence[str] = (),
) -> DataFrame:
    """Count `positives`, `negatives` and concordant pairs (`won`) per group.

    A pair is concordant if the positive scores higher than the negative; ties count as half. Pairs are counted
    within each score bucket, then across buckets. `extra_sums` are additional expressions over `counts_df` to sum
    in the same pass. If given, `interval_cols` break down the totals and must be non-decreasing in the score.
    """
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("positives", "negatives", *(extra_sums or {}))
    ]
    bucket_cols = [*interval_cols, "band"]
    bucket_window = (
        Window.partitionBy(*group_cols, *bucket_cols)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*bucket_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        counts_df.withColumns(
            {"band": magnitude_bucket(F.col("score")), **(extra_sums or {})}
        )
        .withColumn("not_above", F.sum("negatives").over(bucket_window))
        .groupBy(*group_cols, *bucket_cols)
        .agg(*sum_exprs, F.expr("sum(positives * (not_above - negatives / 2)) AS won"))
        .withColumn("not_above", F.sum("negatives").over(group_window))
        .groupBy(*group_cols, *interval_cols)
        .agg(
            *sum_exprs,
            F.expr("sum(won + double(positives) * (not_above - negatives)) AS won"),
        )
    )


def compute_roc_auc(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    extra_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and `auc` per group.

    AUC is the fraction of concordant pairs, or 0 if only one class is present. See `count_concordant_pairs`
    for `extra_sums`.
    """
    totals_df = count_concordant_pairs(counts_df, group_cols, extra_sums).withColumn(
        "auc", safe_divide("won", F.expr("double(positives) * negatives"))
    )
    return totals_df.withColumnsRenamed(
        {"positives": "n_positive", "negatives": "n_negative"}
    ).drop("won")


def _with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str], point_increment: Column
) -> DataFrame:
    """Add cumulative `tp` and `fp` at each score, their totals, and `point_no`, the running sum of `point_increment`."""
    negated_score = -F.col("score")
    increments = {
        "tp": F.col("positives"),
        "fp": F.col("negatives"),
        "point_no": point_increment,
    }
    return with_running_totals(
        counts_df,
        group_cols,
        [negated_score],
        magnitude_bucket(negated_score),
        increments,
    )


def _with_origin(
    points_df: DataFrame, group_cols: Sequence[str], origin: Mapping[str, Column]
) -> DataFrame:
    """Prepend an origin point with `point_no` 0 and a null threshold to each curve."""
    value_exprs = {
        name: F.when(F.expr("point_no = 0"), value).otherwise(F.col(name))
        for name, value in origin.items()
    }
    return (
        points_df.withColumn(
            "point_no",
            F.expr("explode(if(point_no = 1, array(0L, 1L), array(point_no)))"),
        )
        .withColumns(value_exprs)
        .selectExpr(
            *group_cols,
            "point_no",
            "if(point_no = 0, NULL, score) AS threshold",
            *origin,
        )
    )


def compute_pr_curve(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision and recall at each distinct score, highest first. Recall is 1 if there are no positives."""
    points_df = _with_cumulative_counts(counts_df, group_cols, F.lit(1)).selectExpr(
        "*",
        "tp / (tp + fp) AS precision",
        "coalesce(try_divide(tp, total_tp), 1) AS recall",
    )
    return _with_origin(
        points_df, group_cols, {"precision": F.lit(1.0), "recall": F.lit(0.0)}
    )


def compute_average_precision(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute non-interpolated `average_precision` and its random-classifier baseline, `prevalence`."""
    return (
        _with_cumulative_counts(counts_df, group_cols, F.lit(1))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(positives + negatives) AS n_examples"),
            F.expr("sum(positives) / sum(positives + negatives) AS prevalence"),
            safe_divide(
                F.expr("sum(positives * (tp / (tp + fp)))"), F.sum("positives")
            ).alias("average_precision"),
        )
    )


def compute_roc_curve(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC curve, dropping intermediate points between equal steps. An absent class has a null rate."""
    negated_score = -F.col("score")
    steps_df = counts_df.withColumn("step", F.struct("positives", "negatives"))
    steps_df = with_lag_and_lead(
        steps_df, group_cols, negated_score, magnitude_bucket(negated_score), "step"
    )
    flagged_df = steps_df.selectExpr(
        *counts_df.columns, "previous IS NULL OR next IS NULL OR next != step AS kept"
    )
    points_df = _with_cumulative_counts(
        flagged_df, group_cols, F.expr("int(kept)")
    ).filter("kept")
    points_df = points_df.selectExpr(
        "*", "try_divide(tp, total_tp) AS tpr", "try_divide(fp, total_fp) AS fpr"
    )
    origin = {
        "tp": F.lit(0),
        "fp": F.lit(0),
        "tpr": F.expr("0 * tpr"),
        "fpr": F.expr("0 * fpr"),
    }
    return _with_origin(points_df, group_cols, origin)
