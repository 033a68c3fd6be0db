"""Compare operating points across inference passes, ensemble members and runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lesionlake.operators.averaging import BLEND_MEMBER_NO


def compute_tta_gains(
    points_df: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str] = ("auc", "precision", "recall"),
) -> DataFrame:
    """Return the single-pass value, test-time augmentation (TTA) value and their delta per group and `metric`."""
    return (
        points_df.unpivot([*group_cols, "pass_name"], list(metrics), "metric", "value")
        .groupBy(*group_cols, "metric")
        .agg(
            F.expr("max(value) FILTER (WHERE pass_name = 'single') AS single_value"),
            F.expr("max(value) FILTER (WHERE pass_name = 'tta') AS tta_value"),
        )
        .withColumn("delta", F.expr("tta_value - single_value"))
    )


def with_best_member_metrics(
    points_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the maximum AUC and true positive count over each group's ensemble members, computed independently."""
    ensemble_window = Window.partitionBy(*group_cols)
    best_member_exprs = {
        f"best_member_{metric}": F.expr(
            f"max(if(member_no = {BLEND_MEMBER_NO}, NULL, {metric}))"
        ).over(ensemble_window)
        for metric in ("auc", "tp")
    }
    return points_df.withColumns(best_member_exprs)


def rank_runs(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each run's rank (`place`) and its `tp_gain` over the baseline, which is the run with the lowest ID.

    Window partitions hold one row per run, regardless of the number of examples.
    """
    group_window = Window.partitionBy(*group_cols)
    return points_df.withColumns(
        {
            "place": F.row_number().over(
                group_window.orderBy(F.desc("auc"), F.desc("tp"), "run_id")
            ),
            "tp_gain": F.col("tp") - F.first("tp").over(group_window.orderBy("run_id")),
        }
    )
