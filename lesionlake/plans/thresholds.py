"""Jobs that select each run's decision threshold from its view-averaged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lesionlake.columns import TEST_FILTER, VAL_FILTER
from lesionlake.operators.metrics import (
    CONFUSION_CELLS,
    METRIC_NAMES,
    with_classification_metrics,
)
from lesionlake.operators.thresholds import (
    COARSE_GRID,
    F_SCORE_GRID,
    PRECISION_FLOOR,
    ThresholdGrid,
    select_best_f_score,
    select_best_recall,
    keep_or_retune_threshold,
    evaluate_at_thresholds,
    compute_precision_recall,
    sweep_thresholds,
)
from lesionlake.plans.shared import RUN_SPLIT, read_scores

_RUN_KEY = ["run_id"]


def threshold_relaxed_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best-recall threshold per run and split at precision >= 0.40, relaxing the floor slightly if needed."""
    best_thresholds = select_best_recall(
        sweep_thresholds(read_scores(spark, data_dir), RUN_SPLIT), RUN_SPLIT
    )
    return with_classification_metrics(best_thresholds).select(
        *RUN_SPLIT, "threshold", "floor_used", *CONFUSION_CELLS, *METRIC_NAMES
    )


def threshold_precision_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best-recall threshold on the coarse grid per run and split at precision >= 0.40."""
    best_thresholds = select_best_recall(
        sweep_thresholds(read_scores(spark, data_dir), RUN_SPLIT, COARSE_GRID),
        RUN_SPLIT,
        [PRECISION_FLOOR],
    )
    found_expr = "floor_used IS NOT NULL AS found"
    return with_classification_metrics(best_thresholds).selectExpr(
        *RUN_SPLIT, "threshold", found_expr, *CONFUSION_CELLS, "precision", "recall"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall over the fine threshold grid, per run and split."""
    return compute_precision_recall(
        sweep_thresholds(read_scores(spark, data_dir), RUN_SPLIT), RUN_SPLIT
    )


def _val_and_test_sweeps(
    spark: SparkSession, data_dir: str, grid: ThresholdGrid
) -> list[DataFrame]:
    sweep = sweep_thresholds(read_scores(spark, data_dir), RUN_SPLIT, grid)
    return [
        sweep.filter(condition).drop("split") for condition in (VAL_FILTER, TEST_FILTER)
    ]


def _tune_threshold_on_val(
    spark: SparkSession, data_dir: str, beta: float, f_score_name: str
) -> DataFrame:
    val_sweep, test_sweep = _val_and_test_sweeps(spark, data_dir, F_SCORE_GRID)
    test_metrics = with_classification_metrics(
        evaluate_at_thresholds(
            select_best_f_score(val_sweep, _RUN_KEY, beta), test_sweep, _RUN_KEY
        )
    )
    return test_metrics.selectExpr(
        *_RUN_KEY,
        "threshold",
        f"f_score AS {f_score_name}",
        *CONFUSION_CELLS,
        "precision",
        "recall",
        "f1",
    )


def threshold_best_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the best validation F1 for each run and evaluate it on the test split."""
    return _tune_threshold_on_val(spark, data_dir, 1.0, "val_f1")


def threshold_best_fbeta(
    spark: SparkSession, data_dir: str, beta: float = 2.0
) -> DataFrame:
    """Like `threshold_best_f1`, but use F-beta for screening, where false negatives cost more than false positives."""
    return _tune_threshold_on_val(spark, data_dir, beta, "val_fbeta")


def threshold_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's validation threshold meets the precision floor on test, and retune it if not."""
    val_sweep, test_sweep = _val_and_test_sweeps(spark, data_dir, COARSE_GRID)
    threshold_columns = (
        "tuned_threshold AS val_threshold",
        "retuned_threshold AS test_threshold",
        "kept AS kept_val",
    )
    test_metrics = with_classification_metrics(
        keep_or_retune_threshold(val_sweep, test_sweep, _RUN_KEY)
    )
    return test_metrics.selectExpr(
        *_RUN_KEY, *threshold_columns, "threshold", "tp", "fp", "precision", "recall"
    )
