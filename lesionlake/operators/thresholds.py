"""Decision threshold selection.

Scores are read once and counted per grid interval, so only a few hundred rows per group and task are shuffled,
regardless of input size. The threshold sweep (the confusion matrix at every grid point) is a running sum of those
counts, and each selection strategy picks one row per group from it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionlake.functions.numbers import predicted_label, safe_divide
from lesionlake.operators.curves import (
    compute_roc_auc,
    confusion_cell_exprs,
    count_concordant_pairs,
)
from lesionlake.operators.metrics import CONFUSION_CELLS, with_classification_metrics
from lesionlake.operators.ordering import top_n_per_group

FALLBACK_THRESHOLD_THOUSANDTHS = 500

# The minimum precision required of a threshold, and the floors tried in order when it may be relaxed.
PRECISION_FLOOR = 0.40
RELAXED_PRECISION_FLOORS = (0.40, 0.39, 0.38)


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate thresholds, in integer thousandths to avoid accumulating floating-point error."""

    first: int
    last: int
    step: int

    def __post_init__(self):
        points = range(self.first, self.last + 1, self.step)
        if FALLBACK_THRESHOLD_THOUSANDTHS not in points or self.last not in points:
            raise ValueError(
                f"{self} must step on its last point and on {FALLBACK_THRESHOLD_THOUSANDTHS}, the fallback"
            )


FINE_GRID = ThresholdGrid(50, 955, 5)
COARSE_GRID = ThresholdGrid(50, 940, 10)
F_SCORE_GRID = ThresholdGrid(50, 950, 10)


def sweep_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str], grid: ThresholdGrid = FINE_GRID
) -> DataFrame:
    """Return `thousandths`, `threshold` and the confusion matrix for each group at every grid point.

    A prediction is positive if the score is at or above the threshold, compared in the score's data type.
    """
    return sweep_score_counts(to_score_counts(scored_df, group_cols), group_cols, grid)


def sweep_score_counts(
    score_counts_df: DataFrame,
    group_cols: Sequence[str],
    grid: ThresholdGrid = FINE_GRID,
) -> DataFrame:
    """Compute the same result as `sweep_thresholds` from pre-aggregated `positives` and `negatives` counts."""
    return sweep_grid_counts(
        count_by_grid_interval(score_counts_df, group_cols, grid), group_cols, grid
    )


def to_score_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert scored examples to the score counts schema, keeping one row per example."""
    return scored_df.selectExpr(
        *group_cols,
        "score",
        "int(true_label = 1) AS positives",
        "int(true_label = 0) AS negatives",
    )


def _with_grid_point(score_counts_df: DataFrame, grid: ThresholdGrid) -> DataFrame:
    """Add `point`, the highest grid point at or below each score, or `grid.first - 1` for scores below the grid."""
    score_type = score_counts_df.schema["score"].dataType.simpleString()
    # Multiplication can round across a grid point, so compare the score with the nearest thousandth directly.
    return score_counts_df.selectExpr(
        "*",
        "int(rint(1000 * least(greatest(double(score), -1), 2))) AS nearest",
        f"nearest - int(score < CAST(nearest / 1000 AS {score_type})) AS reached",
        f"reached - pmod(reached - {grid.first}, {grid.step}) AS stepped",
        f"greatest(least(stepped, {grid.last}), {grid.first - 1}) AS point",
    )


def count_by_grid_interval(
    score_counts_df: DataFrame,
    group_cols: Sequence[str],
    grid: ThresholdGrid = FINE_GRID,
) -> DataFrame:
    """Sum score counts per grid interval. This is a single aggregation, so it also supports streaming DataFrames."""
    totals = (
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
    )
    return (
        _with_grid_point(score_counts_df, grid)
        .groupBy(*group_cols, "point")
        .agg(*totals)
    )


def sweep_grid_counts(
    grid_counts_df: DataFrame,
    group_cols: Sequence[str],
    grid: ThresholdGrid = FINE_GRID,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the sweep from `count_by_grid_interval` output, adding the group totals of `sum_cols` to every row."""
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc("thousandths"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        grid_counts_df.groupBy(*group_cols)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(point, struct(positives, negatives)))) AS filled"
            ),
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in ("positives", "negatives", *sum_cols)
            ],
        )
        .withColumn(
            "thousandths",
            F.expr(f"explode(sequence({grid.first}, {grid.last}, {grid.step}))"),
        )
        .withColumn("here", F.expr("try_element_at(filled, thousandths)"))
        .withColumns(
            {
                "tp": F.expr("sum(coalesce(here.positives, 0))").over(
                    cumulative_window
                ),
                "fp": F.expr("sum(coalesce(here.negatives, 0))").over(
                    cumulative_window
                ),
            }
        )
        .selectExpr(
            *group_cols,
            *sum_cols,
            "thousandths",
            "thousandths / 1000 AS threshold",
            "tp",
            "fp",
            "positives - tp AS fn",
            "negatives - fp AS tn",
        )
    )


def sweep_with_auc(
    score_counts_df: DataFrame,
    group_cols: Sequence[str],
    grid: ThresholdGrid = FINE_GRID,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the sweep with the group's `auc` and totals of any `measures` on every row, in a single pass."""
    grid_counts_df = count_concordant_pairs(
        _with_grid_point(score_counts_df, grid), group_cols, measures, ["point"]
    )
    sweep_df = sweep_grid_counts(
        grid_counts_df, group_cols, grid, ["won", *(measures or {})]
    )
    return sweep_df.withColumn(
        "auc", safe_divide("won", F.expr("double(tp + fn) * (fp + tn)"))
    ).drop("won")


def compute_precision_recall(
    sweep_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return precision and recall at each sweep threshold that predicts at least one positive."""
    metrics_df = with_classification_metrics(sweep_df.filter("tp + fp > 0"))
    return metrics_df.select(
        *group_cols, "thousandths", "threshold", "tp", "fp", "precision", "recall"
    )


def meets_precision_floor(floor: float) -> Column:
    """Check whether precision is at least `floor`. Integer arithmetic ensures that 2 out of 5 meets 0.40."""
    return F.expr(f"tp > 0 AND 1000 * tp >= {round(1000 * floor)} * (tp + fp)")


def select_best_recall(
    sweep_df: DataFrame,
    group_cols: Sequence[str],
    floors: Sequence[float] = RELAXED_PRECISION_FLOORS,
    preferred_threshold: float | None = None,
) -> DataFrame:
    """Select the lowest threshold per group that maximises recall, subject to the highest attainable precision floor.

    Adds `floor_used`. If no floor can be met, it is null and the threshold falls back to 0.5. A
    `preferred_threshold` on the grid is selected whenever it meets that floor, even if another has higher recall.
    """
    floor_used = F.coalesce(
        *[
            F.when(meets_precision_floor(floor), float(floor))
            for floor in sorted(floors, reverse=True)
        ]
    )
    candidates_df = sweep_df.withColumn("floor_used", floor_used)
    candidates_df = candidates_df.filter(
        f"floor_used IS NOT NULL OR thousandths = {FALLBACK_THRESHOLD_THOUSANDTHS}"
    )
    preference_order = (
        []
        if preferred_threshold is None
        else [F.col("threshold") != preferred_threshold]
    )
    return top_n_per_group(
        candidates_df,
        group_cols,
        F.desc_nulls_last("floor_used"),
        *preference_order,
        F.desc("tp"),
        "thousandths",
    )


def select_best_f_score(
    sweep_df: DataFrame, group_cols: Sequence[str], beta: float = 1.0
) -> DataFrame:
    """Select the lowest threshold per group that maximises `f_score`, weighting recall `beta` times as much as precision."""
    weighted_tp = F.col("tp") * (1.0 + beta**2)
    f_score = safe_divide(
        weighted_tp, weighted_tp + F.col("fn") * beta**2 + F.col("fp")
    )
    return top_n_per_group(
        sweep_df.withColumn("f_score", f_score),
        group_cols,
        F.desc("f_score"),
        "thousandths",
    )


def evaluate_at_thresholds(
    selected_df: DataFrame, sweep_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace the confusion counts at the selected thresholds with those from another sweep, or zeros for missing groups."""
    joined_df = selected_df.drop(*CONFUSION_CELLS).join(
        sweep_df.drop("threshold"), [*group_cols, "thousandths"], "left"
    )
    return joined_df.fillna(0, list(CONFUSION_CELLS))


def keep_or_retune_threshold(
    tuning_sweep_df: DataFrame,
    eval_sweep_df: DataFrame,
    group_cols: Sequence[str],
    floor: float = PRECISION_FLOOR,
) -> DataFrame:
    """Keep the tuning sweep's threshold if it meets the precision floor in the evaluation sweep; otherwise retune.

    Returns the selected row of `eval_sweep_df` per group, with `tuned_threshold`, `retuned_threshold` and `kept`.
    """
    tuned_df = select_best_recall(tuning_sweep_df, group_cols, [floor]).selectExpr(
        *group_cols, "threshold AS tuned_threshold"
    )
    retuned_df = select_best_recall(eval_sweep_df, group_cols, [floor]).selectExpr(
        *group_cols, "threshold AS retuned_threshold"
    )
    candidates_df = (
        eval_sweep_df.join(tuned_df, list(group_cols))
        .join(retuned_df, list(group_cols))
        .withColumn(
            "kept", F.expr("threshold = tuned_threshold") & meets_precision_floor(floor)
        )
        .filter("kept OR threshold = retuned_threshold")
    )
    return top_n_per_group(candidates_df, group_cols, F.desc("kept"))


def compute_operating_points(
    score_counts_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float | None = None,
) -> DataFrame:
    """Return each group's `threshold`, the confusion matrix and metrics at that threshold, and the AUC.

    If no threshold is given, selects the one with the best recall subject to the relaxed precision floors.
    """
    if threshold is not None:
        confusion_exprs = confusion_cell_exprs(
            predicted_label(F.col("score"), threshold) == 1
        )
        return with_classification_metrics(
            compute_roc_auc(score_counts_df, group_cols, confusion_exprs)
        ).withColumn("threshold", F.lit(float(threshold)))
    return with_classification_metrics(
        select_best_recall(sweep_with_auc(score_counts_df, group_cols), group_cols)
    )
