"""Jobs that evaluate previous runs from the scores logged for each view of each example.

Unless stated otherwise, an example's score is the mean over its views, and results are grouped by run and split.
Rows are deduplicated, and invalid scores are replaced with 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.columns import TEST_FILTER
from lesionlake.operators import averaging, curves, metrics
from lesionlake.operators.cleaning import fill_missing_categories
from lesionlake.operators.comparison import (
    compute_tta_gains,
    rank_runs,
    with_best_member_metrics,
)
from lesionlake.operators.metrics import CONFUSION_CELLS
from lesionlake.operators.thresholds import compute_operating_points
from lesionlake.plans.shared import RUN_SPLIT, read_scores
from lesionlake.sinks.csv_files import read_csv, overwrite_partitions
from lesionlake.sinks.reports import write_report
from lesionlake.sources.tables import read_table
from lesionlake.workspace import materialize, output_folder

PREDICTIONS_SCHEMA = """
    example_id BIGINT, image_path STRING, true_label INT, score FLOAT, pred_label INT, run_id BIGINT, split STRING
"""


def _read_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.count_by_score(read_scores(spark, data_dir), RUN_SPLIT)


def tta_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unaugmented score and the test-time augmentation (TTA) mean over all views, per run and example."""
    return averaging.average_views(read_table(spark, data_dir, "view_scores"))


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted sum of member run scores for each ensemble and example."""
    return averaging.blend_ensembles(
        read_scores(spark, data_dir), read_table(spark, data_dir, "model_runs")
    )


def write_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ids: Sequence[int] = (),
) -> DataFrame:
    """Write predictions at threshold 0.5 as CSV under `predictions`, and return that folder's full contents.

    Output is partitioned by run and split. Writing a run replaces all of its partitions, including those for splits
    it no longer has. Runs that have no scores or are excluded by `run_ids` are left unchanged.
    """
    folder = f"{output_folder(spark, 'write_predictions', output_dir)}/predictions"
    scores = read_scores(spark, data_dir)
    scores = scores.filter(F.col("run_id").isin(*run_ids)) if run_ids else scores
    paths = read_table(spark, data_dir, "split_rows").selectExpr(
        "example_id", "nullif(image_path, '') AS image_path"
    )
    predictions = metrics.with_predictions(scores.join(paths, "example_id", "left"))
    columns = ("example_id", "image_path", "true_label", "score", "pred_label")
    overwrite_partitions(
        materialize(predictions.select(*columns, *RUN_SPLIT)), folder, *RUN_SPLIT
    )
    published = read_csv(spark, folder, PREDICTIONS_SCHEMA)
    return published.select("run_id", "example_id", "split", *columns[1:])


def non_finite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, NaN and infinite view scores, which indicate a numerically unstable model."""
    return averaging.audit_invalid_scores(read_table(spark, data_dir, "view_scores"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 at threshold 0.5."""
    predictions = metrics.with_predictions(read_scores(spark, data_dir))
    return metrics.with_classification_metrics(
        metrics.confusion_matrix(predictions, RUN_SPLIT)
    )


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support with both averages, and write a text `report` per run."""
    folder = output_folder(spark, "classification_report", output_dir)
    run_metrics = materialize(binary_metrics(spark, data_dir))
    write_report(
        run_metrics,
        f"{folder}/report",
        F.format_string("Run %d, %s split", *RUN_SPLIT),
        ["run_id"],
    )
    return run_metrics.select(*RUN_SPLIT, F.inline(metrics.class_report()), "accuracy")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return curves.compute_roc_auc(_read_score_counts(spark, data_dir), RUN_SPLIT)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC of each view from binned scores. Only pairs less than 0.001 apart can be miscounted."""
    group_cols = (*RUN_SPLIT, "view_no")
    views = averaging.deduplicate_views(read_table(spark, data_dir, "view_scores"))
    return curves.compute_roc_auc(
        curves.count_by_score_bin(views, group_cols), group_cols
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the precision-recall curve, with prevalence as the baseline."""
    return curves.compute_average_precision(
        _read_score_counts(spark, data_dir), RUN_SPLIT
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve, dropping intermediate points that do not affect its shape."""
    return curves.compute_roc_curve(_read_score_counts(spark, data_dir), RUN_SPLIT)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    return curves.compute_pr_curve(_read_score_counts(spark, data_dir), RUN_SPLIT)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin score histogram for each class."""
    return metrics.compute_score_histogram(read_scores(spark, data_dir), RUN_SPLIT)


def cohort_metrics(
    spark: SparkSession, data_dir: str, cohort: str = "fitzpatrick"
) -> DataFrame:
    """Compute metrics at threshold 0.5 for each value of the categorical column `cohort` (skin type by default)."""
    group_cols = (*RUN_SPLIT, "cohort")
    cohorts = read_table(spark, data_dir, "split_rows").select(
        "example_id", F.col(cohort).alias("cohort")
    )
    scored = fill_missing_categories(
        read_scores(spark, data_dir).join(cohorts, "example_id", "left"), ["cohort"]
    )
    operating_points = compute_operating_points(
        curves.count_by_score(scored, group_cols), group_cols, threshold=0.5
    )
    return operating_points.select(
        *group_cols, *CONFUSION_CELLS, "precision", "recall", "auc"
    )


def tta_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain of TTA over the unaugmented pass, each at its own threshold, on examples with both scores."""
    group_cols = (*RUN_SPLIT, "pass_name")
    passes = averaging.unpivot_passes(
        tta_average(spark, data_dir).filter("single_score IS NOT NULL")
    )
    return compute_tta_gains(
        compute_operating_points(curves.count_by_score(passes, group_cols), group_cols),
        RUN_SPLIT,
    )


def ensemble_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ensemble's gain in AUC and true positives over its best member on the same examples, per split."""
    ensemble_cols = ("ensemble_id", "split")
    group_cols = ("ensemble_id", "split", "member_no")
    scored = averaging.get_blend_and_member_scores(
        read_scores(spark, data_dir), read_table(spark, data_dir, "model_runs")
    )
    operating_points = with_best_member_metrics(
        compute_operating_points(curves.count_by_score(scored, group_cols), group_cols),
        ensemble_cols,
    )
    gain_exprs = ("auc - best_member_auc AS auc_gain", "tp - best_member_tp AS tp_gain")
    blends = operating_points.filter(F.col("member_no") == averaging.BLEND_MEMBER_NO)
    return blends.selectExpr(*ensemble_cols, "threshold", "auc", "tp", *gain_exprs)


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs on the test split and report each run's gain in true positives over the first run."""
    ranked = rank_runs(
        compute_operating_points(
            _read_score_counts(spark, data_dir).filter(TEST_FILTER), RUN_SPLIT
        ),
        ["split"],
    )
    leaderboard = ranked.join(
        read_table(spark, data_dir, "model_runs"), "run_id", "left"
    )
    return leaderboard.select(
        "run_id",
        "run_name",
        "place",
        "auc",
        "threshold",
        "tp",
        "precision",
        "recall",
        "tp_gain",
    )
