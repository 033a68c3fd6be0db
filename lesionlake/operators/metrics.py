"""Confusion matrices and derived classification metrics.

Inputs are scored examples: rows with a finite `score` and a `true_label`. `group_cols` identifies each
evaluation, so one job covers any number of runs, epochs or cohorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.columns import CLASS_NAMES
from lesionlake.functions.numbers import NEUTRAL_SCORE, predicted_label, safe_divide

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
METRIC_NAMES = ("accuracy", "precision", "recall", "f1")


def with_predictions(
    scored_df: DataFrame, threshold: Column | float = NEUTRAL_SCORE
) -> DataFrame:
    """Add `pred_label`, which is 1 where the score is at or above the threshold."""
    return scored_df.withColumn(
        "pred_label", predicted_label(F.col("score"), threshold)
    )


def confusion_matrix(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count true and false positives and negatives among rows with a `pred_label`."""
    return predictions_df.groupBy(*group_cols).agg(
        F.expr("count_if(pred_label = 1 AND true_label = 1) AS tp"),
        F.expr("count_if(pred_label = 1 AND true_label = 0) AS fp"),
        F.expr("count_if(pred_label = 0 AND true_label = 1) AS fn"),
        F.expr("count_if(pred_label = 0 AND true_label = 0) AS tn"),
    )


def _class_metric_exprs(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp_col, F.expr(f"{tp_col} + {fp_col}")),
        "recall": safe_divide(tp_col, F.expr(f"{tp_col} + {fn_col}")),
        "f1": safe_divide(
            F.expr(f"2 * {tp_col}"), F.expr(f"2 * {tp_col} + {fp_col} + {fn_col}")
        ),
    }


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion matrices. A zero denominator gives 0."""
    accuracy = safe_divide(F.expr("tp + tn"), F.expr("tp + fp + fn + tn"))
    return confusion_df.withColumns(
        {"accuracy": accuracy, **_class_metric_exprs("tp", "fp", "fn")}
    )


def class_report() -> Column:
    """Build an array of per-class metrics and their macro and weighted averages from confusion matrix columns."""
    negative = _class_metric_exprs("tn", "fn", "fp")
    positive = _class_metric_exprs("tp", "fp", "fn")
    n_negative = F.expr("tn + fp")
    n_positive = F.expr("tp + fn")
    n = F.expr("tp + fp + fn + tn")
    macro = {metric: (negative[metric] + positive[metric]) / 2 for metric in positive}
    weighted = {
        metric: safe_divide(
            negative[metric] * n_negative + positive[metric] * n_positive, n
        )
        for metric in positive
    }

    def build_entry(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [value.alias(metric) for metric, value in metrics.items()]
        return F.struct(
            F.lit(name).alias("entry"), *metric_cols, support.alias("support")
        )

    return F.array(
        build_entry(CLASS_NAMES[0], negative, n_negative),
        build_entry(CLASS_NAMES[1], positive, n_positive),
        build_entry("macro avg", macro, n),
        build_entry("weighted avg", weighted, n),
    )


def compute_score_histogram(
    scored_df: DataFrame, group_cols: Sequence[str], bins: int = 40
) -> DataFrame:
    """Compute the count and density of each class in equal-width score bins from 0 to 1.

    Empty bins are included, and a score of 1 falls in the last bin.
    """
    bin_sql = f"if(score BETWEEN 0 AND 1, least(int(floor({bins} * double(score))), {bins - 1}), -1) AS bin_no"
    counts_df = scored_df.groupBy(*group_cols, "true_label", F.expr(bin_sql)).agg(
        F.expr("count(*) AS n")
    )
    return (
        counts_df.groupBy(*group_cols, "true_label")
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin_no, n))) AS filled"),
            F.expr("sum(if(bin_no >= 0, n, 0)) AS binned"),
        )
        .withColumn("bin_no", F.expr(f"explode(sequence(0, {bins - 1}))"))
        .withColumn("n", F.expr("coalesce(try_element_at(filled, bin_no), 0)"))
        .select(
            *group_cols,
            "true_label",
            "bin_no",
            "n",
            safe_divide(F.expr(f"{bins} * n"), "binned").alias("density"),
        )
    )
