"""Compute losses and per-epoch metrics from the logits logged during training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lesionlake.columns import TRAIN_FILTER, VAL_FILTER
from lesionlake.functions.losses import Loss
from lesionlake.functions.numbers import finite_or_null, sigmoid, softplus
from lesionlake.operators.curves import (
    compute_roc_auc,
    confusion_cell_exprs,
    count_by_score,
)
from lesionlake.operators.metrics import with_classification_metrics
from lesionlake.operators.thresholds import (
    F_SCORE_GRID,
    select_best_f_score,
    sweep_thresholds,
)

EPOCH_KEY = ("run_id", "epoch")
EPOCH_SPLIT_KEY = (*EPOCH_KEY, "split")

_ROW_COUNT_EXPRS = ("count(margin) AS n_rows", "count_if(margin IS NULL) AS n_bad")


def compute_margins(logits_df: DataFrame, target_col: str = "true_label") -> DataFrame:
    """Return deduplicated rows with `margin` (null if a logit is null or non-finite) and `target` clipped to [0, 1]."""
    margin = finite_or_null(F.expr("double(logit_1) - double(logit_0)"))
    clipped_target = F.expr(f"least(greatest({target_col}, 0Y), 1Y) AS target")
    return logits_df.select(
        *EPOCH_SPLIT_KEY,
        "batch_id",
        "slot",
        "true_label",
        clipped_target,
        margin.alias("margin"),
    ).distinct()


def compute_mean_losses(margins_df: DataFrame, losses: Mapping[str, Loss]) -> DataFrame:
    """Compute valid and invalid row counts and the mean of each loss per run, epoch and split."""
    mean_exprs = [
        F.avg(loss.of_row(F.col("margin"), F.col("target"))).alias(name)
        for name, loss in losses.items()
    ]
    return margins_df.groupBy(*EPOCH_SPLIT_KEY).agg(
        *map(F.expr, _ROW_COUNT_EXPRS), *mean_exprs
    )


def compute_batch_weighted_loss(margins_df: DataFrame, loss: Loss) -> DataFrame:
    """Like `compute_mean_losses`, but first normalise each batch's loss by the sum of its class weights."""
    margin, target = F.col("margin"), F.col("target")
    weight = F.when(margin.isNotNull(), loss.weight(target))
    batches_df = margins_df.groupBy(*EPOCH_SPLIT_KEY, "batch_id").agg(
        *map(F.expr, _ROW_COUNT_EXPRS),
        F.try_divide(F.sum(loss.of_row(margin, target)), F.sum(weight)).alias("loss"),
    )
    return batches_df.groupBy(*EPOCH_SPLIT_KEY).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_bad) AS n_bad"),
        F.expr("try_divide(sum(n_rows * loss), sum(n_rows)) AS loss"),
    )


def _compute_training_metrics(logits_df: DataFrame, loss: Loss) -> DataFrame:
    batches_df = (
        compute_margins(logits_df.filter(f"NOT ({VAL_FILTER})"), "soft_label")
        .groupBy(*EPOCH_SPLIT_KEY, "batch_id")
        .agg(
            *map(F.expr, _ROW_COUNT_EXPRS),
            F.sum(loss.of_row(F.col("margin"), F.col("target"))).alias("loss"),
            F.expr("count_if(int(margin > 0) = true_label) AS n_correct"),
        )
    )
    valid_batch_filter = f"FILTER (WHERE {TRAIN_FILTER} AND n_bad = 0)"
    return batches_df.groupBy(*EPOCH_KEY).agg(
        F.expr(f"count_if({TRAIN_FILTER} AND n_bad > 0) AS skipped_batches"),
        F.expr(
            f"sum(loss) {valid_batch_filter} / sum(n_rows) {valid_batch_filter} AS train_loss"
        ),
        F.expr(
            f"sum(n_correct) {valid_batch_filter} / sum(n_rows) {valid_batch_filter} AS train_acc"
        ),
    )


def _compute_validation_metrics(logits_df: DataFrame) -> DataFrame:
    scored_df = compute_margins(logits_df.filter(VAL_FILTER)).withColumn(
        "score", F.expr("coalesce(margin, 0)")
    )
    counts_df = count_by_score(
        scored_df, EPOCH_KEY, n_bad=F.expr("int(margin IS NULL)")
    )
    margin = F.col("score")
    extra_sums = {
        "n_bad": F.col("n_bad"),
        "n_correct": F.expr("if(score > 0, positives, negatives)"),
        "loss": F.col("positives") * softplus(-margin)
        + F.col("negatives") * softplus(margin),
        **confusion_cell_exprs(margin >= 0),
    }
    return with_classification_metrics(
        compute_roc_auc(counts_df, EPOCH_KEY, extra_sums)
    ).selectExpr(
        *EPOCH_KEY,
        "if(n_bad = 0, loss / (n_positive + n_negative), NULL) AS val_loss",
        "n_correct / (n_positive + n_negative) AS val_acc",
        *[
            f"{metric} AS val_{metric}"
            for metric in ("auc", "precision", "recall", "f1")
        ],
    )


def summarize_epochs(logits_df: DataFrame, training_loss: Loss) -> DataFrame:
    """Build the training history, with one row per run and epoch.

    Training batches containing a null or non-finite logit are skipped entirely. In validation, such a row gets
    margin 0 and makes the loss null. Ties are predicted as label 0 for accuracy and label 1 for precision and recall.
    """
    history_df = _compute_training_metrics(logits_df, training_loss).join(
        _compute_validation_metrics(logits_df), list(EPOCH_KEY), "full"
    )
    return history_df.fillna(0, ["skipped_batches"])


def compute_threshold_history(logits_df: DataFrame) -> DataFrame:
    """Return the threshold with the best validation F1 per run and epoch, flagging improvements over all prior epochs."""
    scored_df = compute_margins(logits_df.filter(VAL_FILTER)).withColumn(
        "score", sigmoid(F.expr("coalesce(margin, 0)"))
    )
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_classification_metrics(
            select_best_f_score(
                sweep_thresholds(scored_df, EPOCH_KEY, F_SCORE_GRID), EPOCH_KEY
            )
        )
        .withColumn("best_before", F.max("f1").over(preceding_window))
        .selectExpr(
            *EPOCH_KEY,
            "threshold AS val_threshold",
            "f1 AS val_f1",
            "accuracy AS val_acc",
            "coalesce(f1 > best_before, true) AS improved",
        )
    )
