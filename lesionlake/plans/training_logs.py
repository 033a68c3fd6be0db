"""Jobs that process training logs: per-batch logits and per-epoch metric records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.functions.losses import FOCAL_PRESETS, balanced_loss, smoothed_loss
from lesionlake.operators import epochs, history
from lesionlake.operators.balancing import count_by_class
from lesionlake.operators.epochs import EPOCH_SPLIT_KEY
from lesionlake.plans.shared import read_train_labels
from lesionlake.sinks.csv_files import write_sorted_csv
from lesionlake.sources.tables import read_table
from lesionlake.workspace import materialize, output_folder


def smoothed_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's class-weighted, label-smoothed loss on the soft labels, per run, epoch and split."""
    margins = epochs.compute_margins(
        read_table(spark, data_dir, "epoch_logits"), "soft_label"
    )
    return epochs.compute_mean_losses(
        margins,
        {"loss": smoothed_loss(count_by_class(read_train_labels(spark, data_dir)))},
    )


def balanced_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's class-balanced loss, normalised within each batch, per run, epoch and split."""
    margins = epochs.compute_margins(read_table(spark, data_dir, "epoch_logits"))
    return epochs.compute_batch_weighted_loss(
        margins, balanced_loss(count_by_class(read_train_labels(spark, data_dir)))
    )


def focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the focal loss for each preset, per run, epoch and split."""
    losses = epochs.compute_mean_losses(
        epochs.compute_margins(read_table(spark, data_dir, "epoch_logits")),
        FOCAL_PRESETS,
    )
    by_preset = losses.unpivot(
        [*EPOCH_SPLIT_KEY, "n_rows", "n_bad"], list(FOCAL_PRESETS), "preset", "loss"
    )
    return by_preset.select(*EPOCH_SPLIT_KEY, "preset", "n_rows", "n_bad", "loss")


def epoch_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's per-epoch history and write it to `history`, one CSV file per run."""
    folder = output_folder(spark, "epoch_summary", output_dir)
    loss = smoothed_loss(count_by_class(read_train_labels(spark, data_dir)))
    summary = materialize(
        epochs.summarize_epochs(read_table(spark, data_dir, "epoch_logits"), loss)
    )
    write_sorted_csv(summary, f"{folder}/history", ["run_id"], ["epoch"])
    return summary


def epoch_threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the threshold with the best validation F1 across epochs."""
    return epochs.compute_threshold_history(read_table(spark, data_dir, "epoch_logits"))


def merge_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert the trial log into the `history` table, keeping the latest record for each trial and epoch.

    Records are upserted in arrival order, in `deliveries` batches that are committed separately.
    """
    table = history.get_history_table(
        spark, f"{output_folder(spark, 'merge_history', output_dir)}/history"
    )
    log_records = history.nullify_non_finite_metrics(
        read_table(spark, data_dir, "trial_history")
    )
    first_id, last_id = log_records.selectExpr(
        "coalesce(min(log_id), 0)", "coalesce(max(log_id), 0)"
    ).first()
    ids_per_batch = (last_id - first_id) // deliveries + 1
    for start in range(first_id, last_id + 1, ids_per_batch):
        batch = log_records.filter(
            F.col("log_id").between(start, min(start + ids_per_batch - 1, last_id))
        )
        table.upsert(history.get_latest_log_records(batch))
    return table.read().select(*history.LOG_KEY, "log_id", *history.LOGGED_METRICS)


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping on validation F1 or AUC, returning each trial's stop epoch and best epoch up to then."""
    return history.replay_early_stopping(
        history.get_latest_log_records(read_table(spark, data_dir, "trial_history"))
    )
