"""Derive best epochs and early stopping points from the per-epoch logs of tuning trials."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lesionlake.functions.numbers import finite_or_null
from lesionlake.operators.ordering import top_n_per_group
from lesionlake.sinks.tables import KeyedTable
from lesionlake.sources.tables import SCHEMAS

LOG_KEY = ("trial_id", "epoch")
LOG_RECENCY_COLUMNS = ("logged_at", "log_id")
LOGGED_METRICS = (
    "train_loss",
    "train_acc",
    "val_loss",
    "val_acc",
    "val_auc",
    "val_f1",
    "threshold",
)

_CURVE_SCHEMA = "trial_id BIGINT, epochs ARRAY<INT>, aucs ARRAY<DOUBLE>"
_CURVE_STATE_SCHEMA = (
    "epochs ARRAY<INT>, times ARRAY<BIGINT>, log_ids ARRAY<BIGINT>, aucs ARRAY<DOUBLE>"
)


@dataclass(frozen=True)
class EarlyStoppingMonitor:
    """Stop training once `metric` has not improved for `patience` epochs. `start` is the initial best value."""

    metric: str
    start: float
    patience: int


F1_MONITOR = EarlyStoppingMonitor("val_f1", start=-1.0, patience=6)
AUC_MONITOR = EarlyStoppingMonitor("val_auc", start=0.0, patience=12)


def nullify_non_finite_metrics(logs_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite metric values with null."""
    return logs_df.withColumns(
        {metric: finite_or_null(F.col(metric)) for metric in LOGGED_METRICS}
    )


def get_latest_log_records(logs_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per trial and epoch, since a restarted trial logs its epochs again."""
    return top_n_per_group(logs_df, LOG_KEY, *map(F.desc, LOG_RECENCY_COLUMNS))


def get_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table, which keeps the latest record per trial and epoch regardless of arrival order."""
    return KeyedTable(
        spark, path, SCHEMAS["trial_history"], LOG_KEY, LOG_RECENCY_COLUMNS
    )


def replay_early_stopping(
    logs_df: DataFrame,
    monitors: Sequence[EarlyStoppingMonitor] = (F1_MONITOR, AUC_MONITOR),
) -> DataFrame:
    """Return the epoch at which training would have stopped and the best epoch up to then, per trial and monitor.

    `logs_df` has one row per trial and epoch, so window partitions are bounded by a trial's epoch count.
    """
    stack_args = ", ".join(
        f"'{monitor.metric}', {monitor.metric}, {monitor.start}D, {monitor.patience}"
        for monitor in monitors
    )
    monitored_df = logs_df.selectExpr(
        *LOG_KEY,
        f"stack({len(monitors)}, {stack_args}) AS (monitor, value, start, patience)",
    )
    trial_window = Window.partitionBy("trial_id", "monitor").orderBy("epoch")
    preceding_window, cumulative_window = (
        trial_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    improvement = F.expr(
        "if(value > greatest(start, best_before), struct(step, epoch, value), NULL)"
    )
    return (
        monitored_df.withColumn("value", finite_or_null(F.col("value")))
        .withColumns(
            {
                "step": F.row_number().over(trial_window),
                "best_before": F.max("value").over(preceding_window),
            }
        )
        .withColumn(
            "best", F.last(improvement, ignorenulls=True).over(cumulative_window)
        )
        .groupBy("trial_id", "monitor")
        .agg(
            F.expr(
                "min(struct(epoch, best)) FILTER (WHERE step - coalesce(best.step, 0) >= patience) AS stop"
            ),
            F.expr("max(struct(epoch, best)) AS latest"),
        )
        .withColumn("ending", F.coalesce("stop", "latest"))
        .selectExpr(
            "trial_id",
            "monitor",
            "ending.best.epoch AS best_epoch",
            "ending.best.value AS best_value",
            "ending.epoch AS last_epoch",
            "stop IS NOT NULL AS stopped",
        )
    )


def track_auc_curves(stream_df: DataFrame) -> DataFrame:
    """Emit all sorted `epochs` and their `aucs` for each trial in a micro-batch. Non-finite AUCs become 0.

    A restarted epoch can overwrite the best value, so a running maximum is not sufficient. Each trial's state
    holds only the latest record per epoch, so it does not grow with restarts.
    """
    auc = F.coalesce(finite_or_null(F.col("val_auc")), F.lit(0.0)).alias("auc")
    logs_df = stream_df.select(
        *LOG_KEY, F.unix_micros("logged_at").alias("logged_at"), "log_id", auc
    )

    def update_trial_state(
        trial_key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_by_epoch = (
            {record[0]: record for record in zip(*state.get)} if state.exists else {}
        )
        for batch in batches:
            for record in zip(
                *(
                    batch[column].tolist()
                    for column in ("epoch", *LOG_RECENCY_COLUMNS, "auc")
                )
            ):
                latest_by_epoch[record[0]] = max(
                    record, latest_by_epoch.get(record[0], record)
                )
        epochs, timestamps, log_ids, aucs = map(
            list, zip(*sorted(latest_by_epoch.values()))
        )
        state.update((epochs, timestamps, log_ids, aucs))
        yield pd.DataFrame({"trial_id": trial_key, "epochs": [epochs], "aucs": [aucs]})

    grouped_logs = logs_df.groupBy("trial_id")
    return grouped_logs.applyInPandasWithState(
        update_trial_state,
        _CURVE_SCHEMA,
        _CURVE_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def select_best_epochs(curves_df: DataFrame) -> DataFrame:
    """Return each curve's first epoch with the highest positive validation AUC and the number of epochs logged since."""
    best_position = F.expr(
        "if(array_max(aucs) > 0, int(array_position(aucs, array_max(aucs))), 0)"
    )
    return curves_df.withColumn("place", best_position).selectExpr(
        "trial_id",
        "size(epochs) AS n_epochs",
        "array_max(epochs) AS last_epoch",
        "get(epochs, place - 1) AS best_epoch",
        "get(aucs, place - 1) AS best_auc",
        "size(epochs) - place AS epochs_since_best",
    )
