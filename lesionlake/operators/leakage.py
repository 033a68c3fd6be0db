"""Data leakage detection between the training and holdout splits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.columns import HOLDOUT_FILTER, TRAIN_FILTER
from lesionlake.operators.joins import lookup_join


def count_train_overlap(
    examples_df: DataFrame, match_keys: Mapping[str, Column]
) -> DataFrame:
    """Return val and test rows with the count of matching train rows per key, and a `leaked` flag for any match.

    `n_same_<name>` counts the matching train rows, and `n_same_<name>_other_label` counts those with a different
    `true_label`. Null keys never match. Train rows are aggregated before the join, so a very common key value
    does not cause join fan-out.
    """
    train_df = examples_df.filter(TRAIN_FILTER)
    holdout_df = examples_df.filter(HOLDOUT_FILTER)
    for name, key in match_keys.items():
        label_counts = F.array(
            *[F.count_if(F.col("true_label") == label) for label in (0, 1)]
        ).alias("_by_label")
        train_counts_df = (
            train_df.filter(key.isNotNull())
            .groupBy(key.alias("_trait"))
            .agg(label_counts)
        )
        holdout_df = lookup_join(
            holdout_df, key, train_counts_df, "_trait"
        ).withColumns(
            {
                f"n_same_{name}": F.expr("coalesce(_by_label[0] + _by_label[1], 0)"),
                f"n_same_{name}_other_label": F.expr(
                    "coalesce(get(_by_label, 1 - true_label), 0)"
                ),
            }
        )
        holdout_df = holdout_df.drop("_by_label")
    return holdout_df.withColumn(
        "leaked", sum(F.col(f"n_same_{name}") for name in match_keys) > 0
    )
