"""Class counts and weights that correct for class imbalance, since melanomas are rare."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionlake.execution import collect_summary

FULL_BALANCE = 1.0
PARTIAL_BALANCE = 0.7


def count_by_class(examples_df: DataFrame) -> dict[int, int]:
    """Return the number of examples for each `true_label` present, sorted by label."""
    return dict(sorted(collect_summary(examples_df.groupBy("true_label").count())))


def class_shares(df: DataFrame, label_col: str = "true_label") -> DataFrame:
    """Return each class's count `n` and `share`, with the `split_size`, per split and overall (as split 'all')."""
    return (
        df.groupBy("split", label_col)
        .count()
        .groupingSets([("split", label_col), (label_col,)], "split", label_col)
        .agg(F.expr("sum(count) AS n"), F.expr("grouping(split) = 1 AS overall"))
        .withColumn(
            "split_size", F.sum("n").over(Window.partitionBy("overall", "split"))
        )
        .selectExpr(
            "if(overall, 'all', split) AS split",
            "split_size",
            label_col,
            "n",
            "n / split_size AS share",
        )
    )


def compute_loss_weights(examples_df: DataFrame) -> DataFrame:
    """Return each class's count `n` and weights: `balanced`, N / (K * n), and `normalised`, 1 / n scaled to sum to 2."""
    return (
        examples_df.groupBy("true_label")
        .agg(F.expr("count(*) AS n"))
        .agg(
            F.expr("collect_list(struct(true_label, n)) AS classes"),
            F.expr("avg(n) AS mean_size"),
            F.expr("sum(1 / n) AS inverse_sum"),
        )
        .selectExpr("inline(classes)", "mean_size", "inverse_sum")
        .selectExpr(
            "true_label",
            "n",
            "mean_size / n AS balanced",
            "2 / n / inverse_sum AS normalised",
        )
    )


def compute_sampling_weights(
    class_counts: Mapping[int, int], balance: float
) -> dict[int, float]:
    """Return the per-example sampling weight of each class. A `balance` of 0 is uniform; 1 is fully class-balanced."""
    total = sum(class_counts.values())
    return {
        label: balance / count + (1 - balance) / total
        for label, count in class_counts.items()
    }


def compute_class_probabilities(
    class_counts: Mapping[int, int], balance: float
) -> dict[int, float]:
    """Return the probability of sampling each class under `compute_sampling_weights`."""
    class_weights = {
        label: weight * class_counts[label]
        for label, weight in compute_sampling_weights(class_counts, balance).items()
    }
    return {
        label: class_weight / sum(class_weights.values())
        for label, class_weight in class_weights.items()
    }


def with_sampling_weights(
    examples_df: DataFrame, balance: float = PARTIAL_BALANCE
) -> DataFrame:
    """Add `balanced_weight`, the `blended_weight` for `balance`, and the latter's sampling probability `draw_chance`."""
    class_counts = count_by_class(examples_df)
    example_probs = {
        label: class_prob / class_counts[label]
        for label, class_prob in compute_class_probabilities(
            class_counts, balance
        ).items()
    }
    return examples_df.withColumns(
        {
            "balanced_weight": _map_label_to_value(
                compute_sampling_weights(class_counts, FULL_BALANCE)
            ),
            "blended_weight": _map_label_to_value(
                compute_sampling_weights(class_counts, balance)
            ),
            "draw_chance": _map_label_to_value(example_probs),
        }
    )


def _map_label_to_value(values_by_label: Mapping[int, float]) -> Column:
    cases = [
        F.when(F.col("true_label") == label, value)
        for label, value in values_by_label.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("double"))
