"""Training epoch plans as DataFrames: example order, batch assignment, and CutMix/MixUp modes and partners.

Planning uses only keys, so image data can be joined last. `examples_df` has `example_id` and `true_label`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.draws import DEFAULT_SEED, KeyedRandom
from lesionlake.operators.balancing import compute_class_probabilities, count_by_class
from lesionlake.operators.joins import lookup_join
from lesionlake.operators.ordering import with_random_positions

BATCH_SIZE = 16

_INDEX_ROW_BYTES = 48


@dataclass(frozen=True)
class MixSchedule:
    """CutMix and MixUp probabilities for batches containing a positive example, starting at `first_epoch`."""

    first_epoch: int = 6
    cutmix_chance: float = 0.5
    mixup_chance: float = 0.3
    mixup_alpha: float = 0.4


def sample_without_replacement(
    df: DataFrame, key_col: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `n` values of the unique `key_col` without replacement, adding `sample_no` and `n_candidates`."""
    sampled_df = (
        df.select(KeyedRandom(key_col, seed=seed).bits("sample").alias("lot"), key_col)
        .orderBy("lot", key_col)
        .limit(n)
    )
    return (
        sampled_df.agg(
            F.expr(
                f"sort_array(collect_list(struct(lot, {key_col}))).{key_col} AS drawn"
            )
        )
        .select(
            F.posexplode("drawn").alias("place", key_col),
            df.agg(F.count("*")).scalar().alias("n_candidates"),
        )
        .selectExpr("place + 1 AS sample_no", key_col, "n_candidates")
    )


def shuffle_epochs(
    examples_df: DataFrame, epochs: int, seed: int = DEFAULT_SEED, first_epoch: int = 1
) -> DataFrame:
    """Repeat each example once per `epoch` in a new random order, adding `position` and `group_size`."""
    repeated_df = examples_df.withColumn(
        "epoch", F.expr(f"explode(sequence({first_epoch}, {first_epoch + epochs - 1}))")
    )
    return with_random_positions(
        repeated_df, "example_id", ["epoch"], purpose="shuffle", seed=seed
    )


def resample_epochs(
    examples_df: DataFrame,
    epochs: int,
    balance: float,
    percent: int = 100,
    seed: int = DEFAULT_SEED,
    first_epoch: int = 1,
) -> DataFrame:
    """Draw `group_size` independent samples with replacement per `epoch`, equal to `percent` of the example count.

    Examples within a class have equal weight, so each draw picks a class and then an index within it. Examples are
    indexed contiguously by class, which turns weighted sampling into an equi-join.
    """
    class_counts = count_by_class(examples_df)
    n_examples = sum(class_counts.values())
    n_draws = n_examples * percent // 100
    offsets = dict(zip(class_counts, accumulate(class_counts.values(), initial=0)))
    cumulative_probs = dict(
        zip(
            class_counts,
            accumulate(
                compute_class_probabilities(class_counts, balance).values(), initial=0.0
            ),
        )
    )
    null_long = F.lit(None).cast("long")

    class_offset = F.coalesce(
        *[
            F.when(F.col("true_label") == label, offsets[label])
            for label in class_counts
        ],
        null_long,
    )
    keys_df = examples_df.select("example_id", "true_label")
    indexed_df = with_random_positions(
        keys_df, "example_id", ["true_label"], purpose="numbering", seed=seed
    )
    indexed_df = indexed_df.select(
        (class_offset + F.col("position")).alias("number"), *keys_df.columns
    )

    rng = KeyedRandom("epoch", "position", seed=seed)
    index_cases = [
        F.when(
            rng.unit("class") >= cumulative_probs[label],
            rng.below("member", class_counts[label]) + offsets[label],
        )
        for label in reversed(class_counts)
    ]
    draws_df = examples_df.sparkSession.range(epochs * n_draws).selectExpr(
        f"int(id div {n_draws}) + {first_epoch} AS epoch",
        f"id % {n_draws} AS position",
        f"{n_draws}L AS group_size",
    )
    return lookup_join(
        draws_df,
        F.coalesce(*index_cases, null_long),
        indexed_df,
        "number",
        n_examples * _INDEX_ROW_BYTES,
    )


def assign_batches(ordered_df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Replace `position` and `group_size` with `batch_no`, `slot` and `batch_size`. A final partial batch is kept."""
    return ordered_df.selectExpr(
        "*",
        f"position div {batch_size} AS batch_no",
        f"int(position % {batch_size}) AS slot",
        f"int(least({batch_size}, group_size - position + position % {batch_size})) AS batch_size",
    ).drop("position", "group_size")


def pair_within_batches(
    batched_df: DataFrame, batch_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a partner using a random permutation of its batch. A row may be paired with itself.

    Returns the batch keys, `has_positive`, and `slot`, `example_id` and `true_label` with their counterparts
    `partner_slot`, `partner_id` and `partner_label`. Each group is one batch, so the collected arrays stay small.
    """
    return (
        batched_df.withColumn(
            "lot", KeyedRandom(*batch_cols, "slot", seed=seed).bits("partner")
        )
        .groupBy(*batch_cols)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(lot, slot, example_id, true_label))) AS drawn"
            )
        )
        .selectExpr(
            *batch_cols,
            "drawn",
            "sort_array(arrays_zip(drawn.slot, drawn.example_id, drawn.true_label)) AS members",
            "array_contains(drawn.true_label, 1) AS has_positive",
        )
        .selectExpr(*batch_cols, "has_positive", "inline(arrays_zip(members, drawn))")
        .selectExpr(
            *batch_cols,
            "has_positive",
            "members.*",
            "drawn.slot AS partner_slot",
            "drawn.example_id AS partner_id",
            "drawn.true_label AS partner_label",
        )
    )


def assign_mix_modes(
    paired_df: DataFrame,
    schedule: MixSchedule = MixSchedule(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each batch's `mix_mode`: 'cutmix', 'mixup' or 'clean'. Partner columns are set to null in clean batches."""
    random_value = KeyedRandom("epoch", "batch_no", seed=seed).unit("mix mode")
    mode = (
        F.when(F.expr(f"epoch < {schedule.first_epoch} OR NOT has_positive"), "clean")
        .when(random_value < schedule.cutmix_chance, "cutmix")
        .when(random_value < schedule.cutmix_chance + schedule.mixup_chance, "mixup")
        .otherwise("clean")
    )
    partner_cols = ("partner_slot", "partner_id", "partner_label")
    masked_cols = {
        column: F.expr(f"if(mix_mode = 'clean', NULL, {column})")
        for column in partner_cols
    }
    return paired_df.withColumn("mix_mode", mode).withColumns(masked_cols)
