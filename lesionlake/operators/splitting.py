"""Train, validation and test splits that keep all rows of a patient together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.execution import collect_summary
from lesionlake.functions.draws import DEFAULT_SEED, KeyedRandom
from lesionlake.operators.ordering import with_random_positions

HELD_OUT_PERCENT = 30


def split_by_group(
    df: DataFrame,
    group_col: str = "record_id",
    held_out_percent: int = HELD_OUT_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`, holding out an exact percentage of groups and assigning half of those to 'test'. Counts round up.

    The distinct group keys are shuffled only to find two cutoffs: the last test group and the last held-out group.
    Each row's group hash is compared with these, so the rows are never shuffled and skewed groups add no cost.
    Rows with a null group key are dropped.
    """
    df = df.filter(F.isnotnull(group_col))
    group_hash = KeyedRandom(group_col, seed=seed).bits("split")
    cutoffs = collect_summary(
        with_random_positions(
            df.select(group_col).distinct(), group_col, purpose="split", seed=seed
        )
        .withColumn(
            "n_held_out", F.expr(f"(group_size * {held_out_percent} + 99) div 100")
        )
        .withColumn("n_test", F.expr("(n_held_out + 1) div 2"))
        .filter("position + 1 IN (n_test, n_held_out)")
        .select(group_hash, group_col, F.expr("if(position < n_test, 'test', 'val')"))
    )
    held_out_cases = [
        F.when(
            (group_hash < cutoff_hash)
            | ((group_hash == cutoff_hash) & (F.col(group_col) <= cutoff_group)),
            split,
        )
        for cutoff_hash, cutoff_group, split in sorted(cutoffs)
    ]
    return df.withColumn("split", F.coalesce(*held_out_cases, F.lit("train")))


def split_by_hash(
    df: DataFrame,
    group_col: str = "record_id",
    held_out_percent: int = HELD_OUT_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split` from the group key's hash alone. Proportions are approximate, but new data never reassigns a group."""
    random_value = KeyedRandom(group_col, seed=seed).uniform("split", 0, 100)
    split = (
        F.when(random_value < held_out_percent / 2, "test")
        .when(random_value < held_out_percent, "val")
        .otherwise("train")
    )
    return df.filter(F.isnotnull(group_col)).withColumn("split", split)


def compute_split_sizes(df: DataFrame, group_col: str = "record_id") -> DataFrame:
    return df.groupBy("split").agg(
        F.expr("count(*) AS n_rows"), F.count_distinct(group_col).alias("n_patients")
    )
