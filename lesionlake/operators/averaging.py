"""Score aggregation across the views of an example and across the runs of an ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lesionlake.functions.numbers import finite_or_null, score_or_neutral

SCORED_EXAMPLE_COLUMNS = ("run_id", "example_id", "split", "true_label")
BLEND_MEMBER_NO = 0

_BLENDED_EXAMPLE_COLUMNS = ("ensemble_id", "example_id", "split", "true_label")
_BLOCK_BITS = 3
_BLOCK_SLOTS = tuple(f"view_{slot}" for slot in range(1 << _BLOCK_BITS))


def _pivot_view_blocks(view_scores_df: DataFrame) -> DataFrame:
    """Pivot to one row per run, example and block of eight view numbers, with one column per view.

    Duplicates map to the same cell, so partial aggregation removes them before the shuffle, which then carries one
    row per example instead of one per view.
    """
    slotted_df = view_scores_df.select(
        *SCORED_EXAMPLE_COLUMNS,
        F.shiftright("view_no", _BLOCK_BITS).alias("block"),
        F.expr(f"pmod(view_no, {len(_BLOCK_SLOTS)}) AS slot"),
        score_or_neutral(F.col("score")).alias("score"),
    )
    pivot_exprs = [
        F.expr(f"max(if(slot = {slot}, score, NULL)) AS {name}")
        for slot, name in enumerate(_BLOCK_SLOTS)
    ]
    return slotted_df.groupBy(*SCORED_EXAMPLE_COLUMNS, "block").agg(*pivot_exprs)


def deduplicate_views(view_scores_df: DataFrame) -> DataFrame:
    """Return one row per view, replacing invalid scores with the neutral score."""
    return (
        _pivot_view_blocks(view_scores_df)
        .select(
            *SCORED_EXAMPLE_COLUMNS,
            "block",
            F.posexplode(F.array(*_BLOCK_SLOTS)).alias("slot", "score"),
        )
        .filter("score IS NOT NULL")
        .selectExpr(
            *SCORED_EXAMPLE_COLUMNS,
            f"block * {len(_BLOCK_SLOTS)} + slot AS view_no",
            "score",
        )
    )


def average_views(view_scores_df: DataFrame) -> DataFrame:
    """Compute `n_views`, the unaugmented view's `single_score` and the mean `tta_score` per run and example.

    The first eight views are pivoted into columns, which deduplicates them before the single shuffle. Only views
    beyond those need an extra shuffle to deduplicate. If there are none, file statistics skip their scan and adaptive
    query execution prunes that branch.
    """
    views_df = view_scores_df.select(
        *SCORED_EXAMPLE_COLUMNS,
        "view_no",
        score_or_neutral(F.col("score")).alias("score"),
    )
    is_pivoted = f"view_no BETWEEN 0 AND {len(_BLOCK_SLOTS) - 1}"
    pivot_exprs = [
        f"max(if(view_no = {slot}, score, NULL)) AS {name}"
        for slot, name in enumerate(_BLOCK_SLOTS)
    ]
    overflow_exprs = (
        f"count_if(NOT ({is_pivoted})) AS n_further",
        f"sum(if({is_pivoted}, 0D, score)) AS further",
    )
    totals_df = (
        views_df.filter(is_pivoted)
        .union(views_df.filter(f"NOT ({is_pivoted})").distinct())
        .groupBy(*SCORED_EXAMPLE_COLUMNS)
        .agg(*map(F.expr, (*pivot_exprs, *overflow_exprs)))
    )
    count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in _BLOCK_SLOTS)
    sum_expr = " + ".join(f"coalesce(double({name}), 0)" for name in _BLOCK_SLOTS)
    return totals_df.selectExpr(
        *SCORED_EXAMPLE_COLUMNS,
        f"int({count_expr} + n_further) AS n_views",
        "double(view_0) AS single_score",
        f"({sum_expr} + further) / n_views AS tta_score",
    )


def compute_example_scores(view_scores_df: DataFrame) -> DataFrame:
    """Compute the `score` per run and example as the mean over its views, cast to FLOAT."""
    return average_views(view_scores_df).selectExpr(
        *SCORED_EXAMPLE_COLUMNS, "float(tta_score) AS score"
    )


def unpivot_passes(averaged_df: DataFrame, score_type: str = "float") -> DataFrame:
    """Unpivot `single_score` and `tta_score` into two rows with a `pass_name` and a `score`."""
    stack_expr = f"stack(2, 'single', {score_type}(single_score), 'tta', {score_type}(tta_score)) AS (pass_name, score)"
    return averaged_df.selectExpr("*", stack_expr).drop("single_score", "tta_score")


def _aggregate_ensemble_scores(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the blended `score` and a small array of `members` scores, numbered from 1, per ensemble and example."""
    ensemble_window = Window.partitionBy("ensemble_id")
    members_df = runs_df.filter("ensemble_id IS NOT NULL").select(
        "run_id",
        "ensemble_id",
        "weight",
        F.count("*").over(ensemble_window).cast("int").alias("n_members"),
        F.row_number().over(ensemble_window.orderBy("run_id")).alias("member_no"),
    )
    return (
        scores_df.join(members_df, "run_id")
        .groupBy(*_BLENDED_EXAMPLE_COLUMNS, "n_members")
        .agg(
            F.expr("sum(weight * score) AS blended"),
            F.expr("count(*) AS n_scored"),
            F.expr("collect_list(struct(member_no, score)) AS members"),
        )
        .filter("n_scored = n_members")
        .selectExpr(
            *_BLENDED_EXAMPLE_COLUMNS, "n_members", "blended AS score", "members"
        )
    )


def blend_ensembles(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute the weighted sum of member scores, keeping only examples scored by every member of the ensemble."""
    return _aggregate_ensemble_scores(scores_df, runs_df).drop("members")


def get_blend_and_member_scores(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the blended FLOAT score as `member_no` 0 and each member's score, for the blended examples only."""
    blend_expr = f"struct({BLEND_MEMBER_NO} AS member_no, float(score) AS score)"
    return _aggregate_ensemble_scores(scores_df, runs_df).selectExpr(
        *_BLENDED_EXAMPLE_COLUMNS, f"inline(array_append(members, {blend_expr}))"
    )


def audit_invalid_scores(view_scores_df: DataFrame) -> DataFrame:
    """Count the null, NaN and infinite scores and the affected examples per run and split."""
    totals_df = (
        average_views(view_scores_df)
        .groupBy("run_id", "split")
        .agg(
            F.expr("sum(n_views) AS n_scores"),
            F.expr("sum(n_views * tta_score) / sum(n_views) AS mean_score"),
        )
    )
    invalid_counts_df = (
        view_scores_df.filter(finite_or_null(F.col("score")).isNull())
        .select("run_id", "split", "example_id", "view_no", "score")
        .distinct()
        .groupBy("run_id", "split")
        .agg(
            F.expr("count_if(score IS NULL) AS n_null"),
            F.expr("count_if(isnan(score)) AS n_nan"),
            F.expr("count_if(abs(score) = double('inf')) AS n_infinite"),
            F.expr("count(DISTINCT example_id) AS n_examples_hit"),
        )
    )
    count_cols = ["n_null", "n_nan", "n_infinite", "n_examples_hit"]
    audit_df = totals_df.join(invalid_counts_df, ["run_id", "split"], "left").fillna(
        0, count_cols
    )
    return audit_df.select("run_id", "split", "n_scores", *count_cols, "mean_score")
