"""Tests for query plan properties that determine scalability on large, skewed data."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lesionlake.execution import collect_summary
from lesionlake.operators.joins import lookup_join
from lesionlake.operators.ordering import magnitude_bucket
from lesionlake.plans import epochs, features, intake, runs, splits, thresholds
from tests.tables import add_rows, final_plan


@pytest.mark.parametrize("job", [runs.roc_curve, runs.average_precision, runs.tta_gain])
def test_scores_are_scanned_once(spark, tiny_dir, capsys, job):
    assert final_plan(job(spark, tiny_dir), capsys).count("FileScan") == 1


def test_matching_prunes_file_bytes_column(spark, tiny_dir, capsys):
    assert "file_bytes" not in final_plan(
        intake.resolution_audit(spark, tiny_dir), capsys
    )


def test_exact_matches_skip_fallback_rules_without_second_scan(
    spark, settings, tiny_dir, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = final_plan(intake.resolve_by_name(spark, tiny_dir), capsys)
    assert (
        "Filter isnull(_by_exact" in plan
        and len(re.findall(r"FileScan parquet \[example_id", plan)) == 1
    )


def test_group_split_does_not_shuffle(spark, tiny_dir, capsys):
    assert "Exchange" not in final_plan(splits.group_split(spark, tiny_dir), capsys)


@pytest.mark.parametrize("job", [epochs.cutmix, epochs.mixup])
def test_cutmix_and_mixup_join_pixel_data_once(spark, tiny_dir, capsys, job):
    plan = final_plan(job(spark, tiny_dir), capsys)
    assert plan.count("FileScan") == 1 and not re.search(r"Join \[partner_id", plan)


def test_tta_average_is_lazily_evaluated(spark, tiny_dir):
    spark.sparkContext.setJobGroup("building", "building a query")
    runs.tta_average(spark, tiny_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")


def test_tta_average_shuffles_once_after_partial_aggregation(spark, tiny_dir, capsys):
    plan = final_plan(runs.tta_average(spark, tiny_dir), capsys)
    assert re.findall(r"Exchange|\w+Aggregate", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_tta_average_deduplicates_views_beyond_first_eight(spark, tmp_path):
    views_by_example = {
        1: {0: 0.25, 7: 0.5, 8: 0.75, 9: 0.75, 700: None},
        2: {-1: 0.125, 16: 0.375},
        3: {3: 1.0},
    }
    rows = [
        (1, example_id, *view)
        for example_id, views in views_by_example.items()
        for view in views.items()
    ]
    scores = [
        dict(zip(("run_id", "example_id", "view_no", "score"), row)) for row in rows
    ]
    averages_df = runs.tta_average(spark, add_rows(tmp_path, view_scores=scores * 3))
    actual = averages_df.select(
        "example_id", "n_views", "single_score", "tta_score"
    ).collect()
    assert sorted(actual) == [(1, 5, 0.25, 0.55), (2, 2, None, 0.25), (3, 1, None, 1.0)]


@pytest.mark.parametrize(("hot", "n_found"), [("0", 300_000), ("NULL", 200_000)])
def test_lookup_join_splits_skewed_key_when_lookup_table_is_aggregated(
    spark, settings, capsys, hot, n_found
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    skewed_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, id) AS wanted"
    )
    lookup_df = (
        spark.range(600_000)
        .groupBy(F.expr("id div 2 AS key"))
        .agg(F.min("id").alias("value"))
    )
    joined_df = lookup_join(skewed_df, F.col("wanted"), lookup_df, "key").selectExpr(
        "count_if(value = 2 * wanted)", "sum(id)"
    )
    assert "skew=true" in final_plan(joined_df, capsys)
    assert joined_df.first()[0] == n_found


def test_magnitude_buckets_are_monotonic_and_bounded_in_size(spark):
    stride = 50_021
    positive = np.arange(0, 0x7F800000, stride, dtype=np.uint32).view(np.float32)
    values_df = spark.createDataFrame(
        np.concatenate([-positive, positive]), "value FLOAT"
    )
    buckets = (
        values_df.select("value", magnitude_bucket(F.col("value")).alias("band"))
        .toPandas()
        .sort_values("value")["band"]
    )
    assert buckets.is_monotonic_increasing
    assert buckets.value_counts().max() * stride < 450_000


def test_collect_summary_preserves_upstream_parallelism(spark):
    def emit_task_id(_batches):
        yield pa.record_batch({"task": [TaskContext.get().taskAttemptId()]})

    assert (
        len(
            set(
                collect_summary(
                    spark.range(0, 6, 1, 6).mapInArrow(emit_task_id, "task BIGINT")
                )
            )
        )
        == 6
    )


def test_collect_summary_raises_when_max_rows_exceeded(spark):
    with pytest.raises(ValueError, match="at most 10 rows"):
        collect_summary(spark.range(11), max_rows=10)
