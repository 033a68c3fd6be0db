"""Compare every job expressible in SQL with its reference query, on both standard and edge-case test tables."""

from __future__ import annotations

import pytest

from lesionlake.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    runs,
    runs_sql,
    splits,
    splits_sql,
    thresholds,
    thresholds_sql,
    training_logs,
    training_logs_sql,
)
from lesionlake.streaming import arrivals, arrivals_sql, monitoring, monitoring_sql
from tests.odd_tables import write_edge_case_tables
from tests.tables import assert_same_rows, collect_rows, run_sql, read_table_rows

SQL_BY_JOB = {
    intake.clean_labels: intake_sql.CLEAN_LABELS,
    intake.coerce_metadata: intake_sql.COERCE_METADATA,
    intake.file_index: intake_sql.FILE_INDEX,
    intake.resolve_by_candidates: intake_sql.RESOLVE_BY_CANDIDATES,
    intake.resolve_by_name: intake_sql.RESOLVE_BY_NAME,
    intake.resolution_audit: intake_sql.RESOLUTION_AUDIT,
    intake.keep_existing: intake_sql.KEEP_EXISTING,
    splits.class_distribution: splits_sql.CLASS_DISTRIBUTION,
    splits.class_weights: splits_sql.CLASS_WEIGHTS,
    splits.sample_weights: splits_sql.SAMPLE_WEIGHTS,
    features.impute_train_median: features_sql.IMPUTE_TRAIN_MEDIAN,
    features.impute_split_median: features_sql.IMPUTE_SPLIT_MEDIAN,
    features.ordinal_encode: features_sql.ORDINAL_ENCODE,
    features.features_one_hot: features_sql.FEATURES_ONE_HOT,
    features.features_ordinal: features_sql.FEATURES_ORDINAL,
    features.fitted_state_roundtrip: features_sql.FITTED_STATE,
    features.assemble_examples: features_sql.ASSEMBLE_EXAMPLES,
    evaluation.evaluate_checkpoint: evaluation_sql.EVALUATE_CHECKPOINT,
    evaluation.evaluate_ensemble: evaluation_sql.EVALUATE_ENSEMBLE,
    runs.tta_average: runs_sql.TTA_AVERAGE,
    runs.ensemble_scores: runs_sql.ENSEMBLE_SCORES,
    runs.write_predictions: runs_sql.PREDICTIONS,
    runs.non_finite_audit: runs_sql.NON_FINITE_AUDIT,
    runs.binary_metrics: runs_sql.BINARY_METRICS,
    runs.classification_report: runs_sql.CLASSIFICATION_REPORT,
    runs.roc_auc: runs_sql.ROC_AUC,
    runs.average_precision: runs_sql.AVERAGE_PRECISION,
    runs.roc_curve: runs_sql.ROC_CURVE,
    runs.pr_curve: runs_sql.PR_CURVE,
    runs.score_histogram: runs_sql.SCORE_HISTOGRAM,
    runs.cohort_metrics: runs_sql.COHORT_METRICS,
    runs.tta_gain: runs_sql.TTA_GAIN,
    runs.ensemble_gain: runs_sql.ENSEMBLE_GAIN,
    runs.run_comparison: runs_sql.RUN_COMPARISON,
    thresholds.threshold_relaxed_floor: thresholds_sql.THRESHOLD_RELAXED_FLOOR,
    thresholds.threshold_precision_floor: thresholds_sql.THRESHOLD_PRECISION_FLOOR,
    thresholds.threshold_sweep: thresholds_sql.THRESHOLD_SWEEP,
    thresholds.threshold_best_f1: thresholds_sql.THRESHOLD_BEST_F1,
    thresholds.threshold_best_fbeta: thresholds_sql.THRESHOLD_BEST_F2,
    thresholds.threshold_transfer: thresholds_sql.THRESHOLD_TRANSFER,
    training_logs.smoothed_cross_entropy: training_logs_sql.SMOOTHED_CROSS_ENTROPY,
    training_logs.balanced_cross_entropy: training_logs_sql.BALANCED_CROSS_ENTROPY,
    training_logs.focal_loss: training_logs_sql.FOCAL_LOSS,
    training_logs.epoch_summary: training_logs_sql.EPOCH_SUMMARY,
    training_logs.epoch_threshold_history: training_logs_sql.EPOCH_THRESHOLD_HISTORY,
    training_logs.merge_history: training_logs_sql.MERGED_HISTORY,
    training_logs.early_stopping: training_logs_sql.EARLY_STOPPING,
    arrivals.stream_record_intake: arrivals_sql.RECORD_INTAKE,
    arrivals.stream_photo_index: arrivals_sql.PHOTO_INDEX,
    monitoring.stream_scoring: monitoring_sql.VIEW_SCORES,
    monitoring.stream_view_average: monitoring_sql.VIEW_AVERAGES,
    monitoring.stream_threshold: monitoring_sql.CLEAN_VIEW_THRESHOLDS,
    monitoring.stream_best_epoch: monitoring_sql.BEST_EPOCHS,
}


@pytest.fixture(scope="module")
def folders(spark, small_dir, tmp_path_factory):
    edge_case_dir = write_edge_case_tables(
        tmp_path_factory.mktemp("odd"), read_table_rows(small_dir, "checkpoint_layers")
    )
    return {"ordinary": small_dir, "awkward": edge_case_dir}


@pytest.fixture(scope="module")
def results(spark, folders, run_ahead):
    return run_ahead(
        test_job_matches_its_sql,
        lambda job, tables: collect_rows(job(spark, folders[tables])),
    )


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_sql(request, results, folders, job, tables):
    expected = run_sql(SQL_BY_JOB[job], folders[tables]).to_pylist()
    assert expected
    assert_same_rows(results[request.node.name].result(), expected)
