"""Tests for metrics and thresholds on small hand-written cases, and for evaluation job output files."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from lesionlake.execution import create_local_dataframe
from lesionlake.operators.curves import compute_roc_auc, count_by_score
from lesionlake.operators.history import EarlyStoppingMonitor, replay_early_stopping
from lesionlake.operators.thresholds import (
    COARSE_GRID,
    F_SCORE_GRID,
    ThresholdGrid,
    select_best_f_score,
    select_best_recall,
    sweep_thresholds,
)
from lesionlake.plans import (
    evaluation,
    runs,
    runs_sql,
    scoring_sql,
    training_logs,
    training_logs_sql,
)
from tests.tables import (
    add_rows,
    assert_matches_sql,
    index_by_key,
    run_sql,
    read_table_rows,
    read_output_text,
)

GROUP_COLUMNS = ["name"]
CASES = {
    "ten": list(
        zip(
            [0.9, 0.8, 0.8, 0.6, 0.4, 0.4, 0.3, 0.2, 0.1, 0.1],
            [1, 1, 0, 0, 1, 0, 0, 0, 0, 0],
        )
    ),
    "two of five": [(0.7, 1)] * 2 + [(0.7, 0)] * 3,
    "39 percent": [(0.7, 1)] * 39 + [(0.7, 0)] * 61,
    "38 percent": [(0.7, 1)] * 38 + [(0.7, 0)] * 62,
    "no positives": [(0.2, 0), (0.8, 0)],
}


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(name, *row) for name, rows in CASES.items() for row in rows]
    return create_local_dataframe(
        spark, rows, "name STRING, score FLOAT, true_label INT"
    )


def values_by_case(result_df, column: str) -> list:
    rows = index_by_key(result_df, "name")
    return [rows[case][column] for case in CASES]


def test_auc(cases):
    assert values_by_case(
        compute_roc_auc(count_by_score(cases, GROUP_COLUMNS), GROUP_COLUMNS), "auc"
    ) == approx([18 / 21, 0.5, 0.5, 0.5, 0])


def test_threshold_selection(cases):
    relaxed_df = select_best_recall(
        sweep_thresholds(cases, GROUP_COLUMNS), GROUP_COLUMNS
    )
    assert values_by_case(relaxed_df, "threshold") == [0.205, 0.05, 0.05, 0.05, 0.5]
    assert values_by_case(relaxed_df, "floor_used") == [0.4, 0.4, 0.39, 0.38, None]
    assert values_by_case(
        select_best_recall(
            sweep_thresholds(cases, GROUP_COLUMNS, COARSE_GRID), GROUP_COLUMNS, [0.4]
        ),
        "threshold",
    ) == [0.21, 0.05, 0.5, 0.5, 0.5]
    assert values_by_case(
        select_best_f_score(
            sweep_thresholds(cases, GROUP_COLUMNS, F_SCORE_GRID), GROUP_COLUMNS
        ),
        "threshold",
    ) == [0.31, 0.05, 0.05, 0.05, 0.05]


@pytest.mark.parametrize("score_type", ["float", "double"])
def test_sweep_includes_scores_at_threshold_and_excludes_scores_just_below(
    spark, score_type
):
    scores_expr = f"stack(2, {score_type}(id / 1000), 1, {score_type}(id / 1000 * (1 - 2e-7)), 0) AS (score, true_label)"
    sweep_rows = (
        sweep_thresholds(
            spark.range(50, 956, 5).selectExpr("'all' AS name", scores_expr),
            GROUP_COLUMNS,
        )
        .orderBy("thousandths")
        .collect()
    )
    assert [(row.tp, row.fp) for row in sweep_rows] == [
        (182 - i, 181 - i) for i in range(182)
    ]


def test_grid_must_contain_fallback_threshold():
    with pytest.raises(ValueError, match="fallback"):
        ThresholdGrid(50, 950, 100)


def test_early_stopping_ignores_better_epoch_after_stop(spark):
    rows = [
        (1, epoch, value) for epoch, value in enumerate([0.5, 0.7, 0.7, 0.6, 0.9], 1)
    ]
    history_df = create_local_dataframe(
        spark, rows, "trial_id BIGINT, epoch INT, val_auc DOUBLE"
    )
    assert replay_early_stopping(
        history_df, [EarlyStoppingMonitor("val_auc", 0.0, 2)]
    ).collect() == [(1, "val_auc", 2, 0.7, 4, True)]


def test_approximate_auc_error_is_bounded_by_near_tie_fraction(spark, small_dir):
    bounds = run_sql(
        f"""
        WITH views AS ({runs_sql.DISTINCT_VIEWS})
        SELECT run_id, split, view_no, avg((abs(p.score - n.score) <= 0.001 AND p.score != n.score)::INT) AS share
        FROM views p JOIN views n USING (run_id, split, view_no) WHERE p.true_label > n.true_label GROUP BY ALL
        """,
        small_dir,
    )
    key_columns = ("run_id", "split", "view_no")
    near_tie_fractions = {
        group: row["share"]
        for group, row in index_by_key(bounds.to_pylist(), *key_columns).items()
    }
    expected = index_by_key(
        run_sql(runs_sql.AUC_PER_VIEW, small_dir).to_pylist(), *key_columns
    )
    for group, row in expected.items():
        row["auc"] = approx(
            row["auc"], abs=near_tie_fractions.get(group, 0) / 2 + 1e-12
        )
    assert index_by_key(runs.roc_auc_approx(spark, small_dir), *key_columns) == expected


def test_classification_report_text(spark, tmp_path):
    scores = [
        (7, i, 0, "test", label, score, None)
        for i, (score, label) in enumerate(CASES["ten"])
    ]
    runs.classification_report(
        spark, add_rows(tmp_path, view_scores=scores), str(tmp_path / "out")
    )
    assert read_output_text(tmp_path / "out/report/run_id=7").splitlines() == [
        "== Run 7, test split ==",
        "Accuracy:  0.7000",
        "Precision: 0.5000",
        "Recall:    0.6667",
        "F1:        0.5714",
        "",
        "Confusion matrix",
        "true / predicted    no melanoma     melanoma",
        "no melanoma                   5            2",
        "melanoma                      1            2",
        "",
        "Class report",
        "               precision    recall        f1      support",
        "no melanoma       0.8333    0.7143    0.7692            7",
        "melanoma          0.5000    0.6667    0.5714            3",
        "macro avg         0.6667    0.6905    0.6703           10",
        "weighted avg      0.7333    0.7000    0.7099           10",
        "",
    ]


def test_overwriting_one_run_preserves_other_run_partitions(spark, tmp_path):
    output_dir = tmp_path / "out"
    scores = [(run_id, 1, 0, "test", 1, 0.75, None) for run_id in (1, 2)]
    larger_dir = add_rows(
        tmp_path / "larger",
        split_rows=[],
        view_scores=[*scores, (1, 9, 0, "val", 1, 0.5, None)],
    )
    data_dir = add_rows(tmp_path, split_rows=[], view_scores=scores)
    runs.write_predictions(spark, larger_dir, str(output_dir))
    other_run_files = set((output_dir / "predictions/run_id=2").rglob("*.csv"))
    add_rows(
        data_dir,
        view_scores=[(run_id, 1, 1, "test", 1, 0.0, None) for run_id in (1, 2)],
    )
    predictions_df = runs.write_predictions(
        spark, data_dir, str(output_dir), run_ids=[1]
    )
    assert sorted(predictions_df.select("run_id", "score", "pred_label").collect()) == [
        (1, 0.375, 0),
        (2, 0.75, 1),
    ]
    assert set((output_dir / "predictions/run_id=2").rglob("*.csv")) == other_run_files
    csv_df = spark.read.csv(
        str(output_dir / "predictions"), header=True, inferSchema=True
    )
    assert sorted(csv_df.select(*predictions_df.columns).collect()) == sorted(
        predictions_df.collect()
    )
    assert [
        path.name for path in (output_dir / "predictions/run_id=1").glob("split=*")
    ] == ["split=test"]


def test_histories_are_written_in_epoch_order(spark, small_dir, tmp_path):
    summary = training_logs.epoch_summary(spark, small_dir, str(tmp_path)).collect()
    for run_id in {row.run_id for row in summary}:
        header, *lines = read_output_text(
            tmp_path / f"history/run_id={run_id}"
        ).splitlines()
        assert header.startswith("epoch,")
        assert [int(line.split(",")[0]) for line in lines] == sorted(
            r.epoch for r in summary if r.run_id == run_id
        )


def test_merge_history_is_idempotent_and_independent_of_batching(
    spark, small_dir, tmp_path
):
    rows = read_table_rows(small_dir, "trial_history")
    output_dir = str(tmp_path / "out")
    batch_dirs = [
        add_rows(tmp_path / str(offset), trial_history=rows[offset::2])
        for offset in (0, 1)
    ]
    for data_dir in batch_dirs:
        training_logs.merge_history(spark, data_dir, output_dir, deliveries=3)
    assert_matches_sql(
        training_logs.merge_history(spark, batch_dirs[0], output_dir),
        training_logs_sql.MERGED_HISTORY,
        small_dir,
    )


def test_ensemble_report_has_one_section_per_member(spark, tiny_dir, tmp_path):
    blend = (
        evaluation.evaluate_ensemble(spark, tiny_dir, str(tmp_path))
        .where("member_no = 0")
        .first()
    )
    report = read_output_text(tmp_path / "report")
    assert [line for line in report.splitlines() if "==" in line] == [
        "== Blend ==",
        "== Member 1 ==",
        "== Member 2 ==",
    ]
    auc_gain = blend.auc - blend.best_member_auc
    tp_gain = blend.tp - blend.best_member_tp
    assert f"AUC {auc_gain:+.4f}, true positives {tp_gain:+d}" in report
    assert len(list((tmp_path / "sweep").rglob("*.csv"))) == 3


def count_predicted_positives(examples, threshold: float) -> tuple[int, int]:
    """Return the true positive and false positive counts at the given threshold."""
    labels = examples.loc[
        examples["score"].astype("f4") >= np.float32(threshold), "true_label"
    ]
    return labels.sum(), len(labels) - labels.sum()


def meets_precision_floor(tp: int, fp: int) -> bool:
    return tp > 0 and 3 * tp >= 2 * fp


def by_f1(examples) -> float:
    counts = {
        step / 100: count_predicted_positives(examples, step / 100)
        for step in range(5, 96)
    }
    return max(
        counts,
        key=lambda threshold: counts[threshold][0]
        / (sum(counts[threshold]) + examples["true_label"].sum()),
    )


def by_floor(examples) -> float:
    counts = {
        step / 100: count_predicted_positives(examples, step / 100)
        for step in range(5, 95)
    }
    return max(
        (
            threshold
            for threshold in counts
            if meets_precision_floor(*counts[threshold])
        ),
        key=lambda threshold: counts[threshold][0],
        default=0.5,
    )


def test_saved_thresholds_are_tuned_on_validation_and_applied_to_test(spark, small_dir):
    tuning_rules = {
        scoring_sql.SCORE_AFFINE_FUSION: (by_f1, "single"),
        scoring_sql.SCORE_DUAL_BRANCH: (by_f1, "tta"),
        scoring_sql.SCORE_BOUNDED_FUSION: (by_floor, "single"),
    }
    expected = []
    for sql, (select_threshold, tuning_mode) in tuning_rules.items():
        scores = run_sql(
            f"FROM ({sql}) JOIN split_rows USING (example_id)", small_dir
        ).to_pandas()
        for checkpoint_id, rows in scores.groupby("checkpoint_id"):
            saved_threshold = select_threshold(
                rows.assign(score=rows[f"{tuning_mode}_score"]).query("split == 'val'")
            )
            for mode in ("single", "tta"):
                test_rows = rows.assign(score=rows[f"{mode}_score"]).query(
                    "split == 'test'"
                )
                retuned = select_threshold is by_floor and not meets_precision_floor(
                    *count_predicted_positives(test_rows, saved_threshold)
                )
                applied_threshold = by_floor(test_rows) if retuned else saved_threshold
                expected.append(
                    (
                        checkpoint_id,
                        mode,
                        saved_threshold,
                        *count_predicted_positives(test_rows, saved_threshold),
                        retuned,
                        applied_threshold,
                        *count_predicted_positives(test_rows, applied_threshold),
                    )
                )
    operating_points = sorted(
        evaluation.evaluate_saved_threshold(spark, small_dir).collect()
    )
    assert [row[:9] for row in operating_points] == sorted(expected)
    assert len(operating_points) == 10 and any(row.retuned for row in operating_points)
