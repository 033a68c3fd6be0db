"""DuckDB SQL reference queries for the jobs in `thresholds`."""

from lesionlake.plans.metrics_sql import (
    COARSE_GRID,
    F_SCORE_GRID,
    FINE_GRID,
    select_best_recall,
    ratio,
    sweep_thresholds,
)
from lesionlake.plans.runs_sql import EXAMPLE_SCORES, RUN_SPLIT


def _tune_threshold_on_val_sql(f_score_expr: str, f_score_name: str) -> str:
    test_columns = ("tp", "fp", "fn", "tn", "precision", "recall", "f1")
    return f"""
WITH swept AS ({sweep_thresholds(EXAMPLE_SCORES, RUN_SPLIT, F_SCORE_GRID)}),
tuned AS (
    SELECT DISTINCT ON (run_id) run_id, threshold, {f_score_expr} AS {f_score_name} FROM swept WHERE split = 'val'
    ORDER BY run_id, {f_score_name} DESC, threshold
)
SELECT tuned.*, {", ".join(f"coalesce(test.{column}, 0) AS {column}" for column in test_columns)}
FROM tuned LEFT JOIN (FROM swept WHERE split = 'test') test USING (run_id, threshold)
"""


THRESHOLD_RELAXED_FLOOR = f"""
SELECT run_id, split, threshold, floor_used, tp, fp, fn, tn, accuracy, precision, recall, f1
FROM ({select_best_recall(sweep_thresholds(EXAMPLE_SCORES, RUN_SPLIT, FINE_GRID), RUN_SPLIT)})
"""

THRESHOLD_PRECISION_FLOOR = f"""
SELECT run_id, split, threshold, floor_used IS NOT NULL AS found, tp, fp, fn, tn, precision, recall
FROM ({select_best_recall(sweep_thresholds(EXAMPLE_SCORES, RUN_SPLIT, COARSE_GRID), RUN_SPLIT, 40)})
"""

THRESHOLD_SWEEP = f"""
SELECT run_id, split, thousandths, threshold, tp, fp, precision, recall
FROM ({sweep_thresholds(EXAMPLE_SCORES, RUN_SPLIT, FINE_GRID)}) WHERE tp + fp > 0
"""

THRESHOLD_BEST_F1 = _tune_threshold_on_val_sql("f1", "val_f1")

THRESHOLD_BEST_F2 = _tune_threshold_on_val_sql(
    ratio("5 * tp", "5 * tp + 4 * fn + fp"), "val_fbeta"
)

THRESHOLD_TRANSFER = f"""
WITH swept AS ({sweep_thresholds(EXAMPLE_SCORES, RUN_SPLIT, COARSE_GRID)}),
tuned AS ({select_best_recall("FROM swept", RUN_SPLIT, 40)}),
test AS (FROM swept WHERE split = 'test'),
choices AS (
    SELECT run_id, v.threshold AS val_threshold, t.threshold AS test_threshold,
           test.tp > 0 AND 5 * test.tp >= 2 * (test.tp + test.fp) AS kept_val,
           if(kept_val, v.threshold, t.threshold) AS threshold
    FROM tuned v JOIN tuned t USING (run_id) JOIN test USING (run_id)
    WHERE v.split = 'val' AND t.split = 'test' AND test.threshold = v.threshold
)
SELECT choices.*, tp, fp, precision, recall FROM choices JOIN test USING (run_id, threshold)
"""
