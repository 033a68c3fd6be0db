"""DuckDB SQL reference queries for the output of the `monitoring` streams once all input has been processed."""

from lesionlake.plans.metrics_sql import FINE_GRID, select_best_recall, sweep_thresholds
from lesionlake.plans.runs_sql import DISTINCT_VIEWS, RUN_SPLIT
from lesionlake.plans.scoring_sql import BOUNDED_VIEW_PROBABILITIES
from lesionlake.plans.training_logs_sql import MERGED_HISTORY

VIEW_SCORES = f"""
SELECT checkpoint_id, example_id, view_no, probability IS NOT NULL AS sound, coalesce(probability, 0.5) AS score
FROM (SELECT DISTINCT example_id, view_no,
             unnest((SELECT list(DISTINCT checkpoint_id) FROM checkpoint_layers WHERE kind = 'bounded'))
                 AS checkpoint_id
      FROM feature_maps WHERE branch = 'whole' AND example_id IN (SELECT example_id FROM split_rows))
LEFT JOIN ({BOUNDED_VIEW_PROBABILITIES}) USING (checkpoint_id, example_id, view_no)
"""

VIEW_AVERAGES = f"""
SELECT run_id, example_id, count(*)::INT AS n_views, avg(v.score::DOUBLE)::FLOAT AS score,
       (avg(v.score::DOUBLE)::FLOAT >= 0.5)::INT AS pred_label, max(scored_at) AS last_scored_at
FROM ({DISTINCT_VIEWS}) v GROUP BY run_id, example_id
"""

CLEAN_VIEW_THRESHOLDS = f"""
SELECT run_id, split, threshold, tp, fp, fn, tn
FROM ({select_best_recall(sweep_thresholds(f"FROM ({DISTINCT_VIEWS}) WHERE view_no = 0", RUN_SPLIT, FINE_GRID), RUN_SPLIT)})
"""

BEST_EPOCHS = f"""
WITH lines AS ({MERGED_HISTORY}),
best AS (
    SELECT DISTINCT ON (trial_id) trial_id, epoch AS best_epoch, val_auc AS best_auc FROM lines WHERE val_auc > 0
    ORDER BY trial_id, val_auc DESC, epoch
)
SELECT trial_id, count(*)::INT AS n_epochs, max(epoch) AS last_epoch, best_epoch, best_auc,
       (count(*) FILTER (best_epoch IS NULL OR epoch > best_epoch))::INT AS epochs_since_best
FROM lines LEFT JOIN best USING (trial_id) GROUP BY trial_id, best_epoch, best_auc
"""
