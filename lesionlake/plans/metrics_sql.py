"""Brute-force DuckDB SQL for metrics and threshold selection, shared by the other `*_sql` modules.

`scores_sql` is a query with `score` and `true_label` columns, and `group_cols` lists its grouping columns,
separated by commas.
"""

FINE_GRID = "range(50, 956, 5)"
COARSE_GRID = "range(50, 941, 10)"
F_SCORE_GRID = "range(50, 951, 10)"


def ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def sweep_thresholds(
    scores_sql: str, group_cols: str, threshold_grid: str, score_type: str = "FLOAT"
) -> str:
    """Build a query for the confusion matrix and metrics at each threshold in `threshold_grid` (in thousandths)."""
    return f"""
SELECT *, {ratio("tp + tn", "tp + fp + fn + tn")} AS accuracy, {ratio("tp", "tp + fp")} AS precision,
       {ratio("tp", "tp + fn")} AS recall, {ratio("2 * tp", "2 * tp + fp + fn")} AS f1
FROM (
    SELECT {group_cols}, thousandths::INT AS thousandths, thousandths / 1000 AS threshold,
           count(*) FILTER (flagged AND true_label = 1) AS tp,
           count(*) FILTER (flagged AND true_label = 0) AS fp,
           count(*) FILTER (NOT flagged AND true_label = 1) AS fn,
           count(*) FILTER (NOT flagged AND true_label = 0) AS tn
    FROM (SELECT *, score >= (thousandths / 1000)::{score_type} AS flagged
          FROM (SELECT *, unnest({threshold_grid}) AS thousandths FROM ({scores_sql})))
    GROUP BY {group_cols}, thousandths
)"""


def select_best_recall(
    sweep_sql: str, group_cols: str, min_precision_pct: int = 38
) -> str:
    """Build a query for the threshold with the best recall at the highest precision floor each group meets.

    The floor is relaxed from 40% down to `min_precision_pct`. If none is met, the threshold falls back to 0.5.
    """
    return f"""
SELECT DISTINCT ON ({group_cols}) *
FROM (SELECT *, least(40, 100 * tp // nullif(tp + fp, 0)) AS percent,
             CASE WHEN tp > 0 AND percent >= {min_precision_pct} THEN percent / 100 END AS floor_used
      FROM ({sweep_sql}))
WHERE floor_used IS NOT NULL OR thousandths = 500
ORDER BY {group_cols}, floor_used DESC NULLS LAST, tp DESC, thousandths"""


def auc(scores_sql: str, group_cols: str) -> str:
    """Build a query for ROC AUC from the mean ranks of the positives (Mann and Whitney 1947)."""
    return f"""
SELECT {group_cols}, count(*) FILTER (true_label = 1) AS n_positive, count(*) FILTER (true_label = 0) AS n_negative,
       {ratio("sum(mean_rank * true_label) - n_positive * (n_positive + 1) / 2", "n_positive * n_negative")} AS auc
FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mean_rank
      FROM ({scores_sql}))
GROUP BY {group_cols}"""


def compute_operating_points(scores_sql: str, group_cols: str) -> str:
    """Build a query for each group's AUC and operating point under the relaxed precision floor."""
    return f"""
WITH scored AS MATERIALIZED ({scores_sql})
SELECT * FROM ({select_best_recall(sweep_thresholds("FROM scored", group_cols, FINE_GRID), group_cols)}) JOIN ({auc("FROM scored", group_cols)}) USING ({group_cols})"""


def unpivot_passes(averages_sql: str) -> str:
    return f"""
SELECT *, unnest(['single', 'tta']) AS pass_name, unnest([single_score, tta_score])::FLOAT AS score FROM ({averages_sql})"""
