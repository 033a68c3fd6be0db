"""DuckDB SQL reference queries for the jobs in `runs`."""

from lesionlake.plans.metrics_sql import (
    auc,
    unpivot_passes,
    compute_operating_points,
    ratio,
    sweep_thresholds,
)

RUN_SPLIT = "run_id, split"

DISTINCT_VIEWS = """
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(score) THEN score ELSE 0.5::FLOAT END AS score) FROM view_scores
"""

TTA_AVERAGE = f"""
SELECT run_id, example_id, split, true_label, count(*)::INT AS n_views,
       (max(score) FILTER (view_no = 0))::DOUBLE AS single_score, avg(score::DOUBLE) AS tta_score
FROM ({DISTINCT_VIEWS}) GROUP BY run_id, example_id, split, true_label
"""

EXAMPLE_SCORES = f"SELECT run_id, example_id, split, true_label, tta_score::FLOAT AS score FROM ({TTA_AVERAGE})"

ENSEMBLE_SCORES = f"""
SELECT ensemble_id, example_id, split, true_label, count(*)::INT AS n_members, sum(weight * score::DOUBLE) AS score
FROM ({EXAMPLE_SCORES}) JOIN model_runs member USING (run_id)
GROUP BY ensemble_id, example_id, split, true_label
HAVING count(*) = (SELECT count(*) FROM model_runs WHERE ensemble_id = member.ensemble_id)
"""

PREDICTIONS = f"""
SELECT run_id, example_id, s.split, nullif(image_path, '') AS image_path, s.true_label, score,
       (score >= 0.5)::INT AS pred_label
FROM ({EXAMPLE_SCORES}) s LEFT JOIN split_rows USING (example_id)
"""

NON_FINITE_AUDIT = """
SELECT run_id, split, count(*) AS n_scores, count(*) FILTER (score IS NULL) AS n_null,
       count(*) FILTER (isnan(score)) AS n_nan, count(*) FILTER (isinf(score)) AS n_infinite,
       count(DISTINCT example_id) FILTER (isfinite(score) IS NOT TRUE) AS n_examples_hit,
       avg(CASE WHEN isfinite(score) THEN score::DOUBLE ELSE 0.5 END) AS mean_score
FROM (SELECT DISTINCT * FROM view_scores) GROUP BY run_id, split
"""

BINARY_METRICS = f"SELECT * EXCLUDE (thousandths, threshold) FROM ({sweep_thresholds(EXAMPLE_SCORES, RUN_SPLIT, '[500]')})"

CLASSIFICATION_REPORT = f"""
WITH matrices AS ({BINARY_METRICS}),
classes AS (
    SELECT run_id, split, 'melanoma' AS entry, precision, recall, f1, tp + fn AS support, accuracy FROM matrices
    UNION ALL
    SELECT run_id, split, 'no melanoma', {ratio("tn", "tn + fn")}, {ratio("tn", "tn + fp")},
           {ratio("2 * tn", "2 * tn + fp + fn")}, tn + fp, accuracy
    FROM matrices
)
SELECT * FROM classes
UNION ALL
SELECT run_id, split, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY run_id, split, accuracy
UNION ALL
SELECT run_id, split, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, accuracy
FROM classes GROUP BY run_id, split, accuracy
"""

ROC_AUC = auc(EXAMPLE_SCORES, RUN_SPLIT)

AUC_PER_VIEW = auc(DISTINCT_VIEWS, f"{RUN_SPLIT}, view_no")

AVERAGE_PRECISION = f"""
SELECT run_id, split, count(*) AS n_examples, avg(true_label) AS prevalence,
       coalesce(avg(precision) FILTER (true_label = 1), 0) AS average_precision
FROM (SELECT *, avg(true_label) OVER (PARTITION BY run_id, split ORDER BY score DESC) AS precision
      FROM ({EXAMPLE_SCORES}))
GROUP BY run_id, split
"""

_CUMULATIVE_COUNTS_CTE = f"""
steps AS (
    SELECT *, row_number() OVER downwards AS step_no,
           (sum(positives) OVER downwards)::BIGINT AS tp, (sum(negatives) OVER downwards)::BIGINT AS fp,
           sum(positives) OVER whole AS n_positive, sum(negatives) OVER whole AS n_negative,
           lead(positives) OVER downwards = positives AND lead(negatives) OVER downwards = negatives AS straight
    FROM (SELECT run_id, split, score, sum(true_label) AS positives, sum(1 - true_label) AS negatives
          FROM ({EXAMPLE_SCORES}) GROUP BY run_id, split, score)
    WINDOW whole AS (PARTITION BY run_id, split), downwards AS (PARTITION BY run_id, split ORDER BY score DESC)
)"""

ROC_CURVE = f"""
WITH {_CUMULATIVE_COUNTS_CTE},
points AS (
    SELECT run_id, split, row_number() OVER (PARTITION BY run_id, split ORDER BY step_no) AS point_no,
           score AS threshold, tp, fp, n_positive, n_negative
    FROM steps WHERE step_no = 1 OR straight IS NOT TRUE
    UNION ALL
    SELECT run_id, split, 0, NULL, 0, 0, n_positive, n_negative FROM steps WHERE step_no = 1
)
SELECT run_id, split, point_no, threshold, tp, fp, tp / nullif(n_positive, 0) AS tpr, fp / nullif(n_negative, 0) AS fpr
FROM points
"""

PR_CURVE = f"""
WITH {_CUMULATIVE_COUNTS_CTE}
SELECT run_id, split, step_no AS point_no, score AS threshold, tp / (tp + fp) AS precision,
       coalesce(tp / nullif(n_positive, 0), 1) AS recall
FROM steps
UNION ALL
SELECT run_id, split, 0, NULL, 1, 0 FROM steps WHERE step_no = 1
"""

SCORE_HISTOGRAM = f"""
SELECT *, {ratio("40 * n", "sum(n) OVER (PARTITION BY run_id, split, true_label)")} AS density
FROM (
    SELECT run_id, split, true_label, bin_no::INT AS bin_no,
           count(*) FILTER (floor(40 * score::DOUBLE) = bin_no OR (score = 1 AND bin_no = 39)) AS n
    FROM (SELECT *, unnest(range(40)) AS bin_no FROM ({EXAMPLE_SCORES}))
    GROUP BY run_id, split, true_label, bin_no
)
"""

COHORT_METRICS = f"""
WITH cohorts AS (
    SELECT s.*, coalesce(fitzpatrick, 'missing') AS cohort
    FROM ({EXAMPLE_SCORES}) s LEFT JOIN split_rows USING (example_id)
)
SELECT run_id, split, cohort, tp, fp, fn, tn, precision, recall, auc
FROM ({sweep_thresholds("FROM cohorts", "run_id, split, cohort", "[500]")})
JOIN ({auc("FROM cohorts", "run_id, split, cohort")}) USING (run_id, split, cohort)
"""

_SINGLE_AND_TTA_METRICS = unpivot_passes(
    f"FROM ({TTA_AVERAGE}) WHERE single_score IS NOT NULL"
)

TTA_GAIN = f"""
SELECT run_id, split, metric, max(value) FILTER (pass_name = 'single') AS single_value,
       max(value) FILTER (pass_name = 'tta') AS tta_value, tta_value - single_value AS delta
FROM (SELECT *, unnest(['auc', 'precision', 'recall']) AS metric, unnest([auc, precision, recall]) AS value
      FROM ({compute_operating_points(_SINGLE_AND_TTA_METRICS, "run_id, split, pass_name")}))
GROUP BY run_id, split, metric
"""

_ENSEMBLE_AND_MEMBER_SCORES = f"""
WITH blends AS MATERIALIZED ({ENSEMBLE_SCORES})
SELECT ensemble_id, split, 'blend' AS member, true_label, score::FLOAT AS score FROM blends
UNION ALL
SELECT ensemble_id, split, run_id::VARCHAR, true_label, score
FROM ({EXAMPLE_SCORES}) JOIN model_runs USING (run_id) SEMI JOIN blends USING (ensemble_id, example_id)
"""

ENSEMBLE_GAIN = f"""
WITH points AS MATERIALIZED ({compute_operating_points(_ENSEMBLE_AND_MEMBER_SCORES, "ensemble_id, split, member")})
SELECT ensemble_id, split, b.threshold, b.auc, b.tp, min(b.auc - m.auc) AS auc_gain, min(b.tp - m.tp) AS tp_gain
FROM points b JOIN points m USING (ensemble_id, split) WHERE b.member = 'blend' AND m.member != 'blend'
GROUP BY ALL
"""

RUN_COMPARISON = f"""
SELECT run_id, run_name, (row_number() OVER (ORDER BY auc DESC, tp DESC, run_id))::INT AS place, auc, threshold, tp,
       precision, recall, tp - first(tp) OVER (ORDER BY run_id) AS tp_gain
FROM ({compute_operating_points(f"FROM ({EXAMPLE_SCORES}) WHERE split = 'test'", "run_id")}) LEFT JOIN model_runs USING (run_id)
"""
