"""DuckDB SQL reference queries for the jobs in `training_logs`."""

from lesionlake.plans.metrics_sql import F_SCORE_GRID, auc, sweep_thresholds

_METRICS = (
    "train_loss",
    "train_acc",
    "val_loss",
    "val_acc",
    "val_auc",
    "val_f1",
    "threshold",
)

# Deduplicated log rows, with the logit margin d and the log probabilities of labels 1 and 0.
_LOGITS_CTE = """
logged AS (
    SELECT *, CASE WHEN isfinite(logit_0) AND isfinite(logit_1) THEN logit_1::DOUBLE - logit_0::DOUBLE END AS d,
           least(d, 0) - ln(1 + exp(-abs(d))) AS log_p1, least(-d, 0) - ln(1 + exp(-abs(d))) AS log_p0
    FROM (SELECT DISTINCT * FROM epoch_logits)
)"""

_SMOOTHED_CTE = """
smoothed AS (
    SELECT *, least(greatest(soft_label::DOUBLE, 0), 1) AS t, 0.95 * t + 0.025 AS q,
           -(q * log_p1 + (1 - q) * log_p0) * ((1 - t) * 2 * r + t * 2 * (1 - r)) AS loss
    FROM (SELECT *, (SELECT coalesce(avg(true_label), 0.5) FROM split_rows WHERE split = 'train') AS r FROM logged)
)"""

SMOOTHED_CROSS_ENTROPY = f"""
WITH {_LOGITS_CTE}, {_SMOOTHED_CTE}
SELECT run_id, epoch, split, count(d) AS n_rows, count(*) - count(d) AS n_bad, avg(loss) AS loss
FROM smoothed GROUP BY run_id, epoch, split
"""

BALANCED_CROSS_ENTROPY = f"""
WITH {_LOGITS_CTE},
weights AS (
    SELECT true_label, sum(count(*)) OVER () / (2 * count(*)) AS weight
    FROM split_rows WHERE split = 'train' GROUP BY true_label
),
batches AS (
    SELECT run_id, epoch, split, count(d) AS n, count(*) - count(d) AS bad,
           weighted_avg(-if(true_label = 1, log_p1, log_p0), coalesce(weight, 1)) AS batch_loss
    FROM logged LEFT JOIN weights USING (true_label) GROUP BY run_id, epoch, split, batch_id
)
SELECT run_id, epoch, split, sum(n)::BIGINT AS n_rows, sum(bad)::BIGINT AS n_bad, weighted_avg(batch_loss, n) AS loss
FROM batches GROUP BY run_id, epoch, split
"""

FOCAL_LOSS = f"""
WITH {_LOGITS_CTE},
presets(preset, true_label, alpha, gamma, s) AS (
    VALUES ('plain', 0, 0.35, 2.0, 0.0), ('plain', 1, 0.65, 2.0, 0.0),
           ('smoothed', 0, 0.38, 1.5, 0.03), ('smoothed', 1, 0.62, 1.5, 0.03)
)
SELECT run_id, epoch, split, preset, count(d) AS n_rows, count(*) - count(d) AS n_bad,
       avg(-alpha * exp(gamma * log_wrong) * ((1 - s) * log_right + s * log_wrong)) AS loss
FROM (SELECT *, if(true_label = 1, log_p1, log_p0) AS log_right, if(true_label = 1, log_p0, log_p1) AS log_wrong
      FROM logged)
JOIN presets USING (true_label)
GROUP BY run_id, epoch, split, preset
"""

EPOCH_SUMMARY = f"""
WITH {_LOGITS_CTE}, {_SMOOTHED_CTE},
training AS (
    SELECT run_id, epoch, count(DISTINCT batch_id) FILTER (spoilt) AS skipped,
           avg(loss) FILTER (NOT spoilt) AS train_loss,
           avg(((d > 0)::INT = true_label)::INT) FILTER (NOT spoilt) AS train_acc
    FROM (SELECT *, bool_or(d IS NULL) OVER (PARTITION BY batch_id) AS spoilt FROM smoothed WHERE split = 'train')
    GROUP BY run_id, epoch
),
val AS (SELECT *, coalesce(d, 0) AS score FROM logged WHERE split = 'val'),
validation AS (
    SELECT run_id, epoch, avg(((score > 0)::INT = true_label)::INT) AS val_acc,
           CASE WHEN count(d) = count(*) THEN avg(-if(true_label = 1, log_p1, log_p0)) END AS val_loss
    FROM val GROUP BY run_id, epoch
)
SELECT run_id, epoch, coalesce(skipped, 0) AS skipped_batches, train_loss, train_acc, val_loss, val_acc,
       auc AS val_auc, precision AS val_precision, recall AS val_recall, f1 AS val_f1
FROM (SELECT DISTINCT run_id, epoch FROM logged)
LEFT JOIN training USING (run_id, epoch)
LEFT JOIN validation USING (run_id, epoch)
LEFT JOIN ({auc("FROM val", "run_id, epoch")}) USING (run_id, epoch)
LEFT JOIN ({sweep_thresholds("FROM val", "run_id, epoch", "[0]", "DOUBLE")}) USING (run_id, epoch)
"""

EPOCH_THRESHOLD_HISTORY = f"""
WITH {_LOGITS_CTE},
val AS (SELECT *, coalesce(1 / (1 + exp(-d)), 0.5) AS score FROM logged WHERE split = 'val'),
tuned AS (
    SELECT DISTINCT ON (run_id, epoch) * FROM ({sweep_thresholds("FROM val", "run_id, epoch", F_SCORE_GRID, "DOUBLE")})
    ORDER BY run_id, epoch, f1 DESC, threshold
)
SELECT run_id, epoch, threshold AS val_threshold, f1 AS val_f1, accuracy AS val_acc,
       NOT EXISTS (FROM tuned e WHERE e.run_id = t.run_id AND e.epoch < t.epoch AND e.f1 >= t.f1) AS improved
FROM tuned t
"""

MERGED_HISTORY = f"""
SELECT DISTINCT ON (trial_id, epoch) trial_id, epoch, log_id,
       {", ".join(f"CASE WHEN isfinite({metric}) THEN {metric} END AS {metric}" for metric in _METRICS)}
FROM trial_history ORDER BY trial_id, epoch, logged_at DESC, log_id DESC
"""

EARLY_STOPPING = f"""
WITH RECURSIVE watched AS (
    SELECT trial_id, epoch, step, unnest(['val_f1', 'val_auc']) AS monitor, unnest([val_f1, val_auc]) AS value
    FROM (SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY epoch) AS step FROM ({MERGED_HISTORY}))
),
walk AS (
    SELECT trial_id, monitor, if(monitor = 'val_f1', 6, 12) AS patience, 0::BIGINT AS step, NULL::INT AS last_epoch,
           NULL::INT AS best_epoch, if(monitor = 'val_f1', -1, 0)::DOUBLE AS best, 0 AS stale
    FROM watched WHERE step = 1
    UNION ALL
    SELECT trial_id, monitor, patience, w.step, epoch, if(value > best, epoch, best_epoch), greatest(value, best),
           if(value > best, 0, stale + 1)
    FROM walk JOIN watched w USING (trial_id, monitor) WHERE w.step = walk.step + 1 AND stale < patience
)
SELECT DISTINCT ON (trial_id, monitor) trial_id, monitor, best_epoch, if(best_epoch IS NULL, NULL, best) AS best_value,
       last_epoch, stale = patience AS stopped
FROM walk ORDER BY trial_id, monitor, step DESC
"""
