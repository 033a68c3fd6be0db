"""DuckDB SQL reference queries for the jobs in `splits` that involve no random sampling."""

CLASS_DISTRIBUTION = """
SELECT split, true_label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM (SELECT unnest([split, 'all']) AS split, true_label FROM split_rows)
GROUP BY split, true_label
"""

CLASS_WEIGHTS = """
SELECT true_label, n, sum(n) OVER () / (count(*) OVER () * n) AS balanced, 2 / n / sum(1 / n) OVER () AS normalised
FROM (SELECT true_label, count(*) AS n FROM split_rows WHERE split = 'train' GROUP BY true_label)
"""

SAMPLE_WEIGHTS = """
SELECT *, blended_weight / sum(blended_weight) OVER () AS draw_chance
FROM (
    SELECT example_id, true_label,
           1 / count(*) OVER (PARTITION BY true_label) AS balanced_weight,
           0.7 / count(*) OVER (PARTITION BY true_label) + 0.3 / count(*) OVER () AS blended_weight
    FROM split_rows WHERE split = 'train'
)
"""
