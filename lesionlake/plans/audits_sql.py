"""DuckDB SQL reference implementations of the jobs in `audits`."""

from lesionlake.plans.intake_sql import RESOLVE_BY_NAME

SPLIT_LEAKAGE = rf"""
WITH examples AS MATERIALIZED (
    SELECT example_id, split, true_label, record_id, photo_path, nullif(file_bytes, ''::BLOB) AS photo,
           nullif(lower(regexp_replace(record_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS patient
    FROM split_rows
    LEFT JOIN (FROM ({RESOLVE_BY_NAME}) WHERE matched_by != 'stem') USING (example_id)
    LEFT JOIN photo_files ON file_path = photo_path
)
SELECT h.example_id, h.split, h.true_label, h.record_id, h.photo_path,
       count(*) FILTER (t.patient = h.patient) AS n_same_patient,
       count(*) FILTER (t.patient = h.patient AND t.true_label != h.true_label) AS n_same_patient_other_label,
       count(*) FILTER (t.photo = h.photo) AS n_same_photo,
       count(*) FILTER (t.photo = h.photo AND t.true_label != h.true_label) AS n_same_photo_other_label,
       count(t.example_id) > 0 AS leaked
FROM (FROM examples WHERE split IN ('val', 'test')) h
LEFT JOIN (FROM examples WHERE split = 'train') t ON t.patient = h.patient OR t.photo = h.photo
GROUP BY ALL
"""
