"""DuckDB SQL reference implementations of the jobs in `folders`, run against the published folder's source table."""

from lesionlake.plans.intake_sql import IS_IMAGE_FILE

PHOTO_FOLDER_INDEX = rf"""
WITH safe AS MATERIALIZED (
    SELECT file_path, octet_length(file_bytes) AS n_bytes, lower(regexp_extract(file_path, '[^/]*$')) AS name
    FROM photo_files
    WHERE file_bytes IS NOT NULL AND NOT contains(file_path, chr(0))
      AND len([part FOR part IN string_split(file_path, '/') IF part IN ('', '.', '..') OR strlen(part) > 255]) = 0
)
SELECT file_path, n_bytes, name, regexp_replace(name, '\.[^.]*$', '') AS stem,
       count(*) OVER namesakes AS n_files, file_path = min(file_path) OVER namesakes AS indexed
FROM safe
WHERE {IS_IMAGE_FILE} AND NOT EXISTS (FROM safe below WHERE starts_with(below.file_path, safe.file_path || '/'))
WINDOW namesakes AS (PARTITION BY name)
"""
