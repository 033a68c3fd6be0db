"""DuckDB SQL reference queries for the output of the `arrivals` streams once all input has been processed."""

from lesionlake.plans.intake_sql import (
    CHECKED_LABELS,
    IS_IMAGE_FILE,
    RESOLVE_BY_CANDIDATES,
)

RECORD_INTAKE = f"""
SELECT row_id, CASE WHEN c.status != 'kept' THEN c.status WHEN r.image_path IS NULL THEN 'no_photo'
                    ELSE 'accepted' END AS status,
       label, CASE WHEN c.status = 'kept' THEN r.image_path END AS image_path
FROM ({CHECKED_LABELS}) c JOIN ({RESOLVE_BY_CANDIDATES}) r USING (row_id)
"""

PHOTO_INDEX = f"""
SELECT lower(regexp_extract(f.file_path, '[^/]*$')) AS name,
       first(f.file_path ORDER BY f.modified_at DESC, f.file_path) AS file_path, max(f.modified_at) AS modified_at,
       count(*) AS n_files
FROM photo_files f WHERE {IS_IMAGE_FILE} GROUP BY name
"""
