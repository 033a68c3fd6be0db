"""DuckDB SQL reference queries for the jobs in `intake`."""

from lesionlake.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

IS_IMAGE_FILE = r"regexp_matches(lower(file_path), '\.(jpg|jpeg|png|bmp|tif|tiff)$')"


def _strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _parse_number(expr: str) -> str:
    value = f"try_cast({_strip(expr)} AS DOUBLE)"
    is_decimal = rf"regexp_full_match({_strip(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def _name_parts(path: str) -> str:
    return rf"regexp_extract({path}, '[^/\\]*$') AS base, lower(regexp_replace(base, '\.[^.]*$', '')) AS stem"


CHECKED_LABELS = f"""
SELECT row_id, record_id,
       CASE WHEN word IN ('yes', '1', 'true') THEN 1 WHEN word IN ('no', '0', 'false') THEN 0 END AS label,
       CASE WHEN record_id IS NULL THEN 'no_record' WHEN melanoma IS NULL THEN 'no_label'
            WHEN label IS NULL THEN 'bad_label' ELSE 'kept' END AS status
FROM (SELECT *, lower({_strip("melanoma")}) AS word FROM lesion_records)
"""

CLEAN_LABELS = f"""
SELECT row_id, record_id, status, CASE WHEN status = 'kept' THEN label END AS label FROM ({CHECKED_LABELS})
"""

COERCE_METADATA = f"""
SELECT row_id,
       {", ".join(f"{_parse_number(column)} AS {column}" for column in NUMERIC_COLUMNS)},
       {", ".join(f"coalesce({column}, 'missing') AS {column}" for column in CATEGORICAL_COLUMNS)}
FROM lesion_records
"""

FILE_INDEX = rf"""
SELECT name, regexp_replace(name, '\.[^.]*$', '') AS stem, min(file_path) AS file_path, count(*) AS n_files
FROM (SELECT file_path, lower(regexp_extract(file_path, '[^/]*$')) AS name FROM photo_files WHERE {IS_IMAGE_FILE})
GROUP BY name
"""

RESOLVE_BY_CANDIDATES = rf"""
WITH numbered AS (
    SELECT row_id, {_strip("folder")} AS folder, {_strip("file_name")} AS name, unnest(range(1, 15)) AS candidate_no
    FROM lesion_records
), candidates AS (
    SELECT row_id, candidate_no,
           concat_ws('/', ['', 'images', 'image', 'img', 'imgs', 'release', 'data'][(candidate_no + 1) // 2],
                     CASE WHEN candidate_no % 2 = 1 THEN folder END, name) AS written,
           string_split(replace(written, '\', '/'), '/') AS segments,
           array_to_string([s FOR s IN segments IF s NOT IN ('', '.')], '/') AS path
    FROM numbered
    WHERE name != '' AND (folder != '' OR candidate_no % 2 = 0)
), found AS (
    SELECT row_id, arg_min(path, candidate_no) AS image_path, min(candidate_no)::INT AS candidate_no
    FROM candidates JOIN photo_files ON path = file_path
    GROUP BY row_id
)
SELECT row_id, image_path, candidate_no FROM lesion_records LEFT JOIN found USING (row_id)
"""

RESOLVE_BY_NAME = f"""
WITH wanted AS (SELECT example_id, image_path, {_name_parts("image_path")} FROM split_rows WHERE base != ''),
pictures AS (SELECT file_path, {_name_parts("file_path")} FROM photo_files WHERE {IS_IMAGE_FILE}),
matches AS (
    SELECT example_id, 1 AS rule, file_path FROM wanted JOIN photo_files ON image_path = file_path
    UNION ALL SELECT example_id, 2, file_path FROM wanted JOIN photo_files ON base = file_path
    UNION ALL SELECT example_id, 3, file_path FROM wanted w JOIN pictures p ON lower(w.base) = lower(p.base)
    UNION ALL SELECT example_id, 4, file_path FROM wanted JOIN pictures USING (stem)
), best AS (SELECT DISTINCT ON (example_id) * FROM matches ORDER BY example_id, rule, file_path)
SELECT example_id, coalesce(['exact', 'root', 'name', 'stem'][rule], 'none') AS matched_by, file_path AS photo_path
FROM split_rows LEFT JOIN best USING (example_id)
"""

RESOLUTION_AUDIT = f"""
SELECT split, count(*) AS n_rows,
       count(*) FILTER (is_file) AS n_exact,
       count(*) FILTER (matched_by = 'none') AS n_unresolved,
       count(photo_path) FILTER (true_label = 1) AS n_positive,
       count(photo_path) FILTER (true_label = 0) AS n_negative,
       coalesce(list(image_path ORDER BY example_id) FILTER (image_path IS NOT NULL), [])[:3] AS sample_paths,
       coalesce(list(is_file ORDER BY example_id) FILTER (image_path IS NOT NULL), [])[:3] AS sample_exists
FROM (SELECT *, image_path IN (SELECT file_path FROM photo_files) AS is_file FROM split_rows)
JOIN ({RESOLVE_BY_NAME}) USING (example_id)
GROUP BY split
"""

KEEP_EXISTING = """
SELECT example_id, split, true_label, image_path FROM split_rows WHERE image_path IN (SELECT file_path FROM photo_files)
"""
