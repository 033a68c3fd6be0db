"""DuckDB SQL reference implementations of the jobs in `features`."""

from collections.abc import Sequence

from lesionlake.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, ORDINAL_COLUMNS


def _unpivot_columns(columns: Sequence[str]) -> str:
    """Build SQL that unpivots to one row per example and column: index (`place`), name (`feature`), value (`cell`)."""
    return f"""
    SELECT example_id, split, unnest(range({len(columns)})) AS place, unnest({list(columns)}) AS feature,
           unnest([{", ".join(columns)}]) AS cell
    FROM split_rows"""


def _category_ctes(columns: Sequence[str], missing_token: str) -> str:
    return f"""
categories AS (SELECT *, coalesce(cell, '{missing_token}') AS category FROM ({_unpivot_columns(columns)})),
vocabulary AS (
    SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS slot
    FROM categories WHERE split = 'train' GROUP BY feature, category
),
codes AS (
    SELECT c.*, coalesce(slot, (SELECT count(*) FROM vocabulary v WHERE v.feature = c.feature))::INT AS code
    FROM categories c LEFT JOIN vocabulary USING (feature, category)
)"""


def _pivot_columns(value_expr: str, columns: Sequence[str]) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (feature = '{column}') AS {column}"
        for column in columns
    )


def _standardize(query: str) -> str:
    return f"""
    SELECT *, avg(value) FILTER (split = 'train') OVER feature AS center,
           coalesce(nullif(stddev_pop(value) FILTER (split = 'train') OVER feature, 0), 1) AS scale
    FROM ({query}) WINDOW feature AS (PARTITION BY feature)"""


_NUMERIC_CTES = f"""
numbers AS (
    SELECT *, median(number) OVER (PARTITION BY feature, split) AS split_median,
           median(number) FILTER (split = 'train') OVER (PARTITION BY feature) AS train_median
    FROM (SELECT *, CASE WHEN isfinite(cell) THEN cell END AS number FROM ({_unpivot_columns(NUMERIC_COLUMNS)}))
)"""

_TRAIN_IMPUTED = "SELECT *, coalesce(number, train_median) AS value FROM numbers WHERE train_median IS NOT NULL"

_ORDINAL_VALUES = f"""
    SELECT example_id, split, place, feature, code AS value FROM codes
    UNION ALL
    SELECT example_id, split, place + {len(ORDINAL_COLUMNS)}, feature, coalesce(number, split_median) FROM numbers"""

IMPUTE_TRAIN_MEDIAN = f"""
WITH {_NUMERIC_CTES}
SELECT example_id, split, {_pivot_columns("if(train_median IS NULL, NULL, coalesce(number, train_median))", NUMERIC_COLUMNS)}
FROM numbers GROUP BY example_id, split
"""

IMPUTE_SPLIT_MEDIAN = f"""
WITH {_NUMERIC_CTES}
SELECT example_id, split, {_pivot_columns("coalesce(number, split_median)", NUMERIC_COLUMNS)}
FROM numbers GROUP BY example_id, split
"""

ORDINAL_ENCODE = f"""
WITH {_category_ctes(ORDINAL_COLUMNS, "nan")}
SELECT example_id, {_pivot_columns("code", ORDINAL_COLUMNS)} FROM codes GROUP BY example_id
"""

FEATURES_ONE_HOT = f"""
WITH {_NUMERIC_CTES}, {_category_ctes(CATEGORICAL_COLUMNS, "missing")},
slots AS (
    SELECT example_id, split, place, 0 AS slot, (value - center) / scale AS value FROM ({_standardize(_TRAIN_IMPUTED)})
    UNION ALL
    SELECT example_id, split, place + {len(NUMERIC_COLUMNS)}, slot, (c.category = v.category)::INT
    FROM categories c JOIN vocabulary v USING (feature)
)
SELECT example_id, split, coalesce(list(value::FLOAT ORDER BY place, slot) FILTER (slot IS NOT NULL), []) AS features
FROM split_rows LEFT JOIN slots USING (example_id, split) GROUP BY example_id, split
"""

FEATURES_ORDINAL = f"""
WITH {_NUMERIC_CTES}, {_category_ctes(ORDINAL_COLUMNS, "nan")}
SELECT example_id, split, list(coalesce((value - center) / scale, 0)::FLOAT ORDER BY place) AS features
FROM ({_standardize(_ORDINAL_VALUES)}) GROUP BY example_id, split
"""

FITTED_STATE = f"""
WITH {_NUMERIC_CTES}, {_category_ctes(CATEGORICAL_COLUMNS, "missing")}
SELECT DISTINCT feature, 0 AS slot, NULL::VARCHAR AS category, train_median AS fill_value, center, scale
FROM ({_standardize(_TRAIN_IMPUTED)})
UNION ALL
SELECT feature, slot, category, NULL, NULL, NULL FROM vocabulary
"""

ASSEMBLE_EXAMPLES = f"""
SELECT example_id, split, true_label, height, width, pixels, features
FROM split_rows JOIN ({FEATURES_ORDINAL}) USING (example_id, split) JOIN photo_frames USING (example_id)
WHERE height > 0 AND width > 0 AND octet_length(pixels) = 3 * height::HUGEINT * width
"""
