"""DuckDB SQL reference queries for the jobs in `scoring` that read stored feature maps.

An `input_sql` query returns one vector `v` per checkpoint, example and view; the helpers wrap it to apply a layer.
"""

from lesionlake.plans.features_sql import FEATURES_ORDINAL

_VIEW_KEY = "checkpoint_id, example_id, view_no"
_RELU = "greatest(z, 0)"
_SILU = "z / (1 + exp(-z))"

POOL_FEATURE_MAPS = """
WITH maps AS (
    SELECT *, (len(activations) // 16)::INT AS n,
           coalesce(len(activations) > 0 AND len(activations) % 16 = 0
                    AND len([a FOR a IN activations IF isfinite(a)]) = len(activations), false) AS sound
    FROM (SELECT DISTINCT ON (example_id, branch, view_no) * FROM feature_maps)
)
SELECT example_id, branch, view_no, sound, CASE WHEN sound THEN n END AS n_positions,
       CASE WHEN sound THEN [list_avg(activations[c * n + 1:(c + 1) * n]::DOUBLE[]) FOR c IN range(16)] END AS embedding
FROM maps
"""


def _dense_sql(input_sql: str, layer: str, activation: str = "z") -> str:
    return f"""
    SELECT {_VIEW_KEY}, list({activation} ORDER BY unit) AS v
    FROM (SELECT {_VIEW_KEY}, unit, list_dot_product(w, v) + b AS z
          FROM ({input_sql}) JOIN units USING (checkpoint_id) WHERE layer = '{layer}')
    GROUP BY {_VIEW_KEY}"""


def _normalize_sql(input_sql: str, mean: str, variance: str, activation: str) -> str:
    return f"""
    SELECT {_VIEW_KEY}, list({activation} ORDER BY unit) AS v
    FROM (SELECT {_VIEW_KEY}, unit, (v[unit] - {mean}) / sqrt({variance} + 0.00001) * norm.w[1] + norm.b AS z
          FROM ({input_sql})
          JOIN (FROM units WHERE layer = 'meta_norm') norm USING (checkpoint_id)
          LEFT JOIN (FROM units WHERE layer = 'meta_stats') stats USING (checkpoint_id, unit))
    GROUP BY {_VIEW_KEY}"""


def _gate_sql(input_sql: str, scale_delta: str = "v[c]") -> str:
    return f"""
    SELECT {_VIEW_KEY}, [(1 + {scale_delta}) * x[c] + v[len(x) + c] FOR c IN range(1, len(x) + 1)] AS v
    FROM ({input_sql}) JOIN inputs USING ({_VIEW_KEY})"""


def _concat_sql(left_sql: str, right_sql: str) -> str:
    return f"SELECT {_VIEW_KEY}, a.v || b.v AS v FROM ({left_sql}) a JOIN ({right_sql}) b USING ({_VIEW_KEY})"


def _view_probabilities_sql(
    kind: str, embeddings_sql: str, fusion_sql: str, activation: str
) -> str:
    return f"""
WITH pooled AS MATERIALIZED (FROM ({POOL_FEATURE_MAPS}) WHERE sound),
units AS MATERIALIZED (
    SELECT checkpoint_id, layer, unit, weights[(unit - 1) * n_in + 1:unit * n_in]::DOUBLE[] AS w, biases[unit] AS b
    FROM (SELECT *, unnest(range(1, n_out + 1)) AS unit FROM checkpoint_layers WHERE kind = '{kind}')
),
inputs AS MATERIALIZED (
    SELECT unnest((SELECT list(DISTINCT checkpoint_id) FROM units)) AS checkpoint_id, example_id, view_no, x,
           features::DOUBLE[] AS m
    FROM ({embeddings_sql}) JOIN ({FEATURES_ORDINAL}) USING (example_id)
)
SELECT {_VIEW_KEY}, 1 / (1 + exp(v[1] - v[2])) AS probability FROM ({_dense_sql(_dense_sql(fusion_sql, "head1", activation), "head2")})
"""


def _example_scores_sql(kind: str, probabilities_sql: str) -> str:
    return f"""
SELECT checkpoint_id, example_id, count(probability)::INT AS n_views,
       coalesce(max(probability) FILTER (view_no = 0), 0.5) AS single_score,
       coalesce(avg(probability), 0.5) AS tta_score
FROM (SELECT example_id,
             unnest((SELECT list(DISTINCT checkpoint_id) FROM checkpoint_layers WHERE kind = '{kind}')) AS checkpoint_id
      FROM split_rows)
LEFT JOIN ({probabilities_sql}) USING (checkpoint_id, example_id)
GROUP BY checkpoint_id, example_id
"""


_WHOLE_EMBEDDINGS = (
    "SELECT example_id, view_no, embedding AS x FROM pooled WHERE branch = 'whole'"
)
_WHOLE_AND_CROP_EMBEDDINGS = """
    SELECT example_id, view_no, w.embedding || c.embedding AS x FROM pooled w JOIN pooled c USING (example_id, view_no)
    WHERE w.branch = 'whole' AND c.branch = 'crop' AND view_no IN (0, 1)"""
_IMAGE, _METADATA = (
    f"SELECT {_VIEW_KEY}, {vector} AS v FROM inputs" for vector in "xm"
)

_AFFINE_FUSION = _gate_sql(_dense_sql(_dense_sql(_METADATA, "gate1", _RELU), "gate2"))
_LATE_FUSION = _concat_sql(
    _IMAGE,
    _dense_sql(
        _normalize_sql(_dense_sql(_METADATA, "meta1"), "stats.b", "stats.w[1]", _RELU),
        "meta2",
        _RELU,
    ),
)
_BOUNDED_FUSION = _concat_sql(
    _gate_sql(
        _dense_sql(
            _dense_sql(_dense_sql(_METADATA, "gate1", _RELU), "gate2", _RELU), "gate3"
        ),
        "0.5 * tanh(v[c])",
    ),
    _dense_sql(
        _normalize_sql(
            _dense_sql(_METADATA, "meta1"), "list_avg(v)", "list_var_pop(v)", _SILU
        ),
        "meta2",
        _SILU,
    ),
)

BOUNDED_VIEW_PROBABILITIES = _view_probabilities_sql(
    "bounded", _WHOLE_EMBEDDINGS, _BOUNDED_FUSION, _SILU
)

SCORE_LATE_FUSION = _example_scores_sql(
    "late", _view_probabilities_sql("late", _WHOLE_EMBEDDINGS, _LATE_FUSION, _RELU)
)
SCORE_AFFINE_FUSION = _example_scores_sql(
    "affine",
    _view_probabilities_sql("affine", _WHOLE_EMBEDDINGS, _AFFINE_FUSION, _RELU),
)
SCORE_DUAL_BRANCH = _example_scores_sql(
    "dual",
    _view_probabilities_sql("dual", _WHOLE_AND_CROP_EMBEDDINGS, _AFFINE_FUSION, _RELU),
)
SCORE_BOUNDED_FUSION = _example_scores_sql("bounded", BOUNDED_VIEW_PROBABILITIES)
