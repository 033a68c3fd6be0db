"""DuckDB SQL reference implementations of the jobs in `evaluation`."""

from lesionlake.plans.metrics_sql import unpivot_passes, compute_operating_points
from lesionlake.plans.scoring_sql import (
    SCORE_AFFINE_FUSION,
    SCORE_BOUNDED_FUSION,
    SCORE_DUAL_BRANCH,
)


def _filter_test_split(scores: str) -> str:
    return f"SELECT s.*, true_label FROM ({scores}) s JOIN split_rows USING (example_id) WHERE split = 'test'"


_GATED_SCORES = " UNION ALL ".join(
    map(
        _filter_test_split,
        (SCORE_AFFINE_FUSION, SCORE_DUAL_BRANCH, SCORE_BOUNDED_FUSION),
    )
)

_MEMBERS_AND_BLEND = f"""
WITH members AS MATERIALIZED ({_filter_test_split(SCORE_BOUNDED_FUSION)})
SELECT (dense_rank() OVER (ORDER BY checkpoint_id))::INT AS member_no, true_label, tta_score::FLOAT AS score
FROM members
UNION ALL
SELECT 0, true_label, avg(tta_score)::FLOAT FROM members GROUP BY example_id, true_label
"""

EVALUATE_CHECKPOINT = f"""
SELECT checkpoint_id, pass_name, threshold, tp, fp, fn, tn, accuracy, precision, recall, f1, auc
FROM ({compute_operating_points(unpivot_passes(_GATED_SCORES), "checkpoint_id, pass_name")})
"""

EVALUATE_ENSEMBLE = f"""
SELECT member_no, threshold, tp, fp, fn, tn, precision, recall, f1, auc,
       max(auc) FILTER (member_no > 0) OVER () AS best_member_auc,
       max(tp) FILTER (member_no > 0) OVER () AS best_member_tp
FROM ({compute_operating_points(_MEMBERS_AND_BLEND, "member_no")})
"""
