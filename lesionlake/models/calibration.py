"""Calibrate scores into risks with Platt scaling (Platt, 1999), as the last stage of a `PipelineModel`.

The classifiers are trained on rebalanced or class-weighted rows, so their scores overestimate melanoma probability.
The risk is a logistic function of the score's log-odds, fitted on the validation split with its true class
distribution. Scores, the threshold and decisions are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.columns import VAL_FILTER
from lesionlake.execution import cached
from lesionlake.functions.numbers import NEUTRAL_SCORE, sigmoid
from lesionlake.models.stages import BaseStage

# Scores are clipped to [epsilon, 1 - epsilon] to keep their log-odds finite.
_SCORE_EPSILON = 1e-12


class RiskCalibrator(BaseStage, Estimator):
    """Fits a `RiskModel` on validation rows that have an embedding. If there are none, the risk equals the score.

    Targets are Laplace-smoothed, as if each class had one extra row of each label. This keeps the fit finite even
    when the classes are perfectly separable or one is missing.
    """

    def _fit(self, dataset: DataFrame) -> RiskModel:
        scored_df = dataset.filter(f"{VAL_FILTER} AND embedding IS NOT NULL")
        with cached(
            scored_df.select(
                "true_label", array_to_vector(F.array(_log_odds())).alias("features")
            )
        ) as val_df:
            n_rows, n_positive = val_df.agg(
                F.count("*"), F.expr("count_if(true_label = 1)")
            ).first()
            if not n_rows:
                return RiskModel()
            target = F.get(
                F.lit(
                    [1 / (n_rows - n_positive + 2), (n_positive + 1) / (n_positive + 2)]
                ),
                "true_label",
            )
            weighted_df = val_df.select(
                "features",
                F.posexplode(F.array(1 - target, target)).alias("side", "weight"),
            )
            lr_model = LogisticRegression(
                labelCol="side", weightCol="weight", tol=1e-9
            ).fit(weighted_df)
        base_rate = (n_positive + 1) / (n_rows + 2)
        return RiskModel(
            slope=float(lr_model.coefficients[0]),
            intercept=lr_model.intercept,
            baseRate=base_rate,
        )


class RiskModel(BaseStage, Model):
    """Adds a `risk` column with the calibrated probability of melanoma given the `score`."""

    slope = Param(
        Params._dummy(),
        "slope",
        "the factor on the log-odds of a score",
        TypeConverters.toFloat,
    )
    intercept = Param(
        Params._dummy(),
        "intercept",
        "what is added to them afterwards",
        TypeConverters.toFloat,
    )
    baseRate = Param(
        Params._dummy(),
        "baseRate",
        "the risk of a row without an embedding",
        TypeConverters.toFloat,
    )

    DEFAULTS = {"slope": 1.0, "intercept": 0.0, "baseRate": NEUTRAL_SCORE}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slope, intercept, base_rate = map(
            self.getOrDefault, (self.slope, self.intercept, self.baseRate)
        )
        risk = F.when(F.isnull("embedding"), base_rate).otherwise(
            sigmoid(slope * _log_odds() + intercept)
        )
        return dataset.withColumn("risk", risk)


def compute_reliability_curve(
    df: DataFrame,
    group_cols: Sequence[str],
    probability_cols: Sequence[str],
    n_bins: int = 10,
) -> DataFrame:
    """Compute the predicted and observed positive rate per group, probability column and equal-width bin.

    Bins include their lower edge, and the last bin also includes 1. `brier` is the mean squared error within a bin;
    its average weighted by `n_examples` is the Brier score of the whole group.
    """
    unpivoted_df = df.unpivot(
        [*group_cols, "true_label"], list(probability_cols), "estimate", "value"
    )
    bin_no = F.expr(f"least(int(value * {n_bins}), {n_bins - 1}) + 1 AS bin_no")
    return unpivoted_df.groupBy(*group_cols, "estimate", bin_no).agg(
        F.expr("count(*) AS n_examples"),
        F.expr("avg(value) AS expected_share"),
        F.expr("avg(true_label) AS observed_share"),
        F.expr("avg(pow(value - true_label, 2)) AS brier"),
    )


def _log_odds() -> Column:
    score = F.least(
        F.greatest("score", F.lit(_SCORE_EPSILON)), F.lit(1 - _SCORE_EPSILON)
    )
    return F.log(score) - F.log1p(-score)
