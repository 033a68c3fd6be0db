"""Hyperparameter tuning with cross-validation grouped by patient.

Photos of the same patient look alike and tend to share a label. Row-level folds would leak patients between the
training and validation sets, rewarding a model for recognising the patient.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.draws import KeyedRandom
from lesionlake.models.stages import TRAINABLE_FILTER

N_FOLDS = 3

# Number of parameter combinations fitted concurrently. They share one cached copy of the fold.
_FIT_PARALLELISM = 4


def assign_patient_folds(examples_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return the trainable rows with a `fold` that depends only on the patient, so it is stable as the data grows."""
    return examples_df.filter(TRAINABLE_FILTER).withColumn(
        "fold", KeyedRandom("record_id").below("fold", n_folds).cast("int")
    )


def folds_have_both_classes(examples_df: DataFrame, n_folds: int = N_FOLDS) -> bool:
    """Return whether every fold contains both classes, which is required to compute its AUC."""
    return (
        assign_patient_folds(examples_df, n_folds)
        .agg(F.count_distinct("fold", "true_label"))
        .first()[0]
        == 2 * n_folds
    )


def cross_validate(
    encoded_df: DataFrame,
    estimator: Estimator,
    param_grid: Mapping[str, Sequence],
    n_folds: int = N_FOLDS,
) -> CrossValidatorModel:
    """Grid-search `param_grid`, keyed by param name, and refit the combination with the best mean AUC on all folds.

    `encoded_df` must have `features` and `record_id`; only its training split is read. The AUC is exact, and ties
    are resolved in favour of the first combination.
    """
    grid_builder = ParamGridBuilder()
    for name, values in param_grid.items():
        grid_builder.addGrid(estimator.getParam(name), values)
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid_builder.build(),
        evaluator=BinaryClassificationEvaluator(labelCol="true_label", numBins=0),
        numFolds=n_folds,
        foldCol="fold",
        parallelism=_FIT_PARALLELISM,
    )
    return validator.fit(assign_patient_folds(encoded_df, n_folds))
