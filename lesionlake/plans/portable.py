"""Jobs that fit an MLlib classifier, save it as a single `PipelineModel`, and score data with saved models.

The `model` folder holds the imputation, scaling, vocabularies, classifier and threshold. Any session with this package
can load it with `PipelineModel.load`, without the training data. Saved models are never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.columns import CATEGORICAL_COLUMNS, HOLDOUT_FILTER
from lesionlake.execution import create_local_dataframe
from lesionlake.models.calibration import (
    RiskCalibrator,
    RiskModel,
    compute_reliability_curve,
)
from lesionlake.models.checkpoints import CheckpointError, load_first_backbone
from lesionlake.models.stages import (
    TRAINABLE_FILTER,
    BalancedPerceptron,
    FeatureEncoder,
    PhotoEmbedder,
    SoftLabelRegression,
    ThresholdTuner,
)
from lesionlake.models.tuning import N_FOLDS, cross_validate, folds_have_both_classes
from lesionlake.operators.balancing import count_by_class
from lesionlake.operators.joins import lookup_join
from lesionlake.operators.matching import HIGH_CONFIDENCE_RULES, repair_paths
from lesionlake.operators.pooling import pivot_branch_embeddings
from lesionlake.sinks.csv_files import write_csv, write_sorted_csv
from lesionlake.sinks.embeddings import EmbeddingStore
from lesionlake.sources.folders import fetch_files, list_folder
from lesionlake.sources.tables import read_table
from lesionlake.workspace import escape_glob, matching_paths, materialize, output_folder

L2_PENALTIES = (5e-2, 5e-3, 5e-4, 5e-5)

_EXAMPLE_COLUMNS = ("example_id", "split", "true_label")
_EXAMPLE_SCHEMA = "example_id BIGINT, split STRING, true_label INT"
_PREDICTION_COLUMNS = ("score", "threshold", "pred_label")
_PREDICTION_SCHEMA = "score DOUBLE, threshold DOUBLE, pred_label INT"


def _new_model_dir(spark: SparkSession, job: str, output_dir: str | None) -> str:
    model_dir = f"{output_folder(spark, job, output_dir)}/model"
    if matching_paths(spark, escape_glob(model_dir)):
        raise FileExistsError(f"{model_dir} exists; choose another output folder")
    return model_dir


def _with_embeddings(spark: SparkSession, data_dir: str, n_channels: int) -> DataFrame:
    """Read the examples and join the `embedding` of their uncropped, unaugmented view.

    The embedding is null if the feature map is missing or invalid.
    """
    views = pivot_branch_embeddings(
        read_table(spark, data_dir, "feature_maps").filter("view_no = 0"),
        n_channels=n_channels,
    )
    embeddings = views.selectExpr("example_id", "whole AS embedding")
    return read_table(spark, data_dir, "split_rows").join(
        embeddings, "example_id", "left"
    )


def _with_photo_embeddings(
    examples: DataFrame, data_dir: str, embedder: PhotoEmbedder
) -> DataFrame:
    """Add each example's photo `embedding`, which is null unless the photo is a high-confidence match and `readable`.

    Paths are deduplicated, so a photo shared by several examples is embedded only once.
    """
    photos = read_table(examples.sparkSession, data_dir, "photo_files")
    repaired = materialize(repair_paths(examples, photos, rules=HIGH_CONFIDENCE_RULES))
    files = fetch_files(repaired.select("photo_path").distinct(), photos, "photo_path")
    embeddings = embedder.transform(files.select("photo_path", "file_bytes"))
    return lookup_join(
        repaired, F.col("photo_path"), embeddings.hint("merge"), "photo_path"
    ).fillna(False, ["readable"])


def _build_embedder(
    spark: SparkSession, data_dir: str, loader: str | None
) -> PhotoEmbedder:
    if loader:
        return PhotoEmbedder(loader=loader)
    return PhotoEmbedder(
        load_first_backbone(read_table(spark, data_dir, "checkpoint_layers"))
    )


def _stages_without_risk_model(model: PipelineModel) -> list[Transformer]:
    return [stage for stage in model.stages if not isinstance(stage, RiskModel)]


def _score_examples(
    spark: SparkSession, data_dir: str, stages: Sequence[Transformer]
) -> DataFrame:
    first_stage, *remaining_stages = stages
    if isinstance(first_stage, PhotoEmbedder):
        examples = read_table(spark, data_dir, "split_rows")
        return PipelineModel(remaining_stages).transform(
            _with_photo_embeddings(examples, data_dir, first_stage)
        )
    return PipelineModel(stages).transform(
        _with_embeddings(spark, data_dir, first_stage.getOrDefault("numChannels"))
    )


def fit_pipeline(
    examples: DataFrame, encoder: FeatureEncoder, head: Estimator
) -> tuple[PipelineModel, DataFrame]:
    """Fit the encoder, head and threshold, and return the model and the scored examples.

    Equivalent to a plain `Pipeline`, but materializes the encoded rows to avoid re-encoding them on every pass.
    """
    fitted_encoder = encoder.fit(examples)
    encoded = materialize(
        fitted_encoder.transform(examples).drop(*fitted_encoder.state.vocabulary.stats)
    )
    classifier = Pipeline(stages=[head, ThresholdTuner()]).fit(encoded)
    return PipelineModel([fitted_encoder, *classifier.stages]), classifier.transform(
        encoded
    )


def train_portable_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a perceptron on image features and one-hot metadata, and save it with its encoder and threshold.

    Returns the val and test examples with the reloaded model's `score` and the `fitted_score` from before saving.
    If the training split is missing a class, no model is saved and the result is empty.
    """
    model_dir = _new_model_dir(spark, "train_portable_model", output_dir)
    encoder = FeatureEncoder()
    examples = materialize(
        _with_embeddings(spark, data_dir, encoder.getOrDefault("numChannels"))
    )
    if len(count_by_class(examples.filter(TRAINABLE_FILTER))) < 2:
        score_schema = (
            "score DOUBLE, fitted_score DOUBLE, threshold DOUBLE, pred_label INT"
        )
        return create_local_dataframe(spark, [], f"{_EXAMPLE_SCHEMA}, {score_schema}")

    model, fitted_scores = fit_pipeline(examples, encoder, BalancedPerceptron())
    model.save(model_dir)
    reloaded_scores = PipelineModel.load(model_dir).transform(
        examples.filter(HOLDOUT_FILTER)
    )
    joined = reloaded_scores.join(
        fitted_scores.filter(HOLDOUT_FILTER).selectExpr(
            "example_id", "score AS fitted_score"
        ),
        "example_id",
    )
    return joined.select(
        *_EXAMPLE_COLUMNS, "score", "fitted_score", "threshold", "pred_label"
    )


def fit_wide_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    many_valued: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Fit a class-weighted logistic regression with label smoothing and save it to `model`.

    Each value of the high-cardinality columns in `many_valued` also gets a weight. Feature vectors are sparse, so no
    value is dropped or hashed. Returns a score for every example that has an embedding. If the training split is
    missing a class, no model is saved and the result is empty.
    """
    model_dir = _new_model_dir(spark, "fit_wide_head", output_dir)
    encoder = FeatureEncoder(categories=[*CATEGORICAL_COLUMNS, *many_valued])
    head = SoftLabelRegression()
    examples = materialize(
        _with_embeddings(spark, data_dir, encoder.getOrDefault("numChannels"))
    )
    if len(count_by_class(examples.filter(TRAINABLE_FILTER))) < 2:
        return create_local_dataframe(
            spark,
            [],
            f"{_EXAMPLE_SCHEMA}, n_features BIGINT, score DOUBLE, objective DOUBLE",
        )

    model, scored = fit_pipeline(examples, encoder, head)
    model.save(model_dir)
    fitted_encoder, regression, _ = model.stages
    n_features = F.lit(fitted_encoder.numFeatures).cast("long").alias("n_features")
    objective = F.lit(head.objective(regression, scored)).alias("objective")
    return scored.filter("embedding IS NOT NULL").select(
        *_EXAMPLE_COLUMNS, n_features, "score", objective
    )


def tune_wide_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[float] = L2_PENALTIES,
    n_folds: int = N_FOLDS,
    many_valued: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Tune the L2 penalty of the `fit_wide_head` regression using cross-validation grouped by patient.

    Writes the best model to `model`, and each penalty's AUC mean and standard deviation across folds to `search`.
    Returns predictions for the val and test examples, which are not used to select the penalty. If a fold is missing
    a class, no model is saved and the result is empty.
    """
    folder = output_folder(spark, "tune_wide_head", output_dir)
    model_dir = _new_model_dir(spark, "tune_wide_head", folder)
    encoder = FeatureEncoder(categories=[*CATEGORICAL_COLUMNS, *many_valued])
    examples = materialize(
        _with_embeddings(spark, data_dir, encoder.getOrDefault("numChannels"))
    )
    if not folds_have_both_classes(examples, n_folds):
        return create_local_dataframe(
            spark,
            [],
            f"{_EXAMPLE_SCHEMA}, {_PREDICTION_SCHEMA}, penalty DOUBLE, fold_auc DOUBLE",
        )

    # All folds can share one encoder: it uses no labels, and categories seen only in the held-out fold keep weight 0.
    fitted_encoder = encoder.fit(examples)
    encoded = materialize(
        fitted_encoder.transform(examples).select(
            *_EXAMPLE_COLUMNS, "record_id", "embedding", "features"
        )
    )
    cv_model = cross_validate(
        encoded, SoftLabelRegression(), {"penalty": penalties}, n_folds
    )
    classifier = Pipeline(stages=[cv_model.bestModel, ThresholdTuner()]).fit(encoded)
    PipelineModel([fitted_encoder, *classifier.stages]).save(model_dir)

    trials = list(zip(penalties, cv_model.avgMetrics, cv_model.stdMetrics))
    cv_results = create_local_dataframe(
        spark, trials, "penalty DOUBLE, fold_auc DOUBLE, auc_deviation DOUBLE"
    )
    write_csv(cv_results.coalesce(1), f"{folder}/search")
    penalty, fold_auc, _ = map(float, max(trials, key=lambda trial: trial[1]))
    best_trial_cols = (
        F.lit(penalty).alias("penalty"),
        F.lit(fold_auc).alias("fold_auc"),
    )
    return classifier.transform(encoded.filter(HOLDOUT_FILTER)).select(
        *_EXAMPLE_COLUMNS, *_PREDICTION_COLUMNS, *best_trial_cols
    )


def explain_wide_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Map each coefficient of a saved linear model to its embedding channel, numeric feature or category.

    Each row has the `feature`, its `category`, the number of matching training rows (`n_rows`) and the `odds_ratio`
    for that category, for one standard deviation of a numeric feature or for one unit of a channel. The 'intercept'
    follows the last feature `position`. Without `model_dir`, uses the `fit_wide_head` model; the result is empty if
    that cannot be fitted.
    """
    model = load_or_fit(
        spark,
        data_dir,
        output_folder(spark, "explain_wide_head", output_dir),
        model_dir,
    )
    if model is None:
        feature_schema = "position INT, feature STRING, category STRING"
        return create_local_dataframe(
            spark,
            [],
            f"{feature_schema}, n_rows BIGINT, weight DOUBLE, odds_ratio DOUBLE",
        )
    *_, encoder, head, _ = _stages_without_risk_model(model)
    if not isinstance(head, LogisticRegressionModel):
        raise CheckpointError("only a linear model has one weight for each input")

    coefficients = np.append(head.coefficients.toArray(), head.intercept)
    weights = spark.createDataFrame(
        pa.table(
            {
                "position": np.arange(len(coefficients), dtype=np.int32),
                "weight": coefficients,
            }
        )
    )
    feature_weights = weights.join(encoder.namedFeatures(), "position", "left").fillna(
        "intercept", ["feature"]
    )
    return feature_weights.selectExpr(
        "position",
        "feature",
        "category",
        "n AS n_rows",
        "weight",
        "exp(weight) AS odds_ratio",
    )


def train_photo_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loader: str | None = None,
) -> DataFrame:
    """Train a regression on photos and metadata, and save it as an end-to-end pipeline from file bytes to prediction.

    Uses the backbone from `loader` ('module:function'), or the lowest-numbered backbone by default. Returns
    predictions for the val and test examples. Examples without a readable photo are excluded from training and score
    0.5. If the readable training photos are missing a class, no model is saved and the result is empty.
    """
    model_dir = _new_model_dir(spark, "train_photo_model", output_dir)
    embedder = _build_embedder(spark, data_dir, loader)
    examples = materialize(
        _with_photo_embeddings(
            read_table(spark, data_dir, "split_rows"), data_dir, embedder
        )
    )
    if len(count_by_class(examples.filter(TRAINABLE_FILTER))) < 2:
        return create_local_dataframe(
            spark, [], f"{_EXAMPLE_SCHEMA}, readable BOOLEAN, {_PREDICTION_SCHEMA}"
        )

    (n_channels,) = (
        examples.filter(TRAINABLE_FILTER).select(F.size("embedding")).first()
    )
    model, scored = fit_pipeline(
        examples, FeatureEncoder(numChannels=n_channels), SoftLabelRegression()
    )
    PipelineModel([embedder, *model.stages]).save(model_dir)
    return scored.filter(HOLDOUT_FILTER).select(
        *_EXAMPLE_COLUMNS, "readable", *_PREDICTION_COLUMNS
    )


def refresh_photo_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    photo_dir: str | None = None,
    loader: str | None = None,
) -> DataFrame:
    """Incrementally refresh the `embeddings` table, running inference only on new and changed photos.

    Returns each photo's `change` since the last run with this output folder, and its stored embedding (null if the
    photo was removed). Photos come from `photo_dir` if set, otherwise from `data_dir`. The backbone is selected as in
    `train_photo_model`. Loaders are compared by name only, so rename a loader when its weights change.
    """
    store = EmbeddingStore(
        spark,
        f"{output_folder(spark, 'refresh_photo_embeddings', output_dir)}/embeddings",
    )
    photos = (
        list_folder(spark, photo_dir)
        if photo_dir
        else read_table(spark, data_dir, "photo_files")
    )
    changes = store.refresh(photos, _build_embedder(spark, data_dir, loader))
    return changes.join(
        store.read().select("file_path", "readable", "embedding"), "file_path", "left"
    )


def calibrate_portable_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Save a portable model with an extra stage that maps its score to a calibrated probability, `risk`.

    Returns the val and test predictions of the reloaded `model`, and writes the reliability curves of score and risk
    per split to `reliability`. The calibrator is fitted on val labels only. Without `model_dir`, the `fit_wide_head`
    model is first fitted and saved under `uncalibrated`; the result is empty if it cannot be fitted.
    """
    folder = output_folder(spark, "calibrate_portable_model", output_dir)
    calibrated_dir = _new_model_dir(spark, "calibrate_portable_model", folder)
    if (
        model := load_or_fit(spark, data_dir, f"{folder}/uncalibrated", model_dir)
    ) is None:
        return create_local_dataframe(
            spark, [], f"{_EXAMPLE_SCHEMA}, {_PREDICTION_SCHEMA}, risk DOUBLE"
        )

    stages = _stages_without_risk_model(model)
    scored = _score_examples(spark, data_dir, stages).filter(HOLDOUT_FILTER)
    scored = materialize(
        scored.select(*_EXAMPLE_COLUMNS, "embedding", *_PREDICTION_COLUMNS)
    )
    PipelineModel([*stages, RiskCalibrator().fit(scored)]).save(calibrated_dir)
    calibrated = (
        PipelineModel.load(calibrated_dir)
        .stages[-1]
        .transform(scored)
        .drop("embedding")
    )
    bins = compute_reliability_curve(calibrated, ["split"], ["score", "risk"])
    write_sorted_csv(bins, f"{folder}/reliability", ["split"], ["estimate", "bin_no"])
    return calibrated


def load_or_fit(
    spark: SparkSession, data_dir: str, folder: str, model_dir: str | None
) -> PipelineModel | None:
    """Load the model from `model_dir` if set, otherwise the wide head from `folder`, fitting it first if needed.

    Returns None if the wide head cannot be fitted.
    """
    if model_dir:
        return PipelineModel.load(model_dir)
    default_model_dir = f"{folder}/model"
    if not matching_paths(spark, escape_glob(default_model_dir)):
        fit_wide_head(spark, data_dir, folder)
    return (
        PipelineModel.load(default_model_dir)
        if matching_paths(spark, escape_glob(default_model_dir))
        else None
    )


def apply_portable_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score every example in `data_dir` with a saved model. Labels and splits are not required.

    Models that start with a `PhotoEmbedder` read the photo files; all others read the stored feature maps.
    Calibrated models also return `risk`.
    """
    stages = PipelineModel.load(model_dir).stages
    risk_cols = ["risk"] if isinstance(stages[-1], RiskModel) else []
    return _score_examples(spark, data_dir, stages).select(
        "example_id", *_PREDICTION_COLUMNS, *risk_cols
    )
