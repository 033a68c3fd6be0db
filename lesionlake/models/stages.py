"""MLlib pipeline stages that turn raw rows into predictions, so that a whole experiment is one `PipelineModel`.

    model = Pipeline(stages=[FeatureEncoder(), BalancedPerceptron(), ThresholdTuner()]).fit(examples)

`examples` must have the metadata columns, a nullable image `embedding`, `example_id`, `split` and `true_label`.
Each estimator filters to the split it is fitted on, and none reads the test split. The fitted stages need only the
metadata and embedding, and transform each row independently. If the pipeline starts with a `PhotoEmbedder`, rows
provide the photo's `file_bytes` instead of an embedding.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasMaxIter, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.columns import CATEGORICAL_COLUMNS, TRAIN_FILTER, VAL_FILTER
from lesionlake.execution import collect_summary, repartition_by_keys
from lesionlake.functions.draws import DEFAULT_SEED
from lesionlake.functions.losses import Loss, smoothed_loss
from lesionlake.functions.numbers import NEUTRAL_SCORE, predicted_label
from lesionlake.functions.vectors import sparse_vector
from lesionlake.models import fusion
from lesionlake.models.checkpoints import (
    MAX_WEIGHTS,
    CheckpointError,
    restore_model,
    save_model,
)
from lesionlake.models.linear import L2_PENALTY
from lesionlake.models.wide import fit_wide_logistic_regression
from lesionlake.operators.balancing import FULL_BALANCE
from lesionlake.operators.features import ONE_HOT, FeatureState, fit_features
from lesionlake.operators.images.frames import run_transforms
from lesionlake.operators.images.networks import named_network
from lesionlake.operators.images.recipes import EVAL_TRANSFORMS
from lesionlake.operators.images.tensors import Embed
from lesionlake.operators.pooling import N_CHANNELS
from lesionlake.operators.sampling import resample_epochs
from lesionlake.operators.thresholds import (
    F_SCORE_GRID,
    select_best_f_score,
    sweep_thresholds,
)
from lesionlake.sources.pictures import decode_pictures

# Selects the rows that classifiers are trained on.
TRAINABLE_FILTER = f"{TRAIN_FILTER} AND embedding IS NOT NULL"

# Feature limit for MLlib's solver, which collects one value per feature from its tasks on every iteration.
MAX_NARROW_INPUTS = 2048


class BaseStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable stages that take params as keyword arguments, with defaults from `DEFAULTS`."""

    DEFAULTS = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**params)


class PhotoEmbedder(BaseStage, Transformer):
    """Replaces `file_bytes` with a `readable` flag and an `embedding`, which is null if the photo cannot be decoded.

    The network is either a `backbone`, whose weights are saved with the stage, or a custom network from `loader`.
    Only the loader's name is saved, so it must be importable on the executors of every session that applies the model.
    """

    loader = Param(
        Params._dummy(),
        "loader",
        "the network's loader, as 'module:function'",
        TypeConverters.toString,
    )

    def __init__(self, backbone: fusion.Model | None = None, **params):
        super().__init__(**params)
        self.backbone = backbone

    @property
    def networkName(self) -> str:
        """A network identifier that is stable across sessions: the loader name or a hash of the backbone weights."""
        if not self.backbone:
            return self.getOrDefault(self.loader)
        return sha256(
            b"".join(
                tensor.tobytes()
                for tensor in self.backbone.weights[fusion.BACKBONE_LAYER]
            )
        ).hexdigest()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.isSet(self.loader) == bool(self.backbone):
            raise ValueError("a PhotoEmbedder needs either a backbone or a loader")
        network = (
            self.backbone.network
            if self.backbone
            else named_network(self.getOrDefault(self.loader))
        )
        files_df = dataset.select(
            F.struct("*").dropFields("file_bytes").alias("raw"), "file_bytes"
        )
        return run_transforms(
            decode_pictures(files_df), [*EVAL_TRANSFORMS, Embed(network)]
        ).select("raw.*", "readable", "embedding")

    def write(self) -> DefaultParamsWriter:
        return _EmbedderWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _EmbedderReader(cls)


class _EmbedderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.backbone:
            save_model(self.sparkSession, self.instance.backbone, f"{path}/backbone")


class _EmbedderReader(DefaultParamsReader):
    def load(self, path: str) -> PhotoEmbedder:
        embedder = super().load(path)
        if not embedder.isSet(embedder.loader):
            embedder.backbone, _ = restore_model(self.sparkSession, f"{path}/backbone")
        return embedder


class _EncoderParams(BaseStage):
    categories = Param(
        Params._dummy(),
        "categories",
        "the columns to encode one-hot",
        TypeConverters.toListString,
    )
    numChannels = Param(
        Params._dummy(),
        "numChannels",
        "the length of an embedding",
        TypeConverters.toInt,
    )

    DEFAULTS = {"categories": list(CATEGORICAL_COLUMNS), "numChannels": N_CHANNELS}


class FeatureEncoder(_EncoderParams, Estimator):
    """Fits medians, scales and vocabularies on all training rows, whether or not they have an embedding."""

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        state, _ = fit_features(dataset, ONE_HOT, self.getOrDefault(self.categories))
        return self._copyValues(FeatureEncoderModel(state))


class FeatureEncoderModel(_EncoderParams, Model):
    """Adds a sparse `features` vector: the embedding, standardised numerics and one-hot encoded categorical columns.

    Row size is independent of category cardinality. The vocabularies are kept and saved as a table, and applied with
    a join. A null embedding is imputed with zeros; an embedding of the wrong length fails the job.
    """

    def __init__(self, state: FeatureState | None = None):
        super().__init__()
        self.state = state

    @property
    def numFeatures(self) -> int:
        return self.getOrDefault(self.numChannels) + self.state.n_inputs

    def namedFeatures(self) -> DataFrame:
        """Extend `FeatureState.named_inputs` to the full vector, listing embedding channels by index under 'image'."""
        metadata_df = self.state.named_inputs()
        n_channels = self.getOrDefault(self.numChannels)
        channel_exprs = (
            "int(id) AS position",
            "'image' AS feature",
            "string(id) AS category",
        )
        channels_df = metadata_df.sparkSession.range(n_channels).selectExpr(
            *channel_exprs
        )
        shifted_df = metadata_df.withColumn("position", F.col("position") + n_channels)
        return channels_df.unionByName(shifted_df, allowMissingColumns=True)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_channels = self.getOrDefault(self.numChannels)
        embedding = (
            F.when(F.isnull("embedding"), F.array_repeat(F.lit(0.0), n_channels))
            .when(
                F.size("embedding") == n_channels,
                F.col("embedding").cast("array<double>"),
            )
            .otherwise(
                F.raise_error(f"the model takes embeddings of {n_channels} values")
            )
        )
        dense_values = F.concat(
            embedding, F.col("metadata.values").cast("array<double>")
        )
        one_hot_indices = F.transform(
            "metadata.ones", lambda position: position + n_channels
        )
        input_cols = ("embedding", *self.state.numerics, *self.state.vocabulary.stats)
        encoded_df = self.state.with_model_inputs(
            dataset.select(F.struct("*").alias("raw"), *input_cols)
        )
        return encoded_df.select(
            "raw.*",
            sparse_vector(self.numFeatures, dense_values, one_hot_indices).alias(
                "features"
            ),
        )

    def write(self) -> DefaultParamsWriter:
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _EncoderReader(cls)


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.state.save(f"{path}/state")


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> FeatureEncoderModel:
        encoder = super().load(path)
        encoder.state = FeatureState.load(self.sparkSession, f"{path}/state")
        return encoder


class BalancedPerceptron(BaseStage, Estimator, HasMaxIter, HasSeed):
    """MLlib's multilayer perceptron, trained on a class-rebalanced sample drawn with replacement.

    MLlib's implementation supports neither sample weights nor regularisation, so resampling handles class imbalance
    and `maxIter` limits overfitting.
    """

    hiddenUnits = Param(
        Params._dummy(),
        "hiddenUnits",
        "the width of each hidden layer",
        TypeConverters.toListInt,
    )
    balance = Param(
        Params._dummy(),
        "balance",
        "how far draws even out the classes, 0 to 1",
        TypeConverters.toFloat,
    )

    DEFAULTS = {
        "hiddenUnits": [128],
        "balance": FULL_BALANCE,
        "maxIter": 25,
        "seed": DEFAULT_SEED,
    }

    def _fit(self, dataset: DataFrame) -> MultilayerPerceptronClassificationModel:
        train_df = dataset.filter(TRAINABLE_FILTER)
        layers = [_get_num_features(train_df), *self.getOrDefault(self.hiddenUnits), 2]
        _check_weight_count(
            sum((n_in + 1) * n_out for n_in, n_out in zip(layers, layers[1:]))
        )
        samples_df = resample_epochs(
            train_df, 1, self.getOrDefault(self.balance), seed=self.getSeed()
        )
        resampled_df = samples_df.select("position", "example_id").join(
            train_df, "example_id"
        )
        # MLlib averages over blocks of rows, so a deterministic order makes the fit reproducible.
        sorted_df = repartition_by_keys(
            resampled_df.select("position", "features", "true_label"), "position"
        ).sortWithinPartitions("position")
        params = {
            "layers": layers,
            "maxIter": self.getMaxIter(),
            "seed": self.getSeed(),
        }
        return MultilayerPerceptronClassifier(labelCol="true_label", **params).fit(
            sorted_df
        )


class SoftLabelRegression(BaseStage, Estimator, HasLabelCol, HasMaxIter):
    """Class-weighted MLlib logistic regression on soft labels in [0, 1], such as those of mixed examples.

    Cross-entropy is linear in the label, so a row with label q is expanded into a positive row with fraction q of its
    weight and a negative row with the remainder, which gives exactly the same loss. Wide, regularised models reach the
    same minimum through `fit_wide_logistic_regression`.
    """

    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "the share of a label that is made even",
        TypeConverters.toFloat,
    )
    penalty = Param(
        Params._dummy(),
        "penalty",
        "the factor on the sum of squared weights",
        TypeConverters.toFloat,
    )

    DEFAULTS = {
        "labelCol": "true_label",
        "smoothing": 0.05,
        "penalty": L2_PENALTY,
        "maxIter": 2000,
    }

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        train_df = dataset.filter(TRAINABLE_FILTER)
        label = F.col(self.getLabelCol())
        _check_weight_count(n_features := _get_num_features(train_df))
        loss, mean_weight = self._loss(train_df)
        if n_features > MAX_NARROW_INPUTS and self.getOrDefault(self.penalty) > 0:
            weighted_df = train_df.select(
                "features",
                loss.smoothed(label).alias("target"),
                loss.weight(label).alias("weight"),
            )
            return fit_wide_logistic_regression(
                weighted_df,
                n_features,
                self.getOrDefault(self.penalty),
                self.getMaxIter(),
            )
        class_fractions = F.posexplode(
            F.array(1 - loss.smoothed(label), loss.smoothed(label))
        ).alias("side", "share")
        exploded_df = train_df.select(
            "features", loss.weight(label).alias("weight"), class_fractions
        )
        weighted_df = exploded_df.selectExpr(
            "features", "side", "weight * share AS weight"
        ).filter("weight > 0")
        # MLlib divides the loss by the total weight instead of the number of rows, and halves the penalty.
        reg_param = 2 * self.getOrDefault(self.penalty) / mean_weight
        params = {
            "regParam": reg_param,
            "standardization": False,
            "maxIter": self.getMaxIter(),
            "tol": 1e-9,
        }
        return LogisticRegression(labelCol="side", weightCol="weight", **params).fit(
            weighted_df
        )

    def objective(self, model: LogisticRegressionModel, scored_df: DataFrame) -> float:
        """Compute the training objective over the training rows of `scored_df`, the output of `model.transform`."""
        train_df = scored_df.filter(TRAINABLE_FILTER)
        row_loss = self._loss(train_df)[0].of_row(
            vector_to_array(F.col("rawPrediction"))[1], F.col(self.getLabelCol())
        )
        squared_norm = float(model.coefficients.norm(2)) ** 2
        return (
            train_df.agg(F.avg(row_loss)).first()[0]
            + self.getOrDefault(self.penalty) * squared_norm
        )

    def _loss(self, train_df: DataFrame) -> tuple[Loss, float]:
        """Return the loss, with class weights derived from the mean label, and the mean row weight."""
        label = F.col(self.getLabelCol())
        positive_rate, in_range = train_df.agg(
            F.avg(label), F.bool_and(label.isNotNull() & label.between(0, 1))
        ).first()
        if not (in_range and 0 < positive_rate < 1):
            raise ValueError(
                "the training labels must lie between 0 and 1, with a share of both classes"
            )
        loss = smoothed_loss(
            {0: 1 - positive_rate, 1: positive_rate}, self.getOrDefault(self.smoothing)
        )
        return loss, loss.weight(positive_rate)


class ThresholdTuner(BaseStage, Estimator):
    """Selects the lowest threshold that maximises the F-score on the validation split, or 0.5 if that is empty."""

    beta = Param(
        Params._dummy(),
        "beta",
        "how much more recall counts than precision",
        TypeConverters.toFloat,
    )

    DEFAULTS = {"beta": 1.0}

    def _fit(self, dataset: DataFrame) -> ThresholdModel:
        val_df = (
            ThresholdModel()
            .transform(dataset.filter(VAL_FILTER))
            .withColumn("score", F.col("score").cast("float"))
        )
        best_df = select_best_f_score(
            sweep_thresholds(val_df, ["split"], F_SCORE_GRID),
            ["split"],
            self.getOrDefault(self.beta),
        )
        return ThresholdModel(
            threshold=next(
                (row.threshold for row in collect_summary(best_df)), NEUTRAL_SCORE
            )
        )


class ThresholdModel(BaseStage, Model):
    """Adds `score`, `threshold` and `pred_label` from a classifier's `probability`. Null embeddings score 0.5."""

    threshold = Param(
        Params._dummy(),
        "threshold",
        "the least score of a positive",
        TypeConverters.toFloat,
    )

    DEFAULTS = {"threshold": NEUTRAL_SCORE}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = F.when(F.isnull("embedding"), NEUTRAL_SCORE).otherwise(
            vector_to_array(F.col("probability"))[1]
        )
        scored_df = dataset.withColumns(
            {"score": score, "threshold": F.lit(self.getOrDefault(self.threshold))}
        )
        return scored_df.withColumn(
            "pred_label", predicted_label(F.col("score"), F.col("threshold"))
        )


def _get_num_features(train_df: DataFrame) -> int:
    if (row := train_df.select("features").first()) is None:
        raise ValueError("there is no training example with an embedding")
    return row.features.size


def _check_weight_count(n_weights: int) -> None:
    if n_weights > MAX_WEIGHTS:
        raise CheckpointError(
            f"{n_weights} weights are too many to send to every task; use fewer or narrower inputs"
        )
