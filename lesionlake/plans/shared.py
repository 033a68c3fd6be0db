"""Input readers and model scoring helpers shared by several jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.columns import TEST_FILTER, TRAIN_FILTER, VAL_FILTER
from lesionlake.execution import run_concurrently, repartition_small_scan
from lesionlake.models.checkpoints import (
    CheckpointError,
    validate_layers,
    load_first_backbone,
    load_models,
    restore_model,
    select_checkpoints,
)
from lesionlake.models.fusion import BACKBONE_LAYER, Model
from lesionlake.models.scoring import (
    aggregate_view_scores,
    decode_photos,
    build_example_views,
    build_photo_views,
    score_views,
)
from lesionlake.operators.averaging import compute_example_scores
from lesionlake.operators.features import ORDINAL, FeatureState, build_model_examples
from lesionlake.operators.images.frames import filter_valid_frames
from lesionlake.operators.images.networks import ImageNetwork, NetworkLoader
from lesionlake.operators.images.recipes import compute_paired_embeddings
from lesionlake.operators.images.records import PIXELS
from lesionlake.operators.imputation import impute_per_split, fit_scaling_params
from lesionlake.operators.matching import (
    HIGH_CONFIDENCE_RULES,
    repair_paths,
    resolution_counts,
)
from lesionlake.operators.pooling import N_CHANNELS
from lesionlake.sinks.csv_files import write_csv
from lesionlake.sources.tables import read_table
from lesionlake.workspace import materialize, write_and_reload

RUN_SPLIT = ("run_id", "split")

_EXAMPLE_COLUMNS = ("example_id", "split", "true_label", "image_path")


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid frames, with enough partitions to use all cores."""
    return repartition_small_scan(
        filter_valid_frames(read_table(spark, data_dir, "photo_frames")), "example_id"
    )


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the view scores of earlier runs and average them into one `score` per run and example."""
    return compute_example_scores(read_table(spark, data_dir, "view_scores"))


def read_train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "split_rows")
        .filter(TRAIN_FILTER)
        .select("example_id", "true_label")
    )


@dataclass(frozen=True)
class Classifiers:
    """Loaded classifiers keyed by checkpoint ID, and the examples in `data_dir` with their `metadata` features."""

    spark: SparkSession
    data_dir: str
    models: Mapping[int, Model]
    state: FeatureState
    examples: DataFrame
    n_channels: int = N_CHANNELS
    saved_threshold: float | None = None

    @classmethod
    def from_table(
        cls,
        spark: SparkSession,
        data_dir: str,
        kinds: Sequence[str],
        checkpoint_ids: Sequence[int] = (),
        examples: DataFrame | None = None,
    ) -> Classifiers:
        """Load models from `checkpoint_layers`. It stores no feature state, so that is refitted on the train split.

        If given, `examples` is used instead of the `split_rows` table.
        """
        split_rows = (
            read_table(spark, data_dir, "split_rows") if examples is None else examples
        )
        layers = read_table(spark, data_dir, "checkpoint_layers")
        if checkpoint_ids:
            layers = select_checkpoints(layers, checkpoint_ids, kinds)
        models, state_and_examples = run_concurrently(
            spark,
            lambda: load_models(layers, kinds),
            lambda: build_model_examples(split_rows, ORDINAL),
        )
        return cls(spark, data_dir, models, *state_and_examples)

    @classmethod
    def from_experiment(
        cls, spark: SparkSession, data_dir: str, experiment_dir: str
    ) -> Classifiers:
        """Load a training job's saved model as checkpoint 0, along with the feature state it was trained with."""
        model, checkpoint_metadata = restore_model(
            spark, f"{experiment_dir}/checkpoint"
        )
        state = FeatureState.load(spark, f"{experiment_dir}/features")
        split_rows = read_table(spark, data_dir, "split_rows")
        if state.encoding == ORDINAL:
            split_rows = impute_per_split(split_rows, fit_scaling_params(split_rows))
        examples = state.with_model_inputs(split_rows)
        return cls(
            spark,
            data_dir,
            {0: model},
            state,
            examples,
            model.n_channels,
            checkpoint_metadata["threshold"],
        )

    def checked(self, n_channels: int | None = None) -> Mapping[int, Model]:
        """Return the models after validating their layers against the model kind, metadata size and embedding size."""
        validate_layers(self.models, n_channels or self.n_channels, self.state.n_inputs)
        return self.models

    def score_maps(self) -> DataFrame:
        """Score every example from its stored feature maps."""
        return self._score_maps(
            self.examples, self._table("feature_maps"), ["example_id"]
        )

    def score_val_maps(self) -> DataFrame:
        """Score the validation examples from their stored feature maps."""
        return self._score_maps(
            self.examples.filter(VAL_FILTER),
            self._table("feature_maps"),
            ["example_id", "true_label"],
        )

    def score_test_maps(self, n_views: int | None = None) -> DataFrame:
        """Score the test examples from their first `n_views` stored feature maps (all of them by default)."""
        feature_maps = self._table("feature_maps").join(
            self._table("split_rows").filter(TEST_FILTER), "example_id", "left_semi"
        )
        if n_views is not None:
            feature_maps = feature_maps.filter(F.col("view_no") < n_views)
        return self._score_maps(
            self.examples.filter(TEST_FILTER), feature_maps, _EXAMPLE_COLUMNS
        )

    def score_test_photos(
        self,
        n_views: int,
        folder: str,
        network: NetworkLoader | None = None,
        photos: DataFrame | None = None,
    ) -> DataFrame:
        """Score the test examples whose photo path resolves, and write the match counts to `resolution_counts`.

        Stem-only matches are rejected, since they may refer to a different photo. `network` defaults to the model's
        own backbone if it was trained on photos, otherwise to the backbone with the lowest checkpoint ID. `photos`,
        a file table or a listing, overrides the `photo_files` table in `data_dir`.
        """
        own_backbones = self._own_backbones()
        photos = self._table("photo_files") if photos is None else photos
        if network and own_backbones:
            raise CheckpointError(
                "a model that was trained on photos takes only its own backbone"
            )
        if network:
            network, models = ImageNetwork.of(network), self.checked(
                self._channels_of_heads()
            )
        else:
            backbone = (
                own_backbones[0]
                if own_backbones
                else load_first_backbone(self._table("checkpoint_layers"))
            )
            network, models = backbone.network, self.checked(backbone.n_channels)
        resolved_examples = _with_resolved_photos(
            self.examples.filter(TEST_FILTER), photos, folder
        )
        score_dfs = []
        for with_crop in {
            model.architecture.with_crop for model in models.values()
        } or {False}:
            model_group = {
                checkpoint_id: model
                for checkpoint_id, model in models.items()
                if model.architecture.with_crop == with_crop
            }
            views = build_photo_views(
                resolved_examples, photos, network, n_views, with_crop
            )
            score_dfs.append(score_views(views, model_group))
        return aggregate_view_scores(
            reduce(DataFrame.unionByName, score_dfs), [*_EXAMPLE_COLUMNS, "readable"]
        )

    def score_cleaned_photos(self, folder: str) -> tuple[DataFrame, DataFrame]:
        """Return dual-branch model scores for all examples with a photo file, and the cleaned photos by `image_path`.

        A model trained on photos uses its own backbone. Other models use the backbone with the lowest checkpoint ID,
        extended with an edge channel. Writes `resolution_counts` and `cleaned_photos`.
        """
        if not all(model.architecture.with_crop for model in self.models.values()):
            raise CheckpointError(
                "only two-branch models are scored from cleaned photos"
            )
        own_backbones = self._own_backbones()
        backbone = (
            own_backbones[0]
            if own_backbones
            else load_first_backbone(
                self._table("checkpoint_layers")
            ).with_edge_channel()
        )
        models = self.checked(backbone.n_channels)
        photos = self._table("photo_files")
        resolved_examples = _with_resolved_photos(self.examples, photos, folder)
        frames = decode_photos(resolved_examples, photos)
        cleaned_photos = compute_paired_embeddings(
            frames, backbone.network, [PIXELS], edge_channel=backbone.takes_edges
        )
        cleaned_photos = write_and_reload(cleaned_photos, f"{folder}/cleaned_photos")
        views = resolved_examples.join(
            cleaned_photos.selectExpr("image_path", "inline(views)").hint("merge"),
            "image_path",
        )
        return (
            aggregate_view_scores(score_views(views, models), _EXAMPLE_COLUMNS),
            cleaned_photos,
        )

    def _channels_of_heads(self) -> int | None:
        return max((model.n_channels for model in self.models.values()), default=None)

    def _score_maps(
        self,
        examples: DataFrame,
        feature_maps: DataFrame,
        passthrough_columns: Sequence[str],
    ) -> DataFrame:
        if self._own_backbones():
            raise CheckpointError(
                "stored feature maps are not those of the model's own backbone; score from photos"
            )
        kinds = [model.kind for model in self.models.values()]
        views = build_example_views(
            examples.select(*passthrough_columns, "metadata"),
            feature_maps,
            kinds,
            self.n_channels,
        )
        return aggregate_view_scores(
            score_views(views, self.checked()), passthrough_columns
        )

    def _own_backbones(self) -> list[Model]:
        return [
            model for model in self.models.values() if BACKBONE_LAYER in model.weights
        ]

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def _with_resolved_photos(
    examples: DataFrame, photos: DataFrame, folder: str
) -> DataFrame:
    """Return the examples with a high-confidence photo match, using the resolved path. Writes `resolution_counts`."""
    examples = examples.select(*_EXAMPLE_COLUMNS, "metadata")
    repaired = materialize(repair_paths(examples, photos, rules=HIGH_CONFIDENCE_RULES))
    write_csv(resolution_counts(repaired), f"{folder}/resolution_counts")
    resolved_examples = repaired.filter("photo_path IS NOT NULL").withColumn(
        "image_path", F.col("photo_path")
    )
    return resolved_examples.select(*examples.columns)
