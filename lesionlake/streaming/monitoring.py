"""Streaming jobs over feature maps, scores and training logs. See `StreamRun` for `output_dir` and `interval`.

Rows may be duplicated or arrive days late and must still be counted exactly once, so these streams set no watermark
and their state grows with the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import bucketed, create_local_dataframe
from lesionlake.functions.numbers import NEUTRAL_SCORE, score_or_neutral
from lesionlake.models.checkpoints import CheckpointError
from lesionlake.models.scoring import score_views
from lesionlake.models.stages import PhotoEmbedder
from lesionlake.operators import history
from lesionlake.operators.metrics import CONFUSION_CELLS, with_predictions
from lesionlake.operators.pooling import compute_distinct_embeddings
from lesionlake.operators.thresholds import (
    to_score_counts,
    select_best_recall,
    count_by_grid_interval,
    sweep_grid_counts,
)
from lesionlake.plans.portable import load_or_fit
from lesionlake.plans.shared import RUN_SPLIT, Classifiers
from lesionlake.sinks.tables import KeyedTable
from lesionlake.sources.tables import read_table, stream_table
from lesionlake.streaming.runner import StreamRun
from lesionlake.workspace import output_folder

_DECISIONS_SCHEMA = (
    "example_id BIGINT, sound BOOLEAN, score DOUBLE, threshold DOUBLE, pred_label INT"
)
_THRESHOLDS_SCHEMA = "run_id BIGINT, split STRING, threshold DOUBLE, tp BIGINT, fp BIGINT, fn BIGINT, tn BIGINT"


def _stream_view_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "view_scores").withColumn(
        "score", score_or_neutral(F.col("score"))
    )


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming whole-photo feature maps with the main saved models and append the results to `scores`.

    Features and weights are fixed before the stream starts. The features are bucketed, so a micro-batch
    shuffles only its own rows. An invalid feature map gets the neutral score.
    """
    run = StreamRun(output_folder(spark, "stream_scoring", output_dir), interval)
    classifiers = Classifiers.from_table(spark, data_dir, ["bounded"])
    models = classifiers.checked()
    embeddings = compute_distinct_embeddings(
        stream_table(spark, data_dir, "feature_maps").filter("branch = 'whole'")
    )
    with bucketed(
        classifiers.examples.select("example_id", "metadata"), "example_id"
    ) as metadata:
        views = embeddings.hint("shuffle_hash").join(metadata, "example_id")
        scores = score_views(
            views.withColumnRenamed("embedding", "whole"), models
        ).selectExpr(
            "checkpoint_id",
            "example_id",
            "view_no",
            "sound",
            f"coalesce(probability, {NEUTRAL_SCORE}) AS score",
        )
        return run.append(scores, "scores")


def stream_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify each example with a portable model as its clean-view feature map arrives, appending to `decisions`.

    Without `model_dir`, the first run fits the `fit_wide_head` model and later runs reuse it. No input is consumed
    until a model can be fitted. An invalid feature map gets the neutral score. Examples are loaded when the run starts,
    and feature maps for unknown examples are skipped.
    """
    run = StreamRun(output_folder(spark, "stream_decisions", output_dir), interval)
    if (model := load_or_fit(spark, data_dir, run.folder, model_dir)) is None:
        return create_local_dataframe(spark, [], _DECISIONS_SCHEMA)
    if isinstance(model.stages[0], PhotoEmbedder):
        raise CheckpointError(
            "stored feature maps are not those of the model's own network; apply it to photos"
        )
    feature_maps = stream_table(spark, data_dir, "feature_maps").filter(
        "branch = 'whole' AND view_no = 0"
    )
    embeddings = compute_distinct_embeddings(
        feature_maps, model.stages[0].getOrDefault("numChannels")
    )
    examples = read_table(spark, data_dir, "split_rows").drop(
        "split", "true_label", "image_path"
    )
    with bucketed(examples, "example_id") as metadata:
        predictions = model.transform(
            embeddings.hint("shuffle_hash").join(metadata, "example_id")
        )
        return run.append(
            predictions.select(
                "example_id", "sound", "score", "threshold", "pred_label"
            ),
            "decisions",
        )


def stream_view_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Average incoming view scores per run and example, and upsert the results into `predictions`.

    Each example's state is a small set of its views, so duplicate rows have no effect.
    """
    run = StreamRun(output_folder(spark, "stream_view_average", output_dir), interval)
    keys = ["run_id", "example_id"]
    mean_expr = (
        "aggregate(views, 0D, (total, view) -> total + view.score) / size(views)"
    )
    averaged = (
        _stream_view_scores(spark, data_dir)
        .groupBy(*keys)
        .agg(
            F.expr("collect_set(struct(view_no, score)) AS views"),
            F.expr("max(scored_at) AS last_scored_at"),
        )
        .selectExpr(
            *keys,
            "size(views) AS n_views",
            f"float({mean_expr}) AS score",
            "last_scored_at",
        )
    )
    predictions = with_predictions(averaged).select(
        *keys, "n_views", "score", "pred_label", "last_scored_at"
    )
    return run.upsert(predictions, "predictions", keys)


def stream_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the stored `thresholds` for each run and split as clean-view scores arrive.

    The stream maintains counts per grid interval; each micro-batch selects thresholds from those counts without
    rereading any scores.
    """
    run = StreamRun(output_folder(spark, "stream_threshold", output_dir), interval)
    clean_scores = (
        _stream_view_scores(spark, data_dir)
        .filter("view_no = 0")
        .dropDuplicates(["run_id", "example_id"])
    )
    counts = count_by_grid_interval(to_score_counts(clean_scores, RUN_SPLIT), RUN_SPLIT)
    table = KeyedTable(spark, f"{run.folder}/thresholds", _THRESHOLDS_SCHEMA, RUN_SPLIT)

    def upsert_thresholds(all_counts: DataFrame, batch_id: int) -> None:
        best_thresholds = select_best_recall(
            sweep_grid_counts(all_counts, RUN_SPLIT), RUN_SPLIT
        )
        table.upsert(
            best_thresholds.select(*RUN_SPLIT, "threshold", *CONFUSION_CELLS), batch_id
        )

    run.for_each_batch(counts, upsert_thresholds, "complete")
    return table.read()


def stream_best_epoch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each trial's best epoch into `register` as log rows arrive.

    A micro-batch updates the state of only the trials it contains and never rereads earlier rows.
    """
    run = StreamRun(output_folder(spark, "stream_best_epoch", output_dir), interval)
    curves = history.track_auc_curves(stream_table(spark, data_dir, "trial_history"))
    return run.upsert(history.select_best_epochs(curves), "register", ["trial_id"])
