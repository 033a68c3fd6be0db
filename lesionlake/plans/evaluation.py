"""Jobs that evaluate saved models on the test split and write their predictions, curves and reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.columns import TEST_FILTER, TRAIN_FILTER
from lesionlake.execution import (
    collect_summary,
    run_concurrently,
    create_local_dataframe,
)
from lesionlake.functions.numbers import NEUTRAL_SCORE
from lesionlake.models.checkpoints import CheckpointError, restore_model, save_model
from lesionlake.models.fusion import ARCHITECTURES
from lesionlake.models.recipes import RECIPES
from lesionlake.operators.averaging import BLEND_MEMBER_NO, unpivot_passes
from lesionlake.operators.comparison import with_best_member_metrics
from lesionlake.operators.curves import (
    compute_pr_curve,
    compute_roc_curve,
    count_by_score,
)
from lesionlake.operators.images.networks import NetworkLoader
from lesionlake.operators.images.recipes import N_VIEWS
from lesionlake.operators.matching import HIGH_CONFIDENCE_RULES
from lesionlake.operators.metrics import (
    CONFUSION_CELLS,
    METRIC_NAMES,
    compute_score_histogram,
    with_predictions,
    with_classification_metrics,
)
from lesionlake.operators.thresholds import (
    COARSE_GRID,
    F_SCORE_GRID,
    PRECISION_FLOOR,
    select_best_f_score,
    select_best_recall,
    meets_precision_floor,
    compute_operating_points,
    compute_precision_recall,
    sweep_thresholds,
    sweep_score_counts,
    sweep_with_auc,
)
from lesionlake.plans.folders import load_split_folder
from lesionlake.plans.shared import Classifiers
from lesionlake.plans.training import train_side_by_side
from lesionlake.sinks.csv_files import write_csv_by, write_sorted_csv
from lesionlake.sinks.reports import write_report
from lesionlake.sources.folders import list_folder
from lesionlake.workspace import materialize, output_folder

EVALUATED_KINDS = ("affine", "dual", "bounded")

_PASS_KEY = ["checkpoint_id", "pass_name"]


def evaluate_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checkpoint_ids: Sequence[int] = (),
    experiment_dir: str | None = None,
    n_views: int | None = None,
    threshold: float | None = None,
    saved_threshold: bool = False,
    from_photos: bool = False,
    network: NetworkLoader | None = None,
) -> DataFrame:
    """Return each saved model's operating point on the test split, with and without test-time augmentation (TTA).

    Writes `predictions`, `sweep`, `roc`, `precision_recall` and `histogram` per checkpoint and pass, and a `report`
    per checkpoint. Thresholds tuned here use the test labels, so their metrics are optimistic.

    Args:
        checkpoint_ids: the models to evaluate; defaults to all that gate image features on metadata.
        experiment_dir: the output directory of a training job, to evaluate its model instead.
        n_views: the number of TTA views to average; defaults to all. If 1, only the unaugmented pass is evaluated.
        threshold: a fixed threshold to use instead of tuning one subject to the precision floor.
        saved_threshold: use the threshold saved with the experiment's model, which was tuned without test labels.
        from_photos: embed the photo files instead of reading stored feature maps.
        network: the loader for a custom image network used to embed the photo files.
    """
    folder = output_folder(spark, "evaluate_checkpoint", output_dir)
    if experiment_dir:
        classifiers = Classifiers.from_experiment(spark, data_dir, experiment_dir)
    else:
        kinds = ARCHITECTURES if checkpoint_ids else EVALUATED_KINDS
        classifiers = Classifiers.from_table(
            spark, data_dir, list(kinds), checkpoint_ids
        )
    if saved_threshold:
        if classifiers.saved_threshold is None:
            raise CheckpointError(
                "only the model of an experiment has a saved threshold"
            )
        threshold = classifiers.saved_threshold
    if from_photos or network:
        scores = classifiers.score_test_photos(n_views or N_VIEWS, folder, network)
    else:
        scores = classifiers.score_test_maps(n_views)
    _, operating_points = _evaluate_passes(scores, n_views, threshold, folder)
    return operating_points.select(
        *_PASS_KEY, "threshold", *CONFUSION_CELLS, *METRIC_NAMES, "auc"
    )


def evaluate_network(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    photo_dir: str,
    network: NetworkLoader,
    output_dir: str | None = None,
    *,
    kinds: Sequence[str] = ("bounded",),
    n_views: int = N_VIEWS,
    threshold: float | None = None,
) -> DataFrame:
    """Evaluate the saved heads in `data_dir` with a custom image network, reading split CSVs and photos in place.

    Metadata features are fitted on the train split, and only test photos are opened. Returns each test row's
    prediction per checkpoint and pass. Writes the same outputs as `evaluate_checkpoint`, plus those of
    `load_split_folder` under `examples`.
    """
    folder = output_folder(spark, "evaluate_network", output_dir)
    photos = list_folder(spark, photo_dir)
    examples = load_split_folder(
        spark, csv_dir, photos, f"{folder}/examples", HIGH_CONFIDENCE_RULES
    )
    classifiers = Classifiers.from_table(
        spark,
        data_dir,
        kinds,
        examples=examples.filter(f"{TRAIN_FILTER} OR {TEST_FILTER}"),
    )
    scores = classifiers.score_test_photos(n_views, folder, network, photos)
    scores = scores.join(
        examples.filter(TEST_FILTER).select("example_id", "row_no"), "example_id"
    )
    scored, operating_points = _evaluate_passes(
        scores, n_views, threshold, folder, ["row_no", "readable"]
    )
    joined = scored.join(
        F.broadcast(operating_points.select(*_PASS_KEY, "threshold", "auc")), _PASS_KEY
    )
    example_columns = ("row_no", "image_path", "true_label", "readable")
    return with_predictions(joined, F.col("threshold")).select(
        *_PASS_KEY, *example_columns, "score", "threshold", "pred_label", "auc"
    )


def _evaluate_passes(
    scores: DataFrame,
    n_views: int | None,
    threshold: float | None,
    folder: str,
    extra_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Write the evaluation outputs and return the example scores and operating points per checkpoint and pass."""
    scored = unpivot_passes(scores).select(
        *_PASS_KEY, "example_id", *extra_columns, "image_path", "true_label", "score"
    )
    scored = materialize(
        scored.filter("pass_name = 'single'") if n_views == 1 else scored
    )
    score_counts = materialize(count_by_score(scored, _PASS_KEY))
    operating_points = materialize(
        compute_operating_points(score_counts, _PASS_KEY, threshold)
    )
    _write_evaluation(scored, score_counts, operating_points, folder)
    return scored, operating_points


def _write_evaluation(
    scored: DataFrame, score_counts: DataFrame, operating_points: DataFrame, folder: str
) -> None:
    thresholds = F.broadcast(
        operating_points.select(*_PASS_KEY, "threshold")
    )  # Only two rows per loaded model.
    predictions = with_predictions(
        scored.join(thresholds, _PASS_KEY), F.col("threshold")
    ).drop("threshold")
    sweeps = compute_precision_recall(
        sweep_score_counts(score_counts, _PASS_KEY), _PASS_KEY
    )
    title = F.format_string("Checkpoint %d, %s pass", *_PASS_KEY)
    run_concurrently(
        scored.sparkSession,
        partial(write_csv_by, predictions, f"{folder}/predictions", _PASS_KEY),
        partial(
            write_csv_by,
            compute_roc_curve(score_counts, _PASS_KEY),
            f"{folder}/roc",
            _PASS_KEY,
        ),
        partial(
            write_csv_by,
            compute_pr_curve(score_counts, _PASS_KEY),
            f"{folder}/precision_recall",
            _PASS_KEY,
        ),
        partial(
            write_sorted_csv, sweeps, f"{folder}/sweep", _PASS_KEY, ["thousandths"]
        ),
        partial(
            write_sorted_csv,
            compute_score_histogram(scored, _PASS_KEY),
            f"{folder}/histogram",
            _PASS_KEY,
            ["true_label", "bin_no"],
        ),
        partial(
            write_report, operating_points, f"{folder}/report", title, ["checkpoint_id"]
        ),
    )


def evaluate_saved_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment_dir: str | None = None,
) -> DataFrame:
    """Evaluate each model on the test split at its saved threshold, which was tuned only on the validation split.

    Models from the checkpoint table are first tuned, saved to `checkpoints` and reloaded; an experiment provides its
    own threshold. A main model that misses the precision floor on test is retuned on test and flagged as `retuned`.
    Writes the same outputs as `evaluate_checkpoint`.
    """
    folder = output_folder(spark, "evaluate_saved_threshold", output_dir)
    if experiment_dir:
        classifiers = Classifiers.from_experiment(spark, data_dir, experiment_dir)
        saved_thresholds = {0: classifiers.saved_threshold}
    else:
        classifiers, saved_thresholds = _save_with_thresholds(
            Classifiers.from_table(spark, data_dir, EVALUATED_KINDS), folder
        )
    rules = [
        (checkpoint_id, saved_thresholds[checkpoint_id], model.kind == "bounded")
        for checkpoint_id, model in classifiers.models.items()
    ]
    rules = create_local_dataframe(
        spark, rules, "checkpoint_id BIGINT, saved_threshold DOUBLE, has_floor BOOLEAN"
    )

    pass_scores = unpivot_passes(classifiers.score_test_maps())
    scored = materialize(
        pass_scores.select(
            *_PASS_KEY, "example_id", "image_path", "true_label", "score"
        )
    )
    score_counts = materialize(count_by_score(scored, _PASS_KEY))
    sweeps = materialize(sweep_with_auc(score_counts, _PASS_KEY, F_SCORE_GRID))
    saved_points = (
        sweeps.join(rules, "checkpoint_id")
        .filter("thousandths = round(1000 * saved_threshold)")
        .withColumn(
            "retuned", F.col("has_floor") & ~meets_precision_floor(PRECISION_FLOOR)
        )
        .selectExpr(
            *_PASS_KEY, "saved_threshold", "tp AS saved_tp", "fp AS saved_fp", "retuned"
        )
    )
    test_thresholds = _tune_with_precision_floor(scored).selectExpr(
        *_PASS_KEY, "thousandths AS on_test"
    )
    candidates = saved_points.join(test_thresholds, _PASS_KEY).join(sweeps, _PASS_KEY)
    operating_points = materialize(
        with_classification_metrics(
            candidates.filter(
                "thousandths = if(retuned, on_test, round(1000 * saved_threshold))"
            )
        )
    )
    _write_evaluation(scored, score_counts, operating_points, folder)
    return operating_points.select(
        *saved_points.columns, "threshold", *CONFUSION_CELLS, *METRIC_NAMES, "auc"
    )


def _tune_with_precision_floor(scored: DataFrame) -> DataFrame:
    return select_best_recall(
        sweep_thresholds(scored, _PASS_KEY, COARSE_GRID), _PASS_KEY, [PRECISION_FLOOR]
    )


def _save_with_thresholds(
    classifiers: Classifiers, folder: str
) -> tuple[Classifiers, dict[int, float]]:
    """Tune thresholds on the validation split, save checkpoints, and return the reloaded models and thresholds."""
    spark = classifiers.spark
    val_scores = materialize(unpivot_passes(classifiers.score_val_maps()))
    f1_thresholds, recall_thresholds = (
        {
            (checkpoint_id, pass_name): threshold
            for checkpoint_id, pass_name, threshold in collect_summary(
                best_points.select(*_PASS_KEY, "threshold")
            )
        }
        for best_points in (
            select_best_f_score(
                sweep_thresholds(val_scores, _PASS_KEY, F_SCORE_GRID), _PASS_KEY
            ),
            _tune_with_precision_floor(val_scores),
        )
    )
    models, thresholds = {}, {}
    for checkpoint_id, model in classifiers.models.items():
        tuned_thresholds = (
            recall_thresholds if model.kind == "bounded" else f1_thresholds
        )
        path = f"{folder}/checkpoints/{checkpoint_id}"
        threshold = tuned_thresholds.get(
            (checkpoint_id, "tta" if model.kind == "dual" else "single"), NEUTRAL_SCORE
        )
        save_model(spark, model, path, threshold=threshold)
        models[checkpoint_id], metadata = restore_model(spark, path)
        thresholds[checkpoint_id] = metadata["threshold"]
    return replace(classifiers, models=models), thresholds


def _score_saved_members(spark: SparkSession, data_dir: str) -> DataFrame:
    members = Classifiers.from_table(spark, data_dir, ["bounded"])
    member_no = F.array_position(
        F.lit(list(members.models)).cast("array<bigint>"), F.col("checkpoint_id")
    ).cast("int")
    return members.score_test_maps().withColumns(
        {"own_no": member_no, "weight": F.lit(1 / max(1, len(members.models)))}
    )


def _train_and_score_members(
    spark: SparkSession,
    data_dir: str,
    experiments: Iterable[tuple[str, float]],
    from_photos: bool,
    folder: str,
) -> DataFrame:
    member_scores = []
    for member_no, (experiment_dir, weight) in enumerate(
        experiments, BLEND_MEMBER_NO + 1
    ):
        member = Classifiers.from_experiment(spark, data_dir, experiment_dir)
        scores = (
            member.score_test_photos(N_VIEWS, folder)
            if from_photos
            else member.score_test_maps()
        )
        member_scores.append(
            scores.withColumns(
                {"own_no": F.lit(member_no), "weight": F.lit(float(weight))}
            )
        )
    return reduce(DataFrame.unionByName, member_scores)


def evaluate_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiments: Mapping[str, float] | None = None,
    from_photos: bool = False,
) -> DataFrame:
    """Compare the equal-weight ensemble (`member_no` 0) of the main saved models with its best member on test.

    For the ensemble and each member, writes a threshold `sweep` and a `report` of the gain over the best member.

    Args:
        experiments: training job output directories mapped to weights, to blend those models instead.
        from_photos: score the experiments from the photo files instead of stored feature maps.
    """
    folder = output_folder(spark, "evaluate_ensemble", output_dir)
    if experiments:
        member_scores = _train_and_score_members(
            spark, data_dir, experiments.items(), from_photos, folder
        )
    else:
        member_scores = _score_saved_members(spark, data_dir)
    _, operating_points = _evaluate_blend(
        member_scores, folder, list((experiments or {}).values())
    )
    return operating_points.select(
        "member_no",
        "threshold",
        *CONFUSION_CELLS,
        "precision",
        "recall",
        "f1",
        "auc",
        "best_member_auc",
        "best_member_tp",
    )


def blend_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment_dirs: tuple[str, str] | None = None,
    weights: tuple[float, float] = (0.5, 0.5),
) -> DataFrame:
    """Blend the test scores of two experiments, adding the blend's gain over the better one to every row.

    If `experiment_dirs` is omitted, the main model is first trained without and with MixUp, into `a` and `b`.
    The weights are not normalised. Writes the same outputs as `evaluate_ensemble`.
    """
    folder = output_folder(spark, "blend_experiments", output_dir)
    if not experiment_dirs:
        experiment_dirs = (f"{folder}/a", f"{folder}/b")
        main_recipe = RECIPES["mixed_batches"]
        experiment_recipes = zip(
            experiment_dirs,
            (
                replace(RECIPES["cutmix_only"], decision=main_recipe.decision),
                main_recipe,
            ),
        )
        train_side_by_side(spark, data_dir, dict(experiment_recipes))
    member_scores = _train_and_score_members(
        spark, data_dir, zip(experiment_dirs, weights), False, folder
    )
    scored, operating_points = _evaluate_blend(
        member_scores.withColumn("tta_score", F.expr("float(tta_score)")),
        folder,
        weights,
    )

    gain_exprs = ("auc - best_member_auc AS auc_gain", "tp - best_member_tp AS tp_gain")
    blend_metrics = F.broadcast(
        operating_points.filter(F.col("member_no") == BLEND_MEMBER_NO).selectExpr(
            "split", "threshold", *gain_exprs
        )
    )
    score_columns = {"score_a": 1, "score_b": 2, "score": BLEND_MEMBER_NO}
    score_exprs = [
        F.expr(f"max(if(member_no = {member_no}, score, NULL)) AS {column}")
        for column, member_no in score_columns.items()
    ]
    pivoted = (
        scored.groupBy("split", "example_id", "true_label")
        .agg(*score_exprs)
        .join(blend_metrics, "split")
    )
    predictions = with_predictions(pivoted, F.col("threshold"))
    return predictions.select(
        "example_id",
        "true_label",
        *score_columns,
        "threshold",
        "pred_label",
        "auc_gain",
        "tp_gain",
    )


def _evaluate_blend(
    member_scores: DataFrame, folder: str, weights: Sequence[float]
) -> tuple[DataFrame, DataFrame]:
    """Write the report and sweeps for the members and their blend, and return their scores and operating points."""
    group_keys = ["split", "member_no"]
    scored = materialize(
        member_scores.selectExpr(
            "*",
            f"stack(2, {BLEND_MEMBER_NO}, weight, own_no, 1D) AS (member_no, share)",
        )
        .groupBy(*group_keys, "example_id", "true_label")
        .agg(F.expr("float(sum(share * tta_score)) AS score"))
    )
    score_counts = materialize(count_by_score(scored, group_keys))
    operating_points = materialize(
        with_best_member_metrics(
            compute_operating_points(score_counts, group_keys), ["split"]
        )
    )

    blend_title = (
        f"Blend with weights {', '.join(f'{weight:g}' for weight in weights)}"
        if weights
        else "Blend"
    )
    title = F.expr(
        f"if(member_no = {BLEND_MEMBER_NO}, '{blend_title}', concat('Member ', member_no))"
    )
    gain_summary = F.format_string(
        "Minus the best member: AUC %+.4f, true positives %+d",
        F.expr("auc - best_member_auc"),
        F.expr("tp - best_member_tp"),
    )
    sweeps = compute_precision_recall(
        sweep_score_counts(score_counts, ["member_no"]), ["member_no"]
    )
    run_concurrently(
        scored.sparkSession,
        partial(
            write_report,
            operating_points,
            f"{folder}/report",
            title,
            closing=gain_summary,
        ),
        partial(
            write_sorted_csv, sweeps, f"{folder}/sweep", ["member_no"], ["thousandths"]
        ),
    )
    return scored, operating_points
