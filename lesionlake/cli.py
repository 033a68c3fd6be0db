"""Command-line interface to run a job by name, train, evaluate or apply a model, or import a folder of files."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lesionlake.models.checkpoints import CheckpointError
from lesionlake.models.recipes import RECIPES
from lesionlake.plans import (
    audits,
    datasets,
    epochs,
    evaluation,
    features,
    folders,
    intake,
    photos,
    portable,
    runs,
    scoring,
    splits,
    tensors,
    thresholds,
    training,
    training_logs,
)
from lesionlake.session import build_session
from lesionlake.sinks.audit import INTACT, audit_release
from lesionlake.sinks.loose_files import current_release
from lesionlake.sources.folders import read_folder
from lesionlake.sources.tables import read_table
from lesionlake.streaming import arrivals, monitoring
from lesionlake.workspace import materialize

_JOB_MODULES = (
    *(intake, folders, audits, splits, datasets, features, epochs, photos, tensors),
    *(training, portable, scoring, evaluation, runs, thresholds, training_logs),
    *(arrivals, monitoring),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that require only `spark` and `data_dir`, keyed by name."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    common = {
        "output_dir": arguments.output,
        "interval": arguments.interval,
        "with_tensor": arguments.with_tensor,
    }
    job_specific = {
        "epoch": arguments.epoch,
        "photo_dir": arguments.photos,
        "network": arguments.network,
    }
    job_specific |= {"model_dir": arguments.model, "loader": arguments.loader}
    job_specific |= {"csv_dir": arguments.splits, "workbook_dir": arguments.workbooks}
    options = {
        name: value
        for name, value in common.items()
        if name in inspect.signature(job).parameters
    }
    options |= {
        name: value for name, value in job_specific.items() if value is not None
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"lesionlake: {arguments.job} takes no {' or '.join(sorted(unsupported))}"
        )
    _write_or_show(job(spark, arguments.data, **options), arguments.output)


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    recipe = RECIPES[arguments.recipe]
    frozen_backbone_job = (
        training.train_on_photo_files
        if arguments.from_photos
        else training.train_on_feature_maps
    )
    job = training.finetune_backbone if recipe.augmentation else frozen_backbone_job
    _write_or_show(
        job(spark, arguments.data, recipe=recipe, output_dir=arguments.output),
        arguments.output,
    )


def _evaluate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    metrics = evaluation.evaluate_checkpoint(
        spark,
        arguments.data,
        arguments.output,
        checkpoint_ids=arguments.checkpoint,
        experiment_dir=arguments.experiment,
        n_views=arguments.views,
        threshold=arguments.threshold,
        saved_threshold=arguments.saved_threshold,
        from_photos=arguments.from_photos,
        network=arguments.network,
    )
    metrics.orderBy("checkpoint_id", "pass_name").show()


def _evaluate_network(spark: SparkSession, arguments: argparse.Namespace) -> None:
    inputs = (arguments.data, arguments.splits, arguments.photos, arguments.network)
    predictions = evaluation.evaluate_network(
        spark, *inputs, arguments.output, threshold=arguments.threshold
    )
    metrics = predictions.select(
        "checkpoint_id", "pass_name", "threshold", "auc"
    ).distinct()
    metrics.orderBy("checkpoint_id", "pass_name").show()


def _apply(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        portable.apply_portable_model(spark, arguments.data, arguments.model),
        arguments.output,
    )


def _load_splits(spark: SparkSession, arguments: argparse.Namespace) -> None:
    photo_files = read_table(spark, arguments.data, "photo_files")
    folders.load_split_folder(
        spark, arguments.folder, photo_files, arguments.output
    ).groupBy("split").count().show()


def _blend(spark: SparkSession, arguments: argparse.Namespace) -> None:
    experiments = {folder: float(weight) for folder, weight in arguments.member}
    metrics = evaluation.evaluate_ensemble(
        spark,
        arguments.data,
        arguments.output,
        experiments=experiments,
        from_photos=arguments.from_photos,
    )
    metrics.orderBy("member_no").show()


def _import_folder(spark: SparkSession, arguments: argparse.Namespace) -> None:
    read_folder(spark, arguments.folder).write.parquet(
        f"{arguments.data}/{arguments.table}.parquet"
    )


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    files = audit_release(current_release(spark, arguments.folder))
    mismatches = materialize(
        files.filter(f"status != '{INTACT}'").select("file_path", "status")
    )
    _write_or_show(mismatches, arguments.output)
    if n_mismatches := mismatches.count():
        raise SystemExit(f"lesionlake: {n_mismatches} files differ from the manifest")


def _write_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(f"{output_dir}/result", mode="overwrite")
    else:
        result.show()


def _view_count(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("at least one view is needed")
    return int(text)


def _probability(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError("a threshold lies between 0 and 1")
    return float(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lesionlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_network_argument(
        subparser: argparse.ArgumentParser, required: bool = False
    ) -> None:
        help_text = "the function that loads your own image network; executors must be able to import it"
        loader_kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
        subparser.add_argument(
            "--network", required=required, help=help_text, **loader_kwargs
        )

    run = add_command("run", _run, "run a job")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument(
        "--output",
        help="folder for the job's files and its result; without it, the result is shown",
    )
    run.add_argument(
        "--interval",
        help="keep a stream running, looking for new files this often, e.g. '1 minute'",
    )
    run.add_argument(
        "--with-tensor",
        action="store_true",
        help="include the values of tensors in the result",
    )
    run.add_argument("--epoch", type=int, help="the epoch to export")
    run.add_argument("--photos", help="the photo folder to scan or embed")
    run.add_argument(
        "--splits", help="the folder of the files <split>_split.csv to audit"
    )
    run.add_argument("--workbooks", help="the folder of the workbooks to scan")
    run.add_argument(
        "--model", help="the portable model to explain, calibrate or decide with"
    )
    run.add_argument(
        "--loader",
        metavar="MODULE:FUNCTION",
        help="the loader of a network that is stored by its name",
    )
    add_network_argument(run)

    train = add_command("train", _train, "train and test a classifier")
    train.add_argument("recipe", choices=RECIPES)
    train.add_argument(
        "--output",
        required=True,
        help="folder for checkpoint, history, predictions and report",
    )
    train.add_argument(
        "--from-photos",
        action="store_true",
        help="embed photo files, not stored feature maps",
    )

    evaluate = add_command(
        "evaluate", _evaluate, "evaluate saved models on the test split"
    )
    model_group = evaluate.add_mutually_exclusive_group()
    model_group.add_argument(
        "--checkpoint",
        type=int,
        nargs="+",
        default=(),
        help="ids in the checkpoint table",
    )
    model_group.add_argument("--experiment", help="output folder of a training job")
    evaluate.add_argument(
        "--output", required=True, help="folder for predictions, curves and report"
    )
    evaluate.add_argument(
        "--views", type=_view_count, help="how many views to average (default: all)"
    )
    threshold = evaluate.add_mutually_exclusive_group()
    threshold.add_argument(
        "--saved-threshold",
        action="store_true",
        help="the threshold that the experiment saved",
    )
    threshold.add_argument(
        "--threshold",
        type=_probability,
        help="a fixed threshold instead of a tuned one",
    )
    evaluate.add_argument(
        "--from-photos",
        action="store_true",
        help="score photo files, not stored feature maps",
    )
    add_network_argument(evaluate)

    evaluate_network = add_command(
        "evaluate-network",
        _evaluate_network,
        "evaluate saved heads on your network, CSV files and photos",
    )
    evaluate_network.add_argument(
        "--splits", required=True, help="folder of train_split.csv and test_split.csv"
    )
    evaluate_network.add_argument("--photos", required=True, help="the photo folder")
    evaluate_network.add_argument(
        "--output", required=True, help="folder for predictions, curves and report"
    )
    evaluate_network.add_argument(
        "--threshold",
        type=_probability,
        help="a fixed threshold instead of a tuned one",
    )
    add_network_argument(evaluate_network, required=True)

    apply = add_command(
        "apply", _apply, "score examples, which need no labels, with a portable model"
    )
    apply.add_argument(
        "model", help="the folder 'model' of a job such as train_portable_model"
    )
    apply.add_argument(
        "--output", help="folder for the result; without it, the result is shown"
    )

    load_splits = add_command(
        "load-splits",
        _load_splits,
        "make the table split_rows from CSV files where they lie",
    )
    load_splits.add_argument("folder", help="folder of the files <split>_split.csv")
    load_splits.add_argument(
        "--output", required=True, help="folder for the table and the reports"
    )

    blend = add_command(
        "blend", _blend, "evaluate a weighted blend of trained models on the test split"
    )
    blend.add_argument(
        "--member",
        nargs=2,
        action="append",
        required=True,
        metavar=("EXPERIMENT", "WEIGHT"),
    )
    blend.add_argument(
        "--output", required=True, help="folder for the report and the threshold sweeps"
    )
    blend.add_argument(
        "--from-photos",
        action="store_true",
        help="score photo files, not stored feature maps",
    )

    audit = commands.add_parser(
        "audit", help="check the current release of loose files against its manifest"
    )
    audit.add_argument("folder", help="the folder that holds the releases")
    audit.add_argument(
        "--output",
        help="folder for the list of faults; without it, the first are shown",
    )
    audit.set_defaults(action=_audit)

    import_folder = add_command(
        "import-folder", _import_folder, "store a folder of files as a new input table"
    )
    import_folder.add_argument(
        "table", choices=("photo_files", "workbook_files", "split_files")
    )
    import_folder.add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:<27}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lesionlake").setLevel(logging.INFO)
    try:
        arguments.action(build_session(), arguments)
    except CheckpointError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
