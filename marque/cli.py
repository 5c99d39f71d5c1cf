"""Command-line interface with one subcommand per job. Each handler is a thin wrapper around the library."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marque import model_names
from marque.jobs import deliveries, preparation, scoring, training, workflow
from marque.jobs.workspace import Workspace
from marque.learning.candidates import AdaptiveSearch, Grid, GridSearch
from marque.learning.vectorizers import VECTORIZERS
from marque.operators.folds import StratifiedFolds
from marque.operators.mapping import build_mapping_table
from marque.queries import all_queries
from marque.schemas import LABELS, RECORD_COLUMNS
from marque.session import build_session
from marque.sources.csv_files import stream_lines, write_csv
from marque.sources.tables import read_parquet, stream_parquet
from marque.streaming import intake as intake_streams
from marque.streaming import records as record_streams
from marque.streaming import scoring as scoring_streams

Arguments = argparse.Namespace

_EXPORT_TABLES: dict[str, Callable[[Workspace, str], DataFrame]] = {
    "raw": lambda workspace, _: workspace.loaded_lines().select(*RECORD_COLUMNS),
    "rejected": lambda workspace, _: workspace.rejected_lines(),
    "good": lambda workspace, label: workspace.good(label).select(*RECORD_COLUMNS),
    "bad": lambda workspace, label: workspace.bad(label).select(*RECORD_COLUMNS),
    "training": lambda workspace, label: workspace.training(label)
    .read()
    .select("vin", label),
    "predictions": lambda workspace, label: workspace.predictions(label).read(),
    "responses": lambda workspace, _: workspace.responses.read(),
}
_STREAM_NAMES = (
    "extract",
    "distinct-records",
    "conflict-watch",
    "training-table",
    "daily-counts",
    "score-requests",
)


def _read_optional_table(
    spark: SparkSession, path: str | None, table_name: str
) -> DataFrame | None:
    return read_parquet(spark, path, table_name) if path else None


def _load_mappings(
    spark: SparkSession, path: str | None, label: str = "model"
) -> DataFrame | None:
    """Load the mapping table, defaulting to the built-in one for models. Years are numeric and never mapped."""
    if label == "year":
        return None
    if not path and label == "model":
        return build_mapping_table(spark, model_names.SPELLINGS, model_names.FAMILIES)
    return _read_optional_table(spark, path, "label_mappings")


def _build_training_plan(args: Arguments) -> training.TrainingPlan:
    grid = Grid(args.vectorizer, args.learning_rate, args.depth, args.iterations)
    search = (
        AdaptiveSearch(grid, args.trials, seed=args.seed)
        if args.trials
        else GridSearch(grid)
    )
    folds = StratifiedFolds(
        args.n_splits,
        args.shuffle,
        args.seed,
        "vin" if args.keep_vins_together else None,
    )
    return training.TrainingPlan(search, folds, args.experiment_name)


def _extract_data(workspace: Workspace, args: Arguments) -> None:
    """Load comma-separated source files into the raw zone."""
    preparation.extract_data(
        workspace, preparation.read_source(workspace, args.source, args.multiline)
    )


def _validate_data(workspace: Workspace, args: Arguments) -> None:
    """Split the records into good and bad for each label."""
    preparation.validate_data(
        workspace,
        _read_optional_table(workspace.spark, args.records, "vin_records"),
        args.labels,
    )


def _preprocess_labels(workspace: Workspace, args: Arguments) -> None:
    """Build each label's training table from its good records."""
    for label in args.labels:
        mappings = _load_mappings(workspace.spark, args.mappings, label)
        preparation.preprocess_labels(
            workspace, mappings, label, keep_repeats=not args.one_row_per_vin
        )


def _optimize_train_model(workspace: Workspace, args: Arguments) -> None:
    """Tune hyperparameters by cross-validation, then train and save a model for each label. Prints the run IDs."""
    if args.resume and len(args.labels) > 1:
        raise ValueError("A run has one label, so only one can be resumed.")
    for label in args.labels:
        run = training.optimize_train_model(
            workspace, label=label, plan=_build_training_plan(args), resume=args.resume
        )
        print(run.run_id)


def _prepare_and_train(workspace: Workspace, args: Arguments) -> None:
    """Preprocess good records and train models for several labels in parallel. Prints each label and its run ID."""
    mappings_by_label = {
        label: _load_mappings(workspace.spark, args.mappings, label)
        for label in args.labels
    }
    for label, run in training.prepare_and_train(
        workspace, mappings_by_label, _build_training_plan(args)
    ).items():
        print(label, run.run_id)


def _predict_vehicle_model(workspace: Workspace, args: Arguments) -> None:
    """Print predictions for the given VINs, or write predictions for all VINs in the records."""
    if args.vin:
        print(
            *scoring.predict_list(workspace, args.vin, args.run_id, args.label),
            sep="\n",
        )
    else:
        records = _read_optional_table(workspace.spark, args.records, "vin_records")
        scoring.predict_vins(workspace, records, args.run_id, args.label)


def _score_requests(workspace: Workspace, args: Arguments) -> None:
    """Validate a table of scoring requests and write a response for each."""
    scoring.answer_requests(
        workspace,
        read_parquet(workspace.spark, args.requests, "predict_requests"),
        args.run_id,
    )


def _run_all(workspace: Workspace, args: Arguments) -> None:
    """Run all stages from source files to predictions, resuming where the previous run stopped."""
    read_source = partial(
        preparation.read_source, workspace, args.source, args.multiline
    )
    mappings = _load_mappings(workspace.spark, args.mappings)
    workflow.run_stages(
        workspace,
        read_source,
        mappings,
        _build_training_plan(args),
        args.start,
        args.stop,
    )


def _merge_delivery(workspace: Workspace, args: Arguments) -> None:
    """Merge a delivery of records into the good and bad tables and into the label's ledger."""
    delivery = read_parquet(workspace.spark, args.delivery, "vin_records")
    deliveries.merge_delivery(
        workspace,
        delivery,
        _load_mappings(workspace.spark, args.mappings, args.label),
        args.label,
    )


def _publish_training(workspace: Workspace, args: Arguments) -> None:
    """Publish the label's batch or streaming ledger as its training table."""
    deliveries.publish_training(workspace, args.label, args.streamed)


def _run_stream(workspace: Workspace, args: Arguments) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    spark = workspace.spark

    def read_stream(table_name: str) -> DataFrame:
        return stream_parquet(spark, args.source, table_name, args.files_per_batch)

    match args.job:
        case "extract":
            lines = stream_lines(spark, args.source, args.files_per_batch)
            query = intake_streams.start_extraction(workspace, lines, args.every)
        case "distinct-records":
            query = record_streams.start_distinct_records(
                workspace, read_stream("vin_records"), args.every
            )
        case "conflict-watch":
            records = read_stream("vin_records")
            backlog = read_parquet(spark, args.source, "vin_records")
            query = record_streams.start_conflict_watch(
                workspace, records, args.every, backlog.count(), backlog
            )
        case "training-table":
            records = read_stream("vin_records")
            mappings = _load_mappings(spark, args.mappings, args.label)
            query = record_streams.start_training_table(
                workspace, records, mappings, args.label, args.every
            )
        case "daily-counts":
            query = record_streams.start_daily_counts(
                workspace, read_stream("vin_records"), args.every
            )
        case "score-requests":
            query = scoring_streams.start_scoring(
                workspace, read_stream("predict_requests"), args.run_id, args.every
            )
    query.awaitTermination()


def _list_runs(workspace: Workspace, args: Arguments) -> None:
    """Show the latest training runs with their selected hyperparameters and estimated accuracy."""
    runs = (
        workspace.runs.runs()
        .drop("grid", "folds")
        .join(workspace.runs.table("results"), "run_id", "left")
    )
    runs.orderBy("started_at", ascending=False).show(args.rows, truncate=False)


def _export_table(workspace: Workspace, args: Arguments) -> None:
    """Export a workspace table to a new directory of CSV files."""
    write_csv(_EXPORT_TABLES[args.table](workspace, args.label), args.output)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of input tables."""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _build_option_parser(*flags: str, **kwargs) -> argparse.ArgumentParser:
    """Build a parent parser for an option shared by several subcommands."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*flags, **kwargs)
    return parser


def _build_training_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    plan = training.TrainingPlan()
    grid = plan.search.grid
    add_arg = parser.add_argument
    add_arg("--experiment-name", default=plan.experiment)
    add_arg(
        "--vectorizer", nargs="+", choices=list(VECTORIZERS), default=grid.vectorizer
    )
    add_arg("--learning-rate", nargs="+", type=float, default=grid.learning_rate)
    add_arg("--depth", nargs="+", type=int, default=grid.depth)
    add_arg("--iterations", nargs="+", type=int, default=grid.iterations)
    add_arg(
        "--trials",
        type=int,
        help="search adaptively among this many candidates instead of trying all",
    )
    add_arg(
        "--n-splits",
        type=int,
        default=plan.folds.n_splits,
        help="the number of outer and of inner folds",
    )
    add_arg("--seed", type=int, default=plan.folds.seed)
    add_arg(
        "--no-shuffle",
        dest="shuffle",
        action="store_false",
        help="fill the folds in vin order",
    )
    add_arg(
        "--keep-vins-together",
        action="store_true",
        help="put all rows of a vin into one fold",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level parser. Each subcommand sets ``handler`` to the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="marque", description="Clean vehicle records and learn labels from vins."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    workspace = _build_option_parser(
        "--workspace",
        required=True,
        help="the shared folder that holds the jobs' tables",
    )
    source = _build_option_parser(
        "--source", required=True, help="the file, folder or pattern to read"
    )
    records = _build_option_parser(
        "--records", help="Parquet records to use instead of the raw zone"
    )
    mappings = _build_option_parser(
        "--mappings",
        help="a Parquet mapping table to use instead of the built-in dictionaries",
    )
    label = _build_option_parser("--label", choices=LABELS, default="model")
    labels = _build_option_parser(
        "--labels", "--label", nargs="+", choices=LABELS, default=["model"]
    )
    multiline = _build_option_parser(
        "--multiline", action="store_true", help="let quoted fields span lines"
    )
    run_id = _build_option_parser(
        "--run-id", help="the run to predict with instead of the latest"
    )
    rows = _build_option_parser(
        "--rows", type=int, default=30, help="how many rows to show"
    )
    tuning = _build_training_parser()

    add_command("extract-data", _extract_data, workspace, source, multiline)

    add_arg = add_command("validate-data", _validate_data, workspace, records)
    add_arg("--labels", nargs="+", choices=LABELS, default=LABELS)

    add_arg = add_command(
        "preprocess-labels", _preprocess_labels, workspace, mappings, labels
    )
    add_arg(
        "--one-row-per-vin",
        action="store_true",
        help="give filled gaps no extra weight",
    )

    add_arg = add_command(
        "optimize-train-model", _optimize_train_model, workspace, labels, tuning
    )
    add_arg(
        "--resume",
        metavar="RUN_ID",
        help="an unfinished run whose inner scores to take over",
    )

    add_command(
        "prepare-and-train", _prepare_and_train, workspace, mappings, labels, tuning
    )

    add_arg = add_command(
        "predict-vehicle-model",
        _predict_vehicle_model,
        workspace,
        records,
        run_id,
        label,
    )
    add_arg("--vin", nargs="+", help="one or more vins")

    add_arg = add_command("answer-requests", _score_requests, workspace, run_id)
    add_arg("--requests", required=True, help="Parquet requests")

    add_arg = add_command(
        "run-all", _run_all, workspace, source, multiline, mappings, tuning
    )
    add_arg("--start", choices=workflow.STAGES, help="the stage to go back to")
    add_arg(
        "--stop",
        choices=workflow.STAGES,
        default=workflow.STAGES[-1],
        help="the last stage to run",
    )

    add_arg = add_command("merge-delivery", _merge_delivery, workspace, mappings, label)
    add_arg("--delivery", required=True, help="Parquet records")

    add_arg = add_command("publish-training", _publish_training, workspace, label)
    add_arg(
        "--streamed",
        action="store_true",
        help="take the stream's ledger instead of that of the deliveries",
    )

    add_arg = add_command(
        "stream", _run_stream, workspace, source, mappings, label, run_id
    )
    add_arg("job", choices=_STREAM_NAMES)
    add_arg("--every", help='keep running, with a batch this often, such as "1 minute"')
    add_arg("--files-per-batch", type=int)

    add_command("list-runs", _list_runs, workspace, rows)

    add_arg = add_command("export", _export_table, workspace, label)
    add_arg("table", choices=list(_EXPORT_TABLES))
    add_arg("--output", required=True, help="a folder that does not exist yet")

    add_arg = add_command("query", _run_query, rows)
    add_arg(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    add_arg("--tables", required=True, help="the folder of input tables")
    add_arg("--output", help="a new folder for the whole result as Parquet")
    return parser


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command in an existing Spark session."""
    args.handler(
        Workspace(spark, args.workspace) if "workspace" in args else spark, args
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start a session and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marque").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)
