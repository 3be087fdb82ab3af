"""Run the jobs over a data folder and a workspace."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from attrlens.functions.names import LABEL_BASE_NAME
from attrlens.operators import preparation, search
from attrlens.operators.training import TrainingSettings
from attrlens.plans import (
    annotate,
    flows,
    monitor,
    predict,
    preprocess,
    publish,
    train,
    watch,
)
from attrlens.queries import (
    catalog,
    drift,
    labels,
    pictures,
    quality,
    scoring,
    training,
    watching,
)
from attrlens.queries import search as searches
from attrlens.session import build_session
from attrlens.sources import exports, folders
from attrlens.sources.tables import SEED_TABLES, Tables
from attrlens.sources.workspace import Workspace
from attrlens.streaming import ingest, monitors, retraining, watchers

_QUERY_MODULES = (
    catalog,
    drift,
    labels,
    pictures,
    quality,
    scoring,
    searches,
    training,
    watching,
)

_CLI_OPTIONS = {
    "folder": {"help": "a folder of files, or a packed one that ends in .parquet"},
    "predictions": {"help": "a folder of prediction CSVs, or a packed one"},
    "--from-folder": {
        "help": "a folder of prediction CSVs, such as the workspace's exports, in place of the store"
    },
    "table": {"help": "a workspace table, such as prepared or catalog"},
    "name": {"help": "a query's name, as listed in the README"},
    "--base-name": {"default": LABEL_BASE_NAME, "help": "of the label CSV"},
    "--format": {"default": "csv", "choices": annotate.OUTPUT_FORMATS},
    "--database-url": {"help": "JDBC address"},
    "--leave-out": {
        "action": "append",
        "default": [],
        "help": "a subfolder that holds no raw pictures",
    },
    "--size": {
        "type": int,
        "nargs": 2,
        "default": (64, 64),
        "metavar": ("WIDTH", "HEIGHT"),
    },
    "--max-files": {"type": int, "default": 0, "help": "0 means all"},
    "--epochs": {"type": int, "default": TrainingSettings.epochs},
    "--shards": {
        "type": int,
        "default": TrainingSettings.n_shards,
        "help": "tasks that train side by side",
    },
    "--run-id": {"help": "makes the run resumable under this name"},
    "--prefix": {"default": predict.DEFAULT_PREFIX},
    "--exact": {
        "action": "store_true",
        "help": "take only the batch of that name, so that s1 leaves out s10",
    },
    "--handled": {"default": "", "help": "comma-joined batches that need no scoring"},
    "--every": {"help": 'keep polling at this interval, such as "5 minutes"'},
}
_SEARCH_OPTIONS = [
    f"--{field.name.replace('_', '-')}" for field in fields(search.Search)
]
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable:
    def decorator(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, options
        return handler

    return decorator


@_register_command("annotate", "folder", "--base-name", "--format", "--database-url")
def _annotate(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Build the label table from annotation files."""
    spark = workspace.spark
    labels_df = annotate.build_labels(
        spark,
        args.folder,
        workspace.root,
        args.base_name,
        args.format,
        args.database_url,
    )
    return labels_df if labels_df.isEmpty() else workspace.labels.replace(labels_df)


@_register_command("preprocess", "folder", "--leave-out")
def _preprocess(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Crop and resize the images that have not been preprocessed yet."""
    return preparation.outcome_counts(
        preprocess.preprocess(workspace, args.folder, _get_excluded_folders(args))
    )


@_register_command("rebuild", "folder", "--size", "--max-files", "--leave-out")
def _rebuild(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Reprocess all PNG files from scratch."""
    prepared_df = preprocess.rebuild_from_png(
        workspace,
        args.folder,
        tuple(args.size),
        args.max_files,
        _get_excluded_folders(args),
    )
    return prepared_df.groupBy("cropped").count()


@_register_command("train", "--epochs", "--shards", "--run-id")
def _train(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Train on the stored labels and images, and register the model."""
    result = train.train_network(
        workspace,
        _get_training_settings(args),
        args.run_id,
        resumable=bool(args.run_id),
    )
    return (
        workspace.metrics.read()
        .filter(col("run_id") == result.run_id)
        .orderBy("epoch_no", "subset")
    )


@_register_command("retrain", "folder", "--epochs", "--shards", "--leave-out")
def _retrain(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Annotate, preprocess and train."""
    annotation_files_df = folders.annotation_files(workspace.spark, args.folder)
    return flows.retrain(
        workspace,
        annotation_files_df,
        _read_raw_files(workspace, args),
        settings=_get_training_settings(args),
    )


@_register_command("predict", "--prefix", "--exact")
def _predict(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Score one prefix with the latest model."""
    return predict.predict_prefix(workspace, args.prefix, args.exact)


@_register_command("rescore")
def _rescore(workspace: Workspace, _: argparse.Namespace) -> DataFrame:
    """Rescore all preprocessed images."""
    return predict.rescore(workspace).groupBy("batch").count()


@_register_command("backfill")
def _backfill(workspace: Workspace, _: argparse.Namespace) -> DataFrame:
    """Score the preprocessed images that have no prediction."""
    return predict.backfill(workspace).groupBy("batch").count()


@_register_command("drift", "--prefix")
def _drift(workspace: Workspace, args: argparse.Namespace) -> DataFrame | str:
    """Check one prefix's current predictions for drift against the label CSV."""
    report_df = monitor.check_exported_batch(workspace, args.prefix, args.label_csv)
    return (
        "No report: the label CSV or the predictions are missing."
        if report_df is None
        else report_df
    )


@_register_command("score", "folder", "--prefix", "--exact", "--leave-out")
def _score(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Preprocess, predict one prefix and check it for drift."""
    return flows.score_prefix(
        workspace, _read_raw_files(workspace, args), args.prefix, args.exact
    )


@_register_command("load", "folder")
def _load(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Load delivered prediction files into the prediction store."""
    return publish.load_files(
        workspace, folders.prediction_files(workspace.spark, args.folder)
    )


@_register_command("refresh", "--from-folder")
def _refresh(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Rebuild the catalog and its metrics from the prediction store, or from a folder."""
    publish.refresh_catalog(workspace, args.from_folder)
    return workspace.catalog_metrics.read()


@_register_command("publish", "folder", "predictions", "--leave-out")
def _publish(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Preprocess, score all images, rewrite the prediction CSVs, and rebuild the catalog from their folder."""
    flows.score_and_publish(
        workspace, args.folder, args.predictions, _get_excluded_folders(args)
    )
    return workspace.catalog_metrics.read()


@_register_command("search", *_SEARCH_OPTIONS)
def _search(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Search the catalog and show one page of results."""
    request = search.Search(
        **{field.name: getattr(args, field.name) for field in fields(search.Search)}
    )
    return publish.search_catalog(workspace, request)


@_register_command("watch-batches", "folder", "--handled")
def _watch_batches(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Record a scoring request for each new image batch."""
    watch.seed_ledger(workspace, args.handled)
    return watch.request_new_batches(
        workspace, folders.list_top_level_images(workspace.spark, args.folder)
    )


@_register_command("watch-annotations", "folder")
def _watch_annotations(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Count a folder's annotation files, and record a retraining request if the count has increased."""
    return watch.poll_folder(workspace, args.folder)


@_register_command("serve-requests", "folder", "--epochs", "--shards", "--leave-out")
def _serve_requests(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Process pending watcher requests: retrain once if requested, then score all requested batches."""
    annotation_files_df = folders.annotation_files(workspace.spark, args.folder)
    raw_files_df = _read_raw_files(workspace, args)
    flows.retrain_if_requested(
        workspace,
        annotation_files_df,
        raw_files_df,
        settings=_get_training_settings(args),
    )
    return flows.score_requested(workspace, raw_files_df)


@_register_command("stream-batches", "folder", "--handled", "--every")
def _stream_batches(workspace: Workspace, args: argparse.Namespace) -> StreamingQuery:
    """Record a scoring request for each new image batch as its first file arrives."""
    watch.seed_ledger(workspace, args.handled)
    files_df = folders.list_top_level_images(
        workspace.spark, args.folder, workspace.inbox("batches", args.every)
    )
    return watchers.announce_batches(workspace, files_df, args.every)


@_register_command("stream-score", "folder", "--every", "--leave-out")
def _stream_score(workspace: Workspace, args: argparse.Namespace) -> StreamingQuery:
    """Preprocess, score and drift-check images as they arrive."""
    return ingest.score_arrivals(
        workspace,
        _read_raw_files(workspace, args, workspace.inbox("score", args.every)),
        args.every,
    )


@_register_command("stream-catalog", "predictions", "--every")
def _stream_catalog(workspace: Workspace, args: argparse.Namespace) -> StreamingQuery:
    """Keep the catalog and its metrics in sync as prediction CSVs are added, rewritten or removed."""
    files_df = folders.prediction_files(
        workspace.spark, args.predictions, workspace.inbox("predictions", args.every)
    )
    return monitors.sync_prediction_files(workspace, files_df, args.every)


@_register_command(
    "stream-all", "folder", "--epochs", "--shards", "--every", "--leave-out"
)
def _stream_all(workspace: Workspace, args: argparse.Namespace) -> StreamingQuery:
    """Retrain as annotations arrive, and score images as they arrive."""
    annotation_files_df = folders.annotation_files(
        workspace.spark, args.folder, workspace.inbox("annotations", args.every)
    )
    raw_files_df = _read_raw_files(
        workspace, args, workspace.inbox("pictures", args.every)
    )
    return retraining.retrain_and_score(
        workspace,
        annotation_files_df,
        raw_files_df,
        settings=_get_training_settings(args),
        every=args.every,
    )


@_register_command("compact", "table")
def _compact(workspace: Workspace, args: argparse.Namespace) -> str:
    """Compact a table's commits into one, and list the superseded folders."""
    table = getattr(workspace, args.table, None) or workspace.table(args.table)
    table.compact()
    return "\n".join(table.superseded())


@_register_command("query", "name")
def _query(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Run a named query over the --tables folder, and store its result under results/."""
    query = get_named_queries().get(args.name)
    if not (query and args.tables):
        raise SystemExit(f"Give --tables and one of: {', '.join(get_named_queries())}")
    return workspace.table(f"results/{args.name}").replace(
        query(workspace.spark, args.tables)
    )


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | StreamingQuery | str:
    """Run a parsed command in its workspace."""
    seed_dfs = {}
    if args.tables:
        seed_dfs = {
            name: Tables(spark, args.tables)[table]
            for name, table in SEED_TABLES.items()
        }
    if args.label_csv:
        seed_dfs["labels"] = exports.read_label_csv(spark, args.label_csv)
    if args.prepared:
        seed_dfs["prepared"] = folders.read_prepared_images(spark, args.prepared)
    return _COMMANDS[args.command][0](
        Workspace(spark, args.workspace, **seed_dfs), args
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("attrlens", description=__doc__)
    parser.add_argument(
        "--workspace",
        required=True,
        help="the folder in which the jobs keep their results",
    )
    parser.add_argument(
        "--tables", help="a folder of input tables that the workspace goes on from"
    )
    parser.add_argument(
        "--label-csv", help="a label CSV that the workspace goes on from"
    )
    parser.add_argument(
        "--prepared",
        help="a folder of prepared pictures that the workspace goes on from",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_CLI_OPTIONS.get(option, {}))
    return parser


def main() -> None:
    args = build_parser().parse_args()
    spark = build_session()
    result = run(spark, args)
    if isinstance(result, DataFrame):
        result.show(50, truncate=60)
    elif isinstance(result, StreamingQuery):
        # An unpacked folder is polled by a separate streaming query, whose failure must also stop the job.
        spark.streams.awaitAnyTermination()
    else:
        print(result)


def _get_training_settings(args: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(args.epochs, n_shards=args.shards)


def _get_excluded_folders(args: argparse.Namespace) -> tuple[str, ...]:
    return tuple(filter(None, (*args.leave_out, args.prepared)))


def _read_raw_files(
    workspace: Workspace,
    args: argparse.Namespace,
    stream_config: folders.Inbox | None = None,
) -> DataFrame:
    return preprocess.raw_files(
        workspace, args.folder, _get_excluded_folders(args), stream_config
    )
