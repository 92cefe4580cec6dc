"""Command-line interface with one subcommand per scheduled or long-running job."""

import dataclasses
import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventclass.errors import (
    InvalidRows,
    MissingFeatures,
    ModelNotFound,
    ModelTooLarge,
    UntrainableData,
)
from eventclass.jobs.scoring import score_logged_requests, evaluate_model, score_table
from eventclass.jobs.training import TrainingJob, run_training_job, train_on_table
from eventclass.jobs.validation import validate_files, validate_transactions
from eventclass.model.store import ModelStore, load_model
from eventclass.plans import (
    evaluation,
    explanation,
    ingestion,
    preparation,
    scoring,
    stores,
    streams,
    training,
)
from eventclass.runtime.session import build_session
from eventclass.runtime.workspace import write_table
from eventclass.schema import CLASS_COLUMN, TABLE_SCHEMAS
from eventclass.settings import BucketLayout, TrainingSettings
from eventclass.sources.landing import LandingFolder
from eventclass.sources.tables import read_parquet, stream_parquet
from eventclass.streaming.ingestion import FileIngestor
from eventclass.streaming.notifications import NotificationLandingZone, RunDispatcher
from eventclass.streaming.retraining import AccumulatingRetrainer, NewFileRetrainer
from eventclass.streaming.scoring import RequestScorer, current_model

_PLAN_MODULES = (
    ingestion,
    preparation,
    training,
    scoring,
    evaluation,
    explanation,
    stores,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_plans() -> dict[str, Plan]:
    """Return all plans that run on a directory of tables, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_training_settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(TrainingSettings)
        }
    )


def _layout(args: Namespace) -> BucketLayout:
    return BucketLayout(
        args.raw_prefix, args.processed_prefix, args.model_prefix, args.trigger_suffix
    )


def _landing(spark: SparkSession, args: Namespace) -> LandingFolder:
    if not args.notified_by:
        return LandingFolder(spark, args.landing, _layout(args))
    table_uri, bucket_name = args.notified_by
    return NotificationLandingZone(
        stream_parquet(spark, table_uri, TABLE_SCHEMAS["bucket_events"]),
        bucket_name,
        args.landing,
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train on labelled CSV files, write the train and test sets, and publish the model."""
    locations = args.input, args.processed, args.model, args.trigger
    job = TrainingJob(
        args.job_name,
        *locations,
        _build_training_settings(args),
        args.header_guard,
        args.keep_versions,
    )
    print(json.dumps(run_training_job(spark, job).report(), indent=2))


def _train_table(spark: SparkSession, args: Namespace) -> None:
    """Train on all rows of a Parquet table, publish the model, and write the rows with weights and scores."""
    df = read_parquet(spark, args.input, spread=True)
    write_table(
        train_on_table(
            df,
            args.model,
            args.id_columns,
            args.class_column,
            _build_training_settings(args),
        ),
        args.output,
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split a Parquet table of transactions into valid and rejected rows."""
    validate_transactions(
        read_parquet(spark, args.input), args.output, strict=args.strict
    )


def _validate_files(spark: SparkSession, args: Namespace) -> None:
    """Validate the headers and lines of the raw files in a landing folder, and quarantine invalid lines."""
    validate_files(
        LandingFolder(spark, args.landing, _layout(args)), args.output, _layout(args)
    ).show(truncate=False)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table of logged requests with the latest model."""
    forest = load_model(spark, args.model, args.local_model)
    score_logged_requests(
        read_parquet(
            spark, args.requests, TABLE_SCHEMAS["score_requests"], spread=True
        ),
        forest,
        args.output,
    )


def _score_table(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table with the latest model, matching feature columns by name."""
    score_table(read_parquet(spark, args.input), args.model, args.output)


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the latest model on a labelled Parquet table, such as the test set from its training run."""
    metrics = evaluate_model(
        read_parquet(spark, args.input),
        load_model(spark, args.model),
        args.class_column,
    )
    print(json.dumps(metrics, indent=2))


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of requests, always using the latest model."""
    requests = stream_parquet(spark, args.requests, TABLE_SCHEMAS["score_requests"])
    policy = current_model(ModelStore(spark, args.model).load_latest)
    RequestScorer(requests, policy, args.state).start(args.interval).awaitTermination()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest each new raw CSV file from a landing folder into a validated table exactly once."""
    FileIngestor(_landing(spark, args), args.state, _layout(args)).start(
        args.interval
    ).awaitTermination()


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain and publish whenever a raw CSV file arrives in a landing folder."""
    retrainer_cls = AccumulatingRetrainer if args.accumulate else NewFileRetrainer
    landing = _landing(spark, args)
    store = ModelStore(spark, args.model, args.keep_versions)
    retrainer_cls(
        landing, store, args.state, _build_training_settings(args), _layout(args)
    ).start(args.interval).awaitTermination()


def _dispatch(spark: SparkSession, args: Namespace) -> None:
    """Create training run records from bucket notifications."""
    notifications = stream_parquet(
        spark, args.notifications, TABLE_SCHEMAS["bucket_events"]
    )
    RunDispatcher(notifications, args.state, _layout(args)).start(
        args.interval
    ).awaitTermination()


def _versions(spark: SparkSession, args: Namespace) -> None:
    """List a model's published versions, latest last, or roll back to an earlier version."""
    store = ModelStore(spark, args.model)
    if args.roll_back_to:
        store.roll_back(args.roll_back_to)
    for version in store.retired() if args.retired else store.versions():
        print(version.name)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one plan on a directory of tables, and write or show its result."""
    result_df = get_plans()[args.plan](spark, args.data)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show(truncate=False)


def _build_training_parser() -> ArgumentParser:
    defaults = TrainingSettings()
    parser = ArgumentParser(add_help=False)
    group = parser.add_argument_group("training")
    group.add_argument("--trees", type=int, default=defaults.trees)
    group.add_argument("--max-depth", type=int, default=defaults.max_depth)
    group.add_argument("--max-bins", type=int, default=defaults.max_bins)
    group.add_argument("--test-fraction", type=float, default=defaults.test_fraction)
    group.add_argument("--seed", type=int, default=defaults.seed)
    group.add_argument(
        "--weight-scope", choices=["all", "train"], default=defaults.weight_scope
    )
    group.add_argument(
        "--copies-together",
        action="store_true",
        help="put all copies of a CSV line on one side",
    )
    return parser


def _build_layout_parser() -> ArgumentParser:
    defaults = BucketLayout()
    parser = ArgumentParser(add_help=False)
    group = parser.add_argument_group("bucket layout")
    group.add_argument("--raw-prefix", default=defaults.raw_prefix)
    group.add_argument("--processed-prefix", default=defaults.processed_prefix)
    group.add_argument("--model-prefix", default=defaults.model_prefix)
    group.add_argument("--trigger-suffix", default=defaults.trigger_suffix)
    return parser


def _build_stream_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    group = parser.add_argument_group("streaming")
    group.add_argument(
        "--state",
        required=True,
        help="folder for the job's checkpoint and tables; reuse it to resume",
    )
    group.add_argument(
        "--interval",
        help="keep running and look for input this often, such as '1 minute'",
    )
    return parser


def _build_arrival_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--notified-by",
        nargs=2,
        metavar=("TABLE", "BUCKET"),
        help="learn of new and rewritten files from this bucket's notifications, instead of listing the landing folder",
    )
    return parser


def _format_plan_list() -> str:
    summaries = (
        f"  {name:30} {inspect.getdoc(plan).splitlines()[0]}"
        for name, plan in get_plans().items()
    )
    return "\n".join(["plans:", *summaries])


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "eventclass",
        description="Train, publish, serve and retrain a fraud classifier.",
    )
    subparsers = parser.add_subparsers(title="commands", dest="command", required=True)
    training_parser = _build_training_parser()
    layout_parser = _build_layout_parser()
    stream_parser = _build_stream_parser()
    arrival_parser = _build_arrival_parser()

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, **required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    model_help = "folder that holds the model's versions"
    output_help = "folder to write to; it must not exist yet"
    requests_help = "Parquet table with request_id, received_at, caller and body"
    landing_help = "folder that holds the raw prefix"

    train_cmd = add_command(
        "train",
        _train,
        training_parser,
        input="folder of CSV files",
        processed="folder for train/ and test/",
        model=model_help,
    )
    train_cmd.add_argument(
        "--job-name", default="training", help="becomes part of the version's name"
    )
    train_cmd.add_argument(
        "--trigger", help="one new file to read instead of the input folder"
    )
    train_cmd.add_argument(
        "--header-guard",
        choices=["off", "skip", "strict"],
        default="off",
        help="whether a file without the declared header is read, is left out, or fails the run",
    )

    train_table_cmd = add_command(
        "train-table",
        _train_table,
        training_parser,
        input="Parquet table",
        model=model_help,
        output=output_help,
    )
    train_table_cmd.add_argument(
        "--id-columns", nargs="*", default=[], help="columns that are not features"
    )
    train_table_cmd.add_argument("--class-column", default=CLASS_COLUMN)

    validate_cmd = add_command(
        "validate", _validate, input="Parquet table", output=output_help
    )
    validate_cmd.add_argument(
        "--strict", action="store_true", help="fail if any row is rejected"
    )

    score_cmd = add_command("score", _score, requests=requests_help, output=output_help)
    score_cmd.add_argument("--model", help=f"{model_help}, or one saved pipeline")
    score_cmd.add_argument(
        "--local-model", help="where to look if --model is left out or empty"
    )

    evaluate_cmd = add_command(
        "evaluate",
        _evaluate,
        input="Parquet table with features and class",
        model=model_help,
    )
    evaluate_cmd.add_argument("--class-column", default=CLASS_COLUMN)

    add_command(
        "validate-files",
        _validate_files,
        layout_parser,
        landing=landing_help,
        output=output_help,
    )
    add_command(
        "score-table",
        _score_table,
        input="Parquet table",
        model=model_help,
        output=output_help,
    )
    add_command(
        "serve", _serve, stream_parser, requests=requests_help, model=model_help
    )
    add_command(
        "ingest",
        _ingest,
        stream_parser,
        arrival_parser,
        layout_parser,
        landing=landing_help,
    )
    add_command(
        "dispatch",
        _dispatch,
        stream_parser,
        layout_parser,
        notifications="Parquet table of bucket notifications",
    )

    retrain_cmd = add_command(
        "retrain",
        _retrain,
        stream_parser,
        arrival_parser,
        layout_parser,
        training_parser,
        landing=landing_help,
        model=model_help,
    )
    retrain_cmd.add_argument(
        "--accumulate",
        action="store_true",
        help="train on all raw files, not on the new one alone",
    )
    for publishing_cmd in (train_cmd, retrain_cmd):
        publishing_cmd.add_argument(
            "--keep-versions",
            type=int,
            help="retire all but so many of the last live versions",
        )

    versions_cmd = add_command("versions", _versions, model=model_help)
    versions_cmd.add_argument("--roll-back-to", metavar="VERSION")
    versions_cmd.add_argument(
        "--retired", action="store_true", help="list the retired versions instead"
    )

    report_cmd = add_command("report", _report, data="folder of Parquet tables")
    report_cmd.formatter_class, report_cmd.epilog = (
        RawDescriptionHelpFormatter,
        _format_plan_list(),
    )
    report_cmd.add_argument(
        "plan", choices=get_plans(), metavar="PLAN", help="one of the plans below"
    )
    report_cmd.add_argument(
        "--output", help=f"{output_help}. Without it, the first rows are shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On a data or model error, print the reason to stderr and return exit code 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("eventclass").setLevel(logging.INFO)
    try:
        args.run(build_session(f"eventclass {args.command}"), args)
    except (
        UntrainableData,
        InvalidRows,
        MissingFeatures,
        ModelNotFound,
        ModelTooLarge,
    ) as exc:
        print(f"eventclass {args.command}: {exc}", file=sys.stderr)
        return 1
    return 0
