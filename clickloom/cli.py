"""Command-line interface. The Spark master and all Spark settings come from ``spark-submit``."""

import logging
import sys
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from clickloom.defaults import MIN_CATEGORY_ROWS
from clickloom.errors import InputError
from clickloom.jobs.daily_predictions import merge_new_days
from clickloom.jobs.ingest import build_field_report, ingest, build_line_report
from clickloom.jobs.predict import predict
from clickloom.jobs.retrain import retrain
from clickloom.jobs.sample import sample_lines
from clickloom.jobs.train import train
from clickloom.models.persistence import load_model
from clickloom.models.scorecard import Scorecard
from clickloom.models.selection import CLASSIFIERS
from clickloom.models.spark_format import export_pipeline
from clickloom.operators.cleaning import clean, fit_cleaning_statistics
from clickloom.operators.metrics import unpivot_confusion_counts
from clickloom.operators.tags import with_tag_flags
from clickloom.plans.catalog import all_queries
from clickloom.sources.json_feed import (
    HISTORY_FIELDS,
    REQUEST_FIELDS,
    open_feed,
    read_lines,
    stream_lines,
)
from clickloom.sources.tables import replace_table, stream_parquet
from clickloom.streaming.aggregates import (
    DailyStatistics,
    HourlyClickRate,
    ModelMonitor,
)
from clickloom.streaming.base import StreamJob
from clickloom.streaming.learning import BayesianLogisticUpdater, TagNaiveBayes
from clickloom.streaming.matching import (
    ScoreImpressionJoin,
    union_scores_and_impressions,
)
from clickloom.streaming.requests import FeedIngestion, RequestScoring
from clickloom.vocabulary import TagVocabulary

_MAX_DISPLAY_ROWS = 100
_FIELDS_BY_FEED = {"history": HISTORY_FIELDS, "requests": REQUEST_FIELDS}
_AGGREGATION_STREAM_JOBS = {
    "click-rate": HourlyClickRate,
    "statistics": DailyStatistics,
    "monitor": ModelMonitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    try:
        args.run(SparkSession.builder.getOrCreate(), args)
    except InputError as error:
        print(f"clickloom: {error}", file=sys.stderr)
        return 2
    return 0


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model to JSON files of labelled impressions, save it and show its test results."""
    report = train(
        spark,
        args.input,
        args.model,
        args.classifier,
        _vocabulary(spark, args),
        split_key=None if args.random_split else "impression_id",
        min_os_rows=args.min_os_rows,
        zone=args.zone,
    )
    unpivot_confusion_counts(report.metrics).show()
    report.metrics.show(vertical=True)


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Write JSON files of requests as CSV, with a predicted label in front."""
    predict(
        spark,
        args.input,
        args.model,
        args.output,
        _vocabulary(spark, args) if args.vocabulary else None,
        statistics=args.statistics,
        min_os_rows=args.min_os_rows,
        require_os=not args.keep_without_os,
        with_probability=args.probability,
    )


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Fit the main model to a table of impressions, and put it in service if it is better."""
    retrain(
        spark.read.parquet(args.table), args.model, args.split_key, args.min_os_rows
    ).show()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Save a model as a Spark pipeline, for applications that don't have this library."""
    model = load_model(spark, args.model).model
    if not isinstance(model, Scorecard):
        raise InputError("only a scorecard can be exported")
    export_pipeline(model, args.output)


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write a random sample of a feed's lines as a small feed."""
    sample_lines(read_lines(spark, args.input), args.lines, args.output)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Show the files with the most faulty lines, and the commonest fields."""
    lines = read_lines(spark, args.input)
    report_df = build_line_report(lines).orderBy(
        "n_broken", "n_mistyped", ascending=False
    )
    report_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    build_field_report(lines).orderBy("n_present", ascending=False).show(
        _MAX_DISPLAY_ROWS
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Convert JSON files to a typed Parquet table, and set broken lines aside."""
    source = open_feed(spark, args.input)
    ingest(
        source.lines,
        _FIELDS_BY_FEED[args.feed],
        args.table,
        args.quarantine,
        (),
        source.partitions,
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a Parquet table of impressions, and write it with one column per tag."""
    df = spark.read.parquet(args.table)
    cleaned_df = clean(
        df, fit_cleaning_statistics(df, args.min_os_rows), args.keep, args.zone
    )
    replace_table(with_tag_flags(cleaned_df, _vocabulary(spark, args)), args.output)


def _merge_days(spark: SparkSession, args: Namespace) -> None:
    """Score the days of a request table that the prediction table lacks, and merge them in."""
    saved = load_model(spark, args.model)
    requests_df = spark.read.parquet(args.requests)
    merge_new_days(
        requests_df, saved.model, saved.statistics(spark), args.table, saved.zone
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    if args.job == "ingest":
        job = FeedIngestion(spark, args.folder)
        stream = stream_lines(spark, args.source)
    else:
        job = _build_table_stream_job(spark, args)
        stream = stream_parquet(spark, args.source)
    job.start(stream, args.every).awaitTermination()


def _match(spark: SparkSession, args: Namespace) -> None:
    """Match a stream of scores to the stream of their impressions."""
    stream = union_scores_and_impressions(
        stream_parquet(spark, args.scores), stream_parquet(spark, args.impressions)
    )
    ScoreImpressionJoin(spark, args.folder).start(stream, args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    queries = all_queries()
    if args.name not in queries:
        raise InputError(f"there is no query {args.name}; see query --help")
    result_df = queries[args.name](spark, args.data_dir)
    if args.output:
        replace_table(result_df, args.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _describe_queries() -> str:
    return "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in all_queries().items()
    )


def _build_table_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job in _AGGREGATION_STREAM_JOBS:
        return _AGGREGATION_STREAM_JOBS[args.job](spark, args.folder)
    if args.job == "tag-bayes":
        return TagNaiveBayes(spark, args.folder, _vocabulary(spark, args))
    if args.model is None:
        raise InputError(f"the {args.job} stream needs --model")
    saved = load_model(spark, args.model)
    if args.job == "refresh" and not isinstance(saved.model, Scorecard):
        raise InputError("only a scorecard can be refreshed")
    job_class = RequestScoring if args.job == "score" else BayesianLogisticUpdater
    return job_class(
        spark, args.folder, saved.model, saved.statistics(spark), saved.zone
    )


def _vocabulary(spark: SparkSession, args: Namespace) -> TagVocabulary:
    if args.vocabulary is None:
        return TagVocabulary()
    return TagVocabulary.from_table(spark.read.parquet(args.vocabulary))


_OPTIONS = {
    "--classifier": {"choices": CLASSIFIERS, "default": "logistic_onehot"},
    "--every": {"help": "keep running, with a batch at an interval such as '1 minute'"},
    "--feed": {"choices": _FIELDS_BY_FEED, "default": "history"},
    "--keep": {
        "nargs": "+",
        "default": [],
        "help": "further columns to keep, such as a key",
    },
    "--keep-without-os": {
        "action": "store_true",
        "help": "score records that have no os too",
    },
    "--lines": {"type": int, "default": 1000, "help": "how many lines to draw"},
    "--min-os-rows": {
        "type": int,
        "default": MIN_CATEGORY_ROWS,
        "help": "rows that a system needs to be a category of its own",
    },
    "--model": {"help": "folder of a saved model"},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "--probability": {
        "action": "store_true",
        "help": "add the click probability as last column",
    },
    "--random-split": {
        "action": "store_true",
        "help": "for a feed that has no impression_id",
    },
    "--split-key": {
        "default": "row_id",
        "help": "column whose value puts a row in a part",
    },
    "--statistics": {
        "choices": ["batch", "saved"],
        "default": "batch",
        "help": "clean with the input's own statistics, or with those saved with the model",
    },
    "--vocabulary": {
        "help": "Parquet table of tag and slot, in place of the default tags"
    },
    "--zone": {"default": "UTC", "help": "time zone of the hour of day"},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="clickloom", description="Click prediction for ad impressions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, arguments: str, /, **choices
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=RawTextHelpFormatter,
        )
        subparser.set_defaults(run=run)
        for argument in arguments.split():
            settings = _OPTIONS.get(argument, {"choices": choices.get(argument)})
            subparser.add_argument(argument, **settings)
        return subparser

    cleaning_opts = "--vocabulary --min-os-rows"
    scoring_opts = "--statistics --keep-without-os --probability"
    job_names = ["ingest", "score", "refresh", "tag-bayes", *_AGGREGATION_STREAM_JOBS]
    add_command(
        "train",
        _train,
        f"input model --classifier --random-split {cleaning_opts} --zone",
    )
    add_command(
        "predict", _predict, f"input model output {cleaning_opts} {scoring_opts}"
    )
    add_command("retrain", _retrain, "table model --split-key --min-os-rows")
    add_command("export", _export, "model output")
    add_command("sample", _sample, "input output --lines")
    add_command("validate", _validate, "input")
    add_command("ingest", _ingest, "input table quarantine --feed")
    add_command("clean", _clean, f"table output --keep {cleaning_opts} --zone")
    add_command("merge-days", _merge_days, "requests model table")
    add_command(
        "stream",
        _stream,
        "job source folder --every --model --vocabulary",
        job=job_names,
    )
    add_command("match", _match, "scores impressions folder --every")
    add_command("query", _query, "name data_dir --output").epilog = _describe_queries()
    return parser
