"""Analyse wiki revision histories on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from revloom.plans import audits, exports, loads, merges, previews, reports, summaries
from revloom.queries import predictions
from revloom.queries.catalog import all_queries
from revloom.session import build_session, build_streaming_session
from revloom.sources import dumps
from revloom.sources.feed import read_feed_stream
from revloom.sources.folders import Folder
from revloom.sources.scratch import scratch_scope
from revloom.sources.store import Store
from revloom.sources.tables import read_articles, read_revisions, read_table
from revloom.sources.text import check_target
from revloom.streaming import articles, contributors, ingest, sessions, totals
from revloom.streaming.job import LiveJob

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "does not exist",
    "PATH_ALREADY_EXISTS": "already exists",
}

_FEED_JOBS = {
    "unique-revisions": ingest.deduplicate_feed,
    "year-totals": totals.track_year_totals,
    "daily-close": totals.close_days,
    "top-contributors": contributors.rank_contributors,
    "common-contributors": contributors.detect_common_contributors,
    "sessions": sessions.build_sessions,
    "hot-articles": articles.flag_hot_articles,
}
_MODELS = {
    "bots": predictions.classify_bots,
    "returns": predictions.predict_contributor_return,
    "forecasts": predictions.forecast_article_revisions,
    "reverts": predictions.predict_reverted_edits,
    "types": predictions.cluster_contributors,
    "suggestions": predictions.recommend_articles,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command and print or save its result."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("revloom").setLevel(logging.INFO)
    try:
        with scratch_scope():
            result = arguments.run(spark or build_session(), arguments)
            if result is not None and arguments.output:
                result.write.parquet(arguments.output)
            elif result is not None:
                _sort_by_rank(result).show(arguments.show, truncate=False)
    except (dumps.BadRecordsError, FileExistsError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        (path,) = error.getMessageParameters().values()
        parser.exit(
            1, f"{parser.prog}: {path} {_PATH_ERROR_MESSAGES[error.getCondition()]}\n"
        )


def report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Build the standard eleven-question report for two XML dumps."""
    field_names = [field.name for field in fields(reports.ReportSettings)]
    settings = reports.ReportSettings(
        **{name: getattr(arguments, name) for name in field_names}
    )
    report_df = reports.build_history_report(
        spark, *arguments.pair, settings, _get_bad_record_policy(arguments)
    )
    rank_key = when(col("question").isin("Q5", "Q6"), -col("value"))
    return report_df.orderBy(length("question"), "question", rank_key, "item")


def year_report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Report the year-dependent metrics for every year in two XML dumps."""
    contributor = arguments.contributor
    zone = arguments.zone
    return reports.build_year_report(
        spark, *arguments.pair, contributor, zone, _get_bad_record_policy(arguments)
    ).sort("year")


def top(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the top contributors in each XML dump."""
    return reports.get_top_contributors_per_dump(
        spark,
        _get_dump_paths(arguments),
        arguments.k,
        _get_bad_record_policy(arguments),
    )


def compare(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the contributors common to two XML dumps."""
    year, zone = arguments.year, arguments.zone
    return reports.compare_dumps(
        spark, *arguments.pair, year, _get_bad_record_policy(arguments), zone
    )


def preview(spark: SparkSession, arguments: Arguments) -> None:
    """Print each XML dump's first article."""
    for path in arguments.dumps:
        print(previews.preview_files(spark, path) or f"{path} holds no article")


def audit(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the XML files in a directory and flag empty, truncated and duplicate files."""
    store = Store(spark, arguments.store)
    return audits.audit_files(arguments.folder, store, arguments.name_pattern).orderBy(
        "file_name"
    )


def validate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Count the records in each XML file by status and quarantine bad records."""
    store = Store(spark, arguments.store)
    loads.validate_records(dumps.scan_dumps(spark, _get_dump_paths(arguments)), store)
    return store.read(loads.STATUS_COUNTS).orderBy("dump_no", "file_name", "status")


def load(spark: SparkSession, arguments: Arguments) -> None:
    """Load XML dumps into a table of nested articles."""
    loads.load_article_table(
        _get_dump_paths(arguments), Store(spark, arguments.store), arguments.strict
    )


def load_flat(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally load new XML files into a flat revisions table."""
    records = dumps.scan_dumps(spark, _get_dump_paths(arguments))
    files = dumps.list_dump_files(spark, _get_dump_paths(arguments))
    loads.build_revision_table(records, Store(spark, arguments.store), files)


def convert(spark: SparkSession, arguments: Arguments) -> None:
    """Convert XML dumps to the articles and revisions tables used by the built-in queries."""
    loads.convert_dumps(
        spark,
        _get_dump_paths(arguments),
        arguments.data_dir,
        _get_bad_record_policy(arguments),
    )


def export_articles(spark: SparkSession, arguments: Arguments) -> None:
    """Export articles from XML dumps as text."""
    check_target(spark, arguments.target, arguments.overwrite)
    loaded_dumps = dumps.load_dumps(
        spark, _get_dump_paths(arguments), _get_bad_record_policy(arguments)
    )
    exports.export_articles(
        loaded_dumps.articles, arguments.target, arguments.overwrite
    )


def export_years(spark: SparkSession, arguments: Arguments) -> None:
    """Export revisions from XML dumps as text, grouped by year."""
    exports.export_year_groups(
        spark, _get_dump_paths(arguments), *_get_export_options(arguments)
    )


def export_contributors(spark: SparkSession, arguments: Arguments) -> None:
    """Export revisions from XML dumps as text, keyed by contributor."""
    exports.export_contributor_revisions(
        spark, _get_dump_paths(arguments), *_get_export_options(arguments)
    )


def export_count(spark: SparkSession, arguments: Arguments) -> None:
    """Export the revision count for a given contributor and year."""
    contributor = arguments.contributor
    year = arguments.year
    options = _get_export_options(arguments)
    exports.export_contributor_year_count(
        spark, _get_dump_paths(arguments), contributor, year, *options
    )


def export_rankings(spark: SparkSession, arguments: Arguments) -> None:
    """Export the full article and contributor rankings from XML dumps as text."""
    exports.export_rankings(
        spark, _get_dump_paths(arguments), *_get_export_options(arguments)
    )


def extract(spark: SparkSession, arguments: Arguments) -> None:
    """Extract a namespace's history before a cutoff date into smaller XML dumps."""
    cutoff = datetime.combine(arguments.before, time(), UTC)
    options = _get_export_options(arguments)
    exports.extract_sub_dump(
        spark, _get_dump_paths(arguments), arguments.namespace, cutoff, *options
    )


def merge_exports(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert pages from export_files into a stored copy of the articles table."""
    store = Store(spark, arguments.store)
    merges.init_merged_articles(read_articles(spark, arguments.data_dir), store)
    merges.merge_exports(read_table(spark, arguments.data_dir, "export_files"), store)


def merge_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert records from revision_feed into a stored copy of the revisions table."""
    store = Store(spark, arguments.store)
    merges.init_merged_revisions(read_revisions(spark, arguments.data_dir), store)
    merges.merge_feed(read_table(spark, arguments.data_dir, "revision_feed"), store)


def refresh_counts(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally update the stored counts per year and contributor from revision_feed."""
    store = Store(spark, arguments.store)
    summaries.init_year_counts(read_revisions(spark, arguments.data_dir), store)
    summaries.refresh_year_counts(
        read_table(spark, arguments.data_dir, "revision_feed"), store
    )


def follow_exports(spark: SparkSession, arguments: Arguments) -> None:
    """Stream XML files from a directory and append their revisions to a table."""
    job = _create_streaming_job(spark, arguments)
    records = dumps.read_page_stream(job.store.spark, arguments.folder)
    ingest.ingest_exports(job, records, arguments.name_pattern)
    job.wait()


def follow_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Stream feed files from a directory and update the selected job's tables."""
    job = _create_streaming_job(spark, arguments)
    _FEED_JOBS[arguments.job](job, read_feed_stream(job.store.spark, arguments.folder))
    job.wait()


def follow_activity(spark: SparkSession, arguments: Arguments) -> None:
    """Stream the feed and emit an alert when a stored article crosses the activity thresholds."""
    job = _create_streaming_job(spark, arguments)
    feed = read_feed_stream(job.store.spark, arguments.folder)
    articles.alert_active_articles(
        job, feed, read_revisions(job.store.spark, arguments.data_dir)
    )
    job.wait()


def train(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train a model and generate predictions, saving its report and any model artifacts."""
    if Folder(spark, arguments.run_folder).names():
        raise FileExistsError(f"{arguments.run_folder} already holds a run")
    return _MODELS[arguments.model](
        spark, arguments.data_dir, run_folder=arguments.run_folder
    )


def query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables."""
    return all_queries()[arguments.name](spark, arguments.data_dir)


_REPORT_INT_OPTIONS = {
    f"--{field.name.replace('_', '-')}": {"type": int, "default": field.default}
    for field in fields(reports.ReportSettings)
    if field.type is int
}
_ARGUMENTS = _REPORT_INT_OPTIONS | {
    "dumps": {
        "nargs": "+",
        "metavar": "DUMP",
        "help": "a file, folder or glob; numbered from 1",
    },
    "pair": {"nargs": 2, "metavar": "DUMP", "help": "a file, folder or glob"},
    "data_dir": {"help": "the folder that holds the input tables"},
    "folder": {"help": "the folder in which files arrive"},
    "job": {"choices": _FEED_JOBS},
    "model": {"choices": _MODELS},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--contributor": {"required": True},
    "--year": {"type": int, "required": True},
    "--zone": {
        "default": "UTC",
        "help": "the time zone in which years begin, such as Asia/Tokyo",
    },
    "--namespace": {"default": "0"},
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "a UTC day, as 2014-01-01",
    },
    "--name-pattern": {
        "default": dumps.EXPORT_NAME_PATTERN,
        "help": "a regular expression whose two groups find the dump and the file's id in its path",
    },
    "--run-folder": {
        "required": True,
        "help": "a new folder for the model and its report",
    },
    "--store": {"required": True, "help": "the folder for the job's tables"},
    "--data-dir": {"required": True, "help": "the folder for the new input tables"},
    "--target": {"required": True, "help": "the folder for the text files"},
    "--overwrite": {"action": "store_true", "help": "supersede what the target holds"},
    "--strict": {"action": "store_true", "help": "fail on a bad id or timestamp"},
    "--quarantine": {"help": "a folder in which to save bad records"},
    "--interval": {
        "help": "keep running with batches this far apart, such as '1 minute'"
    },
    "--output": {
        "help": "save the result as Parquet in this new folder instead of printing it"
    },
    "--show": {"type": int, "default": 100, "help": "how many rows to print"},
}
_OUTPUT_ARGS = ("--output", "--show")
_BAD_RECORD_ARGS = ("--strict", "--quarantine")
_EXPORT_ARGS = ("dumps", "--target", "--overwrite", *_BAD_RECORD_ARGS)
_COMMANDS: dict[Command, tuple[str, ...]] = {
    report: (
        "pair",
        "--contributor",
        *_REPORT_INT_OPTIONS,
        "--zone",
        *_BAD_RECORD_ARGS,
        *_OUTPUT_ARGS,
    ),
    year_report: ("pair", "--contributor", "--zone", *_BAD_RECORD_ARGS, *_OUTPUT_ARGS),
    top: ("dumps", "--k", *_BAD_RECORD_ARGS, *_OUTPUT_ARGS),
    compare: ("pair", "--year", "--zone", *_BAD_RECORD_ARGS, *_OUTPUT_ARGS),
    preview: ("dumps",),
    audit: ("folder", "--store", "--name-pattern", *_OUTPUT_ARGS),
    validate: ("dumps", "--store", *_OUTPUT_ARGS),
    load: ("dumps", "--store", "--strict"),
    load_flat: ("dumps", "--store"),
    convert: ("dumps", "--data-dir", *_BAD_RECORD_ARGS),
    export_articles: _EXPORT_ARGS,
    export_years: _EXPORT_ARGS,
    export_contributors: _EXPORT_ARGS,
    export_count: (*_EXPORT_ARGS, "--contributor", "--year"),
    export_rankings: _EXPORT_ARGS,
    extract: (*_EXPORT_ARGS, "--namespace", "--before"),
    merge_exports: ("data_dir", "--store"),
    merge_feed: ("data_dir", "--store"),
    refresh_counts: ("data_dir", "--store"),
    follow_exports: ("folder", "--store", "--name-pattern", "--interval"),
    follow_feed: ("job", "folder", "--store", "--interval"),
    follow_activity: ("folder", "data_dir", "--store", "--interval"),
    train: ("model", "data_dir", "--run-folder", *_OUTPUT_ARGS),
    query: ("name", "data_dir", *_OUTPUT_ARGS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="revloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in _COMMANDS.items():
        command = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _sort_by_rank(df: DataFrame) -> DataFrame:
    """Sort rankings for display, within ``dump_no`` or ``year`` if that is the first column."""
    if "place" not in df.columns:
        return df
    return df.orderBy(*{"dump_no", "year"}.intersection(df.columns[:1]), "place")


def _get_dump_paths(arguments: Arguments) -> dumps.Dumps:
    return dict(enumerate(arguments.dumps, start=1))


def _get_bad_record_policy(arguments: Arguments) -> dumps.OnBadRecords:
    return dumps.OnBadRecords(arguments.strict, arguments.quarantine)


def _get_export_options(arguments: Arguments) -> tuple[str, bool, dumps.OnBadRecords]:
    return arguments.target, arguments.overwrite, _get_bad_record_policy(arguments)


def _create_streaming_job(spark: SparkSession, arguments: Arguments) -> LiveJob:
    return LiveJob(
        Store(build_streaming_session(spark), arguments.store), arguments.interval
    )
