"""Run the jobs and queries from the command line or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from threadtrace.jobs import custody
from threadtrace.jobs.analyses import run_features_job, run_investigation_job
from threadtrace.jobs.export import run_export_job, run_single_export
from threadtrace.jobs.full_case import run_full_case_job
from threadtrace.jobs.message_import import run_message_import
from threadtrace.jobs.participant_report import ParticipantReport
from threadtrace.jobs.redelivery import CurrentExports
from threadtrace.jobs.resumable_export import FILES_PER_BATCH, run_resumable_export
from threadtrace.queries.catalog import QUERIES
from threadtrace.schemas import CASE_TABLES
from threadtrace.session import build_session
from threadtrace.settings import (
    BURST_THRESHOLD_SECONDS,
    DEFAULT_EXPORT_SETTINGS,
    ExportSettings,
)
from threadtrace.sources.deliveries import read_deliveries
from threadtrace.sources.folders import child
from threadtrace.sources.message_files import load_messages
from threadtrace.streaming import monitors
from threadtrace.streaming.blocks import BlockAssembly
from threadtrace.streaming.intake import ExportIntake

Options = argparse.Namespace

STREAMS = {
    "intake": ExportIntake,
    "csv-intake": ExportIntake,
    "blocks": BlockAssembly,
    "timeline": monitors.TimelineMonitor,
    "conversations": monitors.ConversationMonitor,
    "alerts": monitors.DeletionAlerts,
    "bursts": monitors.SenderBursts,
}
_DELIVERIES_HELP = "a CSV export, a folder or glob of them, or a Parquet table of files"
_MESSAGES_HELP = "a message table, as CSV or Parquet"


def _run_export(spark: SparkSession, options: Options) -> None:
    """Convert delivered files into a message table and a conversation summary."""
    job = run_single_export if options.single else run_export_job
    totals = job(spark, options.input, options.output, _build_settings(options))
    for name, count in totals._asdict().items():
        print(f"{name}: {count}")


def _run_investigate(spark: SparkSession, options: Options) -> None:
    """Write the four investigation reports."""
    run_investigation_job(spark, options.input, options.output)


def _run_features(spark: SparkSession, options: Options) -> None:
    """Write the gap, duration and burst tables."""
    run_features_job(spark, options.input, options.output, options.burst_seconds)


def _run_full_case(spark: SparkSession, options: Options) -> None:
    """Write all nine tables from the latest delivery of each export."""
    run_full_case_job(
        spark,
        options.input,
        options.output,
        _build_settings(options),
        options.burst_seconds,
    ).show(truncate=False)


def _run_resume_export(spark: SparkSession, options: Options) -> None:
    """Export unprocessed files in batches."""
    batch_count = run_resumable_export(
        spark,
        options.input,
        options.output,
        _build_settings(options),
        options.files_per_batch,
        options.max_batches,
    )
    print(f"batches: {batch_count}")


def _run_upsert(spark: SparkSession, options: Options) -> None:
    """Upsert exports, replacing those that have a newer delivery."""
    exports = CurrentExports(spark, options.output)
    print(
        f"changed: {exports.upsert(read_deliveries(spark, options.input), _build_settings(options))}"
    )
    if options.publish:
        exports.publish(options.publish)


def _run_refresh_participants(spark: SparkSession, options: Options) -> None:
    """Merge newly processed exports into the stored participant report."""
    messages = load_messages(spark, options.input)
    print(f"changed: {ParticipantReport(spark, options.output).merge(messages)}")


def _run_import_messages(spark: SparkSession, options: Options) -> None:
    """Combine message CSV files with different schemas into one table."""
    print(
        f"messages: {run_message_import(spark, options.input, options.output).count()}"
    )


def _run_custody(spark: SparkSession, options: Options) -> None:
    """Write a manifest of the delivered files, or check them against it."""
    if not options.verify:
        print(
            f"files: {custody.write_manifest(spark, options.input, options.output).count()}"
        )
    elif breach_count := custody.verify_deliveries(
        spark, options.input, options.output
    ).count():
        report_path = child(options.output, custody.BREACHES_TABLE)
        raise ValueError(
            f"{breach_count} files are missing, added or changed; see {report_path}"
        )


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job over a landing folder."""
    job_kwargs = {}
    if options.job == "alerts":
        if not options.holds:
            raise ValueError("The alerts job needs --holds")
        job_kwargs["holds"] = spark.read.schema(CASE_TABLES["legal_holds"]).parquet(
            options.holds
        )
    elif STREAMS[options.job].reads != "stored_messages":
        job_kwargs["settings"] = _build_settings(options)
    if options.publish and options.every:
        raise ValueError("--publish needs a run that ends, so leave out --every")
    job = STREAMS[options.job](spark, options.output, **job_kwargs)
    read_stream = job.watch_csv if options.job == "csv-intake" else job.watch
    job.start(read_stream(options.input), options.every).awaitTermination()
    if options.publish:
        job.publish(child(options.output, "current"))


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a case folder."""
    query = QUERIES[options.name]
    if not options.output:
        query(spark, options.case).show()
    elif "output_dir" in inspect.signature(query).parameters:
        query(spark, options.case, output_dir=options.output)
    else:
        query(spark, options.case).write.parquet(options.output)


def _build_settings(options: Options) -> ExportSettings:
    missing_tokens = tuple(options.missing_tokens)
    return ExportSettings(
        options.datetime_format, options.deleted_marker, missing_tokens
    )


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--datetime-format", default=DEFAULT_EXPORT_SETTINGS.datetime_format
    )
    settings_parser.add_argument(
        "--deleted-marker", default=DEFAULT_EXPORT_SETTINGS.deleted_marker
    )
    settings_parser.add_argument(
        "--missing-tokens",
        nargs="*",
        default=DEFAULT_EXPORT_SETTINGS.missing_tokens,
        help="field values to read as missing; give none to keep all text",
    )
    burst_parser = argparse.ArgumentParser(add_help=False)
    burst_parser.add_argument(
        "--burst-seconds", type=int, default=BURST_THRESHOLD_SECONDS
    )

    parser = argparse.ArgumentParser(prog="threadtrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, handler: Callable, input_help: str, *parents
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        command.add_argument("--input", required=True, help=input_help)
        command.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        command.set_defaults(run=handler)
        return command

    export = add_job("export", _run_export, _DELIVERIES_HELP, settings_parser)
    export.add_argument(
        "--single", action="store_true", help="one file: write no file_id column"
    )
    add_job("investigate", _run_investigate, _MESSAGES_HELP)
    add_job("features", _run_features, _MESSAGES_HELP, burst_parser)
    add_job(
        "full-case", _run_full_case, _DELIVERIES_HELP, settings_parser, burst_parser
    )
    resume = add_job(
        "resume-export", _run_resume_export, _DELIVERIES_HELP, settings_parser
    )
    resume.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    resume.add_argument("--max-batches", type=int, help="stop after this many batches")
    upsert = add_job("upsert", _run_upsert, _DELIVERIES_HELP, settings_parser)
    upsert.add_argument(
        "--publish", help="also write the current tables as CSV to this folder"
    )
    add_job("refresh-participants", _run_refresh_participants, _MESSAGES_HELP)
    add_job(
        "import-messages",
        _run_import_messages,
        "a folder of message CSV files with headers",
    )
    manifest = add_job("custody", _run_custody, _DELIVERIES_HELP)
    manifest.add_argument(
        "--verify", action="store_true", help="check against the manifest"
    )
    stream = add_job(
        "stream", _run_stream, "the folder in which files land", settings_parser
    )
    stream.add_argument(
        "--publish", action="store_true", help="then write the result to current/"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help='keep running, with a batch every such as "1 minute"'
    )
    stream.add_argument("--holds", help="the Parquet table of legal holds, for alerts")

    query = subparsers.add_parser("query", help=_run_query.__doc__)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--case", required=True, help="the folder of the case's Parquet tables"
    )
    query.add_argument(
        "--output", help="a folder for the result; else its start is shown"
    )
    query.set_defaults(run=_run_query)
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:38}{query.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("threadtrace").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
