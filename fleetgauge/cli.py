"""Safety, usage and maintenance analytics for fleet sensor data."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import incremental
from fleetgauge.jobs.backfill import backfill_safety_daily
from fleetgauge.jobs.dashboard import DASHBOARD_REPORTS, refresh_dashboard
from fleetgauge.jobs.reports import ReportJob
from fleetgauge.operators.cleaning import union_feeds, valid_readings
from fleetgauge.plans.catalog import QUERIES, Query
from fleetgauge.rules import Limits
from fleetgauge.session import build_session
from fleetgauge.sources.csv_files import read_text_tables
from fleetgauge.sources.store import (
    STANDARD_COLLECTIONS,
    DocumentStore,
    JsonFolderStore,
    MongoStore,
)
from fleetgauge.sources.tables import load_table
from fleetgauge.streaming.alerts import ClassLimitAlertTable, HarshAlertTable
from fleetgauge.streaming.ingest import ExportIngestStream
from fleetgauge.streaming.job import StreamJob, TableStream
from fleetgauge.streaming.landing import END_OF_STREAM, send_heartbeat
from fleetgauge.streaming.styles import DriftingStylesTable
from fleetgauge.streaming.windows import EventWindowStream, TripStream

log = logging.getLogger("fleetgauge")

# Tables that accept out-of-order batches, and therefore support `merge` as well as `stream`.
MERGE_TABLES = {
    "daily-summary": incremental.DailySummaryTable,
    "safety-daily": incremental.SafetyDailyTable,
    "safety-scores": incremental.SafetyScoreTable,
    "revised-readings": incremental.RevisedReadingsTable,
    "vehicle-status": incremental.VehicleStatusTable,
}
JOBS = {
    **MERGE_TABLES,
    "first-arrivals": incremental.FirstArrivalsTable,
    "harsh-alerts": HarshAlertTable,
    "class-alerts": ClassLimitAlertTable,
    "driving-styles": DriftingStylesTable,
    "export-ingest": ExportIngestStream,
    "event-windows": EventWindowStream,
    "trips": TripStream,
}

_PARAMETER_TYPES = {date: date.fromisoformat, int: int}


def _read_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "csv":
        return union_feeds(read_text_tables(spark, args.input, args.multiline))
    return spark.read.format(args.format).load(args.input)


def _store(args: argparse.Namespace) -> DocumentStore | None:
    if args.store is None:
        return None
    is_mongo = args.store.startswith(("mongodb://", "mongodb+srv://"))
    return (
        MongoStore(args.store, args.database)
        if is_mongo
        else JsonFolderStore(args.store)
    )


def _limits_from_args(args: argparse.Namespace) -> Limits:
    return Limits(**{limit.name: getattr(args, limit.name) for limit in fields(Limits)})


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _create_job(
    spark: SparkSession, args: argparse.Namespace
) -> incremental.LiveTable | StreamJob:
    """Create the job for `args.output`, passing the limits and registry tables if its constructor accepts them."""
    job_class, options = JOBS[args.job], {}
    parameters = inspect.signature(job_class).parameters
    if "limits" in parameters:
        options["limits"] = _limits_from_args(args)
    if "vehicles" in parameters:
        if args.registry is None:
            raise ValueError(f"{args.job} needs --registry")
        options["vehicles"] = load_table(spark, args.registry, "vehicles")
        options["classes"] = load_table(spark, args.registry, "vehicle_classes")
    return job_class(spark, args.output, **options)


def _get_query_parameters(query_fn: Query) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the Spark session and the input folder."""
    return list(inspect.signature(query_fn).parameters.values())[2:]


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=False)


def report(args: argparse.Namespace) -> None:
    """Clean a feed of readings and write all reports."""
    collections = DASHBOARD_REPORTS if args.upload_all else STANDARD_COLLECTIONS
    job = ReportJob(
        args.output,
        _store(args),
        collections=collections,
        limits=_limits_from_args(args),
    )
    job.run(_read_feed(build_session(), args))


def dashboard(args: argparse.Namespace) -> None:
    """Build the dashboard's views from the reports."""
    refresh_dashboard(
        build_session(), args.reports, args.vehicle, args.output, _store(args)
    )


def backfill(args: argparse.Namespace) -> None:
    """Recompute a range of dates in a table of daily event counts."""
    readings = valid_readings(_read_feed(build_session(), args), iso_times=True)
    backfill_safety_daily(
        readings, args.output, args.first, args.last, _limits_from_args(args)
    )


def merge(args: argparse.Namespace) -> None:
    """Merge one batch of readings into a table, exactly once."""
    spark = build_session()
    _create_job(spark, args).apply(spark.read.parquet(args.input), args.batch_id)


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    if args.heartbeat and JOBS[args.job] is not TripStream:
        raise ValueError("Only trips take --finish or --landed-until")
    spark = build_session()
    job = _create_job(spark, args)
    job = job if isinstance(job, StreamJob) else TableStream(job)
    if args.heartbeat:
        # Process the backlog before the heartbeat advances the watermark, or it would be treated as late data.
        job.catch_up(job.source(args.landing, args.files_per_batch))
        send_heartbeat(spark, args.landing, args.heartbeat)
    job.start(
        job.source(args.landing, args.files_per_batch), args.every
    ).awaitTermination()


def read(args: argparse.Namespace) -> None:
    """Show or export the result of a merge or a stream as it stands."""
    _write_or_show(_create_job(build_session(), args).read(), args.result)


def query(args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_query_parameters(args.function)
    }
    _write_or_show(args.function(build_session(), args.tables, **options), args.result)


def queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query_fn)}")


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="file or folder of readings")
    parser.add_argument("--format", choices=["csv", "parquet", "orc"], default="csv")
    parser.add_argument(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    _add_limit_options(parser)


def _add_limit_options(parser: argparse.ArgumentParser) -> None:
    for limit in fields(Limits):
        option = f"--{limit.name.replace('_', '-')}"
        parser.add_argument(
            option,
            type=float,
            default=limit.default,
            metavar="LIMIT",
            help="default: %(default)s",
        )


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", help="a MongoDB URI, or a folder for JSON documents")
    parser.add_argument("--database", default="fleetgauge", help="the MongoDB database")


def _add_result_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        dest="result",
        help="a new Parquet folder for the result; default: show some rows",
    )


def _add_queries(parser: argparse.ArgumentParser) -> None:
    """Add a subcommand for each query, with an option for each of its parameters."""
    subparsers = parser.add_subparsers(
        required=True, metavar="NAME", help="see the command 'queries'"
    )
    for name, query_fn in QUERIES.items():
        command = subparsers.add_parser(name, description=inspect.getdoc(query_fn))
        command.set_defaults(function=query_fn)
        command.add_argument(
            "tables", help="folder of input tables, each as NAME.parquet"
        )
        _add_result_option(command)
        for parameter in _get_query_parameters(query_fn):
            if parameter.name == "output":
                command.add_argument(
                    "--files",
                    dest="output",
                    help="folder for the reports and other files it writes",
                )
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                arg_type = _PARAMETER_TYPES.get(parameter.annotation, str)
                command.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    subparsers = root.add_subparsers(required=True, metavar="COMMAND")
    parsers = {}
    for command in (report, dashboard, backfill, merge, stream, read, query, queries):
        parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(run=command)

    _add_feed_options(parsers[report])
    parsers[report].add_argument("output", help="folder for the reports")
    _add_store_options(parsers[report])
    parsers[report].add_argument(
        "--upload-all",
        action="store_true",
        help="upload all four reports of the dashboard",
    )

    parsers[dashboard].add_argument("reports", help="folder that the report job wrote")
    parsers[dashboard].add_argument("output", help="folder for the views")
    parsers[dashboard].add_argument(
        "--vehicle", help="whose speed trend to show; default: the first"
    )
    _add_store_options(parsers[dashboard])

    _add_feed_options(parsers[backfill])
    parsers[backfill].add_argument("output", help="folder of the table")
    parsers[backfill].add_argument(
        "first", type=date.fromisoformat, help="first date to replace"
    )
    parsers[backfill].add_argument(
        "last", type=date.fromisoformat, help="last date to replace"
    )

    parsers[merge].add_argument("job", choices=MERGE_TABLES)
    parsers[merge].add_argument("input", help="the batch, as Parquet")
    parsers[merge].add_argument("output", help="folder of the table")
    parsers[merge].add_argument(
        "--batch-id", required=True, help="a batch whose id is known is skipped"
    )
    _add_limit_options(parsers[merge])

    parsers[stream].add_argument("job", choices=JOBS)
    parsers[stream].add_argument("landing", help="folder in which files land")
    parsers[stream].add_argument(
        "output", help="folder for the result and the checkpoint"
    )
    parsers[stream].add_argument(
        "--every",
        help="keep running, such as every '1 minute'; default: catch up and stop",
    )
    parsers[stream].add_argument("--files-per-batch", type=int)
    heartbeat = parsers[stream].add_mutually_exclusive_group()
    heartbeat.add_argument(
        "--landed-until",
        dest="heartbeat",
        type=_instant,
        help="end the trips that were over by then",
    )
    heartbeat.add_argument(
        "--finish",
        dest="heartbeat",
        action="store_const",
        const=END_OF_STREAM,
        help="end all for good",
    )

    parsers[read].add_argument("job", choices=JOBS)
    parsers[read].add_argument(
        "output", metavar="folder", help="the folder that the job wrote"
    )
    _add_result_option(parsers[read])
    for command in (stream, read):
        parsers[command].add_argument(
            "--registry", help="folder with the tables vehicles and vehicle_classes"
        )
        _add_limit_options(parsers[command])

    _add_queries(parsers[query])
    return root


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if its input is missing or invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except (AnalysisException, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
