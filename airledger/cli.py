"""Ingest raw station files, publish hourly and daily air-quality tables, and run reports over them."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from airledger.catalog import discover_pipelines
from airledger.filesystem import supports_unicode_filenames
from airledger.functions.file_names import DEFAULT_PREFIX, FileNaming
from airledger.jobs import refresh
from airledger.jobs.ingest import IngestReport, ingest
from airledger.jobs.maintain import UntrackedDataError, compact, merge_into_silver
from airledger.jobs.mart import MartIntegrityError, DashboardMart
from airledger.jobs.repair import repair_daily
from airledger.operators.reconcile import reconcile_daily_table
from airledger.operators.records import station_days
from airledger.schemas import READINGS_SCHEMA, SchemaMismatchError, validate_schema
from airledger.scratch import scratch_scope
from airledger.sources.bronze import BronzeNotReadyError
from airledger.sources.inputs import (
    read_bands,
    read_readings_with_schema_check,
    read_stations,
)
from airledger.sources.silver import PublishReport, SilverStore, StationNameTooLongError
from airledger.sources.swaps import IncompleteSwapError

log = logging.getLogger(__name__)

# These errors are reported as a one-line message, without a traceback.
EXPECTED_ERRORS = (
    MartIntegrityError,
    BronzeNotReadyError,
    FileNotFoundError,
    UntrackedDataError,
    SchemaMismatchError,
    StationNameTooLongError,
    IncompleteSwapError,
)


def _print_ingest(report: IngestReport) -> None:
    for file in report.paths.toLocalIterator():
        print(file.path)
    for file in report.left_out.toLocalIterator():
        print(f"Left out ({file.reason}): {file.path}")
    print(f"Stored {sum(report.stored.values())} files.")


def _print_publish(report: PublishReport) -> None:
    if report.replaced:
        print(
            f"Published {report.n_records} hourly records of {report.n_stations} stations."
        )
    else:
        print("No readings; the published tables are unchanged.")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Copy the CSV files from a landing directory into bronze, unchanged."""
    ingest_args = (
        options.landing,
        options.bronze,
        options.batch_date,
        FileNaming(options.prefix),
    )
    _print_ingest(
        ingest(
            spark,
            *ingest_args,
            plain_files=options.plain_files,
            quarantine=options.quarantine,
        )
    )
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the hourly and daily tables from the station files in bronze."""
    refresh_fn = refresh.refresh_from_folder if options.plain_files else refresh.refresh
    _print_publish(
        refresh_fn(spark, options.bronze, options.silver, FileNaming(options.prefix))
    )
    return 0


def _daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest a landing directory, wait for bronze to be idle, and refresh silver, even if a batch fails."""
    run_args = (
        {options.batch_date: options.landing},
        options.bronze,
        options.silver,
        FileNaming(options.prefix),
    )
    if options.plain_files:
        ingest_report, publish_report = refresh.daily_run_on_files(spark, *run_args)
    else:
        wait_args = options.quiet_seconds, options.timeout_seconds
        ingest_report, publish_report = refresh.daily_run(
            spark, *run_args, *wait_args, quarantine=options.quarantine
        )
    _print_ingest(ingest_report)
    _print_publish(publish_report)
    return 1 if ingest_report.failed else 0


def _merge(spark: SparkSession, options: argparse.Namespace) -> int:
    """Upsert a Parquet table of readings into the hourly and daily tables, keeping the latest arrival for each hour."""
    readings_df = validate_schema(spark.read.parquet(options.readings), READINGS_SCHEMA)
    merge_into_silver(SilverStore(spark, options.silver), readings_df)
    return 0


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rewrite each fragmented partition of the hourly table as one time-ordered file."""
    compact(SilverStore(spark, options.silver).records)
    return 0


def _recover(spark: SparkSession, options: argparse.Namespace) -> int:
    """Complete an interrupted job's pending commit so that the tables can be read again."""
    SilverStore(spark, options.silver).recover()
    return 0


def _verify(spark: SparkSession, options: argparse.Namespace) -> int:
    """Reconcile the daily table against the hourly table and list the months with mismatches."""
    silver = SilverStore(spark, options.silver)
    monthly_df = reconcile_daily_table(silver.records.read(), silver.daily.read())
    mismatches = (
        monthly_df.where("n_differing + n_missing_daily + n_without_records > 0")
        .orderBy("year", "month")
        .collect()
    )
    for row in mismatches:
        print(", ".join(f"{name}={value}" for name, value in row.asDict().items()))
    print(
        f"The tables disagree in {len(mismatches)} months."
        if mismatches
        else "The tables agree."
    )
    return 1 if mismatches else 0


def _repair(spark: SparkSession, options: argparse.Namespace) -> int:
    """Repair the daily table from the hourly table, rewriting only mismatched months and logging every repair."""
    action_counts = sorted(
        repair_daily(SilverStore(spark, options.silver))
        .groupBy("action")
        .count()
        .collect()
    )
    print(
        ", ".join(f"{count} {action}" for action, count in action_counts)
        or "Nothing to repair."
    )
    return 0


def _mart(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the star schema for dashboards from the feed, the station list and the AQI bands."""
    station_days_df = station_days(read_readings_with_schema_check(spark, options.data))
    lookup_dfs = read_stations(spark, options.data), read_bands(spark, options.data)
    DashboardMart(spark, options.silver).load(
        station_days_df, *lookup_dfs, options.load_no
    )
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a built-in pipeline on a directory of input tables."""
    pipeline = discover_pipelines()[options.name]
    if "output" in inspect.signature(pipeline).parameters:
        result_df = pipeline(spark, options.data, output=options.output)
    else:
        result_df = pipeline(spark, options.data)
        if options.output:
            result_df.write.mode("overwrite").parquet(
                f"{options.output}/{options.name}"
            )
            return 0
    result_df.show(truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    argument_specs = {
        "--landing": {"required": True, "help": "folder with the delivered files"},
        "--bronze": {"required": True, "help": "location of the raw files"},
        "--silver": {"required": True, "help": "location of aqi/records and aqi/daily"},
        "--prefix": {
            "default": DEFAULT_PREFIX,
            "help": "folder of the station files in bronze (default: %(default)s)",
        },
        "--batch-date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "YYYY-MM-DD (default: today)",
        },
        "--plain-files": {
            "action": "store_true",
            "help": "bronze is a bucket or folder of plain CSV files",
        },
        "--quarantine": {
            "help": "hold back resends that would erase days, and keep them at this location"
        },
        "--load-no": {
            "required": True,
            "type": int,
            "help": "the number of this load, noted for its new stations",
        },
        "--quiet-seconds": {
            "type": float,
            "default": refresh.QUIET_PERIOD_SECONDS,
            "help": "how long bronze must rest",
        },
        "--timeout-seconds": {
            "type": float,
            "default": refresh.TIMEOUT_SECONDS,
            "help": "how long to wait for that",
        },
        "--readings": {"required": True, "help": "Parquet table of reports"},
        "name": {
            "choices": list(discover_pipelines()),
            "metavar": "NAME",
            "help": "see the list command",
        },
        "--data": {"required": True, "help": "folder with the input tables"},
        "--output": {
            "help": "where the pipeline keeps its tables; without it, the first rows are shown"
        },
    }
    ingest_flags = [
        "--landing",
        "--bronze",
        "--prefix",
        "--batch-date",
        "--plain-files",
        "--quarantine",
    ]
    for name, handler, flags in [
        ("ingest", _ingest, ingest_flags),
        ("refresh", _refresh, ["--bronze", "--silver", "--prefix", "--plain-files"]),
        (
            "daily",
            _daily,
            [*ingest_flags, "--silver", "--quiet-seconds", "--timeout-seconds"],
        ),
        ("merge", _merge, ["--readings", "--silver"]),
        ("compact", _compact, ["--silver"]),
        ("recover", _recover, ["--silver"]),
        ("verify", _verify, ["--silver"]),
        ("repair", _repair, ["--silver"]),
        ("mart", _mart, ["--data", "--silver", "--load-no"]),
        ("run", _run, ["name", "--data", "--output"]),
    ]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for flag in flags:
            subparser.add_argument(flag, **argument_specs[flag])
    subparsers.add_parser("list", help="Name and describe the ready-made pipelines.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Cluster and storage settings come from the Spark configuration."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "quarantine", None) and options.plain_files:
        parser.error("--quarantine needs a bronze store, not --plain-files")
    if options.command == "list":
        for name, pipeline in discover_pipelines().items():
            print(f"{name:32}{pipeline.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"airledger {options.command}").getOrCreate()
    if not supports_unicode_filenames(spark):
        log.warning(
            "Spark was not started in a UTF-8 locale; it will miss local files with accents in their names"
        )
    try:
        with scratch_scope(spark):
            return options.action(spark, options)
    except EXPECTED_ERRORS as exc:
        print(f"airledger {options.command}: {exc}", file=sys.stderr)
        return 1
