"""Pipelines that build, update and query the published tables."""

import time
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.filesystem import Location, StagingDirectory
from airledger.functions.arrays import slot_count
from airledger.functions.clock import calendar_columns
from airledger.functions.file_names import DEFAULT_PREFIX, FileNaming
from airledger.jobs.derived import (
    HISTORY_SCHEMA,
    SCREENED_DAILY_SCHEMA,
    ScreenedSeries,
    StationHistory,
)
from airledger.jobs.export import export_matrices, read_exported_days
from airledger.jobs.maintain import IncrementalDaily, merge_readings
from airledger.jobs.mart import STATION_DIMENSION_SCHEMA, DashboardMart
from airledger.jobs.refresh import refresh_from_files
from airledger.jobs.repair import repair_daily
from airledger.operators.history import consolidate_sources
from airledger.operators.matrix import parse_matrix_days, filter_station_files
from airledger.operators.reconcile import (
    DAILY_STATISTICS,
    diff_snapshots,
    reconcile_daily_table,
    with_daily_status,
)
from airledger.operators.records import (
    to_hourly_records,
    compute_daily_stats,
    count_records_and_stations,
    station_days,
)
from airledger.operators.summaries import compute_monthly_overview
from airledger.scratch import materialize, resolve_output_folder
from airledger.sources.inputs import (
    read_bands,
    read_bronze_for_parsing,
    read_readings_with_schema_check,
    read_prior_daily,
    read_prior_records,
    read_readings,
    read_stations,
)
from airledger.sources.silver import SilverStore

INITIAL_PUBLISH_DATE = date(2024, 12, 24)
INITIAL_MART_LOAD_DATE = date(2024, 1, 1)


def refresh_silver(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Rebuild the hourly and daily tables from the raw station files and return the daily table."""
    silver = SilverStore(spark, resolve_output_folder(spark, output))
    refresh_from_files(
        read_bronze_for_parsing(spark, data_dir), silver, FileNaming(prefix)
    )
    return silver.daily.read()


def refresh_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and stations that a refresh would publish, without writing anything."""
    return count_records_and_stations(
        parse_matrix_days(
            filter_station_files(read_bronze_for_parsing(spark, data_dir))
        )
    )


def refresh_over_existing_silver(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefixes: tuple[str, ...] = ("meta/", DEFAULT_PREFIX),
) -> DataFrame:
    """Load the prior records into silver, refresh from each prefix in turn, and summarise the tables after each run.

    A prefix without readings must leave the tables unchanged, and one with readings must leave no stale data.
    """
    silver = SilverStore(spark, resolve_output_folder(spark, output))
    silver.load(to_hourly_records(read_prior_records(spark, data_dir)))
    run_summaries = []
    for run_no, prefix in enumerate(prefixes, start=1):
        report = refresh_from_files(
            read_bronze_for_parsing(spark, data_dir), silver, FileNaming(prefix)
        )
        run_columns = (
            F.lit(run_no).alias("run_no"),
            F.lit(prefix).alias("prefix"),
            F.lit(report.replaced).alias("replaced"),
        )
        run_summaries.append(materialize(silver.describe().select(*run_columns, "*")))
    return reduce(DataFrame.union, run_summaries)


def publish_hourly_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and deduplicate the feed, and publish it as the hourly table."""
    silver = SilverStore(spark, resolve_output_folder(spark, output))
    silver.publish(
        station_days(read_readings_with_schema_check(spark, data_dir)), daily=False
    )
    return silver.records.read_whole()


def publish_daily_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each station's daily mean, minimum, maximum and number of observed hours from the feed."""
    silver = SilverStore(spark, resolve_output_folder(spark, output))
    silver.publish(
        station_days(read_readings_with_schema_check(spark, data_dir)), records=False
    )
    return silver.daily.read()


def publish_screened_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag error codes, flatlines and spikes, and publish daily statistics from the unflagged hours."""
    screened = ScreenedSeries(spark, resolve_output_folder(spark, output))
    screened.publish(station_days(read_readings_with_schema_check(spark, data_dir)))
    return screened.daily.read().select(*SCREENED_DAILY_SCHEMA.names)


def consolidate_station_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed, raw files and prior records into one hourly history per station, tagged by source."""
    history = StationHistory(spark, resolve_output_folder(spark, output))
    readings = read_readings_with_schema_check(spark, data_dir)
    files = filter_station_files(read_bronze_for_parsing(spark, data_dir))
    hourly_records = consolidate_sources(
        readings,
        files,
        read_prior_records(spark, data_dir),
        read_stations(spark, data_dir),
    )
    history.publish(hourly_records, clustered=True)
    return history.records.read().select(*HISTORY_SCHEMA.names)


def upsert_silver_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the prior hourly table, then upsert the feed, keeping the last-received reading per station-hour."""
    records = SilverStore(spark, resolve_output_folder(spark, output)).records
    records.overwrite(to_hourly_records(read_prior_records(spark, data_dir)))
    merge_readings(records, read_readings_with_schema_check(spark, data_dir))
    return records.read_whole()


def incremental_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = INITIAL_PUBLISH_DATE,
) -> DataFrame:
    """Publish the daily table as of `cutoff`, apply the readings received since, and flag the days that changed."""
    readings = read_readings_with_schema_check(spark, data_dir)
    is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    daily = IncrementalDaily(spark, resolve_output_folder(spark, output))
    daily.apply(readings.where(is_before_cutoff))
    daily.apply(readings.where(~is_before_cutoff))
    # Recompute the initial snapshot instead of reading it back: on a rerun, the table already includes later updates.
    return with_daily_status(
        daily.table.read(),
        compute_daily_stats(station_days(readings.where(is_before_cutoff))),
    )


def read_silver_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the prior hourly table and summarise its latest month, reading only that partition."""
    records = SilverStore(spark, resolve_output_folder(spark, output)).records
    records.overwrite(to_hourly_records(read_prior_records(spark, data_dir)))
    latest_period = records.latest_period()
    return compute_monthly_overview(
        records.read_periods([latest_period] if latest_period else [])
    )


def silver_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the differences between the prior hourly table and a rebuild from the feed, per station and month."""
    return diff_snapshots(
        to_hourly_records(read_prior_records(spark, data_dir)),
        station_days(read_readings(spark, data_dir)),
    )


def daily_table_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published daily table against the hourly table and count the mismatched days per month."""
    return reconcile_daily_table(
        to_hourly_records(read_prior_records(spark, data_dir)),
        read_prior_daily(spark, data_dir),
    )


def repair_daily_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the prior tables, repair the daily table from the hourly table, and report the action taken per row."""
    silver = SilverStore(spark, resolve_output_folder(spark, output))
    silver.records.overwrite(to_hourly_records(read_prior_records(spark, data_dir)))
    silver.daily.overwrite(
        read_prior_daily(spark, data_dir).withColumns(calendar_columns("date"))
    )
    join_keys = ["station", "date", "year", "month"]
    actions = repair_daily(silver).select(*join_keys, "action")
    return (
        silver.daily.read()
        .select(*join_keys, *DAILY_STATISTICS)
        .join(actions, join_keys, "full")
        .fillna("kept", "action")
    )


def load_dashboard_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = INITIAL_MART_LOAD_DATE,
) -> DataFrame:
    """Load a star schema from the feed as of `cutoff`, then from the full feed; return facts joined to dimensions."""
    mart = DashboardMart(spark, resolve_output_folder(spark, output))
    readings = read_readings_with_schema_check(spark, data_dir)
    initial_readings = readings.where(
        F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    )
    for load_no, feed in enumerate([initial_readings, readings], start=1):
        mart.load(
            station_days(feed),
            read_stations(spark, data_dir),
            read_bands(spark, data_dir),
            load_no,
        )
    return mart.star.read().select(
        *STATION_DIMENSION_SCHEMA.names,
        "date",
        "weekday",
        "obs_count",
        "avg_aqi",
        "band",
    )


def export_station_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the cleaned feed as one day-by-hour file per station and return the days read back from those files.

    Each run writes to a new subfolder of `output`.
    """
    export_folder = StagingDirectory(
        Location(spark, resolve_output_folder(spark, output)),
        f"export-{time.time_ns()}",
    ).uri
    export_matrices(
        station_days(read_readings_with_schema_check(spark, data_dir)), export_folder
    )
    exported_days = read_exported_days(spark, export_folder)
    return exported_days.withColumn("n_values", slot_count("hours"))
