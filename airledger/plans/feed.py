"""Data quality pipelines that audit the long-format feed for coverage, lateness, duplicates and rejected reports."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import feed_audit, reconcile
from airledger.operators.records import station_days
from airledger.scratch import resolve_output_folder
from airledger.sources.frames import publish_table
from airledger.sources.inputs import (
    read_readings_with_schema_check,
    read_readings,
    read_stations,
)


def validate_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the feed's schema and quarantine every report that does not become a record, with the reason."""
    rejected_df = feed_audit.find_rejected_reports(
        read_readings_with_schema_check(spark, data_dir)
    )
    return publish_table(
        rejected_df,
        f"{resolve_output_folder(spark, output)}/quarantine/rejected_reports",
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station-hours with conflicting reports, and the value that deduplication keeps."""
    return feed_audit.find_conflicting_duplicates(read_readings(spark, data_dir))


def reading_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every version of each hourly value with its validity interval, so past reports can be reproduced."""
    history_df = feed_audit.build_revision_history(
        read_readings_with_schema_check(spark, data_dir)
    )
    return publish_table(
        history_df, f"{resolve_output_folder(spark, output)}/aqi/history"
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each station's reports arrive, to help choose the lookback window for a refresh."""
    return feed_audit.compute_lateness_stats(read_readings(spark, data_dir))


def station_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the station registry to find non-reporting stations, unknown names and misspellings."""
    return reconcile.check_station_registry(
        station_days(read_readings(spark, data_dir)), read_stations(spark, data_dir)
    )


def approx_distinct_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative count of distinct station-hours by arrival date, without deduplicating the feed."""
    return feed_audit.estimate_distinct_hours_by_arrival(read_readings(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 2% of a station's reports, to detect error codes, caps and stuck sensors."""
    return feed_audit.frequent_values(read_readings(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of five records per station and month for manual checks against the source."""
    return reconcile.draw_audit_sample(station_days(read_readings(spark, data_dir)))
