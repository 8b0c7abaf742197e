"""Pipelines that ingest, parse and audit the raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.jobs.holdback import DELIVERY_KEY, store_or_quarantine
from airledger.operators import deliveries, file_audit, matrix
from airledger.scratch import resolve_output_folder
from airledger.sources.bronze import BronzeStore
from airledger.sources.frames import publish_table
from airledger.sources.inputs import (
    read_bronze_files,
    read_bronze_for_parsing,
    read_landing_files,
    read_landing_for_parsing,
)


def _load_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.filter_station_files(read_bronze_for_parsing(spark, data_dir))


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze paths that each batch writes, in name order, and flag batches without a CSV file."""
    landing_files = read_landing_files(spark, data_dir)
    return deliveries.build_manifest(
        landing_files.withColumn("size_bytes", F.octet_length("content").cast("long"))
    )


def ingest_with_holdback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the deliveries into bronze, quarantining any resend that would drop days from a station file."""
    output = resolve_output_folder(spark, output)
    bronze = BronzeStore(spark, f"{output}/bronze")
    bronze.adopt(read_bronze_files(spark, data_dir))
    csv_deliveries = deliveries.select_csv_deliveries(
        read_landing_for_parsing(spark, data_dir)
    )
    statuses = store_or_quarantine(
        csv_deliveries, bronze, f"{output}/quarantine"
    ).verdicts
    n_days_lost = F.size("lost_dates").cast("long").alias("n_days_lost")
    checksum = F.col("sha256").alias("bronze_sha256")
    report = statuses.join(bronze.inventory().select("path", "sha256"), "path")
    return report.select(
        *DELIVERY_KEY, "status", "n_days", "n_days_before", n_days_lost, checksum
    )


def bucket_path_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored or delivered path is a valid file path, before migrating to a plain-file bucket."""
    csv_deliveries = deliveries.select_csv_deliveries(
        read_landing_files(spark, data_dir)
    )
    return deliveries.validate_paths(
        read_bronze_files(spark, data_dir)
        .select("path")
        .union(csv_deliveries.select("path"))
    )


def landing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered CSV file as new, changed or an unchanged resend."""
    return deliveries.build_change_log(
        read_landing_files(spark, data_dir), read_bronze_files(spark, data_dir)
    )


def rolled_back_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resends that revert corrections by overwriting a stored file with an empty, previous or older version."""
    return deliveries.detect_rollbacks(
        read_landing_files(spark, data_dir), read_bronze_files(spark, data_dir)
    )


def resend_reading_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly values that each resent station file adds, updates or removes."""
    return deliveries.diff_resent_readings(
        read_landing_files(spark, data_dir), read_bronze_files(spark, data_dir)
    )


def bronze_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze files with their station if the refresh reads them, or the reason if it skips them."""
    return file_audit.build_file_catalog(read_bronze_files(spark, data_dir))


def duplicate_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station files, especially those stored under different stations."""
    return file_audit.find_duplicate_files(
        matrix.filter_station_files(read_bronze_files(spark, data_dir))
    )


def matrix_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the station files into long-format readings, each with its source file and line."""
    return matrix.parse_matrix_readings(_load_station_files(spark, data_dir))


def matrix_line_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every line of the station files and attach the year and month that apply to it."""
    return matrix.parse_matrix_lines(_load_station_files(spark, data_dir)).select(
        "path", "line_no", "kind", "year", "month"
    )


def quarantine_rejected_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every hourly value that the parser rejects to a quarantine table, with its location and the reason."""
    rejected_cells = file_audit.find_rejected_cells(
        _load_station_files(spark, data_dir)
    )
    return publish_table(
        rejected_cells, f"{resolve_output_folder(spark, output)}/quarantine/cells"
    )


def file_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station file's readings, missing and rejected cells, and readings retained after deduplication."""
    return file_audit.parse_report(_load_station_files(spark, data_dir))


def misfiled_month_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks where an unrecognised header causes the parser to assign days to the previous month."""
    return file_audit.misfiled_blocks(_load_station_files(spark, data_dir))


def bronze_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station-hours with conflicting values in the raw files, and the line whose value the refresh keeps."""
    return file_audit.find_value_conflicts(_load_station_files(spark, data_dir))


def mislabelled_hour_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month headers whose hour labels do not match the column positions that the refresh reads."""
    return file_audit.find_mislabelled_headers(_load_station_files(spark, data_dir))


def contradicting_header_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month headers such as `May-21` whose year is inconsistent with the rest of the file."""
    return file_audit.contradicting_years(_load_station_files(spark, data_dir))


def unreadable_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station files with no readings, such as error pages and semicolon-delimited exports, with the cause."""
    return file_audit.unreadable_files(_load_station_files(spark, data_dir))
