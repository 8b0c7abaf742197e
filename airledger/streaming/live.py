"""Entry points that run the streaming jobs on the input tables. Each processes all available data and returns its table.

With an `output` location, a job resumes from its checkpoint there; otherwise it starts fresh in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from airledger.scratch import resolve_output_folder
from airledger.sources.bronze import BronzeStore
from airledger.sources.inputs import (
    read_bands,
    read_bronze_files,
    read_stations,
    stream_landing_files,
    stream_readings,
)
from airledger.streaming.alerts import AlertSessionsJob
from airledger.streaming.arrivals import IncrementalRefreshJob
from airledger.streaming.hourly import DailyStatsJob, HourlyRecordsJob
from airledger.streaming.lateness import LateArrivalsJob
from airledger.streaming.status import StationStatusJob
from airledger.streaming.windows import DistrictWindowsJob


def refresh_on_arrival(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh bronze and both silver tables as raw files arrive, and return the daily table."""
    output = resolve_output_folder(spark, output)
    bronze = BronzeStore(spark, f"{output}/bronze")
    bronze.adopt(read_bronze_files(spark, data_dir))
    return IncrementalRefreshJob(spark, bronze.location.uri, output).run(
        stream_landing_files(spark, data_dir)
    )


def stream_hourly_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and deduplicate the live feed into the hourly table, without dropping late reports."""
    return HourlyRecordsJob(spark, resolve_output_folder(spark, output)).run(
        stream_readings(spark, data_dir)
    )


def stream_daily_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily statistics in which a correction replaces the hour's earlier value."""
    return DailyStatsJob(spark, resolve_output_folder(spark, output)).run(
        stream_readings(spark, data_dir)
    )


def stream_district_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the mean AQI per district over 24-hour windows that slide every six hours."""
    job = DistrictWindowsJob(
        spark, resolve_output_folder(spark, output), read_stations(spark, data_dir)
    )
    return job.run(stream_readings(spark, data_dir))


def stream_alert_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per station and session of AQI values of 300 or more, instead of one per hour."""
    return AlertSessionsJob(spark, resolve_output_folder(spark, output)).run(
        stream_readings(spark, data_dir)
    )


def stream_station_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a status table with each station's latest value, its AQI band, and the hours since that reading."""
    job = StationStatusJob(
        spark, resolve_output_folder(spark, output), read_bands(spark, data_dir)
    )
    return job.run(stream_readings(spark, data_dir))


def stream_late_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route reports more than a day behind their station's watermark to a backfill table, and return that table."""
    return LateArrivalsJob(spark, resolve_output_folder(spark, output)).run(
        stream_readings(spark, data_dir)
    )
