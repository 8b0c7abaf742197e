"""The published silver tables: hourly `aqi/records` and daily `aqi/daily`."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.functions.clock import month_columns
from airledger.operators.records import (
    PACKED_COLUMNS,
    compute_daily_stats,
    compute_daily_stats_from_records,
    build_hourly_records,
    count_records_and_stations,
)
from airledger.schemas import DAILY_SCHEMA, RECORDS_SCHEMA
from airledger.sources.frames import cached
from airledger.sources.partitioned import PartitionedTable
from airledger.sources.small_partitions import PARTITION_ESCAPE_PATTERN
from airledger.sources.swaps import table_swap

log = logging.getLogger(__name__)

RECORD_KEY = ("station", "timestamp")
RECORD_PARTITION_COLUMNS = ("year", "month", "station")
# Marker file in the daily table's directory that names the log it is in sync with. Rebuilding the table removes it.
FOLLOWS_MARKER = "_FOLLOWS"
# Filesystem limit on the length of a file or directory name.
MAX_FOLDER_NAME_BYTES = 255


class StationNameTooLongError(ValueError):
    """Raised when a station name is too long for its partition directory name."""


@dataclass(frozen=True)
class PublishReport:
    """The record and station counts of a rebuild."""

    n_records: int
    n_stations: int

    @property
    def replaced(self) -> bool:
        return self.n_records > 0


class SilverStore:
    """The hourly and daily silver tables under one base path."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.folder = Location(spark, f"{self.location}/aqi")
        self.records = PartitionedTable(
            spark,
            f"{self.folder.uri}/records",
            RECORDS_SCHEMA,
            RECORD_KEY,
            RECORD_PARTITION_COLUMNS,
        )
        self.daily = PartitionedTable(
            spark, f"{self.folder.uri}/daily", DAILY_SCHEMA, ("station", "date")
        )

    def recover(self) -> None:
        """Apply the pending commits of an interrupted writer, so that both tables are readable again."""
        self.records.recover()
        self.daily.recover()

    def publish(
        self, station_days_df: DataFrame, *, records: bool = True, daily: bool = True
    ) -> PublishReport:
        """Rebuild the tables from `station_days_df`. Empty input succeeds and leaves the tables unchanged.

        Both tables are staged first and then committed atomically by a single marker. A failed write therefore changes
        nothing, and readers never see new hourly data alongside stale daily data.
        """
        self.recover()
        with cached(station_days_df):
            observation = Observation()
            too_long_metric = F.min(
                F.when(~_fits_partition_name_limit(F.col("station")), F.col("station"))
            ).alias("too_long")
            report = PublishReport(
                *count_records_and_stations(
                    station_days_df.observe(observation, too_long_metric)
                ).collect()[0]
            )
            if not report.replaced:
                log.warning("No readings; %s is left as it is", self.location)
                return report
            if records and (station := observation.get["too_long"]):
                raise StationNameTooLongError(
                    f"station {station!r} is too long for a folder name; nothing was changed"
                )
            with table_swap(self.folder) as staging_dir:
                if records:
                    # Shuffle, sort and convert to Arrow at daily grain, before exploding into 24 times as many rows.
                    clustered_df = self.records.cluster(
                        station_days_df.withColumns(month_columns())
                    )
                    self.records.stage(
                        staging_dir,
                        build_hourly_records(clustered_df, packed=True),
                        clustered=True,
                        packed=PACKED_COLUMNS,
                    )
                if daily:
                    self.daily.stage(staging_dir, compute_daily_stats(station_days_df))
        log.info(
            "Published %d records of %d stations to %s",
            report.n_records,
            report.n_stations,
            self.location,
        )
        return report

    def load(self, records: DataFrame) -> None:
        """Overwrite both tables from existing hourly records, such as a previously published table."""
        with table_swap(self.folder) as staging_dir:
            self.records.stage(staging_dir, records)
            self.daily.stage(staging_dir, compute_daily_stats_from_records(records))

    def detach_daily(self) -> None:
        """Mark the daily table as out of sync with its source log, if any, before writing rows that bypass the log."""
        source_marker = self.daily.location / FOLLOWS_MARKER
        if source_marker.exists():
            source_marker.write_marker("the hourly table")

    def describe(self) -> DataFrame:
        """Return a one-row summary of the tables: row, station and partition counts, and the time range covered."""
        partition_stats_df = (
            self.records.read_whole(*RECORD_PARTITION_COLUMNS, "timestamp")
            .groupBy(*RECORD_PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("n"),
                F.min("timestamp").alias("first_ts"),
                F.max("timestamp").alias("last_ts"),
            )
        )
        totals_df = partition_stats_df.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_records"),
            F.count_distinct("station").alias("n_stations"),
            F.count("*").alias("n_partitions"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        n_daily_rows = (
            F.lit(self.daily.read().count()).cast("long").alias("n_daily_rows")
        )
        return totals_df.select(
            "n_records",
            "n_stations",
            n_daily_rows,
            "n_partitions",
            "first_ts",
            "last_ts",
        )


def _fits_partition_name_limit(station: Column) -> Column:
    n_escaped_chars = F.regexp_count(station, F.lit(PARTITION_ESCAPE_PATTERN))
    return (
        len("station=") + F.octet_length(station) + 2 * n_escaped_chars
        <= MAX_FOLDER_NAME_BYTES
    )
