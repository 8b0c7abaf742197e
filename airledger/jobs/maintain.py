"""Maintenance of published tables without a full rebuild: merges, incremental updates and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import month_columns
from airledger.operators.records import (
    STATION_DAY,
    DedupStrategy,
    compute_daily_stats,
    compute_daily_stats_from_records,
    build_hourly_records,
    deduplicated_to_station_days,
    deduplicate_reports,
    record_timestamp,
)
from airledger.schemas import RECORDS_SCHEMA
from airledger.scratch import materialize, scratch_scope
from airledger.sources.partitioned import (
    TableTransform,
    PartitionedTable,
    joint_rewrite,
)
from airledger.sources.report_log import ReportLog
from airledger.sources.silver import FOLLOWS_MARKER, SilverStore


class UntrackedDataError(RuntimeError):
    """The daily table contains days not tracked by its report log, so recomputing them would lose hourly data."""


def merge_readings(records: PartitionedTable, readings: DataFrame) -> None:
    """Upsert readings into the hourly table only, keeping the latest arrival per hour. Rewrites only affected partitions."""
    with scratch_scope(records.spark):
        station_days = _latest_station_days(readings)
        records.rewrite(
            station_days.withColumns(month_columns()),
            _build_day_upsert(records, station_days),
        )


def merge_into_silver(silver: SilverStore, readings: DataFrame) -> None:
    """Upsert readings into the hourly table and recompute the affected daily rows in a single commit."""
    with scratch_scope(silver.spark), joint_rewrite(silver.folder) as rewrite:
        station_days = _latest_station_days(readings)
        affected_days = station_days.select(*STATION_DAY).withColumns(month_columns())
        merged = rewrite(
            silver.records,
            affected_days,
            _build_day_upsert(silver.records, station_days),
        )
        daily_stats = materialize(
            compute_daily_stats_from_records(
                merged.join(affected_days, affected_days.columns, "left_semi")
            )
        )
        silver.detach_daily()
        rewrite(silver.daily, daily_stats, silver.daily.upserting(daily_stats))


def _build_day_upsert(
    records: PartitionedTable, station_days: DataFrame
) -> TableTransform:
    """Return a transform that upserts the hourly records of `station_days`.

    Existing rows are joined to the station days directly, which avoids shuffling the new hourly records.
    """

    def upsert(existing: DataFrame) -> DataFrame:
        is_on_the_hour = F.col("timestamp") == record_timestamp()
        is_replaced = is_on_the_hour & F.get("hours", F.col("hour")).isNotNull()
        joined = existing.withColumn("hour", F.hour("timestamp")).join(
            station_days, list(STATION_DAY), "left"
        )
        return (
            joined.where(~is_replaced)
            .select(*RECORDS_SCHEMA.names)
            .unionByName(build_hourly_records(station_days))
        )

    return upsert


def _latest_station_days(readings: DataFrame) -> DataFrame:
    return materialize(
        deduplicated_to_station_days(
            deduplicate_reports(readings, DedupStrategy.LATEST_ARRIVAL)
        )
    )


class IncrementalDaily:
    """A daily table that is updated batch by batch and always matches a full rebuild from the feed.

    Days are recomputed from logged batches only, so the first batch must contain the feed's full history to date.
    A table written by any other job is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keep: DedupStrategy = DedupStrategy.LOWEST_ID,
    ):
        silver = SilverStore(spark, location)
        self.table = silver.daily
        self.log_name = f"state/daily-{keep.value}"
        self.log = ReportLog(spark, f"{silver.location}/{self.log_name}", keep)

    def apply(self, readings: DataFrame) -> None:
        """Recompute the days affected by `readings`, however late they arrive, and rewrite only those months."""
        self.table.recover()
        lineage_marker = self.table.location / FOLLOWS_MARKER
        if lineage_marker.read_marker() != self.log_name:
            if self.table.location.holds_data():
                raise UntrackedDataError(
                    f"{self.table.path} was not built from {self.log_name}; use another location"
                )
            lineage_marker.write_marker(self.log_name)
        with scratch_scope(self.table.spark):
            self.table.upsert(materialize(compute_daily_stats(self.log.add(readings))))


def partition_inventory(records: PartitionedTable) -> DataFrame:
    """Return the file count, row count and min/max timestamp and AQI of each stored partition of the hourly table."""
    return (
        records.read_with_files()
        .groupBy("station", "year", "month")
        .agg(
            F.count_distinct("file").alias("n_files"),
            F.count("*").alias("n_records"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.min("aqi").alias("min_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
    )


def compact(records: PartitionedTable) -> None:
    """Compact each multi-file partition of the hourly table into a single file sorted by timestamp.

    If most of a month's partitions are fragmented, the whole month is rewritten. Otherwise its single-file partitions
    are left unchanged.
    """
    records.recover()
    with scratch_scope(records.spark):
        file_counts = materialize(records.file_counts())
        is_fragmented = F.col("n_files") > 1
        fragmented_ratio = F.avg(is_fragmented.cast("int")).alias("share")
        fragmented_months = (
            file_counts.groupBy(*records.period_columns)
            .agg(fragmented_ratio)
            .where(F.col("share") > 0.5)
        )
        records.renew_periods(records.periods_of(fragmented_months))
        remaining_partitions = file_counts.where(is_fragmented).join(
            F.broadcast(fragmented_months), records.period_columns, "left_anti"
        )
        records.rewrite(materialize(remaining_partitions), lambda df: df)
