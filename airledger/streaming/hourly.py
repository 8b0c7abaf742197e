"""Streaming jobs that maintain the hourly and daily tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import month_columns
from airledger.jobs.maintain import IncrementalDaily
from airledger.operators.records import (
    STATION_DAY,
    DedupStrategy,
    build_hourly_records,
    deduplicate_reports,
    rejection_reason,
)
from airledger.schemas import (
    LONG,
    READINGS_SCHEMA,
    RECORDS_SCHEMA,
    STRING,
    concat_schemas,
    non_nullable_schema,
)
from airledger.scratch import materialize
from airledger.sources.partitioned import PartitionedTable
from airledger.sources.report_store import ReportStore
from airledger.sources.silver import RECORD_KEY, RECORD_PARTITION_COLUMNS
from airledger.streaming.base import StreamJob

RECORDS_WITH_ID = concat_schemas(RECORDS_SCHEMA, non_nullable_schema(reading_id=LONG))


class HourlyRecordsJob(StreamJob):
    """Keeps the valid report with the lowest id for each station-hour and quarantines invalid reports.

    The table stores each record's `reading_id`, so it doubles as the deduplication state. It is separate from
    `aqi/records`, whose merges and compactions do not handle that column.
    """

    name = "hourly-records"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        path = f"{self.location}/aqi/live_records"
        self.table = PartitionedTable(
            spark, path, RECORDS_WITH_ID, RECORD_KEY, RECORD_PARTITION_COLUMNS
        )
        quarantine_schema = concat_schemas(
            READINGS_SCHEMA, non_nullable_schema(reason=STRING)
        )
        self.quarantine = ReportStore(
            spark, f"{self.location}/quarantine/reports", quarantine_schema
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        invalid_reports = batch.withColumn("reason", rejection_reason()).where(
            F.col("reason").isNotNull()
        )
        self.quarantine.add(materialize(invalid_reports.dropDuplicates(["reading_id"])))

        deduplicated = deduplicate_reports(batch, DedupStrategy.LOWEST_ID)
        days = materialize(
            deduplicated.select(
                *STATION_DAY, F.col("kept.aqi").alias("hours"), "kept.reading_id"
            )
        )
        incoming = build_hourly_records(
            days, F.get("reading_id", F.col("hour")).alias("reading_id")
        )
        join_keys = [name for name in RECORDS_SCHEMA.names if name != "aqi"]

        def keep_lowest_id(existing: DataFrame) -> DataFrame:
            # Each side has at most one row per station-hour. Spark optimizes the join away when `existing` is empty.
            joined = existing.withColumnsRenamed(
                {"aqi": "held_aqi", "reading_id": "held_id"}
            ).join(incoming, join_keys, "full")
            lowest_id = F.least("held_id", "reading_id")
            aqi = F.when(F.col("held_id") == lowest_id, F.col("held_aqi")).otherwise(
                F.col("aqi")
            )
            return joined.select(
                *join_keys, aqi.alias("aqi"), lowest_id.alias("reading_id")
            )

        self.table.rewrite(days.withColumns(month_columns()), keep_lowest_id)

    def result(self) -> DataFrame:
        return self.table.read_whole()


class DailyStatsJob(StreamJob):
    """Maintains daily statistics in which the latest report for an hour fully replaces the earlier value."""

    name = "daily-stats"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.daily = IncrementalDaily(spark, location, DedupStrategy.LATEST_ARRIVAL)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.daily.apply(batch)

    def result(self) -> DataFrame:
        return self.daily.table.read()
