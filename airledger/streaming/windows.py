"""Streaming job that maintains 24-hour sliding-window means per district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import month_columns
from airledger.operators.records import with_station_attribute
from airledger.operators.summaries import aggregate_district_windows
from airledger.schemas import (
    DOUBLE,
    LONG,
    MONTH_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    concat_schemas,
    non_nullable_schema,
)
from airledger.scratch import materialize
from airledger.sources.partitioned import PartitionedTable
from airledger.sources.report_log import ReportLog
from airledger.streaming.base import StreamJob

DISTRICT_WINDOWS = non_nullable_schema(
    district=STRING,
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    n_records=LONG,
    mean_aqi=DOUBLE,
    max_aqi=DOUBLE,
)


class DistrictWindowsJob(StreamJob):
    """Recomputes the windows that overlap each district and date affected by a micro-batch.

    A running aggregate would not work, because a report with a lower id must retract the earlier value for its hour.
    """

    name = "district-windows"

    def __init__(self, spark: SparkSession, location: str, stations: DataFrame):
        super().__init__(spark, location)
        self.stations = stations
        self.log = ReportLog(spark, f"{self.location}/state/{self.name}")
        path = f"{self.location}/aqi/district_windows"
        self.table = PartitionedTable(
            spark,
            path,
            concat_schemas(DISTRICT_WINDOWS, MONTH_SCHEMA),
            ("district", "window_start"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_days = materialize(
            self._with_district(self.log.add(batch))
            .select("district", "date")
            .distinct()
        )

        def expand_dates(*day_offsets: int) -> DataFrame:
            dates = F.array(*[F.date_add("date", offset) for offset in day_offsets])
            return affected_days.select(
                "district", F.explode(dates).alias("date")
            ).distinct()

        # Windows overlapping a date start on that date or the day before, and can extend into the day after.
        windows = aggregate_district_windows(
            self.log.days(expand_dates(-1, 0, 1), self._with_district), self.stations
        )
        dated_windows = windows.withColumn("date", F.to_date("window_start"))
        updates = dated_windows.join(
            expand_dates(-1, 0), ["district", "date"], "left_semi"
        )
        self.table.upsert(materialize(updates.withColumns(month_columns())))

    def result(self) -> DataFrame:
        return self.table.read().select(*DISTRICT_WINDOWS.names)

    def _with_district(self, df: DataFrame) -> DataFrame:
        return with_station_attribute(df, self.stations, "district")
