"""Streaming job that maintains the station status table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.bands import lookup_band
from airledger.functions.clock import timestamp_to_hour_number, hour_number_to_timestamp
from airledger.operators.records import filter_valid_reports
from airledger.schemas import (
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    concat_schemas,
    nullable_schema,
    non_nullable_schema,
)
from airledger.scratch import materialize
from airledger.sources.partitioned import PartitionedTable
from airledger.streaming.base import StreamJob

STATION_STATUS = concat_schemas(
    non_nullable_schema(station=STRING, last_ts=TIMESTAMP_NTZ, aqi=DOUBLE),
    nullable_schema(band=STRING),
    non_nullable_schema(last_received_at=TIMESTAMP_NTZ, shard=INT),
)
N_SHARDS = 4


class StationStatusJob(StreamJob):
    """Tracks each station's latest value using a streaming aggregation with one small state row per station."""

    name = "station-status"
    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str, bands: DataFrame):
        super().__init__(spark, location)
        self.bands = bands
        self.table = PartitionedTable(
            spark,
            f"{self.location}/aqi/station_status",
            STATION_STATUS,
            ("station",),
            ("shard",),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sort_key = F.struct(
            (-timestamp_to_hour_number("ts")).alias("age"), "reading_id", "aqi"
        )
        latest_reading = F.min(sort_key).alias("newest")
        return (
            filter_valid_reports(stream)
            .groupBy("station")
            .agg(latest_reading, F.max("received_at").alias("last_received_at"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "station",
            hour_number_to_timestamp(-F.col("newest.age")).alias("last_ts"),
            "newest.aqi",
            lookup_band(F.col("newest.aqi"), self.bands).alias("band"),
            "last_received_at",
            F.pmod(F.hash("station"), F.lit(N_SHARDS)).alias("shard"),
        )
        self.table.upsert(materialize(updates))

    def result(self) -> DataFrame:
        """Return the status table. `silent_hours` is computed on read, since one station's update can change it for all."""
        status = self.table.read().drop("shard")
        latest_network_hour = F.lit(
            status.agg(F.max(timestamp_to_hour_number("last_ts"))).first()[0]
        ).cast("long")
        return status.withColumn(
            "silent_hours", latest_network_hour - timestamp_to_hour_number("last_ts")
        )
