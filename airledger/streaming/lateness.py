"""Route late-arriving reports to a backfill table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import hour_number_to_timestamp
from airledger.operators.feed_audit import hours_behind
from airledger.operators.skew import lookup_join
from airledger.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    concat_schemas,
    nullable_schema,
    non_nullable_schema,
)
from airledger.scratch import MaterializedResult, materialize, materialize_with_count
from airledger.sources.frames import empty_dataframe
from airledger.sources.report_store import ReportStore
from airledger.streaming.base import StreamJob

ON_TIME_READINGS = non_nullable_schema(
    reading_id=LONG,
    station=STRING,
    timestamp=TIMESTAMP_NTZ,
    aqi=DOUBLE,
    received_at=TIMESTAMP_NTZ,
)
BACKFILL_READINGS = concat_schemas(
    ON_TIME_READINGS, non_nullable_schema(hours_behind=LONG)
)
STATION_WATERMARKS = nullable_schema(
    station=STRING, hour_no=LONG, received_at=TIMESTAMP_NTZ
)
MAX_HOURS_BEHIND = 24


class LateArrivalsJob(StreamJob):
    """Splits an arrival-ordered feed into on-time and late reports, based on their lag behind the station's watermark.

    A stateful operator would send all of a station's reports to a single task. Instead, each micro-batch is scanned in
    parallel, and at most two rows of state per station are carried over to the next.
    """

    name = "late-arrivals"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.backfill = ReportStore(
            spark, f"{self.location}/aqi/backfill", BACKFILL_READINGS
        )
        self.on_time = ReportStore(
            spark, f"{self.location}/aqi/on_time", ON_TIME_READINGS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        watermarks = empty_dataframe(self.spark, STATION_WATERMARKS)
        if batch_id > 0:
            watermarks = self.spark.read.schema(STATION_WATERMARKS).parquet(
                self._progress_path(batch_id - 1)
            )
        with_lag = materialize(hours_behind(batch, watermarks)).withColumn(
            "timestamp", hour_number_to_timestamp(F.col("hour_no"))
        )
        lag_hours = F.coalesce("hours_behind", F.lit(-1))
        self.backfill.add(with_lag.where(lag_hours > MAX_HOURS_BEHIND))
        self.on_time.add(with_lag.where(lag_hours <= MAX_HOURS_BEHIND))

        watermark_updates = (
            with_lag.where(lag_hours < 0)
            .select(*STATION_WATERMARKS.names)
            .union(watermarks)
        )
        _compute_station_watermarks(watermark_updates).write.mode("overwrite").parquet(
            self._progress_path(batch_id)
        )

    def result(self) -> DataFrame:
        return self.backfill.read()

    def _progress_path(self, batch_id: int) -> str:
        """Alternate between two state folders, so a replayed batch can still read the previous batch's watermarks."""
        return f"{self.checkpoint}/progress/{batch_id % 2}"


def _compute_station_watermarks(watermark_updates: DataFrame) -> DataFrame:
    """Return each station's latest watermark, plus the latest one with a strictly earlier arrival time.

    The second row is needed for reports that share the first row's arrival time but fall into the next micro-batch.
    """

    def max_per_station(df: DataFrame) -> DataFrame:
        return df.groupBy("station").agg(
            F.max("hour_no").alias("hour_no"), F.max("received_at").alias("received_at")
        )

    latest, n_stations = materialize_with_count(max_per_station(watermark_updates))
    cutoffs = MaterializedResult(
        latest.select("station", F.col("received_at").alias("limit")), n_stations
    )
    earlier_updates = lookup_join(watermark_updates, cutoffs, ["station"]).where(
        F.col("received_at") < F.col("limit")
    )
    return latest.union(max_per_station(earlier_updates))
