"""Streaming alerts: one per station and session of very high AQI values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.functions.clock import (
    HOURS_PER_DAY,
    hour_number_to_date,
    hour_number,
    timestamp_to_hour_number,
    month_columns,
)
from airledger.operators.records import STATION_DAY
from airledger.operators.series import ALERT_GAP_HOURS, build_alerts, filter_high_hours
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

ALERTS = non_nullable_schema(
    station=STRING,
    alert_start=TIMESTAMP_NTZ,
    alert_end=TIMESTAMP_NTZ,
    n_high=LONG,
    peak_aqi=DOUBLE,
    peak_ts=TIMESTAMP_NTZ,
)
ALERT_KEY = ("station", "alert_start")


class AlertSessionsJob(StreamJob):
    """Retracts the alerts near the station-days affected by a micro-batch and recomputes them from hourly values.

    A late report can extend an alert, merge two, or replace a high value and thereby split or cancel one. Spark's
    session windows cannot handle the last case, and they require a watermark.
    """

    name = "alert-sessions"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.log = ReportLog(spark, f"{self.location}/state/{self.name}")
        self.table = PartitionedTable(
            spark,
            f"{self.location}/aqi/alerts",
            concat_schemas(ALERTS, MONTH_SCHEMA),
            ALERT_KEY,
        )
        # Marker files named after alert spans in days. The largest is the longest span seen so far.
        self.spans = Location(spark, f"{self.location}/state/{self.name}-spans")

    def alerts_near(self, days: DataFrame) -> DataFrame:
        """Read the month partitions that could contain an alert overlapping or adjoining any of `days`."""
        max_span_days = max(map(int, self.spans.names()), default=0)
        margin_days = ALERT_GAP_HOURS // HOURS_PER_DAY + 1
        first_month = F.trunc(F.date_sub("date", max_span_days + margin_days), "month")
        months = F.sequence(
            first_month, F.date_add("date", margin_days), F.expr("interval 1 month")
        )
        candidate_months = (
            days.select("date")
            .distinct()
            .select(F.explode(months).alias("date"))
            .withColumns(month_columns())
        )
        return self.table.read_periods(self.table.periods_of(candidate_months))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_days = self.log.add(batch).select(*STATION_DAY)
        self.table.recover()
        candidate_alerts = self.alerts_near(affected_days).withColumn(
            "date", _explode_alert_dates(ALERT_GAP_HOURS)
        )
        stale_alerts = materialize(
            candidate_alerts.join(affected_days, list(STATION_DAY), "left_semi")
            .drop("date")
            .distinct()
        )

        hour_ranges = affected_days.select(
            *STATION_DAY,
            hour_number("date").alias("first"),
            hour_number("date", HOURS_PER_DAY - 1).alias("last"),
        ).union(
            stale_alerts.select(
                "station",
                _explode_alert_dates(0),
                timestamp_to_hour_number("alert_start"),
                timestamp_to_hour_number("alert_end"),
            )
        )
        in_range = F.col("hour_no").between(F.col("first"), F.col("last"))
        high_hours = filter_high_hours(
            self.log.days(hour_ranges.select(*STATION_DAY).distinct())
        )
        affected_hours = (
            high_hours.join(hour_ranges, list(STATION_DAY))
            .where(in_range)
            .select(*high_hours.columns)
            .distinct()
        )
        new_alerts = materialize(
            build_alerts(affected_hours).withColumns(month_columns("alert_start"))
        )
        if max_span_days := new_alerts.agg(
            F.max(F.datediff("alert_end", "alert_start"))
        ).first()[0]:
            (self.spans / str(max_span_days)).write_marker()

        changed_alerts = stale_alerts.unionByName(new_alerts)
        self.table.rewrite(
            changed_alerts,
            lambda existing: existing.join(
                changed_alerts, list(ALERT_KEY), "left_anti"
            ).unionByName(new_alerts),
            may_empty=True,
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*ALERTS.names)


def _explode_alert_dates(margin_hours: int) -> Column:
    """Explode an alert into one row per date it overlaps, after padding both ends by `margin_hours`."""
    first_hour = timestamp_to_hour_number("alert_start") - margin_hours
    last_hour = timestamp_to_hour_number("alert_end") + margin_hours
    return F.explode(
        F.sequence(hour_number_to_date(first_hour), hour_number_to_date(last_hour))
    )
