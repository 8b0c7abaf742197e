"""Validate and deduplicate raw reports into one value per station and hour.

A *report* is a row of the feed; a *record* is the deduplicated value for a station-hour. Records are represented as
*station days*: `(station, date, hours)`, where `hours` holds 24 values with null for a missing hour.

This representation lets the package scale. Deduplication is a single aggregation with a fixed-size buffer, so replayed
stations and heavily duplicated hours collapse before the shuffle. Downstream stages process up to 24 times fewer rows,
and a station has at most 366 rows per year regardless of its report volume.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from airledger.functions.arrays import (
    SUM_SCALE,
    hourly_array,
    scaled_mean,
    scaled_sum,
    slot_count,
)
from airledger.functions.clock import (
    HOURS_PER_DAY,
    calendar_columns,
    hour_number,
    hour_number_to_timestamp,
    month_columns,
)
from airledger.functions.numbers import is_finite, rounded_mean
from airledger.schemas import DAILY_SCHEMA, RECORDS_SCHEMA

STATION_DAY = ("station", "date")
STATION_MONTH = ("station", "year", "month")
# Columns of the hourly table that vary within a station day.
PACKED_COLUMNS = ("timestamp", "aqi")
UNKNOWN = "unknown"


class DedupStrategy(Enum):
    """Which report to keep when a station-hour has duplicates."""

    LOWEST_ID = "lowest-id"
    LATEST_ARRIVAL = "latest-arrival"


# SQL aggregate templates, expanded for each of a day's 24 hours.
_ID_IN_HOUR = "if(hour = {hour}, reading_id, NULL)"
_VALUE_OF_LOWEST_ID = f"min_by(aqi, {_ID_IN_HOUR})"
_DEDUP_SQL_BY_STRATEGY = {
    DedupStrategy.LOWEST_ID: f"struct(min({_ID_IN_HOUR}) AS reading_id, {_VALUE_OF_LOWEST_ID} AS aqi)",
    DedupStrategy.LATEST_ARRIVAL: "max(if(hour = {hour}, struct(received_at, reading_id, aqi), NULL))",
}
_KEPT_ID_SQL = "get(kept, {hour}).reading_id"
_MERGE_SQL_BY_STRATEGY = {
    DedupStrategy.LOWEST_ID: f"struct(min({_KEPT_ID_SQL}) AS reading_id, min_by(get(kept, {{hour}}).aqi, {_KEPT_ID_SQL}) AS aqi)",
    DedupStrategy.LATEST_ARRIVAL: "max(get(kept, {hour}))",
}


def has_station() -> Column:
    return F.col("station") != ""


def rejection_reason() -> Column:
    """Return the first validation failure for a report, or null if it is valid. There is no range check."""
    return (
        F.when(F.col("station").isNull() | ~has_station(), "no_station")
        .when(F.col("ts").isNull(), "no_time")
        .when(F.col("aqi").isNull(), "no_value")
        .when(~is_finite(F.col("aqi")), "not_finite")
    )


def filter_valid_reports(readings: DataFrame) -> DataFrame:
    """Keep rows without a `rejection_reason`, using a predicate that can be pushed down to the Parquet scan."""
    return readings.where(
        has_station() & F.col("ts").isNotNull() & is_finite(F.col("aqi"))
    )


def _group_by_station_day(readings: DataFrame) -> GroupedData:
    return (
        filter_valid_reports(readings)
        .withColumns({"date": F.to_date("ts"), "hour": F.hour("ts")})
        .groupBy(*STATION_DAY)
    )


def station_days(readings: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Validate the feed and deduplicate each hour by lowest id. `extra` adds aggregates over each day's valid reports."""
    return _group_by_station_day(readings).agg(
        hourly_array(_VALUE_OF_LOWEST_ID).alias("hours"), *extra
    )


def deduplicate_reports(readings: DataFrame, strategy: DedupStrategy) -> DataFrame:
    """Deduplicate reports per station and date into `kept`: 24 structs of each hour's `aqi` and precedence fields."""
    return _group_by_station_day(readings).agg(
        hourly_array(_DEDUP_SQL_BY_STRATEGY[strategy]).alias("kept")
    )


def merge_deduplicated_reports(
    partial_results: DataFrame, strategy: DedupStrategy
) -> DataFrame:
    """Merge the `deduplicate_reports` output of several subsets of the feed."""
    return partial_results.groupBy(*STATION_DAY).agg(
        hourly_array(_MERGE_SQL_BY_STRATEGY[strategy]).alias("kept")
    )


def deduplicated_to_station_days(deduplicated: DataFrame) -> DataFrame:
    """Convert `deduplicate_reports` output to station days."""
    return deduplicated.select(*STATION_DAY, F.col("kept.aqi").alias("hours"))


def non_null_hours() -> Column:
    """Return the values of a station day, excluding missing hours."""
    return F.array_compact("hours")


def with_day_totals(days: DataFrame) -> DataFrame:
    """Add each station day's record count, `n_records`, and the `scaled_sum` of its values."""
    return days.withColumns(
        {"n_records": slot_count("hours"), "scaled_sum": scaled_sum("hours")}
    )


def daily_mean() -> Column:
    """Return the published daily mean. Requires the columns added by `with_day_totals`."""
    return rounded_mean(
        F.col("hours"), scaled_mean(F.col("scaled_sum"), F.col("n_records"))
    )


def filter_complete_days(days: DataFrame) -> DataFrame:
    """Keep station days that have all 24 records."""
    return days.where(slot_count("hours") == HOURS_PER_DAY)


def filter_varying_days(days: DataFrame) -> DataFrame:
    """Keep complete station days whose values are not constant."""
    return filter_complete_days(days).where(F.array_min("hours") < F.array_max("hours"))


def explode_hours(days: DataFrame) -> DataFrame:
    """Explode `hours` into one row per record with `hour` and `aqi`, keeping the other columns."""
    return (
        days.select("*", F.posexplode("hours").alias("hour", "aqi"))
        .drop("hours")
        .where(F.col("aqi").isNotNull())
    )


def record_timestamp() -> Column:
    """Build a timestamp from the `date` and `hour` columns."""
    return hour_number_to_timestamp(hour_number("date", F.col("hour")))


def build_hourly_records(
    days: DataFrame, *extra: Column, packed: bool = False
) -> DataFrame:
    """Convert station days to hourly table rows. `extra` columns may reference the day's columns and `hour`.

    With `packed`, each day stays a single row without an `hour` column: the `PACKED_COLUMNS` are arrays with one
    element per hour, and `aqi` is null for missing hours.
    """
    days = days.withColumns(calendar_columns("date"))
    if packed:
        first_ts, last_ts = (
            hour_number_to_timestamp(hour_number("date", hour))
            for hour in (0, F.size("hours") - 1)
        )
        array_columns = {
            "timestamp": F.sequence(first_ts, last_ts, F.expr("INTERVAL '1' HOUR")),
            "aqi": F.col("hours"),
        }
        records = days.where(F.array_max("hours").isNotNull()).withColumns(
            array_columns
        )
    else:
        records = explode_hours(days).withColumn("timestamp", record_timestamp())
    return records.select(*RECORDS_SCHEMA.names, *extra)


def to_hourly_records(df: DataFrame) -> DataFrame:
    """Keep valid rows and add the hourly table's columns. The input must already be unique by `station` and `ts`."""
    return (
        filter_valid_reports(df)
        .withColumnRenamed("ts", "timestamp")
        .withColumns(calendar_columns("timestamp"))
    )


def compute_daily_stats(days: DataFrame) -> DataFrame:
    """Compute daily table rows from station days."""
    return _summarise_days(with_day_totals(days))


def compute_daily_stats_from_records(records: DataFrame) -> DataFrame:
    """Aggregate hourly table rows into daily table rows."""
    totals = F.count("*").alias("n_records"), F.sum(F.col("aqi") / SUM_SCALE).alias(
        "scaled_sum"
    )
    return _summarise_days(
        records.groupBy(*STATION_DAY).agg(F.collect_list("aqi").alias("hours"), *totals)
    )


def _summarise_days(days: DataFrame) -> DataFrame:
    statistics = {
        "avg_aqi": daily_mean(),
        "min_aqi": F.array_min("hours"),
        "max_aqi": F.array_max("hours"),
        "obs_count": F.col("n_records").cast("long"),
    }
    return days.withColumns({**calendar_columns("date"), **statistics}).select(
        *DAILY_SCHEMA.names
    )


def compute_monthly_stats(days: DataFrame) -> DataFrame:
    """Compute `n_records`, `n_days`, `n_full_days`, `scaled_sum`, mean, minimum and maximum per station and month."""
    return (
        with_day_totals(days)
        .withColumns(month_columns())
        .groupBy(*STATION_MONTH)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").cast("int").alias("n_days"),
            F.count_if(F.col("n_records") == HOURS_PER_DAY)
            .cast("int")
            .alias("n_full_days"),
            F.sum("scaled_sum").alias("scaled_sum"),
            F.min(F.array_min("hours")).alias("min_aqi"),
            F.max(F.array_max("hours")).alias("max_aqi"),
        )
        .withColumn("mean_aqi", scaled_mean(F.col("scaled_sum"), F.col("n_records")))
    )


def day_points() -> Column:
    """Return a station day's records in chronological order, as structs of `hour_no` and `aqi`."""
    points = F.transform(
        "hours",
        lambda aqi, hour: F.struct(
            hour_number("date", hour).alias("hour_no"), aqi.alias("aqi")
        ),
    )
    return F.filter(points, lambda point: point["aqi"].isNotNull())


def collect_month_points(days: DataFrame) -> DataFrame:
    """Collect the records of each station and month (at most 744) into an unordered `points` array."""
    return (
        days.withColumns({**month_columns(), "points": day_points()})
        .groupBy(*STATION_MONTH)
        .agg(F.flatten(F.collect_list("points")).alias("points"))
    )


def count_records_and_stations(days: DataFrame) -> DataFrame:
    """Return a single row with the number of records and the number of stations that have records."""
    per_station = days.groupBy("station").agg(F.sum(slot_count("hours")).alias("n"))
    return per_station.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_records"),
        F.count("*").alias("n_stations"),
    )


def with_station_attribute(
    df: DataFrame, stations: DataFrame, attribute: str
) -> DataFrame:
    """Add a string column from the station registry, such as `district`, defaulting to `unknown` where missing."""
    joined = df.join(stations.select("station", attribute), "station", "left")
    return joined.withColumn(attribute, F.coalesce(attribute, F.lit(UNKNOWN)))
