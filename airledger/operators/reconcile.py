"""Reconcile records against an earlier snapshot, the station registry, the daily table or the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import hour_number_to_timestamp, month_columns
from airledger.functions.text import ascii_lower
from airledger.operators.records import (
    STATION_DAY,
    STATION_MONTH,
    compute_daily_stats_from_records,
    day_points,
    build_hourly_records,
    collect_month_points,
)

DAILY_STATISTICS = ("avg_aqi", "min_aqi", "max_aqi", "obs_count")


def diff_snapshots(old_records: DataFrame, new_days: DataFrame) -> DataFrame:
    """Count the records a rebuild would add, remove, change and leave unchanged, per station and month."""
    join_keys = ["station", "timestamp"]
    old, new = F.col("old"), F.col("new")
    return (
        old_records.select(*join_keys, F.col("aqi").alias("old"))
        .join(
            build_hourly_records(new_days).select(
                *join_keys, F.col("aqi").alias("new")
            ),
            join_keys,
            "full",
        )
        .withColumns(month_columns("timestamp"))
        .groupBy(*STATION_MONTH)
        .agg(
            F.count_if(old.isNull()).alias("n_added"),
            F.count_if(new.isNull()).alias("n_removed"),
            F.count_if(old != new).alias("n_changed"),
            F.count_if(old == new).alias("n_same"),
            F.max(F.when(old != new, F.abs(new - old))).alias("max_abs_change"),
        )
    )


def _pack_daily_stats(daily: DataFrame, name: str) -> DataFrame:
    return daily.select(*STATION_DAY, F.struct(*DAILY_STATISTICS).alias(name))


def with_daily_status(daily: DataFrame, previous_daily: DataFrame) -> DataFrame:
    """Mark each row of a daily table as `new`, `changed` or `same`, relative to an earlier snapshot of that table."""
    before = F.col("before")
    status = (
        F.when(before.isNull(), "new")
        .when(before == F.struct(*DAILY_STATISTICS), "same")
        .otherwise("changed")
    )
    return daily.join(
        _pack_daily_stats(previous_daily, "before"), list(STATION_DAY), "left"
    ).select(*daily.columns, status.alias("status"))


def reconcile_daily_table(records: DataFrame, daily: DataFrame) -> DataFrame:
    """Count the matching and mismatching station-dates between the daily and hourly tables, per month.

    The tables are written sequentially, so an interrupted run or a merge into only one can leave them inconsistent.
    """
    expected = F.col("expected")
    published = F.col("published")
    return (
        _pack_daily_stats(compute_daily_stats_from_records(records), "expected")
        .join(_pack_daily_stats(daily, "published"), list(STATION_DAY), "full")
        .withColumns(month_columns())
        .groupBy("year", "month")
        .agg(
            F.count_if(expected == published).alias("n_agreeing"),
            F.count_if(expected != published).alias("n_differing"),
            F.count_if(published.isNull()).alias("n_missing_daily"),
            F.count_if(expected.isNull()).alias("n_without_records"),
        )
    )


def compute_daily_repairs(records: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the station-dates that must change for the daily table to match the hourly table.

    Each row has `old` and `new` statistics and an `action`: `inserted` (`old` is null), `deleted` (`new` is null) or
    `updated`. Statistics are compared by exact numeric equality: 0 equals -0, and NaN equals no number.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
    )
    expected = _pack_daily_stats(compute_daily_stats_from_records(records), "new")
    joined = _pack_daily_stats(daily, "old").join(expected, list(STATION_DAY), "full")
    return joined.withColumns({"action": action, **month_columns()}).where(
        F.col("action").isNotNull()
    )


def check_station_registry(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Classify each station as `active`, `silent` (listed, no records) or `unlisted`, with its likely listed name."""
    hour_numbers = F.col("points.hour_no")
    station_activity = (
        days.select("station", day_points().alias("points"))
        .groupBy("station")
        .agg(
            F.sum(F.size("points")).alias("n_records"),
            hour_number_to_timestamp(F.min(F.array_min(hour_numbers))).alias(
                "first_ts"
            ),
            hour_number_to_timestamp(F.max(F.array_max(hour_numbers))).alias("last_ts"),
        )
    )
    normalized_name = ascii_lower(F.trim("station"))
    canonical_names = stations.groupBy(normalized_name.alias("spelling")).agg(
        F.min("station").alias("likely_station")
    )
    is_listed = F.col("listed").isNotNull()
    status = (
        F.when(~is_listed, "unlisted")
        .when(F.col("n_records").isNull(), "silent")
        .otherwise("active")
    )
    return (
        station_activity.join(
            stations.select("station", F.lit(True).alias("listed")), "station", "full"
        )
        .withColumn("spelling", normalized_name)
        .join(canonical_names, "spelling", "left")
        .select(
            "station",
            status.alias("status"),
            F.coalesce("n_records", F.lit(0)).alias("n_records"),
            "first_ts",
            "last_ts",
            F.when(~is_listed, F.col("likely_station")).alias("likely_station"),
        )
    )


def draw_audit_sample(days: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Sample `size` records per station and month. Selection is hash-based, so the sample is deterministic."""

    def with_hash_key(point: Column) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), "station", point["hour_no"]).alias("lot"),
            point.alias("point"),
        )

    sampled_points = F.slice(
        F.sort_array(F.transform("points", with_hash_key)), 1, size
    )["point"]
    return (
        collect_month_points(days)
        .select(
            *STATION_MONTH,
            F.size("points").cast("long").alias("n_records"),
            F.posexplode(F.sort_array(sampled_points)).alias("index", "point"),
        )
        .select(
            *STATION_MONTH,
            (F.col("index") + 1).alias("draw_no"),
            hour_number_to_timestamp(F.col("point.hour_no")).alias("timestamp"),
            "point.aqi",
            "n_records",
        )
    )
