"""Flag error codes, stuck values and spikes, and compute daily statistics from the remaining records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.clock import HOURS_PER_DAY, calendar_columns
from airledger.functions.numbers import rounded_mean
from airledger.operators.records import STATION_DAY, record_timestamp, explode_hours
from airledger.operators.series import null_hours_array

QUALITY_FLAGS = ("range", "stuck", "spike", "ok")
MAX_VALID_AQI = 500
MIN_STUCK_HOURS = 6
SPIKE_FACTOR = 2
MIN_OK_HOURS = 18


def flag_records(days: DataFrame) -> DataFrame:
    """Return each record, unchanged, with the first quality `flag` that applies.

    `range`: at most 0 or above 500. `stuck`: part of a run of six or more equal hourly values. `spike`: more than twice
    both adjacent hours, which must exist and be in range. Otherwise `ok`. Runs cross midnight and end at a missing hour.
    """
    station_window = Window.partitionBy("station").orderBy("date")

    def adjacent_day_hours(offset: int) -> Column:
        is_adjacent = F.lead("date", offset).over(station_window) == F.date_add(
            "date", offset
        )
        return F.coalesce(
            F.when(is_adjacent, F.lead("hours", offset).over(station_window)),
            null_hours_array(),
        )

    def aqi_at(offset: int) -> Column:
        return F.get("span", F.col("hour") + HOURS_PER_DAY + offset)

    def in_range(aqi: Column) -> Column:
        return (aqi > 0) & (aqi <= MAX_VALID_AQI)

    def count_equal_hours(direction: int) -> Column:
        run_lengths = [
            F.when(~aqi_at(direction * (n + 1)).eqNullSafe(aqi), n)
            for n in range(MIN_STUCK_HOURS - 1)
        ]
        return F.coalesce(*run_lengths, F.lit(MIN_STUCK_HOURS - 1))

    aqi = F.col("aqi")
    spike_conditions = [
        in_range(aqi_at(offset)) & (aqi > SPIKE_FACTOR * aqi_at(offset))
        for offset in (-1, 1)
    ]
    flag = (
        F.when(~in_range(aqi), "range")
        .when(
            count_equal_hours(-1) + 1 + count_equal_hours(1) >= MIN_STUCK_HOURS, "stuck"
        )
        .when(spike_conditions[0] & spike_conditions[1], "spike")
        .otherwise("ok")
    )
    three_day_hours = F.concat(adjacent_day_hours(-1), "hours", adjacent_day_hours(1))
    padded_days = days.withColumns(
        {"span": three_day_hours, **calendar_columns("date")}
    )
    return (
        explode_hours(padded_days)
        .withColumns({"timestamp": record_timestamp(), "flag": flag})
        .drop("span", "hour")
    )


def compute_screened_daily_stats(records: DataFrame) -> DataFrame:
    """Count each flag per station and date, with the mean, min and max of `ok` records if there are at least 18."""
    ok_aqi = F.when(F.col("flag") == "ok", F.col("aqi"))
    flag_counts = [
        F.count_if(F.col("flag") == flag).alias(f"n_{flag}") for flag in QUALITY_FLAGS
    ]
    values = F.collect_list(ok_aqi).alias("values")
    mean = F.avg(ok_aqi).alias("mean")
    days = records.groupBy(*STATION_DAY).agg(*flag_counts, values, mean)
    statistics = {
        "avg_aqi": rounded_mean(F.col("values"), F.col("mean")),
        "min_aqi": F.array_min("values"),
        "max_aqi": F.array_max("values"),
    }
    has_enough_hours = F.col("n_ok") >= MIN_OK_HOURS
    return days.withColumns(
        {name: F.when(has_enough_hours, value) for name, value in statistics.items()}
    ).drop("values", "mean")
