"""Per-station time series operations: gap detection, sessionization, rolling windows and smoothing.

All of them run after deduplication, so a station's window partition is bounded by the date range rather than by its
report volume. Where possible, they sort at station-day granularity and explode the hours afterwards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.arrays import scaled_mean, scaled_sum, slot_count
from airledger.functions.clock import (
    HOURS_PER_DAY,
    hour_number,
    hour_number_to_timestamp,
)
from airledger.operators.records import (
    STATION_DAY,
    day_points,
    record_timestamp,
    explode_hours,
)

HIGH_DAY_THRESHOLD = 200.0
ALERT_THRESHOLD = 300.0
ALERT_GAP_HOURS = 3


def _station_date_window() -> WindowSpec:
    return Window.partitionBy("station").orderBy("date")


def pair_consecutive_records(station_days_df: DataFrame) -> DataFrame:
    """Return each record's `hour_no` and `aqi`, with the preceding record's as `previous_hour_no` and `previous_aqi`."""
    points = F.col("points")
    previous_points = F.concat(
        F.array("carried"), F.slice(points, 1, F.size(points) - 1)
    )
    return (
        station_days_df.select(*STATION_DAY, day_points().alias("points"))
        .withColumn(
            "carried", F.lag(F.element_at(points, -1)).over(_station_date_window())
        )
        .select(
            "station",
            F.inline(F.arrays_zip(points, previous_points)).alias("point", "previous"),
        )
        .select(
            "station",
            "point.hour_no",
            "point.aqi",
            F.col("previous.hour_no").alias("previous_hour_no"),
            F.col("previous.aqi").alias("previous_aqi"),
        )
    )


def missing_hours_before() -> Column:
    """Return the number of missing hours before a `pair_consecutive_records` row, or null for a station's first row."""
    return F.col("hour_no") - F.col("previous_hour_no") - 1


def find_outages(station_days_df: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find gaps of at least `min_hours` missing hours between two records, with the AQI before and after each gap."""
    return (
        pair_consecutive_records(station_days_df)
        .where(missing_hours_before() >= min_hours)
        .select(
            "station",
            hour_number_to_timestamp(F.col("previous_hour_no") + 1).alias("gap_start"),
            hour_number_to_timestamp(F.col("hour_no") - 1).alias("gap_end"),
            missing_hours_before().alias("missing_hours"),
            F.col("previous_aqi").alias("aqi_before"),
            F.col("aqi").alias("aqi_after"),
        )
    )


def interpolate_gaps(station_days_df: DataFrame, max_hours: int = 6) -> DataFrame:
    """Return the records plus linearly interpolated values for each gap of at most `max_hours`."""
    n_filled = F.when(
        missing_hours_before() <= max_hours, missing_hours_before()
    ).otherwise(0)
    hours_back = F.col("back")
    aqi_before = F.col("previous_aqi")
    aqi_after = F.col("aqi")
    weight = hours_back / (missing_hours_before() + 1)
    interpolated = aqi_after * (1 - weight) + aqi_before * weight
    clamped = F.greatest(
        F.least(aqi_before, aqi_after),
        F.least(F.greatest(aqi_before, aqi_after), interpolated),
    )
    return (
        pair_consecutive_records(station_days_df)
        .withColumn("back", F.explode(F.sequence(F.lit(0), n_filled)))
        .select(
            "station",
            hour_number_to_timestamp(F.col("hour_no") - hours_back).alias("timestamp"),
            F.when(hours_back == 0, aqi_after).otherwise(clamped).alias("aqi"),
            (hours_back > 0).alias("is_filled"),
        )
    )


def sessionize(df: DataFrame, position: Column, max_gap: int) -> DataFrame:
    """Add the session ID `spell`: the first `position` in a station's run of rows at most `max_gap` apart."""
    station_window = Window.partitionBy("station").orderBy(position)
    is_same_session = position - F.lag(position).over(station_window) <= max_gap
    session_starts_df = df.withColumn(
        "spell", F.when(is_same_session, None).otherwise(position)
    )
    return session_starts_df.withColumn("spell", F.max("spell").over(station_window))


def find_flatlines(station_days_df: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` (two or more) consecutive hours with an identical value."""
    repeats_df = pair_consecutive_records(station_days_df).where(
        (missing_hours_before() == 0) & (F.col("aqi") == F.col("previous_aqi"))
    )
    return (
        sessionize(repeats_df, F.col("hour_no"), 1)
        .groupBy("station", "spell")
        .agg(
            hour_number_to_timestamp(F.min("previous_hour_no")).alias("run_start"),
            hour_number_to_timestamp(F.max("hour_no")).alias("run_end"),
            (F.count("*") + 1).alias("n_hours"),
            F.min("aqi").alias("aqi"),
        )
        .where(F.col("n_hours") >= min_hours)
        .drop("spell")
    )


def find_episodes(
    daily_df: DataFrame, threshold: float = HIGH_DAY_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find runs of at least `min_days` consecutive dates with a daily mean at or above `threshold`."""
    return (
        sessionize(
            daily_df.where(F.col("avg_aqi") >= threshold), F.unix_date("date"), 1
        )
        .groupBy("station", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.avg("avg_aqi").alias("mean_aqi"),
            F.max("avg_aqi").alias("peak_aqi"),
            F.min_by("date", F.struct(-F.col("avg_aqi"), "date")).alias("peak_date"),
        )
        .where(F.col("n_days") >= min_days)
        .drop("spell")
    )


def filter_high_hours(
    station_days_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return `station`, `date`, `hour_no` and `aqi` for the records at or above `threshold`."""
    high_hours_df = explode_hours(
        station_days_df.where(F.array_max("hours") >= threshold)
    ).where(F.col("aqi") >= threshold)
    return high_hours_df.select(
        *STATION_DAY, hour_number("date", F.col("hour")).alias("hour_no"), "aqi"
    )


def build_alerts(
    high_hours_df: DataFrame, max_gap_hours: int = ALERT_GAP_HOURS
) -> DataFrame:
    """Build one alert per session of `filter_high_hours` records that are at most `max_gap_hours` apart."""
    return (
        sessionize(high_hours_df, F.col("hour_no"), max_gap_hours)
        .groupBy("station", "spell")
        .agg(
            hour_number_to_timestamp(F.min("hour_no")).alias("alert_start"),
            hour_number_to_timestamp(F.max("hour_no")).alias("alert_end"),
            F.count("*").alias("n_high"),
            F.max("aqi").alias("peak_aqi"),
            hour_number_to_timestamp(
                F.min_by("hour_no", F.struct(-F.col("aqi"), "hour_no"))
            ).alias("peak_ts"),
        )
        .drop("spell")
    )


def null_hours_array() -> Column:
    """Return an all-null `hours` array, representing a day with no records."""
    return F.array_repeat(F.lit(None).cast("double"), HOURS_PER_DAY)


def previous_day_value(column: str = "hours") -> Column:
    """Return `column` from the station's previous calendar date, or null if that date has no row."""
    is_consecutive = F.datediff("date", F.lag("date").over(_station_date_window())) == 1
    return F.when(is_consecutive, F.lag(column).over(_station_date_window()))


def trailing_24_hours(two_day_column: str) -> Column:
    """Slice a two-day array to the 24 values ending at `hour` of the second day."""
    return F.slice(two_day_column, F.col("hour") + 2, HOURS_PER_DAY)


def compute_rolling_means(station_days_df: DataFrame) -> DataFrame:
    """Compute each record's rolling count and mean over the trailing 8 and 24 clock hours, and its 24-hour maximum.

    Each day's array is appended to the previous day's, so every rolling window is a fixed-length array slice.
    """
    two_day_df = station_days_df.withColumn(
        "span", F.concat(F.coalesce(previous_day_value(), null_hours_array()), "hours")
    )
    last_8h_slots = range(HOURS_PER_DAY - 8, HOURS_PER_DAY)
    return (
        explode_hours(two_day_df)
        .withColumn("trailing", trailing_24_hours("span"))
        .withColumns(
            {
                "n_8h": slot_count("trailing", last_8h_slots),
                "n_24h": slot_count("trailing"),
            }
        )
        .select(
            "station",
            record_timestamp().alias("timestamp"),
            "aqi",
            "n_8h",
            scaled_mean(scaled_sum("trailing", last_8h_slots), F.col("n_8h")).alias(
                "mean_8h"
            ),
            "n_24h",
            scaled_mean(scaled_sum("trailing"), F.col("n_24h")).alias("mean_24h"),
            F.array_max("trailing").alias("max_24h"),
        )
    )


def compute_decayed_sums(terms: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """Solve `sums[:, i] = terms[:, i] + decay[i] * sums[:, i - 1]` with a prefix scan in O(log n) vectorized steps."""
    sums = terms.copy()
    decay = decay.copy()
    stride = 1
    while stride < len(decay) and decay[stride:].any():
        sums[:, stride:] += decay[stride:] * sums[:, :-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return sums


def compute_ewma(
    station_days_df: DataFrame, half_life_hours: float = 6.0, max_gap_hours: int = 24
) -> DataFrame:
    """Compute each station's exponentially weighted moving average, resetting after gaps longer than `max_gap_hours`.

    The recurrence cannot be written as a window function that is both exact and overflow-safe. Instead, it streams
    over each sorted partition, carrying the weighted sum and the total weight from one Arrow batch to the next.
    """

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_station = None
        last_hour = 0
        last_sums = np.zeros(2)
        for batch in batches:
            station = batch["station"]
            hour_no = batch["hour_no"].to_numpy()
            aqi = batch["aqi"].to_numpy()
            is_same_station = np.append(
                station[0].as_py() == last_station, pc.equal(station[1:], station[:-1])
            )
            elapsed_hours = np.diff(hour_no, prepend=last_hour)
            is_same_session = is_same_station.astype(bool) & (
                elapsed_hours <= max_gap_hours
            )
            decay = np.where(
                is_same_session, 0.5 ** (np.abs(elapsed_hours) / half_life_hours), 0.0
            )
            terms = np.stack([aqi, np.ones(len(aqi))])
            terms[:, 0] += decay[0] * last_sums
            sums = compute_decayed_sums(terms, decay)
            last_station = station[-1].as_py()
            last_hour = hour_no[-1]
            last_sums = sums[:, -1]
            yield batch.append_column("smoothed_aqi", pa.array(sums[0] / sums[1]))

    sorted_df = explode_hours(
        station_days_df.repartition("station").sortWithinPartitions(*STATION_DAY)
    )
    return (
        sorted_df.select(
            "station", hour_number("date", F.col("hour")).alias("hour_no"), "aqi"
        )
        .mapInArrow(
            smooth_batches,
            "station string, hour_no long, aqi double, smoothed_aqi double",
        )
        .select(
            "station",
            hour_number_to_timestamp(F.col("hour_no")).alias("timestamp"),
            "aqi",
            "smoothed_aqi",
        )
    )
