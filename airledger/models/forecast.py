"""Forecast each station's hourly AQI 24 hours ahead."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.arrays import slot_count, slot_sum
from airledger.functions.clock import HOURS_PER_DAY
from airledger.models.features import (
    clipped_exp,
    clipped_log,
    calendar_features,
    measured_log,
    zero_if_null,
    rolling_totals_by_hour,
)
from airledger.models.linear import fit_linear
from airledger.operators.records import STATION_DAY, record_timestamp, explode_hours
from airledger.operators.series import (
    previous_day_value,
    null_hours_array,
    trailing_24_hours,
)
from airledger.scratch import materialize

HISTORY_DAYS = 14


def _with_lag_features(days_df: DataFrame) -> DataFrame:
    """Add lag and rolling features from earlier days, dropping days without previous-day data."""
    start_offset, end_offset = -HISTORY_DAYS - 1, -2
    history_window = (
        Window.partitionBy("station")
        .orderBy("day_no")
        .rangeBetween(start_offset, end_offset)
    )
    level = F.col("level")
    return (
        days_df.withColumns(
            {"day_no": F.unix_date("date"), "logs": F.transform("hours", measured_log)}
        )
        .withColumn("level", F.try_divide(slot_sum("logs"), slot_count("logs")))
        .withColumn("shape", F.transform("logs", lambda value: value - level))
        .withColumns(
            {
                "eve": previous_day_value(),
                "eve_logs": previous_day_value("logs"),
                **rolling_totals_by_hour("shape", start_offset, end_offset),
            }
        )
        .select(
            *STATION_DAY,
            "hours",
            "eve",
            F.concat(
                F.coalesce(previous_day_value("eve_logs"), null_hours_array()),
                "eve_logs",
            ).alias("span"),
            F.avg(level).over(history_window).alias("usual_level"),
            F.zip_with(
                "sums",
                "counts",
                lambda total, count: zero_if_null(F.try_divide(total, count)),
            ).alias("usual_shape"),
        )
        .where(F.col("eve").isNotNull())
    )


def _build_features() -> dict[str, Column]:
    """Build features relative to `baseline`, the mean of the last 24 hours available at forecast time (`known`)."""
    baseline = F.col("baseline")

    def lagged_residual(lag: int) -> Column:
        """Return a known hour's deviation from the baseline after removing the station's average daily profile."""
        profile_offset = F.get(
            "usual_shape", F.pmod(F.col("hour") - lag, F.lit(HOURS_PER_DAY))
        )
        return zero_if_null(
            F.get("known", HOURS_PER_DAY - 1 - lag) - baseline - profile_offset
        )

    return {
        "shape": F.get("usual_shape", F.col("hour")),
        "way_to_usual": zero_if_null(F.col("usual_level") - baseline),
        "last_hour": lagged_residual(0),
        "hours_before": (lagged_residual(1) + lagged_residual(2) + lagged_residual(3))
        / 3,
    }


def forecast_hours(days_df: DataFrame, test_from: date) -> DataFrame:
    """Train on dates before `test_from` and forecast each remaining record whose station has one 24 hours earlier.

    The model adjusts the mean of the last 24 known hours using the station's average daily profile, its 14-day mean
    level, its most recent hours and calendar features. Without training data, it falls back to the naive forecast:
    the value 24 hours earlier.
    """
    naive_forecast = F.get("eve", F.col("hour"))
    actual_log = measured_log(F.col("aqi"))
    recent_mean = F.try_divide(slot_sum("known"), slot_count("known"))
    calendar_cols = calendar_features()
    features = _build_features()
    examples_df = (
        explode_hours(
            materialize(_with_lag_features(days_df)).withColumns(calendar_cols)
        )
        .where(naive_forecast.isNotNull())
        .withColumn("known", trailing_24_hours("span"))
        .withColumn(
            "baseline",
            F.coalesce(recent_mean, F.col("usual_level"), clipped_log(naive_forecast)),
        )
        .withColumns({**features, "change": actual_log - F.col("baseline")})
    )
    train_df = examples_df.where((F.col("date") < test_from) & actual_log.isNotNull())
    model = fit_linear(train_df, [*features, *calendar_cols], "change")
    forecast = (
        clipped_exp(F.col("baseline") + model.score()) if model else naive_forecast
    )
    return examples_df.where(F.col("date") >= test_from).select(
        "station",
        record_timestamp().alias("timestamp"),
        F.col("aqi").alias("actual_aqi"),
        naive_forecast.alias("naive_aqi"),
        forecast.alias("forecast_aqi"),
    )
