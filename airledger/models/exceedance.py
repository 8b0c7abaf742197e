"""Predict the probability that the next day's mean AQI reaches the warning threshold."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.arrays import mean
from airledger.models.features import (
    clipped_log,
    calendar_features,
    measured_log,
    zero_if_null,
)
from airledger.models.linear import LinearModel, fit_logistic
from airledger.operators.records import STATION_DAY, daily_mean, with_day_totals
from airledger.operators.series import HIGH_DAY_THRESHOLD, previous_day_value
from airledger.scratch import materialize

HISTORY_DAYS = 14
EVENING_HOURS = 6
# Used unless the training data contains both classes: even odds at the threshold, and about 3:1 at 25% above it.
FALLBACK_MODEL = LinearModel(0.0, {"excess": 5.0})


def predict_exceedance_probabilities(
    days_df: DataFrame, test_from: date, threshold: float = HIGH_DAY_THRESHOLD
) -> DataFrame:
    """Train on dates before `test_from` and predict exceedance for each remaining day that has previous-day data.

    The logistic regression uses the previous day's distance from the threshold, that evening's deviation from the
    station's average evening, the mean level over the last 14 days, and calendar features.
    """
    history_window = (
        Window.partitionBy("station")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-HISTORY_DAYS, -1)
    )
    level, evening = F.col("level"), F.col("evening")
    previous_level = F.coalesce(
        previous_day_value("level"), clipped_log(previous_day_value("avg_aqi"))
    )
    features = {
        "excess": previous_level - math.log(threshold),
        "evening_turn": zero_if_null(
            previous_day_value("evening") - F.avg(evening).over(history_window)
        ),
        "way_to_usual": zero_if_null(
            F.avg(level).over(history_window) - previous_level
        ),
        **calendar_features(),
    }
    examples_df = materialize(
        with_day_totals(days_df)
        .withColumns(
            {"avg_aqi": daily_mean(), "logs": F.transform("hours", measured_log)}
        )
        .withColumn("level", mean(F.array_compact("logs")))
        .withColumn(
            "evening",
            mean(F.array_compact(F.slice("logs", -EVENING_HOURS, EVENING_HOURS)))
            - level,
        )
        .select(
            *STATION_DAY,
            (F.col("avg_aqi") >= threshold).alias("is_high"),
            (previous_day_value("avg_aqi") >= threshold).alias("was_high"),
            *[value.alias(name) for name, value in features.items()],
        )
        .where(F.col("was_high").isNotNull())
    )
    model = (
        fit_logistic(
            examples_df.where(F.col("date") < test_from), list(features), "is_high"
        )
        or FALLBACK_MODEL
    )
    test_df = examples_df.where(F.col("date") >= test_from)
    return test_df.select(
        *STATION_DAY, "is_high", "was_high", model.probability().alias("probability")
    )
