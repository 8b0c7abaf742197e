"""Anomaly scores and reasons for each station day, used to prioritise instrument inspections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.arrays import mean, hourly_array
from airledger.functions.clock import HOURS_PER_DAY
from airledger.models.features import measured_log, zero_if_null
from airledger.operators.records import (
    STATION_DAY,
    non_null_hours,
    with_station_attribute,
)
from airledger.operators.skew import lookup_join
from airledger.scratch import materialize

# Standard deviation floor for each anomaly signal, so that a rarely seen signal does not dominate the score.
MIN_STDDEV_BY_SIGNAL = {
    "level": 0.02,
    "shape": 0.01,
    "spike": 0.02,
    "stuck": 0.04,
    "error_codes": 0.01,
}
# Values more than this many standard deviations above the mean are excluded when the baseline is refitted.
TRIM_SIGMAS = 3.0
# A station's seasonal baseline for a date is its mean level over this many days on either side.
SEASONAL_WINDOW_DAYS = 15


def _compute_anomaly_signals(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each day's anomaly signals against its district on that date and its site type's hourly profile."""
    log_values = F.col("logs")
    station_level = F.col("own_level")
    enriched = with_station_attribute(
        with_station_attribute(days, stations, "district"), stations, "site_type"
    )

    # The level signal is a station's deviation from its baseline, minus the mean deviation of its district peers.
    deviation = F.col("departure")
    seasonal_window = (
        Window.partitionBy("station")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-SEASONAL_WINDOW_DAYS, SEASONAL_WINDOW_DAYS)
    )
    deviations = materialize(
        enriched.withColumn("logs", F.transform("hours", measured_log))
        .withColumn("own_level", mean(F.array_compact(log_values)))
        .withColumn(
            "departure", station_level - F.avg(station_level).over(seasonal_window)
        )
    )
    hourly_profiles = deviations.groupBy("site_type").agg(
        hourly_array("avg(get(logs, {hour}) - own_level)").alias("usual_shape")
    )
    district_totals = deviations.groupBy("district", "date").agg(
        F.sum(deviation).alias("sum"), F.count(deviation).alias("n")
    )
    peer_deviation = F.try_divide(F.col("sum") - deviation, F.col("n") - 1)

    residuals = F.array_compact(
        F.zip_with(
            log_values,
            "usual_shape",
            lambda actual, expected: F.abs(actual - station_level - expected),
        )
    )
    repeat_flags = F.zip_with(
        F.slice("hours", 2, HOURS_PER_DAY),
        "hours",
        lambda aqi, previous_aqi: (aqi == previous_aqi).cast("int"),
    )
    n_records = F.size(non_null_hours())
    return (
        lookup_join(
            lookup_join(deviations, district_totals, ["district", "date"]),
            hourly_profiles,
            ["site_type"],
        )
        .withColumn("misfits", residuals)
        .select(
            *STATION_DAY,
            "site_type",
            n_records.alias("n_records"),
            F.abs(deviation - zero_if_null(peer_deviation)).alias("level"),
            mean(F.col("misfits")).alias("shape"),
            F.array_max("misfits").alias("spike"),
            (
                F.size(F.filter(repeat_flags, lambda flag: flag == 1)) / HOURS_PER_DAY
            ).alias("stuck"),
            ((n_records - F.size(F.array_compact(log_values))) / HOURS_PER_DAY).alias(
                "error_codes"
            ),
        )
    )


def _z_score(signal: str) -> Column:
    return (F.col(signal) - F.col(f"{signal}_mean")) / F.greatest(
        f"{signal}_sd", F.lit(MIN_STDDEV_BY_SIGNAL[signal])
    )


def _with_site_type_stats(
    signals: DataFrame, sample: DataFrame, signal_exprs: dict[str, Column]
) -> DataFrame:
    means = [
        F.avg(value).alias(f"{signal}_mean") for signal, value in signal_exprs.items()
    ]
    stddevs = [
        F.stddev_pop(value).alias(f"{signal}_sd")
        for signal, value in signal_exprs.items()
    ]
    return lookup_join(
        signals, sample.groupBy("site_type").agg(*means, *stddevs), ["site_type"]
    )


def score_unusual_days(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Score every station day on five anomaly signals, each a non-negative z-score against its site type's baseline.

    `score` is their Euclidean norm and `reason` names the largest. The baseline is fitted twice, the second time
    without outliers, so that faults do not bias it. Under 2% of fault-free days reach a score of 4.
    """
    signals = materialize(_compute_anomaly_signals(days, stations))
    first_pass = _with_site_type_stats(
        signals, signals, {signal: F.col(signal) for signal in MIN_STDDEV_BY_SIGNAL}
    )
    trimmed_signals = {
        signal: F.when(_z_score(signal) <= TRIM_SIGMAS, F.col(signal))
        for signal in MIN_STDDEV_BY_SIGNAL
    }
    z_scores = {
        f"{signal}_z": F.round(F.greatest(_z_score(signal), F.lit(0.0)), 3)
        for signal in MIN_STDDEV_BY_SIGNAL
    }
    top_signal = F.greatest(
        *[
            F.struct(F.col(f"{signal}_z").alias("z"), F.lit(signal).alias("sign"))
            for signal in MIN_STDDEV_BY_SIGNAL
        ]
    )
    return (
        _with_site_type_stats(signals, first_pass, trimmed_signals)
        .withColumns(z_scores)
        .select(
            *STATION_DAY,
            "n_records",
            F.sqrt(sum(F.col(name) * F.col(name) for name in z_scores)).alias("score"),
            F.when(top_signal["z"] > 0, top_signal["sign"])
            .otherwise("none")
            .alias("reason"),
            *z_scores,
        )
    )
