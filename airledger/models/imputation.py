"""Impute outages of up to three days, with held-out days for measuring the imputation error."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.arrays import eval_once, carry_forward, mean, hourly_array
from airledger.functions.clock import HOURS_PER_DAY, hour_number_to_date, hour_number
from airledger.models.features import (
    TYPICAL_LOG,
    clipped_exp,
    measured_log,
    zero_if_null,
    rolling_totals_by_hour,
)
from airledger.models.linear import LinearModel, fit_linear
from airledger.operators.records import STATION_DAY, record_timestamp, station_days
from airledger.operators.series import (
    missing_hours_before,
    null_hours_array,
    pair_consecutive_records,
)
from airledger.operators.skew import lookup_join
from airledger.scratch import materialize

# About one in this many station days is held out, selected by the day's minimum reading ID.
HOLDOUT_MODULUS = 10
SHORTEST_GAP_HOURS, LONGEST_GAP_HOURS = 7, 72
BASELINE_WINDOW_DAYS = 7
# Exponential decay time constants for the residual at a gap boundary; the model weights a fast and a slow decay.
DECAY_HOURS = (4, 36)
FALLBACK_MODEL = LinearModel(0.0, {})


def _prepare_imputation_days(readings_df: DataFrame) -> DataFrame:
    """Build station days with observed values (`hours`), held-out values (`hidden`) and long-gap hours (`gap_hours`)."""
    is_holdout = (F.min("reading_id") % HOLDOUT_MODULUS == 0).alias("hide")
    days_df = materialize(station_days(readings_df, extra=[is_holdout]))
    missing_hour_no = F.col("missing")
    gap_days_df = (
        pair_consecutive_records(days_df)
        .where(missing_hours_before().between(SHORTEST_GAP_HOURS, LONGEST_GAP_HOURS))
        .select(
            "station",
            F.explode(
                F.sequence(F.col("previous_hour_no") + 1, F.col("hour_no") - 1)
            ).alias("missing"),
        )
        .groupBy("station", hour_number_to_date(missing_hour_no).alias("date"))
        .agg(
            F.collect_list(
                F.pmod(missing_hour_no, F.lit(HOURS_PER_DAY)).cast("int")
            ).alias("gap_hours")
        )
    )
    return days_df.join(gap_days_df, list(STATION_DAY), "full").select(
        *STATION_DAY,
        F.coalesce(F.when(~F.col("hide"), F.col("hours")), null_hours_array()).alias(
            "hours"
        ),
        F.when(F.col("hide"), F.col("hours")).alias("hidden"),
        "gap_hours",
    )


def _with_baseline_residuals(days_df: DataFrame) -> DataFrame:
    """Add the baseline (`usual`), each hour's mean log AQI on surrounding days, and the residuals (`departures`)."""

    def leave_one_out_mean(hour_stats: Column) -> Column:
        log_aqi = hour_stats["logs"]
        return F.try_divide(
            hour_stats["sums"] - zero_if_null(log_aqi),
            hour_stats["counts"] - log_aqi.isNotNull().cast("int"),
        )

    return (
        days_df.withColumns(
            {"day_no": F.unix_date("date"), "logs": F.transform("hours", measured_log)}
        )
        .withColumns(
            rolling_totals_by_hour("logs", -BASELINE_WINDOW_DAYS, BASELINE_WINDOW_DAYS)
        )
        .withColumn(
            "usual",
            F.transform(F.arrays_zip("logs", "sums", "counts"), leave_one_out_mean),
        )
        .withColumn(
            "departures",
            F.zip_with("logs", "usual", lambda log_aqi, baseline: log_aqi - baseline),
        )
        .drop("day_no", "logs", "sums", "counts")
    )


def _with_context_features(days_df: DataFrame) -> DataFrame:
    """Add the other stations' mean residual for each hour, and the nearest observations on earlier and later dates."""
    network_totals_df = days_df.groupBy("date").agg(
        hourly_array("sum(get(departures, {hour}))").alias("sums"),
        hourly_array("count(get(departures, {hour}))").alias("counts"),
    )

    def other_stations_mean(residual: Column, hour: Column) -> Column:
        # The denominator is the number of other stations plus one, which shrinks small-sample means towards zero.
        return zero_if_null(F.col("sums")[hour] - zero_if_null(residual)) / (
            F.col("counts")[hour] + residual.isNull().cast("int")
        )

    def to_observation(aqi: Column, hour: Column) -> Column:
        station_residual = zero_if_null(
            F.col("departures")[hour] - F.col("network")[hour]
        )
        fields = (
            hour_number("date", hour).alias("hour_no"),
            aqi.alias("aqi"),
            station_residual.alias("departure"),
        )
        return F.when(aqi.isNotNull(), F.struct(*fields))

    def last_non_null(col_name: str, sort_order: Column) -> Column:
        preceding_window = (
            Window.partitionBy("station")
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(col_name, ignorenulls=True).over(preceding_window)

    return (
        lookup_join(days_df, network_totals_df, ["date"])
        .withColumn("network", F.transform("departures", other_stations_mean))
        .withColumn("points", F.transform("hours", to_observation))
        .withColumn("seen", F.array_compact("points"))
        .withColumns(
            {"first": F.get("seen", 0), "last": F.try_element_at("seen", F.lit(-1))}
        )
        # Only days with a gap need their own observations downstream.
        .withColumn("points", F.when(F.col("gap_hours").isNotNull(), F.col("points")))
        .withColumns(
            {
                "before": last_non_null("last", F.asc("date")),
                "after": last_non_null("first", F.desc("date")),
            }
        )
        .drop("sums", "counts", "hours", "seen", "first", "last")
    )


def _build_features() -> dict[str, Column]:
    hour_no = hour_number("date", F.col("hour"))
    features = {"elsewhere": F.col("network")[F.col("hour")]}
    for side in ("before", "after"):
        distance = F.abs(F.col(side)["hour_no"] - hour_no)
        for decay_hours in DECAY_HOURS:
            features[f"{side}_{decay_hours}h"] = zero_if_null(
                F.col(side)["departure"] * F.exp(-distance / decay_hours)
            )
    return features


def impute_gaps(readings_df: DataFrame) -> DataFrame:
    """Impute every hour in the long gaps and every reading on the held-out days.

    Each estimate starts from a baseline: the station's mean for that hour on nearby days. It is then adjusted by the
    other stations' residuals and by this station's residuals at the gap boundaries. The weights are fitted by
    predicting each observed day from the surrounding days.
    """
    days_df = materialize(
        _with_context_features(
            materialize(_with_baseline_residuals(_prepare_imputation_days(readings_df)))
        )
    )
    features = _build_features()
    train_df = days_df.select(
        "*", F.posexplode("departures").alias("hour", "departure")
    ).dropna(subset="departure")
    model = (
        fit_linear(train_df.withColumns(features), list(features), "departure")
        or FALLBACK_MODEL
    )

    # A real gap can start or end mid-day, so also search that day's observations for its boundaries.
    hour = F.col("hour")
    observations = F.col("points")
    forward_filled = carry_forward(observations)
    backward_filled = F.reverse(eval_once(F.reverse(observations), carry_forward))
    actual = F.col("hidden")[hour]
    to_impute_df = (
        days_df.where(F.col("hidden").isNotNull() | F.col("gap_hours").isNotNull())
        .withColumns(
            {
                "forwards": forward_filled,
                "backwards": backward_filled,
                "usual_level": mean(F.array_compact("usual")),
            }
        )
        .select("*", F.posexplode("usual").alias("hour", "usual_log"))
        .where(actual.isNotNull() | F.array_contains("gap_hours", hour))
        .withColumn("before", F.coalesce(F.get("forwards", hour), "before"))
        .withColumn("after", F.coalesce(F.get("backwards", hour), "after"))
        .withColumns(features)
    )
    boundary_logs = [measured_log(F.col(side)["aqi"]) for side in ("before", "after")]
    baseline = F.coalesce(
        "usual_log", "usual_level", *boundary_logs, F.lit(TYPICAL_LOG)
    )
    return to_impute_df.select(
        "station",
        record_timestamp().alias("timestamp"),
        actual.isNotNull().alias("held_out"),
        actual.alias("actual_aqi"),
        F.col("before.aqi").alias("carried_aqi"),
        clipped_exp(baseline + model.score()).alias("estimated_aqi"),
    )
