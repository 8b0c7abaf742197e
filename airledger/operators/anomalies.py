"""Anomaly detection for faulty instruments and feeds: outliers, duplicate days and persistent level shifts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.arrays import eval_once, median
from airledger.functions.clock import hour_number_to_timestamp, month_columns
from airledger.operators.quantiles import compute_mean_and_median
from airledger.operators.records import (
    STATION_DAY,
    STATION_MONTH,
    collect_month_points,
    non_null_hours,
    filter_varying_days,
)
from airledger.operators.skew import lookup_join
from airledger.scratch import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_SCALE_FACTOR = 0.6745
# Relative tolerance within which two floating-point results are treated as equal.
TIE_TOLERANCE = 1e-12


def detect_outliers(days: DataFrame, max_score: float = 3.5) -> DataFrame:
    """Return the records whose absolute modified z-score within their station and month exceeds `max_score`."""
    values = F.col("points.aqi")

    def build_month_stats(median_aqi: Column) -> Column:
        mad = median(F.transform(values, lambda aqi: F.abs(aqi - median_aqi)))
        return F.struct(median_aqi.alias("median_aqi"), mad.alias("mad"))

    def select_outliers(month_stats: Column) -> Column:
        def modified_z_score(point: Column) -> Column:
            return F.try_divide(
                MAD_SCALE_FACTOR * (point["aqi"] - month_stats["median_aqi"]),
                month_stats["mad"],
            )

        return F.transform(
            F.filter(
                "points", lambda point: F.abs(modified_z_score(point)) > max_score
            ),
            lambda point: F.struct(
                hour_number_to_timestamp(point["hour_no"]).alias("timestamp"),
                point["aqi"].alias("aqi"),
                month_stats["median_aqi"].alias("median_aqi"),
                month_stats["mad"].alias("mad"),
                modified_z_score(point).alias("score"),
            ),
        )

    return collect_month_points(days).select(
        "station",
        F.inline(
            eval_once(eval_once(median(values), build_month_stats), select_outliers)
        ),
    )


def sigma_clip(values: np.ndarray, n_sigmas: float) -> dict:
    """Drop values beyond `n_sigmas` standard deviations until convergence and return statistics for the rest."""
    # Dividing by a power of two is exact, and prevents overflow when large values are squared.
    inliers, n_rounds = np.sort(values), 0
    while inliers[0] < inliers[-1]:
        scale = np.ldexp(1.0, np.frexp(max(-inliers[0], inliers[-1]))[1] - 1)
        scaled = inliers / scale
        mean, sd = scaled.mean(), scaled.std(ddof=1)
        inlier_mask = np.abs(scaled - mean) <= n_sigmas * sd * (1 + TIE_TOLERANCE)
        if inlier_mask.all():
            return {
                "n_kept": len(inliers),
                "n_rounds": n_rounds,
                "mean_aqi": mean * scale,
                "sd_aqi": sd * scale,
            }
        inliers = inliers[inlier_mask]
        n_rounds = n_rounds + 1
    return {
        "n_kept": len(inliers),
        "n_rounds": n_rounds,
        "mean_aqi": inliers[0],
        "sd_aqi": 0.0 if len(inliers) > 1 else None,
    }


def compute_clipped_baselines(days: DataFrame, n_sigmas: float = 3.0) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each station-month (at most 744 records)."""
    result_type = pa.struct(
        {
            "n_kept": pa.int64(),
            "n_rounds": pa.int32(),
            "mean_aqi": pa.float64(),
            "sd_aqi": pa.float64(),
        }
    )

    @F.arrow_udf("n_kept long, n_rounds int, mean_aqi double, sd_aqi double")
    def sigma_clip_udf(months: pa.Array) -> pa.Array:
        return pa.array(
            [sigma_clip(month.values.to_numpy(), n_sigmas) for month in months],
            result_type,
        )

    return (
        days.withColumns({**month_columns(), "values": non_null_hours()})
        .groupBy(*STATION_MONTH)
        .agg(F.flatten(F.collect_list("values")).alias("values"))
        .select(
            *STATION_MONTH,
            F.size("values").cast("long").alias("n_records"),
            sigma_clip_udf("values").alias("clipped"),
        )
        .select(*STATION_MONTH, "n_records", "clipped.*")
    )


def find_duplicate_days(days: DataFrame) -> DataFrame:
    """Return the complete, non-constant days whose 24 values also occur on another date or at another station."""
    # Adding zero normalises -0.0 to 0.0. The digest then identifies the 24 values exactly, at a sixth of their size.
    values_json = F.to_json(F.transform("hours", lambda aqi: aqi + 0.0))
    digests = materialize(
        filter_varying_days(days).select(
            *STATION_DAY, F.unhex(F.sha2(values_json, 256)).alias("digest")
        )
    )
    duplicate_groups = (
        digests.groupBy("digest", "station")
        .agg(F.min("date").alias("date"), F.count("*").alias("n_days"))
        .groupBy("digest")
        .agg(
            F.min(F.struct("date", "station")).alias("first"),
            F.sum("n_days").alias("n_copies"),
            F.count("*").alias("n_stations"),
        )
        .where(F.col("n_copies") > 1)
    )
    return lookup_join(digests, duplicate_groups, ["digest"]).select(
        *STATION_DAY,
        F.col("first.station").alias("first_station"),
        F.col("first.date").alias("first_date"),
        "n_copies",
        "n_stations",
    )


def level_shifts(daily: DataFrame, min_days: int = 14) -> DataFrame:
    """Find the best single change point in each station's ratio to the network's daily median.

    Minimising the squared error is equivalent to maximising the variance between the two segment means, which running
    sums give for all candidate splits in one pass.
    """
    daily = materialize(daily.select(*STATION_DAY, "avg_aqi"))
    medians = (
        compute_mean_and_median(daily, ["date"], "avg_aqi")
        .where(F.col("median") > 0)
        .select("date", "median")
    )
    ratios = lookup_join(daily, medians, ["date"]).withColumn(
        "ratio", F.col("avg_aqi") / F.col("median")
    )

    station_window = Window.partitionBy("station").orderBy("date")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Subtract the first ratio before summing, so that a constant series gives exact zeros and ties are preserved.
    offset = F.col("ratio") - F.col("origin")
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    mean_before = F.col("sum_before") / n_before
    mean_after = (F.col("sum_all") - F.col("sum_before")) / n_after
    candidate_splits = (
        ratios.withColumn("origin", F.first("ratio").over(full_window))
        .withColumns(
            {
                "n_before": F.count("*").over(preceding_window),
                "n_after": F.count("*").over(full_window)
                - F.count("*").over(preceding_window),
                "sum_before": F.sum(offset).over(preceding_window),
                "sum_all": F.sum(offset).over(full_window),
            }
        )
        .where((n_before >= min_days) & (n_after >= min_days))
        .withColumn(
            "contrast", F.sqrt(n_before * n_after) * F.abs(mean_after - mean_before)
        )
        .withColumn("best", F.max("contrast").over(full_window))
    )
    split = F.struct(
        F.col("date").alias("shift_date"),
        n_before,
        n_after,
        (F.col("origin") + mean_before).alias("ratio_before"),
        (F.col("origin") + mean_after).alias("ratio_after"),
    )
    return (
        candidate_splits.where(F.col("contrast") >= F.col("best") * (1 - TIE_TOLERANCE))
        .groupBy("station")
        .agg(F.min_by(split, "date").alias("split"))
        .select("station", "split.*")
    )
