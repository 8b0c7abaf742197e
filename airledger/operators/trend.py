"""Seasonally adjusted, outlier-robust annual trends, using the seasonal Theil-Sen estimator.

The estimate is the median slope over all pairs of days in the same calendar month of different years. The pairs are
never materialized. Sorting gives the number of pairs with a slope at or below a given value, and a binary search on
that count finds the exact median.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_non_increasing_pairs(
    months: np.ndarray, years: np.ndarray, values: np.ndarray
) -> int:
    """Count the pairs from the same month of different years whose later value does not exceed the earlier one.

    Two distinct years have exactly one highest differing bit, so comparing the two halves at each bit counts every
    pair once.
    """
    ranks = np.unique(values, return_inverse=True)[1]
    n_years, n_pairs = int(years.max()) + 1, 0
    for bit in range(int(years.max()).bit_length()):
        group_offsets = (months * n_years + (years >> (bit + 1))) * len(values)
        is_later = (years >> bit) & 1 == 1
        earlier_keys = np.sort((group_offsets + ranks)[~is_later])
        group_ends = np.searchsorted(
            earlier_keys, group_offsets[is_later] + len(values)
        )
        n_pairs += int(
            (
                group_ends
                - np.searchsorted(earlier_keys, (group_offsets + ranks)[is_later])
            ).sum()
        )
    return n_pairs


def compute_seasonal_slope(
    months: np.ndarray, years: np.ndarray, daily_means: np.ndarray
) -> dict | None:
    """Compute the pair counts and lower median slope of one station's daily means, which have two decimal places."""
    years = years - years.min()
    n_pairs = count_non_increasing_pairs(months, years, np.zeros(len(years)))
    if n_pairs == 0:
        return None
    # Slopes, in hundredths, are fractions with denominators up to `year_span`, so this scale keeps them distinct.
    year_span = int(years.max())
    scale = 1 if year_span == 1 else 2 * year_span * year_span + 1
    if np.abs(daily_means).max() < 2.0**50 / (100 * scale * year_span):
        hundredths = np.rint(daily_means * 100).astype(np.int64)
    else:
        hundredths = np.array(
            [round(Fraction(value) * 100) for value in daily_means], dtype=object
        )
    scaled_means = hundredths * scale
    year_offsets = years.astype(hundredths.dtype)

    def count_slopes_at_most(slope: int) -> int:
        return count_non_increasing_pairs(
            months, years, scaled_means - year_offsets * slope
        )

    high = int(scaled_means.max() - scaled_means.min())
    low = -high
    while low < high:
        mid = (low + high) // 2
        low, high = (
            (low, mid)
            if count_slopes_at_most(mid) >= (n_pairs + 1) // 2
            else (mid + 1, high)
        )
    return {
        "n_pairs": n_pairs,
        "n_rising": n_pairs - count_slopes_at_most(0),
        "n_falling": count_slopes_at_most(-1),
        "slope_per_year": float(
            Fraction(low, scale).limit_denominator(year_span) / 100
        ),
    }


def compute_seasonal_trends(daily_df: DataFrame) -> DataFrame:
    """Compute `n_pairs`, `n_rising`, `n_falling` and `slope_per_year` per station.

    Only stations with data for the same calendar month in at least two years are included. Each station's daily
    means, at most 366 per year, are collected into a single row.
    """
    count_type = pa.int64()
    result_type = pa.struct(
        {
            "n_pairs": count_type,
            "n_rising": count_type,
            "n_falling": count_type,
            "slope_per_year": pa.float64(),
        }
    )

    @F.arrow_udf("n_pairs long, n_rising long, n_falling long, slope_per_year double")
    def estimate_trends(histories: pa.Array) -> pa.Array:
        station_arrays = (
            [field.to_numpy() for field in history.values.flatten()]
            for history in histories
        )
        return pa.array(
            [compute_seasonal_slope(*arrays) or {} for arrays in station_arrays],
            result_type,
        )

    day_struct = F.struct(
        F.col("month").cast("long"), F.col("year").cast("long"), "avg_aqi"
    )
    return (
        daily_df.groupBy("station")
        .agg(
            F.collect_list(day_struct).alias("history"),
            (F.min("year") < F.max("year")).alias("spans_years"),
        )
        .where("spans_years")
        .select("station", F.inline(F.array(estimate_trends("history"))))
        .where(F.col("n_pairs").isNotNull())
    )
