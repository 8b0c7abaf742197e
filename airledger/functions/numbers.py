"""Numeric helpers for validating AQI values and rounding daily means."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.arrays import SUM_SCALE, eval_once

FRACTIONAL = "decimal(37,18)"
WHOLE = "decimal(38,0)"
# Below these magnitudes, a day's values sum exactly in the two types above. Doubles >= 1e16 have no fractional part.
FRACTIONAL_BELOW, WHOLE_BELOW = 1e17, 1e36
# Conservative bound on the floating-point error of a mean, in hundredths, relative to its largest term.
MEAN_TOLERANCE = 1e-11


def is_finite(value: Column) -> Column:
    """Return whether a value is finite: false for NaN and infinities, null for null."""
    return (value > -math.inf) & (value < math.inf)


def rounded_mean(values: Column, approx_mean: Column) -> Column:
    """Return the decimal mean of an array's non-null values, rounded half away from zero to two places.

    `approx_mean` is their floating-point mean. Depending on summation order, it can fall on either side of a rounding
    tie such as 1.005, so it is used only when it is not near one; otherwise the mean is recomputed using decimals.
    No single decimal type covers the range of doubles, so small, large and huge values are summed separately. This
    lets values of similar magnitude cancel without losing the smaller terms.
    """

    def exact_mean(non_null_values: Column) -> Column:
        def exact_sum(low: float, high: float, dtype: str) -> Column:
            terms = F.filter(
                non_null_values, lambda x: (F.abs(x) >= low) & (F.abs(x) < high)
            )
            return F.aggregate(
                terms,
                F.lit(0).cast(dtype),
                lambda acc, x: (acc + x.cast(dtype)).cast(dtype),
            )

        # Sum in descending order of magnitude, so that opposite values cancel before smaller terms are added.
        huge_values = F.filter(non_null_values, lambda x: F.abs(x) >= WHOLE_BELOW)
        sorted_huge = F.array_sort(
            huge_values,
            lambda left, right: F.signum(F.abs(right) - F.abs(left)).cast("int"),
        )
        scaled_huge_sum = F.aggregate(
            sorted_huge, F.lit(0.0), lambda acc, x: acc + x / SUM_SCALE
        )
        small_sum = exact_sum(0, FRACTIONAL_BELOW, FRACTIONAL)
        large_sum = exact_sum(FRACTIONAL_BELOW, WHOLE_BELOW, WHOLE)
        size = F.size(non_null_values)
        rounded = F.round((small_sum + large_sum.try_cast(FRACTIONAL)) / size, 2).cast(
            "double"
        )
        fallback_mean = (
            scaled_huge_sum / size * SUM_SCALE
            + (large_sum.cast("double") + small_sum.cast("double")) / size
        )
        return F.coalesce(F.when(scaled_huge_sum == 0, rounded), fallback_mean)

    hundredths = approx_mean * 100
    error_bound = F.greatest(F.array_max(values), -F.array_min(values)) * MEAN_TOLERANCE
    is_safe_to_round = F.abs(hundredths - F.rint(hundredths)) < 0.5 - error_bound
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(is_safe_to_round, F.rint(hundredths) / 100 + 0.0).otherwise(
        eval_once(F.array_compact(values), exact_mean)
    )
