"""Shared feature expressions. Pollution effects are multiplicative, so the models work in log space."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.arrays import hourly_array

# Instruments report this sentinel, zero or a negative number in place of a measurement. Such records stay in every
# table, but are excluded from model training.
ERROR_CODE = 999.0
# Log inputs and predictions are clipped to this range so that a single outlier cannot distort a fit.
LOWEST_AQI, HIGHEST_AQI = 0.1, 100_000.0
TYPICAL_LOG = math.log(100.0)


def clipped_log(aqi: Column) -> Column:
    """Clip the AQI to the plausible range and return its logarithm, preserving nulls."""
    return F.when(
        aqi.isNotNull(),
        F.log(F.least(F.greatest(aqi, F.lit(LOWEST_AQI)), F.lit(HIGHEST_AQI))),
    )


def measured_log(aqi: Column) -> Column:
    """Return the clipped log of the AQI, or null if it is missing or an error code."""
    return F.when((aqi > 0) & (aqi != ERROR_CODE), clipped_log(aqi))


def clipped_exp(log_aqi: Column) -> Column:
    """Convert a log value back to a finite AQI, rounded to two decimal places to match the readings."""
    return F.rint(F.least(F.exp(log_aqi), F.lit(HIGHEST_AQI)) * 100) / 100


def zero_if_null(value: Column) -> Column:
    """Replace null with zero, so that a missing difference has no effect on a model."""
    return F.coalesce(value, F.lit(0.0))


def rolling_totals_by_hour(
    array_col: str, start_offset: int, end_offset: int
) -> dict[str, Column]:
    """Return per-hour `sums` and `counts` of an array column by station, over a range of day offsets from `day_no`.

    They are computed as differences of running totals, which Spark updates incrementally. A sliding window frame
    would be recomputed for every row.
    """

    def rolling_total(agg_func: str) -> Column:
        def running_total_sql(offset: int) -> str:
            frame_end = f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
            window_spec = f"PARTITION BY station ORDER BY day_no RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
            return f"coalesce({agg_func}(get({array_col}, {{hour}})) OVER ({window_spec}), 0)"

        return hourly_array(
            f"{running_total_sql(end_offset)} - {running_total_sql(start_offset - 1)}"
        )

    return {"sums": rolling_total("sum"), "counts": rolling_total("count")}


def calendar_features(date_col: str = "date") -> dict[str, Column]:
    """Return a cyclical day-of-year encoding and flags for the weekdays on which traffic differs from the day before."""
    angle = F.dayofyear(date_col) * (2 * math.pi / 365.25)
    weekdays = {"monday": 0, "saturday": 5, "sunday": 6}
    flags = {
        name: (F.weekday(date_col) == number).cast("double")
        for name, number in weekdays.items()
    }
    return {"season_sin": F.sin(angle), "season_cos": F.cos(angle), **flags}
