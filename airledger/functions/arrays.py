"""Column expressions for short arrays, such as a day's 24 hourly values or the lines of a file."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.clock import HOURS_PER_DAY

# AQI sums are divided by this factor to prevent overflow. Scaling by a power of two loses no precision.
SUM_SCALE = 2.0**48


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `func`.

    The optimizer may inline a named column's expression into a lambda, where it is re-evaluated for every element.
    """
    return F.transform(F.array(value), func)[0]


def hourly_array(template: str) -> Column:
    """Build an array of 24 SQL expressions by replacing `{hour}` in `template` with 0 to 23."""
    return F.expr(
        f"array({', '.join(template.format(hour=hour) for hour in range(HOURS_PER_DAY))})"
    )


def slot_sum(array_col: str, indices: range = range(HOURS_PER_DAY)) -> Column:
    """Sum the non-null array elements at `indices`. The sum is unrolled because lambdas do not support codegen."""
    return F.expr(
        " + ".join(f"coalesce(get({array_col}, {index}), 0D)" for index in indices)
    )


def scaled_sum(array_col: str, indices: range = range(HOURS_PER_DAY)) -> Column:
    """Like `slot_sum`, but divide each term by `SUM_SCALE` so that large values cannot overflow."""
    return F.expr(
        " + ".join(
            f"coalesce(get({array_col}, {index}) * {1 / SUM_SCALE!r}D, 0D)"
            for index in indices
        )
    )


def scaled_mean(scaled_total: Column, count: Column) -> Column:
    """Compute the mean of `count` values from their scaled sum."""
    return scaled_total / count * SUM_SCALE


def slot_count(array_col: str, indices: range = range(HOURS_PER_DAY)) -> Column:
    """Count the non-null array elements at `indices`."""
    return F.expr(
        " + ".join(f"nvl2(get({array_col}, {index}), 1D, 0D)" for index in indices)
    ).cast("int")


def total(values: Column) -> Column:
    """Sum a numeric array that contains no nulls."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def mean(values: Column) -> Column:
    """Return the mean of a numeric array that contains no nulls, or null if it is empty."""
    return F.try_divide(total(values), F.size(values))


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two numbers without overflowing."""
    return low / 2 + high / 2


def median(values: Column) -> Column:
    """Return the median of a numeric array that contains no nulls, or null if it is empty."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return midpoint(
            F.get(sorted_values, F.shiftright(size - 1, 1)),
            F.get(sorted_values, F.shiftright(size, 1)),
        )

    return eval_once(F.sort_array(values), median_of_sorted)


def map_segments(
    values: Column,
    is_start: Callable[[Column, Column], Column],
    func: Callable[[Column, Column], Column],
) -> Column:
    """Split an array before each element matching `is_start(element, index)`; return `func(start, length)` per segment.

    Elements before the first match are ignored.
    """
    positions = F.transform(
        values, lambda value, index: F.when(is_start(value, index), index)
    )

    def map_starts(starts: Column) -> Column:
        def map_segment(start: Column, index: Column) -> Column:
            return func(
                start, F.coalesce(F.get(starts, index + 1), F.size(values)) - start
            )

        return F.transform(starts, map_segment)

    return eval_once(F.array_compact(positions), map_starts)


def carry_forward(values: Column) -> Column:
    """Forward-fill the nulls in an array with the last non-null value, in linear time."""
    filled_segments = map_segments(
        values,
        lambda value, index: (index == 0) | value.isNotNull(),
        lambda start, length: F.array_repeat(values[start], length),
    )
    return F.flatten(filled_segments)
