"""Wall-clock date and time arithmetic that is independent of the session time zone.

Spark's `date_trunc` and `timestampdiff` convert TIMESTAMP_NTZ values to instants first, which shifts hours around
daylight saving transitions. Jobs use *hour numbers* instead: whole hours since 1970-01-01 00:00.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24


def hour_number(date: Column | str, hour: Column | int = 0) -> Column:
    """Convert a date and an hour of day (0-23) to an hour number."""
    return F.unix_date(date).cast("long") * HOURS_PER_DAY + hour


def timestamp_to_hour_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to an hour number, truncating to the hour."""
    return hour_number(F.to_date(timestamp), F.hour(timestamp))


def hour_number_to_timestamp(hour_no: Column) -> Column:
    """Convert an hour number to the timestamp at the start of that hour."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL '1' HOUR") * hour_no
    )


def hour_number_to_date(hour_no: Column) -> Column:
    """Convert an hour number to its date."""
    return F.date_from_unix_date(F.floor(hour_no / HOURS_PER_DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    elapsed = end - start
    truncated = elapsed.cast("long")
    return truncated - (elapsed < F.expr("INTERVAL '1' SECOND") * truncated).cast(
        "long"
    )


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if it is invalid or outside the years 1 to 9999."""
    zero = F.lit(0)
    return F.when(
        year.between(1, 9999),
        F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date"),
    )


def month_columns(time_col: Column | str = "date") -> dict[str, Column]:
    """Return the `year` and `month` columns of a date or timestamp, for use with `withColumns`."""
    return {"year": F.year(time_col), "month": F.month(time_col)}


def calendar_columns(time_col: Column | str) -> dict[str, Column]:
    """Return the `date`, `year`, `month` and `day` columns of a date or timestamp, for use with `withColumns`."""
    return {
        "date": F.to_date(time_col),
        **month_columns(time_col),
        "day": F.dayofmonth(time_col),
    }
