"""Lookup of AQI bands, such as `fair` or `heavy`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BANDS = 1_000


def lookup_band(aqi: Column, bands_df: DataFrame, column: str = "band") -> Column:
    """Return `column` of the band with the greatest `lower_aqi` <= `aqi`, or null if `aqi` is below every band.

    The bands table is small, so it is collected into a single CASE WHEN expression to avoid a range join.
    """
    band_rows = bands_df.select("lower_aqi", column).take(MAX_BANDS + 1)
    if len(band_rows) > MAX_BANDS:
        raise ValueError(f"an index scale has at most {MAX_BANDS} bands")
    band_expr = F.when(F.lit(False), F.lit(None).cast(bands_df.schema[column].dataType))
    for lower_aqi, band in sorted(band_rows, reverse=True):
        band_expr = band_expr.when(aqi >= lower_aqi, band)
    return band_expr
