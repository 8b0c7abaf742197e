"""Pipelines for dashboards and periodic reports."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import series, summaries, trend
from airledger.plans.shared import load_daily, load_days, load_monthly
from airledger.sources.inputs import read_bands, read_stations


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the records by station, year and month, with subtotals and the network total."""
    return summaries.build_calendar_rollup(load_monthly(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's month with the same month a year earlier."""
    return summaries.compare_year_over_year(load_monthly(spark, data_dir))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 8-hour and 24-hour means and the 24-hour maximum for each record."""
    return series.compute_rolling_means(load_days(spark, data_dir))


def smoothed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's exponentially weighted moving average AQI, with a six-hour half-life."""
    return series.compute_ewma(load_days(spark, data_dir))


def weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly AQI profile of each site type, by weekday and hour."""
    return summaries.compute_weekly_profile(
        load_days(spark, data_dir), read_stations(spark, data_dir)
    )


def band_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours in each AQI band per station and month."""
    return summaries.count_band_hours(
        load_days(spark, data_dir), read_bands(spark, data_dir)
    )


def annual_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annual station report: mean, percentiles of daily means, days of heavy pollution and rank."""
    return summaries.compute_annual_summary(load_daily(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs of three or more consecutive days with a daily mean of at least 200."""
    return series.find_episodes(load_daily(spark, data_dir))


def worst_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most polluted stations per date, including each station's rank on the previous day."""
    return summaries.rank_worst_stations(load_daily(spark, data_dir))


def district_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily station means into a daily index per district, and identify the most polluted station."""
    return summaries.compute_district_index(
        load_daily(spark, data_dir), read_stations(spark, data_dir)
    )


def approx_district_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the hourly values per district and month, with at most 0.1% rank error."""
    return summaries.estimate_district_percentiles(
        load_days(spark, data_dir), read_stations(spark, data_dir)
    )


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's year-over-year AQI trend, adjusted for seasonality and robust to outliers."""
    return trend.compute_seasonal_trends(load_daily(spark, data_dir))
