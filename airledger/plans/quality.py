"""Pipelines for data quality checks and gap filling on each station's time series."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import anomalies, series, summaries
from airledger.plans.shared import load_daily, load_days, load_monthly


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness per station and month, including months without data."""
    return summaries.compute_coverage(load_monthly(spark, data_dir))


def outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's gaps of three or more consecutive hours without a valid value."""
    return series.find_outages(load_days(spark, data_dir))


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors that report the same value for six or more consecutive hours."""
    return series.find_flatlines(load_days(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to six hours by linear interpolation."""
    return series.interpolate_gaps(load_days(spark, data_dir))


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and error codes as outliers relative to each station's monthly median and spread."""
    return anomalies.detect_outliers(load_days(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's monthly baseline and spread by iteratively excluding outliers."""
    return anomalies.compute_clipped_baselines(load_days(spark, data_dir))


def copied_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose 24 values duplicate those of another date or station."""
    return anomalies.find_duplicate_days(load_days(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each station's most likely level shift relative to the network, e.g. after recalibration or relocation."""
    return anomalies.level_shifts(load_daily(spark, data_dir))
