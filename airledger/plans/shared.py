"""Loaders for the cleaned datasets shared by the analysis pipelines."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.neighbours import find_nearest_neighbours
from airledger.operators.records import (
    compute_daily_stats,
    compute_monthly_stats,
    station_days,
)
from airledger.sources.inputs import read_readings, read_stations


def load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed as validated, deduplicated station-days."""
    return station_days(read_readings(spark, data_dir))


def load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and aggregate it into daily statistics."""
    return compute_daily_stats(load_days(spark, data_dir))


def load_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and aggregate it into monthly statistics."""
    return compute_monthly_stats(load_days(spark, data_dir))


def load_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stations table and find each station's nearest neighbours."""
    return find_nearest_neighbours(read_stations(spark, data_dir))
