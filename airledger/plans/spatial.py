"""Pipelines for spatial analysis across stations."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import maps, neighbours
from airledger.plans.shared import load_daily, load_days, load_monthly, load_neighbours
from airledger.sources.inputs import read_stations


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within ten kilometres."""
    return load_neighbours(spark, data_dir)


def neighbour_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly bias relative to its neighbours, to detect sensor drift or miscalibration."""
    return neighbours.compute_neighbour_bias(
        load_days(spark, data_dir), load_neighbours(spark, data_dir)
    )


def neighbour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station with its neighbours at lags of up to three hours, to detect clock errors."""
    return neighbours.compute_lag_correlations(
        load_days(spark, data_dir), load_neighbours(spark, data_dir)
    )


def monthly_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly station means onto a two-kilometre grid for pollution maps."""
    return maps.interpolate_grid(
        load_monthly(spark, data_dir), read_stations(spark, data_dir)
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring stations that are heavily polluted on the same date into hotspots (connected components)."""
    return maps.find_hotspots(
        load_daily(spark, data_dir), load_neighbours(spark, data_dir)
    )
