"""Spatial analysis of pollution: grid interpolation and hotspot clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.components import connected_components
from airledger.operators.neighbours import cells_within_radius, get_station_positions
from airledger.operators.records import STATION_DAY
from airledger.operators.series import HIGH_DAY_THRESHOLD
from airledger.operators.skew import lookup_join
from airledger.scratch import materialize


def interpolate_grid(
    monthly: DataFrame, stations: DataFrame, cell_m: int = 2_000, radius_m: int = 5_000
) -> DataFrame:
    """Interpolate monthly station means onto a grid, weighting by inverse squared distance.

    Each station is exploded to its few nearby cells, which avoids a cross join of cells and stations.
    """
    x, y = F.col("x"), F.col("y")
    dx = (F.col("cell_x") + 0.5) * cell_m - x
    dy = (F.col("cell_y") + 0.5) * cell_m - y
    squared_distance = dx * dx + dy * dy
    weight = 1 / F.greatest(squared_distance, F.lit(1.0))
    return (
        monthly.join(get_station_positions(stations), "station")
        .withColumn("cell_x", F.explode(cells_within_radius(x, radius_m, cell_m)))
        .withColumn("cell_y", F.explode(cells_within_radius(y, radius_m, cell_m)))
        .where(squared_distance <= radius_m**2)
        .groupBy(
            "year",
            "month",
            *[F.col(name).cast("int").alias(name) for name in ("cell_x", "cell_y")],
        )
        .agg(
            F.count("*").alias("n_stations"),
            (F.sum(weight * F.col("mean_aqi")) / F.sum(weight)).alias("aqi"),
        )
    )


def find_hotspots(
    daily: DataFrame, neighbours: DataFrame, threshold: float = HIGH_DAY_THRESHOLD
) -> DataFrame:
    """Cluster each date's stations at or above `threshold` into connected components of the neighbour graph."""
    high_days = materialize(
        daily.where(F.col("avg_aqi") >= threshold).select(*STATION_DAY)
    )
    edges = (
        high_days.join(neighbours, "station")
        .join(
            high_days.withColumnRenamed("station", "neighbour"),
            ["neighbour", "date"],
            "left_semi",
        )
        .select("date", F.col("station").alias("a"), F.col("neighbour").alias("b"))
    )
    components = materialize(
        connected_components(edges, ["date"]).withColumnRenamed("node", "station")
    )
    clusters = components.groupBy("date", "component").agg(
        F.min("station").alias("cluster"), F.count("*").alias("size")
    )
    return high_days.join(
        lookup_join(components, clusters, ["date", "component"]),
        list(STATION_DAY),
        "left",
    ).select(
        "date",
        "station",
        F.coalesce("cluster", "station").alias("cluster"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
