"""Nearest-neighbour search for stations, and comparisons of each station's series with its neighbours'."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.arrays import median
from airledger.functions.clock import HOURS_PER_DAY, month_columns
from airledger.operators.records import STATION_DAY, STATION_MONTH, explode_hours
from airledger.operators.series import null_hours_array
from airledger.operators.skew import (
    broadcast_if_small,
    lookup_join,
    repartition_for_parallelism,
)
from airledger.scratch import materialize, materialize_with_count

N_NEIGHBOURS = 3
MAX_DISTANCE_M = 10_000
GRID_CELL_KEY = ("cell_m", "cell_x", "cell_y")


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return `station`, `x` and `y` (in metres) for stations that have both coordinates."""
    positions = stations.select(
        "station",
        F.col("easting_m").cast("long").alias("x"),
        F.col("northing_m").cast("long").alias("y"),
    )
    return positions.dropna(subset=["x", "y"])


def cells_within_radius(
    coordinate: Column, radius: Column | int, width: Column | int
) -> Column:
    """Return the indexes, along one axis, of the grid cells of size `width` within `radius` of a coordinate."""
    return F.sequence(
        F.floor((coordinate - radius) / width), F.floor((coordinate + radius) / width)
    )


def find_nearest_neighbours(
    stations: DataFrame, k: int = N_NEIGHBOURS, max_distance_m: int = MAX_DISTANCE_M
) -> DataFrame:
    """Find each station's exact `k` nearest neighbours within `max_distance_m`, breaking ties by lowest name.

    A single grid would make the join quadratic in dense areas, so this uses grids with cells of 1, 2, 4, ... metres.
    Each position searches the finest grid in which its own cell holds more than `k` stations, up to that cell's
    diagonal. At most 4k positions per cell can select a given grid, which keeps the join linear at any density.
    """
    widths = [2**level for level in range((max_distance_m - 1).bit_length() + 1)]
    x = F.col("x")
    y = F.col("y")
    width = F.col("cell_m")

    # Among co-located stations, only the first k + 1 by name can be selected as neighbours.
    positions = get_station_positions(stations)
    name_rank = F.row_number().over(Window.partitionBy("x", "y").orderBy("station"))
    candidates = (
        repartition_for_parallelism(
            positions.withColumn("name_no", name_rank).where(F.col("name_no") <= k + 1),
            "station",
        )
        .withColumn("cell_m", F.explode(F.lit(widths).cast("array<long>")))
        .withColumns({"cell_x": F.floor(x / width), "cell_y": F.floor(y / width)})
    )
    # The first k + 1 stations of a cell are enough to detect a sparse cell, and include all its stations if it is one.
    cell_window = Window.partitionBy(*GRID_CELL_KEY)
    is_sparse = F.count("*").over(cell_window) <= k
    diagonal = F.ceil((width - 1) * 2**0.5)
    radius = F.when(width == widths[-1], max_distance_m).otherwise(
        F.least(diagonal, F.lit(max_distance_m))
    )
    probes = (
        candidates.withColumn(
            "member_no", F.row_number().over(cell_window.orderBy("station"))
        )
        .where(F.col("member_no") <= k + 1)
        .select("x", "y", F.when(is_sparse, 2 * width).otherwise(1).alias("needed_m"))
        .groupBy("x", "y")
        .agg(F.least(F.max("needed_m"), F.lit(widths[-1])).alias("cell_m"))
        .withColumn("radius_m", radius)
        .withColumn(
            "cell_x", F.explode(cells_within_radius(x, F.col("radius_m"), width))
        )
        .withColumn(
            "cell_y", F.explode(cells_within_radius(y, F.col("radius_m"), width))
        )
    )

    neighbour_cells = candidates.select(
        *GRID_CELL_KEY,
        F.col("station").alias("neighbour"),
        x.alias("other_x"),
        y.alias("other_y"),
    )
    dx = F.col("other_x") - x
    dy = F.col("other_y") - y
    sort_keys = ["squared_m", "neighbour"]
    nearest_by_position = (
        lookup_join(neighbour_cells, probes, GRID_CELL_KEY)
        .withColumn("squared_m", dx * dx + dy * dy)
        .where(F.col("squared_m") <= F.col("radius_m") * F.col("radius_m"))
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("x", "y").orderBy(*sort_keys)),
        )
        .where(F.col("rank") <= k + 1)
        .groupBy("x", "y")
        .agg(F.sort_array(F.collect_list(F.struct(*sort_keys))).alias("closest"))
    )
    k_nearest = F.slice(
        F.filter("closest", lambda other: other["neighbour"] != F.col("station")), 1, k
    )
    return (
        lookup_join(positions, nearest_by_position, ["x", "y"])
        .select("station", F.posexplode(k_nearest).alias("index", "other"))
        .select(
            "station",
            (F.col("index") + 1).alias("neighbour_no"),
            "other.neighbour",
            F.sqrt("other.squared_m").alias("distance_m"),
        )
    )


def _join_neighbour_days(
    days: DataFrame, neighbours: DataFrame, neighbour_days: DataFrame
) -> DataFrame:
    """Return one row per station day and neighbour, with the neighbour's hours for that date as `theirs`.

    The first join key is the station and the second is neighbour and date. This avoids skew: a station that is a
    neighbour of many others is distributed across its dates.
    """
    neighbour_hours = neighbour_days.select(
        F.col("station").alias("neighbour"), "date", F.col("hours").alias("theirs")
    )
    edges = broadcast_if_small(
        materialize_with_count(neighbours.select("station", "neighbour"))
    )
    return days.join(edges, "station").join(neighbour_hours, ["neighbour", "date"])


def compute_neighbour_bias(days: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compare each station's monthly mean with the mean of its neighbours' hourly median, over hours that have both."""
    days = materialize(days)

    def pair_with_median(aqi: Column, hour: Column) -> Column:
        neighbour_values = F.array_compact(
            F.transform("nearby", lambda hours: hours[hour])
        )
        return F.struct(
            aqi.alias("aqi"),
            F.when(aqi.isNotNull(), median(neighbour_values)).alias("local_median"),
        )

    return (
        _join_neighbour_days(days, neighbours, days)
        .groupBy(*STATION_DAY)
        .agg(F.first("hours").alias("hours"), F.collect_list("theirs").alias("nearby"))
        .withColumns(month_columns())
        .select(*STATION_MONTH, F.inline(F.transform("hours", pair_with_median)))
        .where(F.col("local_median").isNotNull())
        .groupBy(*STATION_MONTH)
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("aqi").alias("mean_aqi"),
            F.avg("local_median").alias("mean_reference"),
        )
        .withColumn("bias_ratio", F.try_divide("mean_aqi", "mean_reference"))
    )


def _with_padded_hours(days: DataFrame, padding_hours: int) -> DataFrame:
    """Pad `hours` with `padding_hours` from each adjacent date, adding rows for adjacent dates without records."""
    shift = F.col("shift")

    def hours_for_shift(day_shift: int) -> Column:
        return F.coalesce(
            F.first(F.when(shift == day_shift, F.col("hours")), True),
            null_hours_array(),
        )

    three_day_hours = F.concat(
        hours_for_shift(1), hours_for_shift(0), hours_for_shift(-1)
    )
    return (
        days.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy("station", F.date_add("date", shift).alias("date"))
        .agg(
            F.slice(
                three_day_hours,
                HOURS_PER_DAY - padding_hours + 1,
                HOURS_PER_DAY + 2 * padding_hours,
            ).alias("hours")
        )
    )


def compute_lag_correlations(
    days: DataFrame, neighbours: DataFrame, max_lag_hours: int = 3, min_pairs: int = 48
) -> DataFrame:
    """Compute the Pearson correlation of each station with each neighbour at every lag up to `max_lag_hours` (0-24)."""
    days = materialize(days)

    def correlation_at_lag(lag: int) -> Column:
        neighbour_aqi = F.col("theirs")[F.col("hour") + max_lag_hours + lag]
        station_aqi = F.when(neighbour_aqi.isNotNull(), F.col("aqi"))
        # Rounding error can give a constant series a tiny variance, so compare min and max instead.
        both_vary = (F.min(station_aqi) < F.max(station_aqi)) & (
            F.min(neighbour_aqi) < F.max(neighbour_aqi)
        )
        pearson = F.try_divide(
            F.covar_pop(station_aqi, neighbour_aqi),
            F.stddev_pop(station_aqi) * F.stddev_pop(neighbour_aqi),
        )
        return F.struct(
            F.lit(lag).alias("lag_hours"),
            F.count(neighbour_aqi).alias("n_pairs"),
            F.when(
                both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
            ).alias("correlation"),
        )

    return (
        explode_hours(
            _join_neighbour_days(
                days, neighbours, _with_padded_hours(days, max_lag_hours)
            )
        )
        .groupBy("station", "neighbour")
        .agg(
            F.array(
                *[
                    correlation_at_lag(lag)
                    for lag in range(-max_lag_hours, max_lag_hours + 1)
                ]
            ).alias("lags")
        )
        .select("station", "neighbour", F.inline("lags"))
        .where(F.col("n_pairs") >= min_pairs)
    )
