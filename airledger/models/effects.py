"""Two-way fixed effects model: each daily mean is the product of a station effect and a network-wide date effect."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.arrays import mean
from airledger.operators.records import STATION_DAY
from airledger.operators.skew import broadcast_if_small
from airledger.scratch import MaterializedResult, materialize

# The fit has converged once no date's absolute mean residual, in log space, exceeds this.
TOLERANCE = 1e-10
EXTRA_CG_ITERATIONS = 10


def conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` for a positive semi-definite operator, preconditioned by its approximate `diagonal`.

    In exact arithmetic this takes at most one iteration per unknown. Raises ArithmeticError if the residual does not
    improve within that many iterations plus `EXTRA_CG_ITERATIONS`, or if a search direction has non-positive curvature.
    """
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / diagonal
    rho = residual @ direction
    best_error, stalled_iterations = np.inf, 0
    while not (error := np.abs(residual / diagonal).max(initial=0.0)) <= TOLERANCE:
        best_error, stalled_iterations = min(best_error, error), (
            0 if error < best_error else stalled_iterations + 1
        )
        product = matvec(direction)
        if (
            stalled_iterations > len(rhs) + EXTRA_CG_ITERATIONS
            or not direction @ product > 0
        ):
            raise ArithmeticError(
                f"the fit makes no progress; its lowest residual was {best_error}"
            )
        step_size = rho / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        rho, previous_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / previous_rho * direction
    return solution


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single JSON string rather than one literal per element."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")


def fit_expected_means(daily_df: DataFrame) -> DataFrame:
    """Fit `log(mean) = station effect + date effect` by least squares to the positive daily means.

    Given the date effects, a station's effect is its mean residual, so only the date effects are unknown. They are
    solved for with the conjugate gradient method, which scans the stations once per iteration. Unlike alternating
    least squares, it converges quickly even when measurement campaigns overlap only slightly.
    """
    spark = daily_df.sparkSession
    observed_df = materialize(
        daily_df.where(F.col("avg_aqi") > 0).select(*STATION_DAY, "avg_aqi")
    )
    date_counts = observed_df.groupBy("date").count().toArrow().sort_by("date")
    n_stations = date_counts["count"].to_numpy().astype(float)
    date_index = pa.table(
        {
            "date": date_counts["date"],
            "slot": np.arange(len(date_counts), dtype=np.int32),
        }
    )
    date_index_df = broadcast_if_small(
        MaterializedResult(spark.createDataFrame(date_index), len(date_index))
    )
    stations_df = materialize(
        observed_df.join(date_index_df, "date")
        .groupBy("station")
        .agg(
            F.collect_list(F.struct("slot", "date", "avg_aqi")).alias("days"),
            F.avg(F.log("avg_aqi")).alias("level"),
        )
    )

    def sum_by_date(station_expr: Column, day_expr: Column) -> np.ndarray:
        exploded_df = stations_df.select(station_expr.alias("own"), "days").select(
            "own", F.inline("days")
        )
        sums = (
            exploded_df.groupBy("slot")
            .agg(F.sum(day_expr).alias("sum"))
            .toArrow()
            .sort_by("slot")
        )
        return sums["sum"].to_numpy()

    def mean_date_effect(date_effects: np.ndarray) -> Column:
        effects_array = _array_literal(date_effects)
        return mean(F.transform("days.slot", lambda slot: effects_array[slot]))

    def matvec(date_effects: np.ndarray) -> np.ndarray:
        return n_stations * date_effects - sum_by_date(
            mean_date_effect(date_effects), F.col("own")
        )

    date_effects = conjugate_gradient(
        matvec, sum_by_date(F.col("level"), F.log("avg_aqi") - F.col("own")), n_stations
    )
    return (
        stations_df.select(
            "station",
            (F.col("level") - mean_date_effect(date_effects)).alias("own"),
            "days",
        )
        .select("station", "own", F.inline("days"))
        .select(
            *STATION_DAY,
            "avg_aqi",
            F.exp(F.col("own") + _array_literal(date_effects)[F.col("slot")]).alias(
                "expected_aqi"
            ),
        )
    )
