"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from airledger.models import similar
from airledger.models.evaluation import mean_absolute_errors
from airledger.models.exceedance import predict_exceedance_probabilities
from airledger.models.forecast import forecast_hours
from airledger.models.imputation import impute_gaps
from airledger.models.profiles import fit_centroids, cluster_day_profiles
from airledger.models.unusual import score_unusual_days
from airledger.operators.records import filter_complete_days, filter_varying_days
from airledger.plans import learning
from airledger.plans.shared import load_days
from airledger.schemas import READINGS_SCHEMA, STATIONS_SCHEMA
from airledger.specs import MODEL_SQL_FOLDER, load_statements
from tests.support import (
    STATION_DAYS_SCHEMA,
    HOUR,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_hourly_readings,
)

FIRST_DAY = date(2024, 1, 1)
MODEL_STATEMENTS = load_statements([MODEL_SQL_FOLDER])


def make_station_days(n_stations: int, n_days: int) -> list[tuple]:
    """Generate synthetic station days from a shared weather signal, a per-station level, daily seasonality and noise."""
    rng = random.Random(9)
    weather = [
        200 * math.exp(0.5 * math.sin(day / 2) + rng.gauss(0, 0.1))
        for day in range(n_days)
    ]

    def make_hourly_values(level: float) -> list[float]:
        return [
            level * math.exp(0.2 * math.sin(hour / 3.82) + rng.gauss(0, 0.05))
            for hour in range(24)
        ]

    return [
        (
            f"s{station}",
            FIRST_DAY + timedelta(day),
            make_hourly_values(level * (1 + station / 20)),
        )
        for station in range(n_stations)
        for day, level in enumerate(weather)
    ]


@pytest.mark.parametrize(
    ("pipeline", "targets"),
    [
        (learning.forecast_next_day_hours, "forecast_targets"),
        (learning.exceedance_warning, "warning_targets"),
        (learning.impute_long_gaps, "imputation_targets"),
    ],
)
def test_every_target_has_finite_prediction_on_edge_case_data(
    spark, awkward_dir, pipeline, targets
):
    predictions = pipeline(spark, awkward_dir).toArrow()
    assert_rows_equal(
        predictions.remove_column(predictions.num_columns - 1),
        collect_sorted_rows(run_sql(MODEL_STATEMENTS[targets], awkward_dir)),
    )
    assert np.isfinite(predictions.columns[-1].to_numpy()).all()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecasts = (
        learning.forecast_next_day_hours(spark, sample_dir).toArrow().to_pandas()
    )
    assert len(forecasts) > 5_000 and np.isfinite(forecasts.forecast_aqi).all()
    assert forecasts.timestamp.min() >= datetime(2024, 7, 1)
    mae = (
        forecasts[["forecast_aqi", "naive_aqi"]]
        .sub(forecasts.actual_aqi, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_aqi < 0.93 * mae.naive_aqi


def test_forecast_does_not_leak_data_from_last_24_hours(spark):
    days = make_station_days(2, 12)
    cutoff = datetime(2024, 1, 10, 13)

    def corrupt_from_cutoff(day: date, hours: list[float]) -> list[float]:
        midnight = datetime(day.year, day.month, day.day)
        return [
            1e300 if midnight + hour * HOUR >= cutoff else aqi
            for hour, aqi in enumerate(hours)
        ]

    def run_forecast(rows: list[tuple]) -> list[tuple]:
        forecasts = collect_sorted_rows(
            forecast_hours(
                make_df(spark, rows, STATION_DAYS_SCHEMA), date(2024, 1, 9)
            ).drop("actual_aqi", "naive_aqi")
        )
        assert len(forecasts) == 2 * 4 * 24 and all(
            math.isfinite(row[2]) for row in forecasts
        )
        return [row for row in forecasts if row[1] < cutoff + 24 * HOUR]

    assert run_forecast(days) == run_forecast(
        [
            (station, day, corrupt_from_cutoff(day, hours))
            for station, day, hours in days
        ]
    )


def test_forecast_falls_back_to_seasonal_naive_without_training_data(spark):
    days = [
        ("a", FIRST_DAY + timedelta(day), [-1.0 - day, None, *[5.0] * 22])
        for day in (0, 1, 3)
    ]
    forecasts = collect_sorted_rows(
        forecast_hours(make_df(spark, days, STATION_DAYS_SCHEMA), FIRST_DAY)
    )
    assert len(forecasts) == 23 and forecasts[0] == (
        "a",
        datetime(2024, 1, 2),
        -2.0,
        -1.0,
        -1.0,
    )


def test_exceedance_warnings_beat_persistence_baseline(spark, sample_dir):
    warnings = learning.exceedance_warning(spark, sample_dir).toArrow().to_pandas()
    assert len(warnings) > 500 and warnings.probability.between(0, 1).all()
    brier_score = ((warnings.probability - warnings.is_high) ** 2).mean()
    assert brier_score < 0.85 * (warnings.was_high != warnings.is_high).mean()


@pytest.mark.parametrize("test_from", [FIRST_DAY, date(2024, 1, 25)])
def test_exceedance_warnings_do_not_leak_data_from_target_date(spark, test_from):
    days = make_station_days(3, 30)
    corrupted_days = [
        (station, day, [0.0] * 24 if day >= date(2024, 1, 28) else hours)
        for station, day, hours in days
    ]
    original_df, corrupted_df = (
        predict_exceedance_probabilities(
            make_df(spark, rows, STATION_DAYS_SCHEMA), test_from
        )
        .where("date <= '2024-01-28'")
        .drop("is_high")
        for rows in (days, corrupted_days)
    )
    assert_rows_equal(corrupted_df, collect_sorted_rows(original_df), tolerance=1e-5)


def test_imputation_beats_forward_fill_baseline(spark, sample_dir):
    estimates_df = learning.impute_long_gaps(spark, sample_dir)
    mae = mean_absolute_errors(
        estimates_df, "actual_aqi", "estimated_aqi", "carried_aqi"
    ).first()
    assert mae["estimated_aqi"] < 0.7 * mae["carried_aqi"]


def test_imputation_fills_expected_hours_without_leaking_held_out_values(spark):
    start = datetime(2024, 1, 1)
    values = [50.0 + offset % 24 for offset in range(24 * 12)]
    gap_offsets = [*range(30, 36), *range(50, 57), *range(100, 172), *range(200, 273)]
    observed = make_hourly_readings(
        "a",
        start,
        [None if offset in gap_offsets else aqi for offset, aqi in enumerate(values)],
    )
    # Reading IDs ending in 1 keep a day out of the holdout set; an ID ending in 0 puts the day in it.
    readings = [(10 * reading_id + 1, *rest) for reading_id, *rest in observed]

    def run_imputation(held_out_aqi: float) -> list[tuple]:
        held_out = [
            (-10, "a", start + 288 * HOUR, held_out_aqi, start),
            (-20, "alone", start, held_out_aqi, start),
        ]
        return collect_sorted_rows(
            impute_gaps(make_df(spark, readings + held_out, READINGS_SCHEMA))
        )

    actual = run_imputation(7.0)
    expected = [
        ("a", start + offset * HOUR, False, None, values[49 if offset < 60 else 99])
        for offset in gap_offsets[6:85]
    ]
    expected += [
        ("a", start + 288 * HOUR, True, 7.0, values[-1]),
        ("alone", start, True, 7.0, None),
    ]
    assert [row[:5] for row in actual] == expected
    assert [row[5] for row in actual[:-1]] == pytest.approx(
        [50 + row[1].hour for row in actual[:-1]], rel=0.01
    )
    assert [row[5] for row in actual] == [
        row[5] for row in run_imputation(900.0)
    ] and math.isfinite(actual[-1][5])


def test_profile_clustering_is_deterministic_converges_and_beats_peak_hour_baseline(
    spark, sample_dir
):
    days_df = load_days(spark, sample_dir)
    assignments = collect_sorted_rows(learning.day_profile_clusters(spark, sample_dir))
    assert assignments == collect_sorted_rows(
        cluster_day_profiles(days_df.repartition(5))
    )

    values = np.array(
        [hours for *_, hours in collect_sorted_rows(filter_varying_days(days_df))]
    )
    profiles = (values - values.mean(axis=1, keepdims=True)) / values.std(
        axis=1, keepdims=True
    )
    peak_hour, cluster = np.array([row[2:] for row in assignments]).T

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [
                ((profiles - profiles[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(4)
            ]
        )

    def compute_inertia(labels: np.ndarray) -> float:
        return compute_squared_distances(labels)[labels, np.arange(len(labels))].sum()

    assert (peak_hour == values.argmax(axis=1)).all()
    assert (compute_squared_distances(cluster).argmin(axis=0) == cluster).mean() >= 0.99
    assert compute_inertia(cluster) < 0.95 * compute_inertia(peak_hour // 6)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rising = [float(hour) for hour in range(24)]
    falling = [float(-hour) for hour in range(24)]
    valid_profiles = [
        rising,
        [1e300 * value for value in rising],
        falling,
        [3.3 * value + 7 for value in falling],
    ]
    invalid_profiles = [[1.0] * 24, [None, *rising[1:]]]
    days = [
        ("a", FIRST_DAY + timedelta(i), hours)
        for i, hours in enumerate(valid_profiles + invalid_profiles)
    ]
    assignments = collect_sorted_rows(
        cluster_day_profiles(make_df(spark, days, STATION_DAYS_SCHEMA))
    )
    assert [row[2:] for row in assignments] == [(23, 1), (23, 1), (0, 0), (0, 0)]


def test_profile_missing_from_initial_sample_gets_own_cluster(spark):
    vectors = np.eye(24)[[0] * 50 + [1, 2]]
    days_df = make_df(
        spark,
        [("a", FIRST_DAY, vector.tolist()) for vector in vectors],
        STATION_DAYS_SCHEMA,
    )
    points_df = days_df.withColumnRenamed("hours", "vector")
    assert sorted(fit_centroids(points_df, vectors[:1], 4).argmax(axis=1)) == [0, 1, 2]


def compute_knn_precision(days: list[tuple], results: list[tuple]) -> float:
    """Validate each match against a brute-force search and return precision@5."""
    vectors = {(station, day): np.array(hours) for station, day, hours in days}
    latest_dates = {station: day for station, day, _ in sorted(days)}
    hits = []
    for station, day in latest_dates.items():
        exact_distances = {
            key: math.dist(vectors[station, day], vector)
            for key, vector in vectors.items()
            if key[1] < day
        }
        matches = [row for row in results if row[0] == station]
        distances = [row[5] for row in matches]
        assert [row[1:3] for row in matches] == [
            (i + 1, day) for i in range(min(5, len(exact_distances)))
        ]
        assert len({row[3:5] for row in matches}) == len(
            matches
        ) and distances == sorted(distances)
        assert distances == pytest.approx(
            [exact_distances[row[3:5]] for row in matches]
        )
        hits += [
            distance <= sorted(exact_distances.values())[:5][-1] * (1 + 1e-9)
            for distance in distances
        ]
    return sum(hits) / len(hits)


def test_similar_days_has_high_precision_with_many_cells(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(similar, "DAYS_PER_CELL", 25)
    days = collect_sorted_rows(filter_complete_days(load_days(spark, sample_dir)))
    assert (
        compute_knn_precision(
            days, collect_sorted_rows(learning.similar_days(spark, sample_dir))
        )
        >= 0.97
    )


def test_similar_days_is_exact_at_full_reach_with_duplicates_and_split_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(similar, "DAYS_PER_CELL", 20)
    monkeypatch.setattr(similar, "BLOCK_ROWS", 8)
    days = make_station_days(6, 25)
    days += [(f"copy{n}", FIRST_DAY + timedelta(n % 9), days[0][2]) for n in range(30)]
    days += [
        ("first", date(2020, 1, 1), [1.0] * 24),
        ("second", date(2020, 1, 2), [1e9] * 24),
    ]
    assert (
        compute_knn_precision(
            days,
            collect_sorted_rows(
                similar.find_similar_days(
                    make_df(spark, days, STATION_DAYS_SCHEMA), reach=1.0
                )
            ),
        )
        == 1
    )


def test_injected_anomalies_get_highest_scores_and_correct_reasons(spark):
    anomaly_injectors = {
        "level": lambda hours: [2 * aqi for aqi in hours],
        "shape": lambda hours: hours[12:] + hours[:12],
        "spike": lambda hours: [*hours[:23], 4 * hours[23]],
        "stuck": lambda hours: [*hours[:2], *[hours[2]] * 9, *hours[11:]],
        "error_codes": lambda hours: [999.0, -1.0, 0.0, *hours[3:]],
    }
    days = make_station_days(12, 40) + [("sparse", FIRST_DAY, [100.0] + [None] * 23)]
    expected_reasons = {}
    for i, (reason, inject) in enumerate(anomaly_injectors.items()):
        station, day, hours = days[47 * i + 5]
        days[47 * i + 5], expected_reasons[station, day] = (
            station,
            day,
            inject(hours),
        ), reason
    stations_df = make_df(
        spark, [(f"s{i}", "town", "traffic", 0, 0) for i in range(12)], STATIONS_SCHEMA
    )

    scored_rows = (
        score_unusual_days(make_df(spark, days, STATION_DAYS_SCHEMA), stations_df)
        .select("station", "date", "score", "reason")
        .collect()
    )
    assert len(scored_rows) == len(days) and all(
        math.isfinite(row.score) for row in scored_rows
    )
    top_anomalies = sorted(scored_rows, key=lambda row: -row.score)[
        : len(anomaly_injectors)
    ]
    assert {
        (row.station, row.date): row.reason for row in top_anomalies
    } == expected_reasons


def test_anomaly_false_positive_rate_is_low_on_clean_data(spark):
    stations_df = make_df(
        spark, [(f"s{i}", "town", "traffic", 0, 0) for i in range(12)], STATIONS_SCHEMA
    )
    scores = np.array(
        collect_sorted_rows(
            score_unusual_days(
                make_df(spark, make_station_days(12, 100), STATION_DAYS_SCHEMA),
                stations_df,
            ).select("score")
        )
    )
    assert (scores >= 4).mean() < 0.02
