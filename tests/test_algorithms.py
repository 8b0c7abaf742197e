"""Check the non-trivial algorithms against brute-force reference implementations."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.models.effects import fit_expected_means
from airledger.operators import skew
from airledger.operators.components import connected_components
from airledger.operators.neighbours import find_nearest_neighbours
from airledger.operators.records import build_hourly_records, station_days
from airledger.operators.series import compute_ewma
from airledger.operators.trend import compute_seasonal_slope
from airledger.plans import feed, quality, reports
from airledger.plans.shared import load_days
from airledger.schemas import READINGS_SCHEMA, STATIONS_SCHEMA
from tests.support import (
    HOUR,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_hourly_readings,
    write_tables,
)

START = datetime(2023, 12, 20)


def collect_records_by(spark, data_dir: str, *keys: str) -> dict[tuple, list[tuple]]:
    """Return the (timestamp, aqi) records grouped by `keys`, in time order."""
    groups = defaultdict(list)
    for *key, timestamp, aqi in collect_sorted_rows(
        build_hourly_records(load_days(spark, data_dir)).select(
            *keys, "timestamp", "aqi"
        )
    ):
        groups[tuple(key)].append((timestamp, aqi))
    return groups


def test_ewma_matches_weighted_mean_over_each_segment(spark):
    rng = random.Random(2)
    noisy_values = [
        rng.uniform(-5, 400) if rng.random() < 0.8 else None for _ in range(900)
    ]
    readings = make_hourly_readings(
        "a", START, [1e40, *noisy_values, 7, *[None] * 23, 8, *[None] * 24, 9, 10]
    )
    readings += make_hourly_readings("b", START, [5, 6], first_id=5_000)
    expected = []
    for station, station_readings in itertools.groupby(
        readings, lambda reading: reading[1]
    ):
        segment = []
        for _, _, ts, aqi, _ in station_readings:
            segment = (
                [*segment, (ts, aqi)]
                if segment and ts - segment[-1][0] <= 24 * HOUR
                else [(ts, aqi)]
            )
            weights = [0.5 ** ((ts - past_ts) / HOUR / 6) for past_ts, _ in segment]
            expected.append(
                (
                    station,
                    ts,
                    aqi,
                    float(np.average([value for _, value in segment], weights=weights)),
                )
            )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        assert_rows_equal(
            compute_ewma(station_days(make_df(spark, readings, READINGS_SCHEMA))),
            expected,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_sigma_clipping_iterates_until_convergence(spark, awkward_dir, tmp_path):
    edge_cases = {
        "one": [5],
        "flat": [0.1] * 9,
        "spike": [2] * 30 + [99],
        "tie": [0] * 17 + [1, -1],
    }
    edge_cases["ladder"] = [1] * 20 + [10.0**power for power in range(1, 40)]
    readings = [
        row
        for n, name in enumerate(edge_cases)
        for row in make_hourly_readings(name, START, edge_cases[name], 100 * n)
    ]
    for data_dir in (awkward_dir, write_tables(tmp_path, readings=readings)):
        expected = []
        for key, records in collect_records_by(
            spark, data_dir, "station", "year", "month"
        ).items():
            retained, n_clip_rounds = [Fraction(aqi) for _, aqi in records], 0
            while len(set(retained)) > 1:
                mean, variance = statistics.mean(retained), statistics.variance(
                    retained
                )
                inliers = [
                    value for value in retained if (value - mean) ** 2 <= 9 * variance
                ]
                if inliers == retained:
                    break
                retained, n_clip_rounds = inliers, n_clip_rounds + 1
            stddev = (
                math.sqrt(statistics.variance(retained)) if len(retained) > 1 else None
            )
            expected.append(
                (
                    *key,
                    len(records),
                    len(retained),
                    n_clip_rounds,
                    float(statistics.mean(retained)),
                    stddev,
                )
            )
        assert_rows_equal(quality.clipped_baseline(spark, data_dir), expected)


@pytest.mark.parametrize("scale", [0.01, 7.31, 1e20])
def test_seasonal_slope_matches_median_of_pairwise_slopes(scale):
    rng = random.Random(4)
    for _ in range(15):
        years = rng.sample(range(1990, 2025), rng.randint(1, 6))
        means = [round(rng.randint(-9, 9) * scale, 2) for _ in range(40)]
        days = [(rng.randint(1, 3), rng.choice(years), mean) for mean in means]
        slopes = sorted(
            (b[2] - a[2]) / (b[1] - a[1])
            for a in days
            for b in days
            if a[0] == b[0] and a[1] < b[1]
        )
        actual = compute_seasonal_slope(
            *[np.array(column) for column in zip(*days, strict=True)]
        )
        if not slopes:
            assert actual is None
            continue
        counts = [
            len(slopes),
            sum(slope > 0 for slope in slopes),
            sum(slope < 0 for slope in slopes),
        ]
        assert list(actual.values()) == [
            *counts,
            pytest.approx(slopes[(len(slopes) - 1) // 2], rel=1e-12, abs=1e-12),
        ]


@pytest.mark.parametrize("split", [False, True])
def test_nearest_neighbours_match_brute_force_across_densities(spark, request, split):
    if split:
        request.getfixturevalue("everything_is_hot")
    rng = random.Random(6)
    points = [(-3, -3)] * 40 + [(90_000, 0), (96_000, 8_000), (100_001, 0)]
    for extent in (2, 40, 900, 30_000):
        points += [
            (rng.randint(-extent, extent), rng.randint(-extent, extent))
            for _ in range(60)
        ]
    positions = {f"s{rng.random():.8f}": point for point in points}
    expected = []
    for name, point in positions.items():
        candidates = sorted(
            ((x - point[0]) ** 2 + (y - point[1]) ** 2, other)
            for other, (x, y) in positions.items()
        )
        nearest = [
            (other, math.sqrt(dist_sq))
            for dist_sq, other in candidates
            if other != name and dist_sq <= 10**8
        ][:3]
        expected += [
            (name, rank, *neighbour) for rank, neighbour in enumerate(nearest, start=1)
        ]
    stations = [(name, None, None, *point) for name, point in positions.items()] + [
        ("unplaced", None, None, None, 0)
    ]
    assert_rows_equal(
        find_nearest_neighbours(make_df(spark, stations, STATIONS_SCHEMA)), expected
    )


@pytest.mark.parametrize("limit", [100_000, 25])
def test_connected_components_of_long_chain_and_star(spark, monkeypatch, limit):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", limit)
    names = [f"n{number}" for number in random.Random(7).sample(range(1_000), 400)]
    chain, star = names[:300], names[300:]
    edges = [(1, a, b) for a, b in itertools.pairwise(chain)] + [
        (1, star[0], leaf) for leaf in star[1:]
    ]
    edges += [(2, chain[0], star[0]), (2, star[0], chain[0]), (2, chain[1], chain[2])]
    schema = pa.schema({"graph": pa.int32(), "a": pa.string(), "b": pa.string()})
    labels_df = connected_components(make_df(spark, edges, schema), ["graph"])
    components_df = (
        labels_df.groupBy("graph", "component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    expected = [(1, chain), (1, star), (2, [chain[0], star[0]]), (2, chain[1:3])]
    assert_rows_equal(
        components_df, [(graph, sorted(nodes)) for graph, nodes in expected]
    )


def test_effects_match_least_squares_when_station_periods_barely_overlap(spark):
    rng = random.Random(8)
    cells = [
        (f"s{number}", day)
        for number in range(6)
        for day in range(3 * number, 3 * number + 4)
    ]
    cells += [
        ("apart", 100),
        ("apart", 101),
        ("twin", 100),
        ("twin", 101),
        ("single", 200),
        ("s0", 17),
    ]
    means = [round(rng.uniform(1, 500), 2) for _ in cells]
    levels = sorted({level for cell in cells for level in cell}, key=str)
    design_matrix = np.array(
        [[float(level in cell) for level in levels] for cell in cells]
    )
    fitted = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(means), rcond=None)[0]
    )

    daily_rows = [
        (name, START.date() + timedelta(day), mean)
        for (name, day), mean in zip(cells, means, strict=True)
    ]
    non_positive_rows = [
        ("s0", date(2020, 1, 1), 0.0),
        ("negative", START.date(), -1.0),
    ]
    schema = pa.schema(
        {"station": pa.string(), "date": pa.date32(), "avg_aqi": pa.float64()}
    )
    expected = [
        (*row, float(value)) for row, value in zip(daily_rows, fitted, strict=True)
    ]
    assert_rows_equal(
        fit_expected_means(make_df(spark, daily_rows + non_positive_rows, schema)),
        expected,
        tolerance=1e-6,
    )


def test_district_percentiles_stay_within_rank_error_bound(spark, awkward_dir):
    districts = dict(
        collect_sorted_rows(
            run_sql("SELECT station, district FROM stations", awkward_dir)
        )
    )
    groups = defaultdict(list)
    for (station, *year_month), records in collect_records_by(
        spark, awkward_dir, "station", "year", "month"
    ).items():
        groups[districts.get(station) or "unknown", *year_month] += [
            aqi for _, aqi in records
        ]
    actual = collect_sorted_rows(
        reports.approx_district_percentiles(spark, awkward_dir)
    )
    assert {row[:3]: row[3] for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        values = np.array(groups[row[:3]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_distinct_hours_are_estimated_within_five_percent(
    spark, awkward_dir, sample_dir
):
    query = """
        SELECT received_at::DATE, list(station || date_trunc('hour', ts)) FROM readings
        WHERE station <> '' AND ts IS NOT NULL AND isfinite(aqi) GROUP BY 1"""
    for data_dir in (awkward_dir, sample_dir):
        seen = set()
        actual = collect_sorted_rows(
            feed.approx_distinct_station_hours(spark, data_dir)
        )
        for row, (day, hours) in zip(
            actual, collect_sorted_rows(run_sql(query, data_dir)), strict=True
        ):
            seen.update(hours)
            assert row[:2] == (day, len(hours))
            assert row[2:] == pytest.approx((len(set(hours)), len(seen)), rel=0.05)


def test_audit_sample_is_unbiased_and_independent_of_row_order(spark, tmp_path):
    readings = [
        row
        for n in range(120)
        for row in make_hourly_readings(
            f"s{n}", START, range(1 + n), first_id=1_000 * n
        )
    ]
    forward_dir, reversed_dir = (
        write_tables(tmp_path / str(step), readings=readings[::step])
        for step in (1, -1)
    )
    sample = collect_sorted_rows(feed.audit_sample(spark, forward_dir))
    assert sample == collect_sorted_rows(feed.audit_sample(spark, reversed_dir))

    for station, station_rows in itertools.groupby(sample, lambda row: row[0]):
        *_, sample_numbers, timestamps, values, record_counts = zip(
            *station_rows, strict=True
        )
        assert set(record_counts) == {1 + int(station[1:])} and list(
            sample_numbers
        ) == list(range(1, min(5, record_counts[0]) + 1))
        assert list(timestamps) == [
            START + value * HOUR for value in sorted(set(values))
        ]
    positions = [(aqi + 0.5) / n_records for *_, aqi, n_records in sample]
    assert statistics.mean(positions) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(positions))
    )
