"""Check ties, boundaries and extreme values against hand-computed results."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from airledger.models import profiles
from airledger.models.effects import conjugate_gradient
from airledger.models.kmeans import IterationResult
from airledger.operators.records import (
    compute_daily_stats,
    compute_monthly_stats,
    station_days,
)
from airledger.operators.screening import flag_records
from airledger.operators.series import compute_rolling_means
from airledger.plans import quality, raw_files, reports, spatial
from airledger.plans.publishing import consolidate_station_history
from airledger.schemas import READINGS_SCHEMA
from tests.support import (
    STATION_DAYS_SCHEMA,
    HOUR,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    make_hourly_readings,
    write_tables,
)

MAY = datetime(2024, 5, 1)
DAY = 24 * HOUR


def make_station_days_df(spark, *station_values: list[float]):
    return make_df(
        spark,
        [
            (f"{n:02}", MAY.date(), values + [None] * (24 - len(values)))
            for n, values in enumerate(station_values)
        ],
        STATION_DAYS_SCHEMA,
    )


def make_readings(
    start: datetime = MAY, step: timedelta = HOUR, **stations: list[float | None]
) -> list[tuple]:
    rows = [
        (name, start + n * step, aqi)
        for name, values in stations.items()
        for n, aqi in enumerate(values)
    ]
    return [
        (n, name, ts, float(aqi), ts)
        for n, (name, ts, aqi) in enumerate(rows)
        if aqi is not None
    ]


def make_station_rows(**positions: tuple[int, int]) -> list[tuple]:
    return [(name, None, None, *position) for name, position in positions.items()]


def test_neighbour_bias_breaks_ties_by_name_within_inclusive_10km_radius(
    spark, tmp_path
):
    stations = make_station_rows(
        a=(0, 0), b=(0, 100), c=(100, 0), d=(0, -100), e=(-100, 0)
    )
    stations += make_station_rows(x=(50_000, 0), y=(60_000, 0), z=(70_001, 0))
    readings = make_readings(
        a=[10, 99], b=[20], c=[40], e=[1000, 1000], x=[5], y=[0], z=[1]
    )
    bias_df = spatial.neighbour_bias(
        spark, write_tables(tmp_path, stations=stations, readings=readings)
    )
    expected = [
        ("a", 1, 10.0, 30.0, 1 / 3),
        ("x", 1, 5.0, 0.0, None),
        ("y", 1, 0.0, 5.0, 0.0),
    ]
    assert_rows_equal(
        bias_df.where("station in ('a', 'x', 'y', 'z')").drop("year", "month"), expected
    )


def test_lag_correlation_requires_48_pairs_and_lag_is_positive_for_delayed_neighbour(
    spark, tmp_path
):
    values = [n * n % 17 for n in range(48)]
    readings = make_readings(a=values, b=[None] * 2 + values)
    data_dir = write_tables(
        tmp_path, stations=make_station_rows(a=(0, 0), b=(0, 1)), readings=readings
    )
    assert_rows_equal(
        spatial.neighbour_lag_correlation(spark, data_dir),
        [("a", "b", 2, 48, 1.0), ("b", "a", -2, 48, 1.0)],
    )


def test_map_grid_weights_by_inverse_squared_distance_within_inclusive_5km_radius(
    spark, tmp_path
):
    stations = make_station_rows(p=(1000, 1000), q=(4000, 5000))
    grid_df = spatial.monthly_map_grid(
        spark,
        write_tables(
            tmp_path, stations=stations, readings=make_readings(p=[5, 15], q=[30])
        ),
    )
    expected = [(-2, 1, 10.0), (-1, 1, 10.0), (0, 2, (10 + 30 / 25e6) / (1 + 1 / 25e6))]
    assert_rows_equal(
        grid_df.where("cell_y = 0 and cell_x <= 0").select(
            "cell_x", "n_stations", "aqi"
        ),
        expected,
        1e-12,
    )


def test_level_shifts_require_28_days_and_break_ties_by_earliest_split(spark, tmp_path):
    readings = make_readings(
        step=DAY,
        a=[100] * 30,
        b=[100] * 30,
        moved=[100] * 15 + [200] * 15,
        short=[100] * 27,
    )
    no_shift = (date(2024, 5, 15), 14, 16, 1.0, 1.0)
    expected = [
        ("a", *no_shift),
        ("b", *no_shift),
        ("moved", date(2024, 5, 16), 15, 15, 1.0, 2.0),
    ]
    assert_rows_equal(
        quality.level_shifts(spark, write_tables(tmp_path, readings=readings)), expected
    )


def test_robust_outliers_handle_odd_and_even_counts_and_zero_mad(spark, tmp_path):
    readings = make_readings(
        odd=[100, 9, 10, 10, 11], even=[-100, 1, 2, 3, 4, 5], flat=[900, 5, 5, 5]
    )
    expected = [
        ("odd", MAY, 100.0, 10.0, 1.0, 0.6745 * 90),
        ("even", MAY, -100.0, 2.5, 1.5, 0.6745 * -102.5 / 1.5),
    ]
    assert_rows_equal(
        quality.robust_outliers(spark, write_tables(tmp_path, readings=readings)),
        expected,
    )


def test_worst_days_break_ties_by_name_and_report_previous_rank_outside_top_ten(
    spark, tmp_path
):
    stations = {f"s{n:02}": [100] for n in range(1, 11)}
    readings = make_readings(
        step=DAY, **stations, s00=[100, None, None, 1], s11=[100, 50], Z=[None, 50]
    )
    ranked_df = reports.worst_station_days(
        spark, write_tables(tmp_path, readings=readings)
    )
    expected = [(1, n + 1, f"s{n:02}", None) for n in range(10)]
    expected += [(2, 1, "Z", None), (2, 2, "s11", 12), (4, 1, "s00", None)]
    assert_rows_equal(
        ranked_df.selectExpr("day(date)", "place", "station", "previous_place"),
        expected,
    )


def test_raw_file_audits(spark, tmp_path):
    contents = {
        "aqi_a_kolkata_1.csv": "1,5\nMay-2024\n\n1,1,NA,x\n1,2,3\n",
        "aqi_a_kolkata_2.csv": "May-2024\n1,40,2,3",
        "aqi_b.csv": "May-2024\n1\n2\n2\nJun-2024\n1\n2\n32\nJuly-2024\n1\n",
        "aqi_c.csv": "",
    }
    resent_file = "aqi_a_kolkata_2.csv"
    first_batch = date(2024, 6, 1)
    second_batch = date(2024, 6, 2)
    landing_rows = [
        (resent_file, first_batch, MAY, b"May-2024\n1,40.0,5,NA,7\n1,9,9\n"),
        (resent_file, second_batch, MAY, b""),
    ]
    landing_rows.append(("aqi_new.csv", first_batch, MAY, b"May-2024\n1,1"))
    bronze_rows = [
        (f"kolkata/{name}", content, MAY) for name, content in contents.items()
    ]
    data_dir = write_tables(
        tmp_path, bronze_files=bronze_rows, landing_files=landing_rows
    )

    assert [
        row[2:]
        for row in collect_sorted_rows(raw_files.file_parse_report(spark, data_dir))
    ] == [
        (5, 6, 1, 3, 2, 2, MAY, MAY + HOUR),
        (2, 3, 0, 3, 0, 1, MAY, MAY + 2 * HOUR),
        (10, 0, 0, 0, 0, 0, None, None),
        (0, 0, 0, 0, 0, 0, None, None),
    ]
    blocks_df = raw_files.misfiled_month_blocks(spark, data_dir)
    assert_rows_equal(
        blocks_df, [("kolkata/aqi_b.csv", 6, "b", 5, 1, 2, 2, "Jun-2024")]
    )
    changes_df = raw_files.resend_reading_changes(spark, data_dir)
    expected = [
        (first_batch, 1, 2.0, 5.0, "changed"),
        (first_batch, 2, 3.0, None, "removed"),
        (first_batch, 3, None, 7.0, "added"),
    ]
    expected += [
        (second_batch, hour, aqi, None, "removed")
        for hour, aqi in ((0, 40.0), (1, 5.0), (3, 7.0))
    ]
    assert_rows_equal(
        changes_df.selectExpr(
            "batch_date", "hour(timestamp)", "old_aqi", "new_aqi", "change"
        ),
        expected,
    )


def test_daily_mean_is_exact_and_rounded_across_magnitudes(spark):
    cases = [
        ([1e20, -1e20, 1.0], 0.33),
        ([1e20, 3.0, -1e20], 1.0),
        ([1e308, 1e40, 2.0, -1e308, -1e40, 0.0], 0.33),
        ([1e17, -9e16, -1e16, 0.02], 0.01),
        ([9e18] * 24, 9e18),
        ([1e308, 1e308], 1e308),
        ([1.0, 1.01], 1.01),
        ([-1.0, -1.01], -1.01),
    ]
    actual = collect_sorted_rows(
        compute_daily_stats(
            make_station_days_df(spark, *[values for values, _ in cases])
        ).select("station", "avg_aqi")
    )
    assert [mean for _, mean in actual] == [mean for _, mean in cases]


def test_means_of_finite_values_do_not_overflow(spark):
    days_df = make_station_days_df(spark, [1e308, 1e308])
    assert (
        collect_sorted_rows(
            compute_rolling_means(days_df).select("mean_8h", "mean_24h")
        )
        == [(1e308, 1e308)] * 2
    )
    assert collect_sorted_rows(compute_monthly_stats(days_df).select("mean_aqi")) == [
        (1e308,)
    ]


def test_quality_flags_at_thresholds_and_across_midnight(spark):
    cases = [
        *[(7, "stuck")] * 6,
        *[(8, "ok")] * 5,
        (None, None),
        *[
            (8, "ok"),
            (16, "ok"),
            (8, "ok"),
            (16.5, "spike"),
            (8, "ok"),
            (500, "ok"),
            (0, "range"),
            (501, "range"),
        ],
        *[(999, "range")] * 6,
    ]
    days_df = station_days(
        make_df(
            spark,
            make_hourly_readings("a", MAY - 3 * HOUR, [aqi for aqi, _ in cases]),
            READINGS_SCHEMA,
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            flag_records(days_df).select("timestamp", "aqi", "flag")
        )
    ] == [case for case in cases if case[1]]


def test_history_prefers_feed_and_normalises_only_unregistered_station_names(
    spark, tmp_path
):
    provisional = [("Park", 1.5, 6.0), ("Park", 2.5, 7.0), ("PARK", 2.5, 8.0)]
    data_dir = write_tables(
        tmp_path,
        stations=[(name, None, None, None, None) for name in ("Park", "park")],
        readings=make_hourly_readings(" PARK", MAY, [1], 1)
        + make_hourly_readings("Park", MAY, [2], 2)
        + make_hourly_readings("park", MAY, [3], 3),
        bronze_files=[("kolkata/aqi_Park.csv", "May-2024\n1,4,5\n", MAY)],
        prior_records=[
            (name, MAY + hours * HOUR, aqi) for name, hours, aqi in provisional
        ],
    )
    expected = [
        ("Park", MAY, 1.0, "feed", " PARK", 2),
        ("Park", MAY + HOUR, 5.0, "archive", "Park", 2),
        ("Park", MAY + 2 * HOUR, 8.0, "provisional", "PARK", 1),
        ("park", MAY, 3.0, "feed", "park", 1),
    ]
    assert_rows_equal(
        consolidate_station_history(spark, data_dir, str(tmp_path / "out")), expected
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/history/counts"))
    ) == [(2, 1, 1)]


def test_every_profile_contributes_to_centroids(spark):
    vectors = np.eye(24)[[0] * 3000 + [12] * 3000]
    vectors[-1, 13] = 0.3
    days_df = make_df(
        spark,
        [
            ("a", date(2000, 1, 1) + timedelta(n), vector.tolist())
            for n, vector in enumerate(vectors)
        ],
        STATION_DAYS_SCHEMA,
    )
    profiles_df = days_df.selectExpr(
        "hours AS vector", "array_position(hours, 1D) - 1 AS peak_hour"
    )
    centroids = profiles.fit_centroids(
        profiles_df, profiles.init_centroids(profiles_df, 2), 2
    )
    assert centroids[1, 13] == pytest.approx(0.3 / 3000)


def test_non_converging_fits_raise(monkeypatch):
    with pytest.raises(ArithmeticError):
        conjugate_gradient(lambda x: x * [1.0, 0.0], np.array([1.0, 1.0]), np.ones(2))
    monkeypatch.setattr(
        profiles,
        "lloyd_step",
        lambda *_: IterationResult(np.eye(24)[:2], 0.5, 1.0, None),
    )
    with pytest.raises(ArithmeticError):
        profiles.fit_centroids(None, np.eye(24)[:2], 2)
