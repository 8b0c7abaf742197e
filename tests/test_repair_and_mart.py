"""Tests for repairing the daily table and loading the star schema."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airledger.cli import main
from airledger.filesystem import Location
from airledger.functions.clock import calendar_columns
from airledger.jobs import mart
from airledger.jobs.mart import MartIntegrityError, DashboardMart
from airledger.jobs.repair import repair_daily, repair_log_table
from airledger.operators.records import to_hourly_records
from airledger.schemas import (
    AQI_BANDS_SCHEMA,
    PRIOR_DAILY_SCHEMA,
    PRIOR_RECORDS_SCHEMA,
    STATIONS_SCHEMA,
)
from airledger.sources.partitioned import PartitionedTable
from airledger.sources.silver import SilverStore
from airledger.sources.swaps import IncompleteSwapError
from tests.support import (
    STATION_DAYS_SCHEMA,
    list_data_files,
    make_df,
    collect_sorted_rows,
    make_hourly_readings,
    write_tables,
)


def month_start(month: int) -> date:
    return date(2024, month, 1)


def stop(*_, **__) -> None:
    raise InterruptedError


@pytest.fixture
def stale(spark, tmp_path) -> SilverStore:
    """Return a silver store with a stale daily table.

    January is correct, February is incorrect, March is missing, and April has no hourly records.
    """
    silver = SilverStore(spark, str(tmp_path))
    hourly_rows = [("007", datetime(2024, month, 1), 0.0) for month in (1, 2, 3)] + [
        ("7", datetime(2024, 2, 1), 5.0)
    ]
    daily_rows = [
        ("007", month_start(month), aqi, 0.0, aqi, 1)
        for month, aqi in [(1, -0.0), (2, math.nan), (4, 9.0)]
    ]
    daily_rows.append(("7", month_start(2), 5.0, 5.0, 5.0, 1))
    silver.records.overwrite(
        to_hourly_records(make_df(spark, hourly_rows, PRIOR_RECORDS_SCHEMA))
    )
    silver.daily.overwrite(
        make_df(spark, daily_rows, PRIOR_DAILY_SCHEMA).withColumns(
            calendar_columns("date")
        )
    )
    return silver


@pytest.mark.parametrize("stopped_in", [None, "_journal_thinned_periods", "_apply"])
def test_repair_rewrites_only_mismatched_months_and_logs_each_row_once(
    tmp_path, stale, monkeypatch, capsys, stopped_in
):
    unaffected_files = [
        file
        for file in list_data_files(tmp_path / "aqi")
        if "records" in file or "month=1" in file
    ]
    if stopped_in:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(PartitionedTable, stopped_in, stop)
            repair_daily(stale)
    assert main(["repair", "--silver", stale.location]) == 0

    expected = [("007", 1, 0.0), ("007", 2, 0.0), ("007", 3, 0.0), ("7", 2, 5.0)]
    assert (
        collect_sorted_rows(stale.daily.read().select("station", "month", "avg_aqi"))
        == expected
    )
    repair_log_df = (
        repair_log_table(stale)
        .read()
        .select("month", "action", F.col("old.max_aqi").cast("string"), "new.max_aqi")
    )
    assert collect_sorted_rows(repair_log_df) == [
        (2, "updated", "NaN", 0.0),
        (3, "inserted", None, 0.0),
        (4, "deleted", "9.0", None),
    ]
    files = list_data_files(tmp_path / "aqi")
    assert set(unaffected_files) < set(files) and not any(
        "month=4" in file for file in files
    )
    if not stopped_in:
        assert capsys.readouterr().out == "1 deleted, 1 inserted, 1 updated\n"
        assert (
            repair_daily(stale).isEmpty() and list_data_files(tmp_path / "aqi") == files
        )


def load(
    dashboard: DashboardMart,
    load_no: int,
    aqi_by_station: dict[str, float],
    district_by_station: dict[str, str | None],
) -> None:
    spark = dashboard.spark
    days_df = make_df(
        spark,
        [(name, month_start(2), [aqi] * 24) for name, aqi in aqi_by_station.items()],
        STATION_DAYS_SCHEMA,
    )
    stations_df = make_df(
        spark,
        [
            (name, district, None, None, None)
            for name, district in district_by_station.items()
        ],
        STATIONS_SCHEMA,
    )
    dashboard.load(
        days_df,
        stations_df,
        make_df(spark, [("clear", 0), ("hazy", 100)], AQI_BANDS_SCHEMA),
        load_no,
    )


def test_station_surrogate_keys_are_stable_across_interrupted_and_retried_loads(
    spark, tmp_path, monkeypatch
):
    dashboard = DashboardMart(spark, str(tmp_path))
    load(dashboard, 1, {"m": 5.0, "unlisted": 1.0}, {"m": "north", "silent": None})
    second_load_args = 2, {"a": -1.0, "m": 100.0}, {"m": "south", "unlisted": "east"}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", stop)
        load(dashboard, *second_load_args)
    with pytest.raises(IncompleteSwapError):
        dashboard.star.read()
    load(dashboard, *second_load_args)

    assert collect_sorted_rows(dashboard.star.stations.read().drop("site_type")) == [
        (1, "m", 1, True, "south"),
        (2, "silent", 1, False, "unknown"),
        (3, "unlisted", 1, True, "east"),
        (4, "a", 2, False, "unknown"),
    ]
    facts_df = dashboard.star.read().select(
        "station_key", "date_key", "weekday", "band"
    )
    assert collect_sorted_rows(facts_df) == [
        (1, 20240201, 4, "hazy"),
        (4, 20240201, 4, None),
    ]
    assert dashboard.star.dates.read().count() == 29


def test_failed_validation_leaves_mart_unchanged(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "data", readings=make_hourly_readings("a", datetime(2024, 1, 1), [1])
    )
    assert (
        main(["mart", "--data", data_dir, "--silver", str(tmp_path), "--load-no", "1"])
        == 0
    )
    files_before = list_data_files(tmp_path / "mart")
    build_date_dim = mart._date_dimension
    build_band_dim = mart._band_dimension
    monkeypatch.setattr(
        mart,
        "_date_dimension",
        lambda daily_df: build_date_dim(daily_df).where("day > 1"),
    )
    monkeypatch.setattr(
        mart,
        "_band_dimension",
        lambda bands_df: build_band_dim(
            bands_df.union(bands_df.where("band = 'hazy'"))
        ),
    )
    with pytest.raises(
        MartIntegrityError,
        match="1 repeated band, 1 repeated band_key, 1 unknown date_key",
    ):
        load(DashboardMart(spark, str(tmp_path)), 2, {"b": 1.0}, {})
    assert list_data_files(tmp_path / "mart") == files_before and len(files_before) == 4
