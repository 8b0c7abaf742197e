"""Check that jobs write hourly tables from executor tasks, without per-partition work on the driver."""

from datetime import datetime

import pytest

from airledger.jobs.refresh import daily_run, daily_run_on_files
from airledger.plans import publishing
from airledger.schemas import READINGS_SCHEMA
from airledger.streaming import live
from airledger.streaming.hourly import HourlyRecordsJob
from tests.support import (
    HOUR,
    assert_rows_equal,
    write_files,
    make_df,
    make_hourly_readings,
    write_tables,
    detect_file_writers,
)

MAY = datetime(2024, 5, 1)
MATRIX = b"May-2024\n1,10,20\nJune-2024\n1,30\n"


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write source tables that each span two months for a single station."""
    return write_tables(
        tmp_path / "input",
        readings=make_hourly_readings("a", MAY - HOUR, [1, 2]),
        bronze_files=[("kolkata/aqi_a.csv", MATRIX.decode(), MAY)],
        landing_files=[("aqi_a.csv", MAY.date(), MAY, MATRIX)],
        prior_records=[("a", MAY - HOUR, 1.0), ("a", MAY, 2.0)],
    )


def test_hourly_records_job_writes_from_tasks_and_keeps_lowest_reading_ids(
    spark, tmp_path
):
    job = HourlyRecordsJob(spark, str(tmp_path))
    job.apply(
        make_df(spark, make_hourly_readings("a", MAY, [1, 2, 3], 10), READINGS_SCHEMA),
        0,
    )
    assert detect_file_writers(tmp_path / "aqi/live_records") == ["tasks"]
    job.apply(
        make_df(
            spark,
            make_hourly_readings("a", MAY, [4], 5)
            + make_hourly_readings("a", MAY + 2 * HOUR, [5, 6], 20),
            READINGS_SCHEMA,
        ),
        1,
    )
    assert_rows_equal(
        job.result().select("reading_id", "aqi"),
        [(5, 4.0), (11, 2.0), (12, 3.0), (21, 6.0)],
    )


def test_refresh_over_existing_silver_writes_from_tasks(spark, data_dir, tmp_path):
    runs_df = publishing.refresh_over_existing_silver(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        runs_df.select("run_no", "n_records", "n_partitions"), [(1, 2, 2), (2, 3, 2)]
    )
    assert detect_file_writers(tmp_path / "aqi/records") == ["tasks"] * 2


def test_publish_hourly_records_writes_from_tasks(spark, data_dir, tmp_path):
    records_df = publishing.publish_hourly_records(spark, data_dir, str(tmp_path))
    assert_rows_equal(records_df.select("month", "aqi"), [(4, 1.0), (5, 2.0)])
    assert detect_file_writers(tmp_path / "aqi/records") == ["tasks"] * 2


def test_daily_run_writes_from_tasks(spark, tmp_path):
    landing_dirs = {
        MAY.date(): write_files(tmp_path / "landing", {"aqi_a.csv": MATRIX})
    }
    _, report = daily_run(
        spark, landing_dirs, str(tmp_path / "bronze"), str(tmp_path), quiet_seconds=0
    )
    assert (
        report.n_records == 3
        and detect_file_writers(tmp_path / "aqi/records") == ["tasks"] * 2
    )


def test_refresh_on_arrival_writes_from_tasks(spark, data_dir, tmp_path):
    daily_df = live.refresh_on_arrival(spark, data_dir, str(tmp_path))
    assert_rows_equal(daily_df.select("month", "avg_aqi"), [(5, 15.0), (6, 30.0)])
    assert detect_file_writers(tmp_path / "aqi/records") == ["tasks"] * 2


def test_daily_run_on_files_writes_from_tasks(spark, tmp_path):
    landing_dirs = {
        MAY.date(): write_files(tmp_path / "landing", {"aqi_a.csv": MATRIX})
    }
    _, report = daily_run_on_files(
        spark, landing_dirs, str(tmp_path / "bronze"), str(tmp_path)
    )
    assert (
        report.n_records == 3
        and detect_file_writers(tmp_path / "aqi/records") == ["tasks"] * 2
    )


def test_refresh_silver_writes_from_tasks(spark, data_dir, tmp_path):
    daily_df = publishing.refresh_silver(spark, data_dir, str(tmp_path))
    assert_rows_equal(daily_df.select("month", "obs_count"), [(5, 2), (6, 1)])
    assert detect_file_writers(tmp_path / "aqi/records") == ["tasks"] * 2
