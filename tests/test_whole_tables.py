"""Test that the hourly table is written from station-day rows and read without listing its files on the driver."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from airledger.jobs.refresh import bucket_report, daily_run_on_files
from airledger.operators.records import to_hourly_records, build_hourly_records
from airledger.plans import publishing
from airledger.schemas import PRIOR_RECORDS_SCHEMA
from airledger.sources import small_partitions
from airledger.sources.bucket import FileBucket
from airledger.sources.partitioned import PartitionedTable
from airledger.sources.silver import SilverStore
from airledger.sources.swaps import READY, SWAP_PREFIX, IncompleteSwapError
from airledger.streaming import live
from tests.support import (
    STATION_DAYS_SCHEMA,
    HOUR,
    assert_rows_equal,
    list_data_files,
    write_files,
    make_df,
    collect_sorted_rows,
    make_hourly_readings,
    write_tables,
)

MAY = datetime(2024, 5, 1)
MATRIX = b"May-2024\n1,10,20,NA,40\nJune-2024\n1,30\n"
EDGE_CASE_PARTITION_VALUES = [
    "007",
    " a+b ",
    "a/b=c%20",
    "..",
    "_x",
    "ক\t\x7f\"#'*:?\\{}[]^",
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write input tables that each contain four hourly readings for one station, spanning two days."""
    return write_tables(
        tmp_path / "input",
        readings=make_hourly_readings("a", MAY - HOUR, [1, 2, 3, 4]),
        bronze_files=[("kolkata/aqi_a.csv", MATRIX.decode(), MAY)],
        landing_files=[("aqi_a.csv", MAY.date(), MAY, MATRIX)],
        prior_records=[("b", MAY + offset * HOUR, 1.0) for offset in range(-1, 3)],
    )


@pytest.fixture
def handed_over(monkeypatch) -> list[int]:
    """Record the row count each write passes to Arrow, and fail the test if the driver lists an hourly table."""
    row_counts = []
    original_write = small_partitions.write_partitions
    original_read = PartitionedTable.read

    def counting_write(df, *args):
        row_counts.append(df.count())
        original_write(df, *args)

    def guarded_read(table):
        assert (
            "station" not in table.partition_by
        ), "Spark's driver lists every station and month"
        return original_read(table)

    monkeypatch.setattr(small_partitions, "write_partitions", counting_write)
    monkeypatch.setattr(PartitionedTable, "read", guarded_read)
    return row_counts


@pytest.mark.parametrize("by_tasks", [True, False])
def test_station_days_are_stored_as_hourly_records(
    spark, tmp_path, monkeypatch, by_tasks
):
    monkeypatch.setattr(small_partitions, "tasks_can_write", lambda _: by_tasks)
    # In the session time zone, DST skips an hour on the second date and repeats one on the third.
    dates = [date(1500, 3, 1), date(2024, 3, 10), date(2024, 11, 3)]
    hourly_arrays = [
        [float(hour) for hour in range(24)],
        [None, -0.5] + [None] * 21 + [7.0],
        [3.0],
        [None] * 24,
        [],
        None,
    ]
    rows = [
        (f"s{station_index}", day, hourly_values)
        for station_index, hourly_values in enumerate(hourly_arrays)
        for day in dates
    ]
    silver = SilverStore(spark, str(tmp_path))
    station_days_df = make_df(spark, rows, STATION_DAYS_SCHEMA)
    silver.publish(station_days_df, daily=False)
    assert_rows_equal(
        silver.records.read(),
        collect_sorted_rows(build_hourly_records(station_days_df)),
    )
    assert_rows_equal(
        silver.records.read_whole(),
        collect_sorted_rows(build_hourly_records(station_days_df)),
    )
    assert len(list_data_files(tmp_path)) == 9
    with pytest.raises(PySparkException, match="required column timestamp is null"):
        silver.publish(
            make_df(spark, [("a", None, [1.0])], STATION_DAYS_SCHEMA), daily=False
        )


def test_read_whole_matches_native_spark_read(spark, tmp_path, monkeypatch):
    table = SilverStore(spark, str(tmp_path)).records
    assert table.read_whole().collect() == []
    rows = [
        (station, ts, 1.5)
        for station in EDGE_CASE_PARTITION_VALUES
        for ts in (datetime(1500, 3, 1), datetime(2024, 3, 10, 2, 30))
    ]
    table.overwrite(to_hourly_records(make_df(spark, rows, PRIOR_RECORDS_SCHEMA)))
    with monkeypatch.context() as patch:
        patch.setattr(small_partitions, "tasks_can_write", lambda _: False)
        table.append(
            to_hourly_records(
                make_df(
                    spark,
                    [
                        (station, datetime(2024, 3, 11), 2.5)
                        for station in EDGE_CASE_PARTITION_VALUES
                    ],
                    PRIOR_RECORDS_SCHEMA,
                )
            )
        )
    # Simulate leftover files that are not valid Parquet.
    for filename, content in {
        ".draft": b"half",
        "_note": b"text",
        "empty.parquet": b"",
    }.items():
        (tmp_path / "aqi/records/year=2024/month=3/station=007" / filename).write_bytes(
            content
        )
    monkeypatch.setattr(small_partitions, "BATCH_ROWS", 2)

    assert table.read_whole().schema == table.read().schema
    for columns in (table.schema.names, ["aqi", "station"], ["month"]):
        assert_rows_equal(
            table.read_whole(*columns),
            collect_sorted_rows(table.read().select(*columns)),
        )


def test_read_whole_fails_on_concurrent_modification(spark, tmp_path):
    table = SilverStore(spark, str(tmp_path)).records
    table.overwrite(
        to_hourly_records(make_df(spark, [("a", MAY, 1.0)], PRIOR_RECORDS_SCHEMA))
    )
    stale_df = table.read_whole()
    table.overwrite(
        to_hourly_records(make_df(spark, [("a", MAY, 2.0)], PRIOR_RECORDS_SCHEMA))
    )
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        stale_df.collect()
    (tmp_path / f"aqi/{SWAP_PREFIX}1/records").mkdir(parents=True)
    (tmp_path / f"aqi/{SWAP_PREFIX}1/{READY}").touch()
    with pytest.raises(IncompleteSwapError):
        table.read_whole()


def test_publish_hourly_records_writes_station_days_and_avoids_driver_listing(
    spark, data_dir, tmp_path, handed_over
):
    records_df = publishing.publish_hourly_records(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        records_df.select("month", "aqi"), [(4, 1.0), (5, 2.0), (5, 3.0), (5, 4.0)]
    )
    assert handed_over == [2]


def test_refresh_summary_avoids_driver_listing(spark, data_dir, tmp_path, handed_over):
    runs_df = publishing.refresh_over_existing_silver(spark, data_dir, str(tmp_path))
    actual_df = runs_df.select(
        "run_no", "n_records", "n_partitions", "first_ts", "last_ts"
    )
    assert_rows_equal(
        actual_df,
        [(1, 4, 2, MAY - HOUR, MAY + 2 * HOUR), (2, 4, 2, MAY, datetime(2024, 6, 1))],
    )
    assert handed_over == [4, 2]


def test_bucket_report_avoids_driver_listing(spark, tmp_path, handed_over):
    landing_dirs = {
        MAY.date(): write_files(tmp_path / "landing", {"aqi_a.csv": MATRIX})
    }
    bronze_dir = str(tmp_path / "bronze")
    daily_run_on_files(spark, landing_dirs, bronze_dir, str(tmp_path))
    report_df = bucket_report(
        FileBucket(spark, bronze_dir), SilverStore(spark, str(tmp_path))
    )
    assert_rows_equal(
        report_df.select(
            "station", "station_records", "station_days", "station_mean_aqi"
        ),
        [("a", 4, 2, 25.0)],
    )
    assert handed_over == [2]


def test_refresh_on_arrival_passes_station_days_to_writer(
    spark, data_dir, tmp_path, handed_over
):
    live.refresh_on_arrival(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        SilverStore(spark, str(tmp_path)).records.read_whole("aqi"),
        [(10.0,), (20.0,), (30.0,), (40.0,)],
    )
    assert handed_over == [2]


def test_refresh_silver_passes_station_days_to_writer(
    spark, data_dir, tmp_path, handed_over
):
    daily_df = publishing.refresh_silver(spark, data_dir, str(tmp_path))
    assert_rows_equal(daily_df.select("month", "obs_count"), [(5, 3), (6, 1)])
    assert handed_over == [2]
