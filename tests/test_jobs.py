"""End-to-end tests for the ingest, refresh and export jobs and their CLI."""

import hashlib
import threading
import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airledger.cli import main
from airledger.filesystem import Location
from airledger.functions.file_names import FileNaming
from airledger.jobs.export import export_matrices, read_exported_days
from airledger.jobs.ingest import ingest, ingest_batches
from airledger.jobs.refresh import refresh, refresh_from_folder
from airledger.plans.feed import validate_readings
from airledger.schemas import SchemaMismatchError
from airledger.sources.bronze import BronzeNotReadyError, BronzeStore
from airledger.sources.silver import PublishReport, SilverStore
from tests.support import (
    STATION_DAYS_SCHEMA,
    assert_rows_equal,
    list_data_files,
    write_files,
    make_df,
    collect_sorted_rows,
    make_hourly_readings,
    write_tables,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
WEDNESDAY = date(2024, 1, 3)
MAY = b"May-2020\n1,10,20\n"
JUNE = b"June-2020\n2,30\n"


def read_bronze_rows(spark, bronze_dir: Path) -> list[tuple]:
    return collect_sorted_rows(
        BronzeStore(spark, str(bronze_dir))
        .files()
        .select("path", "content", "batch_date")
    )


def test_ingest_copies_only_top_level_csv_files_byte_for_byte(spark, tmp_path):
    csv_files = {
        "b.csv": b"\xff\x00\r\n",
        "A.CSV": b"a",
        ".hidden.csv": b"h",
        "_x.csv": b"x",
        "e 5%:ü[1].csv": b"",
    }
    landing = write_files(
        tmp_path / "in coming",
        csv_files | {"n.txt": b"", "sub/c.csv": b"c", "dir.csv/d.csv": b"d"},
    )
    report = ingest(
        spark, landing, str(tmp_path / "bronze"), MONDAY, FileNaming("city")
    )

    assert report.stored == {MONDAY: 5}
    assert [row.path for row in report.paths.collect()] == [
        f"city/{name}" for name in sorted(csv_files)
    ]
    expected = [
        (f"city/{name}", len(data), hashlib.sha256(data).hexdigest(), MONDAY)
        for name, data in csv_files.items()
    ]
    assert_rows_equal(
        BronzeStore(spark, str(tmp_path / "bronze")).inventory(), expected
    )


def test_ingest_keeps_latest_batch_per_path_regardless_of_run_order(spark, tmp_path):
    first_dir = write_files(tmp_path / "first", {"a.csv": b"old", "b.csv": b"kept"})
    second_dir = write_files(tmp_path / "second", {"a.csv": b""})
    for landing, batch_date in [
        (second_dir, TUESDAY),
        (first_dir, MONDAY),
        (second_dir, TUESDAY),
    ]:
        ingest(spark, landing, str(tmp_path / "bronze"), batch_date)
    assert read_bronze_rows(spark, tmp_path / "bronze") == [
        ("kolkata/a.csv", b"", TUESDAY),
        ("kolkata/b.csv", b"kept", MONDAY),
    ]


def test_batch_without_csv_files_fails_without_affecting_other_batches(spark, tmp_path):
    landing_dirs = {
        MONDAY: str(tmp_path / "absent"),
        TUESDAY: write_files(tmp_path / "notes", {"n.txt": b""}),
        WEDNESDAY: write_files(tmp_path / "good", {"a.csv": b"1"}),
    }
    with pytest.raises(FileNotFoundError, match="does not exist"):
        ingest(spark, landing_dirs[MONDAY], str(tmp_path / "bronze"), MONDAY)
    assert not (tmp_path / "bronze").exists()

    report = ingest_batches(spark, landing_dirs, str(tmp_path / "bronze"))
    assert (
        report.stored == {WEDNESDAY: 1}
        and "holds no CSV file" in report.failed[TUESDAY]
    )
    assert read_bronze_rows(spark, tmp_path / "bronze") == [
        ("kolkata/a.csv", b"1", WEDNESDAY)
    ]


def test_bronze_readiness_requires_csv_file_and_quiet_period(spark, tmp_path):
    bronze = BronzeStore(spark, str(tmp_path / "bronze"))
    with pytest.raises(BronzeNotReadyError, match="no CSV file"):
        bronze.wait_until_settled(FileNaming(), quiet_seconds=0, timeout_seconds=0)

    ingest(
        spark,
        write_files(tmp_path / "landing", {"a.csv": b"1"}),
        bronze.location.uri,
        MONDAY,
    )
    stop_event = threading.Event()

    def write_until_stopped() -> None:
        while not stop_event.wait(0.02):
            (tmp_path / "bronze" / f"_upload-{time.time_ns()}").touch()

    writer = threading.Thread(target=write_until_stopped)
    writer.start()
    try:
        with pytest.raises(BronzeNotReadyError, match="still changing"):
            bronze.wait_until_settled(FileNaming(), quiet_seconds=1, timeout_seconds=2)
    finally:
        stop_event.set()
        writer.join()
    bronze.wait_until_settled(FileNaming(), quiet_seconds=0.2, timeout_seconds=60)


def test_refresh_partitions_output_skips_empty_input_and_drops_stale_partitions(
    spark, tmp_path
):
    bucket = tmp_path / "a bucket"
    silver = tmp_path / "silver"
    write_files(
        bucket / "both",
        {"aqi_007.csv": MAY + JUNE, "aqi_b 5%.csv": MAY, "old=1/aqi_c.csv": MAY},
    )
    write_files(bucket / "none", {"weather.csv": MAY, "aqi_d.csv": b"<html>"})
    write_files(bucket / "june", {"aqi_007.csv": JUNE})

    def run_refresh(prefix: str) -> PublishReport:
        return refresh_from_folder(spark, str(bucket), str(silver), FileNaming(prefix))

    def list_partitions() -> list[str]:
        return [str(Path(file).parent) for file in list_data_files(silver / "aqi")]

    assert run_refresh("both") == PublishReport(n_records=5, n_stations=2)
    assert list_partitions() == [
        "daily/year=2020/month=5",
        "daily/year=2020/month=6",
        "records/year=2020/month=5/station=007",
        "records/year=2020/month=5/station=b 5%25",
        "records/year=2020/month=6/station=007",
    ]
    files_before = list_data_files(silver)
    assert {
        pq.ParquetFile(silver / file).metadata.row_group(0).column(0).compression
        for file in files_before
    } == {"SNAPPY"}

    assert not run_refresh("none").replaced and not run_refresh("absent").replaced
    assert list_data_files(silver) == files_before

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        run_refresh("june/")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert list_partitions() == [
        "daily/year=2020/month=6",
        "records/year=2020/month=6/station=007",
    ]
    record = ("007", datetime(2020, 6, 2), 30.0, date(2020, 6, 2), 2020, 6, 2)
    assert_rows_equal(SilverStore(spark, str(silver)).records.read(), [record])


def test_cli_ingests_refreshes_recovers_and_verifies_silver(
    spark, tmp_path, monkeypatch, capsys
):
    bronze = str(tmp_path / "bronze")
    silver = str(tmp_path / "silver")
    store_args = ["--bronze", bronze, "--silver", silver]
    landing = write_files(tmp_path / "landing", {"aqi_a.csv": MAY})
    assert (
        main(
            [
                "daily",
                "--landing",
                landing,
                *store_args,
                "--quiet-seconds",
                "0",
                "--batch-date",
                "2024-01-01",
            ]
        )
        == 0
    )
    assert (
        capsys.readouterr().out
        == "kolkata/aqi_a.csv\nStored 1 files.\nPublished 2 hourly records of 1 stations.\n"
    )

    assert (
        main(["ingest", "--landing", str(tmp_path / "absent"), "--bronze", bronze]) == 1
    )
    assert (
        main(
            [
                "ingest",
                "--landing",
                write_files(tmp_path / "landing", {"aqi_a.csv": JUNE}),
                "--bronze",
                bronze,
            ]
        )
        == 0
    )

    original_move_to = Location.move_to

    def fail_on_daily_move(source: Location, target: Location) -> None:
        if "/daily/" in target.uri:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_daily_move)
        refresh(spark, bronze, silver)
    assert (
        main(["verify", "--silver", silver]) == 1
        and "half done" in capsys.readouterr().err
    )
    assert (
        main(["recover", "--silver", silver]) == 0
        and main(["verify", "--silver", silver]) == 0
    )
    assert main(["refresh", *store_args]) == 0
    assert main(["verify", "--silver", silver]) == 0


def test_cli_run_writes_pipeline_output_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        readings=make_hourly_readings(
            "a", datetime(2024, 1, 1), [1, None, None, None, 5]
        ),
    )
    assert (
        main(
            [
                "run",
                "outage_gaps",
                "--data",
                data_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out" / "outage_gaps")[
        "missing_hours"
    ].to_pylist() == [3]


def test_export_round_trips_losslessly(spark, tmp_path):
    values = [0.1 + 0.2, -0.0, 1e-320, 1.7e308, 123456789.125, None] * 4
    names = [
        "007",
        " a ",
        "5%2F=+.csv",
        "x_kolkata_y",
        "a/b",
        "_kolkata_encoded",
        "süd",
    ]
    dates = [
        date(1, 1, 1),
        date(2023, 12, 31),
        date(2024, 12, 1),
        date(2024, 12, 2),
        date(9999, 12, 31),
    ]
    days = [(name, day, values) for name in names for day in dates]
    export_dir = tmp_path / "export"

    assert (
        export_matrices(make_df(spark, days, STATION_DAYS_SCHEMA), str(export_dir))
        == len(names)
        == len(list(export_dir.iterdir()))
    )
    assert_rows_equal(read_exported_days(spark, str(export_dir)), days, tolerance=0)
    first_fields = [
        line.split(",")[0]
        for line in (export_dir / "aqi_007_kolkata.csv").read_text().splitlines()
    ]
    assert first_fields[3:10] == [
        "Year",
        "December-2023",
        "31",
        "Year",
        "December-2024",
        "1",
        "2",
    ]


def test_validate_readings_raises_on_schema_mismatch(spark, tmp_path):
    spark.sql("SELECT 1L AS reading_id, 'a' AS station, 'noon' AS ts").write.parquet(
        str(tmp_path / "readings.parquet")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="ts: expected timestamp_ntz, found string; aqi: expected double",
    ):
        validate_readings(spark, str(tmp_path))
