"""Tests for bronze read pruning, path validation in plain-file buckets, and quarantining of resent files."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airledger.cli import main
from airledger.functions.file_names import FileNaming
from airledger.jobs.holdback import quarantine_table, store_or_quarantine
from airledger.jobs.ingest import ingest
from airledger.operators.deliveries import select_csv_deliveries
from airledger.schemas import LANDING_FILES_SCHEMA
from airledger.sources import bronze
from airledger.sources.bronze import BronzeStore
from airledger.sources.bucket import FileBucket
from airledger.sources.silver import SilverStore
from airledger.streaming.arrivals import IncrementalRefreshJob
from tests.support import assert_rows_equal, write_files, make_df, collect_sorted_rows

MAY = datetime(2020, 5, 1)


def make_batch_date(day: int) -> date:
    return date(2024, 1, day)


def make_deliveries_df(spark, *files: tuple[str, int, bytes]):
    rows = [
        (f"aqi_{name}.csv", make_batch_date(day), MAY, content)
        for name, day, content in files
    ]
    return select_csv_deliveries(make_df(spark, rows, LANDING_FILES_SCHEMA))


def make_csv_content(*days: int, value: int = 1) -> bytes:
    return "\n".join(["May-2020", *[f"{day},{value}" for day in days]]).encode()


@pytest.fixture
def bytes_read(spark):
    """Yield a function that returns the total bytes Hadoop has read from local files.

    Vectored reads are disabled because Hadoop's statistics do not count them.
    """
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    yield lambda: sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def test_incremental_refresh_bytes_read_do_not_scale_with_station_count(
    spark, tmp_path, monkeypatch, bytes_read
):
    # A single bucket rules out partition pruning, so data skipping relies on the sort order within files.
    monkeypatch.setattr(bronze, "BUCKETS", 1)
    read_sizes = []
    for n_stations in (200, 1000):
        job = IncrementalRefreshJob(
            spark,
            str(tmp_path / f"bronze{n_stations}"),
            str(tmp_path / f"silver{n_stations}"),
        )
        job.apply(make_deliveries_df(spark, ("500x", 1, make_csv_content(1))), 0)
        other_files = [
            (str(n * 7919 % 1000), 1, random.Random(n).randbytes(50_000))
            for n in range(n_stations)
        ]
        job.bronze.put(
            make_deliveries_df(spark, *other_files, ("500x", 1, make_csv_content(1)))
        )
        bytes_before = bytes_read()
        job.apply(
            make_deliveries_df(spark, ("500x", 2, make_csv_content(1, value=2))), 1
        )
        read_sizes.append(bytes_read() - bytes_before)
        assert collect_sorted_rows(job.result().select("station", "avg_aqi")) == [
            ("500x", 2.0)
        ]
    assert (
        read_sizes[1] < 1.5 * read_sizes[0]
        and 0 < read_sizes[1] < job.bronze.location.usage()[1] / 20
    )


def test_station_lookup_uses_range_filters_and_bucket_pruning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bronze, "BUCKETS", 3)
    monkeypatch.setattr(bronze, "RANGES_PER_BUCKET", 2)
    store = BronzeStore(spark, str(tmp_path))
    store.put(
        make_deliveries_df(
            spark,
            *[(f"{n:03}_kolkata_{part}", 1, b"") for n in range(60) for part in "ab"],
        )
    )
    stations = [f"{n:03}" for n in range(0, 60, 3)]
    versions_df = store.versions_near(
        make_deliveries_df(spark, *[(name, 2, b"") for name in [*stations, "absent"]])
    )
    assert collect_sorted_rows(versions_df.select("path")) == [
        (f"kolkata/aqi_{n}_kolkata_{part}.csv",) for n in stations for part in "ab"
    ]
    input_files = store.versions_near(
        make_deliveries_df(spark, ("007", 2, b""))
    ).inputFiles()
    assert sum("bucket=" in file for file in input_files) == 1


def test_legacy_store_without_station_column_falls_back_to_full_scan(spark, tmp_path):
    BronzeStore(spark, str(tmp_path / "new")).put(
        make_deliveries_df(spark, ("a", 1, b"old"))
    )
    spark.read.parquet(str(tmp_path / "new")).drop("station").write.partitionBy(
        "bucket"
    ).parquet(str(tmp_path / "old"))
    store = BronzeStore(spark, str(tmp_path / "old"))
    store.put(make_deliveries_df(spark, ("a", 2, b"new")))
    assert_rows_equal(
        store.versions_near(make_deliveries_df(spark, ("a", 3, b""))).select("content"),
        [(b"new",), (b"old",)],
    )


def test_file_bucket_rejects_invalid_paths_deterministically(spark, tmp_path):
    def put_paths(*paths: str) -> dict[str, str]:
        files_df = spark.range(1).select(
            F.explode(F.lit(list(paths))).alias("path"), F.lit("x").alias("content")
        )
        return dict(
            collect_sorted_rows(
                FileBucket(spark, str(tmp_path / "bucket")).put(files_df)
            )
        )

    valid_paths = ["meta/x/y/z.csv", "meta/x.csv", "n" * 255, "x.airledger-draft"]
    invalid_paths = {
        "meta/x": "is_folder",
        "meta": "is_folder",
        "é" * 128: "too_long",
        "a/" * 512 + "a": "too_long",
    }
    invalid_paths |= dict.fromkeys(
        ["../out.csv", "/top.csv", "meta/x.csv/", "a/./b", "nul\0", ""], "bad_name"
    )
    assert (
        put_paths(*valid_paths, *invalid_paths)
        == invalid_paths
        == put_paths(*invalid_paths, *valid_paths)
    )
    assert put_paths("meta/x.csv", "meta/x.csv/new", "meta/x/y") == {
        "meta/x.csv/new": "below_file",
        "meta/x/y": "is_folder",
    }
    assert collect_sorted_rows(FileBucket(spark, str(tmp_path / "bucket")).files()) == [
        (path, b"x") for path in sorted(valid_paths)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["bucket"]


def test_ingest_reports_rejected_files(spark, tmp_path):
    bucket = write_files(
        tmp_path / "bucket", {"city/taken.csv/old.csv": b"old", "town": b""}
    )
    landing = write_files(tmp_path / "landing", {"taken.csv": b"12", "free.csv": b"3"})
    report = ingest(
        spark, landing, bucket, make_batch_date(1), FileNaming("city"), plain_files=True
    )
    assert report.stored == {make_batch_date(1): 1} and collect_sorted_rows(
        report.paths
    ) == [(make_batch_date(1), "city/free.csv", 1)]
    assert collect_sorted_rows(report.left_out) == [
        (make_batch_date(1), "city/taken.csv", 2, "is_folder")
    ]

    report = ingest(
        spark, landing, bucket, make_batch_date(1), FileNaming("town"), plain_files=True
    )
    assert (
        report.stored == {make_batch_date(1): 0}
        and [row.reason for row in report.left_out.collect()] == ["below_file"] * 2
    )


def test_plain_files_and_bronze_store_produce_same_silver(spark, tmp_path):
    landing = write_files(
        tmp_path / "landing",
        {f"aqi_{n}.csv": make_csv_content(1, value=n) for n in range(5)},
    )
    tables = []
    for flags in ([], ["--plain-files"]):
        bronze_dir, silver_dir = (
            str(tmp_path / f"{name}{len(flags)}") for name in ("bronze", "silver")
        )
        assert (
            main(["ingest", "--landing", landing, "--bronze", bronze_dir, *flags]) == 0
        )
        assert (
            main(["refresh", "--bronze", bronze_dir, "--silver", silver_dir, *flags])
            == 0
        )
        tables.append(
            collect_sorted_rows(SilverStore(spark, silver_dir).records.read())
        )
    assert tables[0] == tables[1] and len(tables[0]) == 5
    assert (tmp_path / "bronze1/kolkata/aqi_3.csv").read_bytes() == make_csv_content(
        1, value=3
    )


def test_quarantined_resend_leaves_bronze_unchanged_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    quarantine_dir = str(tmp_path / "quarantine")
    store.adopt(make_deliveries_df(spark, ("a", 1, make_csv_content(1, 2))))
    # The first resend has a line for day 2 but no reading. The third resend is compared with the second, not the first.
    versions = [
        make_csv_content(1, 3, 4) + b"\n2,NA,x",
        make_csv_content(1, 2, value=7),
        make_csv_content(1, 2, 3),
        b"",
    ]
    files_df = make_deliveries_df(
        spark, *[("a", day, content) for day, content in enumerate(versions, 1)]
    )
    original_put = BronzeStore.put

    def fail_after_partial_put(self: BronzeStore, accepted_df) -> None:
        original_put(self, accepted_df.where(F.col("batch_date") == make_batch_date(3)))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BronzeStore, "put", fail_after_partial_put)
        store_or_quarantine(files_df, store, quarantine_dir)
    report = store_or_quarantine(files_df, store, quarantine_dir)

    expected = [("held", 3, 2), ("stored", 2, 2), ("stored", 3, 2), ("held", 0, 3)]
    assert (
        report.verdicts.orderBy("batch_date")
        .select("status", "n_days", "n_days_before")
        .collect()
        == expected
    )
    assert list(report.held.values()) == [1, 0, 0, 1] and list(
        report.stored.values()
    ) == [0, 1, 1, 0]
    assert collect_sorted_rows(store.files().select("content")) == [(versions[2],)]
    quarantined_df = (
        quarantine_table(spark, quarantine_dir)
        .read()
        .select("batch_date", "content", "lost_dates")
    )
    lost_dates = [date(2020, 5, day) for day in (1, 2, 3)]
    assert collect_sorted_rows(quarantined_df) == [
        (make_batch_date(1), versions[0], lost_dates[1:2]),
        (make_batch_date(4), b"", lost_dates),
    ]


def test_daily_run_quarantines_resend_with_missing_days_on_same_batch_date(
    spark, tmp_path, capsys
):
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("landing", "bronze", "quarantine")
    ]
    write_files(tmp_path / "landing", {"aqi_a.csv": make_csv_content(1, 2)})
    assert main(["ingest", *path_args]) == 0
    write_files(
        tmp_path / "landing", {"aqi_a.csv": make_csv_content(2), "notes.csv": b""}
    )
    assert (
        main(
            [
                "daily",
                *path_args,
                "--silver",
                str(tmp_path / "silver"),
                "--quiet-seconds",
                "0",
            ]
        )
        == 0
    )
    summary = "Left out (held): kolkata/aqi_a.csv\nStored 1 files.\nPublished 2 hourly records of 1 stations.\n"
    assert capsys.readouterr().out.endswith(summary)
