"""Tests for idempotent reruns, failure recovery and partition pruning in incremental updates."""

import inspect
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airledger.catalog import discover_pipelines
from airledger.cli import main
from airledger.filesystem import Location
from airledger.jobs.export import export_matrices
from airledger.jobs.maintain import UntrackedDataError, IncrementalDaily, merge_readings
from airledger.operators import skew
from airledger.operators.feed_audit import find_rejected_reports
from airledger.operators.reconcile import reconcile_daily_table
from airledger.operators.records import compute_daily_stats
from airledger.plans import publishing
from airledger.schemas import READINGS_SCHEMA
from airledger.sources.inputs import read_readings
from airledger.sources.partitioned import PartitionedTable
from airledger.sources.report_log import ReportLog
from airledger.sources.silver import SilverStore, StationNameTooLongError
from airledger.streaming.alerts import AlertSessionsJob
from tests.support import (
    STATION_DAYS_SCHEMA,
    HOUR,
    assert_rows_equal,
    list_data_files,
    make_df,
    collect_sorted_rows,
    make_hourly_readings,
    write_tables,
)

MAY = datetime(2024, 5, 1)
BATCH_WRITE_PIPELINES = [
    name
    for name, pipeline in discover_pipelines().items()
    if "output" in inspect.signature(pipeline).parameters
    and "streaming" not in pipeline.__module__
]


def make_station_days_df(spark, *stations: str, day: date = MAY.date()):
    return make_df(
        spark,
        [(station, day, [100.0] * 23 + [None]) for station in stations],
        STATION_DAYS_SCHEMA,
    )


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    start = datetime(2024, 12, 22)
    readings = make_hourly_readings("a", start, range(1, 73)) + [
        (0, "a", start, 9.0, start + 72 * HOUR)
    ]
    files = [("kolkata/aqi_a.csv", "May-2020\n1,10,20\n", MAY)]
    data_dir = tmp_path_factory.mktemp("small")
    return write_tables(
        data_dir, readings=readings, bronze_files=files, prior_records=[("a", MAY, 1.0)]
    )


@pytest.mark.parametrize("name", BATCH_WRITE_PIPELINES)
def test_rerun_with_same_output_location_is_idempotent(
    spark, small_dir, tmp_path, side_by_side, name
):
    def assert_idempotent(pipeline_name: str) -> None:
        first_run, second_run = (
            collect_sorted_rows(
                discover_pipelines()[pipeline_name](
                    spark, small_dir, output=str(tmp_path / pipeline_name)
                )
            )
            for _ in range(2)
        )
        assert first_run == second_run
        if pipeline_name == "incremental_daily_refresh":
            assert [row[-1] for row in second_run] == ["changed", "changed", "new"]

    side_by_side(assert_idempotent)


def test_export_excludes_stations_from_previous_export(spark, tmp_path):
    for station in ("old", "new"):
        data_dir = write_tables(
            tmp_path / station, readings=make_hourly_readings(station, MAY, [1])
        )
        exported_df = publishing.export_station_matrices(
            spark, data_dir, str(tmp_path / "exports")
        )
        assert [row.station for row in exported_df.collect()] == [station]
    with pytest.raises(FileExistsError):
        export_matrices(make_station_days_df(spark, "a"), str(tmp_path / "exports"))


def test_incremental_update_rejects_daily_table_written_by_another_job(spark, tmp_path):
    incremental_daily = IncrementalDaily(spark, str(tmp_path))
    late_df = make_df(
        spark, make_hourly_readings("a", MAY + 23 * HOUR, [340]), READINGS_SCHEMA
    )
    incremental_daily.apply(late_df)
    SilverStore(spark, str(tmp_path)).publish(
        make_station_days_df(spark, "a"), records=False
    )
    with pytest.raises(UntrackedDataError):
        incremental_daily.apply(late_df)
    assert collect_sorted_rows(
        incremental_daily.table.read().select("avg_aqi", "obs_count")
    ) == [(100.0, 23)]


def test_failed_rebuild_leaves_published_tables_intact(spark, tmp_path, monkeypatch):
    silver = SilverStore(spark, str(tmp_path))
    silver.publish(make_station_days_df(spark, "a", "b"))
    files_before = list_data_files(tmp_path)
    for name in ("ক" * 85, "%" * 90):
        with pytest.raises(StationNameTooLongError, match=name):
            silver.publish(make_station_days_df(spark, "a", name))
    invalid_df = silver.records.read().withColumn(
        "aqi", F.when(F.col("station") == "a", 1.0)
    )
    with pytest.raises(Exception, match="required column aqi is null"):
        silver.records.overwrite(invalid_df)
    assert (
        list_data_files(tmp_path) == files_before
        and silver.records.read().count() == 46
    )
    assert sorted(path.name for path in (tmp_path / "aqi").iterdir()) == [
        "daily",
        "records",
    ]

    def raise_interrupted(*_) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", raise_interrupted)
        silver.daily.overwrite(
            compute_daily_stats(make_station_days_df(spark, "c", day=date(2023, 1, 1)))
        )
    silver.daily.recover()
    assert collect_sorted_rows(silver.daily.read().select("station", "year")) == [
        ("c", 2023)
    ]


def test_merge_keeps_hourly_and_daily_tables_consistent(spark, tmp_path):
    silver = SilverStore(spark, str(tmp_path / "silver"))
    silver.publish(make_station_days_df(spark, "a", "b"))
    data_dir = write_tables(
        tmp_path, readings=make_hourly_readings("a", MAY + 23 * HOUR, [340, 5])
    )
    merge_readings(silver.records, spark.read.parquet(f"{data_dir}/readings.parquet"))
    assert collect_sorted_rows(
        reconcile_daily_table(silver.records.read(), silver.daily.read())
    ) == [(2024, 5, 1, 1, 1, 0)]
    assert (
        main(
            [
                "merge",
                "--silver",
                silver.location,
                "--readings",
                f"{data_dir}/readings.parquet",
            ]
        )
        == 0
    )
    assert main(["verify", "--silver", silver.location]) == 0
    means_df = silver.daily.read().select("station", "day", "avg_aqi")
    assert_rows_equal(means_df, [("a", 1, 110.0), ("a", 2, 5.0), ("b", 1, 100.0)])


def test_report_log_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    log = ReportLog(spark, str(tmp_path))
    log.add(
        make_df(
            spark,
            make_hourly_readings("a", MAY, [1] * 72, 10)
            + make_hourly_readings("b", MAY, [2] * 72, 100),
            READINGS_SCHEMA,
        )
    )
    files_before = list_data_files(tmp_path)
    scanned_periods = []
    original_read_periods = PartitionedTable.read_periods
    monkeypatch.setattr(
        PartitionedTable,
        "read_periods",
        lambda self, periods: scanned_periods.extend(periods)
        or original_read_periods(self, periods),
    )
    for _ in range(2):
        [(_, _, hours)] = collect_sorted_rows(
            log.add(
                make_df(
                    spark,
                    make_hourly_readings("a", MAY + 24 * HOUR, [7]),
                    READINGS_SCHEMA,
                )
            )
        )
    assert hours == [7.0] + [1.0] * 23 and set(scanned_periods) == {(2024, 123)}
    assert [file in files_before for file in list_data_files(tmp_path)] == [
        True,
        False,
        True,
    ] and log.table.read().count() == 6


def test_alert_lookback_is_bounded_by_longest_alert(spark, tmp_path):
    job = AlertSessionsJob(spark, str(tmp_path))
    start = MAY - timedelta(3)
    history = make_hourly_readings(
        "a", datetime(2024, 1, 5), [400], 1
    ) + make_hourly_readings("a", start, [400] * 144, 10)
    job.apply(make_df(spark, history, READINGS_SCHEMA), 0)
    nearby_alerts_df = job.alerts_near(
        make_station_days_df(spark, "a", day=date(2024, 5, 4))
    )
    assert [file.split("/")[-2] for file in nearby_alerts_df.inputFiles()] == [
        "month=4"
    ]
    job.apply(
        make_df(
            spark,
            make_hourly_readings("a", start + 144 * HOUR, [400], 500),
            READINGS_SCHEMA,
        ),
        1,
    )
    assert [row.n_high for row in job.result().orderBy("alert_start").collect()] == [
        1,
        145,
    ]


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    data_dir = write_tables(
        tmp_path, readings=make_hourly_readings("a", MAY, [1]) * 5000
    )
    skewed_df = spark.read.parquet(f"{data_dir}/readings.parquet").select(
        "station", "aqi"
    )
    joined_df = skew.salted_join(
        skewed_df, skewed_df.select("station").distinct(), ["station"]
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for setting in shuffle_join_conf.items():
        spark.conf.set(*setting)
    try:
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        for key in shuffle_join_conf:
            spark.conf.unset(key)
    assert sum(partition_sizes) == 5000 and max(partition_sizes) < 3500


def test_validation_shuffles_only_rejected_reports(spark, small_dir):
    plan = (
        find_rejected_reports(read_readings(spark, small_dir))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("Union")


def test_forecast_error_metrics_are_published(spark, sample_dir, tmp_path):
    forecasts = (
        discover_pipelines()["forecast_next_day_hours"](
            spark, sample_dir, output=str(tmp_path)
        )
        .toPandas()
        .dropna()
    )
    [mae] = pq.read_table(tmp_path / "models/forecast_errors").to_pylist()
    assert mae == pytest.approx(
        {
            column: (forecasts[column] - forecasts.actual_aqi).abs().mean()
            for column in mae
        }
    )
    assert mae["forecast_aqi"] < mae["naive_aqi"]
