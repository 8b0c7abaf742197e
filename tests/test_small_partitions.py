"""Tests for direct task writes and batched file listing of tables partitioned by station and month."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.jobs.maintain import merge_readings
from airledger.operators.records import to_hourly_records
from airledger.schemas import PRIOR_RECORDS_SCHEMA, READINGS_SCHEMA
from airledger.sources import small_partitions
from airledger.sources.silver import SilverStore
from tests.support import (
    HOUR,
    assert_rows_equal,
    list_data_files,
    make_df,
    make_hourly_readings,
    detect_file_writers,
)

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)


def create_table(spark, base_dir: Path, rows: list[tuple]):
    table = SilverStore(spark, str(base_dir)).records
    table.overwrite(to_hourly_records(make_df(spark, rows, PRIOR_RECORDS_SCHEMA)))
    return table


def test_direct_write_matches_spark_writer_layout_and_rows(
    spark, tmp_path, monkeypatch
):
    station_names = ["007", " a b ", "a/b=c%20", "..", "_x", "ক\t\x7f\"#'*:?\\{}[]^"]
    rows = [
        (name, ts, 1.5)
        for name in station_names
        for ts in (datetime(1500, 3, 1), datetime(2024, 3, 10, 2, 30))
    ]
    direct_table = create_table(spark, tmp_path / "tasks", rows)
    monkeypatch.setattr(small_partitions, "tasks_can_write", lambda _: False)
    spark_table = create_table(spark, tmp_path / "spark", rows)

    partition_dirs = [
        [Path(file).parent for file in list_data_files(tmp_path / writer)]
        for writer in ("tasks", "spark")
    ]
    assert partition_dirs[0] == partition_dirs[1]
    assert (
        detect_file_writers(tmp_path / "tasks"),
        detect_file_writers(tmp_path / "spark"),
    ) == (["tasks"] * 12, ["spark"] * 12)
    assert (
        spark.read.parquet(direct_table.path).dtypes
        == spark.read.parquet(spark_table.path).dtypes
    )
    assert_rows_equal(direct_table.read().select("station", "timestamp", "aqi"), rows)


def test_task_retry_leaves_one_complete_file_per_partition(spark, tmp_path):
    # Each partition spans several Arrow batches.
    df = spark.range(50_000, numPartitions=1).withColumn(
        "part", F.floor(F.col("id") / 25_000)
    )
    unwritten_df = small_partitions._write_partitions(
        df, Location(spark, str(tmp_path)), ["part"], vacant_only=True
    )
    assert [
        unwritten_df.where(F.lit(attempt) >= 0).count() for attempt in range(2)
    ] == [0, 0]
    ids_per_file = [
        pq.ParquetFile(tmp_path / file).read()["id"].to_pylist()
        for file in list_data_files(tmp_path)
    ]
    assert ids_per_file == [list(range(25_000)), list(range(25_000, 50_000))]


def test_merge_uses_spark_writer_only_for_existing_partitions(spark, tmp_path):
    unchanged_rows = [("a", MAY + HOUR / 2, 2.0), ("a", MAY + HOUR, 3.0)]
    table = create_table(spark, tmp_path, [("a", MAY, 1.0), *unchanged_rows])
    merge_readings(
        table,
        make_df(
            spark,
            make_hourly_readings("a", MAY, [7])
            + make_hourly_readings("b", MAY, [8], 2),
            READINGS_SCHEMA,
        ),
    )
    assert detect_file_writers(tmp_path) == ["spark", "tasks"]
    assert_rows_equal(
        table.read().select("station", "timestamp", "aqi"),
        [("a", MAY, 7.0), *unchanged_rows, ("b", MAY, 8.0)],
    )


def test_file_listing_launches_far_fewer_tasks_than_stations(spark, tmp_path):
    table = create_table(spark, tmp_path, [(str(i), JUNE, 1.0) for i in range(100)])
    sc = spark.sparkContext
    original_parallelism = spark.conf.get(small_partitions.LISTING_PARALLELISM_CONF)
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        assert len(table.read().inputFiles()) == 100
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(tmp_path.name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        0 < sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids) < 25
    )
    assert (
        spark.conf.get(small_partitions.LISTING_PARALLELISM_CONF)
        == original_parallelism
    )
