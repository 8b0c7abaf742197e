"""Test merges, compaction and recovery of partitioned tables."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from airledger import scratch
from airledger.filesystem import StagingDirectory
from airledger.jobs.maintain import IncrementalDaily, compact, merge_readings
from airledger.operators.records import to_hourly_records
from airledger.schemas import PRIOR_RECORDS_SCHEMA, READINGS_SCHEMA
from airledger.sources.partitioned import PartitionedTable
from airledger.sources.silver import SilverStore
from airledger.sources.swaps import IncompleteSwapError
from tests.support import (
    HOUR,
    assert_rows_equal,
    list_data_files,
    make_df,
    collect_sorted_rows,
    make_hourly_readings,
    detect_file_writers,
)

JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)
EXISTING_ROWS = [
    (station, ts, 1.0)
    for station in ("007", "b")
    for ts in (JANUARY, JANUARY + HOUR, FEBRUARY, FEBRUARY + HOUR)
]


@pytest.fixture
def records(spark, tmp_path) -> PartitionedTable:
    table = SilverStore(spark, str(tmp_path)).records
    table.overwrite(
        to_hourly_records(make_df(spark, EXISTING_ROWS, PRIOR_RECORDS_SCHEMA))
    )
    return table


def stored(table: PartitionedTable):
    return table.read().select("station", "timestamp", "aqi")


def inject_swap_failure(monkeypatch, table: PartitionedTable, partition: str) -> None:
    """Make the next swap fail after deleting a partition's old rows but before moving its new rows into place."""
    original_apply = PartitionedTable._apply

    def failing_apply(self, *args) -> None:
        monkeypatch.setattr(PartitionedTable, "_apply", original_apply)
        table.spark.range(0).write.mode("overwrite").parquet(
            f"{table.path}/{partition}"
        )
        raise InterruptedError

    monkeypatch.setattr(PartitionedTable, "_apply", failing_apply)


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, records
):
    files_before = list_data_files(tmp_path)
    readings_df = make_df(
        spark,
        make_hourly_readings("007", JANUARY + HOUR, [2, 3])
        + make_hourly_readings("b", JANUARY, [float("nan")], 9),
        READINGS_SCHEMA,
    )
    upserted_rows = [("007", JANUARY + HOUR, 2.0), ("007", JANUARY + 2 * HOUR, 3.0)]
    for _ in range(2):
        merge_readings(records, readings_df)
        assert_rows_equal(
            stored(records), [EXISTING_ROWS[0], *upserted_rows, *EXISTING_ROWS[2:]]
        )
    assert [file for file in files_before if file not in list_data_files(tmp_path)] == [
        files_before[0]
    ]
    assert list((tmp_path / "aqi/records/_journal").iterdir()) == []


def test_merge_interrupted_between_delete_and_rename_loses_no_rows(
    spark, records, monkeypatch
):
    readings_df = make_df(
        spark, make_hourly_readings("007", JANUARY + HOUR, [2]), READINGS_SCHEMA
    )
    inject_swap_failure(monkeypatch, records, "year=2024/month=1/station=007")
    with pytest.raises(InterruptedError):
        merge_readings(records, readings_df)
    with pytest.raises(IncompleteSwapError):
        stored(records)

    merge_readings(records, readings_df)
    assert_rows_equal(
        stored(records),
        [EXISTING_ROWS[0], ("007", JANUARY + HOUR, 2.0), *EXISTING_ROWS[2:]],
    )
    # Recovery must not replay the completed journal over later changes.
    merge_readings(
        records,
        make_df(spark, make_hourly_readings("007", JANUARY, [4]), READINGS_SCHEMA),
    )
    records.recover()
    assert_rows_equal(
        stored(records),
        [("007", JANUARY, 4.0), ("007", JANUARY + HOUR, 2.0), *EXISTING_ROWS[2:]],
    )


def test_compaction_recovers_from_interruption_and_skips_unfragmented_partitions(
    spark, tmp_path, records, monkeypatch
):
    out_of_order_rows = [("b", JANUARY + HOUR / 2, 5.0)]
    unfragmented_files = [
        file for file in list_data_files(tmp_path) if "month=1/station=b" not in file
    ]
    records.append(
        to_hourly_records(make_df(spark, out_of_order_rows, PRIOR_RECORDS_SCHEMA))
    )
    inject_swap_failure(monkeypatch, records, "year=2024/month=1/station=b")
    with pytest.raises(InterruptedError):
        compact(records)
    compact(records)

    assert_rows_equal(stored(records), EXISTING_ROWS + out_of_order_rows)
    [compacted_file] = [
        file for file in list_data_files(tmp_path) if file not in unfragmented_files
    ]
    assert pq.ParquetFile(tmp_path / compacted_file).read()["aqi"].to_pylist() == [
        1.0,
        5.0,
        1.0,
    ]


def test_compaction_fully_rewrites_mostly_fragmented_month_and_recovers_from_interruption(
    spark, tmp_path, records, monkeypatch
):
    appended_rows = [
        (station, JANUARY + HOUR / 2, 5.0) for station in ("007", "b", "tidy")
    ]
    february_files = [file for file in list_data_files(tmp_path) if "month=2" in file]
    records.append(
        to_hourly_records(make_df(spark, appended_rows, PRIOR_RECORDS_SCHEMA))
    )
    inject_swap_failure(monkeypatch, records, "year=2024/month=1/station=tidy")
    with pytest.raises(InterruptedError):
        compact(records)
    compact(records)

    assert_rows_equal(stored(records), EXISTING_ROWS + appended_rows)
    assert (
        detect_file_writers(tmp_path) == ["tasks"] * 5
        and list_data_files(tmp_path)[3:] == february_files
    )
    assert pq.ParquetFile(tmp_path / list_data_files(tmp_path)[0]).read()[
        "aqi"
    ].to_pylist() == [1.0, 5.0, 1.0]


def test_rewrite_can_empty_partition_or_entire_month(spark, records):
    delete_condition = (F.col("month") == 2) | (F.col("station") == "b")
    scope_df = scratch.materialize(records.read().where(delete_condition))
    records.rewrite(scope_df, lambda df: df.limit(0), may_empty=True)
    assert_rows_equal(stored(records), EXISTING_ROWS[:2])
    assert records.latest_period() == (2024, 1)


def test_read_periods_prunes_other_months(records):
    month_df = records.read_periods([records.latest_period()])
    assert len(month_df.inputFiles()) == 2 and all(
        "year=2024/month=2/" in file for file in month_df.inputFiles()
    )


def test_write_rejects_null_in_required_column(spark, records):
    with pytest.raises(SparkRuntimeException, match="required column aqi is null"):
        records.append(records.read().withColumn("aqi", F.lit(None)))


def test_incremental_daily_rewrites_only_affected_months_and_preserves_other_stations(
    spark, tmp_path
):
    job = IncrementalDaily(spark, str(tmp_path))
    initial_rows = (
        make_hourly_readings("a", JANUARY, [10, 20], 5)
        + make_hourly_readings("b", JANUARY, [1], 7)
        + make_hourly_readings("a", FEBRUARY, [3], 8)
    )
    job.apply(make_df(spark, initial_rows, READINGS_SCHEMA))
    february_file = list_data_files(tmp_path / "aqi/daily")[1]
    for _ in range(2):
        job.apply(
            make_df(
                spark,
                make_hourly_readings("a", JANUARY, [40], 1)
                + make_hourly_readings("a", FEBRUARY, [float("inf")], 2),
                READINGS_SCHEMA,
            )
        )
        rows = collect_sorted_rows(
            job.table.read().select("station", "month", "avg_aqi", "min_aqi")
        )
        assert rows == [("a", 1, 30.0, 20.0), ("a", 2, 3.0, 3.0), ("b", 1, 1.0, 1.0)]
    assert february_file in list_data_files(tmp_path / "aqi/daily")


def test_scratch_uses_shared_directory_and_cleans_up_on_scope_exit(spark, monkeypatch):
    # Use a dedicated subdirectory because other sessions may write to the shared directory concurrently.
    shared_dir = StagingDirectory(scratch.shared_folder(spark), "test")
    shared_dir.remove_at_exit()
    monkeypatch.setattr(scratch, "shared_folder", lambda _: shared_dir)
    with scratch.scratch_scope(spark):
        df, row_count = scratch.materialize_with_count(spark.range(5))
        assert (
            row_count == 5
            and f"{shared_dir.qualified().partition(':')[2]}/" in df.inputFiles()[0]
        )
    assert not shared_dir.names()
