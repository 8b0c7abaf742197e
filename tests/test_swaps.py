"""Test swap atomicity: after an interrupted write, readers get the old rows, the new rows or an error."""

import shutil
from datetime import date, datetime
from itertools import groupby

import pytest
from pyspark.sql import DataFrameReader

from airledger.filesystem import Location
from airledger.jobs.maintain import merge_into_silver
from airledger.operators.records import compute_daily_stats
from airledger.schemas import LANDING_FILES_SCHEMA, READINGS_SCHEMA
from airledger.scratch import materialize
from airledger.sources import partitioned
from airledger.sources.silver import SilverStore
from airledger.sources.swaps import IncompleteSwapError
from airledger.streaming.arrivals import IncrementalRefreshJob
from tests.stops import snapshot_after_each_step
from tests.support import (
    STATION_DAYS_SCHEMA,
    make_df,
    collect_sorted_rows,
    make_hourly_readings,
)

OLD_KEYS = [("a", date(2022, 5, 1)), ("a", date(2023, 5, 1)), ("b", date(2023, 6, 1))]
NEW_KEYS = [("a", date(2023, 5, 2)), ("c", date(2023, 5, 2)), ("c", date(2024, 1, 1))]
READ_REFUSED = "refused"


def make_station_days_df(spark, keys: list[tuple]):
    return make_df(
        spark, [(*key, [1.0] + [None] * 23) for key in keys], STATION_DAYS_SCHEMA
    )


def try_read_keys(table) -> list[tuple] | str:
    try:
        return collect_sorted_rows(table.read().select("station", "date"))
    except IncompleteSwapError:
        return READ_REFUSED


def collapse_consecutive_duplicates(states: list) -> list:
    return [state for state, _ in groupby(states)]


def collect_reader_states(spark, directory, job, new_keys: list[tuple]) -> list:
    """Return the sequence of states readers see as a job runs, asserting that both tables match and can recover."""
    states = []
    for snapshot_dir in snapshot_after_each_step(directory, job):
        snapshot_store = SilverStore(spark, str(snapshot_dir))
        states.append(try_read_keys(snapshot_store.records))
        assert try_read_keys(snapshot_store.daily) == states[-1]
        if states[-1] == READ_REFUSED:
            snapshot_store.daily.recover()
            assert (
                try_read_keys(snapshot_store.records),
                try_read_keys(snapshot_store.daily),
            ) == (READ_REFUSED, new_keys)
            snapshot_store.recover()
            assert try_read_keys(snapshot_store.records) == new_keys
    return collapse_consecutive_duplicates(states)


def make_single_reading_df(spark, station: str, day: date):
    return make_df(
        spark,
        make_hourly_readings(station, datetime(day.year, day.month, day.day), [7.0]),
        READINGS_SCHEMA,
    )


def interrupt_publish_at_first_move(
    monkeypatch, silver: SilverStore, station_days_df
) -> None:
    def raise_interrupted(*_) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", raise_interrupted)
        silver.publish(station_days_df)


@pytest.fixture
def silver(spark, tmp_path) -> SilverStore:
    silver = SilverStore(spark, str(tmp_path / "silver"))
    silver.publish(make_station_days_df(spark, OLD_KEYS))
    return silver


@pytest.mark.parametrize(
    "old", [OLD_KEYS, []], ids=["over old tables", "for the first time"]
)
def test_rebuild_is_atomic_across_both_tables(spark, tmp_path, old):
    silver = SilverStore(spark, str(tmp_path / "silver"))
    states = []
    silver.publish(make_station_days_df(spark, old))
    for snapshot_dir in snapshot_after_each_step(
        tmp_path / "silver",
        lambda: silver.publish(make_station_days_df(spark, NEW_KEYS)),
    ):
        snapshot_store = SilverStore(spark, str(snapshot_dir))
        states.append(try_read_keys(snapshot_store.records))
        assert try_read_keys(snapshot_store.daily) == states[-1]
        for success_marker in snapshot_dir.glob("aqi/*/_SUCCESS"):
            assert collect_sorted_rows(
                spark.read.parquet(str(success_marker.parent)).select("station", "date")
            ) in (old, NEW_KEYS)
        if states[-1] == READ_REFUSED:
            snapshot_store.daily.recover()
            assert (
                try_read_keys(snapshot_store.records)
                == try_read_keys(snapshot_store.daily)
                == NEW_KEYS
            )
    assert collapse_consecutive_duplicates(states) == [old, READ_REFUSED, NEW_KEYS]


@pytest.mark.parametrize(
    "added",
    [NEW_KEYS, [("d", date(2025, 1, 1)), ("d", date(2026, 1, 1))]],
    ids=["change", "addition"],
)
def test_multi_partition_rewrite_is_atomic(spark, tmp_path, silver, added):
    removed = OLD_KEYS[1:] if added == NEW_KEYS else []
    scope_df = materialize(
        compute_daily_stats(make_station_days_df(spark, added + removed))
    )
    states = []
    new_keys = sorted({*OLD_KEYS, *added} - {*removed})

    def rewrite_partitions() -> None:
        silver.daily.rewrite(
            scope_df,
            lambda _: compute_daily_stats(make_station_days_df(spark, added)),
            may_empty=True,
        )

    for snapshot_dir in snapshot_after_each_step(
        tmp_path / "silver", rewrite_partitions
    ):
        daily_table = SilverStore(spark, str(snapshot_dir)).daily
        states.append(try_read_keys(daily_table))
        if states[-1] == READ_REFUSED:
            daily_table.recover()
            assert try_read_keys(daily_table) == new_keys
    assert collapse_consecutive_duplicates(states) == [OLD_KEYS, READ_REFUSED, new_keys]


def test_merge_is_atomic_across_both_tables(spark, tmp_path, silver):
    readings_df = make_single_reading_df(spark, *NEW_KEYS[0])
    new_keys = sorted([*OLD_KEYS, NEW_KEYS[0]])
    states = collect_reader_states(
        spark,
        tmp_path / "silver",
        lambda: merge_into_silver(silver, readings_df),
        new_keys,
    )
    assert states == [OLD_KEYS, READ_REFUSED, new_keys]


def test_incremental_refresh_is_atomic_across_both_tables(spark, tmp_path):
    job = IncrementalRefreshJob(
        spark, str(tmp_path / "bronze"), str(tmp_path / "silver")
    )

    def ingest_files(day: int, **files: str) -> None:
        sent_at = datetime(2024, 2, day)
        rows = [
            (f"aqi_{station}.csv", sent_at.date(), sent_at, content.encode())
            for station, content in files.items()
        ]
        job.apply(job.prepare(make_df(spark, rows, LANDING_FILES_SCHEMA)), day)

    ingest_files(1, a="May-2022\n1,1\nMay-2023\n1,1", b="June-2023\n1,1")
    # The resent file deletes one month, updates another and adds a third.
    resent_csv = "May-2023\n2,1\nJanuary-2024\n1,1"
    new_keys = [NEW_KEYS[0], ("a", date(2024, 1, 1)), OLD_KEYS[2]]
    assert collect_reader_states(
        spark, tmp_path / "silver", lambda: ingest_files(2, a=resent_csv), new_keys
    ) == [OLD_KEYS, READ_REFUSED, new_keys]


def test_joint_rewrite_failure_on_second_table_leaves_both_unchanged(
    spark, tmp_path, silver
):
    scope_df = compute_daily_stats(make_station_days_df(spark, OLD_KEYS))
    with pytest.raises(Exception, match="avg_aqi is null"), partitioned.joint_rewrite(
        silver.folder
    ) as rewrite:
        rewrite(
            silver.records,
            scope_df,
            lambda existing_df: existing_df.limit(0),
            may_empty=True,
        )
        rewrite(
            silver.daily,
            scope_df,
            lambda existing_df: existing_df.replace(1.0, None, "avg_aqi"),
        )
    assert try_read_keys(silver.records) == try_read_keys(silver.daily) == OLD_KEYS
    assert silver.folder.names() == ["daily", "records"]


def test_merge_does_not_read_other_station_partitions(spark, tmp_path, silver):
    [other_station_file] = (
        tmp_path / "silver/aqi/records/year=2023/month=6/station=b"
    ).glob("*.parquet")
    # Corrupt the file so that any attempt to read it fails the test.
    other_station_file.write_bytes(b"not Parquet")
    merge_into_silver(silver, make_single_reading_df(spark, "007", date(2023, 6, 1)))
    assert try_read_keys(silver.daily) == [("007", date(2023, 6, 1)), *OLD_KEYS]


def test_merge_above_station_filter_limit_preserves_other_days(
    spark, silver, monkeypatch
):
    monkeypatch.setattr(partitioned, "NAMED_VALUES", 0)
    merge_into_silver(silver, make_single_reading_df(spark, *NEW_KEYS[0]))
    assert (
        try_read_keys(silver.records)
        == try_read_keys(silver.daily)
        == sorted([*OLD_KEYS, NEW_KEYS[0]])
    )


def test_merge_handles_missing_tables(spark, tmp_path):
    silver = SilverStore(spark, str(tmp_path))
    for readings_df, expected in (
        (make_df(spark, [], READINGS_SCHEMA), []),
        (make_single_reading_df(spark, *NEW_KEYS[0]), NEW_KEYS[:1]),
    ):
        merge_into_silver(silver, readings_df)
        assert try_read_keys(silver.records) == try_read_keys(silver.daily) == expected


def test_empty_refresh_completes_interrupted_swap(spark, silver, monkeypatch):
    interrupt_publish_at_first_move(
        monkeypatch, silver, make_station_days_df(spark, NEW_KEYS)
    )
    for read in (silver.describe, lambda: silver.records.read_periods([(2023, 5)])):
        with pytest.raises(IncompleteSwapError, match="recover"):
            read()
    assert not silver.publish(make_station_days_df(spark, [])).replaced
    assert try_read_keys(silver.records) == try_read_keys(silver.daily) == NEW_KEYS

    # Recovery must not replay the completed swap over a later rebuild.
    silver.publish(make_station_days_df(spark, OLD_KEYS))
    silver.recover()
    assert try_read_keys(silver.records) == OLD_KEYS


def test_recovery_completes_partial_object_store_move(
    spark, tmp_path, silver, monkeypatch
):
    interrupt_publish_at_first_move(
        monkeypatch, silver, make_station_days_df(spark, NEW_KEYS)
    )
    [swap_dir], partition = (tmp_path / "silver/aqi").glob(
        "_swap-*"
    ), "records/year=2023/month=5/station=a"
    shutil.copytree(swap_dir / partition, swap_dir.parent / partition)
    silver.recover()
    assert try_read_keys(silver.records) == try_read_keys(silver.daily) == NEW_KEYS


def test_read_fails_when_concurrent_swap_completes(spark, silver, monkeypatch):
    stale_df = silver.daily.read()
    original_parquet = DataFrameReader.parquet

    def overwrite_then_read(reader: DataFrameReader, *paths: str):
        monkeypatch.undo()
        silver.daily.overwrite(
            compute_daily_stats(make_station_days_df(spark, NEW_KEYS))
        )
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", overwrite_then_read)
    with pytest.raises(IncompleteSwapError, match="read it again"):
        silver.daily.read()
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()
    assert try_read_keys(silver.daily) == NEW_KEYS
