"""Tests that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from airledger.operators.reconcile import reconcile_daily_table
from airledger.schemas import LANDING_FILES_SCHEMA, READINGS_SCHEMA
from airledger.sources.inputs import (
    read_bands,
    read_stations,
    stream_landing_files,
    stream_readings,
)
from airledger.specs import load_statements
from airledger.streaming.alerts import AlertSessionsJob
from airledger.streaming.arrivals import IncrementalRefreshJob
from airledger.streaming.base import StreamJob
from airledger.streaming.hourly import DailyStatsJob
from airledger.streaming.lateness import LateArrivalsJob
from airledger.streaming.status import StationStatusJob
from airledger.streaming.windows import DistrictWindowsJob
from tests import awkward
from tests.support import (
    HOUR,
    make_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    run_sql,
    make_hourly_readings,
    write_tables,
)

STATEMENTS = load_statements()
NEW_YEAR = datetime(2023, 12, 31, 20)


def append_to_stream_source(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a streaming source table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = READINGS_SCHEMA if table_name == "readings" else LANDING_FILES_SCHEMA
    pq.write_table(
        make_arrow_table(rows, schema),
        table_dir / f"part-{len(list_data_files(table_dir))}.parquet",
    )


def run_with_a_stop(job: StreamJob, stream: DataFrame) -> DataFrame:
    """Fail the job after a micro-batch is written but before it is committed, then restart to replay that batch."""
    original_apply = job.apply

    def apply_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.apply = original_apply
        original_apply(batch_df, batch_id)
        raise InterruptedError

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.run(stream)
    return job.run(stream)


def run_batches_with_restarts(
    spark, job: StreamJob, data_dir: Path, batches: list[list[tuple]]
) -> DataFrame:
    """Restart the job for each batch, injecting one failure on the last batch."""
    for batch in batches[:-1]:
        append_to_stream_source(data_dir, "readings", batch)
        job.run(stream_readings(spark, str(data_dir)))
    append_to_stream_source(data_dir, "readings", batches[-1])
    return run_with_a_stop(job, stream_readings(spark, str(data_dir)))


@pytest.fixture(scope="module")
def feed() -> list[tuple]:
    """Return the edge-case readings near a year boundary or without a timestamp, in random order."""
    readings = [
        row
        for row in awkward.build_edge_case_tables()["readings"]
        if not row[2] or abs(row[2] - NEW_YEAR) < 80 * HOUR
    ]
    random.Random(3).shuffle(readings)
    return readings


@pytest.fixture(scope="module")
def whole(tmp_path_factory, feed) -> str:
    data_dir = tmp_path_factory.mktemp("whole")
    return write_tables(
        data_dir, readings=feed, stations=awkward.STATIONS, aqi_bands=awkward.BANDS
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_stats",
        "stream_district_windows",
        "stream_alert_sessions",
        "stream_station_status",
    ],
)
def test_out_of_order_micro_batches_match_batch_query(
    spark, tmp_path, feed, whole, name
):
    location = str(tmp_path / "out")
    job = {
        "stream_daily_stats": DailyStatsJob(spark, location),
        "stream_district_windows": DistrictWindowsJob(
            spark, location, read_stations(spark, whole)
        ),
        "stream_alert_sessions": AlertSessionsJob(spark, location),
        "stream_station_status": StationStatusJob(
            spark, location, read_bands(spark, whole)
        ),
    }[name]
    late_rows = [
        row
        for row in feed[::2]
        if row[2] and row[2].date() == date(2024, 1, 1) and row[1] in ("alpha", "7")
    ]
    result_df = run_batches_with_restarts(
        spark,
        job,
        tmp_path,
        [[row for row in feed if row not in late_rows], late_rows + feed[:3]],
    )
    assert_tables_equal(result_df, run_sql(STATEMENTS[name], whole))


def test_late_reports_merge_split_and_retract_alerts_across_months(spark, tmp_path):
    def process_batch(batch: list[tuple]) -> DataFrame:
        append_to_stream_source(tmp_path, "readings", batch)
        alerts_df = AlertSessionsJob(spark, str(tmp_path / "out")).run(
            stream_readings(spark, str(tmp_path))
        )
        return alerts_df.select("alert_start", "n_high")

    two_session_readings = make_hourly_readings(
        "a", NEW_YEAR, [300, 1, 1, 1, 1, *[400] * 60], first_id=100
    )
    assert_rows_equal(
        process_batch(two_session_readings), [(NEW_YEAR, 1), (NEW_YEAR + 5 * HOUR, 60)]
    )
    assert_rows_equal(
        process_batch(
            make_hourly_readings("a", NEW_YEAR + 2 * HOUR, [350], first_id=50)
        ),
        [(NEW_YEAR, 62)],
    )
    corrections = make_hourly_readings(
        "a", NEW_YEAR, [9, 9, 9], first_id=1
    ) + make_hourly_readings("a", NEW_YEAR + 6 * HOUR, [9] * 3, first_id=5)
    assert_rows_equal(
        process_batch(corrections),
        [(NEW_YEAR + 5 * HOUR, 1), (NEW_YEAR + 9 * HOUR, 56)],
    )


def test_late_arrivals_when_same_arrival_time_spans_micro_batches(spark, tmp_path):
    noon = datetime(2024, 1, 31, 12)
    watermark_reading = (2, "a", noon, 1.0, noon)
    first_batch = [
        (1, "a", noon - 100 * HOUR, 1.0, noon - 99 * HOUR),
        watermark_reading,
    ]
    second_batch = [
        watermark_reading,
        (3, "a", noon - 124 * HOUR, 1.0, noon),
        (4, "a", noon - 125 * HOUR, 1.0, noon),
        (5, "a", noon - 25 * HOUR, 1.0, noon + 30 * HOUR),
        (6, "b", noon - 500 * HOUR, 1.0, noon + 30 * HOUR),
    ]
    job = LateArrivalsJob(spark, str(tmp_path / "out"))
    result_df = run_batches_with_restarts(
        spark, job, tmp_path, [first_batch, second_batch]
    )
    assert_rows_equal(
        result_df.select("reading_id", "hours_behind"), [(4, 25), (5, 25)]
    )
    assert_rows_equal(job.on_time.read().select("reading_id"), [(1,), (2,), (3,), (6,)])


def test_incremental_refresh_handles_redeliveries_and_retractions(spark, tmp_path):
    job = IncrementalRefreshJob(
        spark, str(tmp_path / "bronze"), str(tmp_path / "silver")
    )

    def ingest_files(
        day: int, run_job=IncrementalRefreshJob.run, **files: str
    ) -> DataFrame:
        rows = [
            (f"aqi_{name}.csv", date(2024, 1, day), NEW_YEAR, text.encode())
            for name, text in files.items()
        ]
        append_to_stream_source(tmp_path, "landing_files", rows)
        return run_job(job, stream_landing_files(spark, str(tmp_path))).select(
            "station", "month", "avg_aqi"
        )

    result_df = ingest_files(
        2,
        a_kolkata_1="May-2020\n1,10\nJune-2020\n1,11",
        a_kolkata_2="May-2020\n1,20",
        b="June-2020\n1,5",
    )
    assert_rows_equal(result_df, [("a", 5, 10.0), ("a", 6, 11.0), ("b", 6, 5.0)])

    # A retracted reading falls back to another file's value, or is deleted along with its partition.
    assert_rows_equal(
        ingest_files(3, run_with_a_stop, a_kolkata_1=""),
        [("a", 5, 20.0), ("b", 6, 5.0)],
    )
    reconciliation_df = reconcile_daily_table(
        job.silver.records.read(), job.silver.daily.read()
    )
    assert_rows_equal(reconciliation_df, [(2020, 5, 1, 0, 0, 0), (2020, 6, 1, 0, 0, 0)])

    # An older batch that arrives late does not change the result, and other months are not rewritten.
    june_files = [
        file for file in list_data_files(tmp_path / "silver") if "month=6" in file
    ]
    assert_rows_equal(
        ingest_files(1, a_kolkata_2="May-2020\n1,99"), [("a", 5, 20.0), ("b", 6, 5.0)]
    )
    assert set(june_files) <= set(list_data_files(tmp_path / "silver"))

    # If no readings remain, the tables are left unchanged; the next batch with readings removes the stale rows.
    assert_rows_equal(
        ingest_files(4, a_kolkata_2="", b=""), [("a", 5, 20.0), ("b", 6, 5.0)]
    )
    assert_rows_equal(ingest_files(5, c="July-2020\n1,7"), [("c", 7, 7.0)])
