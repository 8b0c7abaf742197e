"""Test that the partition count scales with the input so that partition sizes stay bounded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators import skew
from airledger.operators.feed_audit import compute_lateness_stats
from airledger.operators.history import consolidate_sources
from airledger.schemas import (
    PRIOR_RECORDS_SCHEMA,
    READINGS_SCHEMA,
    STATIONS_SCHEMA,
    STRING,
    nullable_schema,
)
from tests.support import assert_rows_equal, make_df, make_hourly_readings

MAY = datetime(2024, 5, 1)


def make_duplicated_readings_df(spark, n_stations: int) -> DataFrame:
    """Build one day of hourly readings per station, with every row duplicated."""
    rows = [
        row
        for station_index in range(n_stations)
        for row in make_hourly_readings(
            str(station_index), MAY, [1] * 24, 100 * station_index
        )
    ]
    return make_df(spark, rows * 2, READINGS_SCHEMA)


def max_partition_size(df: DataFrame) -> int:
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


def test_lateness_stats_have_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 480, raising=False)
    monkeypatch.setattr(skew, "SAMPLED_PER_HOT_KEY", skew.HOT_KEY_ROWS)
    monthly_stats_df = compute_lateness_stats(make_duplicated_readings_df(spark, 200))
    assert_rows_equal(
        monthly_stats_df,
        [
            (str(station_index), 2024, 5, 24, 0, 0, 3600, 3600, 3600)
            for station_index in range(200)
        ],
    )
    assert max_partition_size(monthly_stats_df) <= 30


def test_consolidated_sources_have_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 480, raising=False)
    files_df = make_df(
        spark, [], nullable_schema(path=STRING, content=STRING, station=STRING)
    )
    hourly_df = consolidate_sources(
        make_duplicated_readings_df(spark, 200),
        files_df,
        make_df(spark, [], PRIOR_RECORDS_SCHEMA),
        make_df(spark, [], STATIONS_SCHEMA),
    )
    assert hourly_df.count() == 200 * 24 and max_partition_size(hourly_df) <= 2 * 480
