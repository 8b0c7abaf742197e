"""Check that every pipeline with a reference SQL statement returns the same result as that statement."""

from functools import partial

import pytest

from airledger.catalog import discover_pipelines
from airledger.specs import load_statements
from tests.support import assert_tables_equal, run_sql

STATEMENTS = load_statements()
SAMPLE_DATA_PIPELINES = [
    "file_parse_report",
    "hotspot_clusters",
    "ingest_with_holdback",
    "level_shifts",
    "publish_daily_stats",
    "refresh_silver",
    "repair_daily_table",
]
SKEW_HANDLING_PIPELINES = [
    "annual_station_summary",
    "arrival_lateness",
    "consolidate_station_history",
    "copied_station_days",
    "duplicate_bronze_files",
    "duplicate_conflicts",
    "frequent_values",
    "hotspot_clusters",
    "ingest_manifest",
    "level_shifts",
    "load_dashboard_mart",
    "reading_revision_history",
    "stream_late_arrivals",
    "validate_readings",
    "weekly_hour_profile",
    "worst_station_days",
]


def check(spark, data_dir: str, name: str) -> None:
    expected = run_sql(STATEMENTS[name], data_dir)
    assert len(expected) > 0
    assert_tables_equal(discover_pipelines()[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, side_by_side, name):
    side_by_side(partial(check, spark, awkward_dir))


@pytest.mark.parametrize("name", SAMPLE_DATA_PIPELINES)
def test_matches_sql_on_sample_data(spark, sample_dir, side_by_side, name):
    side_by_side(partial(check, spark, sample_dir))


@pytest.mark.parametrize("name", SKEW_HANDLING_PIPELINES)
def test_matches_sql_with_hot_keys_split_and_broadcast_disabled(
    spark, awkward_dir, everything_is_hot, side_by_side, name
):
    side_by_side(partial(check, spark, awkward_dir))
