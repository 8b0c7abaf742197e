"""Tests for the physical query plans of the core transformations."""

import pytest
from pyspark.sql import DataFrame

from airledger.operators import file_audit
from airledger.operators.matrix import (
    parse_matrix_days,
    parse_matrix_readings,
    filter_station_files,
)
from airledger.plans import reports
from airledger.plans.shared import load_daily
from airledger.sources.inputs import read_bronze_files


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    return plan.count("Arguments: hashpartitioning") + plan.count(
        "Arguments: SinglePartition"
    )


def test_load_daily_uses_one_shuffle_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys
):
    plan = get_query_plan(load_daily(spark, sample_dir), capsys)
    assert (
        count_shuffles(plan) == 1
        and "partial_min_by" in plan
        and "SortAggregate" not in plan
    )
    assert (
        "received_at" not in plan
        and "IsNotNull(ts)" in plan
        and "LessThan(aqi,Infinity)" in plan
    )


def test_files_are_parsed_once_without_python_udfs_or_extra_shuffles(
    spark, sample_dir, capsys
):
    files_df = filter_station_files(read_bronze_files(spark, sample_dir))
    for df, expected_shuffles in [
        (parse_matrix_readings(files_df), 0),
        (parse_matrix_days(files_df), 1),
    ]:
        plan = get_query_plan(df, capsys)
        assert count_shuffles(plan) == expected_shuffles and "Python" not in plan
        assert sum("makeValid" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize(
    ("audit", "expected_shuffles"),
    [
        (file_audit.misfiled_blocks, 0),
        (file_audit.contradicting_years, 0),
        (file_audit.unreadable_files, 0),
        (file_audit.parse_report, 2),
    ],
)
def test_audits_parse_each_file_once_without_shuffling_lines(
    spark, sample_dir, capsys, audit, expected_shuffles
):
    plan = get_query_plan(
        audit(filter_station_files(read_bronze_files(spark, sample_dir))), capsys
    )
    assert count_shuffles(plan) == expected_shuffles and "Window" not in plan
    assert sum("makeValid" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "pipeline",
    [reports.rolling_means, reports.calendar_rollup, reports.district_daily_index],
)
def test_reports_scan_readings_once_without_single_partition_exchange(
    spark, sample_dir, capsys, pipeline
):
    plan = get_query_plan(pipeline(spark, sample_dir), capsys)
    assert plan.count("readings.parquet") == 1 and "SinglePartition" not in plan
