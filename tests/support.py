"""Helpers for building small test tables and comparing results with floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger import schemas

TABLE_SCHEMAS = {
    "landing_files": schemas.LANDING_FILES_SCHEMA,
    "bronze_files": schemas.BRONZE_FILES_SCHEMA,
    "readings": schemas.READINGS_SCHEMA,
    "prior_records": schemas.PRIOR_RECORDS_SCHEMA,
    "prior_daily": schemas.PRIOR_DAILY_SCHEMA,
    "stations": schemas.STATIONS_SCHEMA,
    "aqi_bands": schemas.AQI_BANDS_SCHEMA,
}
STATION_DAYS_SCHEMA = pa.schema(
    {"station": pa.string(), "date": pa.date32(), "hours": pa.list_(pa.float64())}
)
HOUR = timedelta(hours=1)


def make_arrow_table(
    rows: Iterable[Sequence], schema: StructType | pa.Schema
) -> pa.Table:
    arrow_schema = schema if isinstance(schema, pa.Schema) else to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | pa.Schema
) -> DataFrame:
    table = make_arrow_table(rows, schema)
    return spark.createDataFrame(
        table, schema if isinstance(schema, StructType) else None
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(path: Path, files: dict[str, bytes]) -> str:
    """Write `files`, keyed by relative path, under `path` and return the directory path."""
    path.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_bytes(content)
    return str(path)


def make_hourly_readings(
    station: str, start: datetime, values: Iterable[float | None], first_id: int = 1
) -> list[tuple]:
    """Build readings for consecutive hours, each arriving one hour after its event time. A None value skips that hour."""
    return [
        (
            first_id + offset,
            station,
            start + offset * HOUR,
            float(aqi),
            start + (offset + 1) * HOUR,
        )
        for offset, aqi in enumerate(values)
        if aqi is not None
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, without applying time zone conversion to timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by string, integer and date values first, so that floating-point error cannot reorder the rows."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            (value is not None, value)
            for value in row
            if isinstance(value, str | int | date)
        ]
        return [(type(value).__name__, value) for _, value in exact_values], repr(row)

    return sorted((tuple(row) for row in rows), key=sort_key)


def close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if a != b and not close(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ from the {len(expected_rows)} expected, first {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual_table = actual.toArrow()

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual_table) == get_column_types(expected)
    assert_rows_equal(actual_table, collect_sorted_rows(expected))


def list_data_files(folder: Path) -> list[str]:
    """Return the sorted relative paths of the Parquet data files under `folder`. Every write generates new file names."""
    relative_paths = (file.relative_to(folder) for file in folder.rglob("*.parquet"))
    return sorted(
        str(file)
        for file in relative_paths
        if not any(part.startswith("_") for part in file.parts)
    )


def detect_file_writers(folder: Path) -> list[str]:
    """Return the writer of each file in `list_data_files`: `spark`, or `tasks` if a task wrote it directly with Arrow."""
    creators = (
        pq.read_metadata(folder / file).created_by for file in list_data_files(folder)
    )
    return [
        "tasks" if creator.startswith("parquet-cpp") else "spark"
        for creator in creators
    ]
