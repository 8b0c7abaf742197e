"""Readers for the input tables. Each is a Parquet file or directory named `<table>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger import schemas
from airledger.filesystem import Location

# Spark does not create input splits smaller than this.
MIN_SPLIT_BYTES = 4 << 20


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly feed, one row per delivered report, before validation and deduplication."""
    return _read_table(spark, data_dir, "readings", schemas.READINGS_SCHEMA)


def read_readings_with_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and validate its stored schema. An explicit read schema would fill a missing column with nulls."""
    return schemas.validate_schema(
        spark.read.parquet(table_path(data_dir, "readings")), schemas.READINGS_SCHEMA
    )


def read_prior_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previously published hourly table."""
    return _read_table(spark, data_dir, "prior_records", schemas.PRIOR_RECORDS_SCHEMA)


def read_prior_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily table that was published with the prior hourly table."""
    return _read_table(spark, data_dir, "prior_daily", schemas.PRIOR_DAILY_SCHEMA)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station list, with districts, site types and coordinates."""
    return _read_table(spark, data_dir, "stations", schemas.STATIONS_SCHEMA)


def read_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the AQI band lookup table."""
    return _read_table(spark, data_dir, "aqi_bands", schemas.AQI_BANDS_SCHEMA)


def read_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze files, one per row."""
    return _read_table(spark, data_dir, "bronze_files", schemas.BRONZE_FILES_SCHEMA)


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files that each daily ingest found in the landing directory."""
    return _read_table(spark, data_dir, "landing_files", schemas.LANDING_FILES_SCHEMA)


def read_bronze_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze files, repartitioned if needed for parallel parsing."""
    return repartition_if_small(
        read_bronze_files(spark, data_dir),
        Location(spark, table_path(data_dir, "bronze_files")),
    )


def read_landing_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files, repartitioned if needed for parallel parsing."""
    location = Location(spark, table_path(data_dir, "landing_files"))
    return repartition_if_small(
        read_landing_files(spark, data_dir), location, "file_name"
    )


def repartition_if_small(
    files_df: DataFrame, location: Location, partition_column: str = "path"
) -> DataFrame:
    """Repartition a table that is too small to give every core an input split, so that parsing uses all cores."""
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    _, size_bytes = location.usage()
    return (
        files_df.repartition(n_cores, partition_column)
        if size_bytes < n_cores * MIN_SPLIT_BYTES
        else files_df
    )


def stream_readings(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a stream. New files in its directory arrive as new micro-batches."""
    return _stream_table(
        spark, data_dir, "readings", schemas.READINGS_SCHEMA, files_per_batch
    )


def stream_landing_files(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the landing files as a stream."""
    return _stream_table(
        spark, data_dir, "landing_files", schemas.LANDING_FILES_SCHEMA, files_per_batch
    )


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table_name))


def _stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType,
    files_per_batch: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, so use a glob, which matches a file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))
