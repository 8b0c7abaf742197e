"""Schema definitions for the input and published tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
# Stations report wall-clock time. Timezone-naive timestamps stop DST transitions from merging or dropping hours.
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def non_nullable_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is non-nullable."""
    return StructType(
        [StructField(name, data_type, False) for name, data_type in columns.items()]
    )


def nullable_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type, True) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, preserving their order."""
    return StructType([field for schema in schemas for field in schema])


def validate_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Select the expected columns from `df`, or raise `SchemaMismatchError` listing every missing or mistyped one."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name}: expected {field.dataType.simpleString()}, found {actual_types.get(field.name, 'no such column')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.select(*expected_schema.names)


LANDING_FILES_SCHEMA = nullable_schema(
    file_name=STRING, batch_date=DATE, modified_at=TIMESTAMP_NTZ, content=BINARY
)
BRONZE_FILES_SCHEMA = nullable_schema(
    path=STRING, content=STRING, modified_at=TIMESTAMP_NTZ
)
READINGS_SCHEMA = nullable_schema(
    reading_id=LONG,
    station=STRING,
    ts=TIMESTAMP_NTZ,
    aqi=DOUBLE,
    received_at=TIMESTAMP_NTZ,
)
PRIOR_RECORDS_SCHEMA = nullable_schema(station=STRING, ts=TIMESTAMP_NTZ, aqi=DOUBLE)
PRIOR_DAILY_SCHEMA = nullable_schema(
    station=STRING,
    date=DATE,
    avg_aqi=DOUBLE,
    min_aqi=DOUBLE,
    max_aqi=DOUBLE,
    obs_count=LONG,
)
STATIONS_SCHEMA = nullable_schema(
    station=STRING, district=STRING, site_type=STRING, easting_m=INT, northing_m=INT
)
AQI_BANDS_SCHEMA = nullable_schema(band=STRING, lower_aqi=INT)

MONTH_SCHEMA = non_nullable_schema(year=INT, month=INT)
CALENDAR_SCHEMA = non_nullable_schema(date=DATE, year=INT, month=INT, day=INT)
RECORDS_SCHEMA = concat_schemas(
    non_nullable_schema(station=STRING, timestamp=TIMESTAMP_NTZ, aqi=DOUBLE),
    CALENDAR_SCHEMA,
)
DAILY_SCHEMA = concat_schemas(
    non_nullable_schema(station=STRING),
    CALENDAR_SCHEMA,
    non_nullable_schema(avg_aqi=DOUBLE, min_aqi=DOUBLE, max_aqi=DOUBLE, obs_count=LONG),
)
