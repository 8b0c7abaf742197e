"""Derived tables published alongside silver without modifying it: the screened series and the consolidated history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import month_columns
from airledger.operators.history import SOURCE_PRIORITY
from airledger.operators.screening import (
    QUALITY_FLAGS,
    flag_records,
    compute_screened_daily_stats,
)
from airledger.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONTH_SCHEMA,
    RECORDS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    concat_schemas,
    nullable_schema,
    non_nullable_schema,
)
from airledger.sources.frames import publish_table
from airledger.sources.partitioned import PartitionedTable
from airledger.sources.silver import RECORD_KEY

log = logging.getLogger(__name__)

SCREENED_DAILY_SCHEMA = concat_schemas(
    non_nullable_schema(
        station=STRING, date=DATE, **{f"n_{flag}": LONG for flag in QUALITY_FLAGS}
    ),
    nullable_schema(avg_aqi=DOUBLE, min_aqi=DOUBLE, max_aqi=DOUBLE),
)
HISTORY_SCHEMA = non_nullable_schema(
    station=STRING,
    timestamp=TIMESTAMP_NTZ,
    aqi=DOUBLE,
    source=STRING,
    reported_as=STRING,
    n_sources=INT,
)


class ScreenedSeries:
    """Tables under `screened`: `records` (every record with its quality flag), `daily`, and `counts` (per flag)."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.folder = f"{str(base_path).rstrip('/')}/screened"
        flagged_schema = concat_schemas(
            RECORDS_SCHEMA, non_nullable_schema(flag=STRING)
        )
        daily_schema = concat_schemas(SCREENED_DAILY_SCHEMA, MONTH_SCHEMA)
        self.records = PartitionedTable(
            spark, f"{self.folder}/records", flagged_schema, RECORD_KEY
        )
        self.daily = PartitionedTable(
            spark, f"{self.folder}/daily", daily_schema, ("station", "date")
        )

    def publish(self, station_days_df: DataFrame) -> dict[str, int]:
        """Overwrite the tables from the given station days and return the record count per flag."""
        self.records.overwrite(flag_records(station_days_df))
        self.daily.overwrite(
            compute_screened_daily_stats(self.records.read()).withColumns(
                month_columns()
            )
        )
        return _write_counts(
            self.records.read(), "flag", QUALITY_FLAGS, f"{self.folder}/counts"
        )


class StationHistory:
    """Tables under `history`: `records` (one value per station and hour) and `counts` (records per source)."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.folder = f"{str(base_path).rstrip('/')}/history"
        self.records = PartitionedTable(
            spark,
            f"{self.folder}/records",
            concat_schemas(HISTORY_SCHEMA, MONTH_SCHEMA),
            RECORD_KEY,
        )

    def publish(
        self, history_df: DataFrame, *, clustered: bool = False
    ) -> dict[str, int]:
        """Overwrite the table with the consolidated hourly records and return the record count per source.

        Set `clustered` if the input is already range-partitioned by month, as the output of `consolidate_sources` is.
        """
        self.records.overwrite(
            history_df.withColumns(month_columns("timestamp")), clustered=clustered
        )
        return _write_counts(
            self.records.read(), "source", SOURCE_PRIORITY, f"{self.folder}/counts"
        )


def _write_counts(
    records_df: DataFrame, column: str, values: tuple[str, ...], path: str
) -> dict[str, int]:
    counts_df = records_df.agg(
        *[F.count_if(F.col(column) == value).alias(value) for value in values]
    )
    counts = publish_table(counts_df, path).first().asDict()
    log.info("Records per %s: %s", column, counts)
    return counts
