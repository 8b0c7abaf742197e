"""Deduplication state for incremental jobs: the reports that can still determine a record's value."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airledger.operators.records import (
    STATION_DAY,
    DedupStrategy,
    deduplicated_to_station_days,
    deduplicate_reports,
    merge_deduplicated_reports,
)
from airledger.operators.skew import broadcast_if_small
from airledger.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    nullable_schema,
    non_nullable_schema,
)
from airledger.scratch import materialize
from airledger.sources.partitioned import PartitionedTable

REPORT_SCHEMA_BY_STRATEGY = {
    DedupStrategy.LOWEST_ID: nullable_schema(reading_id=LONG, aqi=DOUBLE),
    DedupStrategy.LATEST_ARRIVAL: nullable_schema(
        received_at=TIMESTAMP_NTZ, reading_id=LONG, aqi=DOUBLE
    ),
}


class ReportLog:
    """A state table with the cumulative `deduplicate_reports` result, one row per station day, partitioned by date.

    Corrections can arrive arbitrarily late, so no watermark could evict this state; it is stored in a table rather than
    on executors. Deduplication takes a minimum or maximum, so adding a batch is idempotent. A batch reads and rewrites
    only the affected dates, so its cost does not grow with the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        strategy: DedupStrategy = DedupStrategy.LOWEST_ID,
    ):
        self.keep = strategy
        schema = non_nullable_schema(
            station=STRING,
            date=DATE,
            kept=ArrayType(REPORT_SCHEMA_BY_STRATEGY[strategy]),
            year=INT,
            day_of_year=INT,
        )
        self.table = PartitionedTable(
            spark, path, schema, STATION_DAY, ("year", "day_of_year")
        )

    def add(self, readings_df: DataFrame) -> DataFrame:
        """Merge a batch of readings into the log, and return the updated state of the affected station days."""
        self.table.recover()
        updates_df = materialize(deduplicate_reports(readings_df, self.keep))
        if self.table.location.holds_data():
            existing_df = self._rows(updates_df.select(*STATION_DAY)).select(
                *updates_df.columns
            )
            updates_df = materialize(
                merge_deduplicated_reports(existing_df.union(updates_df), self.keep)
            )
        self.table.upsert(_with_partition_columns(updates_df))
        return deduplicated_to_station_days(updates_df)

    def days(
        self,
        keys_df: DataFrame,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current state of the station days that match `keys_df`, reading only their date partitions.

        `keys_df` holds the join keys: `date` and either `station` or a column added by `enrich`, such as a district.
        """
        return deduplicated_to_station_days(self._rows(keys_df, enrich))

    def _rows(
        self,
        keys_df: DataFrame,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        state_df = enrich(
            self.table.read_periods(
                self.table.periods_of(_with_partition_columns(keys_df))
            )
        )
        return state_df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "day_of_year": F.dayofyear("date")})
