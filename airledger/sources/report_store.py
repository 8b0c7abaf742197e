"""Tables that store each report exactly once, despite duplicate deliveries and replayed batches."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.functions.clock import month_columns
from airledger.schemas import LONG, MONTH_SCHEMA, concat_schemas, non_nullable_schema
from airledger.sources.partitioned import PartitionedTable


class ReportStore:
    """An append-only table of reports, partitioned by arrival month. Each load adds its own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.columns = schema.names
        table_schema = concat_schemas(
            schema, MONTH_SCHEMA, non_nullable_schema(load_no=LONG)
        )
        self.table = PartitionedTable(
            spark,
            path,
            table_schema,
            ("received_at", "reading_id"),
            ("year", "month", "load_no"),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self.columns)

    def add(self, reports_df: DataFrame) -> None:
        """Append the reports not yet stored. Expects one row per report, and redeliveries with the same arrival time."""
        self.table.recover()
        reports_df = reports_df.withColumns(month_columns("received_at"))
        first_arrivals = (
            reports_df.groupBy("year", "month")
            .agg(F.min("received_at").cast("string").alias("first"))
            .collect()
        )
        if not first_arrivals:
            return
        min_received_at = F.lit(min(first_arrivals)["first"]).cast("timestamp_ntz")
        existing_df = self.table.read_periods(
            [row[:2] for row in first_arrivals]
        ).where(F.col("received_at") >= min_received_at)
        new_df = reports_df.join(existing_df, "reading_id", "left_anti")
        self.table.add_partitions(new_df.withColumn("load_no", F.lit(time.time_ns())))
