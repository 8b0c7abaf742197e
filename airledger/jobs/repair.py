"""In-place repair of a stale daily table from the hourly table, without reading the raw files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import calendar_columns
from airledger.operators.reconcile import DAILY_STATISTICS, compute_daily_repairs
from airledger.operators.records import STATION_DAY
from airledger.schemas import (
    DAILY_SCHEMA,
    DATE,
    MONTH_SCHEMA,
    STRING,
    concat_schemas,
    nullable_schema,
    non_nullable_schema,
)
from airledger.scratch import materialize_with_count
from airledger.sources.partitioned import PartitionedTable
from airledger.sources.silver import SilverStore

log = logging.getLogger(__name__)

STATISTICS_SCHEMA = nullable_schema(
    **{name: DAILY_SCHEMA[name].dataType for name in DAILY_STATISTICS}
)
REPAIR_LOG_SCHEMA = concat_schemas(
    non_nullable_schema(station=STRING, date=DATE, action=STRING, repair_id=STRING),
    nullable_schema(old=STATISTICS_SCHEMA, new=STATISTICS_SCHEMA),
    MONTH_SCHEMA,
)


def repair_log_table(silver: SilverStore) -> PartitionedTable:
    """Return the audit log of repairs, with `old` and `new` statistics. A repeated repair is logged only once."""
    return PartitionedTable(
        silver.spark,
        f"{silver.location}/logs/daily_repairs",
        REPAIR_LOG_SCHEMA,
        (*STATION_DAY, "repair_id"),
    )


def repair_daily(silver: SilverStore) -> DataFrame:
    """Reconcile the daily table with the hourly table and return the applied repairs (see `compute_daily_repairs`).

    Only months with discrepancies are rewritten, and those with no remaining rows are cleared. Repairs are logged
    before they are applied; if a run is interrupted between the two steps, a retry finds the same repairs.
    """
    silver.recover()
    repairs, n_repairs = materialize_with_count(
        compute_daily_repairs(silver.records.read(), silver.daily.read())
    )
    if n_repairs:
        repair_log_table(silver).upsert(
            repairs.withColumn(
                "repair_id", F.sha2(F.to_json(F.struct("old", "new")), 256)
            )
        )
        corrected = repairs.where(F.col("new").isNotNull()).select(
            *STATION_DAY, "new.*"
        )

        def apply_repairs(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(repairs, list(STATION_DAY), "left_anti")
            return unchanged.unionByName(
                corrected.withColumns(calendar_columns("date"))
            )

        silver.detach_daily()
        silver.daily.rewrite(repairs, apply_repairs, may_empty=True)
    log.info("Repaired %d rows of %s", n_repairs, silver.daily.path)
    return repairs
