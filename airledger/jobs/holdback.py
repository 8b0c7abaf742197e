"""Ingestion that quarantines redelivered files that would erase history, instead of writing them to bronze."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airledger.functions.clock import month_columns
from airledger.operators.holdback import HELD, STORED, validate_deliveries
from airledger.operators.skew import broadcast_if_small
from airledger.schemas import (
    BINARY,
    DATE,
    INT,
    MONTH_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    concat_schemas,
    nullable_schema,
    non_nullable_schema,
)
from airledger.scratch import materialize, materialize_with_count
from airledger.sources.bronze import BronzeStore, get_latest_versions
from airledger.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

DELIVERY_KEY = ["path", "batch_date"]
QUARANTINE_SCHEMA = concat_schemas(
    non_nullable_schema(
        path=STRING,
        batch_date=DATE,
        sha256=STRING,
        content=BINARY,
        lost_dates=ArrayType(DATE),
    ),
    nullable_schema(modified_at=TIMESTAMP_NTZ),
    MONTH_SCHEMA,
    non_nullable_schema(day=INT),
)


@dataclass(frozen=True)
class QuarantineReport:
    """Results of `validate_deliveries` (`verdicts`), with per-batch `stored` and quarantined (`held`) counts."""

    verdicts: DataFrame
    stored: dict[date, int]
    held: dict[date, int]


def quarantine_table(spark: SparkSession, base_path: str) -> PartitionedTable:
    """Return the table of quarantined deliveries by batch date, with their content and the dates they would erase."""
    path = f"{str(base_path).rstrip('/')}/deliveries"
    return PartitionedTable(
        spark,
        path,
        QUARANTINE_SCHEMA,
        (*DELIVERY_KEY, "sha256"),
        ("year", "month", "day"),
    )


def store_or_quarantine(
    deliveries_df: DataFrame, bronze: BronzeStore, quarantine_path: str
) -> QuarantineReport:
    """Store each delivery in bronze, or quarantine it if it is missing a day present in the file it would replace.

    `deliveries_df` has `path`, `batch_date`, `modified_at` and `content`, and is read three times. Writes to bronze and
    the quarantine are idempotent, even after an interrupted run. To accept a quarantined file, ingest it with the
    quarantine disabled.
    """
    validation_df = materialize(
        validate_deliveries(
            deliveries_df, _load_baseline_versions(deliveries_df, bronze), bronze.naming
        )
    )
    quarantined = materialize_with_count(
        validation_df.where(F.col("status") == HELD).select(*DELIVERY_KEY, "lost_dates")
    )
    if quarantined.count:
        metadata_cols = {
            "sha256": F.sha2("content", 256),
            "day": F.dayofmonth("batch_date"),
            **month_columns("batch_date"),
        }
        quarantined_files_df = deliveries_df.join(
            broadcast_if_small(quarantined), DELIVERY_KEY
        ).withColumns(metadata_cols)
        quarantine_table(bronze.spark, quarantine_path).upsert(
            materialize(quarantined_files_df)
        )
    bronze.put(
        deliveries_df.join(broadcast_if_small(quarantined), DELIVERY_KEY, "left_anti")
    )

    batch_counts_df = validation_df.groupBy("batch_date").agg(
        *[F.count_if(F.col("status") == status) for status in (STORED, HELD)]
    )
    report = QuarantineReport(validation_df, {}, {})
    for batch_date, n_stored, n_quarantined in sorted(batch_counts_df.collect()):
        report.stored[batch_date], report.held[batch_date] = n_stored, n_quarantined
        log.info(
            "Batch %s: stored %d deliveries and held back %d in %s",
            batch_date,
            n_stored,
            n_quarantined,
            quarantine_path,
        )
    return report


def _load_baseline_versions(deliveries_df: DataFrame, bronze: BronzeStore) -> DataFrame:
    """For each delivered path, return the latest bronze version before its first batch and all subsequent versions."""
    paths = materialize_with_count(
        deliveries_df.groupBy("path").agg(F.min("batch_date").alias("first_batch"))
    )
    versions_df = bronze.versions_near(paths.rows).join(
        broadcast_if_small(paths), "path"
    )
    is_recent = (F.col("batch_date") >= F.col("first_batch")).eqNullSafe(True)
    flagged_df = materialize(versions_df.withColumn("is_recent", is_recent))
    return get_latest_versions(flagged_df.where("NOT is_recent")).unionByName(
        flagged_df.where("is_recent")
    )
