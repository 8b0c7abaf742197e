"""Daily ingestion from landing folders into the bronze layer."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.functions.file_names import FileNaming
from airledger.jobs.holdback import DELIVERY_KEY, store_or_quarantine
from airledger.operators.deliveries import select_csv_deliveries
from airledger.operators.holdback import HELD
from airledger.schemas import STRING, nullable_schema
from airledger.scratch import materialize
from airledger.sources.bronze import BronzeStore
from airledger.sources.bucket import FileBucket
from airledger.sources.folders import read_files
from airledger.sources.frames import empty_dataframe
from airledger.sources.listing import list_files

log = logging.getLogger(__name__)

# Remaps `path` in a file listing, for suppliers that cannot deliver files under the intended names.
RenameFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IngestReport:
    """Per-batch ingestion results: file counts in `stored` and error messages in `failed`."""

    stored: dict[date, int]
    failed: dict[date, str]
    paths: DataFrame
    """`batch_date`, `path` and `size_bytes` of every stored file, ordered by batch date and path."""
    left_out: DataFrame
    """Files that were not stored, with the same columns as `paths` plus the rejection `reason`."""


def ingest_batches(
    spark: SparkSession,
    folders: Mapping[date, str],
    bronze: str,
    naming: FileNaming = FileNaming(),
    *,
    plain_files: bool = False,
    quarantine: str | None = None,
    rename: RenameFn = lambda listing: listing,
) -> IngestReport:
    """Copy the CSV files of several batches, each in its own folder, into bronze in one pass.

    A batch whose folder is missing or has no CSV files fails without affecting the others. If a file name appears in
    several batches, the latest batch takes precedence. With `plain_files`, bronze is a `FileBucket` instead of a
    `BronzeStore`, and paths it does not support are rejected. If a `quarantine` location is given, redelivered files
    that would remove existing days are quarantined there.
    """
    if plain_files and quarantine:
        raise ValueError(
            "holding resends back needs a bronze store, which keeps the versions to compare them with"
        )
    locations = {
        batch_date: Location(spark, folder) for batch_date, folder in folders.items()
    }
    uris = [location.qualified() for location in locations.values()]
    batches = pa.table(
        {
            "batch_date": pa.array(locations, pa.date32()),
            "folder": pa.array(uris, pa.string()),
        }
    )
    landing_files = list_files(spark, uris).join(
        F.broadcast(spark.createDataFrame(batches)), "folder"
    )
    listing = rename(select_csv_deliveries(landing_files, naming))
    rejected = empty_dataframe(spark, nullable_schema(path=STRING, reason=STRING))
    if listing.isEmpty():
        log.warning("Nothing to store in %s", bronze)
    elif plain_files:
        recency_rank = F.row_number().over(
            Window.partitionBy("path").orderBy(F.desc("batch_date"))
        )
        rejected = FileBucket(spark, bronze).put(
            listing.withColumn("age", recency_rank).where("age = 1"), read_files
        )
    elif quarantine:
        # Read the files once so that validation and storage see the same bytes.
        report = store_or_quarantine(
            materialize(read_files(listing)),
            BronzeStore(spark, bronze, naming),
            quarantine,
        )
        rejected = report.verdicts.where(F.col("status") == HELD).select(
            *DELIVERY_KEY, F.col("status").alias("reason")
        )
    else:
        BronzeStore(spark, bronze, naming).put(read_files(listing))
    return _build_ingest_report(
        listing.join(rejected, rejected.drop("reason").columns, "left"), locations
    )


def ingest(
    spark: SparkSession,
    landing: str,
    bronze: str,
    batch_date: date,
    naming: FileNaming = FileNaming(),
    **options,
) -> IngestReport:
    """One batch of `ingest_batches`. Raises `FileNotFoundError` if its folder is missing or holds no CSV file."""
    report = ingest_batches(spark, {batch_date: landing}, bronze, naming, **options)
    if report.failed:
        raise FileNotFoundError(report.failed[batch_date])
    return report


def _build_ingest_report(
    deliveries: DataFrame, locations: Mapping[date, Location]
) -> IngestReport:
    is_stored = F.col("reason").isNull()
    stored = {}
    failed = {}
    counts = deliveries.groupBy("batch_date").agg(
        F.count_if(is_stored), F.count("reason")
    )
    for batch_date, n_stored, n_rejected in sorted(counts.collect()):
        stored[batch_date] = n_stored
        log.info(
            "Batch %s: stored %d files and left out %d",
            batch_date,
            n_stored,
            n_rejected,
        )
    for batch_date in sorted(locations.keys() - stored):
        location = locations[batch_date]
        failed[batch_date] = (
            f"{location.uri} {'holds no CSV file' if location.exists() else 'does not exist'}"
        )
        log.error("Batch %s failed: %s", batch_date, failed[batch_date])
    paths = deliveries.select("batch_date", "path", "size_bytes", "reason").orderBy(
        "batch_date", "path"
    )
    return IngestReport(
        stored, failed, paths.where(is_stored).drop("reason"), paths.where(~is_stored)
    )
