"""Full refresh of the silver tables from bronze, either standalone or directly after ingestion."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.arrays import SUM_SCALE, scaled_mean
from airledger.functions.file_names import STATION_FILE, FileNaming
from airledger.jobs.ingest import IngestReport, ingest_batches
from airledger.operators.matrix import parse_matrix_days, filter_station_files
from airledger.operators.skew import lookup_join
from airledger.scratch import materialize, scratch_scope
from airledger.sources.bronze import BronzeStore
from airledger.sources.bucket import FileBucket
from airledger.sources.folders import read_csv_folder
from airledger.sources.silver import PublishReport, SilverStore

QUIET_PERIOD_SECONDS = 20.0
TIMEOUT_SECONDS = 1_800.0


def refresh_from_files(
    files: DataFrame, silver: SilverStore, naming: FileNaming = FileNaming()
) -> PublishReport:
    """Rebuild both silver tables from raw files with `path` and `content` columns. No-op if there are no readings."""
    return silver.publish(
        parse_matrix_days(filter_station_files(files.select("path", "content"), naming))
    )


def refresh(
    spark: SparkSession, bronze: str, silver: str, naming: FileNaming = FileNaming()
) -> PublishReport:
    """Rebuild both silver tables from the station files in a bronze store."""
    with scratch_scope(spark):
        return refresh_from_files(
            BronzeStore(spark, bronze).files_to_parse(),
            SilverStore(spark, silver),
            naming,
        )


def refresh_from_folder(
    spark: SparkSession, bronze: str, silver: str, naming: FileNaming = FileNaming()
) -> PublishReport:
    """Rebuild both silver tables from station files stored as plain CSV objects in a bucket or folder."""
    return refresh_from_files(
        read_csv_folder(spark, bronze, naming.prefix),
        SilverStore(spark, silver),
        naming,
    )


def daily_run_on_files(
    spark: SparkSession,
    folders: Mapping[date, str],
    bronze: str,
    silver: str,
    naming: FileNaming = FileNaming(),
    **ingest_options,
) -> tuple[IngestReport, PublishReport]:
    """Ingest the landing folders into a bucket of plain files, and rebuild silver from that bucket."""
    ingest_report = ingest_batches(
        spark, folders, bronze, naming, plain_files=True, **ingest_options
    )
    with scratch_scope(spark):
        files = FileBucket(spark, bronze).files(naming.prefix)
        return ingest_report, refresh_from_files(
            files, SilverStore(spark, silver), naming
        )


def bucket_report(
    bucket: FileBucket, silver: SilverStore, naming: FileNaming = FileNaming()
) -> DataFrame:
    """List each file in the bucket with its size, checksum, `station` (if any) and that station's silver statistics."""
    path = F.col("path")
    files = bucket.files().select(
        "path",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        F.when(naming.status(path) == STATION_FILE, naming.station(path)).alias(
            "station"
        ),
    )
    mean_aqi = scaled_mean(F.sum(F.col("aqi") / SUM_SCALE), F.count("*")).alias(
        "station_mean_aqi"
    )
    hourly = silver.records.read_whole("station", "aqi")
    record_stats = hourly.groupBy("station").agg(
        F.count("*").alias("station_records"), mean_aqi
    )
    day_counts = (
        silver.daily.read().groupBy("station").agg(F.count("*").alias("station_days"))
    )
    joined = lookup_join(
        materialize(files),
        record_stats.join(day_counts, "station", "full"),
        ["station"],
        "left",
    )
    count_columns = ["station_records", "station_days"]
    return joined.select(*files.columns, *count_columns, "station_mean_aqi").fillna(
        0, count_columns
    )


def daily_run(
    spark: SparkSession,
    folders: Mapping[date, str],
    bronze: str,
    silver: str,
    naming: FileNaming = FileNaming(),
    quiet_seconds: float = QUIET_PERIOD_SECONDS,
    timeout_seconds: float = TIMEOUT_SECONDS,
    **ingest_options,
) -> tuple[IngestReport, PublishReport]:
    """Ingest the landing folders, wait for concurrent writes to bronze to finish, and rebuild silver."""
    ingest_report = ingest_batches(spark, folders, bronze, naming, **ingest_options)
    BronzeStore(spark, bronze).wait_until_settled(
        naming, quiet_seconds, timeout_seconds
    )
    return ingest_report, refresh(spark, bronze, silver, naming)
