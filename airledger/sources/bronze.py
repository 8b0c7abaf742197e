"""Bronze layer: unmodified raw files, keyed by path."""

import time
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.functions.file_names import EXTENSION, FileNaming, base_name
from airledger.operators.skew import broadcast_if_small
from airledger.schemas import (
    BINARY,
    DATE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    concat_schemas,
    nullable_schema,
)
from airledger.scratch import materialize_with_count
from airledger.sources.frames import empty_dataframe
from airledger.sources.inputs import repartition_if_small

VERSIONS_SCHEMA = nullable_schema(
    path=STRING,
    content=BINARY,
    modified_at=TIMESTAMP_NTZ,
    batch_date=DATE,
    stored_at=LONG,
    version_id=STRING,
)
STORED_VERSIONS_SCHEMA = concat_schemas(
    VERSIONS_SCHEMA, nullable_schema(station=STRING)
)
ADOPTED_MARKER = "_ADOPTED"
# Marks a store in which every Parquet file has the `station` column. Legacy stores require full bucket scans.
BY_STATION_MARKER = "_BY_STATION"
BUCKETS = 64
# Maximum number of station range predicates pushed down to each bucket scan.
RANGES_PER_BUCKET = 32
# Each row holds an entire file, so keep row groups and pages small and check their size frequently.
PARQUET_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": 4 << 20,
    "parquet.page.row.count.limit": 16,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.enable.dictionary#content": False,
    "parquet.column.statistics.enabled#content": False,
    "parquet.bloom.filter.enabled#station": True,
    "parquet.bloom.filter.expected.ndv#station": 1000,
}
POLL_INTERVAL_SECONDS = 5.0


class BronzeNotReadyError(TimeoutError):
    """Bronze held no CSV file, or was still changing, when the wait for it ran out."""


class BronzeStore:
    """Stores raw files in a single Parquet table to avoid the overhead of opening millions of small files.

    The table is append-only: writing an existing path adds a version, and the version from the latest batch is the
    current one. An interrupted ingest is therefore safe to retry, batches may arrive out of order, and readers keep a
    consistent snapshot while new files arrive.

    The table is hash-partitioned by station and its files are sorted by station, so a single-station read skips the
    Parquet row groups and pages of other stations. All clients of a store must therefore use the same mapping from
    file name to station; the prefix does not affect that mapping.
    """

    def __init__(
        self, spark: SparkSession, location: str, naming: FileNaming = FileNaming()
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.naming = naming

    def put(self, files: DataFrame) -> None:
        """Append files with `path`, `content`, `modified_at` and `batch_date` columns, creating the store if needed."""
        versions = files.withColumns(
            {"stored_at": F.lit(time.time_ns()), "version_id": F.expr("uuid()")}
        )
        columns = [
            F.col(field.name).cast(field.dataType) for field in STORED_VERSIONS_SCHEMA
        ]
        bucketed = (
            self._with_station(versions)
            .select(*columns, _station_bucket())
            .hint("rebalance", "bucket")
        )
        if (
            not (self.location / BY_STATION_MARKER).exists()
            and not self.location.holds_data()
        ):
            (self.location / BY_STATION_MARKER).write_marker()
        writer = bucketed.sortWithinPartitions(
            "bucket", "station", "path"
        ).write.options(**PARQUET_WRITE_OPTIONS)
        writer.parquet(self.location.uri, "append", "bucket")

    def adopt(self, files: DataFrame) -> None:
        """Import a legacy store's files once. Their `batch_date` is null, so any batch supersedes them."""
        marker = self.location / ADOPTED_MARKER
        if not marker.exists():
            self.put(files.withColumn("batch_date", F.lit(None)))
            marker.write_marker()

    def versions(self) -> DataFrame:
        """Return all versions of all files."""
        return self._scan(self.location).drop("station")

    def versions_near(self, files: DataFrame) -> DataFrame:
        """Return all file versions for the stations of the given `path`s, pruning the scan by bucket and station."""
        stations = materialize_with_count(
            self._with_station(files).select("station").distinct()
        )
        tile = F.ntile(RANGES_PER_BUCKET).over(
            Window.partitionBy("bucket").orderBy("station")
        )
        tiles = (
            stations.rows.select("station", _station_bucket())
            .withColumn("tile", tile)
            .groupBy("bucket", "tile")
        )
        station_ranges = sorted(tiles.agg(F.min("station"), F.max("station")).collect())

        station = F.col("station")
        is_sorted = (self.location / BY_STATION_MARKER).exists()
        scans = []
        for bucket, bucket_ranges in groupby(station_ranges, lambda row: row.bucket):
            predicates = [
                station == low if low == high else station.between(low, high)
                for *_, low, high in bucket_ranges
            ]
            scan = self._scan(self.location / f"bucket={bucket}")
            scans.append(scan.where(reduce(or_, predicates)) if is_sorted else scan)
        candidates = self._with_station(
            reduce(
                DataFrame.union,
                scans,
                empty_dataframe(self.spark, STORED_VERSIONS_SCHEMA),
            )
        )
        return candidates.join(
            broadcast_if_small(stations), "station", "left_semi"
        ).select(*VERSIONS_SCHEMA.names)

    def files(self) -> DataFrame:
        """Return the current version of each file: `path`, `content`, `modified_at` and `batch_date`."""
        return get_latest_versions(self.versions()).drop("version_id", "stored_at")

    def files_to_parse(self) -> DataFrame:
        """Return the `path` and `content` of the current files, repartitioned for parsing if the store is small."""
        return repartition_if_small(
            self.files().select("path", "content"), self.location
        )

    def inventory(self) -> DataFrame:
        """Return each current file's path, size, SHA-256 checksum and batch date."""
        size_bytes = F.octet_length("content").cast("long").alias("size_bytes")
        return self.files().select(
            "path", size_bytes, F.sha2("content", 256).alias("sha256"), "batch_date"
        )

    def holds_csv(self, naming: FileNaming) -> bool:
        """Return whether a CSV file exists directly under the prefix."""
        path = F.col("path")
        return (
            not self.versions()
            .where((path == naming.path(base_name(path))) & path.endswith(EXTENSION))
            .isEmpty()
        )

    def wait_until_settled(
        self, naming: FileNaming, quiet_seconds: float, timeout_seconds: float
    ) -> None:
        """Poll until bronze has a CSV file and is unchanged for `quiet_seconds`, or raise `BronzeNotReadyError`."""
        deadline = time.monotonic() + timeout_seconds
        last_usage = self.location.usage()
        last_changed_at = time.monotonic()
        while True:
            has_files = self.holds_csv(naming)
            current_usage = self.location.usage()
            if current_usage != last_usage:
                last_usage = current_usage
                last_changed_at = time.monotonic()
            elif has_files and time.monotonic() - last_changed_at >= quiet_seconds:
                return
            if time.monotonic() >= deadline:
                reason = (
                    "is still changing"
                    if has_files
                    else f"holds no CSV file under {naming.prefix!r}"
                )
                raise BronzeNotReadyError(f"{self.location.uri} {reason}")
            time.sleep(min(POLL_INTERVAL_SECONDS, max(quiet_seconds, 0.1)))

    def _with_station(self, files: DataFrame) -> DataFrame:
        return files.withColumn("station", self.naming.station(F.col("path")))

    def _scan(self, folder: Location) -> DataFrame:
        if not folder.exists():
            return empty_dataframe(self.spark, STORED_VERSIONS_SCHEMA)
        return (
            self.spark.read.schema(STORED_VERSIONS_SCHEMA)
            .parquet(folder.uri)
            .select(*STORED_VERSIONS_SCHEMA.names)
        )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each path.

    Superseded versions are identified from the metadata columns alone, so file contents are not shuffled as long as
    there are few enough superseded versions to broadcast.
    """
    latest_first = Window.partitionBy("path").orderBy(
        F.desc("batch_date"), F.desc("stored_at"), "version_id"
    )
    ranked = versions.select(
        "version_id", F.row_number().over(latest_first).alias("age")
    )
    superseded = materialize_with_count(
        ranked.where(F.col("age") > 1).select("version_id")
    )
    return versions.join(
        broadcast_if_small(superseded), "version_id", "left_anti"
    ).select(*versions.columns)


def _station_bucket() -> Column:
    return F.pmod(F.xxhash64("station"), F.lit(BUCKETS)).cast("int").alias("bucket")
