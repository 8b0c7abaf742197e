"""File selection, path validation and file- and hour-level change detection for the daily deliveries."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.arrays import hourly_array
from airledger.functions.file_names import (
    FileNaming,
    parent_folders,
    is_top_level_csv,
    path_validation_error,
)
from airledger.operators.matrix import (
    parse_day_lines,
    parse_matrix_lines,
    filter_station_files,
)
from airledger.operators.records import record_timestamp
from airledger.operators.skew import OrderedGroups


def select_csv_deliveries(
    landing: DataFrame, naming: FileNaming = FileNaming()
) -> DataFrame:
    """Select the top-level CSV landing files for ingestion and add their bronze `path`."""
    file_name = F.col("file_name")
    return landing.where(is_top_level_csv(file_name)).withColumn(
        "path", naming.path(file_name)
    )


def build_manifest(listing: DataFrame, naming: FileNaming = FileNaming()) -> DataFrame:
    """Number each batch's ingested files in name order. A batch with none gets one placeholder row, numbered 0.

    `listing` has `batch_date`, `file_name` and `size_bytes`.
    """
    csv_files = select_csv_deliveries(listing, naming).select(
        "batch_date", "path", "size_bytes"
    )
    numbered = (
        OrderedGroups.of(csv_files, ["batch_date"], ["path"])
        .with_sum_before("files_before", F.lit(1))
        .with_total("batch_files", F.lit(1))
        .rows.select(
            "batch_date",
            (F.col("files_before") + 1).alias("file_no"),
            "path",
            "size_bytes",
            "batch_files",
        )
    )
    zero = F.lit(0).cast("long")
    empty_batches = (
        listing.groupBy("batch_date")
        .agg(F.bool_or(is_top_level_csv(F.col("file_name"))).alias("takes_files"))
        .where(~F.col("takes_files"))
        .select("batch_date", zero.alias("file_no"), zero.alias("batch_files"))
    )
    return numbered.unionByName(empty_batches, allowMissingColumns=True)


def validate_paths(files: DataFrame) -> DataFrame:
    """Return each distinct `path` with the `reason`, if any, why it cannot be stored as a regular file.

    The reason is the `path_validation_error`, or else `is_folder` if other paths are nested under it. `n_below` counts
    those nested paths, which remain valid.
    """
    paths = (
        files.select("path")
        .distinct()
        .withColumn("reason", path_validation_error(F.col("path")))
    )
    parent_paths = paths.where(F.col("reason").isNull()).select(
        F.explode(parent_folders(F.col("path"))).alias("path")
    )
    joined = paths.join(
        parent_paths.groupBy("path").agg(F.count("*").alias("n_below")), "path", "left"
    ).fillna(0, "n_below")
    return joined.withColumn(
        "reason", F.coalesce("reason", F.when(F.col("n_below") > 0, "is_folder"))
    )


def _collect_file_versions(
    landing: DataFrame, bronze: DataFrame, naming: FileNaming
) -> DataFrame:
    """Union the delivered files with the existing bronze versions, which have a null `batch_date`."""
    delivered = select_csv_deliveries(landing, naming).select(
        "path", "batch_date", "modified_at", "content"
    )
    stored = bronze.select("path", "modified_at", F.col("content").cast("binary"))
    return delivered.unionByName(stored, allowMissingColumns=True)


def _version_window() -> WindowSpec:
    """Order each path's versions, oldest first. Names are unique per batch, so there is at most one version a day."""
    return Window.partitionBy("path").orderBy(F.asc_nulls_first("batch_date"))


def build_change_log(
    landing: DataFrame, bronze: DataFrame, naming: FileNaming = FileNaming()
) -> DataFrame:
    """Classify each delivered CSV file as `new`, `changed` or `unchanged`. Only digests are shuffled, not contents."""
    version = F.struct(
        F.sha2("content", 256).alias("digest"),
        F.octet_length("content").cast("long").alias("size"),
    )
    previous = F.col("previous")
    status = (
        F.when(previous.isNull(), "new")
        .when(previous == F.col("version"), "unchanged")
        .otherwise("changed")
    )
    return (
        _collect_file_versions(landing, bronze, naming)
        .select("path", "batch_date", version.alias("version"))
        .withColumn("previous", F.lag("version").over(_version_window()))
        .where(F.col("batch_date").isNotNull())
        .select(
            "path",
            "batch_date",
            status.alias("status"),
            F.col("version.size").alias("size_bytes"),
            previous["size"].alias("previous_size_bytes"),
        )
    )


def detect_rollbacks(
    landing: DataFrame, bronze: DataFrame, naming: FileNaming = FileNaming()
) -> DataFrame:
    """Return the deliveries that roll a file back. Bronze is last-write-wins, so each may overwrite newer values.

    `sign` is the first matching rollback type: `emptied`, `restored` (matches an earlier version's content), or
    `older_copy` (its `modified_at` precedes that of the delivery it replaces).
    """
    size = F.octet_length("content").cast("long").alias("size_bytes")
    version = F.struct("batch_date", "modified_at", "digest", "size_bytes")
    previous = F.col("previous")
    rollback_type = (
        F.when(F.col("size_bytes") == 0, "emptied")
        .when(F.array_contains("digests_before", F.col("digest")), "restored")
        .when(
            previous["batch_date"].isNotNull()
            & (F.col("modified_at") < previous["modified_at"]),
            "older_copy",
        )
    )
    preceding_window = _version_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        _collect_file_versions(landing, bronze, naming)
        .select(
            "path",
            "batch_date",
            "modified_at",
            F.sha2("content", 256).alias("digest"),
            size,
        )
        .withColumn("previous", F.lag(version).over(_version_window()))
        .withColumn("digests_before", F.collect_set("digest").over(preceding_window))
        .where((previous["digest"] != F.col("digest")) & rollback_type.isNotNull())
        .select(
            "path",
            "batch_date",
            rollback_type.alias("sign"),
            "size_bytes",
            previous["size_bytes"].alias("previous_size_bytes"),
        )
    )


def diff_resent_readings(
    landing: DataFrame, bronze: DataFrame, naming: FileNaming = FileNaming()
) -> DataFrame:
    """Return the hourly readings that each resent station file adds, changes or removes from its previous version.

    Files that were not resent, or were resent unchanged, are never parsed.
    """
    resent_files = bronze.join(
        select_csv_deliveries(landing, naming), "path", "left_semi"
    )
    stacked_versions = F.stack(
        F.lit(2), F.lit("old"), "previous", F.lit("new"), "content"
    ).alias("side", "content")
    changed_files = (
        filter_station_files(
            _collect_file_versions(landing, resent_files, naming), naming
        )
        .withColumn("previous", F.lag("content").over(_version_window()))
        .where(F.col("previous") != F.col("content"))
        .select("path", "batch_date", "station", stacked_versions)
    )
    day_keys = ["path", "batch_date", "station", "date"]
    first_non_null_by_hour = hourly_array(
        "min_by(get(hours, {hour}), if(get(hours, {hour}) IS NULL, NULL, line_no))"
    )
    paired_days = (
        parse_day_lines(parse_matrix_lines(changed_files))
        .groupBy(*day_keys, "side")
        .agg(first_non_null_by_hour.alias("hours"))
        .groupBy(*day_keys)
        .agg(
            *[
                F.max(F.when(F.col("side") == side, F.col("hours"))).alias(side)
                for side in ("old", "new")
            ]
        )
    )
    old_aqi = F.get("old", F.col("hour"))
    new_aqi = F.get("new", F.col("hour"))
    return (
        paired_days.where(~F.col("old").eqNullSafe(F.col("new")))
        .select("*", F.posexplode(F.coalesce("old", "new")).alias("hour", "value"))
        .where(~old_aqi.eqNullSafe(new_aqi))
        .select(
            "path",
            "batch_date",
            record_timestamp().alias("timestamp"),
            "station",
            old_aqi.alias("old_aqi"),
            new_aqi.alias("new_aqi"),
            F.when(old_aqi.isNull(), "added")
            .when(new_aqi.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
        )
    )
