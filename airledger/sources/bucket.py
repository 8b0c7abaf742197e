"""Bronze storage as plain files, one object per path, so that external tools can read them."""

from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.functions.file_names import (
    normalize_prefix,
    parent_folders,
    path_validation_error,
)
from airledger.operators.deliveries import validate_paths
from airledger.operators.skew import broadcast_if_small, repartition_for_parallelism
from airledger.scratch import materialize, materialize_with_count
from airledger.sources.folders import (
    is_temp_file,
    resolve_filesystem,
    read_files,
    write_files,
)
from airledger.sources.listing import list_files


class FileBucket:
    """A folder tree in which writing an existing path overwrites the file. Unlike `BronzeStore`, it is unversioned."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location)

    def put(
        self,
        files: DataFrame,
        fetch: Callable[[DataFrame], DataFrame] = lambda files: files,
    ) -> DataFrame:
        """Write files with unique `path`s and return those rejected by `left_out`. `fetch` may load their `content`."""
        rejected = materialize_with_count(self.left_out(files))
        valid_files = fetch(
            files.join(broadcast_if_small(rejected), "path", "left_anti")
        )
        write_files(
            valid_files.select(F.col("path").alias("file_name"), "content"),
            self.location.uri,
        )
        return rejected.rows

    def left_out(self, files: DataFrame) -> DataFrame:
        """Return each `path` that cannot be stored, with its `reason`: a `validate_paths` reason or `below_file`.

        Nothing is ever deleted from the bucket, so existing files and folders take precedence. If a new path is a
        parent folder of another new path, the parent is rejected. Reruns therefore reject the same paths.
        """
        root = self.location.qualified()
        path = F.col("path")
        reason = F.col("reason")

        def check_conflicts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                reasons = pa.array(
                    _iter_path_conflicts(root, batch.to_pylist()), pa.string()
                )
                yield pa.record_batch({"path": batch["path"], "reason": reasons})

        paths = repartition_for_parallelism(files.select(path), "path").withColumn(
            "reason", path_validation_error(path)
        )
        paths = paths.withColumn(
            "folders", F.when(reason.isNull(), parent_folders(path))
        )
        checked_paths = materialize(
            paths.mapInArrow(check_conflicts, "path string, reason string")
        )
        return checked_paths.union(
            validate_paths(checked_paths.where(reason.isNull())).drop("n_below")
        ).where(reason.isNotNull())

    def files(self, prefix: str | None = None) -> DataFrame:
        """Return the `path` and `content` of all files, or only of those directly under `prefix`."""
        normalized_prefix = normalize_prefix(prefix or "")
        listing = list_files(
            self.spark,
            [(self.location / normalized_prefix).qualified()],
            recursive=prefix is None,
        )
        loaded_files = read_files(listing.where(~is_temp_file(F.col("file_name"))))
        return loaded_files.select(
            F.concat(F.lit(normalized_prefix), "file_name").alias("path"), "content"
        )


def _iter_path_conflicts(bucket_uri: str, rows: list[dict]) -> Iterator[str | None]:
    """For each path, yield its validation error, else its conflict with an existing file or folder, else None."""
    filesystem, root = resolve_filesystem(bucket_uri)
    get_file_type = cache(lambda path: filesystem.get_file_info(f"{root}/{path}").type)
    for row in rows:
        if row["reason"]:
            yield row["reason"]
        elif any(get_file_type(folder) == FileType.File for folder in row["folders"]):
            yield "below_file"
        else:
            yield (
                "is_folder"
                if get_file_type(row["path"]) == FileType.Directory
                else None
            )
