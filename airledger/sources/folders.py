"""Read and write whole files in folders as raw bytes.

Spark's file sources skip empty files and names that start with `.` or `_`, and its writers generate their own file
names. Ingestion must read every file and exports must control their file names, so both use Arrow file systems inside
tasks. The folder must be accessible from the executors: a shared mount, HDFS or an object store.
"""

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.functions.file_names import EXTENSION, base_name, normalize_prefix
from airledger.operators.skew import repartition_for_parallelism
from airledger.schemas import BINARY, STRING, concat_schemas, nullable_schema
from airledger.sources.frames import empty_dataframe

# Approximate size in bytes of each Arrow batch of file contents that a task returns to Spark.
BATCH_BYTES = 32 << 20
# Each file is first written to a hidden temp file with this suffix. A failed task can leave one orphaned.
TEMP_FILE_SUFFIX = ".airledger-draft"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(
            "/" + uri.removeprefix("file:").lstrip("/")
        )
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def resolve_shared_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder URI from the driver inside a task, raising if it is a local path missing on this executor."""
    filesystem, path = resolve_filesystem(uri)
    if uri.startswith("file:") and not os.path.isdir(path):
        raise FileNotFoundError(
            f"{uri} is no folder on this executor; it must lie on a mount that all machines share"
        )
    return filesystem, path


def is_temp_file(file_name: Column) -> Column:
    return base_name(file_name).rlike(
        rf"^\.[0-9a-f]{{32}}{re.escape(TEMP_FILE_SUFFIX)}\z"
    )


def read_files(listing: DataFrame) -> DataFrame:
    """Read each file in `listing` into a `content` column, repartitioning to spread the reads across tasks."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            resolved_folders = {
                folder: resolve_filesystem(folder)
                for folder in batch["folder"].unique().to_pylist()
            }
            contents, buffered_bytes, start = [], 0, 0
            for end, file in enumerate(
                batch.select(["folder", "file_name"]).to_pylist(), start=1
            ):
                filesystem, path = resolved_folders[file["folder"]]
                with filesystem.open_input_stream(
                    f"{path}/{file['file_name']}", compression=None
                ) as stream:
                    contents.append(stream.readall())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    yield batch.slice(start, end - start).append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes, start = [], 0, end

    return repartition_for_parallelism(listing, "folder", "file_name").mapInArrow(
        read_partition, concat_schemas(listing.schema, nullable_schema(content=BINARY))
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's `content` to `file_name` under `folder`, and return the number of files written.

    Each file is written to a temp path and renamed once complete, so failed or retried tasks are safe.
    """
    spark = files.sparkSession
    Location(spark, folder).make_folder()
    target_uri = Location(spark, folder).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_shared_filesystem(target_uri)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["content"], strict=True
            ):
                parent = os.path.dirname(f"{root}/{name}")
                filesystem.create_dir(parent)
                temp_path = f"{parent}/.{uuid.uuid4().hex}{TEMP_FILE_SUFFIX}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"n_files": pa.array([len(batch)], pa.int64())})

    file_counts = files.select("file_name", F.col("content").cast("binary")).mapInArrow(
        write_partition, "n_files long"
    )
    return file_counts.agg(F.sum("n_files")).first()[0] or 0


def read_csv_folder(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    """Read each `*.csv` file directly under `location`/`prefix` as `path` and `content`, using the binaryFile source.

    Hidden and empty files are skipped; neither can contain readings. `path` is relative to `location`. As in an object
    store, a missing prefix yields no files; a missing `location` raises `FileNotFoundError`.
    """
    prefix = normalize_prefix(prefix)
    folder = Location(spark, f"{location}/{prefix}")
    if not Location(spark, location).exists():
        raise FileNotFoundError(f"{location} does not exist")
    if not folder.exists():
        return empty_dataframe(spark, nullable_schema(path=STRING, content=BINARY))
    # Recursive lookup disables partition discovery on subfolders. Nested files are then filtered out by path depth,
    # before they are opened.
    files = spark.read.load(
        folder.uri,
        "binaryFile",
        pathGlobFilter=f"*{EXTENSION}",
        recursiveFileLookup=True,
    )
    depth = F.regexp_count("_metadata.file_path", F.lit("[^/]+"))
    top_level_files = files.where(
        depth == len([part for part in folder.qualified().split("/") if part]) + 1
    )
    return top_level_files.select(
        F.concat(F.lit(prefix), base_name(F.col("path"))).alias("path"), "content"
    )
