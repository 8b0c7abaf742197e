"""Paginated listing of directories of any size, including hidden and empty files, with bounded memory per process.

Tasks traverse the tree breadth-first, each listing a subset of the subdirectories. On S3, a task stops after a few
pages of a large directory and splits the remaining keys into ranges, which are distributed in the next iteration.

Distributed listing requires a mounted filesystem, or S3 and `boto3`, because Arrow cannot paginate other filesystems.
Those are listed by the Hadoop client on the driver, which spills each page to scratch storage before fetching the next.
"""

import os
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from sys import maxunicode

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from airledger.filesystem import Location
from airledger.operators.skew import repartition_for_parallelism
from airledger.schemas import (
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    concat_schemas,
    nullable_schema,
)
from airledger.scratch import materialize, create_scratch_folder
from airledger.sources.folders import resolve_shared_filesystem
from airledger.sources.frames import empty_dataframe

try:
    import boto3
except ImportError:
    boto3 = None

LISTING_SCHEMA = nullable_schema(
    folder=STRING, file_name=STRING, size_bytes=LONG, modified_at=TIMESTAMP_NTZ
)
# A key range within a subdirectory, from `after` (exclusive) to `until` (inclusive). Null means unbounded.
KEY_RANGE_SCHEMA = nullable_schema(subfolder=STRING, after=STRING, until=STRING)
# Each result row is either a file or, if `unlisted` is set, a key range that is still to be listed.
LISTING_RESULTS_SCHEMA = concat_schemas(
    LISTING_SCHEMA, nullable_schema(unlisted=KEY_RANGE_SCHEMA)
)
S3_SCHEMES = ("s3://", "s3a://")
PAGE_FILES, PAGES_PER_RANGE = 1000, 20


def list_files(
    spark: SparkSession, folders: Sequence[str], *, recursive: bool = False
) -> DataFrame:
    """List the files currently in each of `folders`, given as full URIs. A missing directory is treated as empty.

    With `recursive`, also list files in subdirectories, named by their relative paths.
    """
    distributed_schemes = ("file:", *S3_SCHEMES) if boto3 else ("file:",)
    # Skip the existence check on S3, where a missing directory is just a prefix without objects.
    existing_folders = {
        uri
        for uri in folders
        if boto3 and uri.startswith(S3_SCHEMES) or Location(spark, uri).is_folder()
    }
    distributed_folders = {
        folder for folder in existing_folders if folder.startswith(distributed_schemes)
    }
    listing_dfs = [
        _list_with_hadoop(spark, folder, recursive)
        for folder in sorted(existing_folders - distributed_folders)
    ]
    root_ranges = [
        {"folder": folder, "unlisted": {"subfolder": ""}}
        for folder in sorted(distributed_folders)
    ]
    arrow_schema = to_arrow_schema(LISTING_RESULTS_SCHEMA)
    page_size = PAGE_FILES

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _list_ranges(
            (row for batch in batches for row in batch.to_pylist()), recursive
        )
        while page := list(islice(results, page_size)):
            yield pa.RecordBatch.from_pylist(page, arrow_schema)

    ranges_df = spark.createDataFrame(
        pa.Table.from_pylist(root_ranges, arrow_schema), LISTING_RESULTS_SCHEMA
    )
    n_ranges = len(root_ranges)
    while n_ranges:
        observation = Observation()
        results_df = repartition_for_parallelism(
            ranges_df, "folder", "unlisted"
        ).mapInArrow(list_ranges, LISTING_RESULTS_SCHEMA)
        results_df = materialize(
            results_df.observe(observation, F.count("unlisted").alias("ranges"))
        )
        listing_dfs.append(
            results_df.where(F.col("unlisted").isNull()).drop("unlisted")
        )
        ranges_df = results_df.where(F.col("unlisted").isNotNull())
        n_ranges = observation.get["ranges"]
    return reduce(DataFrame.union, listing_dfs, empty_dataframe(spark, LISTING_SCHEMA))


def _list_ranges(rows: Iterator[dict], recursive: bool) -> Iterator[dict]:
    client = None
    for row in rows:
        folder, key_range = row["folder"], row["unlisted"]
        if folder.startswith(S3_SCHEMES):
            client = client or boto3.client("s3")
            results = _list_s3_objects(client, folder, **key_range)
        else:
            results = _list_mount(
                resolve_shared_filesystem(folder)[1], key_range["subfolder"]
            )
        for result in results:
            if (
                recursive
                or result.get("unlisted", key_range)["subfolder"]
                == key_range["subfolder"]
            ):
                yield {"folder": folder, **result}


def _make_file_entry(path: str, size: int, microseconds: int) -> dict:
    return {"file_name": path, "size_bytes": size, "modified_at": microseconds}


def _list_mount(root: str, subfolder: str) -> Iterator[dict]:
    """List a directory on a mounted filesystem. Entries are unordered, so it cannot be split into key ranges."""
    with os.scandir(f"{root}/{subfolder}") as entries:
        for entry in entries:
            if entry.is_file():
                yield _make_file_entry(
                    subfolder + entry.name,
                    entry.stat().st_size,
                    entry.stat().st_mtime_ns // 1000,
                )
            elif entry.is_dir(follow_symlinks=False):
                yield {"unlisted": {"subfolder": f"{subfolder}{entry.name}/"}}


def _list_s3_objects(
    client, folder: str, subfolder: str, after: str | None, until: str | None
) -> Iterator[dict]:
    """Yield the first pages of a key range, then the remainder as new ranges. Subdirectory names end in a slash."""
    bucket, _, prefix = (
        f"{folder.partition('://')[2].rstrip('/')}/{subfolder}".partition("/")
    )
    request = {
        "Bucket": bucket,
        "Prefix": prefix,
        "Delimiter": "/",
        "MaxKeys": PAGE_FILES,
    }
    cursor = {"StartAfter": prefix + after} if after else {}
    first, last, n_listed = None, after or "", 0
    while n_listed < PAGES_PER_RANGE * PAGE_FILES:
        page = client.list_objects_v2(**request, **cursor)
        entries = [*page.get("Contents", ()), *page.get("CommonPrefixes", ())]
        entries_by_name = {
            (entry.get("Key") or entry["Prefix"]).removeprefix(prefix): entry
            for entry in entries
        }
        for name in sorted(name for name in entries_by_name if name > last):
            if until is not None and name > until:
                return
            first, last, n_listed, entry = (
                first or name,
                name,
                n_listed + 1,
                entries_by_name[name],
            )
            if "Key" in entry:
                yield _make_file_entry(
                    subfolder + name,
                    entry["Size"],
                    round(entry["LastModified"].timestamp() * 1e6),
                )
            else:
                yield {"unlisted": {"subfolder": subfolder + name}}
        if not page["IsTruncated"]:
            return
        cursor = {"ContinuationToken": page["NextContinuationToken"]}
    bounds = [last, *_estimate_split_points(first, last, until), until]
    for lower_bound, upper_bound in zip(bounds, bounds[1:], strict=False):
        yield {
            "unlisted": {
                "subfolder": subfolder,
                "after": lower_bound,
                "until": upper_bound,
            }
        }


def _estimate_split_points(first: str, last: str, until: str | None) -> list[str]:
    """Estimate split points after `last` by incrementing each character, through the first that differs from `first`.

    The listing is complete for any split points. Poor ones only cost a request for an empty range, or another iteration.
    """
    candidates = {
        last[:index] + chr(code_point)
        for index, character in enumerate(
            last[: len(os.path.commonprefix([first, last])) + 1]
        )
        for code_point in range(
            ord(character) + 1, min(ord(character) + 26, maxunicode)
        )
        if chr(code_point).isalnum()
        and chr(code_point).isdigit() == character.isdigit()
    }
    return sorted(
        candidate for candidate in candidates if until is None or candidate < until
    )


def _list_with_hadoop(spark: SparkSession, folder: str, recursive: bool) -> DataFrame:
    files = Location(spark, folder).walk(recursive)
    scratch_path = create_scratch_folder(spark, "listing")
    while page := [
        {"folder": folder, **_make_file_entry(*file)}
        for file in islice(files, PAGES_PER_RANGE * PAGE_FILES)
    ]:
        page_df = spark.createDataFrame(
            pa.Table.from_pylist(page, to_arrow_schema(LISTING_SCHEMA)), LISTING_SCHEMA
        )
        page_df.coalesce(1).write.parquet(scratch_path, "append")
    return spark.read.schema(LISTING_SCHEMA).parquet(scratch_path)
