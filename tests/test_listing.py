"""Tests for paginated file listing on mounts, object stores and other file systems."""

from bisect import bisect_right
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from airledger.filesystem import Location
from airledger.sources import listing
from airledger.sources.listing import list_files
from tests.support import write_files, collect_sorted_rows

NOON = datetime(2024, 1, 1, 12)
FILE_TREE = {
    ".hidden": b"",
    "_a b%.csv": b"1",
    "ü.csv": b"22",
    "sub/x.csv": b"333",
    "sub/deep/y.csv": b"",
    "z/y.csv": b"4",
}


@pytest.fixture
def small_pages(monkeypatch) -> None:
    monkeypatch.setattr(listing, "PAGE_FILES", 2)
    monkeypatch.setattr(listing, "PAGES_PER_RANGE", 2)


def mock_s3(spark, monkeypatch, keys: list[str]):
    """Patch `boto3` with a fake S3 client and return an accumulator of (task attempt ID, page size) per request."""
    requests = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))

    def list_objects_v2(**request) -> dict:
        prefix = request["Prefix"]
        start_after = request.get("ContinuationToken") or request.get("StartAfter", "")
        relative_keys = [
            key.removeprefix(prefix)
            for key in keys
            if key.startswith(prefix) and request["Bucket"] == "landing"
        ]
        names = sorted(
            {
                prefix + "".join(key.partition(request["Delimiter"])[:2])
                for key in relative_keys
            }
        )
        remaining = names[bisect_right(names, start_after) :]
        page = remaining[: request["MaxKeys"]]
        metadata = {"Size": 1, "LastModified": NOON.replace(tzinfo=UTC)}
        requests.add(((TaskContext.get().taskAttemptId(), len(page)),))
        common_prefixes = [
            name for name in page if name.endswith("/") and name != prefix
        ]
        return {
            "Contents": [
                {"Key": name, **metadata}
                for name in page
                if name not in common_prefixes
            ],
            "CommonPrefixes": [{"Prefix": name} for name in common_prefixes],
            "IsTruncated": len(remaining) > len(page),
            "NextContinuationToken": page and page[-1],
        }

    client = SimpleNamespace(list_objects_v2=list_objects_v2)
    monkeypatch.setattr(
        listing, "boto3", SimpleNamespace(client=lambda service: client)
    )
    return requests


def test_large_object_store_prefix_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(listing, "PAGE_FILES", 50)
    monkeypatch.setattr(listing, "PAGES_PER_RANGE", 4)
    monkeypatch.setattr("airledger.operators.skew.task_count", lambda _: 8)
    names = [f"aqi_s{number:04}.csv" for number in range(5000)] + [
        "aqi_s1",
        "b",
        "Z",
        "~",
        "ক.csv",
        "😀",
    ]
    excluded_keys = ["in/", "in/aqi_s2/old.csv", "in/aqi_s0199.csv/x", "inbox/a.csv"]
    requests = mock_s3(
        spark, monkeypatch, [f"in/{name}" for name in names] + excluded_keys
    )

    files_df = list_files(spark, ["s3a://landing/in", "s3a://landing/absent"])
    assert collect_sorted_rows(files_df) == [
        ("s3a://landing/in", name, 1, NOON) for name in sorted(names)
    ]
    keys_per_task = [
        sum(
            size
            for request_task_id, size in requests.value
            if request_task_id == task_id
        )
        for task_id in dict(requests.value)
    ]
    assert (
        max(size for _, size in requests.value) == 50
        and max(keys_per_task) < len(names) / 3
    )


def test_nested_object_store_prefixes_are_distributed_across_tasks(
    spark, monkeypatch, small_pages
):
    keys = [
        *FILE_TREE,
        *[
            f"{year}/{month}/{day}.csv"
            for year in "abcdef"
            for month in "12"
            for day in "123"
        ],
    ]
    requests = mock_s3(spark, monkeypatch, keys)
    assert [
        row[1]
        for row in collect_sorted_rows(
            list_files(spark, ["s3://landing/"], recursive=True)
        )
    ] == sorted(keys)
    assert len(dict(requests.value)) > 4


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_lists_all_files_on_mounts_and_hadoop_file_systems(
    spark, tmp_path, small_pages, scheme
):
    folder = f"file:{write_files(tmp_path, FILE_TREE)}"
    if scheme == "viewfs":
        spark.sparkContext._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.listing.link./in", folder
        )
        folder = "viewfs://listing/in"
    for recursive in (False, True):
        files_df = list_files(
            spark, [folder, folder, f"{folder}/absent"], recursive=recursive
        )
        expected = [
            (folder, name, len(content))
            for name, content in FILE_TREE.items()
            if recursive or "/" not in name
        ]
        assert collect_sorted_rows(files_df.drop("modified_at")) == sorted(expected)
    assert len(files_df.inputFiles()) > 1
    modified_at = datetime.fromtimestamp(
        (tmp_path / ".hidden").stat().st_mtime, UTC
    ).replace(tzinfo=None)
    assert (
        abs((collect_sorted_rows(files_df)[0][-1] - modified_at).total_seconds()) < 0.01
    )


def test_raises_when_folder_is_not_visible_to_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Location, "is_folder", lambda _: True)
    with pytest.raises(Exception, match="mount that all machines share"):
        list_files(spark, [f"file:{tmp_path}/elsewhere"])
