"""Crash-safe table replacement: readers get the old rows, the new rows or an error, but never partial data.

Spark's overwrite mode deletes before it writes, and directory renames are not atomic on object stores. New files are
therefore fully written to a staging directory next to their tables, committed together by a single marker, and then
moved into place. Reads fail between the commit and the end of the move, and any later run can complete the move.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import functions as F

from airledger.filesystem import Location, StagingDirectory

SWAP_PREFIX = "_swap-"
READY = "_READY"
APPLIED = "_APPLIED"
CLEARED = "_CLEARED"
# Tells other tools that a table is complete. It also stores the latest commit's name, so readers can detect changes.
SUCCESS_MARKER = "_SUCCESS"


class IncompleteSwapError(RuntimeError):
    """Raised when a table swap is in progress or was interrupted, so the table may be missing rows."""


@contextmanager
def table_swap(folder: Location, *, replace: bool = True) -> Iterator[Location]:
    """Yield a staging directory. On success, the tables written there replace those of the same name in `folder`.

    With `replace=False`, the staged files are appended to the tables instead.
    """
    staging_dir = StagingDirectory(folder, f"{SWAP_PREFIX}{time.time_ns():020}")
    try:
        yield staging_dir
    except Exception:
        staging_dir.remove()
        raise
    if not replace:
        (staging_dir / CLEARED).write_marker()
    (staging_dir / READY).write_marker()
    _complete_swap(staging_dir)
    staging_dir.remove(first=READY)


def list_pending_commits(folder: Location, prefix: str = "") -> list[Location]:
    """Return the commits in `folder` that are marked ready but not yet marked applied, oldest first."""
    commits = [folder / name for name in folder.names() if name.startswith(prefix)]
    return [
        commit
        for commit in commits
        if (commit / READY).exists() and not (commit / APPLIED).exists()
    ]


def list_pending_swaps(table: Location) -> list[Location]:
    folder, name = table.split()
    return [
        swap
        for swap in list_pending_commits(folder, SWAP_PREFIX)
        if (swap / name).exists()
    ]


def recover_pending_swaps(table: Location) -> None:
    """Complete the interrupted swaps that involve this table, including any other tables in the same swaps."""
    for swap in list_pending_swaps(table):
        _complete_swap(swap)
        (swap / APPLIED).write_marker()


def write_success_marker(table: Location, commit: Location) -> None:
    (table / SUCCESS_MARKER).write_marker(commit.split()[1])


def truncate_folder(folder: Location) -> None:
    """Empty a folder by overwriting it with zero partitions, which writes no data files. No `_SUCCESS` is written."""
    empty_df = folder.spark.range(0).withColumn("partition", F.lit(0))
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    empty_df.write.options(**options).parquet(folder.uri, "overwrite", "partition")


def _complete_swap(staging_dir: Location) -> None:
    folder = staging_dir.split()[0]
    table_pairs = [
        (staging_dir / name, folder / name) for name in _list_visible_names(staging_dir)
    ]
    if not (staging_dir / CLEARED).exists():
        for _, target in table_pairs:
            if target.exists():
                truncate_folder(target)
        (staging_dir / CLEARED).write_marker()
    for staged, target in table_pairs:
        target.make_folder()
        for name in _list_visible_names(staged):
            (staged / name).merge_into(target / name)
    for _, target in table_pairs:
        write_success_marker(target, staging_dir)


def _list_visible_names(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]
