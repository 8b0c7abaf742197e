"""Helpers for simulating a job crash after each write operation."""

import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from airledger.filesystem import Location, StagingDirectory

WRITE_OPERATIONS = [
    (Location, "write_marker"),
    (Location, "move_to"),
    (StagingDirectory, "remove"),
    (DataFrameWriter, "parquet"),
]


def snapshot_after_each_step(
    directory: Path, job: Callable[[], object]
) -> Iterator[Path]:
    """Run `job` once and return a snapshot of `directory` after each write operation that changed it.

    Each snapshot is the state that a crash at that point would have left behind.
    """
    snapshots = []
    mtime_history = [_get_file_mtimes(directory)]

    def with_snapshot(operation: Callable) -> Callable:
        def wrapper(*args, **kwargs) -> None:
            operation(*args, **kwargs)
            if (mtimes := _get_file_mtimes(directory)) != mtime_history[-1]:
                mtime_history.append(mtimes)
                snapshots.append(
                    shutil.copytree(
                        directory,
                        directory.with_name(f"{directory.name}-stop-{len(snapshots)}"),
                    )
                )

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in WRITE_OPERATIONS:
            patch.setattr(cls, method_name, with_snapshot(getattr(cls, method_name)))
        job()
    return iter(snapshots)


def _get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }
