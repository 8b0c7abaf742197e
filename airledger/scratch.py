"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.filesystem import Location, StagingDirectory

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_current_scope: ContextVar[StagingDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` exits, or otherwise at process exit."""
    scope = _current_scope.get()
    folder = StagingDirectory(scope or shared_folder(spark), label)
    if scope is None:
        folder.remove_at_exit()
    return folder.qualified()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output location, defaulting to a new scratch folder."""
    return str(output).rstrip("/") if output else create_scratch_folder(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created inside the block on exit, so that long-running jobs do not leak storage."""
    folder = StagingDirectory(shared_folder(spark), "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table to truncate lineage, avoid recomputation and give Spark accurate size stats."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build`, then delete the intermediate scratch data that it created."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _write_and_read_back(build(), folder)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


class MaterializedResult(NamedTuple):
    """A materialised DataFrame and its row count."""

    rows: DataFrame
    count: int


def materialize_with_count(rows: DataFrame) -> MaterializedResult:
    """Materialise `rows` and collect the row count during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    )
    return MaterializedResult(materialized, observation.get["rows"])
