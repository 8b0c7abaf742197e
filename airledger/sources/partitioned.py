"""A partitioned Snappy Parquet table that supports full overwrites and partition-level updates."""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType

from airledger.filesystem import Location, StagingDirectory
from airledger.operators.skew import broadcast_if_small, repartition_for_parallelism
from airledger.schemas import (
    BINARY,
    LONG,
    STRING,
    concat_schemas,
    nullable_schema,
    non_nullable_schema,
)
from airledger.scratch import scratch_scope
from airledger.sources import small_partitions, swaps
from airledger.sources.frames import empty_dataframe
from airledger.sources.swaps import (
    APPLIED,
    READY,
    SUCCESS_MARKER,
    IncompleteSwapError,
    table_swap,
)

JOURNAL_NAME = "_journal"
# Marker file that lists the periods a journal overwrites in full.
WHOLE_PERIODS_MARKER = "_PERIODS"
# The journals of a multi-table commit share one directory next to the tables.
SHARED_JOURNAL_PREFIX = "_journals-"
# Up to this many distinct partition values (such as stations) are pushed down as an IN filter for partition pruning.
NAMED_VALUES = 1000
# Spark's `binaryFile` source requires these columns. It opens a file only when `content` is selected.
BINARY_FILES_SCHEMA = concat_schemas(
    non_nullable_schema(path=STRING, modificationTime=TimestampType(), length=LONG),
    nullable_schema(content=BINARY),
)

TableTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionedTable:
    """A path-based table that is always read with its declared schema, so that station `007` stays a string.

    The first two partition columns are integers, usually year and month. Their directories are the table's *periods*:
    updates list and read only the affected periods. Concurrent writers are not supported. Reads raise
    `IncompleteSwapError` while a commit is being applied and, if the writer failed, until `recover` or the next write.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ("year", "month")

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def period_columns(self) -> list[str]:
        return list(self.partition_by[:2])

    def read(self) -> DataFrame:
        """The whole table; no rows if it does not exist."""
        return self._scan([self.location])

    def read_whole(self, *columns: str) -> DataFrame:
        """Run a full table scan, selecting `columns` (all by default).

        Unlike `read`, this has no per-station overhead on the driver, but filters on the result do not prune
        partitions. The result is valid only until scratch storage is cleaned up.
        """
        schema = StructType(
            [self.schema[name] for name in columns or self.schema.names]
        )
        if not self._is_written_by_tasks():
            return self.read().select(*schema.names)
        with self._steady():
            return small_partitions.read_partitions(
                self.location, schema, self.partition_by
            )

    def read_with_files(self) -> DataFrame:
        """Read the table, adding a `file` column with the source file path of each row."""
        df = self.read()
        return df.withColumn(
            "file",
            F.col("_metadata.file_path") if self.location.exists() else F.lit(""),
        )

    def file_counts(self) -> DataFrame:
        """Count the files in each partition as `n_files`, without opening them."""
        schema = concat_schemas(
            BINARY_FILES_SCHEMA,
            StructType([self.schema[name] for name in self.partition_by]),
        )
        # With no files, Spark discovers no partition columns and rejects them as unknown `binaryFile` columns.
        files_df = self._scan(
            [self.location] if self.latest_period() else [], schema, "binaryFile"
        )
        return files_df.groupBy(*self.partition_by).agg(
            F.count("path").alias("n_files")
        )

    def read_periods(self, periods: Sequence[Sequence[int]]) -> DataFrame:
        """Read the given periods without listing or opening any others."""
        return self._scan([self._period_folder(period) for period in periods])

    def periods_of(self, df: DataFrame) -> list[tuple[int, ...]]:
        """Return the distinct periods in `df`. Safe to collect, as their number depends on date range, not row count."""
        return sorted(
            tuple(row) for row in df.select(*self.period_columns).distinct().collect()
        )

    def latest_period(self) -> tuple[int, ...] | None:
        """Return the latest non-empty period, using directory listings only."""
        periods = [()]
        for column in self.period_columns:
            periods = [
                (*period, int(name.partition("=")[2]))
                for period in periods
                for name in self._period_folder(period).names()
                if name.startswith(f"{column}=")
            ]
        return next(
            (
                period
                for period in sorted(periods)[::-1]
                if self._period_folder(period).holds_data()
            ),
            None,
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by the partition columns to minimize the number of output files.

        A station-month partition is small and gets exactly one file. Spark splits a network-wide month as needed.
        """
        if "station" in self.partition_by:
            return repartition_for_parallelism(df, *self.partition_by)
        return df.hint("rebalance", *self.partition_by)

    def overwrite(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the whole table, dropping stale partitions. A failed write leaves the table unchanged."""
        with table_swap(self.location.split()[0]) as staging_dir:
            self.stage(staging_dir, df, clustered=clustered)

    def stage(
        self,
        staging_dir: Location,
        df: DataFrame,
        *,
        clustered: bool = False,
        packed: Sequence[str] = (),
    ) -> "PartitionedTable":
        """Stage `df` for a `table_swap` and return the staged table, which is readable until the swap.

        Set `clustered` if `df` has already been through `cluster`. The `packed` columns hold equal-length arrays, and
        each index at which no array has a null becomes one output row. Converting a row to Arrow costs Spark far more
        than converting an extra array element.
        """
        self.recover()
        staged_table = replace(self, path=(staging_dir / self.location.split()[1]).uri)
        staged_table._write(df, "overwrite", clustered=clustered, packed=packed)
        return staged_table

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files. An interrupted run may leave partial output, so readers must tolerate duplicates."""
        self.recover()
        self._write(df, "append")

    def add_partitions(self, df: DataFrame) -> None:
        """Atomically add partitions that do not exist yet."""
        with table_swap(self.location.split()[0], replace=False) as staging_dir:
            self.stage(staging_dir, df)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert `updates_df` by the table key. The input is evaluated more than once."""
        self.rewrite(updates_df, self.upserting(updates_df))

    def upserting(self, updates_df: DataFrame) -> TableTransform:
        """Return a transform that upserts `updates_df` into the existing rows."""
        return lambda existing_df: existing_df.join(
            updates_df, list(self.key), "left_anti"
        ).unionByName(self._columns(updates_df))

    def rewrite(
        self, scope: DataFrame, change: TableTransform, *, may_empty: bool = False
    ) -> None:
        """Overwrite the partitions in `scope` with the result of applying `change`, which must be idempotent, to them.

        Spark overwrites partitions by deleting and then renaming, so a failure in between would lose data. The new
        rows therefore go to a write-ahead journal first, and the next write replays any pending journal.
        Set `may_empty` if `change` can leave a partition empty.
        """
        self.recover()
        is_empty = not self.location.holds_data()
        periods = [] if is_empty else self.periods_of(scope)
        if not is_empty and not periods:
            return
        if not any(self._period_folder(period).exists() for period in periods):
            self.add_partitions(change(empty_dataframe(self.spark, self.schema)))
            return

        with self._journal() as journal:
            self._write_journal(journal, periods, scope, change, may_empty)

    def renew_periods(self, periods: Sequence[Sequence[int]]) -> None:
        """Compact whole periods by rewriting their existing rows. This is far cheaper per partition than `rewrite`."""
        self.recover()
        if periods:
            with self._journal() as journal:
                self.read_periods(periods).select(
                    *map(_enforce_field_schema, self.schema)
                ).write.parquet((journal / "rows").uri)
                (journal / WHOLE_PERIODS_MARKER).write_marker(json.dumps(periods))

    def recover(self) -> None:
        """Complete the pending table swaps and replay the pending journals left by interrupted runs."""
        swaps.recover_pending_swaps(self.location)
        for journal in self._unfinished_journals():
            self._apply(journal)
            (journal / APPLIED).write_marker()

    @contextmanager
    def _journal(self) -> Iterator[Location]:
        """Yield a new journal directory, then commit and apply it if the block succeeds."""
        journal = StagingDirectory(
            self.location / JOURNAL_NAME, f"{time.time_ns():020}"
        )
        yield journal
        (journal / READY).write_marker()
        self._apply(journal)
        journal.remove(first=READY)

    def _unfinished_journals(self) -> list[Location]:
        parent_dir, table_name = self.location.split()
        shared_journals = [
            commit_dir / table_name
            for commit_dir in swaps.list_pending_commits(
                parent_dir, SHARED_JOURNAL_PREFIX
            )
        ]
        pending_journals = [
            journal
            for journal in shared_journals
            if journal.exists() and not (journal / APPLIED).exists()
        ]
        return (
            swaps.list_pending_commits(self.location / JOURNAL_NAME) + pending_journals
        )

    def _write_journal(
        self,
        journal: Location,
        periods: Sequence[Sequence[int]],
        scope: DataFrame,
        change: TableTransform,
        may_empty: bool,
    ) -> None:
        affected_df = self.read_periods(periods)
        if subpartition_columns := self.partition_by[len(self.period_columns) :]:
            for column in subpartition_columns:
                values = scope.select(column).distinct().take(NAMED_VALUES + 1)
                if len(values) <= NAMED_VALUES:
                    affected_df = affected_df.where(
                        F.col(column).isin([row[0] for row in values])
                    )
            affected_df = affected_df.join(
                self._partitions(scope), list(self.partition_by), "left_semi"
            )
        # Enforce the schema before committing: a journal that can never be applied would leave the table unreadable.
        change(affected_df).select(
            *map(_enforce_field_schema, self.schema)
        ).write.parquet((journal / "rows").uri)
        if may_empty:
            (journal / WHOLE_PERIODS_MARKER).write_marker(
                json.dumps(self._journal_thinned_periods(journal, affected_df, scope))
            )

    def _journal_thinned_periods(
        self, journal: Location, affected_df: DataFrame, scope: DataFrame
    ) -> list[tuple]:
        """Return the periods in which a partition becomes empty, and append their unaffected partitions to the journal.

        Dynamic partition overwrite replaces only partitions that receive rows, so these periods need a full rewrite.
        """
        partition_columns = list(self.partition_by)
        emptied_df = self._partitions(affected_df).join(
            self._partitions(self._journal_rows(journal)),
            partition_columns,
            "left_anti",
        )
        periods = self.periods_of(emptied_df)
        if periods and partition_columns != self.period_columns:
            unaffected_df = self.read_periods(periods).join(
                self._partitions(scope), partition_columns, "left_anti"
            )
            self._columns(unaffected_df).write.mode("append").parquet(
                (journal / "rows").uri
            )
        return periods

    def _apply(self, journal: Location) -> None:
        for period in json.loads(
            (journal / WHOLE_PERIODS_MARKER).read_marker() or "[]"
        ):
            swaps.truncate_folder(self._period_folder(period))
        self._replace_partitions(self._journal_rows(journal))
        swaps.write_success_marker(self.location, journal)

    def _replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions in `df`. Only those with existing files need Spark's overwrite, which is sequential."""
        if not self._is_written_by_tasks():
            self._writer(df, "dynamic").parquet(self.path)
            return
        with scratch_scope(self.spark):
            existing_partitions = small_partitions.write_partitions_if_absent(
                self._ordered(df), self.location, self.partition_by
            )
            if existing_partitions.count:
                overwrite_df = df.join(
                    broadcast_if_small(existing_partitions),
                    list(self.partition_by),
                    "left_semi",
                )
                self._writer(overwrite_df, "dynamic").options(
                    **small_partitions.DISABLE_CHECKSUM_OPTIONS
                ).parquet(self.path)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        *,
        clustered: bool = False,
        packed: Sequence[str] = (),
    ) -> None:
        """Write a staged table, or append files to an existing table."""
        if self._is_written_by_tasks():
            df = self._ordered(df, clustered, packed)
            small_partitions.write_partitions(
                df, self.location, self.partition_by, packed
            )
        else:
            df = (
                _explode_packed_columns(self._checked_rows(df, packed), packed)
                if packed
                else df
            )
            self._writer(df, "static", clustered=clustered).mode(mode).parquet(
                self.path
            )

    def _is_written_by_tasks(self) -> bool:
        return "station" in self.partition_by and small_partitions.tasks_can_write(
            self.location
        )

    def _ordered(
        self, df: DataFrame, clustered: bool = False, packed: Sequence[str] = ()
    ) -> DataFrame:
        """Cluster `df` if needed, enforce the schema and sort within partitions."""
        df = df if clustered else self.cluster(self._columns(df))
        sort_columns = dict.fromkeys((*self.partition_by, *self.key))
        return self._checked_rows(df, packed).sortWithinPartitions(*sort_columns)

    def _checked_rows(self, df: DataFrame, packed: Sequence[str]) -> DataFrame:
        return df.select(
            *[
                _enforce_field_schema(field, field.name in packed)
                for field in self.schema
            ]
        )

    def _writer(
        self, df: DataFrame, overwrite_mode: str, *, clustered: bool = False
    ) -> DataFrameWriter:
        writer = (
            self._ordered(df, clustered)
            .write.mode("overwrite")
            .partitionBy(*self.partition_by)
        )
        # Set these on the writer so that the session config cannot leave stale partitions or split their files.
        return writer.options(
            compression="snappy",
            partitionOverwriteMode=overwrite_mode,
            maxRecordsPerFile=0,
        )

    def _scan(
        self,
        folders: Sequence[Location],
        schema: StructType | None = None,
        kind: str = "parquet",
    ) -> DataFrame:
        """Read `folders`. Spark lists the files eagerly, so the query fails if a later write deletes one of them."""
        schema = schema or self.schema
        with self._steady():
            if not (
                existing_uris := [folder.uri for folder in folders if folder.exists()]
            ):
                return empty_dataframe(self.spark, schema)
            reader = self.spark.read.schema(schema).options(
                basePath=self.path, ignoreMissingFiles=False
            )
            with small_partitions.batched_listing(self.spark):
                return (
                    reader.parquet(*existing_uris)
                    if kind == "parquet"
                    else reader.load(existing_uris, kind)
                ).select(*schema.names)

    @contextmanager
    def _steady(self) -> Iterator[None]:
        """Raise `IncompleteSwapError` if a commit is pending, or if one completed while the block was listing files."""
        location = self.location
        last_commit = (location / SUCCESS_MARKER).read_marker()
        yield
        if swaps.list_pending_swaps(location) or self._unfinished_journals():
            raise IncompleteSwapError(
                f"a change of {self.path} is half done; if its writer has stopped, recover the table"
            )
        if (location / SUCCESS_MARKER).read_marker() != last_commit:
            raise IncompleteSwapError(
                f"{self.path} changed while its files were listed; read it again"
            )

    def _journal_rows(self, journal: Location) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet((journal / "rows").uri)

    def _period_folder(self, period: Sequence[int]) -> Location:
        path_segments = [
            f"{column}={value}"
            for column, value in zip(self.period_columns, period, strict=False)
        ]
        return Location(self.spark, "/".join([self.path, *path_segments]))

    def _partitions(self, df: DataFrame) -> DataFrame:
        return df.select(*self.partition_by).distinct()

    def _columns(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)


@contextmanager
def joint_rewrite(folder: Location) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that stages a `PartitionedTable.rewrite`, to be called once per table in `folder`.

    If the block succeeds, a single marker commits all the tables atomically; otherwise none is modified. The function
    returns the new rows of the rewritten partitions, which are readable until the commit.
    """
    commit_dir = StagingDirectory(
        folder, f"{SHARED_JOURNAL_PREFIX}{time.time_ns():020}"
    )
    staged_rewrites = []

    def rewrite(
        table: PartitionedTable,
        scope: DataFrame,
        change: TableTransform,
        *,
        may_empty: bool = False,
    ) -> DataFrame:
        table.recover()
        if not (periods := table.periods_of(scope)):
            return empty_dataframe(table.spark, table.schema)
        journal = commit_dir / table.location.split()[1]
        table._write_journal(journal, periods, scope, change, may_empty)
        staged_rewrites.append((table, journal))
        return table._journal_rows(journal)

    try:
        yield rewrite
    except Exception:
        commit_dir.remove()
        raise
    (commit_dir / READY).write_marker()
    for table, journal in staged_rewrites:
        table._apply(journal)
    commit_dir.remove(first=READY)


def _explode_packed_columns(df: DataFrame, packed: Sequence[str]) -> DataFrame:
    exploded_df = df.select(*df.drop(*packed).columns, F.inline(F.arrays_zip(*packed)))
    return exploded_df.where(reduce(and_, [F.col(name).isNotNull() for name in packed]))


def _enforce_field_schema(field: StructField, is_packed: bool = False) -> Column:
    """Cast a column to its declared type and fail the write on nulls if it is non-nullable, which Parquet would not."""
    column = F.col(field.name).cast(
        ArrayType(field.dataType) if is_packed else field.dataType
    )
    if not field.nullable:
        column = F.coalesce(
            column, F.raise_error(f"required column {field.name} is null")
        )
    return column.alias(field.name)
