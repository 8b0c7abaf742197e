"""Skew-tolerant joins and window aggregations that stay parallel when one key holds a large share of the rows."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.scratch import MaterializedResult, materialize, materialize_with_count

# Broadcast threshold. Lookup tables have narrow rows, so this many fit in a few tens of megabytes.
BROADCAST_ROWS = 250_000
# A key with more rows than this is considered hot and is split across several tasks.
HOT_KEY_ROWS = 100_000
# A hot key must also exceed this fraction of all rows. This keeps the set of hot keys small enough to broadcast,
# while any other key is at most one task's share of a very large job.
HOT_KEY_SHARE = 1e-5
# Expected number of sampled rows for a key with exactly `HOT_KEY_ROWS` rows.
SAMPLED_PER_HOT_KEY = 100
# Blocks are hash-partitioned across tasks, so several per task are needed to balance the load.
BLOCKS_PER_TASK = 4
# Target rows per task. Sorting or hashing this many narrow rows takes at most a few hundred megabytes.
TASK_ROWS = 600_000
# Rows with one struct per hour take about ten times their shuffle size in memory.
MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MERGED_BYTES_OF_WIDE_ROWS = "8m"


def task_count(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_num_partitions(spark: SparkSession, n_rows: float) -> int:
    """Return a partition count that uses every core and limits each partition to about `TASK_ROWS` rows.

    Spark sizes partitions by compressed bytes, which is a poor predictor of their in-memory size.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the advisory partition size so AQE does not coalesce wide rows into oversized partitions."""
    original_size = spark.conf.get(MERGED_BYTES)
    spark.conf.set(MERGED_BYTES, MERGED_BYTES_OF_WIDE_ROWS)
    try:
        yield
    finally:
        spark.conf.set(MERGED_BYTES, original_size)


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before work that is expensive relative to the data size, such as opening files.

    Without an explicit partition count, Spark would coalesce a small shuffle into a single partition.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def _estimate_key_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the row count per key as `key_rows`. Only a sample is shuffled, so small keys may be missing."""
    fraction = min(1.0, SAMPLED_PER_HOT_KEY / HOT_KEY_ROWS)
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("key_rows"))
    )


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for a single task."""
    return (
        not _estimate_key_sizes(df, keys)
        .where(F.col("key_rows") > HOT_KEY_ROWS)
        .isEmpty()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys (fewer than 1 / `HOT_KEY_SHARE`) and their estimated `key_rows`, with a broadcast hint.

    The estimates come from a sample, so they are materialized to give every consumer the same result.
    """
    observation = Observation()
    key_sizes_df = _estimate_key_sizes(df, keys).observe(
        observation, F.sum("key_rows").alias("rows")
    )
    large_keys_df = materialize(key_sizes_df.where(F.col("key_rows") > HOT_KEY_ROWS))
    total_rows = observation.get["rows"] if not large_keys_df.isEmpty() else 0
    return F.broadcast(
        large_keys_df.where(F.col("key_rows") > HOT_KEY_SHARE * total_rows)
    )


def broadcast_if_small(df: DataFrame | MaterializedResult) -> DataFrame:
    """Add a broadcast hint if `df` has at most `BROADCAST_ROWS` rows. The input should be cheap to count."""
    df, row_count = df if isinstance(df, MaterializedResult) else (df, df.count())
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame | MaterializedResult,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup_df` with a bounded number of rows per key.

    The lookup table is materialized and counted once. It is broadcast if small; otherwise `salted_join` is used.
    """
    lookup_df, row_count = (
        lookup_df
        if isinstance(lookup_df, MaterializedResult)
        else materialize_with_count(lookup_df)
    )
    if row_count <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key with a number of salt values proportional to its row count.

    `df` is scanned an extra time to estimate key sizes. `lookup_df` must have a bounded number of rows per key.
    """
    keys = list(keys)
    hot_keys_df = find_hot_keys(df, keys)
    n_salts = F.coalesce(F.ceil(F.col("key_rows") / HOT_KEY_ROWS), F.lit(1))
    # Derive the salt from the row's values and origin, so a retried task sends the row to the same partition.
    hashed_df = df.withColumn("salt", F.xxhash64(*df.columns, *_row_origin_columns(df)))
    salted_df = hashed_df.join(hot_keys_df, keys, "left").withColumn(
        "salt", F.pmod("salt", n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("key_rows")
        .join(replicated_df.drop("key_rows"), [*keys, "salt"], how)
        .drop("salt")
    )


def _row_origin_columns(df: DataFrame) -> list[Column]:
    """Return columns that distinguish duplicate rows: file path and row index for a file scan, else the partition ID."""
    try:
        metadata = df.metadataColumn("_metadata")
        origin_columns = [metadata["file_path"], metadata["row_index"]]
        df.select(*origin_columns)
    except AnalysisException:
        return [F.spark_partition_id()]
    return origin_columns


@dataclass(frozen=True)
class OrderedGroups:
    """Strictly ordered rows in groups of any size, for computing running totals, ranks and exact percentiles.

    The `small` groups use a regular window function. Any `large` groups are range-partitioned into blocks: a window
    runs within each `block` and is merged with the aggregates of the group's other blocks. Keys must not be null.
    """

    keys: list[str]
    order: list[str]
    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        drop_copies: bool = False,
    ) -> "OrderedGroups":
        """Build ordered groups from `df`, rescanning it to estimate group sizes. `drop_copies` deduplicates first."""
        keys = list(keys)
        small_df = df
        large_df = None
        spark = df.sparkSession
        total_rows, max_key_rows = (
            _estimate_key_sizes(df, keys)
            .agg(F.sum("key_rows"), F.max("key_rows"))
            .fillna(0)
            .first()
        )
        n_partitions = estimate_num_partitions(spark, total_rows)
        if max_key_rows > HOT_KEY_ROWS:
            hot_keys_df = find_hot_keys(df, keys)
            small_df = df.join(hot_keys_df, keys, "left_anti")
            large_df = df.join(hot_keys_df, keys, "left_semi")
            n_blocks = max(BLOCKS_PER_TASK * task_count(spark), n_partitions)
            partitioned_df = (
                large_df.distinct() if drop_copies else large_df
            ).repartitionByRange(n_blocks, *keys, *order_by)
            # Range boundaries are sampled, so materialize the blocks to keep them consistent across plan branches.
            large_df = materialize(
                partitioned_df.withColumn("block", F.spark_partition_id())
            )
        if total_rows > TASK_ROWS:
            small_df = small_df.repartition(n_partitions, *keys)
        elif drop_copies:
            small_df = small_df.repartition(*keys)
        return cls(
            keys,
            list(order_by),
            small_df.distinct() if drop_copies else small_df,
            large_df,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.small
            if self.large is None
            else self.small.unionByName(self.large.drop("block"))
        )

    def with_sum_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of `value` over the group's preceding rows, or 0 for the first row."""
        return self._add(name, value, F.sum, _preceding_rows_frame, _null_safe_add)

    def with_max_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the maximum of `value` over the group's preceding rows, or null for the first row."""
        return self._add(name, value, F.max, _preceding_rows_frame, F.greatest)

    def with_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of `value` over the whole group."""
        return self._add(
            name,
            value,
            F.sum,
            _unbounded_frame,
            lambda local_total, group_total: F.coalesce(group_total, local_total),
        )

    def _add(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        span: Callable[[WindowSpec], WindowSpec],
        merge: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        def apply_window(df: DataFrame, partition_keys: list[str]) -> DataFrame:
            return df.withColumn(
                name,
                aggregate(value).over(
                    span(Window.partitionBy(*partition_keys).orderBy(*self.order))
                ),
            )

        small_df = apply_window(self.small, self.keys).withColumn(
            name, merge(F.col(name), F.lit(None))
        )
        if self.large is None:
            return replace(self, small=small_df)

        block_keys = [*self.keys, "block"]
        block_window = Window.partitionBy(*self.keys).orderBy("block")
        cross_block_df = (
            self.large.groupBy(*block_keys)
            .agg(aggregate(value).alias("part"))
            .select(
                *block_keys,
                aggregate(F.col("part")).over(span(block_window)).alias("carried"),
            )
        )
        # Small enough to broadcast: one row per hot key, plus one per block boundary.
        joined_df = apply_window(self.large, block_keys).join(
            F.broadcast(cross_block_df), block_keys, "left"
        )
        large_df = joined_df.withColumn(
            name, merge(F.col(name), F.col("carried"))
        ).drop("carried")
        return replace(self, small=small_df, large=large_df)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
