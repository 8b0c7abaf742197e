"""Exact order statistics for groups that are too large to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.arrays import midpoint
from airledger.operators.skew import OrderedGroups
from airledger.scratch import materialize


def with_cumulative_weights(groups: OrderedGroups, weight: Column) -> DataFrame:
    """Add `below`, the cumulative weight of the group's preceding rows, and `total`, the group's total weight."""
    return groups.with_sum_before("below", weight).with_total("total", weight).rows


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Build an aggregate over `with_cumulative_weights` rows that returns the value at a 1-based rank."""
    return F.max(F.when(F.col("below") < rank, F.col(value_col)))


def compute_mean_and_median(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `count`, `mean` and exact `median` per group. Equal values are pre-aggregated before the shuffle."""
    counts = materialize(df.groupBy(*keys, value_col).agg(F.count("*").alias("weight")))
    total, weight = F.col("total"), F.col("weight")
    lower_rank = F.shiftright(total + 1, 1)
    upper_rank = F.shiftright(total, 1) + 1
    return (
        with_cumulative_weights(OrderedGroups.of(counts, keys, [value_col]), weight)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("count"),
            (F.sum(F.col(value_col) * weight) / F.sum(weight)).alias("mean"),
            midpoint(
                value_at_rank(value_col, lower_rank),
                value_at_rank(value_col, upper_rank),
            ).alias("median"),
        )
    )
