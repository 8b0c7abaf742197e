"""Helpers for creating, caching and publishing DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost cache blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned Parquet table at `path` with `rows`, and read it back."""
    rows.write.mode("overwrite").parquet(path, compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
