"""Deterministic k-means over the 24-element `vector` column of station days.

MLlib samples its initial centroids per partition, so its result depends on how the input is partitioned.
This implementation always produces the same centroids for the same data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.arrays import hourly_array
from airledger.functions.clock import HOURS_PER_DAY

# Distances are computed in chunks of at most this size to bound memory use per task.
MAX_DISTANCES_PER_CHUNK = 1 << 22
# Centroids are rounded so that the order of a distributed floating-point sum does not affect the result.
CENTROID_DECIMALS = 9
# Vectors whose squared distance is below this are treated as equal.
VECTOR_EQUALITY_TOLERANCE = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of 24-element lists to a NumPy matrix."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(-1, HOURS_PER_DAY)


def iter_squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and the pairwise squared distances to `targets` for each chunk of `points`."""
    squared_norms = np.einsum("ij,ij->i", targets, targets)
    chunk_size = max(1, MAX_DISTANCES_PER_CHUNK // len(targets))
    for start in range(0, len(points), chunk_size):
        chunk = points[start : start + chunk_size]
        yield slice(start, start + chunk_size), np.einsum("ij,ij->i", chunk, chunk)[
            :, None
        ] - 2 * chunk @ targets.T + squared_norms


def find_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    nearest = np.empty(len(points), np.int32)
    for rows, distances in iter_squared_distances(points, centroids):
        nearest[rows] = distances.argmin(axis=1)
    return nearest


def sample_vectors(points_df: DataFrame, sample_size: int) -> np.ndarray:
    """Return a deterministic pseudo-random sample of at most `sample_size` vectors."""
    sample_df = (
        points_df.orderBy(F.xxhash64("station", "date"), "station", "date")
        .limit(sample_size)
        .select("vector")
    )
    return as_matrix(sample_df.toArrow()["vector"])


def with_cluster(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add a `cluster` column with the index of the nearest centroid."""

    @F.arrow_udf("int")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        return pa.array(find_nearest_centroid(as_matrix(vectors), centroids))

    return points_df.withColumn("cluster", assign_cluster("vector"))


@dataclass(frozen=True)
class IterationResult:
    """The result of one k-means iteration."""

    means: np.ndarray
    """The mean of each non-empty cluster."""
    moved_share: float
    """The fraction of points that the previous centroids assigned to a different cluster."""
    cost: float
    """The sum of squared distances from each point to its nearest centroid."""
    farthest: np.ndarray | None
    """The point farthest from its centroid, or None if every point coincides with its centroid."""


def lloyd_step(
    points_df: DataFrame,
    centroids: np.ndarray,
    previous_centroids: np.ndarray | None = None,
) -> IterationResult:
    """Assign points to their nearest centroid and recompute the means. Tasks return partial sums rather than points."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            labels = find_nearest_centroid(vectors, centroids)
            reassigned = (
                np.ones(len(labels), bool)
                if previous_centroids is None
                else labels != find_nearest_centroid(vectors, previous_centroids)
            )
            squared_distances = ((vectors - centroids[labels]) ** 2).sum(axis=1)
            order = np.lexsort((squared_distances, labels))
            cluster_ids, starts, sizes = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            farthest_idx = order[starts + sizes - 1]
            yield pa.record_batch(
                {
                    "cluster": cluster_ids,
                    "size": sizes,
                    "moved": np.add.reduceat(
                        reassigned[order].astype(np.int64), starts
                    ),
                    "cost": np.add.reduceat(squared_distances[order], starts),
                    "sums": pa.array(list(np.add.reduceat(vectors[order], starts))),
                    "distance": squared_distances[farthest_idx],
                    "farthest": pa.array(list(vectors[farthest_idx])),
                }
            )

    vector_type = "array<double>"
    schema = f"cluster int, size long, moved long, cost double, sums {vector_type}, distance double, farthest {vector_type}"
    clusters = sorted(
        points_df.select("vector")
        .mapInArrow(aggregate_batches, schema)
        .groupBy("cluster")
        .agg(
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
            F.sum("cost").alias("cost"),
            hourly_array("sum(sums[{hour}])").alias("sums"),
            F.max(F.struct("distance", "farthest")).alias("outlier"),
        )
        .collect()
    )
    max_distance, farthest_point = max(cluster["outlier"] for cluster in clusters)
    return IterationResult(
        np.array(
            [np.divide(cluster["sums"], cluster["size"]) for cluster in clusters]
        ).round(CENTROID_DECIMALS),
        sum(cluster["moved"] for cluster in clusters)
        / sum(cluster["size"] for cluster in clusters),
        sum(cluster["cost"] for cluster in clusters),
        np.array(farthest_point) if max_distance > VECTOR_EQUALITY_TOLERANCE else None,
    )
