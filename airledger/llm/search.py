"""Exact inner-product search with a pivot table (LAESA: Micó, Oncina and Vidal, 1994).

Every vector stores its distances to the same pivots. By the triangle inequality, the largest difference between two
such rows is a lower bound on the vectors' distance, and so gives an upper bound on their inner product. The table is
partitioned into regions of similar rows, and a region's distance ranges bound all of its vectors at once.

A query first searches its nearest region. It is then routed only to regions that could improve on those results, and
in each it scores candidates in descending order of bound until no remaining one can enter the top k. Pruning depends
on the data: it is very effective for clustered vectors and negligible for uniform, high-dimensional ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from airledger.llm.arrays import (
    flatten_lists,
    list_array_from_row_indices,
    list_array_from_lengths,
    spans,
)
from airledger.operators.skew import repartition_for_parallelism
from airledger.scratch import materialize

NUM_PIVOTS = 32
# Sample size for selecting pivots and region centres. Affects search time only, never the results.
NUM_PIVOT_CANDIDATES = 1024
# Approximate numbers of queries and candidates compared per task. A region is one block, or several in a large table.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
INITIAL_BATCH_SIZE = 32
# Bounds are widened by this fraction of the squared norms involved, which far exceeds any rounding error.
BOUND_TOLERANCE = 1e-6
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1
RESULT_COLUMNS = ("query_id", "vec_id", "score", "overflow", "n_scored")


@dataclass(frozen=True)
class PivotTable:
    """A search index of `pivots` and indexed `rows` (`vec_id`, `vector`, `distances` and `region`).

    `sizes` holds each region's row count, and `lows` and `highs` its minimum and maximum distance to each pivot.
    """

    pivots: np.ndarray
    rows: DataFrame
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to the double floor(`scale` * x). Null or non-finite input makes the vector null."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(is_finite, F.transform(embedding, quantize_component))


def build_pivot_table(vectors: DataFrame, n_pivots: int = NUM_PIVOTS) -> PivotTable:
    """Index `vectors`, which have a `vec_id` and a `vector` of integer values of any magnitude.

    Rows are deduplicated by id, and shorter vectors are treated as zero-padded. Only rows with a null id, vector or
    component are excluded, both as candidates and as queries.
    """
    sampled_ids = (
        vectors.select("vec_id")
        .orderBy(F.xxhash64("vec_id"))
        .limit(NUM_PIVOT_CANDIDATES)
    )
    candidates = (
        _clean_vectors(vectors.join(F.broadcast(sampled_ids), "vec_id", "left_semi"))
        .toArrow()
        .sort_by("vec_id")
    )
    sample = _to_padded_matrix(candidates["vector"].combine_chunks()).astype(float)
    pivots = _farthest_point_sample(sample, n_pivots, np.zeros(sample.shape[1]))
    sample_distances = _pivot_distances(sample if len(sample) else pivots, pivots)
    centres = _farthest_point_sample(
        sample_distances, ceil(vectors.count() / CANDIDATE_BLOCK), sample_distances[0]
    )
    rows = materialize(_with_distances(vectors, pivots, centres))

    min_max_aggs = [
        F.array(*[agg_fn(rows.distances[i]) for i in range(len(pivots))])
        for agg_fn in (F.min, F.max)
    ]
    sizes = np.zeros(len(centres), int)
    lows = np.zeros_like(centres)
    highs = np.zeros_like(centres)
    for region, size, low, high in (
        rows.groupBy("region").agg(F.count("*"), *min_max_aggs).collect()
    ):
        sizes[region], lows[region], highs[region] = size, low, high
    return PivotTable(pivots, rows, sizes, lows, highs)


def top_inner_products(table: PivotTable, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` candidates (all, if fewer) as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Ties are broken by the smaller id, and the candidate with the query's own `vec_id` is excluded. Scores are exact;
    an error is raised if a score in the result overflows 64 bits.
    """
    overflow_error = F.raise_error(
        F.format_string(
            "the score of vectors %d and %d overflows", "query_id", "vec_id"
        )
    )
    score = (
        F.when(F.col("overflow") == 0, F.col("score"))
        .otherwise(overflow_error)
        .alias("score")
    )
    return _rank_top_k(search_candidates(table, queries, k), k).select(
        "query_id", "rank", "vec_id", score
    )


def search_candidates(table: PivotTable, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` per block searched. `n_scored` sums to the number of inner products computed."""
    query_df = materialize(
        _with_distances(queries, table.pivots, table.lows[:1]).drop("region")
    )
    first_pass_df = materialize(
        _search(
            table,
            _route_queries(
                table, query_df.withColumn("floor", F.lit(None)), is_first=True
            ),
            k,
        )
    )
    thresholds = _rank_top_k(first_pass_df, k).where(
        (F.col("rank") == k) & (F.col("overflow") >= 0)
    )
    with_threshold_df = query_df.join(
        thresholds.select("query_id", "score").toDF("vec_id", "floor"), "vec_id", "left"
    )
    return first_pass_df.union(
        _search(table, _route_queries(table, with_threshold_df, is_first=False), k)
    )


def top_k_with_pruning(
    query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top `k` ids and scores, and the number of vectors scored. A bound of -inf excludes a vector."""
    order = np.argsort(-bounds)[: np.count_nonzero(bounds > -np.inf)]
    top_ids = np.empty(0, np.int64)
    top_scores = np.empty(0, vectors.dtype)
    n_scored = 0
    # A candidate whose bound equals the current k-th score could still win the tie-break.
    while n_scored < len(order) and (
        len(top_scores) < k or bounds[order[n_scored]] >= top_scores[-1]
    ):
        batch_idx = order[n_scored : 2 * n_scored + INITIAL_BATCH_SIZE]
        scores = vectors.take(batch_idx, axis=0) @ query
        eligible = scores >= top_scores[-1] if len(top_scores) == k else slice(None)
        top_ids = np.append(top_ids, ids[batch_idx[eligible]])
        top_scores = np.append(top_scores, scores[eligible])
        top_idx = np.lexsort((top_ids, -top_scores))[:k]
        top_ids = top_ids[top_idx]
        top_scores = top_scores[top_idx]
        n_scored = n_scored + len(batch_idx)
    return top_ids, top_scores, n_scored


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "long"
        if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    return typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    ).dropDuplicates(["vec_id"])


def _to_padded_matrix(lists: pa.Array, width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list and at least `width` columns."""
    lengths, values = flatten_lists(lists)
    matrix = np.zeros((len(lists), lengths.max(initial=width)), values.dtype)
    matrix.reshape(-1)[spans(np.arange(len(lists)) * matrix.shape[1], lengths)] = values
    return matrix


def _farthest_point_sample(
    points: np.ndarray, count: int, first: np.ndarray
) -> np.ndarray:
    """Select up to `count` points, starting with `first` and repeatedly adding the one farthest from those selected."""
    selected = [first]
    min_distances = np.linalg.norm(points - first, axis=1)
    while len(selected) < count and min_distances.any():
        selected.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - selected[-1], axis=1)
        )
    return np.array(selected)


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    padded = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
    return np.stack(
        [np.linalg.norm(points - pivot, axis=1) for pivot in padded], axis=1
    )


def _with_distances(
    vectors: DataFrame, pivots: np.ndarray, centres: np.ndarray
) -> DataFrame:
    def add_distances_and_region(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _pivot_distances(
                _to_padded_matrix(batch["vector"], pivots.shape[1]), pivots
            )
            region = ((centres**2).sum(axis=1) - 2 * distances @ centres.T).argmin(
                axis=1
            )
            with_distances = batch.append_column(
                "distances",
                list_array_from_lengths(
                    np.full(len(batch), len(pivots)), distances.ravel()
                ),
            )
            yield with_distances.append_column("region", pa.array(region))

    valid_df = _clean_vectors(vectors)
    return valid_df.mapInArrow(
        add_distances_and_region,
        f"{valid_df.schema.toDDL()}, distances array<double>, region long",
    )


def _upper_bounds(
    query_distances: np.ndarray,
    min_distances: np.ndarray,
    lengths: np.ndarray,
    farthest: np.ndarray,
) -> np.ndarray:
    """Return upper bounds on the scores of vectors with norms `lengths` at least `min_distances` from the query.

    `query_distances` holds the query's distances to the pivots. The first pivot is the origin.
    """
    bounds = (
        query_distances[0] ** 2 + lengths**2 - min_distances**2
    ) / 2 + BOUND_TOLERANCE * (farthest**2 + query_distances.max() ** 2)
    return np.where(np.isfinite(bounds), bounds, np.inf)


def _route_queries(table: PivotTable, queries: DataFrame, is_first: bool) -> DataFrame:
    """Route each query to its nearest `region` if `is_first`, else to all others whose bound reaches its `floor`."""
    regions = np.flatnonzero(table.sizes)
    lows = table.lows[regions]
    highs = table.highs[regions]

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(regions) else ():
            route_mask = np.zeros((len(batch), len(regions)), bool)
            for query_mask, query_distances, threshold in zip(
                route_mask,
                _to_padded_matrix(batch["distances"]),
                batch["floor"].to_numpy(),
                strict=True,
            ):
                region_gaps = np.maximum(
                    lows - query_distances, query_distances - highs
                ).max(axis=1)
                if not is_first:
                    query_mask[:] = (
                        _upper_bounds(
                            query_distances,
                            region_gaps.clip(0),
                            highs[:, 0],
                            highs.max(axis=1),
                        )
                        >= threshold
                    )
                query_mask[region_gaps.argmin()] = is_first
            query_idx, region_idx = np.nonzero(route_mask)
            yield batch.append_column(
                "regions",
                list_array_from_row_indices(query_idx, len(batch), regions[region_idx]),
            )

    with_threshold_df = queries.withColumn(
        "floor", F.coalesce(F.col("floor").cast("double"), F.lit(-np.inf))
    )
    routed_df = with_threshold_df.mapInArrow(
        assign_regions, f"{with_threshold_df.schema.toDDL()}, regions array<long>"
    )
    return (
        materialize(routed_df)
        .withColumn("region", F.explode("regions"))
        .drop("regions")
    )


def _search(table: PivotTable, visits: DataFrame, k: int) -> DataFrame:
    """Search each region, hash-partitioning its candidates and queries by id into blocks to keep task sizes bounded."""
    queries_per_region = dict(visits.groupBy("region").count().collect())
    grid = {
        "row": [
            ceil(queries_per_region.get(region, 0) / QUERY_BLOCK)
            for region in range(len(table.sizes))
        ],
        "column": [ceil(size / CANDIDATE_BLOCK) for size in table.sizes],
    }

    def group_by_cell(df: DataFrame, hash_axis: str, replica_axis: str) -> GroupedData:
        n_buckets, n_replicas = (
            F.get(F.lit(grid[axis]), F.col("region").cast("int"))
            for axis in (hash_axis, replica_axis)
        )
        bucketed_df = df.where(n_replicas > 0).withColumn(
            hash_axis, F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        return repartition_for_parallelism(replicated_df, "region", *grid).groupBy(
            "region", *grid
        )

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_block(queries, candidates, k)

    cogrouped = group_by_cell(visits, "row", "column").cogroup(
        group_by_cell(table.rows, "column", "row")
    )
    return cogrouped.applyInArrow(
        search_cell, ", ".join(f"{name} long" for name in RESULT_COLUMNS)
    )


def _rank_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("overflow"), F.desc("score"), "vec_id"
        )
    )
    return scored_df.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = []
    if len(queries) and len(candidates):
        vector_arrays = [
            side["vector"].combine_chunks() for side in (queries, candidates)
        ]
        width = max(flatten_lists(array)[0].max() for array in vector_arrays)
        query_distances, candidate_distances = (
            _to_padded_matrix(side["distances"].combine_chunks())
            for side in (queries, candidates)
        )
        # Fall back to Python integers when the norms are large enough for an inner product to overflow 64 bits.
        fits_int64 = (
            max(query_distances[:, 0].max(), 1)
            * max(candidate_distances[:, 0].max(), 1)
            < LONG_MAX / 2
        )
        to_int = np.int64 if fits_int64 else np.frompyfunc(int, 1, 1)
        query_vectors, candidate_vectors = (
            to_int(_to_padded_matrix(array, width)) for array in vector_arrays
        )
        ids = candidates["vec_id"].to_numpy()
        farthest = candidate_distances.max(axis=1)
        candidate_distances = candidate_distances.T.copy()
        gaps = np.empty_like(candidate_distances)
        for query_row, query, distances in zip(
            queries.select(["vec_id", "floor"]).to_pylist(),
            query_vectors,
            query_distances,
            strict=True,
        ):
            min_distances = np.abs(
                np.subtract(candidate_distances, distances[:, None], out=gaps), out=gaps
            ).max(axis=0)
            bounds = _upper_bounds(
                distances, min_distances, candidate_distances[0], farthest
            )
            bounds[(ids == query_row["vec_id"]) | (bounds < query_row["floor"])] = (
                -np.inf
            )
            top_ids, top_scores, n_scored = top_k_with_pruning(
                query, candidate_vectors, ids, bounds, k
            )
            for rank, (vec_id, score) in enumerate(
                zip(top_ids.tolist(), top_scores.tolist(), strict=True)
            ):
                overflow = (score > LONG_MAX) - (score < LONG_MIN)
                results.append(
                    (
                        query_row["vec_id"],
                        vec_id,
                        0 if overflow else score,
                        overflow,
                        0 if rank else n_scored,
                    )
                )
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, len(RESULT_COLUMNS)).T.copy()),
        RESULT_COLUMNS,
    )
