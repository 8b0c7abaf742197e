"""Approximate nearest-neighbour search over complete days, using a two-level inverted file (IVF) index.

Each day is assigned to its nearest region, then to the nearest cell in that region. The number of regions roughly
equals the number of cells per region, so a day is compared with about 2 * sqrt(total cells) centroids. Only the region
centroids are sent to every task; the cell centroids stay in a DataFrame.

A query first probes one cell to get an upper bound on its match distance, then every region and cell whose boundary
lies within a fraction of that distance. Cells and candidates are not capped, and a fraction of 1 gives an exact search.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.models.kmeans import (
    as_matrix,
    sample_vectors,
    lloyd_step,
    find_nearest_centroid,
    iter_squared_distances,
    with_cluster,
)
from airledger.operators.records import STATION_DAY, filter_complete_days
from airledger.operators.skew import lookup_join, repartition_for_parallelism
from airledger.schemas import DOUBLE, INT, STRING, concat_schemas, nullable_schema
from airledger.scratch import materialize, materialize_with_count
from airledger.sources.frames import empty_dataframe

DAYS_PER_CELL = 2_000
# Approximate maximum number of rows per side that a task compares at once; larger groups are split into blocks.
BLOCK_ROWS = 50_000
# In 24 dimensions, a neighbour's offset along any one direction is about a fifth of its distance, and rarely half.
SEARCH_RADIUS_FACTOR = 0.5
# Larger values would overflow when squared. They are clipped for the search only; output distances use the originals.
MAX_ABS_VALUE = 1e150
DAY_SENTINEL = np.iinfo(np.int32).max
DAY_COLUMNS = ["station", "day", "hours"]
DAY_SCHEMA_DDL = "station string, day int, hours array<double>"
MATCHES_SCHEMA = nullable_schema(
    station=STRING, day=INT, match_station=STRING, match_day=INT, distance=DOUBLE
)


@dataclass(frozen=True)
class CellSummary:
    """The centroids of a set of cells or regions, with the earliest and k-th earliest day number in each."""

    centres: np.ndarray
    first_day: np.ndarray
    kth_day: np.ndarray

    def probe(
        self, vectors: np.ndarray, day: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the (query indices, cell indices) to search.

        Each query probes the nearest cell with at least k earlier days or, if there is none, every cell with an earlier
        day. It also probes each cell whose boundary with the query's nearest cell is closer than `radius`.
        """
        for rows, distances in iter_squared_distances(vectors, self.centres):
            row_idx = np.arange(len(distances))
            nearest_cell = distances.argmin(axis=1)
            centroid_distances = np.vstack(
                [
                    chunk
                    for _, chunk in iter_squared_distances(
                        self.centres[nearest_cell], self.centres
                    )
                ]
            )
            probe_mask = (
                distances - distances[row_idx, nearest_cell, None]
                < 2 * np.sqrt(centroid_distances.clip(0)) * radius[rows, None]
            )
            probe_mask[row_idx, nearest_cell] |= radius[rows] > 0
            has_k_earlier_days = self.kth_day < day[rows, None]
            probe_mask[
                row_idx, np.where(has_k_earlier_days, distances, np.inf).argmin(axis=1)
            ] = True
            probe_mask[~has_k_earlier_days.any(axis=1)] = True
            query_idx, cell_idx = np.nonzero(
                probe_mask & (self.first_day < day[rows, None])
            )
            yield query_idx + rows.start, cell_idx.astype(np.int32)


def find_nearest_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest candidates from earlier days."""
    query_idx = np.zeros(0, int)
    match_idx = np.zeros(0, int)
    match_distances = np.zeros(0)
    if len(queries) and len(candidates):
        # Sort so that ties are broken deterministically.
        candidates = candidates.sort_by(
            [("day", "ascending"), ("station", "ascending")]
        )
        query_vectors = as_matrix(queries["hours"])
        candidate_vectors = as_matrix(candidates["hours"])
        query_day = queries["day"].to_numpy()
        candidate_day = candidates["day"].to_numpy()
        origin = np.median(candidate_vectors, axis=0)
        centred = [
            (matrix - origin).clip(-MAX_ABS_VALUE, MAX_ABS_VALUE)
            for matrix in (query_vectors, candidate_vectors)
        ]
        n_neighbours = min(k, len(candidate_vectors))
        nearest = np.empty((len(query_vectors), n_neighbours), int)
        for rows, distances in iter_squared_distances(*centred):
            distances[candidate_day >= query_day[rows, None]] = np.inf
            nearest[rows] = np.argpartition(distances, n_neighbours - 1, axis=1)[
                :, :n_neighbours
            ]
        query_idx, neighbour_idx = np.nonzero(
            candidate_day[nearest] < query_day[:, None]
        )
        match_idx = nearest[query_idx, neighbour_idx]
        match_distances = np.hypot.reduce(
            query_vectors[query_idx] - candidate_vectors[match_idx], axis=1
        )
    query_keys = queries.select(["station", "day"]).take(query_idx)
    match_keys = candidates.select(["station", "day"]).take(match_idx)
    return pa.table(
        [*query_keys.columns, *match_keys.columns, pa.array(match_distances)],
        names=MATCHES_SCHEMA.names,
    )


@dataclass(frozen=True)
class VectorIndex:
    """A two-level IVF index: the `regions`, their `cells`, and the indexed `days` with their assigned `cell`."""

    regions: CellSummary
    cells: DataFrame
    days: DataFrame


def _to_clipped_matrix(hours: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return as_matrix(hours).clip(-MAX_ABS_VALUE, MAX_ABS_VALUE)


def _cogroup_in_blocks(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable,
    schema: StructType | str,
    *,
    cut_right: bool = False,
) -> DataFrame:
    """Cogroup on `key` and apply `func`, splitting the left side (and the right, if `cut_right`) into salted blocks."""

    def count_blocks(df: DataFrame, count_col: str, split: bool) -> DataFrame:
        return df.groupBy(key).agg(
            (
                F.ceil(F.count("*") / BLOCK_ROWS) if split else F.lit(1).cast("long")
            ).alias(count_col)
        )

    block_counts = materialize_with_count(
        count_blocks(left_df, "n_left", True).join(
            count_blocks(right_df, "n_right", cut_right), key
        )
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row into one block on its own side and replicate it for every block on the other side."""
        salted_df = lookup_join(df, block_counts, [key]).withColumn(
            side, F.pmod(F.xxhash64(*df.columns), f"n_{side}")
        )
        replicated_df = salted_df.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(f"n_{other_side}") - 1))
        )
        return replicated_df.select(
            *[F.col(name).alias(name) for name in (*df.columns, "left", "right")]
        )

    block_keys = [key, "left", "right"]
    # A block's cost is the product of its two row counts, so even a small shuffle needs full parallelism.
    sides = repartition_for_parallelism(
        salt_and_replicate(left_df, "left", "right"), *block_keys
    ), repartition_for_parallelism(
        salt_and_replicate(right_df, "right", "left"), *block_keys
    )
    return (
        sides[0]
        .groupBy(*block_keys)
        .cogroup(sides[1].groupBy(*block_keys))
        .applyInArrow(func, schema)
    )


def _get_earliest_days(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return `first_day` and `kth_day` per `key`. `kth_day` is `DAY_SENTINEL` for groups with fewer than `k` rows."""
    day_rank = F.row_number().over(Window.partitionBy(key).orderBy("day"))
    earliest_df = df.select(key, "day", day_rank.alias("place")).where(
        F.col("place") <= k
    )
    kth_day = F.when(F.count("*") == k, F.max("day")).otherwise(int(DAY_SENTINEL))
    return earliest_df.groupBy(key).agg(
        F.min("day").alias("first_day"), kth_day.alias("kth_day")
    )


def _build_index(candidates_df: DataFrame, k: int) -> VectorIndex:
    candidates_df, n_candidates = materialize_with_count(candidates_df)
    clipped_hours = F.transform(
        "hours",
        lambda aqi: F.greatest(
            F.lit(-MAX_ABS_VALUE), F.least(F.lit(MAX_ABS_VALUE), aqi)
        ),
    )
    points_df = candidates_df.withColumn("vector", clipped_hours)
    centroids = sample_vectors(points_df, isqrt(n_candidates // DAYS_PER_CELL) + 1)
    if len(centroids) > 1:
        centroids = lloyd_step(points_df, centroids).means
    region_days_df = materialize(
        with_cluster(points_df, centroids).select(
            F.col("cluster").alias("region"), *DAY_COLUMNS
        )
    )
    earliest_days = np.full((2, len(centroids)), DAY_SENTINEL)
    for region, *first_and_kth in _get_earliest_days(
        region_days_df, "region", k
    ).collect():
        earliest_days[:, region] = first_and_kth

    # Use a hash-based sample of days as cell centroids, plus one per region so that every region has a cell.
    hashed_df = region_days_df.select(
        "region", F.xxhash64("day", "station").alias("cell"), "hours"
    )
    fallback_cells_df = hashed_df.groupBy("region").agg(
        F.min("cell").alias("cell"), F.min_by("hours", "cell").alias("hours")
    )
    cells_df = materialize(
        hashed_df.where(F.col("cell") % DAYS_PER_CELL == 0)
        .union(fallback_cells_df)
        .dropDuplicates(["cell"])
    )

    def assign_cells(days: pa.Table, region_cells: pa.Table) -> pa.Table:
        region_cells = region_cells.sort_by("cell")
        nearest = find_nearest_centroid(
            _to_clipped_matrix(days["hours"]), _to_clipped_matrix(region_cells["hours"])
        )
        return days.select(DAY_COLUMNS).append_column(
            "cell", region_cells["cell"].take(nearest)
        )

    indexed_df = materialize(
        _cogroup_in_blocks(
            region_days_df,
            cells_df,
            "region",
            assign_cells,
            f"{DAY_SCHEMA_DDL}, cell long",
        )
    )
    return VectorIndex(
        CellSummary(centroids, *earliest_days),
        materialize(cells_df.join(_get_earliest_days(indexed_df, "cell", k), "cell")),
        indexed_df,
    )


def _search(queries_df: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Return each query's top `k` matches from the cells probed for its `radius`, ranked by `match_no`."""
    regions = index.regions

    def iter_probes(
        queries: pa.Table | pa.RecordBatch, cells: CellSummary
    ) -> Iterator[tuple[np.ndarray, ...]]:
        return cells.probe(
            _to_clipped_matrix(queries["hours"]),
            queries["day"].to_numpy(),
            queries["radius"].to_numpy(),
        )

    def probe_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_idx, region_idx in iter_probes(batch, regions):
                yield batch.select([*DAY_COLUMNS, "radius"]).take(
                    query_idx
                ).append_column("region", pa.array(region_idx))

    def probe_cells(queries: pa.Table, region_cells: pa.Table) -> pa.Table:
        region_cells = region_cells.sort_by("cell")
        cells = CellSummary(
            _to_clipped_matrix(region_cells["hours"]),
            region_cells["first_day"].to_numpy(),
            region_cells["kth_day"].to_numpy(),
        )
        query_idx, cell_idx = np.hstack(
            [np.zeros((2, 0), int), *map(np.stack, iter_probes(queries, cells))]
        )
        return (
            queries.select(DAY_COLUMNS)
            .take(query_idx)
            .append_column("cell", region_cells["cell"].take(cell_idx))
        )

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return find_nearest_in_block(queries, candidates, k)

    region_probes_df = materialize(
        queries_df.mapInArrow(
            probe_regions, f"{DAY_SCHEMA_DDL}, radius double, region int"
        )
    )
    cell_probes_df = materialize(
        _cogroup_in_blocks(
            region_probes_df,
            index.cells,
            "region",
            probe_cells,
            f"{DAY_SCHEMA_DDL}, cell long",
        )
    )
    matches_df = _cogroup_in_blocks(
        cell_probes_df, index.days, "cell", search_block, MATCHES_SCHEMA, cut_right=True
    )
    rank_window = Window.partitionBy("station").orderBy(
        "distance", "match_day", "match_station"
    )
    return matches_df.withColumn("match_no", F.row_number().over(rank_window)).where(
        F.col("match_no") <= k
    )


def find_similar_days(
    days_df: DataFrame, k: int = 5, reach: float = SEARCH_RADIUS_FACTOR
) -> DataFrame:
    """For each station's latest complete day, find the `k` nearest complete days from any station on earlier dates."""
    complete_df = materialize(
        filter_complete_days(days_df).select(
            *STATION_DAY, F.unix_date("date").alias("day"), "hours"
        )
    )
    latest_day_aggs = F.max("day").alias("day"), F.max_by("hours", "day").alias("hours")
    queries_df, n_queries = materialize_with_count(
        complete_df.groupBy("station").agg(*latest_day_aggs)
    )
    # Keep only the k earliest days among duplicate vectors; later duplicates cannot improve any query's matches.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("hours").orderBy("day", "station")
    )
    candidates_df = (
        complete_df.withColumn("copy_no", duplicate_rank)
        .where(F.col("copy_no") <= k)
        .drop("copy_no")
    )

    if n_queries == 0:
        matches_df = empty_dataframe(
            days_df.sparkSession,
            concat_schemas(MATCHES_SCHEMA, nullable_schema(match_no=INT)),
        )
    else:
        index = _build_index(candidates_df, k)
        initial_matches_df = _search(
            queries_df.withColumn("radius", F.lit(0.0)), index, k
        )
        radii_df = initial_matches_df.groupBy("station").agg(
            (F.max("distance") * reach).alias("radius")
        )
        matches_df = _search(queries_df.join(radii_df, "station"), index, k)
    return matches_df.select(
        "station",
        "match_no",
        F.date_from_unix_date("day").alias("date"),
        "match_station",
        F.date_from_unix_date("match_day").alias("match_date"),
        "distance",
    )
