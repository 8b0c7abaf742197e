from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import queries, search
from tests.llm.support import run_reference_sql, write_tables
from tests.support import assert_tables_equal, collect_sorted_rows


def test_query_matches_reference_sql_across_blocks(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "QUERY_BLOCK", 4)
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 100)
    rng = np.random.default_rng(0)
    # Force many ties: values have low cardinality, and a third of the rows share the same vector.
    vectors = [
        [0.5, -0.5, 0.25] if n % 3 == 0 else (rng.integers(-2, 3, 3) / 4).tolist()
        for n in range(300)
    ]
    edge_cases = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [float("nan")] * 3,
        [float("inf"), 0.0, 0.0],
        [-0.001] * 4,
        [1e5] * 3,
    ]
    rows = [
        *enumerate(vectors),
        *[(300 + 50 * n, vector) for n, vector in enumerate(edge_cases)],
        (-50, [0.0] * 3),
    ]
    data_dirs = [
        write_tables(tmp_path / str(n), embeddings=rows[:n]) for n in (len(rows), 3, 0)
    ]
    for data_dir in (sample_dir, *data_dirs):
        assert_tables_equal(
            queries.top_neighbours(spark, data_dir),
            run_reference_sql("top_neighbours", data_dir),
        )


def test_tight_bounds_terminate_search_early_with_exact_results():
    vectors = np.random.default_rng(1).integers(-100, 100, (5000, 4))
    ids, query = np.arange(5000), vectors[0]
    scores = vectors @ query
    top_ids, top_scores, n_scored = search.top_k_with_pruning(
        query, vectors, ids, scores + 50.0, 5
    )
    assert (
        top_ids.tolist() == np.lexsort((ids, -scores))[:5].tolist()
        and top_scores.tolist() == scores[top_ids].tolist()
    )
    assert n_scored < 100


def reference_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(mul, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors.keys() - {query_id}
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return rows


def test_prunes_whole_regions_for_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 200)
    rng = np.random.default_rng(2)
    probe_counts = []
    original_search = search._search
    monkeypatch.setattr(
        search,
        "_search",
        lambda *args: probe_counts.append(args[1].count()) or original_search(*args),
    )
    centroids = rng.normal(size=(20, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (
        (centroids[rng.integers(0, 20, 4000)] + rng.normal(0, 10, (4000, 16)))
        .astype(int)
        .tolist()
    )
    vectors = spark.createDataFrame(pa.table({"vec_id": range(4000), "vector": points}))
    pivot_table = search.build_pivot_table(vectors)
    query_df = vectors.where("vec_id < 50")

    assert collect_sorted_rows(
        search.top_inner_products(pivot_table, query_df, 5)
    ) == reference_top_k(dict(enumerate(points)), range(50), 5)
    assert len(pivot_table.sizes) == 20 and sum(probe_counts) < 0.1 * 50 * 20


def test_large_magnitude_vectors_are_searched_and_only_top_k_overflow_raises(
    spark, tmp_path
):
    embeddings = [
        [1, 0, 0],
        [2e7, 0, 0],
        [0.5, 0, 0],
        [3, 2.0**100, 0],
        [-(2.0**90), 0, 0],
        [0, 0, 1],
        [-1, 0, 0],
    ]
    rows = [
        (vec_id, [float(x) for x in vector]) for vec_id, vector in enumerate(embeddings)
    ]
    actual = collect_sorted_rows(
        queries.top_neighbours(spark, write_tables(tmp_path / "fits", embeddings=rows))
    )
    assert actual == reference_top_k(
        {vec_id: [int(256 * x) for x in vector] for vec_id, vector in rows}, [0], 5
    )
    assert [row[2] for row in actual[:2]] == [1, 3]
    with pytest.raises(Exception, match="vectors 0 and 4 overflows"):
        queries.top_neighbours(
            spark, write_tables(tmp_path / "overflows", embeddings=rows[:5])
        ).collect()
