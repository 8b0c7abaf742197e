import random

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import crowds, minhash, queries
from airledger.llm.crowds import Crowd
from airledger.llm.minhash import SimilarityConfig, shingle_sets, super_minhash
from airledger.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from airledger.llm.union_find import Components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_rows,
    make_documents_df,
    make_random_text,
    run_reference_sql,
    write_tables,
)
from tests.support import assert_tables_equal


def make_near_duplicates(
    seed: int, n_words: int, count: int, max_edits: int
) -> list[str]:
    rng, texts = random.Random(seed), []
    for i in range(count):
        words = make_random_text(seed, n_words).split()
        for edit in range(rng.randint(0, max_edits)):
            words[rng.randrange(n_words)] = f"edit{i}x{edit}"
        texts.append(" ".join(words))
    return texts


def make_templated_texts(count: int) -> tuple[np.ndarray, list[str]]:
    """Return slot values and texts generated from a 100-word template with ten slots of ten possible values each.

    One text in ten differs from the previous text in at most two slots.
    """
    values = np.random.default_rng(count).integers(0, 10, (count, 10))
    words = make_random_text(9, 100).split()
    values[1::10, 2:] = values[::10, 2:]
    word_lists = [
        [
            f"{word}{row[i // 10]}" if i % 10 == 5 else word
            for i, word in enumerate(words)
        ]
        for row in values
    ]
    return values, [" ".join(word_list) for word_list in word_lists]


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the output row count of each candidate self-join."""
    counts, original_join = [], crowds.Meetings.joined

    def counting_join(meetings: crowds.Meetings):
        joined_df = original_join(meetings)
        counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(crowds.Meetings, "joined", counting_join)
    return counts


def test_batch_size_does_not_affect_shingles_or_signatures(monkeypatch):
    def compute_sketch() -> list:
        elements, sizes = shingle_sets(
            pa.array(
                [
                    make_random_text(0, 300),
                    *EDGE_CASE_TEXTS,
                    "a b " * 40,
                    make_random_text(1, 9),
                ]
            ),
            5,
        )
        return [
            array.tolist()
            for array in (elements, sizes, super_minhash(elements, sizes, 16))
        ]

    expected = compute_sketch()
    monkeypatch.setattr(minhash, "PART_SIZE", 7)
    assert compute_sketch() == expected


def test_shingles_ignore_case_and_whitespace_but_not_order():
    texts = [
        "A b\tc d\r\ne",
        " a B c d e ",
        "b a c d e",
        "a b",
        "a a a a a a a",
        None,
        " ",
        "É",
        "é",
    ]
    hashes, sizes = shingle_sets(pa.array(texts), 5)
    assert sizes.tolist() == [1, 1, 1, 1, 1, 0, 0, 1, 1]
    assert hashes[0] == hashes[1] and len(set(hashes.tolist())) == 6


def test_signatures_are_unbiased_with_lower_variance_than_independent_hashes():
    trials, slots = 600, 128
    union = (
        np.random.default_rng(0).integers(0, 1 << 63, (trials, 40)).astype(np.uint64)
    )
    left, right = (
        super_minhash(subset.ravel(), np.full(trials, 30), slots)
        for subset in (union[:, :30], union[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 0.7 * 0.5 * 0.5 / slots
    # Early termination must not affect the result: a set's signature is the minimum of its elements' signatures.
    element_signatures = super_minhash(union[0, :30], np.ones(30, int), slots)
    assert (element_signatures.min(axis=0) == left[0]).all() and (
        np.sort(element_signatures[0] >> np.uint64(48)) == np.arange(slots)
    ).all()


def test_query_matches_reference_sql_on_sample(spark, sample_dir):
    actual_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_tables_equal(
        actual_df, run_reference_sql("near_duplicate_groups", sample_dir)
    )


def test_hot_buckets_chains_and_threshold_cases_match_reference_sql(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("airledger.operators.skew.BROADCAST_ROWS", 0)
    words = make_random_text(1, 400).split()
    passage = make_random_text(2, 60)
    texts = [
        *make_near_duplicates(3, 100, 120, 5),
        *[" ".join(words[start : start + 100]) for start in range(0, 300, 10)],
        *[f"{passage} {make_random_text(seed, seed % 25)}" for seed in range(100, 160)],
        *["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"],
        *[make_random_text(4, 20)] * 100,
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    data_dir = write_tables(tmp_path, documents=make_document_rows(texts))
    assert_tables_equal(
        queries.near_duplicate_groups(spark, data_dir),
        run_reference_sql("near_duplicate_groups", data_dir),
    )


def test_edited_copies_are_grouped_without_all_pairs_join(spark, tmp_path, joined_rows):
    # Most pairs are below the similarity threshold, but every text is similar to the one whose last word is edited.
    words = make_random_text(7, 50).split()
    texts = [
        " ".join([*words[:pos], f"edit{n}", *words[pos + 1 :]])
        for n, pos in enumerate([*range(5, 45)] * 10 + [49])
    ]
    data_dir = write_tables(tmp_path, documents=make_document_rows(texts))
    assert_tables_equal(
        queries.near_duplicate_groups(spark, data_dir),
        run_reference_sql("near_duplicate_groups", data_dir),
    )
    assert joined_rows and sum(joined_rows) < len(texts)


def test_templated_texts_are_grouped_exactly_without_quadratic_join(spark, joined_rows):
    join_sizes = []
    for count in (400, 2000):
        values, texts = make_templated_texts(count)
        component_ids = np.arange(count)
        for a, b in np.argwhere(
            np.triu((values[:, None] != values).sum(axis=2) <= 2, 1)
        ):
            component_ids[component_ids == max(component_ids[[a, b]])] = min(
                component_ids[[a, b]]
            )
        rows_by_id = collect_by_id(
            group_near_duplicates(make_documents_df(spark, texts))
        )
        assert [
            rows_by_id[doc_id]["component_id"] for doc_id in range(count)
        ] == component_ids.tolist()
        join_sizes.append(sum(joined_rows) - sum(join_sizes))
    assert join_sizes[1] < 8 * join_sizes[0] and join_sizes[1] < 40 * count


def test_prefix_filter_keeps_similar_pairs_and_prunes_boilerplate_matches(spark):
    rng = random.Random(5)
    sets = [set(rng.sample(range(14), rng.randint(6, 14))) for _ in range(60)]
    sets += [{*range(100, 160), *range(1000 * n, 1000 * n + 30)} for n in range(1, 30)]
    component_ids = [0 if doc_id < 25 else doc_id for doc_id in range(len(sets))]
    rows = [(doc_id, 0, sorted(shingles)) for doc_id, shingles in enumerate(sets)]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, version long, shingles array<long>"
    )
    components = Components.singletons(spark).joined_by(
        spark.createDataFrame(enumerate(component_ids), "a long, b long")
    )
    candidate_pairs = set(
        map(
            tuple,
            Crowd.of(shingles_df, components, SimilarityConfig())
            .pairs(components)
            .collect(),
        )
    )
    similar_pairs = {
        (a, b)
        for b in range(len(sets))
        for a in range(b)
        if component_ids[a] != component_ids[b]
        and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert all(
        b < 60 and component_ids[a] != component_ids[b] for a, b in candidate_pairs
    )


def test_keeps_one_document_per_group_and_preserves_schema(spark):
    long_text = make_random_text(0, 200_000)
    docs = make_documents_df(
        spark, [long_text, f"{long_text} more", None, None, "other"]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        collect_by_id(deduplicated_df)
    ) == {0, 2, 3, 4}
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()
