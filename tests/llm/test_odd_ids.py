"""Tests for rows with duplicate or null IDs, as specified in the package docstring."""

import pytest

from airledger.llm import (
    decontamination,
    language,
    line_dedup,
    near_dedup,
    packing,
    search,
    toxicity,
)
from airledger.llm.queries import PACKING_TOKENIZER
from airledger.llm.token_store import TokenStore
from airledger.llm.tokens import BroadcastTokenizer, tokenizer_path
from tests.llm.support import make_random_text, table
from tests.support import collect_sorted_rows

TEXT = make_random_text(0, 60)
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (2, f"{TEXT}\nmore"),
    (2, f"{TEXT}\nmore"),
    (None, TEXT),
    (None, None),
]


@pytest.fixture
def docs(spark):
    return table(spark, "documents", [(*row, "aa", None, None) for row in ROWS])


def test_every_row_is_labelled_and_scored(spark, docs):
    labelled_df = language.identify_languages(docs, language.train_language_model(docs))
    assert [row[0] for row in collect_sorted_rows(labelled_df.select("lang_pred"))] == [
        "aa"
    ] * 5 + ["und"]
    model = toxicity.train_toxicity_model(
        docs, table(spark, "labels", [(1, 0, 0), (1, 0, 0), (None, 1, 1)])
    )
    assert toxicity.score_toxicity(docs, model).count() == len(ROWS)


def test_every_row_is_packed_and_stored(spark, docs, tmp_path):
    tokenizer = BroadcastTokenizer(spark, tokenizer_path(PACKING_TOKENIZER))
    pieces = (
        packing.assign_pieces_to_sequences(packing.split_into_pieces(docs, tokenizer))
        .orderBy("offset")
        .collect()
    )
    assert len(pieces) == len(ROWS) and {piece.sequence_id for piece in pieces} == {0}
    assert [piece.offset for piece in pieces[1:]] == [
        piece.offset + piece.length for piece in pieces[:-1]
    ]
    store = TokenStore(spark, tmp_path)
    store.write(docs, tokenizer)
    assert [row.doc_id for row in store.read().orderBy("start").collect()] == [
        None,
        None,
        1,
        1,
        2,
        2,
    ]


def test_duplicate_ids_are_filtered_together_and_null_ids_pass_through(spark, docs):
    def collect_remaining(df) -> list[tuple]:
        return [
            tuple(row)
            for row in df.select("doc_id", "text").orderBy("doc_id", "text").collect()
        ]

    null_id_rows = [(None, None), (None, TEXT)]
    first_doc_rows = [(1, TEXT)] * 2
    assert (
        collect_remaining(line_dedup.delete_repeated_runs(docs))
        == null_id_rows + first_doc_rows + [(2, "more")] * 2
    )
    assert (
        collect_remaining(near_dedup.drop_near_duplicates(docs))
        == null_id_rows + first_doc_rows
    )
    assert (
        collect_remaining(
            decontamination.drop_contaminated(
                docs, table(spark, "benchmark", [(0, "more")])
            )
        )
        == null_id_rows + first_doc_rows
    )


def test_vectors_are_deduplicated_by_id(spark):
    rows = [(1, [1, 0], 0), (2, [2, 0], 0), (2, [2, 0], 0), (None, [9, 9], 0)]
    vectors = spark.createDataFrame(
        rows, "vec_id long, vector array<long>, distances int"
    )
    neighbours_df = search.top_inner_products(
        search.build_pivot_table(vectors), vectors, 5
    )
    assert collect_sorted_rows(neighbours_df) == [(1, 1, 2, 2), (2, 1, 1, 2)]


def test_distinct_texts_with_same_id_are_cleaned_separately_but_grouped_together(spark):
    other_text = f"only here\n{make_random_text(1, 60)}"
    rows = [
        (1, TEXT),
        (2, f"{TEXT}\nmore"),
        (2, other_text),
        (2, None),
        (3, f"{other_text} too"),
    ]
    docs = table(spark, "documents", [(*row, None, None, None) for row in rows])

    def collect_second_doc_texts(df) -> set:
        return {row.text for row in df.where("doc_id = 2").collect()}

    assert collect_second_doc_texts(line_dedup.delete_repeated_runs(docs)) == {
        "more",
        other_text,
        None,
    }
    decontaminated_df = decontamination.remove_contaminated_spans(
        docs, table(spark, "benchmark", [(0, "only here")])
    )
    assert collect_second_doc_texts(decontaminated_df) == {
        rows[1][1],
        make_random_text(1, 60),
        None,
    }
    groups_df = near_dedup.group_near_duplicates(docs).select(
        "doc_id", "component_id", "kept"
    )
    assert collect_sorted_rows(groups_df) == [
        (doc_id, 1, doc_id == 1) for doc_id, _ in rows
    ]
