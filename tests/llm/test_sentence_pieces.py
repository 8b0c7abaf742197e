import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from airledger.llm import chunk_table, queries
from airledger.llm.sentence_pieces import (
    ENCODED_SCHEMA,
    SentencePieceModel,
    decode_ids,
    encode_texts,
)
from airledger.llm.tokens import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_fuzz_texts,
    make_random_text,
    load_sample_texts,
    table,
    write_tables,
)
from tests.support import collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "▁a▁ b ▁",
    " " * 40,
    "of the  of the",
    *make_fuzz_texts(0, 3000),
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(queries.PIECE_MODEL)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_matches_sentencepiece(
    spark, model_path: str, texts: list, **encode_options: bool
) -> None:
    model = SentencePieceModel(spark, model_path)
    processor = SentencePieceProcessor(model_file=model_path)
    encoded_df = encode_texts(make_documents_df(spark, texts), model, **encode_options)
    rows_by_id = collect_by_id(
        encoded_df.withColumn("text", decode_ids(F.col("ids"), model))
    )
    for doc_id, text in enumerate(texts):
        ids = processor.encode(text or "", **encode_options)
        assert (rows_by_id[doc_id]["ids"], rows_by_id[doc_id]["text"]) == (
            ids,
            processor.decode(ids) if ids else "",
        ), repr(text)


def test_query_matches_sentencepiece_on_sample(spark, sample_dir, path):
    processor = SentencePieceProcessor(model_file=path)
    expected = []
    for doc_id, text in load_sample_texts(sample_dir).items():
        ids = processor.encode(text, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(processor.decode(ids)),
            )
        )
    assert collect_sorted_rows(queries.piece_round_trip(spark, sample_dir)) == sorted(
        expected
    )


def test_edge_case_and_long_texts_across_blocks_and_tables(spark, path, monkeypatch):
    monkeypatch.setattr(chunk_table, "BLOCK_BYTES", 2000)
    assert_matches_sentencepiece(
        spark,
        path,
        [*TEXTS, make_random_text(1, 200_000), "ab" * 50_000],
        add_bos=True,
        add_eos=True,
    )
    assert_matches_sentencepiece(spark, path, [None, ""], add_bos=False, add_eos=False)


@pytest.mark.parametrize(
    ("change", "separators"),
    [("spanning", b""), ("tidy blanks", b" \n"), ("unknown", b" ")],
)
def test_separators_are_derived_from_model_definition(
    spark, path, tmp_path, change, separators
):
    model = ModelProto.FromString(Path(path).read_bytes())
    if change == "spanning":
        model.pieces.add(piece="▁of▁the", score=0)
    elif change == "tidy blanks":
        model.normalizer_spec.remove_extra_whitespaces = True
    else:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    modified_path = tmp_path / "changed.model"
    modified_path.write_bytes(model.SerializeToString())
    assert SentencePieceModel(spark, str(modified_path)).separators == separators
    assert_matches_sentencepiece(
        spark, str(modified_path), TEXTS, add_bos=False, add_eos=True
    )


def test_each_distinct_word_is_segmented_once_across_tasks(spark):
    segmented_count = spark.sparkContext.accumulator(0)

    def segment(chunks: pa.Array) -> pa.Array:
        segmented_count.add(len(chunks))
        return pa.array(
            [[len(chunk)] for chunk in chunks.to_pylist()], pa.list_(pa.int32())
        )

    docs = make_documents_df(spark, [" a bb a ccc", " ccc a"] * 50).repartition(4)
    steps = (lambda texts: texts), segment, (lambda id_lists: {"ids": id_lists})
    rows_by_id = collect_by_id(
        chunk_table.segment_distinct_chunks(docs, b" ", *steps, ENCODED_SCHEMA)
    )
    assert [rows_by_id[doc_id]["ids"] for doc_id in range(100)] == [
        [2, 3, 2, 4],
        [4, 2],
    ] * 50
    assert segmented_count.value == 3


def test_duplicate_rows_null_ids_and_empty_tables(spark, path, tmp_path):
    model = SentencePieceModel(spark, path)
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [(1, "a"), (1, "a"), (1, "b"), (None, "c")]
    ]
    decoded_df = encode_texts(table(spark, "documents", rows), model).select(
        "doc_id", decode_ids(F.col("ids"), model)
    )
    assert sorted(decoded_df.collect(), key=lambda row: row[1]) == [
        row[:2] for row in rows
    ]
    ids_df = spark.createDataFrame([(None,), ([],), ([None, 264],)], "ids array<int>")
    assert [
        row[0] for row in ids_df.select(decode_ids(F.col("ids"), model)).collect()
    ] == [None, "", "a"]
    assert queries.piece_round_trip(spark, write_tables(tmp_path)).isEmpty()
