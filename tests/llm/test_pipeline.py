import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airledger.llm.line_dedup import find_original_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    write_tables,
)
from tests.support import list_data_files, collect_sorted_rows


def test_each_stage_drops_expected_documents_and_rerun_reuses_output(spark, tmp_path):
    clean_texts = [make_random_text(seed, 120) for seed in range(99)]
    benchmark_text = make_random_text(500, 15)
    clean_texts.append(
        "\n".join(make_random_text(seed, 30) for seed in range(600, 620))
    )
    # "zorg" is a made-up insult.
    toxic_texts = [f"{make_random_text(seed, 40)} zorg." for seed in range(100, 112)]
    injected_texts = [
        clean_texts[0],
        f"{make_random_text(501, 45)}\n{clean_texts[1]}",
        f"{clean_texts[2]} and more",
        f"{make_random_text(502, 60)} {benchmark_text.upper()}",
    ]
    # Line deduplication leaves only the edited line of this near-duplicate.
    injected_texts.append(clean_texts[99].replace(make_random_text(610, 2), "an edit"))
    texts = [
        *clean_texts,
        *toxic_texts,
        *injected_texts,
        *EDGE_CASE_TEXTS,
        make_random_text(503, 100_000),
    ]
    labels = [(doc_id, None, int(doc_id >= 100)) for doc_id in range(110)]
    data_dir = write_tables(
        tmp_path / "data", labels=labels, benchmark=[(0, benchmark_text)]
    )
    docs = make_documents_df(spark, texts)
    pq.write_table(
        docs.union(docs.where("doc_id IN (5, 113, 114)")).toArrow(),
        f"{data_dir}/documents.parquet",
    )
    output_dir = tmp_path / "output"
    packed_df = corpus_pipeline.run(spark, data_dir, str(output_dir))

    remaining_ids = set(range(len(texts)))
    for stage_index, dropped_ids in enumerate(
        [set(range(100, 112)), {112}, {114, 116}, {115}]
    ):
        stage_df = spark.read.parquet(
            str(
                output_dir
                / f"{stage_index + 1}_{corpus_pipeline.STAGES[stage_index][0]}"
            )
        )
        remaining_ids, rows = remaining_ids - dropped_ids, collect_sorted_rows(
            stage_df.select("doc_id", "text")
        )
        assert stage_df.dtypes == docs.dtypes and [
            doc_id for doc_id, _ in rows
        ] == sorted([*remaining_ids, *remaining_ids & {5, 113, 114}])
    assert all(
        text == (make_random_text(501, 45) if doc_id == 113 else texts[doc_id])
        for doc_id, text in rows
    )
    assert {piece.doc_id for piece in packed_df.collect()} == remaining_ids

    files = list_data_files(output_dir)
    assert (
        corpus_pipeline.run(spark, data_dir, str(output_dir)).count()
        == packed_df.count()
        and list_data_files(output_dir) == files
    )
    with pytest.raises(corpus_pipeline.RunMismatchError):
        corpus_pipeline.run(
            spark,
            write_tables(tmp_path / "data", benchmark=[(0, benchmark_text)]),
            str(output_dir),
        )


def test_finds_original_text_only_when_whole_lines_were_removed(spark):
    original_df = make_documents_df(
        spark, ["a\nb\nc", "a\nb\nc", "a\nb\nc", "a\n\nb", None, "a"]
    )
    current_df = make_documents_df(spark, ["a\nc", "a\nb\nc", "x", "", "a", None])
    assert collect_sorted_rows(find_original_texts(current_df, original_df)) == [
        (0, "a\nb\nc")
    ]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
