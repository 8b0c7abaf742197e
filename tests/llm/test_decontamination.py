from airledger.llm import queries
from airledger.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_rows,
    make_documents_df,
    make_random_text,
    run_reference_sql,
    table,
    write_tables,
)
from tests.support import assert_tables_equal

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (9, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (2, "Été 42"),
    (None, "nameless item"),
    (3, None),
    (4, "..."),
    (5, "solo"),
]
TEXTS = [
    "-- Intro: ONE, two_three\nfour five six seven eight nine TEN. Outro",
    "one two three four five six seven eight nine",
    f"{BENCHMARK_TEXT} {BENCHMARK_TEXT} then Été 42",
    "été 42 is another word, and so is solos",
    "a nameless item",
    "solo",
    f"{make_random_text(0, 30_000)} solo",
    *EDGE_CASE_TEXTS,
]


def test_finds_expected_overlaps_with_single_or_multiple_broadcasts(spark):
    docs_df = make_documents_df(spark, TEXTS)
    benchmark_df = table(spark, "benchmark", BENCHMARK_ITEMS)
    actual = collect_by_id(find_contamination(docs_df, benchmark_df))
    assert [
        (actual[doc_id]["n_words"], actual[doc_id]["n_hit"], actual[doc_id]["item_ids"])
        for doc_id in range(8)
    ] == [
        (12, 10, ["10", "9"]),
        (9, 0, []),
        (27, 26, ["10", "2", "9"]),
        (9, 0, []),
        (3, 2, []),
        (1, 1, ["5"]),
        (30_001, 1, ["5"]),
        (0, 0, []),
    ]
    assert actual[2]["ranges"] == [{"start": 0, "end": 24}, {"start": 25, "end": 27}]
    assert (
        collect_by_id(find_contamination(docs_df, benchmark_df, broadcast_bytes=600))
        == actual
    )


def test_removes_contaminated_spans_and_drops_contaminated_documents(spark):
    docs_df = make_documents_df(spark, TEXTS)
    benchmark_df = table(spark, "benchmark", BENCHMARK_ITEMS)
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    actual = collect_by_id(cleaned_df)
    expected = dict(enumerate(TEXTS)) | {
        0: "-- Intro: Outro",
        2: "then ",
        4: "a ",
        6: TEXTS[6].removesuffix("solo"),
    }
    del expected[5]
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    assert (
        actual[0]["n_chars"] == 15
        and [actual[0][name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
    )
    assert set(collect_by_id(drop_contaminated(docs_df, benchmark_df))) == set(
        range(len(TEXTS))
    ) - {0, 2, 4, 5, 6}


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_dir = write_tables(
        tmp_path / "odd",
        documents=make_document_rows(TEXTS[:6] + EDGE_CASE_TEXTS),
        benchmark=BENCHMARK_ITEMS,
    )
    empty_benchmark_dir = write_tables(
        tmp_path / "no_items", documents=make_document_rows(EDGE_CASE_TEXTS)
    )
    for data_dir in (
        sample_dir,
        edge_case_dir,
        empty_benchmark_dir,
        write_tables(tmp_path / "empty"),
    ):
        assert_tables_equal(
            queries.benchmark_overlap(spark, data_dir),
            run_reference_sql("benchmark_overlap", data_dir),
        )


def test_plan_avoids_document_shuffle_and_python_udfs(spark, sample_dir):
    plan = (
        queries.benchmark_overlap(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
    assert "Arrow" not in plan and "Python" not in plan
