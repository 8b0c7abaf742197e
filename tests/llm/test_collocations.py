import random
import re
from collections import Counter

import pytest

from airledger.llm import collocations, phrase_graph, queries
from airledger.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    score_phrases,
)
from airledger.llm.phrase_graph import PhraseGraph, build_phrase_graph
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    make_random_text,
    run_reference_sql,
    write_tables,
)
from tests.support import assert_tables_equal, collect_sorted_rows


def make_punctuated_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = rng.choices(
        ["a", "B", "b", "É", "é", "😀", "Ａ", "x y", "-"],
        [9, 3, 3, 2, 2, 1, 1, 1, 1],
        k=n_words,
    )
    return "".join(
        word + rng.choice([" "] * 20 + ["\t", "  ", *".,;:!?\n\v\f\r", " . "])
        for word in words
    )


def reference_ngram_counts(texts: list, langs: list, max_width: int) -> Counter:
    counts = Counter()
    for text, lang in zip(texts, langs, strict=True):
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for width in range(1, max_width + 1):
                ngrams = (
                    words[start : start + width]
                    for start in range(len(words) - width + 1)
                )
                counts.update(
                    (lang or "und", " ".join(ngram), width) for ngram in ngrams
                )
    return counts


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_tables_equal(
        queries.top_collocations(spark, sample_dir),
        run_reference_sql("top_collocations", sample_dir),
    )


def test_query_matches_reference_sql_with_edge_cases_ties_and_top_k_truncation(
    spark, tmp_path, everything_is_hot
):
    tied_phrases = ". ".join(f"p{i} q{i}" for i in range(2100))
    texts = [
        *[make_punctuated_text(seed, 400) for seed in range(60)],
        *[tied_phrases, make_random_text(0, 9)] * 30,
        "z " * 500,
        *EDGE_CASE_TEXTS * 30,
    ]
    langs = [("de", None, "und")[i % 3] for i in range(60)] + ["en"] * 60
    data_dir = write_tables(tmp_path, documents=make_document_rows(texts, langs))
    assert_tables_equal(
        queries.top_collocations(spark, data_dir),
        run_reference_sql("top_collocations", data_dir),
    )


@pytest.mark.parametrize("min_count", [1, 25])
def test_ngram_counts_are_exact_when_hot_prefixes_are_split(
    spark, monkeypatch, min_count
):
    monkeypatch.setattr(phrase_graph, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(phrase_graph, "PARTITION_SHARE", 0.02)
    monkeypatch.setattr(phrase_graph, "BLOCK_WORDS", 1000)
    texts = [
        make_punctuated_text(0, 20_000),
        *[make_punctuated_text(seed, seed % 7) for seed in range(200)],
        make_random_text(1, 12),
        "a " * 99,
        *EDGE_CASE_TEXTS,
    ]
    # These hot prefixes end a segment only once; that occurrence must be counted even though it is rare.
    texts.append("u v " * 2000)
    langs = [("de", None)[i % 2] for i in range(len(texts))]
    graph = build_phrase_graph(
        make_documents_df(spark, texts, langs), longest=5, min_count=min_count
    )
    expected = reference_ngram_counts(texts, langs, 5)
    assert collect_sorted_rows(graph.phrase_counts()) == sorted(
        (*key, n) for key, n in expected.items() if n >= min_count
    )
    expected_totals = [
        (lang, sum(n for key, n in expected.items() if key[::2] == (lang, 1)))
        for lang in ("de", "und")
    ]
    assert collect_sorted_rows(graph.word_totals()) == expected_totals


def test_hot_prefix_missed_by_sampling_is_split_without_losing_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(phrase_graph, "SAMPLE_SHARE", 0.0)
    monkeypatch.setattr(phrase_graph, "BLOCK_WORDS", 100)
    monkeypatch.setattr(phrase_graph, "FLOW_BYTES", 2000)
    texts = [
        make_punctuated_text(0, 4000),
        make_punctuated_text(1, 3000),
        make_random_text(2, 3000, "ab"),
    ]
    langs = ["de", None, "de"]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        graph = build_phrase_graph(
            make_documents_df(spark, texts, langs), longest=4, min_count=5
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = reference_ngram_counts(texts, langs, 4)
    assert collect_sorted_rows(graph.phrase_counts()) == sorted(
        (*key, n) for key, n in expected.items() if n >= 5
    )


def test_paths_split_at_branches_and_text_boundaries(spark):
    words = make_random_text(3, 14).split()
    texts = [" ".join(words)] * 2 + [
        " ".join([*words[:9], "other"]),
        " ".join(words[10:13]),
    ]
    paths_df = build_phrase_graph(
        make_documents_df(spark, texts), longest=4, min_count=2
    ).paths
    actual = sorted((row.words, row["count"]) for row in paths_df.collect())
    assert actual == sorted([(words[:9], 3), (words[6:13], 2), (words[10:], 2)])


def test_collocations_match_hand_computed_example(spark, monkeypatch):
    monkeypatch.setattr(collocations, "task_count", lambda _: 100)
    texts = ["New York City"] * 4 + ["new york", "a city; new, york"]
    result_df = mine_collocations(
        make_documents_df(spark, texts), 5, CollocationConfig(longest=3, min_count=2)
    )
    # The trigram subsumes both bigrams, "new york" at exactly 80%. Its splits score 8 / (6 + 4) and 8 / (5 + 5).
    columns = ["rank", "phrase", "count", "left_count", "right_count", "n", "score"]
    assert collect_sorted_rows(result_df.select(*columns)) == [
        (1, "new york city", 4, 6, 4, 18, 800_000)
    ]


def test_scores_are_exact_beyond_int64_range(spark):
    large_count = 9 * 10**18
    count_rows = [
        ("en", "a b", 2, large_count - 1),
        ("en", "a", 1, large_count),
        ("en", "b", 1, large_count),
    ]
    graph = PhraseGraph(
        spark.createDataFrame([], "lang string, words array<string>, count long"),
        spark.createDataFrame(
            count_rows, "lang string, phrase string, width int, count long"
        ),
        longest=4,
    )
    assert collect_sorted_rows(score_phrases(graph, 80)) == [
        ("en", "a b", large_count - 1, large_count, large_count, 999_999)
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.top_collocations(spark, write_tables(tmp_path)).isEmpty()
