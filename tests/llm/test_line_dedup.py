import random

from airledger.llm import queries
from airledger.llm.line_dedup import (
    deduplicate_lines,
    delete_repeated_runs,
    find_repeated_runs,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    load_sample_texts,
    write_tables,
)


def reference_repeated_lines(texts, min_words):
    """Find, by brute force, every non-blank line in a run of at least `min_words` words that repeats an earlier run."""
    seen, duplicates = set(), set()
    for doc_id, text in enumerate(texts):
        lines = [
            (line_idx, tuple(line.split()))
            for line_idx, line in enumerate(text.split("\n"))
            if line.split()
        ]
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(words for _, words in lines[start:end])
                if sum(map(len, run)) >= min_words and run in seen:
                    duplicates |= {
                        (doc_id, line_idx) for line_idx, _ in lines[start:end]
                    }
                seen.add(run)
    return duplicates


def test_matches_brute_force_when_every_line_is_a_hot_key(spark, everything_is_hot):
    rng = random.Random(0)
    line_pool = ["", "a", "b", " b\r", "c d", "e f g", "h i j k", "l m n o p q r s t"]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(0, 12))) for _ in range(120)
    ]
    actual = {
        (doc_id, line_idx)
        for doc_id, row in collect_by_id(
            find_repeated_runs(make_documents_df(spark, texts), min_words=9)
        ).items()
        for span in row["ranges"]
        for line_idx in range(span["start"], span["end"])
        if texts[doc_id].split("\n")[line_idx].split()
    }
    assert actual == reference_repeated_lines(texts, 9)


def test_removes_duplicate_runs_and_preserves_other_content(spark):
    passage = f"{make_random_text(0, 20)}\n{make_random_text(1, 20)}\n\n{make_random_text(2, 10)}"
    short_line = make_random_text(3, 49)
    long_text = "\n".join(make_random_text(seed, 5) for seed in range(100, 20_100))
    texts = [
        f"{short_line}\nfirst\n{passage}",
        f"intro\n{passage}\noutro\n{short_line}",
        passage,
        long_text,
        f"{long_text}\nend",
    ]
    texts += EDGE_CASE_TEXTS * 2
    docs_df = make_documents_df(spark, texts)
    expected = dict(enumerate(texts)) | {
        1: f"intro\noutro\n{short_line}",
        2: "",
        4: "end",
    }
    all_docs = collect_by_id(deduplicate_lines(docs_df))
    assert {doc_id: row["text"] for doc_id, row in all_docs.items()} == expected
    assert [doc_id for doc_id, row in all_docs.items() if not row["kept"]] == [2]

    deduped_df = delete_repeated_runs(docs_df)
    retained_docs = collect_by_id(deduped_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(retained_docs) == set(
        expected
    ) - {2}
    assert (retained_docs[4]["text"], retained_docs[4]["n_chars"]) == ("end", 3) and [
        retained_docs[4][name] for name in CONFLICTING_COLUMNS
    ] == CONFLICTING_COLUMNS


def test_query_removes_same_lines_as_brute_force(spark, sample_dir, tmp_path):
    texts = [text for _, text in sorted(load_sample_texts(sample_dir).items())]
    duplicates = reference_repeated_lines(texts, 50)
    actual = collect_by_id(queries.without_repeated_lines(spark, sample_dir))
    for doc_id, text in enumerate(texts):
        expected_lines = [
            line
            for line_idx, line in enumerate(text.split("\n"))
            if (doc_id, line_idx) not in duplicates
        ]
        assert list(filter(str.strip, actual[doc_id]["text"].split("\n"))) == list(
            filter(str.strip, expected_lines)
        )
    assert (
        duplicates
        and queries.without_repeated_lines(spark, write_tables(tmp_path)).isEmpty()
    )
