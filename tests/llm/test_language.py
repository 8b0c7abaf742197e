from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import queries
from airledger.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
)

ALPHABETS = {"aa": "abcdefg", "bb": "rstuvwx", "el": "αβγδεζη"}


def path_score(scores, path, penalty):
    return scores[np.arange(len(path)), list(path)].sum() - penalty * np.count_nonzero(
        np.diff(path)
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4).filter(any),
    st.integers(0, 4),
    st.integers(0, 999),
)
def test_viterbi_decode_matches_brute_force(lengths, penalty, seed):
    scores = (
        np.random.default_rng(seed).integers(-5, 5, (sum(lengths), 3)).astype(float)
    )
    labels = viterbi_decode(scores, np.array(lengths), penalty)
    offsets = np.cumsum(lengths)[:-1]
    for doc_scores, path in zip(
        np.split(scores, offsets), np.split(labels, offsets), strict=True
    ):
        best_score = max(
            path_score(doc_scores, candidate, penalty)
            for candidate in product(range(3), repeat=len(doc_scores))
        )
        assert path_score(doc_scores, path, penalty) == best_score


def test_identifies_language_spans_across_scripts_and_edge_cases(spark):
    train_texts = [
        make_random_text(seed, 500, alphabet)
        for seed, alphabet in enumerate(ALPHABETS.values())
    ]
    model = train_language_model(
        make_documents_df(
            spark, [*train_texts, "unlabelled", None], [*ALPHABETS, None, "aa"]
        )
    )
    assert model.languages == list(ALPHABETS)

    aa_text = make_random_text(5, 30, ALPHABETS["aa"]).upper()
    bb_text = make_random_text(6, 10, ALPHABETS["bb"])
    texts = [
        f"1. {aa_text}. {bb_text}!",
        f"{aa_text} rag {aa_text}",
        "ωψ",
        make_random_text(7, 300_000, ALPHABETS["bb"]),
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert [
        (span["lang"], texts[0][span["start"] : span["end"]])
        for span in predictions[0]["spans"]
    ] == [
        ("aa", aa_text),
        ("bb", bb_text),
    ]
    assert predictions[0]["lang_pred"] == "aa" and 0.6 < predictions[0]["score"] < 0.9
    assert (
        len(predictions[1]["spans"]) == 1
    ), "one doubtful word is not worth two switches"
    assert (
        predictions[2]["lang_pred"] == "el"
    ), "unseen letters, but only one language has their script"
    assert predictions[3]["spans"] == [{"start": 0, "end": len(texts[3]), "lang": "bb"}]
    for doc_id, text in enumerate(texts):
        assert (predictions[doc_id]["lang_pred"] == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= predictions[doc_id]["score"] <= 1


def reference_char_ngrams(word: str) -> list[str]:
    padded = f" {word} "
    return [
        ngram
        for i in range(len(word))
        for ngram in (word[i], padded[i + 1 : i + 3], padded[i : i + 3])
    ]


def test_spans_match_brute_force_labeling_with_reference_ngram_counts(spark):
    train_texts = [
        make_random_text(0, 300, "aaabbc"),
        make_random_text(1, 300, "abbccc"),
    ]
    texts = [make_random_text(seed, 7, "abc") for seed in range(2, 60)]
    model = train_language_model(make_documents_df(spark, train_texts, ["aa", "cc"]))
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, texts), model, switch_penalty=1.5)
    )
    counts_by_lang = [
        Counter(ngram for word in text.split() for ngram in reference_char_ngrams(word))
        for text in train_texts
    ]

    def score_word(word: str, counts: Counter) -> float:
        return (
            sum(
                np.log((counts[ngram] + 0.1) / (counts.total() / 3 + 0.1 * 2**16))
                for ngram in reference_char_ngrams(word)
            )
            / 3
        )

    for doc_id, text in enumerate(texts):
        scores = np.array(
            [
                [score_word(word, counts) for counts in counts_by_lang]
                for word in text.split()
            ]
        )
        best_path = max(
            product(range(2), repeat=7), key=lambda path: path_score(scores, path, 1.5)
        )
        spans = predictions[doc_id]["spans"]
        labels = [
            span["lang"]
            for span in spans
            for _ in text[span["start"] : span["end"]].split()
        ]
        assert labels == [model.languages[lang_idx] for lang_idx in best_path]
    assert any(len(row["spans"]) > 1 for row in predictions.values())


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, ["words"]), model).first()[
        1:
    ] == ("und", 0.0, [])
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    predictions = collect_by_id(queries.document_languages(spark, sample_dir))
    ground_truth = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "lang"]
    ).to_pylist()
    is_correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in ground_truth
        if predictions[row["doc_id"]]["held_out"]
    ]
    print("language accuracy", np.mean(is_correct))
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.97
