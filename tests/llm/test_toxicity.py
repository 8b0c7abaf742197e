import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airledger.llm import noisy_or, queries
from airledger.llm.toxicity import (
    Sentences,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from airledger.llm.words import Alphabet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    load_sample_texts,
    table,
)

# Made-up insults.
INSULTS = ["zorg", "wuzzy", "quux"]


def make_paragraph(seed: int, insult: str = "") -> str:
    sentences = [make_random_text(10 * seed + i, 8, "abc") for i in range(5)]
    sentences[seed % 5] += f" {insult}"
    return ". ".join(sentences) + "."


def test_model_trained_on_document_labels_locates_toxic_sentences(spark):
    texts = [
        make_paragraph(seed, INSULTS[seed % 3] if seed < 30 else "")
        for seed in range(200)
    ]
    labels = [(seed, None, int(seed < 30)) for seed in range(200)]
    # Many duplicates of one toxic text must not cause its benign word to be learned as toxic.
    texts += ["Ordinary zorg."] * 100 + [None]
    labels += [(doc_id, None, 1) for doc_id in range(200, 300)] + [
        (300, None, None),
        (999, None, 1),
    ]
    model = train_toxicity_model(
        make_documents_df(spark, texts), table(spark, "labels", labels)
    )

    long_clean_text = ". ".join(make_paragraph(seed) for seed in range(1000, 6000))
    test_texts = [
        "Abc cab. You İ ZORG, you!\nBca",
        f"{long_clean_text} quux",
        long_clean_text,
        "Ordinary abc.",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(spark, test_texts)
    rows_by_id = collect_by_id(score_toxicity(docs, model))
    assert [rows_by_id[doc_id]["predicted"] for doc_id in range(len(test_texts))] == [
        1,
        1,
    ] + [0] * (len(test_texts) - 2)
    assert [
        test_texts[0][span["start"] : span["end"]]
        for span in rows_by_id[0]["sentences"]
    ] == ["You İ ZORG, you"]
    assert all(0 <= row["score"] <= 1 for row in rows_by_id.values())
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and sorted(
        collect_by_id(filtered_df.select("doc_id"))
    ) == list(range(2, len(test_texts)))


def test_scores_are_zero_without_training_labels(spark):
    docs = make_documents_df(spark, ["zorg", None])
    model = train_toxicity_model(docs, table(spark, "labels", []))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.0, 0.0]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_scores_match_reference_noisy_or(spark):
    alphabet = Alphabet.unicode()
    word_weights = {"abc": 4.0, "cab": 6.5, "aaaa": 1.0}
    stem_weights = {"aaaa": 2.0, "abcab": 5.0}
    term_hashes = [
        Sentences.of(pa.array([text]), alphabet).features
        for text in (*word_weights, *stem_weights)
    ]
    features = [hashes[0] for hashes in term_hashes[: len(word_weights)]] + [
        hashes[-1] for hashes in term_hashes[len(word_weights) :]
    ]
    model = ToxicityModel(
        np.array(features),
        np.array([*word_weights.values(), *stem_weights.values()]),
        0.02,
        alphabet,
    )
    texts = [make_paragraph(seed).title() for seed in range(100)]
    rows_by_id = collect_by_id(score_toxicity(make_documents_df(spark, texts), model))
    for doc_id, text in enumerate(texts):
        non_toxic_prob = math.exp(-0.02)
        for sentence_words in map(str.split, text.lower().split(".")):
            total_weight = sum(
                weight
                for word, weight in word_weights.items()
                if word in sentence_words
            )
            total_weight += sum(
                weight
                for stem, weight in stem_weights.items()
                if any(word.startswith(stem) for word in sentence_words)
            )
            non_toxic_prob *= (1 + math.exp(noisy_or.BIAS)) / (
                1 + math.exp(noisy_or.BIAS + total_weight)
            )
        assert rows_by_id[doc_id]["score"] == pytest.approx(1 - non_toxic_prob)
    assert {row["predicted"] for row in rows_by_id.values()} == {0, 1}


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = noisy_or.Bags(
        rng.integers(0, 40, 120), rng.integers(0, 6, 120), rng.integers(0, 15, 40), 18
    )
    objective_args = (bags, rng.random(18) < 0.4, rng.random(6))
    params = np.append(rng.uniform(0, 4, 6), -2.0)
    steps = 1e-6 * np.eye(len(params))
    loss_plus, loss_minus = (
        [noisy_or.objective(*objective_args, point)[0] for point in points]
        for points in (params + steps, params - steps)
    )
    assert noisy_or.objective(*objective_args, params)[1] == pytest.approx(
        np.subtract(loss_plus, loss_minus) / 2e-6, rel=1e-5
    )


def f1(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    return 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())


@pytest.mark.parametrize(("scale", "least_recall"), [("sf0.01", 0.75), ("sf0.1", 0.92)])
def test_held_out_metrics_meet_thresholds_and_blocklist_baseline(
    spark, sample_dir, scale, least_recall
):
    data_dir = str(Path(sample_dir).with_name(scale))
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, data_dir))
    texts = load_sample_texts(data_dir)
    doc_freq = Counter()
    toxic_doc_freq = Counter()
    held_out_examples = []
    for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist():
        words = set(re.findall(r"\w+", texts[row["doc_id"]].lower()))
        if rows_by_id[row["doc_id"]]["held_out"]:
            held_out_examples.append(
                (row["toxic"], rows_by_id[row["doc_id"]]["predicted"], words)
            )
        else:
            doc_freq.update(words)
            toxic_doc_freq.update(words if row["toxic"] else ())
    blocklist = {
        word
        for word, count in toxic_doc_freq.items()
        if count >= max(5, 0.8 * doc_freq[word])
    }
    y_true, y_pred, y_baseline = np.array(
        [(*labels, bool(words & blocklist)) for *labels, words in held_out_examples]
    ).T
    assert (y_true == y_pred).mean() >= 0.93 and y_pred[
        y_true == 1
    ].mean() >= least_recall
    assert f1(y_true, y_pred) >= f1(y_true, y_baseline)
