"""Language identification for texts that may contain multiple languages.

Each word's script determines its candidate languages, which are scored using character n-grams. Viterbi decoding then
finds the best label sequence over all words, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    list_array_from_row_indices,
    lengths_to_offsets,
    slice_bounds,
    slice_batches,
    spans,
)
from airledger.llm.documents import select_texts
from airledger.llm.words import NUM_SCRIPT_CODES, Alphabet, Words

UNDETERMINED_LANG = "und"
# Character unigrams, bigrams and trigrams are hashed into separate tables, so the model size per language is fixed.
ORDERS, BUCKET_BITS = 3, 16
NUM_NGRAM_BUCKETS = ORDERS << BUCKET_BITS
SMOOTHING = 0.1
# A language is a candidate for a script if at least this fraction of its training letters is in that script.
MIN_SCRIPT_SHARE = 0.01
# Score assigned to a word for languages that are not candidates for its script.
EXCLUDED_LOG_PROB = -1e6
MAX_LANGUAGES = 256
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of n-gram buckets, and the scripts for which each language is a candidate."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray
    alphabet: Alphabet

    def word_scores(self, words: Words) -> np.ndarray:
        """Return the log-likelihood of each word (rows) in each language (columns)."""
        ngram_buckets = _ngram_buckets(words, self.alphabet)
        word_offsets = lengths_to_offsets(words.lengths)[:-1]
        scores = [
            np.add.reduceat(
                sum(weights.take(buckets) for buckets in ngram_buckets), word_offsets
            )
            for weights in self.weights
        ]
        return np.where(
            self.candidates.T[words.script],
            np.stack(scores, axis=1, dtype=float) / ORDERS,
            EXCLUDED_LOG_PROB,
        )


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of all `text` values with a non-null `lang`.

    Counts are pre-aggregated within each task, so words are never shuffled. If the examples contain no letters, the
    model has no languages. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    alphabet = Alphabet.unicode()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(
            lambda: np.zeros(NUM_NGRAM_BUCKETS + NUM_SCRIPT_CODES, np.int64)
        )
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique().to_pylist():
                words = Words.of(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), alphabet
                )
                counts_by_lang[lang][:NUM_NGRAM_BUCKETS] += np.bincount(
                    np.concatenate(_ngram_buckets(words, alphabet)),
                    minlength=NUM_NGRAM_BUCKETS,
                )
                counts_by_lang[lang][NUM_NGRAM_BUCKETS:] += np.bincount(
                    words.script, words.lengths, NUM_SCRIPT_CODES
                ).astype(np.int64)
                _check_language_count(len(counts_by_lang))
        for lang, counts in counts_by_lang.items():
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(feature_ids)),
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )

    labeled_examples = examples.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    feature_counts = (
        labeled_examples.mapInArrow(count_features, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .sum("n")
    )
    counts_table = (
        feature_counts.toDF("lang", "feature", "n")
        .limit((MAX_LANGUAGES + 1) * (NUM_NGRAM_BUCKETS + NUM_SCRIPT_CODES))
        .toArrow()
    )
    languages = sorted(counts_table["lang"].unique().to_pylist())
    _check_language_count(len(languages))
    counts = np.zeros((len(languages), NUM_NGRAM_BUCKETS + NUM_SCRIPT_CODES))
    lang_indices = pc.index_in(
        counts_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, counts_table["feature"].to_numpy()] = counts_table[
        "n"
    ].to_numpy()

    letter_counts = counts[:, NUM_NGRAM_BUCKETS:].sum(axis=1, keepdims=True)
    weights = np.log(
        (counts[:, :NUM_NGRAM_BUCKETS] + SMOOTHING)
        / (letter_counts + SMOOTHING * (1 << BUCKET_BITS))
    )
    candidates = counts[:, NUM_NGRAM_BUCKETS:] >= MIN_SCRIPT_SHARE * letter_counts
    # If a script has no candidate language, fall back to all languages.
    candidates |= ~candidates.any(axis=0)
    return LanguageModel(languages, weights.astype(np.float32), candidates, alphabet)


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return each document's language `spans` (in code points), primary language `lang_pred`, and `score`.

    The primary language is the one with the most letters, with ties broken by name. The score is its fraction of the
    letters times its probability given the words assigned to it. If a text is null or has no letters, or the model has
    no languages, the result is `und` with a score of 0 and no spans. `switch_penalty` is in log-likelihood units.

    No shuffle is required. Each text is decoded as a single sequence regardless of length, which requires roughly
    50 times its size in task memory.
    """

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Decoding is vectorized across texts, so batch texts of similar length together.
            order = pc.sort_indices(pc.binary_length(batch["text"]))
            sorted_texts = batch["text"].take(order)
            for start, length in slice_bounds(sorted_texts):
                doc_ids = batch["doc_id"].take(order.slice(start, length))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        **_predict_batch(
                            sorted_texts.slice(start, length), model, switch_penalty
                        ),
                    }
                )

    return select_texts(documents).mapInArrow(predict_partition, PREDICTION_SCHEMA)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode a batch of sequences and return, for each row of `scores`, its column index on the best path.

    Rows are reordered by time step, longest sequence first, so that each step is a contiguous slice.
    """
    order = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    row_indices = lengths_to_offsets(lengths)[order][
        spans(np.zeros_like(n_active), n_active)
    ] + np.repeat(np.arange(len(n_active)), n_active)
    best_scores = scores[row_indices]
    step_offsets = lengths_to_offsets(n_active).tolist()
    for prev_start, start, end in zip(
        step_offsets, step_offsets[1:], step_offsets[2:], strict=False
    ):
        prev_scores = best_scores[prev_start : prev_start + end - start]
        best_scores[start:end] += np.maximum(
            prev_scores, prev_scores.max(axis=1, keepdims=True) - switch_penalty
        )

    path = best_scores.argmax(axis=1)
    keeps_label = best_scores >= best_scores.max(axis=1, keepdims=True) - switch_penalty
    for prev_start, start, end in reversed(
        list(zip(step_offsets, step_offsets[1:], step_offsets[2:], strict=False))
    ):
        prev_rows = np.arange(prev_start, prev_start + end - start)
        np.copyto(
            path[prev_start : prev_start + end - start],
            path[start:end],
            where=keeps_label[prev_rows, path[start:end]],
        )
    labels = np.empty_like(path)
    labels[row_indices] = path
    return labels


def _predict_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> dict[str, pa.Array]:
    n_texts = len(texts)
    n_languages = len(model.languages)
    lang_names = pa.array([*model.languages, UNDETERMINED_LANG], pa.string())
    words = Words.of(texts, model.alphabet)
    primary_lang = np.full(n_texts, n_languages)
    confidence = np.zeros(n_texts)
    labels = span_starts = np.empty(0, np.int64)
    if n_languages and len(words.starts):
        scores = model.word_scores(words)
        labels = viterbi_decode(
            scores, np.bincount(words.owner, minlength=n_texts), switch_penalty
        )
        text_lang_keys = words.owner * n_languages + labels
        letter_counts = np.bincount(
            text_lang_keys, words.lengths, n_texts * n_languages
        ).reshape(n_texts, n_languages)
        has_words = letter_counts.any(axis=1)
        primary_lang[has_words] = letter_counts.argmax(axis=1)[has_words]
        is_primary = labels == primary_lang[words.owner]
        log_likelihoods = np.stack(
            [
                np.bincount(words.owner, lang_scores * is_primary, n_texts)
                for lang_scores in scores.T
            ],
            axis=1,
        )
        probability = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
        confidence = (
            probability
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1)
        )
        span_starts = np.flatnonzero(np.diff(text_lang_keys, prepend=-1))
    lang_spans = pa.StructArray.from_arrays(
        [*words.extents(span_starts), lang_names.take(labels[span_starts])],
        ["start", "end", "lang"],
    )
    return {
        "lang_pred": lang_names.take(primary_lang),
        "score": confidence,
        "spans": list_array_from_row_indices(
            words.owner[span_starts], n_texts, lang_spans
        ),
    }


def _ngram_buckets(words: Words, alphabet: Alphabet) -> list[np.ndarray]:
    """Return the hash buckets of the unigram, forward bigram and centered trigram at each character of each word."""
    code_points = words.points * (alphabet.script[words.points] > 0)
    positions = spans(words.starts, words.lengths)
    hashes = np.zeros(len(positions), np.uint32)
    buckets = []
    for order, offset in enumerate((0, 1, -1)):
        hashes = (hashes + code_points[positions + offset] + np.uint32(1)) * np.uint32(
            0x9E3779B1
        )
        buckets.append(
            (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)
            + (order << BUCKET_BITS)
        )
    return buckets


def _check_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
