"""Toxicity classification by multiple-instance learning: labels are per document, but toxicity is per sentence.

A sentence's features are its hashed words and word prefixes, so inflections of an insult share features. A document is
toxic if any of its sentences is. Fitting this `noisy_or` model to document labels learns the feature weights, which in
turn identify the toxic sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airledger.llm import noisy_or
from airledger.llm.arrays import (
    list_array_from_row_indices,
    splitmix64,
    hash_runs,
    slice_bounds,
    slice_batches,
    spans,
)
from airledger.llm.documents import select_texts
from airledger.llm.noisy_or import Bags
from airledger.llm.words import Alphabet, Words
from airledger.scratch import materialize, scratch_scope

THRESHOLD = 0.3
SENTENCE_ENDS = [ord(char) for char in ".!?\n。！？।"]
STEM_LENGTHS = range(4, 9)
# Count-based feature selection before fitting: the minimum log-likelihood gain of a feature, and the minimum
# fraction of the documents containing it that it must explain.
LEAST_EVIDENCE, LEAST_EFFECT = 3.5, 0.2
# Candidate features are stored in a fixed-size Bloom filter of this many 64-bit words.
FILTER_WORDS = 1 << 19
# Toxic documents share rare words by chance, so the prior odds against a feature are the feature count to this power.
PRIOR_PENALTY = 1.5
EXAMPLE_SCHEMA = (
    "doc_id long, toxic int, hits array<struct<sentence: long, feature: long>>"
)
SCORE_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


class Sentences(NamedTuple):
    """A text batch's `words`, each word's `sentence` and `form` index, and the forms' `features`, sorted by form."""

    words: Words
    sentence: np.ndarray
    form: np.ndarray
    features: np.ndarray
    feature_form: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: Alphabet) -> "Sentences":
        words = Words.of(texts, alphabet)
        boundaries = np.flatnonzero(np.isin(words.points, SENTENCE_ENDS))
        sentence_idx = (
            np.cumsum(
                np.diff(np.searchsorted(boundaries, words.starts), prepend=-1) > 0
            )
            - 1
        )
        word_hashes = pa.array(
            hash_runs(words.points, words.starts, words.lengths)
        ).dictionary_encode()
        form_idx = word_hashes.indices.to_numpy().astype(np.int64)
        form_to_word = np.empty(len(word_hashes.dictionary), np.int64)
        form_to_word[form_idx] = np.arange(len(form_idx))

        columns = [word_hashes.dictionary.to_numpy()]
        prefix_hash = np.zeros(len(form_to_word), np.uint64)
        for length in range(1, STEM_LENGTHS.stop):
            prefix_hash = splitmix64(
                prefix_hash
                ^ words.points.take(
                    words.starts[form_to_word] + length - 1, mode="clip"
                )
            )
            columns += [prefix_hash] * (length in STEM_LENGTHS)
        is_valid = words.lengths[form_to_word, None] >= [0, *STEM_LENGTHS]
        return cls(
            words,
            sentence_idx,
            form_idx,
            np.stack(columns, axis=1)[is_valid].view(np.int64),
            np.nonzero(is_valid)[0],
        )

    @property
    def first_words(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.sentence, prepend=-1))

    @property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each sentence."""
        return self.words.owner[self.first_words]

    def hits(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, `vocabulary` index) pairs for the features found in each sentence."""
        feature_idx = (
            pc.index_in(self.features, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        forms = self.feature_form[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        counts = np.bincount(forms, minlength=self.form.max(initial=0) + 1)
        word_features = feature_idx[
            spans((np.cumsum(counts) - counts)[self.form], counts[self.form])
        ]
        stride = feature_idx.max(initial=0) + 1
        pair_keys = np.sort(
            np.repeat(self.sentence, counts[self.form]) * stride + word_features
        )
        return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], stride)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed `features` and their positive `weights`. `leak` is the baseline hazard of a document with none of them."""

    features: np.ndarray
    weights: np.ndarray
    leak: float
    alphabet: Alphabet

    def score(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return each text's score and its sentences that score at least `threshold`."""
        sentences = Sentences.of(texts, self.alphabet)
        sentence_idx, feature_idx = sentences.hits(self.features)
        matched_sentences, instance_idx = np.unique(sentence_idx, return_inverse=True)
        bags = Bags(
            instance_idx, feature_idx, sentences.owner[matched_sentences], len(texts)
        )
        sentence_scores, doc_scores = (
            -np.expm1(-hazard)
            for hazard in bags.hazards(bags.logits(self.weights), self.leak)
        )

        is_toxic = sentence_scores >= threshold
        starts, ends = (
            offsets[matched_sentences[is_toxic]]
            for offsets in sentences.words.extents(sentences.first_words)
        )
        toxic_spans = pa.StructArray.from_arrays(
            [starts, ends, sentence_scores[is_toxic]], ["start", "end", "score"]
        )
        spans_per_text = list_array_from_row_indices(
            bags.owner[is_toxic], len(texts), toxic_spans
        )
        return pa.StructArray.from_arrays(
            [doc_scores, spans_per_text], ["score", "sentences"]
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 200_000,
    max_hits: int = 2_000_000,
) -> ToxicityModel:
    """Fit the model to `labels` (`doc_id`, `toxic`), ignoring labels other than 0 or 1.

    Training uses at most `max_documents` labelled documents, sampled by a hash of `doc_id`. Texts are deduplicated and
    count as toxic if any duplicate is labelled toxic. Spark counts all features and finds the sentences that contain
    candidate features. The weights are fitted on a subsample of whole documents with about `max_hits` candidate feature
    occurrences in total. The vocabulary size is unbounded. Without labels every score is 0.
    """
    model = ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0, Alphabet.unicode())
    with scratch_scope(documents.sparkSession):
        sample = _sample_labelled_documents(
            select_texts(documents), labels, max_documents
        )
        n_documents, n_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
        if not n_documents:
            return model
        examples = select_texts(documents).join(F.broadcast(sample), "doc_id")
        bloom_filter, n_features = _build_feature_filter(
            examples, model.alphabet, (n_toxic + 0.5) / (n_documents + 1)
        )
        features, bags, is_toxic = _training_bags(
            examples, model.alphabet, bloom_filter, max_hits
        )
    weights, leak = noisy_or.fit(
        bags, is_toxic, len(features), price=PRIOR_PENALTY * np.log(n_features + 1)
    )
    return replace(
        model, features=features[weights > 0], weights=weights[weights > 0], leak=leak
    )


def predict_toxicity(
    text: Column, model: ToxicityModel, threshold: float = THRESHOLD
) -> Column:
    """Return a struct of the text's `score` and the `sentences` scoring at least `threshold`, with code point offsets.

    A null or empty text gets the same score as any text with no known features. Texts are never truncated, and need
    about 40 times their size in task memory. Non-toxic sentences do not raise the score. No shuffle is required.
    """

    @F.arrow_udf(SCORE_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.score(texts.slice(*bounds), threshold)
                for bounds in slice_bounds(texts)
            ]
        )

    # Nondeterministic so that the optimiser does not evaluate the UDF twice, for a filter and for the projection.
    return score_texts.asNondeterministic()(text.cast("string"))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's `score`, `predicted` label (1 if at least `threshold`) and toxic `sentences`."""
    scored = documents.select(
        "doc_id", predict_toxicity(F.col("text"), model, threshold).alias("found")
    )
    predicted = (F.col("found.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "found.score", predicted, "found.sentences")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, unchanged."""
    return documents.where(
        predict_toxicity(F.col("text"), model, threshold)["score"] < threshold
    )


def _is_sampled(fraction: float, seed: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) < fraction * (
        1 << 40
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return `doc_id` and `toxic` for at most `max_documents` labelled documents, deduplicated by text."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    sampled = (
        valid_labels.where(
            _is_sampled(max_documents / max(valid_labels.count(), 1), "sample")
        )
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    by_text_hash = documents.join(F.broadcast(sampled), "doc_id").groupBy(
        F.xxhash64("text")
    )
    deduplicated = by_text_hash.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return materialize(deduplicated.select("doc_id", "toxic"))


def _feature_counts(batch: pa.RecordBatch, alphabet: Alphabet) -> pa.RecordBatch:
    """Count the sentences containing each `feature`, capped per document: overall (`n`) and in `toxic` documents."""
    sentences = Sentences.of(batch["text"], alphabet)
    vocabulary = pc.unique(sentences.features).to_numpy()
    sentence_idx, feature_idx = sentences.hits(vocabulary)
    pair_keys, counts = np.unique(
        feature_idx * len(batch) + sentences.owner[sentence_idx], return_counts=True
    )
    (feature_idx, doc_idx), capped_counts = np.divmod(
        pair_keys, len(batch)
    ), np.minimum(counts, noisy_or.MAX_REPEATS)
    n, n_toxic = (
        np.bincount(feature_idx, capped_counts * mask, len(vocabulary))
        for mask in (1, batch["toxic"].to_numpy()[doc_idx])
    )
    return pa.record_batch(
        {
            "feature": vocabulary,
            "n": n.astype(np.int64),
            "toxic": n_toxic.astype(np.int64),
        }
    )


def _build_feature_filter(
    examples: DataFrame, alphabet: Alphabet, base_rate: float
) -> tuple[np.ndarray, int]:
    """Return a Bloom filter of the features whose toxic rate is well above `base_rate`, and the total feature count."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_feature_counts(batch, alphabet) for batch in slice_batches(batches))

    counts = examples.mapInArrow(
        count_features, "feature long, n long, toxic long"
    ).groupBy("feature")
    n = F.sum("n")
    n_toxic = F.sum("toxic")
    observation = Observation()
    toxic_rate = (n_toxic + base_rate) / (n + 1)
    log_likelihood_gain = n_toxic * F.log(toxic_rate / base_rate) + (
        n - n_toxic
    ) * F.log((1 - toxic_rate) / (1 - base_rate))
    flagged = counts.agg(
        (
            (log_likelihood_gain >= LEAST_EVIDENCE)
            & (toxic_rate - base_rate >= LEAST_EFFECT * (1 - base_rate))
        ).alias("promising")
    )
    candidates = materialize(
        flagged.observe(observation, F.count(F.lit(1)).alias("features")).where(
            "promising"
        )
    )

    bitmask = F.expr(
        "bit_or(shiftleft(1L, int(feature >> 32) & 63) | shiftleft(1L, int(feature >> 40) & 63))"
    )
    bucket_masks = (
        candidates.groupBy(F.pmod("feature", F.lit(FILTER_WORDS)))
        .agg(bitmask)
        .toArrow()
    )
    bloom_filter = np.zeros(FILTER_WORDS, np.int64)
    bloom_filter[bucket_masks[0].to_numpy()] = bucket_masks[1].to_numpy()
    return bloom_filter, observation.get["features"] if len(bucket_masks) else 0


def _filter_contains(bloom_filter: np.ndarray, features: np.ndarray) -> np.ndarray:
    bitmask = 1 << (features >> 32 & 63) | 1 << (features >> 40 & 63)
    return bloom_filter[features % len(bloom_filter)] & bitmask == bitmask


def _training_bags(
    examples: DataFrame, alphabet: Alphabet, bloom_filter: np.ndarray, max_hits: int
) -> tuple[np.ndarray, Bags, np.ndarray]:
    """Return the candidate features, bags and labels, downsampling whole documents if the hits exceed `max_hits`."""

    def extract_partition_hits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.select(["doc_id", "toxic"]).append_column(
                "hits", _extract_hits(batch["text"], alphabet, bloom_filter)
            )

    doc_hits = materialize(examples.mapInArrow(extract_partition_hits, EXAMPLE_SCHEMA))
    total_hits = doc_hits.agg(F.sum(F.size("hits"))).first()[0]
    return _examples_to_bags(
        doc_hits.where(_is_sampled(max_hits / max(total_hits, 1), "fit"))
        .toArrow()
        .sort_by("doc_id")
    )


def _extract_hits(
    texts: pa.Array, alphabet: Alphabet, bloom_filter: np.ndarray
) -> pa.Array:
    sentences = Sentences.of(texts, alphabet)
    candidates = np.unique(
        sentences.features[_filter_contains(bloom_filter, sentences.features)]
    )
    sentence_idx, feature_idx = sentences.hits(candidates)
    hits = pa.StructArray.from_arrays(
        [sentence_idx, candidates[feature_idx]], ["sentence", "feature"]
    )
    return list_array_from_row_indices(sentences.owner[sentence_idx], len(texts), hits)


def _examples_to_bags(examples: pa.Table) -> tuple[np.ndarray, Bags, np.ndarray]:
    hit_lists = examples["hits"].combine_chunks()
    doc_idx, (sentence_idx, hashes) = hit_lists.value_parent_indices().to_numpy(), map(
        np.asarray, hit_lists.flatten().flatten()
    )
    is_new_sentence = (np.diff(doc_idx, prepend=-1) != 0) | (
        np.diff(sentence_idx, prepend=-1) != 0
    )
    features, feature_idx = np.unique(hashes, return_inverse=True)
    return (
        features,
        Bags(
            np.cumsum(is_new_sentence) - 1,
            feature_idx,
            doc_idx[is_new_sentence],
            len(hit_lists),
        ),
        examples["toxic"].to_numpy() == 1,
    )
