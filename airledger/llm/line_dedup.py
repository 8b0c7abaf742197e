"""Deduplicate repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a minimal run of lines with enough words, and its fingerprint is its minimum line hash. Two copies of a
long enough run therefore share a fingerprint at the same line. Only positions with a duplicate fingerprint are
extended, backwards and forwards, to the windows that selected it. Extensions are matched by hash rather than pairwise,
so a line shared by a third of the corpus costs no more than any other and causes no missed matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    list_array_from_row_indices,
    splitmix64,
    lengths_to_offsets,
    slice_batches,
)
from airledger.llm.documents import (
    TEXT_KEY,
    edit_texts,
    select_versioned_texts,
    merge_ranges,
    exclude_ranges,
    rewrite,
    select_texts,
)
from airledger.operators.skew import broadcast_if_small, salted_join
from airledger.scratch import (
    materialize,
    materialize_with_count,
    materialize_and_clean_up,
)

MIN_WORDS = 50
FINGERPRINT_SCHEMA = "fingerprint long, doc_id long, version long, extensions array<struct<digest: long, start: int, end: int>>"


def find_repeated_runs(
    documents_df: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the documents that repeat earlier text, with the duplicate line `ranges` (zero-based, end exclusive).

    A line is in a range if and only if it is part of a run of at least `min_words` words that also starts earlier,
    either in a document with a smaller id or in the same document. The first occurrence of every line is thus kept.
    Lines are split on LF and compared word by word, ignoring differences in ASCII whitespace. Blank lines are skipped
    when matching but included in any run that surrounds them. Null texts, texts with too few words and rows with a
    null id never match. Identical rows count as one document; different texts with the same id count as separate
    documents, ordered by hash. Texts are never truncated, so a task needs memory for about ten times a text's size.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_winnow(batch, min_words) for batch in slice_batches(batches))

    def find_duplicate_ranges() -> DataFrame:
        fingerprints_df = materialize(
            select_versioned_texts(documents_df).mapInArrow(
                fingerprint_batches, FINGERPRINT_SCHEMA
            )
        )
        duplicate_keys_df = (
            fingerprints_df.groupBy("fingerprint")
            .count()
            .where("count > 1")
            .select("fingerprint")
        )
        matched_df = salted_join(fingerprints_df, duplicate_keys_df, ["fingerprint"])
        windows_df = materialize(matched_df.select(*TEXT_KEY, F.inline("extensions")))
        position = F.struct(*TEXT_KEY, "start")
        first_seen_df = (
            windows_df.groupBy("digest")
            .agg(F.min(position).alias("first"), F.count("*").alias("n"))
            .where("n > 1")
        )
        duplicates_df = salted_join(windows_df, first_seen_df, ["digest"]).where(
            position > F.col("first")
        )
        return merge_ranges(duplicates_df)

    return materialize_and_clean_up(documents_df.sparkSession, find_duplicate_ranges)


def deduplicate_lines(documents_df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each document's `text` without repeated runs, its `deleted` line ranges and a `kept` flag.

    A document is kept unless the deletion leaves only whitespace. A null text stays null.
    """
    edited_df = edit_texts(
        select_texts(documents_df),
        find_repeated_runs(documents_df, min_words),
        _delete_line_ranges,
    )
    return edited_df.select("doc_id", "text", F.col("ranges").alias("deleted"), "kept")


def delete_repeated_runs(
    documents_df: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove repeated runs, drop documents that contain nothing else, and update `n_chars` to match the new text."""
    return rewrite(
        documents_df, find_repeated_runs(documents_df, min_words), _delete_line_ranges
    )


def find_original_texts(documents_df: DataFrame, originals_df: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` of the originals that appear in `documents_df` with some of their lines removed."""
    after_df = select_texts(documents_df).toDF("doc_id", "rest")
    before_df = select_texts(originals_df)
    size_dfs = [
        df.select("doc_id", F.octet_length(df[1]).alias(df.columns[1]))
        for df in (after_df, before_df)
    ]
    shortened_df = (
        size_dfs[0]
        .distinct()
        .join(size_dfs[1].distinct(), "doc_id")
        .where("rest < text")
        .select("doc_id")
    )
    ids_df = broadcast_if_small(materialize_with_count(shortened_df))
    joined_df = after_df.join(ids_df, "doc_id", "left_semi").join(
        before_df.join(ids_df, "doc_id", "left_semi"), "doc_id"
    )
    added_lines = F.array_except(F.split("rest", "\n"), F.split("text", "\n"))
    return materialize(
        joined_df.where(F.col("rest").rlike(r"\S") & (F.size(added_lines) == 0)).drop(
            "rest"
        )
    )


def _delete_line_ranges(text: Column, ranges: Column) -> Column:
    return F.array_join(exclude_ranges(F.split(text, "\n"), ranges), "\n")


def _hash_lines(texts: pa.Array) -> list[np.ndarray]:
    """Return the row index, line number, word count and hash of each non-blank line."""
    lines = [
        (
            row_index,
            line_number,
            len(words),
            xxhash.xxh3_64_intdigest(b" ".join(words)) >> 1,
        )
        for row_index, text in enumerate(
            texts.cast(pa.binary()).fill_null(b"").to_pylist()
        )
        for line_number, words in enumerate(map(bytes.split, text.split(b"\n")))
        if words
    ]
    return list(np.array(lines, np.int64).reshape(-1, 4).T)


def _winnow(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return one row per line that has the minimum hash in some window, with those windows as its `extensions`."""
    row_indices, line_numbers, n_words, hashes = _hash_lines(batch["text"])
    line_indices = np.arange(len(row_indices))
    word_offsets = lengths_to_offsets(n_words)
    # Together, the minimal windows starting at each line and those ending at each line cover every long enough run.
    first = np.concatenate(
        [
            line_indices,
            np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1,
        ]
    )
    last = np.concatenate(
        [np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1, line_indices]
    )
    in_bounds = (first >= 0) & (last < len(line_indices))
    first, last = np.divmod(
        np.unique(first[in_bounds] * len(line_indices) + last[in_bounds]),
        max(len(line_indices), 1),
    )
    first, last = (
        bound[row_indices[first] == row_indices[last]] for bound in (first, last)
    )

    window_anchors = first.copy()
    digests = np.zeros(len(first), np.uint64)
    for shift in range((last - first).max(initial=-1) + 1):
        active = np.flatnonzero(first + shift <= last)
        current = first[active] + shift
        digests[active] = splitmix64(digests[active] ^ hashes[current].view(np.uint64))
        window_anchors[active] = np.where(
            hashes[current] <= hashes[window_anchors[active]],
            current,
            window_anchors[active],
        )

    order = np.argsort(window_anchors, kind="stable")
    anchors, anchor_indices = np.unique(window_anchors[order], return_inverse=True)
    fields = [
        digests.view(np.int64),
        line_numbers[first].astype(np.int32),
        (line_numbers[last] + 1).astype(np.int32),
    ]
    extensions = pa.StructArray.from_arrays(
        [field[order] for field in fields], ["digest", "start", "end"]
    )
    return pa.record_batch(
        {
            "fingerprint": hashes[anchors],
            **{name: batch[name].take(row_indices[anchors]) for name in TEXT_KEY},
            "extensions": list_array_from_row_indices(
                anchor_indices, len(anchors), extensions
            ),
        }
    )
