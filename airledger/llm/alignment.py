"""Align two tokenizers over a corpus, for model distillation or for transferring embeddings to another vocabulary.

Tokenizer A is byte-level BPE and B is SentencePiece. Their shared token boundaries split a text into *groups*, and
every A token is *linked* to every B token in its group. The document frequency of each linked id pair then shows
which B ids correspond to each A id.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    flatten_lists,
    list_array_from_row_indices,
    lengths_to_offsets,
    spans,
)
from airledger.llm.chunk_table import segment_distinct_chunks
from airledger.llm.documents import quoted
from airledger.llm.token_spans import ByteLevelSpans, SentencePieceSpans, TokenBatch
from airledger.scratch import (
    materialize,
    materialize_with_count,
    materialize_and_clean_up,
)

ALIGNMENT_SCHEMA = pa.schema(
    {
        name: pa.list_(pa.int32())
        for name in ("a_ids", "b_ids", "a_sizes", "b_sizes", "byte_sizes")
    }
)
LINKS_TYPE = pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32(), "n": pa.int64()}))
LINK_SUMMARY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("n_a", "n_b", "n_groups"), pa.int64()),
        "listing": pa.string(),
        "links": LINKS_TYPE,
    }
)
# Broadcast the counts of at most this many of the most frequent pairs. The remaining pairs use a shuffle join.
BROADCAST_PAIRS = 1_000_000
# The chunk table packs each token as its id followed by two flag bits: OF_B marks a token from B, and CLOSES marks
# a tokenizer's last token in the group.
OF_B, CLOSES, FLAG_BITS = 2, 1, 2
LOSSY_SENTINEL = -1

ArrowColumns = dict[str, pa.Array]


def align_tokens(
    documents: DataFrame, a: ByteLevelSpans, b: SentencePieceSpans
) -> DataFrame:
    """Return each document's `a_ids` and `b_ids`, with group sizes in `a_sizes`, `b_sizes` and `byte_sizes`.

    B prepends a space to the text, so A's input gets one too; it counts towards the first group. No special tokens are
    added, and their strings are treated as plain text. All five arrays are empty if the text is null or empty, or does
    not round-trip byte for byte through both tokenizers (for example, if it contains U+2581). Rows are aligned
    independently, regardless of `doc_id`. There is no length limit, but a task needs about 50 times the text's size
    in memory.
    """
    return _align(documents, a, b, lambda aligned: aligned, ALIGNMENT_SCHEMA)


def link_tokens(
    documents: DataFrame, a: ByteLevelSpans, b: SentencePieceSpans
) -> DataFrame:
    """Summarise each `align_tokens` row as `n_a`, `n_b`, `n_groups`, a `listing` like `1,2|3;4|5,6`, and `links`.

    `links` contains each distinct linked id pair (`a`, `b`) with its occurrence count `n`. Counts are computed by
    multiplication rather than enumeration, so the cost of a long group, such as a run of two letters, stays linear.
    """

    def summarise_links(aligned: ArrowColumns) -> ArrowColumns:
        (n_a, a_ids), (n_b, b_ids), (n_groups, a_sizes), (_, b_sizes), _ = (
            flatten_lists(aligned[name]) for name in ALIGNMENT_SCHEMA.names
        )
        groups = n_groups, a_ids, a_sizes, b_ids, b_sizes
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "listing": _format_listings(*groups),
            "links": _count_links(*groups),
        }

    return _align(documents, a, b, summarise_links, LINK_SUMMARY_SCHEMA)


def count_token_pairs(linked: DataFrame) -> DataFrame:
    """Count the documents linking each id pair (`a`, `b`) as `n_documents`. `is_best` flags the top pairs per `a`, with ties.

    Each row counts as one document. Tasks aggregate map-side first, and each window partition is bounded by the size
    of B's vocabulary.
    """
    counts = (
        linked.select(F.inline("links"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_documents"))
    )
    return counts.withColumn(
        "is_best",
        F.col("n_documents") == F.max("n_documents").over(Window.partitionBy("a")),
    )


def score_links(linked: DataFrame) -> DataFrame:
    """Replace `links` with the per-row metrics `n_links`, `n_best` and `count_sum`.

    `n_links` counts all links, `n_best` counts those whose pair `is_best`, and `count_sum` sums the `n_documents` of
    each link's pair. All three are 0 for a row without links. Other columns are preserved.
    """
    metrics = {
        "n_links": F.lit(1),
        "n_best": F.col("is_best").cast("int"),
        "count_sum": F.col("n_documents"),
    }
    passthrough = F.struct(*map(quoted, linked.drop("links", *metrics).columns)).alias(
        "row"
    )

    def compute_scores() -> DataFrame:
        # Row ids distinguish duplicate rows. They are non-deterministic, so materialize them before use.
        numbered = materialize(
            linked.select(
                F.monotonically_increasing_id().alias("number"), passthrough, "links"
            )
        )
        links = numbered.select("number", F.inline("links"))
        join_keys = ["a", "b"]
        pair_counts, n_pairs = materialize_with_count(count_token_pairs(numbered))
        if n_pairs <= BROADCAST_PAIRS:
            links_with_counts = links.join(F.broadcast(pair_counts), join_keys)
        else:
            top_pairs = F.broadcast(
                materialize(
                    pair_counts.orderBy(F.desc("n_documents"), *join_keys).limit(
                        BROADCAST_PAIRS
                    )
                )
            )
            links_with_counts = links.join(top_pairs, join_keys).union(
                links.join(top_pairs, join_keys, "left_anti").join(
                    pair_counts, join_keys
                )
            )
        totals = links_with_counts.groupBy("number").agg(
            *[
                F.sum(F.col("n") * weight).alias(name)
                for name, weight in metrics.items()
            ]
        )
        scored = numbered.select("number", "row").join(totals, "number", "left")
        return scored.select(
            "row.*", *[F.coalesce(name, F.lit(0)).alias(name) for name in metrics]
        )

    return materialize_and_clean_up(linked.sparkSession, compute_scores)


def _align(
    documents: DataFrame,
    a: ByteLevelSpans,
    b: SentencePieceSpans,
    summarise: Callable[[ArrowColumns], ArrowColumns],
    columns: pa.Schema,
) -> DataFrame:
    """Align documents and apply `summarise` in the same task, since alignments are several times larger than the text."""

    def preprocess(texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        return pc.if_else(pc.equal(b.model.normalise(texts), prefixed), prefixed, "")

    def tokenize_chunks(chunks: pa.Array) -> pa.Array:
        return _interleave_tokens(a.tokens(chunks), b.tokens(chunks))

    def postprocess(tokens: pa.Array) -> ArrowColumns:
        return summarise(
            _deinterleave_tokens(tokens, pc.binary_length(b.spellings).to_numpy())
        )

    separators = bytes(set(a.separators) & set(b.model.separators))
    return segment_distinct_chunks(
        documents, separators, preprocess, tokenize_chunks, postprocess, columns
    )


def _interleave_tokens(a: TokenBatch, b: TokenBatch) -> pa.Array:
    """Return each text's packed tokens ordered by group, with A's tokens before B's within a group."""
    is_lossless = a.faithful & b.faithful
    token_arrays = []
    for tokens in (a, b):
        row_indices = np.repeat(np.arange(len(is_lossless)), tokens.counts)
        token_arrays.append(
            [
                values[is_lossless[row_indices]]
                for values in (row_indices, tokens.ids, tokens.ends)
            ]
        )
    boundaries = np.intersect1d(
        token_arrays[0][2], token_arrays[1][2], assume_unique=True
    )

    lossy_rows = np.flatnonzero(~is_lossless)
    parts = [
        (
            lossy_rows,
            np.zeros_like(lossy_rows),
            np.full(len(lossy_rows), LOSSY_SENTINEL),
        )
    ]
    for tokenizer_flag, (row_indices, ids, ends) in zip(
        (0, OF_B), token_arrays, strict=True
    ):
        group_indices = np.searchsorted(boundaries, ends)
        parts.append(
            (
                row_indices,
                group_indices,
                ids << FLAG_BITS
                | tokenizer_flag
                | CLOSES * (boundaries[group_indices] == ends),
            )
        )
    row_indices, group_indices, packed = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort((group_indices, row_indices))
    return list_array_from_row_indices(
        row_indices[order], len(is_lossless), packed[order].astype(np.int32)
    )


def _deinterleave_tokens(texts: pa.Array, b_byte_lengths: np.ndarray) -> ArrowColumns:
    """Unpack each text's interleaved tokens into the output columns of `align_tokens`."""
    lengths, packed = flatten_lists(texts)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    if len(lossy_rows := row_indices[packed == LOSSY_SENTINEL]):
        row_indices, packed = (
            values[~np.isin(row_indices, lossy_rows)]
            for values in (row_indices, packed)
        )
    columns = {}
    for name, tokenizer_flag in (("a", 0), ("b", OF_B)):
        positions = np.flatnonzero(packed & OF_B == tokenizer_flag)
        ids = packed[positions] >> FLAG_BITS
        group_ends = np.flatnonzero(packed[positions] & CLOSES)
        columns[f"{name}_ids"] = row_indices[positions], ids
        columns[f"{name}_sizes"] = row_indices[positions[group_ends]], np.diff(
            group_ends, prepend=-1
        )
        if tokenizer_flag == OF_B:
            columns["byte_sizes"] = row_indices[positions[group_ends]], np.diff(
                np.cumsum(b_byte_lengths[ids])[group_ends], prepend=0
            )
    return {
        name: list_array_from_row_indices(rows, len(texts), values.astype(np.int32))
        for name, (rows, values) in columns.items()
    }


def _format_listings(
    n_groups: np.ndarray,
    a_ids: np.ndarray,
    a_sizes: np.ndarray,
    b_ids: np.ndarray,
    b_sizes: np.ndarray,
) -> pa.Array:
    delimiters = [",", "|", ";", ""]
    group_offsets = lengths_to_offsets(a_sizes + b_sizes)
    ids = np.empty(group_offsets[-1], np.int32)
    delimiter_codes = np.zeros(group_offsets[-1], np.int32)
    (
        ids[spans(group_offsets[:-1], a_sizes)],
        ids[spans(group_offsets[1:] - b_sizes, b_sizes)],
    ) = (a_ids, b_ids)
    row_offsets = group_offsets[lengths_to_offsets(n_groups)]
    (
        delimiter_codes[group_offsets[1:] - b_sizes - 1],
        delimiter_codes[group_offsets[1:] - 1],
        delimiter_codes[row_offsets[1:][n_groups > 0] - 1],
    ) = (1, 2, 3)

    entries = pa.array(ids * len(delimiters) + delimiter_codes).dictionary_encode()
    entry_ids, entry_codes = np.divmod(entries.dictionary.to_numpy(), len(delimiters))
    entry_strings = pc.binary_join_element_wise(
        pa.array(entry_ids).cast(pa.string()),
        pa.array(delimiters).take(entry_codes),
        "",
    )
    data, offsets = to_bytes_and_offsets(entry_strings.take(entries.indices))
    return binary_array(data, offsets[row_offsets]).view(pa.string())


def _count_links(
    n_groups: np.ndarray,
    a_ids: np.ndarray,
    a_sizes: np.ndarray,
    b_ids: np.ndarray,
    b_sizes: np.ndarray,
) -> pa.Array:
    id_bits = int(max(a_ids.max(initial=0), b_ids.max(initial=0))).bit_length()
    id_mask = (1 << id_bits) - 1

    def count_ids_per_group(
        ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts = np.unique(
            np.repeat(np.arange(len(sizes)) << id_bits, sizes) | ids, return_counts=True
        )
        return keys >> id_bits, keys & id_mask, counts

    (a_group, a, a_counts), (b_group, b, b_counts) = count_ids_per_group(
        a_ids, a_sizes
    ), count_ids_per_group(b_ids, b_sizes)
    n_distinct_b = np.bincount(b_group, minlength=len(b_sizes))
    a_indices = np.repeat(np.arange(len(a)), n_distinct_b[a_group])
    b_indices = spans(lengths_to_offsets(n_distinct_b)[a_group], n_distinct_b[a_group])
    row_indices = np.repeat(np.arange(len(n_groups)), n_groups)[a_group]
    keys = (row_indices << id_bits | a)[a_indices] << id_bits | b[b_indices]

    order = np.argsort(keys)
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    keys, link_counts = keys[order[run_starts]], np.add.reduceat(
        (a_counts[a_indices] * b_counts[b_indices])[order], run_starts
    )
    fields = [
        (keys >> id_bits & id_mask).astype(np.int32),
        (keys & id_mask).astype(np.int32),
        link_counts,
    ]
    return list_array_from_row_indices(
        keys >> 2 * id_bits,
        len(n_groups),
        pa.StructArray.from_arrays(fields, ["a", "b", "n"]),
    )
