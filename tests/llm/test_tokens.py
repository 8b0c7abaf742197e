"""Tests for tokenization, sequence packing and the token store."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, models, normalizers

from airledger.llm import queries
from airledger.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from airledger.llm.packing_plan import fit_pattern_counts, plan_patterns
from airledger.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from airledger.llm.token_store import TokenStore
from airledger.llm.tokens import CachingEncoder, BroadcastTokenizer, tokenizer_path
from airledger.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    write_tables,
)

FRAGMENTS = [
    *"ßÿÞ× \n\t\r.,;!?'sSaZ1é́  \u0085Σà你\x1c",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(Path(tokenizer_path(name)).read_text())


def reference_token_ids(texts: list[str | None], name: str) -> list[list[int]]:
    encodings = tokenizer(name).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def load_sample_texts(sample_dir: str) -> list[str]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert encoder(name).cuts_texts
    assert [
        [*token_ids.tolist(), 1] for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


def test_texts_are_not_split_when_tokens_span_words():
    multiword_encoder = CachingEncoder(
        Tokenizer(models.WordLevel({"?": 0, "a b": 1}, unk_token="?")).to_str()
    )
    assert not multiword_encoder.cuts_texts and multiword_encoder.encode(
        pa.array(["a b"])
    )[0].tolist() == [1]


@pytest.mark.parametrize(
    "change",
    [AddedToken("hello world"), AddedToken("<x>", rstrip=True, normalized=False), None],
)
def test_encoder_respects_added_tokens_and_normalizers_that_probing_misses(change):
    modified_tokenizer = Tokenizer.from_str(tokenizer(PACKING_TOKENIZER).to_str())
    text = "say hello world <x> again"
    if change:
        modified_tokenizer.add_tokens([change])
    else:
        modified_tokenizer.normalizer = normalizers.Replace("say hello", "greet")
    assert (
        CachingEncoder(modified_tokenizer.to_str()).encode(pa.array([text]))[0].tolist()
        == modified_tokenizer.encode(text).ids
    )


@cache
def fewest_sequences(lengths: tuple[int, ...], room: int, capacity: int) -> int:
    """Return the minimum number of additional sequences needed to pack `lengths`, by brute force over all orderings."""
    sequence_counts = []
    for i, length in enumerate(lengths):
        remaining = (room if length <= room else capacity) - length
        sequence_counts.append(
            (length > room)
            + fewest_sequences(lengths[:i] + lengths[i + 1 :], remaining, capacity)
        )
    return min(sequence_counts, default=0)


def test_plans_are_within_one_sequence_of_optimal():
    excess = []
    for lengths in np.sort(np.random.default_rng(0).integers(1, 15, (100, 9))).tolist():
        excess.append(
            plan_patterns(np.bincount(lengths, minlength=21)).total()
            - fewest_sequences((*lengths,), 0, 20)
        )
    assert set(excess) <= {0, 1} and np.mean(excess) < 0.1


def test_least_squares_finds_perfect_packing_that_greedy_misses():
    histogram = np.zeros(101, int)
    histogram[[44, 34, 22]] = 1000
    assert fit_pattern_counts(histogram)[44, 34, 22] == pytest.approx(1000, abs=1)
    assert plan_patterns(histogram) == {(44, 34, 22): 1000}


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 50) | st.just(10**9), min_size=1, max_size=40))
def test_plan_uses_every_piece_exactly_once(counts):
    planned_counts = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts])).items():
        assert repeats > 0 and sum(pattern) <= len(counts)
        for length in pattern:
            planned_counts[length] += repeats
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_packed_pieces_cover_documents_and_sequences_contiguously(spark, sample_dir):
    ids = reference_token_ids(load_sample_texts(sample_dir), PACKING_TOKENIZER)
    doc_lengths = Counter()
    sequence_lengths = Counter()
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == dict(enumerate(map(len, ids)))
    assert max(sequence_lengths.values()) == 2048 and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    print("padding", 1 - sequence_lengths.total() / (2048 * len(sequence_lengths)))
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    texts = [*EDGE_CASE_TEXTS, *["same text"] * 40, make_random_text(0, 3000)]
    pieces_df = split_into_pieces(
        make_documents_df(spark, texts),
        BroadcastTokenizer(spark, tokenizer_path(PACKING_TOKENIZER)),
        12,
    )
    assigned_df = materialize(assign_pieces_to_sequences(pieces_df, 12))
    sequences = collect_by_id(
        assemble_sequences(assigned_df, 12, pad_id=7), "sequence_id"
    )
    reconstructed_ids = defaultdict(list)
    for piece in sorted(assigned_df.collect(), key=lambda piece: piece.start):
        ids = np.frombuffer(sequences[piece.sequence_id]["ids"], "<u4")
        reconstructed_ids[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert reconstructed_ids == dict(
        enumerate(reference_token_ids(texts, PACKING_TOKENIZER))
    )
    for sequence in sequences.values():
        padding = np.frombuffer(sequence["ids"], "<u4")[sequence["n_tokens"] :].tolist()
        assert padding == (
            []
            if sequence["n_tokens"] in (1, 2, 4, 8)
            else [7] * (12 - sequence["n_tokens"])
        )
    with pytest.raises(ValueError, match="no length from 1 to 5"):
        assign_pieces_to_sequences(assigned_df, 5)


def test_stored_tokens_read_back_in_order(spark, sample_dir):
    ids = reference_token_ids(load_sample_texts(sample_dir), STORE_TOKENIZER)
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [
        (doc_id, starts[doc_id], len(token_ids), checksum(token_ids))
        for doc_id, token_ids in enumerate(ids)
    ]
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, sample_dir).collect()))
        == expected
    )


def test_store_handles_edge_case_texts_point_lookups_and_corruption(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join([make_random_text(seed, 50)] * 8000) for seed in range(3)],
        "last",
    ]
    ids = reference_token_ids(
        [*texts[:8], *[make_random_text(seed, 50) for seed in range(3)], "last"],
        STORE_TOKENIZER,
    )
    ids[8:11] = [[*token_ids[:-1] * 8000, 1] for token_ids in ids[8:11]]
    store = TokenStore(spark, tmp_path)
    broadcast_tokenizer = BroadcastTokenizer(spark, tokenizer_path(STORE_TOKENIZER))
    with pytest.raises(FileNotFoundError):
        store.read()
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / "left-by-a-lost-task.bin").write_bytes(b"made-up junk")
    store.write(make_documents_df(spark, texts), broadcast_tokenizer, shard_bytes=1)
    rows_by_id = collect_by_id(store.read())
    assert [
        np.frombuffer(rows_by_id[doc_id]["ids"], "<u4").tolist()
        for doc_id in range(len(texts))
    ] == ids
    assert rows_by_id[11]["start"] == sum(map(len, ids[:11]))
    assert collect_by_id(store.read(store.index().where("doc_id in (2, 4, 11)"))) == {
        n: rows_by_id[n] for n in (2, 4, 11)
    }
    with pytest.raises(FileExistsError):
        store.write(make_documents_df(spark, texts), broadcast_tokenizer)

    shard_path = tmp_path / "shards" / store.index().first().shard
    shard_path.write_bytes(bytes(40) + shard_path.read_bytes()[40:])
    with pytest.raises(Exception, match="not written with this store's dictionary"):
        store.read().count()
    (tmp_path / "dictionary.zst").write_bytes(b"another")
    with pytest.raises(ValueError, match="not the one that its manifest names"):
        store.read()


def test_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert (
        queries.packed_pieces(spark, data_dir).isEmpty()
        and queries.stored_tokens(spark, data_dir).isEmpty()
    )
