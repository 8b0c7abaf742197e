import base64
import hashlib
import json
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airledger.llm import alignment, queries
from airledger.llm.token_spans import ByteLevelSpans, SentencePieceSpans
from airledger.llm.tokens import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_fuzz_texts,
    make_random_text,
    load_sample_texts,
    write_tables,
)
from tests.support import assert_rows_equal


class ReferenceAligner:
    """Reference implementation that tokenizes whole texts and aligns the tokens by cumulative byte length."""

    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
        ranks = map(
            bytes.split,
            Path(tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
        )
        self.a_bytes = {int(rank): base64.b64decode(token) for token, rank in ranks}
        self.b_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(
                map(self.b.id_to_piece, range(self.b.get_piece_size()))
            )
        ]

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        token_ids = self.a.encode(
            f" {text}", add_special_tokens=False
        ).ids, self.b.encode(text)
        token_bytes = [
            [vocab[token_id] for token_id in ids]
            for ids, vocab in zip(token_ids, (self.a_bytes, self.b_bytes))
        ]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return []
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        grouped_ids = ([[]], [[]])
        for id_groups, ids, ends in zip(grouped_ids, token_ids, end_offsets):
            for token_id, end in zip(ids, ends):
                id_groups[-1].append(token_id)
                id_groups += [[]] * (end in shared_boundaries)
        return list(zip(*grouped_ids))[:-1]

    def report(self, rows: list[tuple]) -> list[tuple]:
        doc_groups = [self.groups(text) for _, text in rows]
        doc_links = []
        doc_freq = Counter()
        max_freq = defaultdict(int)
        for groups in doc_groups:
            doc_links.append(Counter())
            for left, right in groups:
                doc_links[-1].update(
                    {
                        (a, b): m * n
                        for a, m in Counter(left).items()
                        for b, n in Counter(right).items()
                    }
                )
            doc_freq.update(doc_links[-1].keys())
        for (a, _), count in doc_freq.items():
            max_freq[a] = max(max_freq[a], count)
        result = []
        for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links):
            serialized = ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            )
            token_counts = [
                sum(len(group[side]) for group in groups) for side in (0, 1)
            ]
            n_best = sum(
                n for pair, n in links.items() if doc_freq[pair] == max_freq[pair[0]]
            )
            count_sum = sum(n * doc_freq[pair] for pair, n in links.items())
            digest = hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
            result.append(
                (
                    doc_id,
                    *token_counts,
                    len(groups),
                    links.total(),
                    n_best,
                    count_sum,
                    digest,
                )
            )
        return result


@pytest.fixture(scope="module")
def plain() -> ReferenceAligner:
    return ReferenceAligner()


@pytest.fixture(scope="module")
def sides(spark) -> tuple[ByteLevelSpans, SentencePieceSpans]:
    paths = map(tokenizer_path, (queries.BYTE_TOKENIZER, queries.PIECE_MODEL))
    return ByteLevelSpans(spark, next(paths)), SentencePieceSpans(spark, next(paths))


def test_query_matches_reference_on_sample_data(spark, sample_dir, plain):
    assert_rows_equal(
        queries.tokenizer_alignment(spark, sample_dir),
        plain.report(list(load_sample_texts(sample_dir).items())),
    )


def test_handles_edge_case_long_and_duplicate_rows_with_low_broadcast_limit(
    spark, tmp_path, plain, monkeypatch
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 20)
    # The tokenizers share no token boundary within the first text, so it forms one huge alignment group.
    repetitive_texts = [unit * 40_000 for unit in ("bc", "a", "=", "0")]
    assert (
        max(len(a) * len(b) for text in repetitive_texts for a, b in plain.groups(text))
        > 1_000_000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ b",
        *make_fuzz_texts(1, 3000),
        *repetitive_texts,
        make_random_text(2, 60_000),
    ]
    rows = [*enumerate(texts), (4, "x"), (4, "y"), (None, "x")]
    data_dir = write_tables(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    assert_rows_equal(queries.tokenizer_alignment(spark, data_dir), plain.report(rows))


def test_tokens_within_multibyte_character_have_distinct_end_offsets(sides):
    for tokenizer in sides:
        tokens = tokenizer.tokens(pa.array([" é𝔘x", "\n你"]))
        byte_lengths = [
            len(token) for token in tokenizer.spellings.take(tokens.ids).to_pylist()
        ]
        assert tokens.faithful.all() and tokens.ends.tolist() == list(
            accumulate(byte_lengths)
        )
        assert {4, 5, 6} & set(tokens.ends.tolist())
    assert sides[1].tokens(pa.array([" a▁b", " c"])).faithful.tolist() == [False, True]


def test_groups_cover_text_regardless_of_extra_columns(spark, sides, plain):
    texts = ["Tokenizers disagree: 12345 süß 𝔘!", None]
    actual = collect_by_id(
        alignment.align_tokens(make_documents_df(spark, texts), *sides)
    )
    groups = plain.groups(texts[0])
    assert actual[0]["a_sizes"] == [len(a) for a, _ in groups] and actual[0][
        "b_sizes"
    ] == [len(b) for _, b in groups]
    assert actual[0]["byte_sizes"] == [
        sum(len(plain.b_bytes[token_id]) for token_id in b) for _, b in groups
    ]
    assert all(actual[1][name] == [] for name in alignment.ALIGNMENT_SCHEMA.names)


def test_normalizing_tokenizer_aligns_only_texts_that_round_trip(
    spark, sides, tmp_path
):
    tokenizer_config = json.loads(
        Path(tokenizer_path(queries.BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    (tmp_path / "lower.json").write_text(
        json.dumps(tokenizer_config | {"normalizer": {"type": "Lowercase"}})
    )
    lowercase_tokenizer = ByteLevelSpans(spark, str(tmp_path / "lower.json"))
    actual = collect_by_id(
        alignment.align_tokens(
            make_documents_df(spark, ["of the", "of The", "the"]),
            lowercase_tokenizer,
            sides[1],
        )
    )
    assert lowercase_tokenizer.separators == b"" and [
        actual[doc_id]["byte_sizes"] for doc_id in range(3)
    ] == [[3, 4], [], [4]]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_tokens(spark, tmp_path, texts):
    data_dir = write_tables(
        tmp_path,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
    )
    expected = [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))]
    assert_rows_equal(queries.tokenizer_alignment(spark, data_dir), expected)
