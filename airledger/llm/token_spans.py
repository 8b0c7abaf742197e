"""Token end offsets in bytes, for byte-level BPE tokenizers and SentencePiece models.

Both libraries report spans aligned to whole characters. These are exact unless several tokens share one character, as
byte-level tokens and byte-fallback pieces can. In that case the character is split using the tokens' decoded bytes.
"""

import json
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airledger.llm.arrays import (
    to_bytes_and_offsets,
    list_array_from_lengths,
    lengths_to_offsets,
)
from airledger.llm.sentence_pieces import SPACE_MARKER, SentencePieceModel


class TokenBatch(NamedTuple):
    """The tokens of a batch of concatenated texts: `counts` per text, token `ids`, and `ends` as byte offsets.

    A text is `faithful` if its tokens' bytes reproduce it exactly. End offsets are undefined for any other text.
    """

    counts: np.ndarray
    ids: np.ndarray
    ends: np.ndarray
    faithful: np.ndarray


class ByteLevelSpans:
    """Token spans for a byte-level `tokenizers` file. Special token strings are encoded as plain text."""

    def __init__(self, spark: SparkSession, path: str):
        # A post-processor would trim whitespace from the spans.
        overrides = {"post_processor": None, "truncation": None, "padding": None}
        config = json.loads(Path(path).read_text(encoding="utf-8")) | overrides
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        has_custom_tokens = not all(
            token["special"] for token in config["added_tokens"]
        )
        self.separators = (
            b" \n"
            if splits_words and not modifies_text and not has_custom_tokens
            else b""
        )
        self._shared = spark.sparkContext.broadcast({"definition": json.dumps(config)})

    @property
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by id."""
        return self._loaded()["spellings"]

    def tokens(self, texts: pa.Array) -> TokenBatch:
        """Encode non-empty texts."""
        encode = self._loaded()["tokenizer"].encode
        counts = []
        ids = []
        offsets = []
        for text in texts.to_pylist():
            encoding = encode(text, add_special_tokens=False)
            counts.append(len(encoding))
            ids += encoding.ids
            offsets += encoding.offsets
        data, text_offsets = to_bytes_and_offsets(texts)
        char_to_byte = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        base_offsets = np.repeat(
            np.searchsorted(char_to_byte, text_offsets[:-1]), counts
        )
        starts, ends = char_to_byte[
            np.array(offsets, np.int64).reshape(-1, 2).T + base_offsets
        ]
        return _refine_offsets(
            texts,
            np.array(counts),
            np.array(ids, np.int32),
            starts,
            ends,
            self.spellings,
        )

    def _loaded(self) -> dict:
        cache = self._shared.value
        if "tokenizer" not in cache:
            tokenizer = Tokenizer.from_str(cache["definition"])
            tokenizer.encode_special_tokens = True
            cache.update(
                tokenizer=tokenizer, spellings=_byte_level_token_bytes(tokenizer)
            )
        return cache


class SentencePieceSpans:
    """Token spans for a SentencePiece model. Texts must already be normalised, and so include the leading space."""

    def __init__(self, spark: SparkSession, path: str):
        self.model = SentencePieceModel(spark, path)
        processor = self.model.whole
        pieces = enumerate(
            processor.id_to_piece(list(range(processor.get_piece_size())))
        )
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in pieces
        ]
        self.spellings = pa.array(token_bytes, pa.binary())

    def tokens(self, texts: pa.Array) -> TokenBatch:
        """Encode non-empty texts."""
        encode = self.model.bare.encode
        counts = []
        token_spans = []
        for text in texts.to_pylist():
            pieces = encode(text, out_type="proto").pieces
            counts.append(len(pieces))
            token_spans += [(piece.id, piece.begin, piece.end) for piece in pieces]
        ids, starts, ends = np.array(token_spans, np.int32).reshape(-1, 3).T
        base_offsets = np.repeat(to_bytes_and_offsets(texts)[1][:-1], counts)
        return _refine_offsets(
            texts,
            np.array(counts),
            ids.copy(),
            starts + base_offsets,
            ends + base_offsets,
            self.spellings,
        )


def _refine_offsets(
    texts: pa.Array,
    counts: np.ndarray,
    ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    token_bytes: pa.Array,
) -> TokenBatch:
    """Keep end offsets that are true token boundaries, and derive the rest from decoded bytes since the last boundary.

    When tokens share a character, `tokenizers` gives each the full span, while SentencePiece gives all but the last an
    empty span.
    """
    decoded = token_bytes.take(ids)
    decoded_offsets = lengths_to_offsets(pc.binary_length(decoded).to_numpy())
    is_boundary = (starts < ends) & (ends <= np.append(starts[1:], ends[-1:]))
    last_boundary = np.maximum.accumulate(
        np.where(is_boundary, np.arange(1, len(ids) + 1), 0)
    )
    refined_ends = (
        np.append(0, ends)[last_boundary]
        + decoded_offsets[1:]
        - decoded_offsets[last_boundary]
    )
    is_lossless = pc.equal(
        pc.binary_join(list_array_from_lengths(counts, decoded), b""),
        texts.cast(pa.binary()),
    )
    return TokenBatch(
        counts, ids, refined_ends, is_lossless.to_numpy(zero_copy_only=False)
    )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token, indexed by id.

    A byte-level vocabulary maps visible Latin-1 bytes to themselves, and the rest to code points from U+0100 upwards.
    """
    spare_code_points = count(0x100)
    unicode_to_byte = {
        (
            code
            if chr(code).isprintable() and code != ord(" ")
            else next(spare_code_points)
        ): code
        for code in range(256)
    }
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    if not all(ord(char) in unicode_to_byte for char in set("".join(vocabulary))):
        raise ValueError("the tokenizer's vocabulary is not byte-level")
    bytes_by_id = {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    bytes_by_id |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )
