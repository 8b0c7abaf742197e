"""Encode documents as token ids using a `tokenizers` tokenizer file.

A tokenizer spends most of its time on repeated words. Texts are therefore split at points that no token can span, and
each worker process caches the ids of each distinct segment. The result is identical to encoding each text whole.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airledger.llm.arrays import binary_array, to_bytes_and_offsets, slice_bounds

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
EOS_ID = 1
# Token ids are passed between operators as a binary column of packed values of this dtype.
ID_DTYPE = "<u4"
TEXT_BYTES = 4 << 20
# Size limit of each worker's segment cache. Frequent segments appear early, so entries are never evicted.
CACHE_BYTES = 64 << 20
ENCODE_BYTES = 32 << 10
IS_SPACE, IS_MARK = (
    np.isin(np.arange(256), list(chars)) for chars in (b" \n", b".,;:!?")
)
# Normaliser and pre-tokeniser patterns that are known never to match across a split point.
BLANKS_PATTERN = r"\s+"
WORDS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Sanity check: splitting is disabled unless this text encodes to the same ids whole and in segments.
PROBE_TEXT = "It's  1.5, isn't it?\nYes.\n\n Ünïcode é: ΟΔΟΣ. 你好, a\u00a0 b \u0301x;\t(end)! New York, of the iPhoneß"
# A segment that no normaliser or pre-tokeniser should split further: Latin-1 letters with an optional leading space.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class BroadcastTokenizer:
    """A tokenizer file, read once and broadcast to the workers. Special-token strings in a text encode to their ids."""

    def __init__(self, spark: SparkSession, path: str, end_id: int = EOS_ID):
        definition = Path(path).read_text(encoding="utf-8")
        self.id_limit = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the `doc_id`s, concatenated token ids and per-document offsets for each slice of documents.

        Runs inside a task. `end_id` is appended to every document, so a null or empty text encodes to just that id.
        """
        # Workers reuse broadcast values across tasks, so an encoder cached here is reused too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        for batch in batches:
            for start, length in slice_bounds(batch["text"], TEXT_BYTES):
                ids, offsets = worker_state["encoder"].encode(
                    batch["text"].slice(start, length)
                )
                ids_with_eos = np.insert(ids, offsets[1:], self.end_id).astype(
                    ID_DTYPE, copy=False
                )
                yield batch["doc_id"].slice(
                    start, length
                ), ids_with_eos, offsets + np.arange(length + 1)


class CachingEncoder:
    """Encodes arrays of texts, caching the token ids of their segments."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        expected_ids = self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        fast_paths = (
            [(True, self._plain_spelling()), (True, None)]
            if _supports_safe_splits(json.loads(definition))
            else []
        )
        for split_texts, char_map in (*fast_paths, (False, None)):
            self.cuts_texts = split_texts
            self._spelling = char_map
            self._known = pa.array([], pa.binary())
            self._ids = pa.array([], pa.list_(pa.uint32()))
            if self.encode(pa.array([PROBE_TEXT]))[0].tolist() == expected_ids:
                break

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = to_bytes_and_offsets(texts)
        is_split = (
            _find_safe_splits(data)
            if self.cuts_texts
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        segments = binary_array(data, split_points).dictionary_encode()

        cache_indices = np.full(len(segments.dictionary), -1)
        matches = pc.index_in(self._known, segments.dictionary).fill_null(-1).to_numpy()
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = segments.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._ids, self._encode_each(cache_misses)])
        if self._known.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._known, self._ids = pa.concat_arrays([self._known, cache_misses]), ids

        id_lists = ids.take(cache_indices[segments.indices.to_numpy()])
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[
            np.searchsorted(split_points, offsets)
        ].astype(np.int64)

    def _plain_spelling(self) -> dict[int, str] | None:
        """Build a translation table that lets plain words bypass the normaliser and pre-tokeniser, or None if unsafe."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            PLAIN_WORD_PATTERN.fullmatch(f"{token.content}x") for token in added_tokens
        ):
            return None
        normalized = {
            code: normalizer.normalize_str(chr(code)) if normalizer else chr(code)
            for code in range(256)
        }
        return {
            code: "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            for code, text in normalized.items()
        }

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        chunks = [pa.array([], self._ids.type)]
        for start, length in slice_bounds(segments, ENCODE_BYTES):
            id_lists = [
                (
                    [token.id for token in tokenize(segment.translate(char_map))]
                    if char_map and PLAIN_WORD_PATTERN.fullmatch(segment)
                    else encode(segment, add_special_tokens=False).ids
                )
                for segment in segments.slice(start, length)
                .cast(pa.string())
                .to_pylist()
            ]
            chunks.append(pa.array(id_lists, self._ids.type))
        return pa.concat_arrays(chunks)


def _supports_safe_splits(definition: dict) -> bool:
    """Check that the tokenizer definition rules out tokens that span a split point or depend on text beyond it."""

    def flatten_steps(stage: dict | None) -> list[dict]:
        if not stage or stage["type"] != "Sequence":
            return [stage] if stage else []
        return [
            step
            for child in stage.get("normalizers", stage.get("pretokenizers"))
            for step in flatten_steps(child)
        ]

    def is_safe_step(step: dict) -> bool:
        pattern = step.get("pattern", {}).get("Regex")
        return {
            "NFC": True,
            "Lowercase": True,
            "ByteLevel": step.get("add_prefix_space") is False,
            "Replace": (pattern, step.get("content")) == (BLANKS_PATTERN, " "),
            "Split": (pattern, step.get("behavior"), step.get("invert"))
            == (WORDS_PATTERN, "Removed", True),
        }.get(step["type"], False)

    def is_safe_token(token: dict) -> bool:
        depends_on_context = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return (
            not depends_on_context
            and not _find_safe_splits(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
        )

    pre_tokenizers = flatten_steps(definition["pre_tokenizer"])
    splits_words = any(
        step["type"] == "Split" or step.get("use_regex", True)
        for step in pre_tokenizers
    )
    all_steps_safe = all(
        map(is_safe_step, [*flatten_steps(definition["normalizer"]), *pre_tokenizers])
    )
    return (
        splits_words
        and all_steps_safe
        and all(map(is_safe_token, definition["added_tokens"]))
    )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points in UTF-8 bytes.

    Splits fall before a space or newline that follows non-whitespace, and before punctuation that ends a word.
    """
    is_split = np.zeros(len(data) + 1, bool)
    ends_non_whitespace = (data > 0x20) & (data < 0x80)
    # No code point from U+00C0 to U+07FF is whitespace.
    ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_ascii_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_split[1:-1] = (
        ends_non_whitespace[:-1] & IS_SPACE[data[1:]]
        | is_ascii_letter[:-1] & IS_MARK[data[1:]]
    )
    return is_split
