"""SentencePiece encoding and decoding that exactly matches the library's output.

The model's normaliser first replaces whitespace with a marker. If no piece can span a marker, a text's ids are the
concatenated ids of its marked words, so each distinct word is segmented only once, using `chunk_table`.
"""

import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from airledger.llm.arrays import (
    flatten_lists,
    list_array_from_lengths,
    lengths_to_offsets,
    slice_bounds,
)
from airledger.llm.chunk_table import segment_distinct_chunks

SPACE_MARKER = "▁"
ENCODED_SCHEMA = pa.schema({"ids": pa.list_(pa.int32())})


class SentencePieceModel:
    """A model file, read once and broadcast to the workers. Texts can safely be split before its `separators`."""

    def __init__(self, spark: SparkSession, path: str):
        model_bytes = Path(path).read_bytes()
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        self.separators = _find_safe_separators(model)
        spec = model.normalizer_spec
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        self._shared = spark.sparkContext.broadcast(
            {"whole": model_bytes, "bare": model.SerializeToString()}
        )

    @property
    def whole(self) -> SentencePieceProcessor:
        """The processor for the unmodified model."""
        return self._processor("whole")

    @property
    def bare(self) -> SentencePieceProcessor:
        """The processor for text that is already normalised. It does not add a leading space."""
        return self._processor("bare")

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normaliser, replacing each whitespace marker with a space, which takes fewer bytes."""
        normalize = self.whole.normalize
        return pa.array(
            [normalize(text).replace(SPACE_MARKER, " ") for text in texts.to_pylist()],
            pa.string(),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        processor, texts = self.whole, []
        for bounds in slice_bounds(id_lists):
            lengths, values = flatten_lists(id_lists.slice(*bounds))
            ids_per_row = np.split(values, lengths_to_offsets(lengths)[1:-1])
            texts.append(
                pa.array(
                    [
                        processor.decode(ids.tolist()) if len(ids) else ""
                        for ids in ids_per_row
                    ],
                    pa.string(),
                )
            )
        return pa.concat_arrays(texts)

    def _processor(self, name: str) -> SentencePieceProcessor:
        # Workers reuse broadcast values across tasks, so cache the loaded model in the broadcast value.
        cache = self._shared.value
        if isinstance(cache[name], bytes):
            cache[name] = SentencePieceProcessor(model_proto=cache[name])
        return cache[name]


def encode_texts(
    documents: DataFrame,
    model: SentencePieceModel,
    add_bos: bool = False,
    add_eos: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Encode the full text of each row of `documents` as `ids`, without sampling and regardless of its `doc_id`.

    A null text is treated as empty and yields only the requested BOS and EOS ids. Strings such as `</s>` are encoded
    as plain text. If the model's pieces can span words, each distinct text is encoded without splitting. Texts can be
    any length, provided a task has memory for about 30 times their size. Setting `decoded` adds a column of that name
    with the round-tripped text, which shows what the model loses and is cheaper than `decode_ids`.
    """
    special_ids = [model.whole.bos_id()] * add_bos, [model.whole.eos_id()] * add_eos
    if -1 in chain(*special_ids):
        raise ValueError("the model lacks the start or end piece that was asked for")

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array(
            model.bare.encode(chunks.to_pylist(), num_threads=1), pa.list_(pa.int32())
        )

    def build_output_columns(id_lists: pa.Array) -> dict[str, pa.Array]:
        lengths, ids = flatten_lists(id_lists)
        for special_id, offset_slice in zip(
            special_ids, (slice(-1), slice(1, None)), strict=True
        ):
            if special_id:
                lengths, ids = lengths + 1, np.insert(
                    ids, lengths_to_offsets(lengths)[offset_slice], special_id
                )
        id_lists = list_array_from_lengths(lengths, ids)
        return (
            {"ids": id_lists, "decoded": model.decode(id_lists)}
            if decoded
            else {"ids": id_lists}
        )

    schema = (
        ENCODED_SCHEMA.append(pa.field("decoded", pa.string()))
        if decoded
        else ENCODED_SCHEMA
    )
    return segment_distinct_chunks(
        documents,
        model.separators,
        model.normalise,
        encode_chunks,
        build_output_columns,
        schema,
    )


def decode_ids(ids: Column, model: SentencePieceModel) -> Column:
    """Decode an array of ids to text. A null array returns null, null ids are skipped, and unknown ids raise."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return F.when(ids.isNotNull(), decode(F.array_compact(ids)))


def _find_safe_separators(model: "sentencepiece_model_pb2.ModelProto") -> bytes:
    """Return the characters before which text can be split because no piece joins them to the preceding word.

    Only BPE merges are local in this way. A unigram model accumulates rounded scores over the whole text.
    """
    pieces = [entry.piece for entry in model.pieces]
    trainer_spec = model.trainer_spec
    has_cross_word_pieces = any(
        re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
    )
    if (
        trainer_spec.model_type != trainer_spec.BPE
        or has_cross_word_pieces
        or SPACE_MARKER not in pieces
    ):
        return b""
    return (
        b" \n"
        if trainer_spec.byte_fallback and not any("\n" in piece for piece in pieces)
        else b" "
    )
