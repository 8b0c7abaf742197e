"""Corpus segmentation that processes each distinct word once instead of once per occurrence.

1. Each task splits a block of texts into chunks and dictionary-encodes them. This yields the block's distinct chunks
   and a layout that maps each position to one of them.
2. The distinct chunks of all blocks are hash-partitioned across the shards of a lookup table. Each shard segments its
   chunks once and sends a response to every block that requested them.
3. The responses are joined to their block's layout, and the documents are reassembled by position.

Chunks are deduplicated within each block, so frequent words do not create hot keys. Chunks, responses and layouts are
shuffled as compressed arrays; one row per word would make the shuffles many times larger than the corpus.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    flatten_lists,
    list_array_from_lengths,
    lengths_to_offsets,
    slice_bounds,
    slice_batches,
)
from airledger.llm.documents import select_sanitized_texts
from airledger.operators.skew import repartition_for_parallelism

BLOCK_BYTES = 8 << 20
NUM_SHARDS = 64
# Each lookup table covers TABLE_BLOCKS blocks from each of TABLE_PARTITIONS partitions (8 GB of text), so that a shard
# fits in any task's memory. Larger corpora use multiple independent tables.
TABLE_BLOCKS, TABLE_PARTITIONS = 8, 128
# Batch size limits for segmentation and postprocessing, whose intermediate arrays are hundreds of times the input size.
SEGMENT_BYTES, FINISH_CHUNKS = 64 << 10, 16 << 10
# UTF-8 lead bytes of all non-ASCII whitespace characters and of the U+2581 marker.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# A non-negative route identifies a block; a negative route identifies a shard.
MESSAGE_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "sender": pa.int64(),
        "lengths": pa.binary(),
        "values": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


def segment_distinct_chunks(
    documents: DataFrame,
    separators: bytes,
    preprocess_fn: Callable[[pa.Array], pa.Array],
    segment_fn: Callable[[pa.Array], pa.Array],
    postprocess_fn: Callable[[pa.Array], dict[str, pa.Array]],
    columns: pa.Schema,
) -> DataFrame:
    """Segment `documents` and return one row per input row, with `doc_id` and the `columns` from `postprocess_fn`.

    Texts are transformed by `preprocess_fn`, then split before each of the `separators` that follows a visible
    character. `segment_fn` returns a list of 32-bit integers (tokens) per chunk. Each text's tokens are concatenated
    in chunk order and passed to `postprocess_fn`.
    """
    block_bytes = BLOCK_BYTES
    output_schema = columns.insert(0, pa.field("doc_id", pa.int64()))

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(slice_batches(batches, limit=block_bytes)):
            splits = (
                split_chunks(preprocess_fn(batch["text"]), separators)
                for batch in slice_batches([block])
            )
            chunks, counts = zip(*splits, strict=True)
            table_id = (
                partition_id // TABLE_PARTITIONS << 32 | block_index // TABLE_BLOCKS
            )
            yield _build_requests(
                partition_id << 32 | block_index,
                table_id,
                block["doc_id"],
                chunks,
                np.concatenate(counts),
            )

    def process_shard(messages: pa.Table) -> pa.Table:
        return (
            _process_shard_requests(messages, segment_fn)
            if messages["route"][0].as_py() < 0
            else MESSAGE_SCHEMA.empty_table()
        )

    def reassemble_block(messages: pa.Table, responses: pa.Table) -> pa.Table:
        slices = (
            _reassemble_documents(messages, responses)
            if messages["route"][0].as_py() >= 0
            else ()
        )
        batches = [
            pa.record_batch(
                {"doc_id": doc_ids, **postprocess_fn(tokens)}, output_schema
            )
            for doc_ids, tokens in slices
        ]
        return pa.Table.from_batches(batches, output_schema)

    # Sort rows so that a retried task produces the same blocks.
    sorted_texts = select_sanitized_texts(documents).sortWithinPartitions(
        "doc_id", "text"
    )
    messages = repartition_for_parallelism(
        sorted_texts.mapInArrow(emit_requests, from_arrow_schema(MESSAGE_SCHEMA)),
        "route",
    )
    responses = repartition_for_parallelism(
        messages.groupBy("route").applyInArrow(process_shard, messages.schema), "route"
    )
    # Both steps reuse one shuffle of the messages and skip each other's routes. A filter would cause a second shuffle.
    return (
        messages.groupBy("route")
        .cogroup(responses.groupBy("route"))
        .applyInArrow(reassemble_block, from_arrow_schema(output_schema))
    )


def split_chunks(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all chunks and the chunk count per text. Whitespace runs are never split."""
    data, offsets = to_bytes_and_offsets(texts)
    separator_positions = (
        np.flatnonzero(
            np.isin(np.arange(256), list(separators))[data[1:]] & (data[:-1] > ord(" "))
        )
        + 1
    )
    lead_positions = separator_positions - 1
    for _ in range(3):
        lead_positions -= data[lead_positions] >> 6 == 0b10
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        separator_positions[~np.isin(data[lead_positions], WHITESPACE_LEAD_BYTES)]
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.diff(np.searchsorted(boundaries, offsets))


def _build_requests(
    block_id: int,
    table_id: int,
    doc_ids: pa.Array,
    chunks: Sequence[pa.Array],
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Build a block's layout message and one request per shard containing that shard's distinct chunks."""
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    indices = encoded.indices.to_numpy()
    distinct_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
    shard_ids = np.fromiter(map(zlib.crc32, distinct_chunks), np.int64) % NUM_SHARDS
    # Order each request by descending chunk frequency, so that most addresses are small and compress well.
    order = np.lexsort((-np.bincount(indices), shard_ids))
    shard_offsets = lengths_to_offsets(np.bincount(shard_ids, minlength=NUM_SHARDS))
    addresses = np.empty(len(order), np.int32)
    addresses[order] = (
        np.arange(len(order)) - shard_offsets[shard_ids[order]]
    ) * NUM_SHARDS + shard_ids[order]

    messages = [
        _encode_message(block_id, block_id, counts, addresses[indices])
        | {"doc_ids": doc_ids.to_pylist()}
    ]
    for shard_id in np.flatnonzero(np.diff(shard_offsets)).tolist():
        data, offsets = to_bytes_and_offsets(
            encoded.dictionary.take(
                order[shard_offsets[shard_id] : shard_offsets[shard_id + 1]]
            )
        )
        messages.append(
            _encode_message(
                ~(table_id * NUM_SHARDS + shard_id), block_id, np.diff(offsets), data
            )
        )
    return pa.RecordBatch.from_pylist(messages, MESSAGE_SCHEMA)


def _process_shard_requests(
    requests: pa.Table, segment_fn: Callable[[pa.Array], pa.Array]
) -> pa.Table:
    """Segment a shard's distinct chunks and respond to each request with its tokens, preserving chunk order."""
    messages = requests.to_pylist()
    requested_chunks = [
        binary_array(data, lengths_to_offsets(lengths))
        for lengths, data in (
            _decode_message(message, np.uint8) for message in messages
        )
    ]
    encoded = pa.concat_arrays(requested_chunks).dictionary_encode()
    chunks = encoded.dictionary.cast(pa.string())
    tokens = pa.concat_arrays(
        [
            segment_fn(chunks.slice(*bounds))
            for bounds in slice_bounds(chunks, SEGMENT_BYTES)
        ]
    )
    indices_by_request = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(request) for request in requested_chunks])[:-1],
    )
    responses = [
        _encode_message(
            message["sender"], message["route"], *flatten_lists(tokens.take(indices))
        )
        for message, indices in zip(messages, indices_by_request, strict=True)
    ]
    return pa.Table.from_pylist(responses, MESSAGE_SCHEMA)


def _reassemble_documents(
    layouts: pa.Table, responses: pa.Table
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the document IDs and per-document tokens of a block, one slice at a time."""
    [layout], tokens_by_shard = (
        layouts.to_pylist(),
        [pa.array([], pa.list_(pa.int32()))] * NUM_SHARDS,
    )
    for message in responses.to_pylist():
        tokens_by_shard[~message["sender"] % NUM_SHARDS] = list_array_from_lengths(
            *_decode_message(message, np.int32)
        )
    counts, addresses = _decode_message(layout, np.int32)
    indices_by_doc = list_array_from_lengths(
        counts,
        lengths_to_offsets([len(shard) for shard in tokens_by_shard])[
            addresses % NUM_SHARDS
        ]
        + addresses // NUM_SHARDS,
    )
    doc_ids = pa.array(layout["doc_ids"], pa.int64())
    tokens_by_chunk = pa.concat_arrays(tokens_by_shard)
    for bounds in slice_bounds(indices_by_doc, FINISH_CHUNKS):
        n_chunks, chunk_indices = flatten_lists(indices_by_doc.slice(*bounds))
        lengths, tokens = flatten_lists(tokens_by_chunk.take(chunk_indices))
        yield doc_ids.slice(*bounds), list_array_from_lengths(
            np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(n_chunks)]), tokens
        )


def _encode_message(
    route: int, sender: int, lengths: np.ndarray, values: np.ndarray
) -> dict:
    return {
        "route": route,
        "sender": sender,
        "lengths": _compress_array(lengths.astype(np.int32)),
        "values": _compress_array(values),
    }


def _decode_message(message: dict, kind: type) -> tuple[np.ndarray, np.ndarray]:
    return _decompress_array(message["lengths"], np.int32), _decompress_array(
        message["values"], kind
    )


def _compress_array(values: np.ndarray) -> bytes:
    """Compress an array after grouping its bytes by significance, since the high-order bytes are mostly zero."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), level=1
    )


def _decompress_array(packed: bytes, kind: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(kind).ravel()
