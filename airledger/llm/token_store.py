"""A token id store with random access to individual documents.

Each document is a separate zstandard frame. Short frames compress poorly, so all frames share a trained dictionary.

    manifest.json   the dictionary's SHA-256 and the token id dtype; written last as the commit marker
    dictionary.zst  the compression dictionary
    shards/*.bin    a header (`MAGIC` and the dictionary's SHA-256), then frames in ascending `doc_id` order
    index/          Parquet: `doc_id`, `start` (global token offset), `n_tokens`, the frame's `shard`, `offset`, `size`

Each task attempt writes uniquely named shards, and only shards referenced by the index are read, so failed or
duplicate attempts are harmless. The location must be accessible through Arrow from every executor.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.llm.arrays import binary_array, lengths_to_offsets
from airledger.llm.documents import select_texts
from airledger.llm.tokens import ID_DTYPE, BroadcastTokenizer
from airledger.operators.skew import broadcast_if_small, repartition_for_parallelism
from airledger.schemas import LONG, STRING, nullable_schema
from airledger.scratch import materialize, materialize_with_count, scratch_scope
from airledger.sources.folders import resolve_filesystem

MAGIC = b"TOKENS01"
DICTIONARY_BYTES = 64 << 10
# Documents sampled for dictionary training, and max tokens from each: a dictionary mostly helps at a frame's start.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 2000, 2048
COMPRESSION_LEVEL = 3
SHARD_BYTES = 256 << 20
READ_BATCH_TOKENS = 1 << 20
FRAME_SCHEMA = (
    "doc_id long, n_tokens long, shard string, offset long, size long, shard_start long"
)
INDEX_SCHEMA = nullable_schema(
    doc_id=LONG, start=LONG, n_tokens=LONG, shard=STRING, offset=LONG, size=LONG
)


class Codec(NamedTuple):
    """The compression dictionary and token id dtype used to encode and decode frames."""

    dictionary: bytes
    id_type: str

    @property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def compressor(self) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dictionary, write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )


class TokenStore:
    """Reads and writes the token store at a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.uri = Location(spark, location).qualified()

    def write(
        self,
        documents: DataFrame,
        tokenizer: BroadcastTokenizer,
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        """Tokenise all documents and write them to the store.

        A null or empty text is stored as just the EOS id, and empty input produces an empty store. Null `doc_id`s sort
        first, and duplicate ones are all kept. Raises `FileExistsError` if the location holds a complete store; an
        interrupted write can be rerun. Each text becomes one frame, and needs about 20 times its size in task memory.
        """
        uri = self.uri
        manifest = Location(self.spark, self.uri) / "manifest.json"
        if manifest.exists():
            raise FileExistsError(f"{uri} already holds a token store")
        with scratch_scope(self.spark):
            codec = _train_codec(select_texts(documents), tokenizer)
            filesystem, root = resolve_filesystem(uri)
            filesystem.create_dir(f"{root}/shards")
            with filesystem.open_output_stream(
                f"{root}/dictionary.zst", compression=None
            ) as stream:
                stream.write(codec.dictionary)

            def write_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                return _write_shards(tokenizer.encode(batches), uri, codec, shard_bytes)

            sorted_docs = (
                select_texts(documents)
                .repartitionByRange("doc_id")
                .sortWithinPartitions("doc_id")
            )
            frames = materialize(sorted_docs.mapInArrow(write_partition, FRAME_SCHEMA))
            # One row per shard file. Shard names sort in `doc_id` order.
            shard_totals = frames.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
            tokens_before = F.sum("total").over(Window.orderBy("shard")) - F.col(
                "total"
            )
            shard_offsets = broadcast_if_small(
                materialize_with_count(
                    shard_totals.select("shard", tokens_before.alias("before"))
                )
            )
            index = frames.join(shard_offsets, "shard").withColumn(
                "start", F.col("before") + F.col("shard_start")
            )
            index.select(*INDEX_SCHEMA.names).write.parquet(f"{uri}/index", "overwrite")
        metadata = {
            "dictionary_sha256": hashlib.sha256(codec.dictionary).hexdigest(),
            "id_type": codec.id_type,
        }
        manifest.write_marker(json.dumps({**metadata, "end_id": tokenizer.end_id}))

    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.uri}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32) for all documents from the shards.

        To read a subset, pass the matching rows of `index()` as `entries`. Fails on a corrupt frame, or on a dictionary
        or shard that belongs to another store.
        """
        uri, codec = self.uri, self._codec()

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // READ_BATCH_TOKENS
                starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
                for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
                    yield _read_frames(batch.slice(start, end - start), uri, codec)

        sorted_entries = repartition_for_parallelism(
            self.index() if entries is None else entries, "shard"
        ).sortWithinPartitions("shard", "offset")
        return sorted_entries.mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _codec(self) -> Codec:
        manifest_json = (Location(self.spark, self.uri) / "manifest.json").read_marker()
        if manifest_json is None:
            raise FileNotFoundError(f"{self.uri} holds no complete token store")
        manifest, (filesystem, root) = json.loads(manifest_json), resolve_filesystem(
            self.uri
        )
        with filesystem.open_input_stream(
            f"{root}/dictionary.zst", compression=None
        ) as stream:
            dictionary = stream.readall()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary of {self.uri} is not the one that its manifest names"
            )
        return Codec(dictionary, manifest["id_type"])


def _train_codec(documents: DataFrame, tokenizer: BroadcastTokenizer) -> Codec:
    id_type = "<u2" if tokenizer.id_limit <= 1 << 16 else ID_DTYPE

    def serialize_samples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in tokenizer.encode(batches):
            samples = [
                doc_tokens[:SAMPLE_IDS].astype(id_type).tobytes()
                for doc_tokens in np.split(token_ids, offsets[1:-1])
            ]
            yield pa.record_batch(
                {"doc_id": doc_ids, "sample": pa.array(samples, pa.binary())}
            )

    sampled_ids = (
        documents.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
    )
    table = (
        documents.join(F.broadcast(sampled_ids), "doc_id")
        .mapInArrow(serialize_samples, "doc_id long, sample binary")
        .toArrow()
    )
    samples = table.sort_by("doc_id")["sample"].to_pylist()
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=64, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, which can be any bytes.
        dictionary = MAGIC + b"".join(samples)[:DICTIONARY_BYTES]
    return Codec(dictionary, id_type)


def _write_shards(
    encoded_batches: Iterable[tuple], uri: str, codec: Codec, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write one task's documents and yield their frame metadata, rolling over to a new shard at `shard_bytes`."""
    (filesystem, root), compressor, encoded_batches = (
        resolve_filesystem(uri),
        codec.compressor(),
        iter(encoded_batches),
    )
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for shard_number, batch in enumerate(encoded_batches):
        shard_name = f"{partition_id:07d}-{shard_number:07d}-{attempt_id}.bin"
        bytes_written = len(codec.header)
        tokens_written = 0
        with filesystem.open_output_stream(
            f"{root}/shards/{shard_name}", compression=None
        ) as stream:
            stream.write(codec.header)
            while batch is not None:
                doc_ids, token_ids, offsets = batch
                documents = np.split(token_ids.astype(codec.id_type), offsets[1:-1])
                frames = [
                    compressor.compress(document.tobytes()) for document in documents
                ]
                stream.write(b"".join(frames))
                frame_offsets = bytes_written + lengths_to_offsets(
                    np.array([len(frame) for frame in frames])
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "n_tokens": np.diff(offsets),
                        "shard": pa.repeat(shard_name, len(frames)),
                        "offset": frame_offsets[:-1],
                        "size": np.diff(frame_offsets),
                        "shard_start": tokens_written + offsets[:-1],
                    }
                )
                bytes_written, tokens_written = int(
                    frame_offsets[-1]
                ), tokens_written + len(token_ids)
                batch = (
                    next(encoded_batches, None) if bytes_written < shard_bytes else None
                )


def _read_frames(entries: pa.RecordBatch, uri: str, codec: Codec) -> pa.RecordBatch:
    """Decode the frames for the given index rows, coalescing contiguous frames into a single read."""
    (filesystem, root), decompressor, payloads = (
        resolve_filesystem(uri),
        codec.decompressor(),
        [],
    )
    locations = zip(
        *(entries[name].to_pylist() for name in ("shard", "offset", "size")),
        strict=True,
    )
    for shard, frames in groupby(locations, key=lambda location: location[0]):
        _, offsets, sizes = map(np.array, zip(*frames, strict=True))
        gap_indices = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
        with filesystem.open_input_file(f"{root}/shards/{shard}") as file:
            if file.read_at(len(codec.header), 0) != codec.header:
                raise ValueError(
                    f"shard {shard} was not written with this store's dictionary"
                )
            for read_offset, lengths in zip(
                offsets[np.append(0, gap_indices)],
                np.split(sizes, gap_indices),
                strict=True,
            ):
                data, bounds = (
                    file.read_at(lengths.sum(), read_offset),
                    lengths_to_offsets(lengths).tolist(),
                )
                payloads += [
                    decompressor.decompress(data[start:end])
                    for start, end in pairwise(bounds)
                ]
    token_counts = (
        np.array([len(payload) for payload in payloads])
        // np.dtype(codec.id_type).itemsize
    )
    token_ids = binary_array(
        np.frombuffer(b"".join(payloads), codec.id_type).astype(ID_DTYPE),
        lengths_to_offsets(token_counts),
    )
    return pa.record_batch(
        {
            "doc_id": entries["doc_id"],
            "start": entries["start"],
            "n_tokens": token_counts,
            "ids": token_ids,
        }
    )
