"""Checksums of formatted conversations, used to verify that formatting preserves turns and loss masks."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import slice_batches
from airledger.llm.chat import parse_messages, unescape
from airledger.operators.skew import broadcast_if_small
from airledger.scratch import materialize_with_count

DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
BATCH_ROWS = 4096


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss text from `text` and `loss_spans` only.

    A turn is hashed as its role and its text, each followed by a newline. Text in loss spans is unescaped first.
    Hashing is sequential, so each conversation is streamed through a single task, one segment at a time. Only
    multi-row conversations are shuffled. `formatted` is scanned three times, so it should be materialized.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            segment for batch in slice_batches(batches) for segment in batch.to_pylist()
        )
        rows = (
            _digest_conversation(conv_id, conv_segments)
            for conv_id, conv_segments in groupby(segments, itemgetter("conv_id"))
        )
        while chunk := list(islice(rows, BATCH_ROWS)):
            batch = pa.RecordBatch.from_pylist(chunk)
            yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))

    multi_row_counts = (
        formatted.groupBy(F.col("conv_id").alias("divided")).count().where("count > 1")
    )
    multi_row_ids = broadcast_if_small(materialize_with_count(multi_row_counts))
    join_condition = F.col("conv_id").eqNullSafe(F.col("divided"))
    multi_row_segments = formatted.join(
        multi_row_ids, join_condition, "left_semi"
    ).repartition("conv_id")
    sorted_segments = multi_row_segments.sortWithinPartitions(
        "conv_id", "part", "segment"
    )
    return (
        formatted.join(multi_row_ids, join_condition, "left_anti")
        .union(sorted_segments)
        .mapInArrow(digest_batches, DIGEST_SCHEMA)
    )


def _digest_conversation(conv_id: int, segments: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for segment in segments:
        formatted_chars += len(segment["text"])
        for role, text in parse_messages(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
