"""Pack tokenized documents into fixed-capacity sequences with little padding.

Documents are split only if they exceed the capacity. Only the histogram of piece lengths is collected to the driver,
which computes packing patterns and their repeat counts. A piece's rank among pieces of the same length then determines
its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.arrays import binary_array, spans
from airledger.llm.documents import quoted, select_texts
from airledger.llm.packing_plan import Pattern, plan_patterns
from airledger.llm.tokens import ID_DTYPE, BroadcastTokenizer
from airledger.operators.skew import BLOCKS_PER_TASK, task_count
from airledger.scratch import materialize

SEQUENCE_CAPACITY = 2048
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    documents_df: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids`, which holds little-endian unsigned 32-bit token ids.
    A null or empty text yields one piece containing only the end token.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in tokenizer.encode(batches):
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            starts = spans(np.zeros_like(piece_counts), piece_counts) * capacity
            bounds = np.append(offsets[doc_indices] + starts, len(token_ids))
            columns = [
                doc_ids.take(doc_indices),
                starts,
                np.diff(bounds),
                token_counts[doc_indices],
                binary_array(token_ids, bounds),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_texts(documents_df).mapInArrow(split_batches, PIECE_SCHEMA)


def assign_pieces_to_sequences(
    pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` in it, with no gaps. Other columns are preserved.

    Every row is assigned, including duplicates. Raises `ValueError` if a `length` is not between 1 and `capacity`.
    Ranks are computed in hash blocks to avoid skew, since many pieces are full length. Only the final join shuffles
    the payload columns.
    """
    spark = pieces_df.sparkSession
    payload_df = pieces_df.drop("sequence_id", "offset")
    piece_struct = F.struct(*map(quoted, payload_df.columns)).alias("piece")
    # Row ids distinguish duplicate rows. They are nondeterministic, so materialize them before use.
    numbered_df = materialize(
        payload_df.select(F.monotonically_increasing_id().alias("number"), piece_struct)
    )
    block = F.pmod(
        F.xxhash64("piece.doc_id", "piece.start"),
        F.lit(BLOCKS_PER_TASK * task_count(spark)),
    )
    blocked_df = numbered_df.select(
        "number", "piece.doc_id", "piece.start", "piece.length", block.alias("block")
    )
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in blocked_df.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    block_sizes_df = blocked_df.groupBy("length", "block").count()
    block_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - F.col("count")
    rank_in_block = (
        F.row_number().over(
            Window.partitionBy("length", "block").orderBy("doc_id", "start", "number")
        )
        - 1
    )
    ranked_df = blocked_df.join(
        block_sizes_df.withColumn("before", block_offset).hint("shuffle_hash"),
        ["length", "block"],
    )
    ranked_df = ranked_df.select(
        "number", "length", (F.col("before") + rank_in_block).alias("rank")
    )

    # Safe to broadcast: the size of the slot table depends only on the capacity.
    slots_df = F.broadcast(
        spark.createDataFrame(_build_slot_table(plan_patterns(histogram)))
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    assignments_df = ranked_df.join(slots_df, "length").where(
        (rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank"))
    )
    assignments_df = assignments_df.select(
        "number",
        (
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, F.col("copies"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + rank_in_slot % F.col("copies") * F.col("length")
        ).alias("offset"),
    )
    return numbered_df.join(assignments_df.hint("shuffle_hash"), "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    assigned_df: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and its pieces' `doc_ids` and `lengths` in order.

    A sequence whose length is a power of two is not padded, so that it can go into a batch of shorter sequences.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    pad_bytes = np.array(pad_id, ID_DTYPE).tobytes()
    padded_ids = F.when(F.bit_count("n_tokens") == 1, token_ids).otherwise(
        F.rpad(token_ids, capacity * len(pad_bytes), F.lit(pad_bytes))
    )
    piece_columns = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    ]
    return sequences_df.select(
        "sequence_id", "n_tokens", *piece_columns, padded_ids.alias("ids")
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build one row per pattern and length, with its rank range, copies per sequence, first sequence id and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T.copy()),
        SLOT_COLUMNS,
    )
