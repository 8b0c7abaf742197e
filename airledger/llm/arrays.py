"""Small NumPy and Arrow helpers for the operators that work on whole batches of text inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on this much text at once, or on one document if that is longer. Work arrays are tens of times as large.
SLICE_BYTES = 1 << 20


def slice_bounds(
    values: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """The start and length of consecutive slices of texts or lists, each of about `limit` bytes or elements."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    ends = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // limit, prepend=-1))
    return zip(
        starts.tolist(), np.diff(starts, append=len(values)).tolist(), strict=True
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches that each hold about `limit` bytes or elements of `column`."""
    for batch in batches:
        for start, length in slice_bounds(batch[column], limit):
            yield batch.slice(start, length)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and at last where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all runs `start` to `start + length`, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_runs(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each non-empty run of code points or bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    positions = spans(starts, lengths)
    within = (positions - np.repeat(starts, lengths)).view(np.uint64)
    return splitmix64(
        np.add.reduceat(
            splitmix64(within << np.uint64(32) | symbols[positions]),
            lengths_to_offsets(lengths)[:-1],
        )
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary array, with nulls as empty, and the offsets of its values in them."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of `data` between consecutive `offsets`, which count its elements."""
    bounds = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )


def list_array_from_row_indices(
    owners: np.ndarray, n_rows: int, values: pa.Array | np.ndarray
) -> pa.Array:
    """One list per row, from values that are sorted by the row that owns them."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_rows + 1)).astype(np.int32), values
    )


def list_array_from_lengths(
    lengths: np.ndarray, values: pa.Array | np.ndarray
) -> pa.Array:
    """Consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of some lists of numbers, with nulls as empty, and all their values."""
    return lists.value_lengths().fill_null(0).to_numpy(), lists.flatten().to_numpy()
