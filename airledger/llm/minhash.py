"""Compute word shingle sets and their SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from dataclasses import dataclass
from math import ceil, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from airledger.llm.arrays import (
    SLICE_BYTES,
    to_bytes_and_offsets,
    splitmix64,
    lengths_to_offsets,
    hash_runs,
)

EMPTY_SLOT = np.iinfo(np.uint64).max
# A signature value is the rank of its slot in the element's permutation, followed by this many random bits.
FRACTION_BITS = np.uint64(48)
# Chunk size for hashing words and permuting elements, independent of text length.
PART_SIZE = SLICE_BYTES // 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent` percent.
    A pair at the threshold shares no bucket with probability (1 - 0.75 ** rows) ** bands, or 5e-6 by default. At a
    similarity of 0.8 this false negative rate is 5e-8.
    """

    width: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4

    def reached(
        self, intersection_size: Column, size_a: Column, size_b: Column
    ) -> Column:
        return (100 + self.percent) * intersection_size >= self.percent * (
            size_a + size_b
        )

    def bands_of(self, rows: int) -> int:
        """Return the number of bands of `rows` rows needed for an equal or lower false negative rate."""
        threshold = self.percent / 100
        return (
            ceil(
                self.bands * log1p(-(threshold**self.rows)) / log1p(-(threshold**rows))
            )
            if threshold < 1
            else 1
        )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, and the count per text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words is one shingle.
    """
    word_hashes, word_offsets = _word_hashes(texts)
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    offsets = lengths_to_offsets(counts)
    hashes = np.zeros(offsets[-1], np.uint64)
    for chunk_start in range(0, len(hashes), PART_SIZE):
        chunk = hashes[chunk_start : chunk_start + PART_SIZE]
        shingle_indices = np.arange(chunk_start, chunk_start + len(chunk))
        text_indices = np.repeat(
            np.arange(len(counts)),
            np.diff(offsets.clip(chunk_start, chunk_start + len(chunk))),
        )
        starts = shingle_indices + (word_offsets - offsets)[text_indices]
        ends = word_offsets[text_indices + 1]
        for shift in range(width):
            chunk[:] = splitmix64(
                chunk
                ^ word_hashes.take(starts + shift, mode="clip")
                * (starts + shift < ends)
            )
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[offsets] = True
    return hashes[is_distinct[:-1]], np.diff(
        np.searchsorted(np.flatnonzero(is_distinct), offsets)
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offset of each text in that array."""
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    # Pad each text with spaces so that words do not merge across text boundaries.
    data, offsets = np.insert(data, offsets, ord(" ")), offsets + np.arange(
        len(offsets)
    )
    is_whitespace = (data == ord(" ")) | (data - np.uint8(9) <= 4)
    word_bounds = (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(
        -1, 2
    )
    chunks = np.split(word_bounds, range(PART_SIZE, len(word_bounds), PART_SIZE))
    hashes = [
        hash_runs(data, chunk[:, 0], chunk[:, 1] - chunk[:, 0]) for chunk in chunks
    ]
    return np.concatenate(hashes), np.searchsorted(word_bounds[:, 0], offsets)


def super_minhash(elements: np.ndarray, sizes: np.ndarray, n_slots: int) -> np.ndarray:
    """Compute a signature of `n_slots` values for each set.

    Two signatures agree in a slot with probability equal to the Jaccard similarity of their sets. Each element
    generates its own permutation of the slots, one Fisher-Yates step per round, with `round + fraction` as the
    candidate minimum for the slot it draws. One element is therefore unlikely to supply many minima, which reduces the
    variance. Later rounds produce larger values, so a set terminates early once all its slots are filled. A large set
    needs only one round.
    """
    signatures = np.full((len(sizes), n_slots), EMPTY_SLOT)
    offsets = lengths_to_offsets(sizes)
    for start in range(0, len(elements), PART_SIZE):
        chunk = elements[start : start + PART_SIZE]
        sizes_in_chunk = np.diff(offsets.clip(start, start + PART_SIZE))
        np.minimum(
            signatures,
            _compute_signatures(chunk, sizes_in_chunk, n_slots),
            out=signatures,
        )
    return signatures


def _compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, n_slots: int
) -> np.ndarray:
    signatures = np.full((len(sizes), n_slots), EMPTY_SLOT)
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(elements)
    )
    active = np.flatnonzero(sizes)
    perm_offsets = np.arange(len(elements)) * n_slots
    sig_offsets = np.repeat(active, sizes[active]) * n_slots
    for rank in range(n_slots):
        elements = splitmix64(elements)
        # The high bits select one of the remaining slots, and the low bits are the fraction.
        choice = (elements >> FRACTION_BITS) * np.uint64(n_slots - rank) >> (
            64 - FRACTION_BITS
        )
        swap_indices = perm_offsets + rank + choice.view(np.int64)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + rank]
        candidates = np.uint64(rank) << FRACTION_BITS | elements & (
            np.uint64(1) << FRACTION_BITS
        ) - np.uint64(1)
        np.minimum.at(signatures.reshape(-1), sig_offsets + slots, candidates)
        unfinished = signatures[active].max(axis=1, initial=0) == EMPTY_SLOT
        if not unfinished.any():
            break
        if not unfinished.all():
            mask = np.repeat(unfinished, sizes[active])
            elements = elements[mask]
            perm_offsets = perm_offsets[mask]
            sig_offsets = sig_offsets[mask]
            active = active[unfinished]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of consecutive slots to an LSH bucket key, using a different seed per band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = splitmix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)
