"""Candidate pair generation for oversized LSH buckets, whose documents are similar but mostly not near-duplicates.

Generating all pairs in such a bucket is quadratic in its size. There are three common cases, each handled differently:

- Documents that share a passage but are otherwise distinct are pruned by an exact prefix filter.
- Edited copies of one text all pass that filter pairwise. Verifying each against a hub document first merges the
  lightly edited copies into one component, and pairs within a shingle's largest component are never generated. A
  heavily edited copy can only match a smaller set, so each shingle's bucket is partitioned by set size.
- Templated documents filled from a few values have no rare shingle to filter on. They are split using more and longer
  LSH bands, until verifying the remaining pairs is cheaper than adding bands.

Pairs are always counted before they are generated. The additional bands have a false negative rate no higher than
that of the initial bands.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.arrays import flatten_lists, splitmix64, slice_batches
from airledger.llm.documents import TEXT_KEY
from airledger.llm.minhash import PART_SIZE, SimilarityConfig, band_keys, super_minhash
from airledger.llm.union_find import Components
from airledger.operators.skew import (
    HOT_KEY_ROWS,
    broadcast_if_small,
    salted_join,
    task_count,
)
from airledger.scratch import materialize, materialize_with_count

# Up to this size, an unresolved bucket has fewer pairs than its members have shingles.
MAX_SMALL_BUCKET_SIZE = 8
# Approximate cost of joining and verifying one pair, relative to the cost of one bucket entry.
PAIR_COST = 4
# Approximate relative width of a size bin. Sizes within a bin are not distinguished until pairs are generated.
SIZE_STEP = 0.01
SIGNATURE_SLOTS = 256
BAND_ENTRY_SCHEMA = "key long, doc_id long, component long, n long, rest long"


@dataclass(frozen=True)
class Meetings:
    """Shingle sets bucketed by a shingle or band `key`, with the number of candidate pairs in each bucket.

    `entries` holds the bucket members: `n` is the set size, and `rest` is the maximum overlap with another set if this
    is their first shared key. `keys` holds `n_pairs` per bucket. At least one entry of each pair has `is_host` set.
    """

    entries: DataFrame
    keys: DataFrame

    @classmethod
    def of(cls, entries: DataFrame) -> "Meetings":
        entries = materialize(entries)
        by_component = entries.groupBy("key", "component")
        component_counts = by_component.agg(
            F.count("*").alias("size"), F.count_if("is_host").alias("hosts")
        )
        largest = F.max(F.struct("size", "hosts", "component"))
        n_pairs = F.sum("size") * F.sum("hosts") - largest["size"] * largest["hosts"]
        aggregates = (
            F.sum("size").alias("size"),
            largest["component"].alias("largest"),
            n_pairs.alias("n_pairs"),
        )
        return cls(
            entries,
            materialize(
                component_counts.groupBy("key").agg(*aggregates).where("n_pairs > 0")
            ),
        )

    def where(self, condition: Column) -> "Meetings":
        return Meetings(self.entries, self.keys.where(condition))

    def count(self) -> int:
        return self.keys.agg(F.sum("n_pairs")).first()[0] or 0

    def attending(self) -> DataFrame:
        return salted_join(self.entries, self.keys, ["key"])

    def joined(self) -> DataFrame:
        """Join each entry `x` to each host `y` with the same key, unless both are in the key's largest component."""
        bucket_entries = materialize(self.attending())
        in_largest_component = F.col("component") == F.col("largest")
        n_salts = F.least(
            F.ceil(F.col("n_pairs") / HOT_KEY_ROWS),
            F.lit(task_count(bucket_entries.sparkSession)),
        )
        salt = F.pmod(F.xxhash64("doc_id"), n_salts)
        probes = bucket_entries.select(
            "key",
            in_largest_component.alias("side"),
            salt.alias("salt"),
            _entry_struct().alias("x"),
        )
        hosts = bucket_entries.where("is_host").select(
            "key",
            F.explode(
                F.when(in_largest_component, F.lit([False])).otherwise(
                    F.lit([False, True])
                )
            ).alias("side"),
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt"),
            _entry_struct().alias("y"),
        )
        return probes.join(hosts, ["key", "side", "salt"])


@dataclass(frozen=True)
class Crowd:
    """The shingle `sets` of documents in oversized buckets, and their `prefixes` for prefix filtering."""

    sets: DataFrame
    prefixes: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def of(
        cls, sets: DataFrame, components: Components, similarity: SimilarityConfig
    ) -> "Crowd":
        """Compute the prefix of each set (Xiao et al., 2008), stored as one row per set.

        Shingles are globally ordered by the number of components containing them, rarest first. If each of two sets
        has `rest` shingles remaining at their first shared shingle, their overlap is at most the smaller `rest`.
        Documents that only share a passage overlap too late in this order to reach the threshold. Shingles found in
        a single component cannot connect components and are ordered first.
        """
        labeled_sets = materialize(components.label(sets)).withColumn(
            "n", F.size("shingles").cast("long")
        )
        entries = labeled_sets.select(
            *TEXT_KEY, "component", "n", F.explode("shingles").alias("key")
        )
        aggregates = F.count_distinct("component").alias("holders"), F.min("n").alias(
            "smallest"
        )
        shared_shingles = entries.groupBy("key").agg(*aggregates).where("holders > 1")
        max_overlap = (
            F.row_number()
            .over(Window.partitionBy(*TEXT_KEY).orderBy(F.desc("holders"), "key"))
            .cast("long")
        )
        ranked = salted_join(
            entries.drop("component"), shared_shingles, ["key"]
        ).withColumn("rest", max_overlap)
        max_overlap, set_size = F.col("rest"), F.col("n")
        in_prefix = similarity.reached(
            max_overlap, set_size, max_overlap
        ) & similarity.reached(max_overlap, set_size, F.col("smallest"))
        by_set = ranked.where(in_prefix).groupBy(*TEXT_KEY, "n")
        return cls(
            sets,
            materialize(
                by_set.agg(F.collect_list(F.struct("key", "rest")).alias("prefix"))
            ),
            similarity,
        )

    def hub_pairs(self, components: Components) -> DataFrame:
        """Pair each set with each prefix shingle's hub: the set with the least unique content, the likeliest match."""
        entries = self._entries(components)
        hub_priority = F.struct(F.col("rest") / F.col("n"), "n", "doc_id")
        hubs = entries.groupBy("key").agg(
            F.max_by(_entry_struct(), hub_priority).alias("y")
        )
        return self._possible(
            salted_join(
                entries.select("key", _entry_struct().alias("x")), hubs, ["key"]
            )
        ).distinct()

    def pairs(self, components: Components) -> DataFrame:
        """Return candidate pairs (`a` < `b`) from different components, including the near-duplicates between them."""
        shingle_buckets = Meetings.of(self._by_size(self._entries(components)))
        is_oversized = F.col("n_pairs") > MAX_SMALL_BUCKET_SIZE * F.col("size")
        split_buckets = self._split_further(shingle_buckets.where(is_oversized))
        return self._possible(
            shingle_buckets.where(~is_oversized).joined().union(split_buckets.joined())
        )

    def _entries(self, components: Components) -> DataFrame:
        return components.label(self.prefixes).select(
            "doc_id", "component", "n", F.inline("prefix")
        )

    def _by_size(self, entries: DataFrame) -> DataFrame:
        """Partition each shingle's bucket by the size of the smaller set in a matching pair (the host).

        A host can reach the threshold even against a set of its own size. The larger set probes each size bin that it
        could match.
        """
        set_size = F.col("n")
        percent = self.similarity.percent
        max_match_size = (
            F.call_function("div", (100 + percent) * F.col("rest"), F.lit(percent))
            - set_size
        )
        size_bin = F.floor(F.log(set_size) / SIZE_STEP)
        hosts = entries.where(max_match_size >= set_size).groupBy(
            "key", size_bin.alias("step")
        )
        bin_bounds = hosts.agg(
            F.min(set_size).alias("smallest"), F.max(max_match_size).alias("reach")
        )
        bins_by_key = bin_bounds.groupBy("key").agg(
            F.collect_list(F.struct("step", "smallest", "reach")).alias("sizes")
        )
        matching_bins = F.filter(
            "sizes",
            lambda bounds: (bounds["smallest"] <= F.least(set_size, max_match_size))
            & (bounds["reach"] >= set_size),
        )
        probes = salted_join(entries, bins_by_key, ["key"]).withColumn(
            "step", F.explode(matching_bins["step"])
        )
        is_host = (max_match_size >= set_size) & (size_bin == F.col("step"))
        return probes.withColumns(
            {"key": F.xxhash64("key", "step"), "is_host": is_host}
        ).drop("sizes", "step")

    def _possible(self, entry_pairs: DataFrame) -> DataFrame:
        x, y = F.col("x"), F.col("y")
        can_match = self.similarity.reached(
            F.least(x["rest"], y["rest"]), x["n"], y["n"]
        )
        doc_ids = (x.doc_id, y.doc_id)
        candidates = entry_pairs.where(can_match & (x["component"] != y["component"]))
        return candidates.select(
            F.least(*doc_ids).alias("a"), F.greatest(*doc_ids).alias("b")
        )

    def _split_further(self, oversized: Meetings) -> Meetings:
        """Return the cheapest bucketing of these sets: either the current buckets or longer LSH bands.

        For each band length, the total pair count is estimated from the bands of a single signature.
        """
        members = materialize_with_count(
            oversized.attending().select("doc_id", "component").distinct()
        )
        sets = self.sets.join(broadcast_if_small(members), "doc_id")
        similarity = self.similarity
        best_rows_per_band = None
        min_cost = PAIR_COST * oversized.count()
        for rows_per_band in count(2 * similarity.rows, similarity.rows):
            n_bands = similarity.bands_of(rows_per_band)
            if members.count * n_bands >= min_cost:
                break
            sample_buckets = Meetings.of(
                _band_entries(
                    sets, rows_per_band, _bands_per_signature(rows_per_band), salt=0
                )
            )
            cost = n_bands * (
                members.count
                + PAIR_COST
                * sample_buckets.count()
                / _bands_per_signature(rows_per_band)
            )
            if cost < min_cost:
                best_rows_per_band, min_cost = rows_per_band, cost
        if best_rows_per_band is None:
            return oversized
        band_buckets = Meetings.of(
            _band_entries(
                sets,
                best_rows_per_band,
                similarity.bands_of(best_rows_per_band),
                salt=1,
            )
        )
        return min(oversized, band_buckets, key=Meetings.count)


def _entry_struct() -> Column:
    return F.struct("doc_id", "component", "n", "rest")


def _bands_per_signature(rows_per_band: int) -> int:
    return max(SIGNATURE_SLOTS // rows_per_band, 1)


def _band_entries(
    sets: DataFrame, rows_per_band: int, n_bands: int, salt: int
) -> DataFrame:
    """Hash each set into `n_bands` LSH bands of `rows_per_band` slots, taken from independent signatures.

    The number of bands is rounded up to a whole number of signatures.
    """
    bands_per_signature = _bands_per_signature(rows_per_band)
    seeds = splitmix64(
        np.arange(ceil(n_bands / bands_per_signature), dtype=np.uint64)
        + np.uint64(2 * rows_per_band + salt << 32)
    )

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles", PART_SIZE):
            sizes, shingles = flatten_lists(batch["shingles"])
            row_indices = np.repeat(np.arange(len(batch)), bands_per_signature)
            columns = {
                name: batch[name].take(row_indices) for name in ("doc_id", "component")
            }
            columns |= dict.fromkeys(("n", "rest"), sizes[row_indices].astype(np.int64))
            for seed in seeds:
                signatures = super_minhash(
                    shingles.view(np.uint64) ^ seed,
                    sizes,
                    bands_per_signature * rows_per_band,
                )
                yield pa.record_batch(
                    {
                        "key": band_keys(signatures, bands_per_signature).ravel(),
                        **columns,
                    }
                )

    return sets.mapInArrow(compute_bands, BAND_ENTRY_SCHEMA).withColumn(
        "is_host", F.lit(True)
    )
