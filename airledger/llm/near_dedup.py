"""Group near-duplicate documents using SuperMinHash LSH, verification on full shingle sets, and union-find.

1. Documents with identical shingle sets collapse into one equivalence class, so exact duplicates add no further cost.
2. Classes that agree in a band share a bucket. Each class is verified against its most frequent bucket leader, which
   connects even a very large cluster of near-duplicates with one comparison per member.
3. A bucket whose members are now all in one component is resolved. Of the rest, small buckets compare all
   cross-component pairs, and large buckets generate candidate pairs through `Crowd`.

No bucket is capped or dropped, and every edge is verified by its exact similarity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    list_array_from_lengths,
    lengths_to_offsets,
    slice_batches,
)
from airledger.llm.crowds import MAX_SMALL_BUCKET_SIZE, Crowd
from airledger.llm.documents import (
    TEXT_KEY,
    select_versioned_texts,
    select_texts,
    exclude_documents,
)
from airledger.llm.minhash import (
    SimilarityConfig,
    band_keys,
    shingle_sets,
    super_minhash,
)
from airledger.llm.union_find import Components
from airledger.operators.skew import broadcast_if_small, lookup_join, salted_join
from airledger.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_count,
    materialize_and_clean_up,
)

PAIRS_PER_REPLICA = 64
SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"
SHINGLE_SET_SCHEMA = "doc_id long, version long, shingles array<long>"


def group_near_duplicates(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `n_shingles`, `component_id` (the minimum `doc_id` in its component) and `kept` flag.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width is one shingle; a
    null or blank text has no shingles and matches nothing. Rows with the same id are versions of one document, and a
    match on any version links that document. Rows with a null id are omitted. Long texts are shingled in chunks, but
    a task still needs memory for a few copies of the shingle set, at 8 bytes per word.
    """
    return materialize_and_clean_up(
        documents_df.sparkSession,
        lambda: _assign_components(select_versioned_texts(documents_df), config),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, unchanged.

    `earlier` optionally provides the pre-edit `text` of some `doc_id`s. These versions are matched too, so a duplicate
    is still detected if an edit removed the content that two documents shared.
    """
    versions_df = (
        documents_df
        if earlier is None
        else select_texts(documents_df).union(select_texts(earlier))
    )
    return exclude_documents(
        documents_df, group_near_duplicates(versions_df, config).where(~F.col("kept"))
    )


def _assign_components(documents_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches_df = materialize(_compute_sketches(documents_df, config))
    non_empty_df = sketches_df.where("n_shingles > 0")
    by_digest = non_empty_df.groupBy("digest")
    classes_df = materialize(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets")
        )
    )
    members_df = _bucket_members(classes_df)
    shingles_df = materialize(_compute_shingle_sets(documents_df, members_df, config))

    leader_counts_df = (
        members_df.where("leader < doc_id").groupBy("doc_id", "leader").count()
    )
    top_leaders_df = leader_counts_df.groupBy("doc_id").agg(
        F.min(F.struct(-F.col("count"), "leader"))["leader"].alias("a")
    )
    leader_pairs_df = materialize(
        top_leaders_df.select("a", F.col("doc_id").alias("b"))
    )
    initial_edges_df = _verify_pairs(leader_pairs_df, shingles_df, config).union(
        _version_links(sketches_df, classes_df)
    )
    components = Components.singletons(documents_df.sparkSession).joined_by(
        initial_edges_df
    )

    labeled_members_df = components.label(members_df)
    candidates_df = _small_bucket_pairs(labeled_members_df).join(
        leader_pairs_df, ["a", "b"], "left_anti"
    )
    unresolved = _large_bucket_members(labeled_members_df)
    if unresolved.count:
        pair_generator = Crowd.of(
            shingles_df.join(broadcast_if_small(unresolved), "doc_id", "left_semi"),
            components,
            config,
        )
        components = components.joined_by(
            _verify_pairs(
                materialize(pair_generator.hub_pairs(components)), shingles_df, config
            )
        )
        candidates_df = candidates_df.union(pair_generator.pairs(components))
    components = components.joined_by(
        _verify_pairs(materialize(candidates_df.distinct()), shingles_df, config)
    )

    labels_df = components.label(classes_df).select("digest", "component")
    columns = ["doc_id", "n_shingles", F.col("component").alias("component_id")]
    grouped_df = salted_join(
        non_empty_df.drop("buckets"), labels_df, ["digest"]
    ).select(*columns)
    empty_texts_df = components.label(
        sketches_df.where("n_shingles = 0").drop("buckets")
    ).select(*columns)
    return grouped_df.union(empty_texts_df).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def _compute_sketches(documents_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    width = config.width
    n_bands = config.bands
    n_slots = config.bands * config.rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, sizes = shingle_sets(batch["text"], width)
            digests = [
                xxhash.xxh3_128_digest(shingles.tobytes())
                for shingles in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
            ]
            keys = band_keys(super_minhash(hashes, sizes, n_slots), n_bands)
            buckets = list_array_from_lengths(
                np.full(len(batch), n_bands), keys.ravel()
            )
            yield pa.record_batch(
                dict(
                    doc_id=batch["doc_id"],
                    n_shingles=sizes,
                    digest=digests,
                    buckets=buckets,
                )
            )

    return documents_df.mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _bucket_members(classes_df: DataFrame) -> DataFrame:
    """Return the `doc_id`s in each non-singleton `bucket`, with the bucket's `size` and minimum id as `leader`."""
    entries_df = classes_df.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return materialize(
        salted_join(entries_df, buckets_df.where("size > 1"), ["bucket"])
    )


def _compute_shingle_sets(
    documents_df: DataFrame, members_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the full `shingles` of the documents in `members_df`. Recomputing is cheaper than storing every set."""
    width = config.width

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, sizes = shingle_sets(batch["text"], width)
            yield batch.select(TEXT_KEY).append_column(
                "shingles", list_array_from_lengths(sizes, hashes.view(np.int64))
            )

    ids_df = broadcast_if_small(
        materialize_with_count(members_df.select("doc_id").distinct())
    )
    return (
        documents_df.join(ids_df, "doc_id", "left_semi")
        .mapInArrow(shingle_batches, SHINGLE_SET_SCHEMA)
        .dropDuplicates(TEXT_KEY)
    )


def _verify_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold.

    Either join key may be heavily skewed, so both are salted: each shingle set is replicated once for every
    `PAIRS_PER_REPLICA` pairs it appears in.
    """
    replicated_dfs = {}
    for side, other_side in ("ba", "ab"):
        salt_counts = materialize_with_count(
            pairs_df.groupBy(side).agg(
                F.ceil(F.count("*") / PAIRS_PER_REPLICA).alias("n_salts")
            )
        )
        side_df = shingles_df.select(
            F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")
        )
        salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
        replicated_dfs[side] = (
            side_df.join(broadcast_if_small(salt_counts), side)
            .withColumn(f"salt_{side}", salts)
            .drop("n_salts")
        )
        salt = F.pmod(F.xxhash64(other_side), "n_salts")
        pairs_df = (
            lookup_join(pairs_df, salt_counts, [side])
            .withColumn(f"salt_{side}", salt)
            .drop("n_salts")
        )
    joined_df = pairs_df.join(replicated_dfs["b"], ["b", "salt_b"]).join(
        replicated_dfs["a"], ["a", "salt_a"]
    )
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return joined_df.where(
        config.reached(intersection_size, F.size("set_a").cast("long"), F.size("set_b"))
    ).select("a", "b")


def _version_links(sketches_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return edges linking each id with multiple distinct shingle sets (`b`) to each set's class representative (`a`)."""
    digest_hash = F.xxhash64("digest")
    multi_version_df = (
        sketches_df.groupBy("doc_id")
        .agg((F.min(digest_hash) < F.max(digest_hash)).alias("varies"))
        .where("varies")
    )
    versions_df = (
        sketches_df.join(multi_version_df, "doc_id")
        .select("digest", F.col("doc_id").alias("b"))
        .distinct()
    )
    representatives_df = classes_df.select("digest", F.col("doc_id").alias("a"))
    return salted_join(materialize(versions_df), representatives_df, ["digest"]).select(
        "a", "b"
    )


def _small_bucket_pairs(labeled_members_df: DataFrame) -> DataFrame:
    """Return the candidate pairs (`a` < `b`) that share a small bucket but are in different components."""
    by_bucket = labeled_members_df.where(
        F.col("size") <= MAX_SMALL_BUCKET_SIZE
    ).groupBy("bucket")
    member_lists_df = by_bucket.agg(
        F.collect_list(F.struct("doc_id", "component")).alias("all")
    )
    all_pairs_df = member_lists_df.select("all", F.explode("all").alias("x")).select(
        "x", F.explode("all").alias("y")
    )
    cross_component_df = all_pairs_df.where(
        "x.component != y.component AND x.doc_id < y.doc_id"
    )
    return cross_component_df.select("x.doc_id", "y.doc_id").toDF("a", "b")


def _large_bucket_members(labeled_members_df: DataFrame) -> MaterializedResult:
    """Return the distinct `doc_id`s in large buckets that span multiple components."""
    large_buckets_df = labeled_members_df.where(F.col("size") > MAX_SMALL_BUCKET_SIZE)
    unresolved_df = (
        large_buckets_df.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return materialize_with_count(
        lookup_join(large_buckets_df, unresolved_df, ["bucket"])
        .select("doc_id")
        .distinct()
    )
