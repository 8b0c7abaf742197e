"""Frequent phrases of a corpus, represented as a weighted, compacted de Bruijn graph.

Each n-gram of `longest` words within a text segment is an *edge* from its prefix *node* (all but the last word) to its
suffix node (all but the first), weighted by frequency. Shorter phrases are never counted directly. Each occurrence is
either followed by a word or ends its segment, so the count is the outgoing weight plus the number of segment endings.

Edges and segment endings are shuffled once, partitioned by *stem*: the first word, extended by as many words as needed
to split up a hot prefix. All phrases that start with a stem are then aggregated in one task, so infrequent ones can be
pruned locally. Only hot prefixes are aggregated across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array_from_lengths,
    lengths_to_offsets,
    slice_batches,
    spans,
)
from airledger.operators.skew import (
    BLOCKS_PER_TASK,
    HOT_KEY_ROWS,
    HOT_KEY_SHARE,
    task_count,
)
from airledger.scratch import materialize, materialize_and_clean_up

UNDETERMINED_LANG = "und"
PIECE_ENDS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
# Each task pre-aggregates edges in blocks of this many bytes of text, or this many words for longer documents.
BLOCK_BYTES, BLOCK_WORDS = 4 << 20, 1 << 19
# Fraction of documents sampled to detect hot prefixes. Affects only partitioning, never edge weights.
SAMPLE_SHARE = 0.01
# A prefix is hot if it is a hot key or would fill this fraction of a partition, and is sampled at least this often.
PARTITION_SHARE, SAMPLED_USES = 0.25, 10
# Phrase counts are aggregated over this many bytes of shuffled edges at a time.
FLOW_BYTES = 4 << 20
EDGE_LIST_SCHEMA = "lang string, stem string, depth int, weight long, tails string"
PHRASE_COUNT_SCHEMA = "lang string, phrase string, width int, count long"


@dataclass(frozen=True)
class PhraseGraph:
    """The phrases that meet the minimum count, per `lang`.

    `paths` has the `words` and `count` of each unary path: a chain of any number of edges that always occur together.
    These are the corpus's fixed expressions and boilerplate. `flows` has the `phrase`, `width` and `count` of the nodes
    not internal to a path and of all shorter phrases. The phrase of width 0 holds the language's total word count.
    """

    paths: DataFrame
    flows: DataFrame
    longest: int

    def phrase_counts(self) -> DataFrame:
        """Return `lang`, `phrase`, `width` and `count` for each frequent phrase. Phrases in a path share its count."""

        def extract_path_ngrams(width: int, margin: int) -> DataFrame:
            size = F.size("words")
            start = F.explode(
                F.sequence(F.lit(1 + margin), size - width + 1 - margin)
            ).alias("start")
            exploded_df = self.paths.where(size >= width + 2 * margin).select(
                "*", start
            )
            phrase = F.array_join(F.slice("words", "start", width), " ").alias("phrase")
            return exploded_df.select(
                "lang", phrase, F.lit(width).alias("width"), "count"
            )

        edges = extract_path_ngrams(self.longest, 0)
        inner_nodes = extract_path_ngrams(self.longest - 1, 1)
        return edges.union(inner_nodes).unionByName(self.flows.where("width > 0"))

    def word_totals(self) -> DataFrame:
        """Return the total word count `n` for each `lang` that meets the minimum count."""
        return self.flows.where("width = 0").select("lang", F.col("count").alias("n"))


def build_phrase_graph(
    documents: DataFrame, longest: int, min_count: int
) -> PhraseGraph:
    """Count phrases of up to `longest` words per `lang`, over the full text of all rows, including overlaps.

    ASCII letters are lowercased. Text is split into segments at any of `.,;:!?` and at line breaks, and into words at
    spaces and tabs. A null `lang` is treated as `und` and a null `text` as empty. Rows are not deduplicated, and no
    other column is read.
    """
    if longest < 2:
        raise ValueError("an edge needs at least two words")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG)).alias(
        "lang"
    )
    texts = documents.select(lang, F.col("text").cast("string"))
    n_partitions = BLOCKS_PER_TASK * task_count(documents.sparkSession)
    hot_prefixes = _find_hot_prefixes(texts, longest, PARTITION_SHARE / n_partitions)
    edge_lists = _build_edge_lists(texts, longest, hot_prefixes).repartition(
        n_partitions, "stem"
    )
    counts = materialize(_count_frequent_phrases(edge_lists, longest, min_count))

    edges = counts.where(F.col("width") == longest).drop("width")
    unary_nodes = materialize(
        _unary_nodes(edges, counts.where(F.col("width") == longest - 1), longest)
    )
    paths = materialize_and_clean_up(
        documents.sparkSession, lambda: _compact_paths(edges, unary_nodes)
    )
    inner_nodes = unary_nodes.select("lang", F.col("node").alias("phrase"))
    return PhraseGraph(
        paths,
        counts.where(F.col("width") < longest).join(
            inner_nodes, inner_nodes.columns, "left_anti"
        ),
        longest,
    )


def _build_edge_lists(
    texts: DataFrame, longest: int, hot_prefixes: pa.Array
) -> DataFrame:
    """Pre-aggregate edges and segment endings per block into one row per `stem` and `weight`, with one tail per line.

    A stem receives every occurrence of its phrases of at least `depth` words. `depth` is the length of the stem, plus
    one if the stem is a hot prefix at the end of a segment.
    """
    block_words = BLOCK_WORDS

    def aggregate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(
            (batch.sort_by("lang") for batch in batches), limit=BLOCK_BYTES
        ):
            for lang in block["lang"].unique():
                words, n_remaining = _split_words(
                    block["text"].filter(pc.equal(block["lang"], lang))
                )
                for offset in range(0, len(words), block_words):
                    starts = np.arange(offset, min(offset + block_words, len(words)))
                    columns = _group_by_stem(
                        words,
                        starts,
                        np.minimum(n_remaining[starts], longest),
                        hot_prefixes,
                    )
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(columns["stem"])), **columns}
                    )

    return texts.mapInArrow(aggregate_edges, EDGE_LIST_SCHEMA)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of `texts` and, for each word, the number of words left in its segment, including itself."""
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    data = np.insert(data, offsets, PIECE_ENDS[0])
    ends_segment, ends_word = (
        np.isin(np.arange(256), list(delimiters))[data]
        for delimiters in (PIECE_ENDS, PIECE_ENDS + BLANKS)
    )
    bounds = np.flatnonzero(ends_word[1:] != ends_word[:-1]) + 1
    starts = bounds[::2]
    words = binary_array(
        data[~ends_word], lengths_to_offsets(bounds[1::2] - starts)
    ).view(pa.string())
    segment_offsets = np.searchsorted(starts, np.flatnonzero(ends_segment))
    return words, np.repeat(segment_offsets[1:], np.diff(segment_offsets)) - np.arange(
        len(starts)
    )


def _join_phrases(words: pa.Array, starts: np.ndarray, widths: np.ndarray) -> pa.Array:
    return pc.binary_join(
        list_array_from_lengths(widths, words.take(spans(starts, widths))), " "
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode `values` as dense integer codes starting at 0."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _group_by_stem(
    words: pa.Array, starts: np.ndarray, widths: np.ndarray, hot_prefixes: pa.Array
) -> dict:
    join_phrases = partial(_join_phrases, words)
    phrase_codes = _factorize(join_phrases(starts, widths))
    weight = np.bincount(phrase_codes)
    unique_idx = np.empty(len(weight), np.int64)
    unique_idx[phrase_codes] = np.arange(len(phrase_codes))
    starts = starts[unique_idx]
    widths = widths[unique_idx]
    depth = np.ones(len(weight), np.int32)

    active = np.arange(len(depth))
    while len(active):
        active = active[
            pc.is_in(
                join_phrases(starts[active], depth[active]), hot_prefixes
            ).to_numpy(zero_copy_only=False)
        ]
        depth[active] += 1
        active = active[depth[active] <= widths[active]]

    stem_widths = np.minimum(depth, widths)
    stems = join_phrases(starts, stem_widths)
    keys = weight * len(stems) + _factorize(stems)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    tails = list_array_from_lengths(
        np.diff(group_starts, append=len(order)),
        join_phrases((starts + stem_widths)[order], (widths - stem_widths)[order]),
    )
    rows = order[group_starts]
    return dict(
        stem=stems.take(rows),
        depth=depth[rows],
        weight=weight[rows],
        tails=pc.binary_join(tails, "\n"),
    )


def _explode_edge_lists(edge_lists: DataFrame) -> DataFrame:
    """Explode the edge lists into one row per edge or segment ending."""
    phrase = F.concat_ws(" ", "stem", F.nullif(F.col("tail"), F.lit("")))
    exploded_df = edge_lists.withColumn(
        "tail", F.explode(F.split("tails", "\n"))
    ).withColumn("phrase", phrase)
    width = (
        F.octet_length("phrase") - F.octet_length(F.replace("phrase", F.lit(" "))) + 1
    )
    return exploded_df.select(
        "phrase", width.alias("width"), F.col("weight").alias("count")
    )


def _find_hot_prefixes(texts: DataFrame, longest: int, min_share: float) -> pa.Array:
    """Estimate from a sample which prefixes start more than `min_share` of all edges, or more than `HOT_KEY_ROWS`.

    Returns fewer than 1 / `HOT_KEY_SHARE` prefixes of each width.
    """
    sample = _build_edge_lists(
        texts.sample(SAMPLE_SHARE, seed=0), longest - 1, pa.array([], pa.string())
    )
    prefix = F.call_function(
        "substring_index", F.col("phrase"), F.lit(" "), F.col("words")
    ).alias("beginning")
    prefixes = _explode_edge_lists(sample).withColumn(
        "words", F.explode(F.sequence(F.lit(0), "width"))
    )
    prefix_counts = materialize(
        prefixes.groupBy(prefix)
        .agg(F.sum("count").alias("n"))
        .where(F.col("n") >= SAMPLED_USES)
    )
    total = prefix_counts.agg(F.max("n")).first()[0] or 0
    threshold = max(
        min(min_share * total, HOT_KEY_ROWS * SAMPLE_SHARE), HOT_KEY_SHARE * total
    )
    return (
        prefix_counts.where(F.col("n") > threshold)
        .toArrow()["beginning"]
        .combine_chunks()
        .cast(pa.string())
    )


def _count_frequent_phrases(
    edge_lists: DataFrame, longest: int, min_count: int
) -> DataFrame:
    """Count every frequent phrase. `edge_lists` must be partitioned by stem."""
    block_bytes = FLOW_BYTES

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, is_split in _iter_stem_blocks(batches, block_bytes):
            yield from _count_block_phrases(
                block,
                np.where(is_split, longest + 1, block["depth"].to_numpy()),
                min_count,
            )

    sorted_df = edge_lists.withColumn(
        "key", F.xxhash64("lang", "stem")
    ).sortWithinPartitions("key")
    counts = (
        sorted_df.mapInArrow(count_partition, PHRASE_COUNT_SCHEMA)
        .groupBy("lang", "phrase", "width")
        .agg(F.sum("count").alias("count"))
    )
    return counts.where(F.col("count") >= min_count)


def _iter_stem_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch edge lists sorted by `key` into blocks of about `limit` bytes, aligned to key boundaries.

    A key is split only if it fills a whole block. Each block is yielded with a mask of the rows of split keys.
    """
    buffered, split_keys = [], []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= limit:
            block = pa.concat_batches(buffered)
            keys = block["key"].to_numpy()
            if end := int(np.searchsorted(keys, keys[-1])):
                buffered = [block.slice(end)]
            else:
                buffered, split_keys, end = [], [keys[0]], len(keys)
            yield block.slice(0, end), np.isin(keys[:end], split_keys)
    if buffered:
        block = pa.concat_batches(buffered)
        yield block, np.isin(block["key"].to_numpy(), split_keys)


def _count_block_phrases(
    block: pa.RecordBatch, min_prune_widths: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Sum the weights of edges and segment endings by prefix, one width at a time, starting with the empty phrase.

    For each row, the block holds complete counts for phrases of at least `min_prune_widths` words. An edge's weight
    never exceeds the count of its prefix, so if such a phrase is infrequent, it is pruned with all its extensions.
    """
    tails = pc.split_pattern(block["tails"], "\n")
    row_idx = tails.value_parent_indices().to_numpy()
    edge_texts = pc.binary_join_element_wise(
        block["stem"].take(row_idx), tails.flatten(), " "
    )
    edge_words = pc.split_pattern(pc.ascii_rtrim(edge_texts, " "), " ")
    words = edge_words.values
    offsets = edge_words.offsets.to_numpy()
    weight = block["weight"].to_numpy()[row_idx]

    active = np.arange(len(row_idx))
    node_ids = _factorize(block["lang"])[row_idx]
    width = 0
    while len(active):
        counts, unique_idx = np.zeros((2, node_ids.max() + 1), np.int64)
        np.add.at(counts, node_ids, weight[active])
        unique_idx[node_ids] = active
        keep_mask = (counts >= min_count) | (
            width < min_prune_widths[row_idx[unique_idx]]
        )
        keep_idx = unique_idx[keep_mask]
        widths = np.full(len(keep_idx), width, np.int32)
        lang = block["lang"].take(row_idx[keep_idx])
        phrase = _join_phrases(words, offsets[keep_idx], widths)
        yield pa.record_batch(
            {
                "lang": lang,
                "phrase": phrase,
                "width": widths,
                "count": counts[keep_mask],
            }
        )

        can_extend = keep_mask[node_ids] & (
            offsets[active] + width < offsets[active + 1]
        )
        active = active[can_extend]
        node_ids = _factorize(
            pa.array(
                node_ids[can_extend] << 32
                | _factorize(words.take(offsets[active] + width))
            )
        )
        width += 1


def _unary_nodes(edges: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Return each `node` whose count equals that of one incoming edge (`before`) and one outgoing edge (`phrase`)."""

    def group_edges_by_node(words: int, edge_col: str) -> DataFrame:
        # At most one edge in each direction can match the node's count, so one arbitrary edge per weight is enough.
        node = F.substring_index("phrase", " ", words).alias("node")
        return edges.groupBy("lang", node, "count").agg(F.min("phrase").alias(edge_col))

    node_counts = nodes.select("lang", F.col("phrase").alias("node"), "count")
    outgoing = group_edges_by_node(longest - 1, "phrase")
    incoming = group_edges_by_node(1 - longest, "before")
    return node_counts.join(outgoing, node_counts.columns).join(
        incoming, node_counts.columns
    )


def _compact_paths(edges: DataFrame, unary_nodes: DataFrame) -> DataFrame:
    """Merge edges into paths by pointer jumping, doubling each pointer's distance until it reaches the first edge.

    No segment starts or ends inside a path, so paths are acyclic and no longer than one segment of one document.
    """
    predecessor = F.col("before")
    pointers = edges.join(
        unary_nodes.select("lang", "phrase", predecessor), ["lang", "phrase"], "left"
    ).select(
        *edges.columns,
        F.coalesce(predecessor, "phrase").alias("anchor"),
        predecessor.isNotNull().cast("int").alias("distance"),
        predecessor.isNull().alias("done"),
    )
    iterations = [materialize(pointers)]
    while not (pending_df := iterations[-1].where("NOT done")).isEmpty():
        current_df = reduce(
            DataFrame.union, [df.where("done") for df in iterations], pending_df
        )
        anchors = current_df.select(
            "lang",
            F.col("phrase").alias("anchor"),
            F.struct(*current_df.columns).alias("its"),
        )
        joined_df = pending_df.join(anchors, ["lang", "anchor"])
        distance = (F.col("distance") + F.col("its.distance")).alias("distance")
        iterations.append(
            materialize(
                joined_df.select(*edges.columns, "its.anchor", distance, "its.done")
            )
        )

    resolved_df = reduce(DataFrame.union, iterations).where("done")
    last_words = F.sort_array(
        F.collect_list(
            F.struct("distance", F.substring_index("phrase", " ", -1).alias("word"))
        )
    )
    words = F.concat(_drop_last_word(F.split("anchor", " ")), last_words["word"]).alias(
        "words"
    )
    return (
        resolved_df.groupBy("lang", "anchor", "count")
        .agg(words)
        .select("lang", "words", "count")
    )


def _drop_last_word(words: Column) -> Column:
    return F.slice(words, 1, F.size(words) - 1)
