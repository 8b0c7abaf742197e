"""Detect and remove benchmark passages in training text, using only built-in Spark functions.

The benchmark's word n-gram hashes are broadcast and joined against every n-gram of every document. Matches are
verified by comparing the words, which rules out hash collisions. Only matches are shuffled, never the documents.
"""

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.documents import (
    TEXT_KEY,
    total_range_length,
    select_versioned_texts,
    merge_ranges,
    exclude_ranges,
    rewrite,
    exclude_documents,
)
from airledger.scratch import materialize

WINDOW_WORDS = 10
# Larger n-gram tables are split into shards of this size, and the documents are scanned once per shard.
BROADCAST_THRESHOLD_BYTES = 64 << 20
ENTRY_BYTES = 64
# Every non-alphanumeric ASCII character is a separator. All other code points are word characters.
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
SEPARATOR_CLASS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def normalize_words(text: Column) -> Column:
    """Split text into words and lowercase ASCII letters. Null text gives an empty array."""
    normalized = F.translate(
        text, ascii_uppercase + SEPARATORS, ascii_lowercase + " " * len(SEPARATORS)
    )
    return F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each document's `n_words`, matched word `ranges`, their total length `n_hit`, and sorted `item_ids`.

    `benchmark` must have `item_id` and `text` columns. An n-gram is `ngram_size` consecutive words of an item, or the
    whole item if it is shorter. Null texts and texts without words never match, on either side. Rows with the same
    `item_id` count as one item. Items with a null ID still match but are omitted from `item_ids`. Item IDs are
    returned and sorted as strings.

    The result has one row per distinct (`doc_id`, `text`); documents with a null `doc_id` are skipped. Texts of any
    length are scanned in full, provided their words fit in a task's memory.
    """
    ngrams = materialize(_benchmark_windows(benchmark, ngram_size))
    payload_bytes = (
        F.octet_length("phrase")
        + F.octet_length(F.array_join("item_ids", ","))
        + ENTRY_BYTES * F.size("item_ids")
    )
    widths, total_bytes = ngrams.agg(
        F.collect_set("width"), F.sum(payload_bytes + ENTRY_BYTES)
    ).first()
    n_shards = max(ceil((total_bytes or 0) / broadcast_bytes), 1)
    shards = [
        ngrams.where(F.pmod("key", F.lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    ]
    shard_matches = [
        _scan(select_versioned_texts(documents), shard, sorted(widths) or [ngram_size])
        for shard in shards
    ]
    # Materialize each shard's matches before broadcasting the next, so only one broadcast is in use at a time.
    matches = (
        shard_matches[0]
        if n_shards == 1
        else reduce(DataFrame.union, map(materialize, shard_matches))
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    merged = merge_ranges(
        matches,
        F.max("n_words").cast("long").alias("n_words"),
        item_ids.alias("item_ids"),
    )
    return merged.select(
        *TEXT_KEY,
        "n_words",
        total_range_length(F.col("ranges")).alias("n_hit"),
        "ranges",
        "item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram and return the rest unchanged."""
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, ngram_size).where("n_hit > 0"),
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words in matched n-grams and their trailing separators. Documents left empty are dropped."""

    def remove_spans(text: Column, ranges: Column) -> Column:
        leading_separators = F.regexp_extract(text, f"^[{SEPARATOR_CLASS}]*", 0)
        words = F.regexp_extract_all(
            text, F.lit(f"[^{SEPARATOR_CLASS}]+[{SEPARATOR_CLASS}]*"), 0
        )
        return F.concat(
            leading_separators, F.array_join(exclude_ranges(words, ranges), "")
        )

    return rewrite(
        documents,
        find_contamination(documents, benchmark, ngram_size).where("n_hit > 0"),
        remove_spans,
    )


def _window_hash(width: int) -> Column:
    return F.xxhash64(
        *[F.get("words", F.col("start") + offset) for offset in range(width)]
    )


def _window_phrase() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, "width"), " ")


def _benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per distinct benchmark n-gram, with its hash `key`, `width`, `phrase` and `item_ids`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), normalize_words(F.col("text")).alias("words")
    )
    nonempty_items = items.withColumn(
        "width", F.least(F.size("words"), F.lit(ngram_size))
    ).where("width > 0")
    positions = nonempty_items.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    )
    # xxhash64 skips nulls, so positions past the end of a short item do not affect the hash.
    by_ngram = positions.groupBy(
        _window_hash(ngram_size).alias("key"), "width", _window_phrase().alias("phrase")
    )
    return by_ngram.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def _scan(documents: DataFrame, ngrams: DataFrame, widths: list[int]) -> DataFrame:
    """Return verified matches as word ranges, plus a row at each document's first word to preserve `n_words`."""
    tokenized = documents.select(
        *TEXT_KEY, normalize_words(F.col("text")).alias("words")
    )
    last_start = F.greatest(F.size("words") - widths[0], F.lit(0))
    positions = tokenized.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start))
    )
    hashes = [_window_hash(width) for width in widths]
    probes = positions.withColumn(
        "probe", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    )
    # The phrase depends on the benchmark n-gram's width, so Spark only builds it for rows whose hash matches.
    join_condition = (F.col("probe") == F.col("key")) & (
        _window_phrase() == F.col("phrase")
    )
    joined = probes.join(F.broadcast(ngrams), join_condition, "left")
    is_match = F.col("key").isNotNull()
    return joined.where(is_match | (F.col("start") == 0)).select(
        *TEXT_KEY,
        F.size("words").alias("n_words"),
        F.when(is_match, F.col("start")).alias("start"),
        (F.col("start") + F.col("width")).alias("end"),
        "item_ids",
    )
