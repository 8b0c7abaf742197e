"""Queries that run the operators on the tables of a data directory, using production settings.

documents   doc_id, text, lang, source, n_chars      labels     doc_id, toxic
benchmark   item_id, text                            embeddings vec_id, embedding
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import (
    alignment,
    decontamination,
    language,
    line_dedup,
    near_dedup,
    packing,
    search,
    toxicity,
)
from airledger.llm.collocations import mine_collocations
from airledger.llm.sentence_pieces import SentencePieceModel, encode_texts
from airledger.llm.token_spans import ByteLevelSpans, SentencePieceSpans
from airledger.llm.token_store import TokenStore
from airledger.llm.tokens import BroadcastTokenizer, tokenizer_path
from airledger.scratch import resolve_output_folder
from airledger.sources.inputs import table_path

SQL_FOLDER = Path(__file__).parent / "sql"
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
COLLOCATIONS_PER_LANGUAGE = 2000
# The id stride for selecting query vectors, and the number of neighbours returned per query.
QUERY_STRIDE, NEIGHBOURS = 50, 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_reference_sql(query: str) -> str:
    """Load a query's brute-force reference SQL for DuckDB, which expects views named after the tables."""
    return (SQL_FOLDER / f"{query}.sql").read_text(encoding="utf-8")


def held_out() -> Column:
    """Return whether a `doc_id` is in the 25% holdout split, which is excluded from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the 75% training split, then label every document and its spans."""
    documents = read_table(spark, data_dir, "documents")
    model = language.train_language_model(documents.where(~held_out()))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, and hash the ids of the matched benchmark items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination_df = decontamination.find_contamination(documents, benchmark)
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, using 8-bit fixed point."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding")).alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return search.top_inner_products(
        search.build_pivot_table(vectors), queries, NEIGHBOURS
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document; `kept` is false if it contained nothing else."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return near_dedup.group_near_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token sequences, returning each piece's position and a checksum of its ids."""
    tokenizer = BroadcastTokenizer(
        spark, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    pieces = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    checksummed_df = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(checksummed_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the 75% training split's labels, then score every document and its sentences."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out())
    )
    scores = toxicity.score_toxicity(documents, model)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "sentences"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's offset and checksum."""
    store = TokenStore(spark, resolve_output_folder(spark, output))
    tokenizer = BroadcastTokenizer(
        spark, tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    )
    store.write(read_table(spark, data_dir, "documents"), tokenizer)
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens, and score the links by frequency."""
    byte_spans = ByteLevelSpans(spark, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    piece_spans = SentencePieceSpans(spark, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    linked_df = alignment.link_tokens(
        read_table(spark, data_dir, "documents"), byte_spans, piece_spans
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("listing", 256)).otherwise("")
    scored_df = alignment.score_links(
        linked_df.withColumn("groups_sha256", digest).drop("listing")
    )
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, with counts of the phrase (`a`), its parts and all words."""
    collocations = mine_collocations(
        read_table(spark, data_dir, "documents"), COLLOCATIONS_PER_LANGUAGE
    )
    renamed_df = collocations.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r"}
    )
    return renamed_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with a SentencePiece model, returning hashes of the ids and the decoded text."""
    model = SentencePieceModel(spark, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    ids = F.col("ids")
    return encode_texts(
        read_table(spark, data_dir, "documents"), model, decoded=True
    ).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
