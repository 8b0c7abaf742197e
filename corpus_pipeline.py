"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data folder containing the auxiliary tables.
All but the last return the columns of the `documents` table plus any extra input columns. See `airledger.llm` for how
duplicate and null ids are handled. Texts are never truncated; each stage's operator documents the resulting memory
requirement per task.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from airledger.llm.queries import PACKING_TOKENIZER, read_table
from airledger.llm.tokens import BroadcastTokenizer, tokenizer_path
from airledger.scratch import resolve_output_folder, scratch_scope

INPUT_TABLES = ("documents", "labels", "benchmark")


class RunMismatchError(ValueError):
    """Raised when the output folder contains results from a run with different inputs or settings."""


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it flags. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated runs of lines with at least 50 words, and drop documents that contain nothing else."""
    return line_dedup.delete_repeated_runs(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts without words are not clustered and are kept.

    Line deduplication removes exactly the lines that a near-duplicate shares with its original. Documents are therefore
    compared on their current text and, if they lost lines, also on their original text.
    """
    original_texts = line_dedup.find_original_texts(
        docs, read_table(spark, sf_dir, "documents")
    )
    return near_dedup.drop_near_duplicates(docs, earlier=original_texts)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, their checksum, and its assigned sequence and offset.

    A null or empty text yields only the EOS token. `packing.assemble_sequences` turns the rows into padded sequences.
    """
    pieces = packing.split_into_pieces(
        docs, BroadcastTokenizer(spark, tokenizer_path(PACKING_TOKENIZER))
    )
    return packing.assign_pieces_to_sequences(pieces).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table, writing each result as Parquet under `output` and reading it back.

    Completed stages are skipped, so an interrupted run can resume. Raises `RunMismatchError` if the input files or
    settings have changed since they were written. Empty input produces empty results.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    if output:
        _claim_output_folder(
            Location(spark, output_dir), _build_run_fingerprint(spark, sf_dir)
        )
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        stage_dir = Location(spark, f"{output_dir}/{stage_number}_{name}")
        if not (stage_dir / "_SUCCESS").exists():
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_dir.uri, "overwrite")
        docs = spark.read.parquet(stage_dir.uri)
    return docs


def _build_run_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return JSON with the settings and a hash of each input table's file paths, sizes and modification times."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    hashes_by_table = {
        name: read_table(spark, sf_dir, name).select(file_hash).distinct()
        for name in INPUT_TABLES
    }
    return json.dumps(
        {
            "inputs": {
                name: hashes.agg(F.bit_xor("file")).first()[0]
                for name, hashes in hashes_by_table.items()
            },
            "stages": [name for name, _ in STAGES],
            "toxic_from": toxicity.THRESHOLD,
            "repeated_words": line_dedup.MIN_WORDS,
            "similarity": vars(near_dedup.SimilarityConfig()),
            "benchmark_window": decontamination.WINDOW_WORDS,
            "packing": [PACKING_TOKENIZER, packing.SEQUENCE_CAPACITY],
        }
    )


def _claim_output_folder(folder: Location, fingerprint: str) -> None:
    run_marker = folder / "_RUN.json"
    if run_marker.read_marker() != fingerprint:
        if any(
            (folder / name / "_SUCCESS").exists()
            for name in folder.names()
            if not name.startswith("_")
        ):
            raise RunMismatchError(
                f"{folder.uri} holds results of other inputs or settings; choose a new folder"
            )
        run_marker.write_marker(fingerprint)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a table of documents."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.data,
        args.output,
    )


if __name__ == "__main__":
    main()
