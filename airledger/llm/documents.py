"""Shared transformations for document DataFrames, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.skew import broadcast_if_small
from airledger.scratch import materialize_with_count

EditFn = Callable[[Column, Column], Column]
# The key includes the text's hash, so that positions are never applied to a different text with the same ID.
TEXT_KEY = ["doc_id", "version"]


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that downstream tasks expect."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def select_sanitized_texts(documents: DataFrame) -> DataFrame:
    """Like `select_texts`, but safe for tokenizers: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return select_texts(documents).withColumn(
        "text", F.make_valid_utf8(F.coalesce("text", F.lit("")))
    )


def select_versioned_texts(documents: DataFrame) -> DataFrame:
    """Like `select_texts`, but drop null IDs and add a `version` hash, for operators that reference documents."""
    return (
        select_texts(documents)
        .where(F.col("doc_id").isNotNull())
        .withColumn("version", _text_version())
    )


def _text_version() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `documents` with `excluded` on `doc_id`. Small ID sets are broadcast to avoid shuffling text."""
    excluded_ids = broadcast_if_small(materialize_with_count(excluded.select("doc_id")))
    return documents.join(excluded_ids, "doc_id", "left_anti").select(
        *map(quoted, documents.columns)
    )


def quoted(name: str) -> str:
    """Quote a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def merge_ranges(ranges: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each text's [`start`, `end`) intervals into a sorted `ranges` array and compute `aggregates` per text.

    Rows with a null range do not contribute to `ranges`.
    """
    preceding_rows = (
        Window.partitionBy(*TEXT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_range = F.col("start") > F.coalesce("reach", F.lit(-1))
    range_starts = F.col("openings")

    def build_range(range_start: Column, i: Column) -> Column:
        end = F.coalesce(F.get(range_starts, i + 1)["reach"], "end")
        return F.struct(range_start["start"].alias("start"), end.alias("end"))

    return (
        ranges.withColumn("reach", F.max("end").over(preceding_rows))
        .groupBy(*TEXT_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.when(starts_new_range, F.struct("start", "reach")))
            ).alias("openings"),
            F.max("end").alias("end"),
            *aggregates,
        )
        .withColumn("ranges", F.transform(range_starts, build_range))
        .drop("openings", "end")
    )


def total_range_length(ranges: Column) -> Column:
    """Return the total length of an array of disjoint ranges."""
    return F.aggregate(
        ranges,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def exclude_ranges(array_col: Column, ranges: Column) -> Column:
    """Return the array elements whose indices fall outside the sorted, disjoint `ranges`."""

    def concat_gaps(elements: Column) -> Column:
        def slice_gap(i: Column) -> Column:
            start = F.coalesce(F.get(ranges, i - 1)["end"], F.lit(0))
            return F.slice(
                elements,
                start + 1,
                F.coalesce(F.get(ranges, i)["start"], F.size(elements)) - start,
            )

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(ranges)), slice_gap))

    # Bind the array to a lambda variable so that Spark evaluates it once instead of once per gap.
    return F.transform(F.array(array_col), concat_gaps)[0]


def edit_texts(df: DataFrame, edits: DataFrame, edit_fn: EditFn) -> DataFrame:
    """Replace `text` with `edit_fn(text, ranges)` where `edits` has `ranges` for it, and add `ranges` and `kept`.

    `kept` is false if the edited text is empty or contains only whitespace.
    """
    # Use a shuffle hash join with the edits as the build side to avoid sorting the texts.
    hinted_edits = edits.select(*TEXT_KEY, "ranges").hint("shuffle_hash")
    joined = df.withColumn("version", _text_version()).join(
        hinted_edits, TEXT_KEY, "left"
    )
    is_unedited = F.col("ranges").isNull()
    edited = joined.withColumn(
        "text",
        F.when(is_unedited, F.col("text")).otherwise(
            edit_fn(F.col("text"), F.col("ranges"))
        ),
    )
    return edited.withColumn("kept", is_unedited | F.col("text").rlike(r"\S"))


def rewrite(documents: DataFrame, edits: DataFrame, edit_fn: EditFn) -> DataFrame:
    """Apply `edit_texts` and return the `kept` documents with their original schema, updating `n_chars` if present."""
    other_columns = [name for name in documents.columns if name != "text"]
    edited = edit_texts(
        documents.select(
            "doc_id", "text", F.struct(*map(quoted, other_columns)).alias("row")
        ),
        edits,
        edit_fn,
    )
    columns = {name: F.col("row")[name] for name in other_columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            F.col("ranges").isNull(), columns["n_chars"]
        ).otherwise(F.length("text"))
    output_columns = [
        columns[field.name].cast(field.dataType).alias(field.name)
        for field in documents.schema
    ]
    return edited.where("kept").select(*output_columns)
