"""Collocation mining: find phrases whose parts rarely occur separately, as vocabulary or phrase list candidates.

Each two-way split of a phrase is scored by the Dice coefficient of its parts, in millionths. The phrase's score is
the minimum over all splits.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.phrase_graph import PhraseGraph, build_phrase_graph
from airledger.operators.skew import lookup_join, task_count
from airledger.scratch import (
    MaterializedResult,
    materialize_with_count,
    materialize_and_clean_up,
)

SCORE_SCALE = 1_000_000
# Number of groups whose top-k rows are merged in each ranking round.
FAN_IN = 64
PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases, which have 2 to `longest` words and occur at least `min_count` times.

    A candidate is dropped if a longer candidate contains it and has at least `absorbed_percent` percent of its count,
    even if the longer candidate is itself dropped.
    """

    longest: int = 4
    min_count: int = 30
    absorbed_percent: int = 80


def mine_collocations(
    documents: DataFrame, top_k: int, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the `top_k` highest-scoring rows of `score_phrases` per `lang`, with a 1-based `rank`.

    Ties in `score` are broken by descending `count`, then by `phrase` in UTF-8 order. See `build_phrase_graph` for
    word splitting and the handling of nulls and duplicate rows; long texts are processed in windows. Languages with no
    candidates produce no rows, so empty input gives an empty result.
    """

    def compute_collocations() -> DataFrame:
        graph = build_phrase_graph(documents, config.longest, config.min_count)
        top_phrases = _top_k_per_language(
            score_phrases(graph, config.absorbed_percent), top_k
        )
        return lookup_join(top_phrases, graph.word_totals(), ["lang"])

    return materialize_and_clean_up(documents.sparkSession, compute_collocations)


def score_phrases(graph: PhraseGraph, absorbed_percent: int) -> DataFrame:
    """Return each candidate's `count` and the `score`, `left_count` and `right_count` of its lowest-scoring split.

    Ties are broken by the earliest split position.
    """
    counts, n_phrases = materialize_with_count(graph.phrase_counts())
    candidates = counts.where("width > 1")
    width = F.col("width")
    split_position = F.col("cut")
    sides = F.posexplode(
        F.array(_phrase_affix(split_position), _phrase_affix(split_position - width))
    ).alias("side", "part")
    parts = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), width - 1))
    ).select("*", sides)
    part_counts = MaterializedResult(
        counts.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias("part_count")
        ),
        n_phrases,
    )

    def score_split(position: int) -> Column:
        left_count, right_count = (
            F.max(
                F.when(
                    (split_position == position) & (F.col("side") == side),
                    F.col("part_count"),
                )
            )
            for side in (0, 1)
        )
        score = F.call_function(
            "div",
            2 * SCORE_SCALE * _to_decimal(F.col("count")),
            _to_decimal(left_count) + right_count,
        )
        fields = (
            score.alias("score"),
            F.lit(position).alias("cut"),
            left_count.alias("left_count"),
            right_count.alias("right_count"),
        )
        return F.when(score.isNotNull(), F.struct(*fields))

    min_split = F.array_min(F.array(*map(score_split, range(1, graph.longest)))).alias(
        "weakest"
    )
    scored = (
        lookup_join(parts, part_counts, ["lang", "part"])
        .groupBy(*PHRASE_KEY, "count")
        .agg(min_split)
    )
    is_subsumed = 100 * _to_decimal(F.col("around")) >= absorbed_percent * _to_decimal(
        F.col("count")
    )
    filtered = scored.join(_max_superphrase_counts(counts), PHRASE_KEY, "left").where(
        F.col("around").isNull() | ~is_subsumed
    )
    return filtered.select(
        *PHRASE_KEY,
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "weakest.score",
    )


def _phrase_affix(n_words: Column) -> Column:
    """Return the first `n_words` words of `phrase`, or the last `-n_words` words if negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def _max_superphrase_counts(counts: DataFrame) -> DataFrame:
    """For each subphrase, return the maximum count of the longer candidates that contain it, as `around`.

    A phrase occurs at least as often as any phrase containing it, so only candidates one word longer need checking.
    """
    width = F.col("width")
    subphrase = F.explode(
        F.array(_phrase_affix(width - 1), _phrase_affix(1 - width))
    ).alias("phrase")
    return (
        counts.where(width > 2)
        .select("lang", subphrase, "count")
        .groupBy(*PHRASE_KEY)
        .agg(F.max("count").alias("around"))
    )


def _top_k_per_language(scored: DataFrame, limit: int) -> DataFrame:
    """Select the top `limit` phrases per language in multiple rounds, so no task receives a whole language."""
    n_groups = task_count(scored.sparkSession)
    while True:
        group = F.pmod(F.xxhash64("phrase"), F.lit(n_groups))
        rank_window = Window.partitionBy("lang", group).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        scored = scored.withColumn(
            "rank", F.row_number().over(rank_window).cast("long")
        ).where(F.col("rank") <= limit)
        if n_groups == 1:
            return scored
        n_groups = ceil(n_groups / FAN_IN)
