"""Consolidate overlapping sources with inconsistent station names into one hourly history per station."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.arrays import hourly_array
from airledger.functions.clock import HOURS_PER_DAY, month_columns
from airledger.functions.text import ascii_lower
from airledger.operators.matrix import (
    parse_day_lines,
    deduplicate_hours,
    parse_matrix_lines,
)
from airledger.operators.records import (
    STATION_DAY,
    DedupStrategy,
    deduplicate_reports,
    record_timestamp,
    filter_valid_reports,
)
from airledger.operators.skew import lookup_join, estimate_num_partitions, wide_rows
from airledger.scratch import materialize_with_count

# Highest priority first.
SOURCE_PRIORITY = ("feed", "archive", "provisional")
# Columns that order an hour's values within each source. Columns that belong to other sources are null.
PRECEDENCE_COLUMN_TYPES = {
    "reading_id": "long",
    "path": "string",
    "line_no": "int",
    "ts": "timestamp_ntz",
}


def consolidate_sources(
    readings: DataFrame, files: DataFrame, provisional: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each station-hour's first value from its highest-priority source.

    The result includes `source`, `reported_as` and `n_sources`. The feed is deduplicated by lowest id, the station
    `files` by lowest path and line, and the provisional table by earliest time and lowest name.

    Each source is first aggregated to one row per name and date, so heavily duplicated hours collapse before the
    shuffle. These rows are counted and range-partitioned by month and station, so task size does not grow with the
    input. The output keeps this partitioning and can be written by month without another shuffle.
    """
    earliest_per_hour = hourly_array(
        "min(if(hour(ts) = {hour}, struct(ts, aqi), NULL))"
    ).alias("winners")
    provisional_days = (
        filter_valid_reports(provisional)
        .groupBy("station", F.to_date("ts").alias("date"))
        .agg(earliest_per_hour)
    )
    archive_days = deduplicate_hours(
        parse_day_lines(parse_matrix_lines(files)), STATION_DAY, ["path", "line_no"]
    )
    sources = [
        deduplicate_reports(readings, DedupStrategy.LOWEST_ID).select(
            *STATION_DAY, F.col("kept").alias("feed")
        ),
        archive_days.select(*STATION_DAY, F.col("winners").alias("archive")),
        provisional_days.select(*STATION_DAY, F.col("winners").alias("provisional")),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
    normalized = normalize_station_names(
        combined.withColumn("reported_as", F.col("station")), stations
    )
    with wide_rows(normalized.sparkSession):
        days, n_days = materialize_with_count(normalized)
    n_partitions = estimate_num_partitions(days.sparkSession, n_days * HOURS_PER_DAY)
    partition_keys = ["year", "month", "station"]
    source_count_sql = "bit_count(bit_or(shiftleft(1, get(offers, {hour}).source_no)))"
    merged = (
        days.withColumns(month_columns())
        .repartitionByRange(n_partitions, *partition_keys)
        .withColumn(
            "offers",
            F.coalesce(
                *[_build_source_candidates(days, source) for source in SOURCE_PRIORITY]
            ),
        )
        .groupBy(*partition_keys, "date")
        .agg(
            hourly_array(
                f"struct(min(get(offers, {{hour}})) AS best, {source_count_sql} AS n_sources)"
            ).alias("hours")
        )
    )
    hours = merged.select(
        *STATION_DAY, F.posexplode("hours").alias("hour", "slot")
    ).where("slot.best IS NOT NULL")
    return hours.select(
        "station",
        record_timestamp().alias("timestamp"),
        "slot.best.aqi",
        F.lit(list(SOURCE_PRIORITY))[F.col("slot.best.source_no")].alias("source"),
        "slot.best.reported_as",
        "slot.n_sources",
    )


def normalize_station_names(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace each unlisted `station` with the lowest listed name that matches after trimming and ASCII lowercasing."""
    normalized_name = ascii_lower(F.trim("station")).alias("spelling")
    listed = stations.where(F.col("station") != "").select("station", normalized_name)
    canonical_names = listed.groupBy("spelling").agg(F.min("station").alias("respelt"))
    with_exact_match = lookup_join(
        df,
        listed.select("station", F.col("station").alias("listed")),
        ["station"],
        "left",
    )
    matched = lookup_join(
        with_exact_match.select("*", normalized_name),
        canonical_names,
        ["spelling"],
        "left",
    )
    return matched.withColumn(
        "station", F.coalesce("listed", "respelt", "station")
    ).select(*df.columns)


def _build_source_candidates(days: DataFrame, source: str) -> Column:
    """Convert a source's 24 deduplicated hours to structs comparable across sources, with null for missing hours."""
    source_fields = days.schema[source].dataType.elementType.names

    def to_candidate(record: Column) -> Column:
        fields = {
            name: record[name] if name in source_fields else F.lit(None)
            for name in PRECEDENCE_COLUMN_TYPES
        }
        sort_keys = [
            fields[name].cast(data_type).alias(name)
            for name, data_type in PRECEDENCE_COLUMN_TYPES.items()
        ]
        source_no = F.lit(SOURCE_PRIORITY.index(source)).alias("source_no")
        reported_as = F.col("reported_as").alias("reported_as")
        return F.when(
            record["aqi"].isNotNull(),
            F.struct(source_no, *sort_keys, reported_as, record["aqi"].alias("aqi")),
        )

    return F.transform(source, to_candidate)
