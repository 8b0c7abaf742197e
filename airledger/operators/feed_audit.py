"""Audits of the long-format feed: invalid reports, duplicates, revisions, lateness and coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.clock import (
    timestamp_to_hour_number,
    hour_number_to_timestamp,
    month_columns,
    seconds_between,
)
from airledger.functions.numbers import is_finite
from airledger.operators.quantiles import value_at_rank, with_cumulative_weights
from airledger.operators.records import (
    STATION_MONTH,
    has_station,
    rejection_reason,
    filter_valid_reports,
)
from airledger.operators.skew import OrderedGroups, lookup_join
from airledger.scratch import materialize

STATION_HOUR = ("station", "hour_no")
LATE_THRESHOLD_SECONDS = 86_400
# 2**14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _get_hourly_reports(readings: DataFrame) -> DataFrame:
    return filter_valid_reports(readings).withColumn(
        "hour_no", timestamp_to_hour_number("ts")
    )


def find_rejected_reports(readings: DataFrame) -> DataFrame:
    """Return each rejected report with its `reason` and, for a duplicate, the id of the retained report.

    Only the rejected rows are shuffled by id, to count their deliveries.
    """
    duplicate_keys = (
        _get_hourly_reports(readings)
        .groupBy(*STATION_HOUR)
        .agg(
            F.min("reading_id").alias("kept_reading_id"),
            F.max("reading_id").alias("last_id"),
        )
        .where(F.col("kept_reading_id") < F.col("last_id"))
        .drop("last_id")
    )
    reports = _get_hourly_reports(readings).select(*STATION_HOUR, "reading_id", "ts")
    duplicates = lookup_join(reports, duplicate_keys, STATION_HOUR).where(
        F.col("kept_reading_id") < F.col("reading_id")
    )
    invalid = readings.select(
        "reading_id", "station", "ts", rejection_reason().alias("reason")
    ).dropna(subset="reason")
    rejected = duplicates.withColumn("reason", F.lit("duplicate")).unionByName(
        invalid, allowMissingColumns=True
    )
    by_report = rejected.groupBy(
        "reading_id", "station", "ts", "reason", "kept_reading_id"
    )
    return by_report.agg(F.count("*").alias("n_deliveries"))


def find_conflicting_duplicates(readings: DataFrame) -> DataFrame:
    """Return the station-hours with conflicting reports, including the retained and the latest value.

    A cheap min/max aggregation finds those keys first, so that the distinct counts run only on their few reports.
    """
    reports = _get_hourly_reports(readings)
    conflicting_keys = (
        reports.groupBy(*STATION_HOUR)
        .agg((F.min("aqi") < F.max("aqi")).alias("disputed"))
        .where("disputed")
        .select(*STATION_HOUR)
    )
    candidates = reports.select(*STATION_HOUR, "reading_id", "aqi", "received_at")
    return (
        lookup_join(candidates, conflicting_keys, STATION_HOUR, "left_semi")
        .distinct()
        .groupBy(*STATION_HOUR)
        .agg(
            F.count("*").alias("n_reports"),
            F.count_distinct("aqi").alias("n_values"),
            F.min("aqi").alias("min_aqi"),
            F.max("aqi").alias("max_aqi"),
            F.min_by("aqi", "reading_id").alias("kept_aqi"),
            F.max_by("aqi", F.struct("received_at", "reading_id")).alias("latest_aqi"),
        )
        .transform(_with_timestamp)
    )


def build_revision_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station-hour's value. A version is valid from its arrival until the next."""
    arrival_order = ["received_at", "reading_id"]
    reports = _get_hourly_reports(readings).select(*STATION_HOUR, *arrival_order, "aqi")
    is_new_version = ~F.col("aqi").eqNullSafe(F.col("previous.aqi"))
    numbered = (
        OrderedGroups.of(reports, STATION_HOUR, arrival_order, drop_copies=True)
        .with_max_before("previous", F.struct(*arrival_order, "aqi"))
        .with_sum_before("opened_before", is_new_version.cast("int"))
        .rows
    )
    # Each report is emitted for its own version. One that starts a new version also sets the previous `valid_to`.
    version_no = (F.col("opened_before") + is_new_version.cast("int")).cast("int")
    closes_previous = is_new_version & F.col("previous").isNotNull()
    affected_versions = F.when(
        closes_previous, F.array(version_no, version_no - 1)
    ).otherwise(F.array(version_no))
    is_own_version = F.col("role") == 0
    return (
        numbered.select(
            *STATION_HOUR,
            "aqi",
            "received_at",
            F.posexplode(affected_versions).alias("role", "version_no"),
        )
        .groupBy(*STATION_HOUR, "version_no")
        .agg(
            F.min(F.when(is_own_version, F.col("aqi"))).alias("aqi"),
            F.min(F.when(is_own_version, F.col("received_at"))).alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("received_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("n_reports"),
        )
        .transform(_with_timestamp)
    )


def _with_timestamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "hour_no", hour_number_to_timestamp(F.col("hour_no"))
    ).withColumnRenamed("hour_no", "timestamp")


def compute_lateness_stats(readings: DataFrame) -> DataFrame:
    """Per station and month, count reports that arrived early or over a day late and compute exact delay percentiles."""
    delay = F.col("delay")
    reports = (
        readings.where(has_station() & F.col("ts").isNotNull())
        .withColumns(
            {
                **month_columns("ts"),
                "delay": seconds_between(F.col("ts"), F.col("received_at")),
            }
        )
        .select(*STATION_MONTH, "delay", "reading_id")
    )

    def percentile(percent: int) -> Column:
        return value_at_rank("delay", F.ceil(F.col("total") * percent / 100))

    ordered = OrderedGroups.of(
        reports, STATION_MONTH, ["delay", "reading_id"], drop_copies=True
    )
    return (
        with_cumulative_weights(ordered, F.lit(1))
        .groupBy(*STATION_MONTH)
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if(delay < 0).alias("n_early"),
            F.count_if(delay > LATE_THRESHOLD_SECONDS).alias("n_late"),
            percentile(50).alias("p50_delay_s"),
            percentile(95).alias("p95_delay_s"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def hours_behind(readings: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each distinct valid report with its lag in hours behind its station's latest event time so far.

    `progress` holds `station`, `hour_no` and `received_at` of previously processed reports. Reports that arrive
    together are ordered by hour, so none can make another late, and the `hours_behind` column is exact when positive.
    It is negative when the report advances its station's latest event time, and null for a station's first report.
    """
    reports = _get_hourly_reports(readings).select(
        "reading_id", *STATION_HOUR, "aqi", "received_at"
    )
    ordered = OrderedGroups.of(
        reports.unionByName(progress, allowMissingColumns=True),
        ["station"],
        ["received_at", "hour_no", "reading_id"],
        drop_copies=True,
    )
    return (
        ordered.with_max_before("newest_hour", F.col("hour_no"))
        .rows.where(F.col("reading_id").isNotNull())
        .select(
            *reports.columns,
            (F.col("newest_hour") - F.col("hour_no")).alias("hours_behind"),
        )
    )


def frequent_values(readings: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the values that make up at least `min_share` of a station's rows. The counts are exact."""
    value_counts = materialize(
        readings.where(has_station() & is_finite(F.col("aqi")))
        .groupBy("station", "aqi")
        .agg(F.count("*").alias("n"))
    )
    station_totals = value_counts.groupBy("station").agg(F.sum("n").alias("n_rows"))
    return (
        lookup_join(value_counts, station_totals, ["station"])
        .where(F.col("n") / F.col("n_rows") >= min_share)
        .select("station", "aqi", "n_rows", F.col("n").alias("approx_count"))
    )


def estimate_distinct_hours_by_arrival(readings: DataFrame) -> DataFrame:
    """Per arrival date, count the rows and estimate the daily and cumulative distinct station-hours.

    The feed is scanned once into one HyperLogLog sketch per date; only the sketches are shuffled and merged.
    """
    daily_sketches = materialize(
        _get_hourly_reports(readings)
        .groupBy(F.to_date("received_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*STATION_HOUR), HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
        .withColumn("year", F.year("arrival_date"))
    )
    # The cumulative window is partitioned by year. Each partition is seeded with one null-dated sketch per earlier year.
    max_year = daily_sketches.agg(F.max("year")).first()[0] or 0
    prior_year_sketches = (
        daily_sketches.where(F.col("year") < max_year)
        .groupBy("year")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            F.explode(F.sequence(F.col("year") + 1, F.lit(max_year))).alias("year"),
            "sketch",
        )
    )
    cumulative_window = (
        Window.partitionBy("year")
        .orderBy(F.asc_nulls_first("arrival_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_sketches.unionByName(prior_year_sketches, allowMissingColumns=True)
        .withColumn("to_date", F.hll_union_agg("sketch").over(cumulative_window))
        .where(F.col("arrival_date").isNotNull())
        .select(
            "arrival_date",
            "n_rows",
            F.hll_sketch_estimate("sketch").alias("approx_day"),
            F.hll_sketch_estimate("to_date").alias("approx_to_date"),
        )
    )
