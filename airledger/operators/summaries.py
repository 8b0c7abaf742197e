"""Aggregations for reports and dashboards, by calendar period, band, site type and district."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.arrays import SUM_SCALE, scaled_mean
from airledger.functions.bands import lookup_band
from airledger.functions.clock import (
    HOURS_PER_DAY,
    hour_number,
    hour_number_to_timestamp,
    month_columns,
)
from airledger.operators.quantiles import compute_mean_and_median
from airledger.operators.records import (
    STATION_DAY,
    STATION_MONTH,
    explode_hours,
    with_station_attribute,
)
from airledger.operators.series import HIGH_DAY_THRESHOLD
from airledger.operators.skew import lookup_join
from airledger.scratch import materialize

# The relative rank error of `percentile_approx` is at most 1 / `PERCENTILE_ACCURACY`.
PERCENTILE_ACCURACY = 1_000
WINDOW_SLIDE_HOURS = 6


def _month_start() -> Column:
    return F.make_date("year", "month", F.lit(1))


def compute_coverage(monthly_df: DataFrame) -> DataFrame:
    """Compute the fraction of hours with a record for every month from a station's first to its last, even if empty."""
    next_month_start = F.lead(_month_start()).over(
        Window.partitionBy("station").orderBy("year", "month")
    )
    months_ahead = F.coalesce(
        F.months_between(next_month_start, _month_start()).cast("int"), F.lit(1)
    )
    month_offset = F.col("ahead")
    month_start = F.add_months(_month_start(), month_offset)
    expected_hours = F.dayofmonth(F.last_day(month_start)) * HOURS_PER_DAY

    def count_or_zero(column: str) -> Column:
        return F.when(month_offset == 0, F.col(column)).otherwise(0)

    return (
        monthly_df.withColumn("months_ahead", months_ahead)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("months_ahead") - 1)))
        .select(
            "station",
            F.year(month_start).alias("year"),
            F.month(month_start).alias("month"),
            count_or_zero("n_records").alias("n_records"),
            expected_hours.alias("expected_hours"),
            (count_or_zero("n_records") / expected_hours).alias("coverage"),
            count_or_zero("n_days").alias("n_days"),
            count_or_zero("n_full_days").alias("n_full_days"),
        )
    )


def build_calendar_rollup(monthly_df: DataFrame) -> DataFrame:
    """Roll up station and network totals by month, by year and overall.

    Network totals are aggregated from the station totals, so a row count gives the number of distinct stations.
    """
    measures = [
        F.sum("n_records").alias("n_records"),
        F.sum("scaled_sum").alias("scaled_sum"),
        F.min("min_aqi").alias("min_aqi"),
        F.max("max_aqi").alias("max_aqi"),
    ]
    grouped_by_period = monthly_df.groupingSets(
        [STATION_MONTH, STATION_MONTH[:2], STATION_MONTH[:1]], *STATION_MONTH
    )
    rollup_df = (
        grouped_by_period.agg(*measures)
        .groupingSets([STATION_MONTH, STATION_MONTH[1:]], *STATION_MONTH)
        .agg(*measures, F.count("*").alias("n_stations"))
    )
    scope = F.when(F.col("station").isNull(), "network").otherwise("station")
    period = F.when(F.col("month").isNotNull(), "month").when(
        F.col("year").isNotNull(), "year"
    )
    return rollup_df.select(
        F.concat_ws("_", scope, period).alias("level"),
        *STATION_MONTH,
        "n_records",
        "n_stations",
        scaled_mean(F.col("scaled_sum"), F.col("n_records")).alias("mean_aqi"),
        "min_aqi",
        "max_aqi",
    )


def compare_year_over_year(monthly_df: DataFrame) -> DataFrame:
    """Compare each station-month with the same month of the previous year."""
    same_month_window = Window.partitionBy("station", "month").orderBy("year")

    def previous_year_value(column: str) -> Column:
        return F.when(
            F.lag("year").over(same_month_window) == F.col("year") - 1,
            F.lag(column).over(same_month_window),
        )

    return monthly_df.select(
        *STATION_MONTH,
        "n_records",
        "mean_aqi",
        F.coalesce(previous_year_value("n_records"), F.lit(0)).alias(
            "previous_n_records"
        ),
        previous_year_value("mean_aqi").alias("previous_mean_aqi"),
    ).withColumn("ratio", F.try_divide("mean_aqi", "previous_mean_aqi"))


def count_band_hours(station_days_df: DataFrame, bands_df: DataFrame) -> DataFrame:
    """Count the hours in each AQI band per station-month, with each band's share of that month's records."""
    return (
        explode_hours(station_days_df.withColumns(month_columns()))
        .groupBy(*STATION_MONTH, lookup_band(F.col("aqi"), bands_df).alias("band"))
        .agg(F.count("*").alias("n_hours"))
        .withColumn(
            "share",
            F.col("n_hours")
            / F.sum("n_hours").over(Window.partitionBy(*STATION_MONTH)),
        )
    )


def compute_weekly_profile(
    station_days_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Compute record and station counts, mean and exact median per site type, weekday (1 is Monday) and hour."""
    group_keys = ["site_type", "weekday", "hour"]
    enriched_df = with_station_attribute(
        station_days_df, stations_df, "site_type"
    ).withColumn("weekday", F.weekday("date") + 1)
    records_df = explode_hours(materialize(enriched_df.drop("date")))
    station_counts_df = records_df.groupBy(*group_keys).agg(
        F.count_distinct("station").alias("n_stations")
    )
    return (
        compute_mean_and_median(records_df, group_keys, "aqi")
        .join(station_counts_df, group_keys)
        .select(
            *group_keys,
            F.col("count").alias("n_records"),
            "n_stations",
            F.col("mean").alias("mean_aqi"),
            F.col("median").alias("median_aqi"),
        )
    )


def compute_annual_summary(
    daily_df: DataFrame, threshold: float = HIGH_DAY_THRESHOLD
) -> DataFrame:
    """Summarize daily means per station and year: mean, percentiles, high-AQI day count and rank by that count."""
    annual_df = materialize(
        daily_df.groupBy("station", "year").agg(
            F.count("*").alias("n_days"),
            F.avg("avg_aqi").alias("mean_aqi"),
            F.percentile("avg_aqi", [0.5, 0.98]).alias("percentiles"),
            F.max("avg_aqi").alias("max_aqi"),
            F.count_if(F.col("avg_aqi") >= threshold).alias("n_high_days"),
        )
    )
    # A year has at most 367 distinct counts, so rank from their histogram to avoid sorting all stations in one task.
    higher_counts_window = (
        Window.partitionBy("year")
        .orderBy(F.desc("n_high_days"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks_df = (
        annual_df.groupBy("year", "n_high_days")
        .count()
        .select(
            "year",
            "n_high_days",
            (F.coalesce(F.sum("count").over(higher_counts_window), F.lit(0)) + 1).alias(
                "high_days_rank"
            ),
        )
    )
    return lookup_join(annual_df, ranks_df, ["year", "n_high_days"]).select(
        "station",
        "year",
        "n_days",
        "mean_aqi",
        F.col("percentiles")[0].alias("p50_aqi"),
        F.col("percentiles")[1].alias("p98_aqi"),
        "max_aqi",
        "n_high_days",
        "high_days_rank",
    )


def rank_worst_stations(daily_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most polluted stations per date, with each one's rank among all stations the previous day.

    This avoids a full ranking per date: each task keeps only its local top N before the shuffle, and the previous
    rank is one plus the number of stations that ranked higher.
    """
    daily_df = materialize(daily_df.select(*STATION_DAY, "avg_aqi", "obs_count"))
    rank = F.row_number().over(
        Window.partitionBy("date").orderBy(F.desc("avg_aqi"), "station")
    )
    top_stations_df = materialize(
        daily_df.withColumn("place", rank).where(F.col("place") <= top_n)
    )

    sort_key = F.struct((-F.col("avg_aqi")).alias("lead"), "station")
    previous_day_df = daily_df.select(
        F.date_add("date", 1).alias("date"), "station", sort_key.alias("standing")
    )
    top_previous_day_df = previous_day_df.join(
        top_stations_df, list(STATION_DAY), "left_semi"
    ).select(
        "date",
        F.col("station").alias("leader"),
        F.col("standing").alias("leader_standing"),
    )
    previous_ranks_df = (
        lookup_join(previous_day_df, top_previous_day_df, ["date"])
        .where(F.col("standing") <= F.col("leader_standing"))
        .groupBy(F.col("leader").alias("station"), "date")
        .agg(F.count("*").alias("previous_place"))
    )
    return top_stations_df.join(previous_ranks_df, list(STATION_DAY), "left").select(
        "date",
        F.col("place").cast("long"),
        "station",
        "avg_aqi",
        "obs_count",
        "previous_place",
    )


def compute_district_index(daily_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Compute the average of the stations' daily means and the most polluted station per district and date."""
    return (
        with_station_attribute(daily_df, stations_df, "district")
        .groupBy("district", "date")
        .agg(
            F.count("*").alias("n_stations"),
            F.avg("avg_aqi").alias("mean_aqi"),
            F.max("avg_aqi").alias("max_aqi"),
            F.min(F.struct(-F.col("avg_aqi"), "station"))["station"].alias(
                "worst_station"
            ),
        )
    )


def estimate_district_percentiles(
    station_days_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of hourly AQI per district and month, using mergeable sketches."""
    percents = (50, 90, 99)
    approx_percentiles = F.percentile_approx(
        "aqi", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    percentile_columns = [
        approx_percentiles[index].alias(f"p{percent}_aqi")
        for index, percent in enumerate(percents)
    ]
    return (
        explode_hours(
            with_station_attribute(
                station_days_df, stations_df, "district"
            ).withColumns(month_columns())
        )
        .groupBy("district", "year", "month")
        .agg(F.count("*").alias("n_records"), *percentile_columns)
    )


def aggregate_district_windows(
    station_days_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Aggregate each district's records over 24-hour sliding windows that start every six hours.

    Records are pre-aggregated into six-hour buckets, so only the buckets are replicated into their four windows.
    """
    hour, start_hour = F.col("hour"), F.col("start")
    buckets_df = (
        explode_hours(with_station_attribute(station_days_df, stations_df, "district"))
        .groupBy(
            "district",
            hour_number("date", hour - hour % WINDOW_SLIDE_HOURS).alias("block"),
        )
        .agg(
            F.count("*").alias("n_records"),
            F.sum(F.col("aqi") / SUM_SCALE).alias("scaled_sum"),
            F.max("aqi").alias("max_aqi"),
        )
    )
    window_starts = F.array(
        *[
            F.col("block") - offset
            for offset in range(0, HOURS_PER_DAY, WINDOW_SLIDE_HOURS)
        ]
    )
    return (
        buckets_df.withColumn("start", F.explode(window_starts))
        .withColumns(
            {
                "window_start": hour_number_to_timestamp(start_hour),
                "window_end": hour_number_to_timestamp(start_hour + HOURS_PER_DAY),
            }
        )
        .groupBy("district", "window_start", "window_end")
        .agg(
            F.sum("n_records").alias("n_records"),
            scaled_mean(F.sum("scaled_sum"), F.sum("n_records")).alias("mean_aqi"),
            F.max("max_aqi").alias("max_aqi"),
        )
    )


def compute_monthly_overview(records_df: DataFrame) -> DataFrame:
    """Summarize the hourly table per station and month: record count, mean, maximum and earliest peak timestamp."""
    return records_df.groupBy(*STATION_MONTH).agg(
        F.count("*").alias("n_records"),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.min_by("timestamp", F.struct(-F.col("aqi"), "timestamp")).alias("peak_ts"),
    )
