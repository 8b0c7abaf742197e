"""Machine learning pipelines that fit and apply models to the feed."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.models import (
    effects,
    exceedance,
    forecast,
    imputation,
    profiles,
    similar,
    unusual,
)
from airledger.models.evaluation import mean_absolute_errors
from airledger.plans.shared import load_daily, load_days
from airledger.scratch import (
    resolve_output_folder,
    scratch_scope,
    materialize_and_clean_up,
)
from airledger.sources.frames import publish_table
from airledger.sources.inputs import read_readings, read_stations

log = logging.getLogger(__name__)

TEST_FROM = date(2024, 7, 1)


def station_date_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit station effects and network-wide date effects to estimate each station's expected daily mean."""
    return materialize_and_clean_up(
        spark, lambda: effects.fit_expected_means(load_daily(spark, data_dir))
    )


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station's latest complete day, find the five most similar earlier days in the network."""
    return materialize_and_clean_up(
        spark, lambda: similar.find_similar_days(load_days(spark, data_dir))
    )


def day_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters of daily AQI profiles and assign every complete day to one."""
    return materialize_and_clean_up(
        spark, lambda: profiles.cluster_day_profiles(load_days(spark, data_dir))
    )


def forecast_next_day_hours(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    output: str | None = None,
) -> DataFrame:
    """Forecast each hour from `test_from` onward, 24 hours ahead, and evaluate against a naive previous-day baseline.

    The forecasts and error metrics are published as `models/forecast` and `models/forecast_errors`.
    """
    output_dir = resolve_output_folder(spark, output)
    with scratch_scope(spark):
        forecasts_df = forecast.forecast_hours(load_days(spark, data_dir), test_from)
        return _publish_with_error_metrics(
            forecasts_df, f"{output_dir}/models/forecast", "forecast_aqi", "naive_aqi"
        )


def exceedance_warning(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict the probability, as of the night before, that each daily mean from `test_from` onward reaches 200."""
    return materialize_and_clean_up(
        spark,
        lambda: exceedance.predict_exceedance_probabilities(
            load_days(spark, data_dir), test_from
        ),
    )


def impute_long_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute outages of up to three days, and evaluate on held-out days against a forward-fill baseline.

    The imputed values and error metrics are published as `models/imputation` and `models/imputation_errors`.
    """
    output_dir = resolve_output_folder(spark, output)
    with scratch_scope(spark):
        imputed_df = imputation.impute_gaps(read_readings(spark, data_dir))
        return _publish_with_error_metrics(
            imputed_df,
            f"{output_dir}/models/imputation",
            "estimated_aqi",
            "carried_aqi",
        )


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score and reason for each station-day, to help prioritize inspections."""
    return materialize_and_clean_up(
        spark,
        lambda: unusual.score_unusual_days(
            load_days(spark, data_dir), read_stations(spark, data_dir)
        ),
    )


def _publish_with_error_metrics(
    df: DataFrame, path: str, *prediction_columns: str
) -> DataFrame:
    published_df = publish_table(df, path)
    metrics_df = publish_table(
        mean_absolute_errors(published_df, "actual_aqi", *prediction_columns),
        f"{path}_errors",
    )
    log.info("Mean absolute errors: %s", metrics_df.first().asDict())
    return published_df
