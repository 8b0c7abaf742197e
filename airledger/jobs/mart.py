"""A star schema for dashboards: daily facts with station, calendar and band dimensions."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.filesystem import Location
from airledger.functions.bands import lookup_band
from airledger.functions.clock import calendar_columns
from airledger.operators.reconcile import DAILY_STATISTICS
from airledger.operators.records import UNKNOWN, compute_daily_stats
from airledger.operators.skew import OrderedGroups, lookup_join
from airledger.schemas import (
    BOOLEAN,
    CALENDAR_SCHEMA,
    DAILY_SCHEMA,
    INT,
    LONG,
    MONTH_SCHEMA,
    STRING,
    concat_schemas,
    nullable_schema,
    non_nullable_schema,
)
from airledger.scratch import MaterializedResult, materialize, scratch_scope
from airledger.sources.partitioned import PartitionedTable
from airledger.sources.swaps import table_swap

log = logging.getLogger(__name__)

STATION_DIMENSION_SCHEMA = non_nullable_schema(
    station_key=LONG,
    station=STRING,
    first_load=INT,
    is_listed=BOOLEAN,
    district=STRING,
    site_type=STRING,
)
DATE_DIMENSION_SCHEMA = concat_schemas(
    non_nullable_schema(date_key=LONG),
    CALENDAR_SCHEMA,
    non_nullable_schema(quarter=INT, weekday=INT),
)
BAND_DIMENSION_SCHEMA = concat_schemas(
    non_nullable_schema(band_key=LONG), nullable_schema(band=STRING, lower_aqi=INT)
)
FACT_SCHEMA = concat_schemas(
    non_nullable_schema(station_key=LONG, date_key=LONG, band_key=LONG),
    non_nullable_schema(
        **{name: DAILY_SCHEMA[name].dataType for name in DAILY_STATISTICS}
    ),
    MONTH_SCHEMA,
)
# Bands are keyed by their lower bound. This sentinel is outside the range of valid bounds and marks a mean below all bands.
NO_BAND_KEY = -(1 << 32)


class MartIntegrityError(ValueError):
    """A dimension has duplicate keys, or a fact references a key that is missing from its dimension."""


class StarSchema(NamedTuple):
    """The fact and dimension tables. A dimension's first column is its surrogate key and its second is its natural key."""

    facts: PartitionedTable
    stations: PartitionedTable
    dates: PartitionedTable
    bands: PartitionedTable

    @property
    def dimensions(self) -> tuple[PartitionedTable, ...]:
        return self.stations, self.dates, self.bands

    def read(self) -> DataFrame:
        """Return the fact table joined to all dimensions."""
        facts = self.facts.read().drop(*MONTH_SCHEMA.names)
        for dimension in self.dimensions:
            dimension_df = dimension.read()
            facts = lookup_join(
                facts,
                MaterializedResult(dimension_df, dimension_df.count()),
                dimension.key,
            )
        return facts

    def validate(self) -> None:
        """Raise `MartIntegrityError` if a dimension has duplicate surrogate or natural keys, or a fact key is orphaned."""
        facts, violations = self.facts.read(), None
        for dimension in self.dimensions:
            dimension_df, (surrogate_key, natural_key) = (
                dimension.read(),
                dimension.schema.names[:2],
            )
            checks = {
                f"repeated {column}": dimension_df.groupBy(column)
                .count()
                .where("count > 1")
                for column in (surrogate_key, natural_key)
            }
            checks[f"unknown {surrogate_key}"] = (
                facts.select(surrogate_key)
                .distinct()
                .join(dimension_df, surrogate_key, "left_anti")
            )
            for check_name, invalid_rows in checks.items():
                check_violations = invalid_rows.select(F.lit(check_name).alias("fault"))
                violations = (
                    check_violations
                    if violations is None
                    else violations.union(check_violations)
                )
        if counts := sorted(violations.groupBy("fault").count().collect()):
            raise MartIntegrityError(
                ", ".join(f"{count} {check_name}" for check_name, count in counts)
            )


class DashboardMart:
    """The star schema stored under `<location>/mart`. Station keys never change or get reused, so dashboards may store them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Location(spark, location) / "mart"
        schemas = {
            "dim_station": STATION_DIMENSION_SCHEMA,
            "dim_date": DATE_DIMENSION_SCHEMA,
            "dim_band": BAND_DIMENSION_SCHEMA,
        }
        self.star = StarSchema(
            PartitionedTable(
                spark,
                f"{self.folder.uri}/fact_daily",
                FACT_SCHEMA,
                ("date_key", "station_key"),
            ),
            *[
                PartitionedTable(
                    spark,
                    f"{self.folder.uri}/{name}",
                    schema,
                    (schema.names[0],),
                    partition_by=(),
                )
                for name, schema in schemas.items()
            ],
        )

    def load(
        self,
        station_days: DataFrame,
        stations: DataFrame,
        bands: DataFrame,
        load_no: int,
    ) -> None:
        """Overwrite the fact table from `station_days` and assign surrogate keys to new stations.

        All four tables are staged, validated and then committed together, so a failed load changes nothing and an
        interrupted one can be retried. `load_no` is recorded as the `first_load` of new stations.
        """
        self.star.stations.recover()
        with scratch_scope(self.spark), table_swap(self.folder) as swap:
            daily = materialize(compute_daily_stats(station_days))
            station_dimension = _build_station_dimension(
                self.star.stations.read(), daily, stations, load_no
            )
            staged_stations = self.star.stations.stage(swap, station_dimension)
            band_key = F.coalesce(
                lookup_band(F.col("avg_aqi"), bands, "lower_aqi"), F.lit(NO_BAND_KEY)
            )
            facts = daily.join(
                staged_stations.read().select("station", "station_key"), "station"
            )
            StarSchema(
                self.star.facts.stage(
                    swap,
                    facts.withColumns({"date_key": _date_key(), "band_key": band_key}),
                ),
                staged_stations,
                self.star.dates.stage(swap, _date_dimension(daily)),
                self.star.bands.stage(swap, _band_dimension(bands)),
            ).validate()
        log.info("Load %d of %s is complete", load_no, self.folder.uri)


def _build_station_dimension(
    existing: DataFrame, daily: DataFrame, stations: DataFrame, load_no: int
) -> DataFrame:
    """Append new stations with sequential keys in name order, and refresh all attributes from `stations`."""
    new_names = (
        daily.select("station")
        .union(stations.select("station"))
        .distinct()
        .join(existing, "station", "left_anti")
    )
    new_stations = materialize(new_names.withColumn("first_load", F.lit(load_no)))
    numbered = (
        OrderedGroups.of(new_stations, ["first_load"], ["station"])
        .with_sum_before("number", F.lit(1))
        .rows
    )
    next_key = (existing.agg(F.max("station_key")).first()[0] or 0) + 1
    immutable_columns = ["station", "first_load"]
    keyed = existing.select(*immutable_columns, "station_key").union(
        numbered.select(*immutable_columns, F.col("number") + next_key)
    )
    attributes = stations.select(
        "station", "district", "site_type", F.lit(True).alias("is_listed")
    )
    return keyed.join(attributes, "station", "left").fillna(
        {"is_listed": False, "district": UNKNOWN, "site_type": UNKNOWN}
    )


def _date_key() -> Column:
    return (F.col("year").cast("long") * 100 + F.col("month")) * 100 + F.col("day")


def _date_dimension(daily: DataFrame) -> DataFrame:
    """Return every date of each month with facts, so charts can show days without data. `weekday` is 1 for Monday."""
    months = daily.select(F.trunc("date", "month").alias("first")).distinct()
    dates = months.select(
        F.explode(
            F.sequence(F.unix_date("first"), F.unix_date(F.last_day("first")))
        ).alias("number")
    )
    calendar_df = dates.withColumns(calendar_columns(F.date_from_unix_date("number")))
    extra_columns = {
        "date_key": _date_key(),
        "quarter": F.quarter("date"),
        "weekday": F.weekday("date") + 1,
    }
    return calendar_df.withColumns(extra_columns)


def _band_dimension(bands: DataFrame) -> DataFrame:
    no_band_row = bands.sparkSession.range(
        NO_BAND_KEY, NO_BAND_KEY + 1, numPartitions=1
    ).toDF("band_key")
    keyed = bands.withColumn("band_key", F.col("lower_aqi").cast("long"))
    return keyed.unionByName(no_band_row, allowMissingColumns=True)
