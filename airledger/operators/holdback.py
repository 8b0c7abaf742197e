"""Detect deliveries that would cause data loss: resent files missing a date that the stored version contains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.file_names import STATION_FILE, FileNaming
from airledger.functions.matrix_text import cell_value, hour_cells
from airledger.operators.matrix import parse_line_date, parse_line_array

STORED, HELD = "stored", "held"
VALIDATION_RESULTS_DDL = "array<struct<batch_date: date, n_days: long, n_days_before: long, lost_dates: array<date>>>"


def extract_reading_dates(
    path: Column, content: Column, naming: FileNaming = FileNaming()
) -> Column:
    """Return the sorted distinct dates of a file's readings, or an empty array if it is not a station file."""

    def date_if_has_reading(line: Column) -> Column:
        has_reading = F.exists(
            hour_cells(line["text"]), lambda cell: cell_value(cell).isNotNull()
        )
        return F.when((line["kind"] == "day") & has_reading, parse_line_date(line))

    dates = F.array_compact(
        F.array_distinct(F.transform(parse_line_array(content), date_if_has_reading))
    )
    return F.when(naming.status(path) == STATION_FILE, F.sort_array(dates)).otherwise(
        F.array()
    )


def validate_deliveries(
    deliveries: DataFrame, stored: DataFrame, naming: FileNaming = FileNaming()
) -> DataFrame:
    """Return `status`, `n_days`, `n_days_before` and `lost_dates` for each `path` and `batch_date`.

    Each delivery is compared with the latest earlier version that is in `stored` or was itself accepted, and is
    `held` if it lacks any of that version's dates. A stored version that duplicates a delivery is ignored, so
    rerunning after an interruption gives the same results. Files are parsed before the shuffle, so only their dates
    are shuffled. A path has at most one delivery per day.
    """

    def to_versions(
        files: DataFrame, is_delivery: bool, stored_at: Column
    ) -> DataFrame:
        fields = {
            "batch_date": F.col("batch_date"),
            "is_delivery": F.lit(is_delivery),
            "stored_at": stored_at,
            "digest": F.sha2("content", 256),
            "dates": extract_reading_dates(F.col("path"), F.col("content"), naming),
        }
        return files.select(
            "path",
            F.struct(*[field.alias(name) for name, field in fields.items()]).alias(
                "version"
            ),
        )

    def is_distinct_version(version: Column) -> Column:
        def is_matching_delivery(other: Column) -> Column:
            same_batch = other["batch_date"].eqNullSafe(version["batch_date"])
            return (
                other["is_delivery"]
                & same_batch
                & (other["digest"] == version["digest"])
            )

        return version["is_delivery"] | ~F.exists("versions", is_matching_delivery)

    def validate_version(state: Column, version: Column) -> Column:
        current_dates = state["dates"]
        new_dates = version["dates"]
        lost_dates = F.array_except(current_dates, new_dates)
        result = F.array(
            F.struct(
                version["batch_date"],
                F.size(new_dates),
                F.size(current_dates),
                lost_dates,
            )
        ).cast(VALIDATION_RESULTS_DDL)
        results = F.when(
            version["is_delivery"], F.concat(state["verdicts"], result)
        ).otherwise(state["verdicts"])
        dates = F.when(
            version["is_delivery"] & (F.size(lost_dates) > 0), current_dates
        ).otherwise(new_dates)
        return F.struct(dates.alias("dates"), results.alias("verdicts"))

    versions = to_versions(deliveries, True, F.lit(0).cast("long")).union(
        to_versions(stored, False, F.col("stored_at"))
    )
    histories = versions.groupBy("path").agg(
        F.sort_array(F.collect_list("version")).alias("versions")
    )
    initial_state = F.struct(
        F.array().cast("array<date>").alias("dates"),
        F.array().cast(VALIDATION_RESULTS_DDL).alias("verdicts"),
    )
    results = F.aggregate(
        F.filter("versions", is_distinct_version), initial_state, validate_version
    )["verdicts"]
    status = F.when(F.size("lost_dates") > 0, HELD).otherwise(STORED)
    return histories.select("path", F.inline(results)).withColumn("status", status)
