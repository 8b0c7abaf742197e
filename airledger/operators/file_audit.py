"""Audits of the raw files: which data the refresh parses, rejects or misinterprets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.arrays import (
    eval_once,
    carry_forward,
    map_segments,
    hourly_array,
)
from airledger.functions.clock import hour_number, hour_number_to_timestamp
from airledger.functions.file_names import STATION_FILE, FileNaming
from airledger.functions.matrix_text import cell_value, hour_cells, is_missing
from airledger.operators.matrix import (
    parse_day_lines,
    has_hour_cells,
    first_by_hour_agg,
    parse_line_date,
    parse_line_array,
    parse_matrix_lines,
)
from airledger.operators.records import STATION_DAY, record_timestamp
from airledger.operators.skew import lookup_join
from airledger.scratch import materialize

MAX_DAY_OF_MONTH = 31
# Hour label formats used by suppliers: `7`, `07`, `07:00` and `07:00:00`.
HOUR_LABEL_PATTERN = r"^([0-9]{1,2})(?::00){0,2}\z"


def build_file_catalog(
    files: DataFrame, naming: FileNaming = FileNaming()
) -> DataFrame:
    """Return each file's `status` (`station_file`, or the reason the refresh skips it), station and size."""
    path = F.col("path")
    return files.withColumn("status", naming.status(path)).select(
        "path",
        "status",
        F.when(F.col("status") == STATION_FILE, naming.station(path)).alias("station"),
        F.octet_length("content").cast("long").alias("size_bytes"),
    )


def find_rejected_cells(files: DataFrame) -> DataFrame:
    """Return every non-missing hour cell in the station files that yields no reading, with the rejection reason."""
    raw = F.col("raw")
    reason = (
        F.when(F.col("kind") == "orphan", "no_header")
        .when(F.col("date").isNull(), "bad_date")
        .when(cell_value(raw).isNull(), "bad_number")
    )
    return (
        parse_matrix_lines(files)
        .where(has_hour_cells())
        .withColumn("date", parse_line_date())
        .select("*", F.posexplode(hour_cells(F.col("text"))).alias("hour", "raw"))
        .where(~is_missing(raw) & reason.isNotNull())
        .select("path", "line_no", "hour", "station", "raw", reason.alias("reason"))
    )


def parse_report(files: DataFrame) -> DataFrame:
    """Count each station file's lines, cells and readings, and how many of the readings remain after deduplication.

    The files are parsed once: one aggregation computes the file totals and each station day's retained readings.
    """
    cells = F.col("cells")
    path = F.col("path")
    retained_paths = F.col("winners")
    parsed_hours = F.array_compact(
        F.transform("hours", lambda aqi, hour: F.when(aqi.isNotNull(), hour))
    )
    lines = (
        parse_matrix_lines(files)
        .withColumns(
            {
                "date": parse_line_date(),
                "cells": F.when(has_hour_cells(), hour_cells(F.col("text"))),
            }
        )
        .withColumn(
            "hours", F.when(F.col("date").isNotNull(), F.transform(cells, cell_value))
        )
        .withColumn("read", parsed_hours)
        .withColumns(
            {
                "n_lines": F.lit(1),
                "n_cells": F.array_size(cells),
                "n_missing": F.array_size(F.filter(cells, is_missing)),
                "n_readings": F.array_size("read"),
                "first_hour": hour_number("date", F.array_min("read")),
                "last_hour": hour_number("date", F.array_max("read")),
            }
        )
    )
    count_cols = ["n_lines", "n_cells", "n_missing", "n_readings"]
    totals = {name: F.coalesce(F.sum(name), F.lit(0)) for name in count_cols}
    totals |= {"first_hour": F.min("first_hour"), "last_hour": F.max("last_hour")}
    aggregates = [total.alias(name) for name, total in totals.items()]
    is_file_total = path.isNotNull()
    partial_stats = (
        lines.groupingSets([["station", "path"], STATION_DAY], *STATION_DAY, "path")
        .agg(first_by_hour_agg(["path", "line_no"]), *aggregates)
        .withColumn("winners", F.when(~is_file_total, F.array_compact("winners.path")))
        .select(
            F.explode(
                F.coalesce(F.array_distinct(retained_paths), F.array(path))
            ).alias("path"),
            "station",
            "winners",
            *[F.when(is_file_total, F.col(name)).alias(name) for name in totals],
        )
        .withColumn(
            "n_kept",
            F.array_size(retained_paths)
            - F.array_size(F.array_remove(retained_paths, path)),
        )
    )
    return (
        # Union with the file list so that empty files also get a row.
        partial_stats.unionByName(
            files.select("path", "station"), allowMissingColumns=True
        )
        .groupBy("path", "station")
        .agg(*aggregates, F.coalesce(F.sum("n_kept"), F.lit(0)).alias("n_kept"))
        .select(
            "path",
            "station",
            *count_cols,
            (F.col("n_cells") - F.col("n_missing") - F.col("n_readings")).alias(
                "n_rejected"
            ),
            "n_kept",
            hour_number_to_timestamp(F.col("first_hour")).alias("first_ts"),
            hour_number_to_timestamp(F.col("last_hour")).alias("last_ts"),
        )
    )


def _is_header(line: Column) -> Column:
    return line["kind"].isin("year", "month")


def _parse_day_of_month(line: Column) -> Column:
    """Parse a day line's day of the month without validating it. Return null for any other line."""
    return F.when(line["kind"] == "day", line["head"].try_cast("int"))


def misfiled_blocks(files: DataFrame) -> DataFrame:
    """Find blocks where the day numbers restart without a header, which assigns their data to the previous month.

    `suspect_head` comes from the unrecognised line before the restart, such as `Jun-2021`. Requires no shuffle.
    """

    def find_restarts(lines: Column, relevant_lines: Column) -> Column:
        def is_block_start(line: Column, index: Column) -> Column:
            return _is_header(line) | (
                _parse_day_of_month(line)
                < _parse_day_of_month(F.get(relevant_lines, index - 1))
            )

        def describe_restart(start: Column, length: Column) -> Column:
            line = relevant_lines[start]
            previous = F.get(relevant_lines, start - 1)
            skipped_lines = F.slice(
                lines,
                previous["line_no"] + 1,
                line["line_no"] - previous["line_no"] - 1,
            )
            suspect_line = F.try_element_at(
                F.filter(skipped_lines, lambda skipped: skipped["kind"] == "other"),
                F.lit(-1),
            )
            restart = F.struct(
                line["line_no"].alias("line_no"),
                line["month"].alias("month"),
                _parse_day_of_month(line).alias("day"),
                _parse_day_of_month(previous).alias("previous_day"),
                length.cast("long").alias("n_day_lines"),
                suspect_line["head"].alias("suspect_head"),
            )
            return F.when(~_is_header(line), restart)

        return F.array_compact(
            map_segments(relevant_lines, is_block_start, describe_restart)
        )

    def audit_file(lines: Column) -> Column:
        header_and_day_lines = F.filter(
            lines,
            lambda line: _is_header(line)
            | _parse_day_of_month(line).between(1, MAX_DAY_OF_MONTH),
        )
        return eval_once(
            header_and_day_lines,
            lambda relevant_lines: find_restarts(lines, relevant_lines),
        )

    restarts = files.select(
        "path",
        "station",
        F.inline(eval_once(parse_line_array(F.col("content")), audit_file)),
    )
    return restarts.select(
        "path",
        "line_no",
        "station",
        "month",
        "day",
        "previous_day",
        "n_day_lines",
        "suspect_head",
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the non-empty station files with duplicate content, compared by SHA-256 digest."""
    digest = F.sha2("content", 256).alias("digest")
    size = F.octet_length("content").cast("long").alias("size_bytes")
    digests = materialize(
        files.select("path", "station", digest, size).where(F.col("size_bytes") > 0)
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(
            F.min("path").alias("first_path"),
            F.count("*").alias("n_copies"),
            F.count_distinct("station").alias("n_stations"),
        )
        .where(F.col("n_copies") > 1)
    )
    duplicates = lookup_join(digests, duplicate_groups, ["digest"])
    return duplicates.select(
        "path", "station", "first_path", "n_copies", "n_stations", "size_bytes"
    )


def find_value_conflicts(files: DataFrame) -> DataFrame:
    """Return the station-hours with conflicting values in the station files, and the line whose value is retained."""
    value_sql = "get(hours, {hour})"
    hour_summary_sql = (
        f"named_struct('kept', min(if({value_sql} IS NULL, NULL, struct(path, line_no, {value_sql} AS aqi))),"
        f" 'n_readings', count({value_sql}), 'min_aqi', min({value_sql}), 'max_aqi', max({value_sql}))"
    )
    return (
        parse_day_lines(parse_matrix_lines(files))
        .groupBy(*STATION_DAY)
        .agg(
            hourly_array(hour_summary_sql).alias("summaries"),
            F.count("*").alias("n_lines"),
        )
        .where(F.col("n_lines") > 1)
        .select(*STATION_DAY, F.posexplode("summaries").alias("hour", "summary"))
        .where(F.col("summary.min_aqi") < F.col("summary.max_aqi"))
        .select(
            "station",
            record_timestamp().alias("timestamp"),
            "summary.n_readings",
            "summary.min_aqi",
            "summary.max_aqi",
            F.col("summary.kept.aqi").alias("kept_aqi"),
            F.col("summary.kept.path").alias("kept_path"),
            F.col("summary.kept.line_no").alias("kept_line_no"),
        )
    )


def find_mislabelled_headers(files: DataFrame) -> DataFrame:
    """Return the month headers whose hour labels do not match their column positions.

    The refresh reads columns by position only, so the values below such a header may be assigned to the wrong hours.
    """
    labels = F.col("labels")
    mismatched_hours = F.col("wrong")

    def hour_if_mismatched(label: Column, hour: Column) -> Column:
        label_hour = F.regexp_extract(label, HOUR_LABEL_PATTERN, 1).try_cast("int")
        return F.when((label != "") & ~label_hour.eqNullSafe(hour), hour)

    return (
        parse_matrix_lines(files)
        .where(F.col("kind") == "month")
        .withColumn("labels", hour_cells(F.col("text")))
        .withColumn("wrong", F.array_compact(F.transform(labels, hour_if_mismatched)))
        .where(F.size(mismatched_hours) > 0)
        .select(
            "path",
            "line_no",
            "station",
            "year",
            "month",
            F.size(mismatched_hours).alias("n_wrong_labels"),
            mismatched_hours[0].alias("first_wrong_hour"),
            labels[mismatched_hours[0]].alias("first_wrong_label"),
        )
    )


def contradicting_years(files: DataFrame) -> DataFrame:
    """Find month headers, such as `May-21`, whose year is neither that of the last `Year` line nor the year after.

    The refresh uses the header's year, so the `n_day_lines` below are published under it, or dropped if it is invalid.
    Requires no shuffle.
    """

    def find_year_mismatches(lines: Column, stated_years: Column) -> Column:
        def check_header(start: Column, length: Column) -> Column:
            line = lines[start]
            fields = [line[name].alias(name) for name in ("line_no", "head", "year")]
            n_day_lines = (length - 1).cast("long").alias("n_day_lines")
            mismatch = F.struct(
                *fields, stated_years[start].alias("stated_year"), n_day_lines
            )
            return F.when(
                ~(line["year"] - stated_years[start].cast("long")).between(0, 1),
                mismatch,
            )

        return F.array_compact(
            map_segments(lines, lambda line, _: _is_header(line), check_header)
        )

    def audit_file(lines: Column) -> Column:
        years = F.transform(
            lines, lambda line: F.when(line["kind"] == "year", line["year"])
        )
        return eval_once(
            eval_once(years, carry_forward),
            lambda stated_years: find_year_mismatches(lines, stated_years),
        )

    header_and_day_lines = F.filter(
        parse_line_array(F.col("content")),
        lambda line: _is_header(line) | (line["kind"] == "day"),
    )
    mismatches = files.select(
        "path", "station", F.inline(eval_once(header_and_day_lines, audit_file))
    )
    return mismatches.select(
        "path", "line_no", "station", "head", "year", "stated_year", "n_day_lines"
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the station files that yield no readings, each with the most likely cause. Requires no shuffle."""

    def has_valid_date(line: Column) -> Column:
        return parse_line_date(line).isNotNull()

    def has_reading(line: Column) -> Column:
        return has_valid_date(line) & F.exists(
            hour_cells(line["text"]), lambda cell: cell_value(cell).isNotNull()
        )

    def diagnose_file(lines: Column) -> Column:
        cause = (
            F.when(F.forall(lines, lambda line: line["kind"] == "blank"), "empty")
            .when(F.exists(lines, lambda line: line["head"].startswith("<")), "markup")
            .when(
                F.exists(lines, lambda line: line["text"].rlike(r"^[0-9]+[;\t]")),
                "wrong_delimiter",
            )
            .when(~F.exists(lines, lambda line: has_hour_cells(line)), "no_day_lines")
            .when(~F.array_contains(lines["kind"], "day"), "no_header")
            .when(~F.exists(lines, has_valid_date), "bad_dates")
            .otherwise("no_values")
        )
        diagnosis = F.struct(
            cause.alias("cause"), F.size(lines).cast("long").alias("n_lines")
        )
        return F.when(~F.exists(lines, has_reading), F.array(diagnosis))

    return files.select(
        "path",
        "station",
        F.inline(
            eval_once(parse_line_array(F.coalesce("content", F.lit(""))), diagnose_file)
        ),
    )
