"""Convert between day-by-hour station files and station days.

Each file is parsed within a single row, so deduplication is the only shuffle between raw text and records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.arrays import hourly_array
from airledger.functions.clock import try_make_date
from airledger.functions.file_names import STATION_FILE, FileNaming
from airledger.functions.matrix_text import (
    HOUR_LABELS,
    MONTH_NAMES,
    cell_value,
    parse_dated_lines,
    hour_cells,
)
from airledger.functions.text import is_digits
from airledger.operators.records import STATION_DAY, record_timestamp, explode_hours

MISSING_CELL = "NA"


def filter_station_files(
    files: DataFrame, naming: FileNaming = FileNaming()
) -> DataFrame:
    """Filter rows of `path` and `content` to station data files and add a `station` column."""
    path = F.col("path")
    return files.where(naming.status(path) == STATION_FILE).withColumn(
        "station", naming.station(path)
    )


def _line_fields(line: Column, index: Column) -> list[Column]:
    first_cell = line["own"]["head"]
    kind = (
        F.when(first_cell == "", "blank")
        .when(line["own"]["month"].isNotNull(), "month")
        .when(line["own"]["year"].isNotNull(), "year")
        .when(~is_digits(first_cell), "other")
        .when(line["year"].isNull() | line["month"].isNull(), "orphan")
        .otherwise("day")
    )
    return [
        (index + 1).alias("line_no"),
        line["text"].alias("text"),
        first_cell.alias("head"),
        kind.alias("kind"),
        line["year"].alias("year"),
        line["month"].alias("month"),
    ]


def parse_matrix_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per line, keeping all columns except `content`.

    Adds `line_no` (1-based), `text`, `head` (the first cell), `kind`, and the `year` and `month` in effect after the
    line. `kind` is `blank`, `year` or `month` (headers), `day`, `orphan` (a day line before the headers) or `other`.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    lines = files.select(
        *passthrough_columns,
        F.posexplode(parse_dated_lines(F.col("content"))).alias("index", "line"),
    )
    return lines.select(
        *passthrough_columns, *_line_fields(F.col("line"), F.col("index"))
    )


def parse_line_array(content: Column) -> Column:
    """Parse one file like `parse_matrix_lines`, but into an array, so its lines can be compared without a shuffle."""
    return F.transform(
        parse_dated_lines(content),
        lambda line, index: F.struct(*_line_fields(line, index)),
    )


def _field(line: Column | None, name: str) -> Column:
    return F.col(name) if line is None else line[name]


def has_hour_cells(line: Column | None = None) -> Column:
    """Check whether a `parse_matrix_lines` row, or a `line` from `parse_line_array`, is a day line, dated or not."""
    return _field(line, "kind").isin("day", "orphan")


def parse_line_date(line: Column | None = None) -> Column:
    """Parse the date of a `parse_matrix_lines` row or a `line` from `parse_line_array`; null unless a valid day."""
    kind, year, month, first_cell = (
        _field(line, name) for name in ("kind", "year", "month", "head")
    )
    return F.when(kind == "day", try_make_date(year, month, first_cell.try_cast("int")))


def parse_day_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid `date` and parse up to 24 `hours`, with null for cells that are not finite numbers."""
    return (
        lines.withColumn("date", parse_line_date())
        .where(F.col("date").isNotNull())
        .withColumn("hours", F.transform(hour_cells(F.col("text")), cell_value))
        .drop("text", "head", "kind", "year", "month")
    )


def parse_matrix_readings(files: DataFrame) -> DataFrame:
    """Return every reading in the station files, including duplicates, with its source path and line number."""
    readings = explode_hours(parse_day_lines(parse_matrix_lines(files)))
    return readings.select(
        "path", "line_no", record_timestamp().alias("timestamp"), "station", "aqi"
    )


def first_by_hour_agg(precedence: Sequence[str]) -> Column:
    """Build an aggregate over `parse_day_lines` rows that selects each hour's first value, ordered by `precedence`.

    Produces `winners`, an array of 24 structs of the precedence columns and `aqi`. Empty cells are ignored, so they
    never override another row's value.
    """
    candidate_sql = f"struct({', '.join(precedence)}, get(hours, {{hour}}) AS aqi)"
    return hourly_array(
        f"min(if(get(hours, {{hour}}) IS NULL, NULL, {candidate_sql}))"
    ).alias("winners")


def deduplicate_hours(
    day_lines: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Group `parse_day_lines` rows by `keys` and deduplicate each hour with `first_by_hour_agg`."""
    return day_lines.groupBy(*keys).agg(first_by_hour_agg(precedence))


def parse_matrix_days(files: DataFrame) -> DataFrame:
    """Parse station files into station days, deduplicating each hour by lowest path, then lowest line number."""
    return merge_day_lines(parse_day_lines(parse_matrix_lines(files)))


def merge_day_lines(day_lines: DataFrame) -> DataFrame:
    """Merge `parse_day_lines` rows into station days."""
    merged = deduplicate_hours(day_lines, STATION_DAY, ["path", "line_no"])
    return merged.select(*STATION_DAY, F.col("winners.aqi").alias("hours")).where(
        F.array_max("hours").isNotNull()
    )


def render_matrices(days: DataFrame) -> DataFrame:
    """Render one day-by-hour `content` per station. Years outside 1-9999 cannot be represented and are dropped."""
    year, month = F.year("date"), F.month("date")
    previous_date = F.lag("date").over(Window.partitionBy("station").orderBy("date"))
    month_header = F.concat(
        F.element_at(F.lit(list(MONTH_NAMES)), month),
        F.lit("-"),
        year,
        F.lit("," + ",".join(HOUR_LABELS)),
    )
    lines = F.concat_ws(
        "\n",
        F.when(~year.eqNullSafe(F.year(previous_date)), F.concat(F.lit("Year,"), year)),
        F.when(
            ~F.trunc("date", "month").eqNullSafe(F.trunc(previous_date, "month")),
            month_header,
        ),
        F.concat_ws(
            ",",
            F.dayofmonth("date"),
            F.array_join(F.col("hours").cast("array<string>"), ",", MISSING_CELL),
        ),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("date", "lines")))["lines"]
    return (
        days.where(year.between(1, 9999))
        .select(*STATION_DAY, lines.alias("lines"))
        .groupBy("station")
        .agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("content"))
    )
