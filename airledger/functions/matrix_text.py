"""Column expressions for parsing the lines, cells, headers and numbers of a station file.

Year,2021                                   sets the year
March-2021,00:00:00,01:00:00,02:00:00       sets the month, and the year if digits follow the hyphen
1,88.0,NA,91.5                              day 1: hours 0, 1 and 2, by position
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.arrays import eval_once, carry_forward
from airledger.functions.clock import HOURS_PER_DAY
from airledger.functions.numbers import is_finite
from airledger.functions.text import ascii_lower, decode_file, is_digits, strip

# The only month names accepted in a header (case-insensitive).
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# Tokens that suppliers use for a missing hourly value (case-sensitive).
MISSING_TOKENS = ("", "NA", "N/A", "None", "-", "nan", "NaN")
HOUR_LABELS = tuple(f"{hour:02}:00:00" for hour in range(HOURS_PER_DAY))
# Sentinel for a year that overflows an integer, so that the previous year is not forward-filled.
OVERSIZED_YEAR = -1

# Stricter than Spark's cast, which also accepts `1d`, `0x1p3` and `inf`.
NUMBER_PATTERN = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
# Fast path: a line of printable ASCII without spaces or quotes can simply be split on commas.
PLAIN_LINE_PATTERN = r"^[!#-~]*+\z"
# A comma and the next cell: an optional quoted part (closed at end of line if unterminated), then the remainder.
CELL_PATTERN = r',(?:"((?:[^"]++|"")*+)"?+)?+([^,]*+)'


def split_lines(content: Column) -> Column:
    """Split file content into lines on LF or CRLF. A trailing newline does not add an empty line."""
    raw_lines = F.split(
        F.replace(decode_file(content), F.lit("\r\n"), F.lit("\n")), "\n"
    )
    return eval_once(
        raw_lines,
        lambda lines: F.slice(
            lines, 1, F.size(lines) - (F.element_at(lines, -1) == "").cast("int")
        ),
    )


def split_cells(line: Column) -> Column:
    """Split a line into unquoted, trimmed cells."""
    padded = F.concat(F.lit(","), line)
    unquoted = F.zip_with(
        F.regexp_extract_all(padded, F.lit(CELL_PATTERN), 1),
        F.regexp_extract_all(padded, F.lit(CELL_PATTERN), 2),
        lambda quoted, rest: strip(
            F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest)
        ),
    )
    return F.when(line.rlike(PLAIN_LINE_PATTERN), F.split(line, ",")).otherwise(
        unquoted
    )


def hour_cells(line: Column) -> Column:
    """Return up to 24 cells that follow the first cell of a line, indexed by hour."""
    return F.slice(split_cells(line), 2, HOURS_PER_DAY)


def is_missing(cell: Column) -> Column:
    """Return whether a cell is a missing-value token."""
    return cell.isin(*MISSING_TOKENS)


def cell_value(cell: Column) -> Column:
    """Parse a cell as a finite double, or return null."""
    number = F.when(cell.rlike(NUMBER_PATTERN), cell.cast("double"))
    # Without an exponent, a number needs over 300 digits to overflow, so most cells can skip the finiteness check.
    may_overflow = (
        cell.contains("e") | cell.contains("E") | (F.octet_length(cell) > 300)
    )
    return F.when(may_overflow, F.when(is_finite(number), number)).otherwise(number)


def parse_header_month(first_cell: Column) -> Column:
    """Parse the month (1-12) from a line's first cell, or return null if the line is not a month header."""
    month_names = F.lit([name.lower() for name in MONTH_NAMES])
    position = F.array_position(
        month_names, ascii_lower(strip(F.substring_index(first_cell, "-", 1)))
    )
    return F.when(first_cell.contains("-") & (position > 0), position.cast("int"))


def parse_header_year(first_cell: Column, second_cell: Column) -> Column:
    """Parse the year from a line's first two cells, or return null if the line does not set a year."""
    after_hyphen = strip(F.substr(first_cell, F.instr(first_cell, "-") + 1))
    year_text = F.when(first_cell.rlike(r"(?i)^year\z"), second_cell).when(
        parse_header_month(first_cell).isNotNull(), after_hyphen
    )
    return F.when(
        is_digits(year_text),
        F.coalesce(year_text.try_cast("int"), F.lit(OVERSIZED_YEAR)),
    )


def parse_dated_lines(content: Column) -> Column:
    """Parse each line into a struct: `text`, `own` (first cell and header values), and the effective `year` and `month`.

    Header values are forward-filled within the file's row, so assigning dates to lines requires no shuffle.
    """

    def parse_line(line: Column) -> Column:
        def parse_cells(cells: Column) -> Column:
            first_cell = cells[0]
            return F.struct(
                first_cell.alias("head"),
                parse_header_year(first_cell, F.get(cells, 1)).alias("year"),
                parse_header_month(first_cell).alias("month"),
            )

        null_int = F.lit(None).cast("int")
        day_line = F.struct(
            F.substring_index(line, ",", 1).alias("head"),
            null_int.alias("year"),
            null_int.alias("month"),
        )
        return F.when(line.rlike("^[0-9]++,"), day_line).otherwise(
            eval_once(split_cells(line), parse_cells)
        )

    def forward_fill_headers(lines: Column) -> Column:
        return eval_once(
            F.transform(lines, parse_line),
            lambda parsed: F.arrays_zip(
                lines,
                parsed,
                eval_once(parsed["year"], carry_forward),
                eval_once(parsed["month"], carry_forward),
            ),
        )

    return eval_once(split_lines(content), forward_fill_headers).cast(
        "array<struct<text: string, own: struct<head: string, year: int, month: int>, year: int, month: int>>"
    )
