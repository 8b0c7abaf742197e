"""Tests for parsing file names, lines, cells and numeric values."""

import csv
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.file_names import FileNaming, is_top_level_csv
from airledger.functions.matrix_text import cell_value, split_cells, split_lines
from airledger.operators.matrix import (
    parse_matrix_days,
    parse_matrix_lines,
    parse_matrix_readings,
    filter_station_files,
)
from airledger.operators.records import compute_daily_stats
from tests.support import STATION_DAYS_SCHEMA, assert_rows_equal, make_df

TEXT_SCHEMA = pa.schema({"text": pa.string()})
FILES_SCHEMA = pa.schema({"path": pa.string(), "content": pa.string()})

# Synthetic station files. The sentinel 999 marks values that must not appear in the output.
GOLDEN_FILES = {
    "aqi_alpha_kolkata_hourly.csv": """1,999
Year,2019
5,999
December-2019,00:00:00,01:00:00,02:00:00
31,10.0,20.0,25.0

Year,2020
30,7
February-2020,00:00:00,01:00:00,02:00:00
1,NA, 40 ,,N/A,None,-,nan,NaN,abc,"50.5"
29,1e2,-5
30,999
,999
1.0,999
Year,2021.0
april-xx,05:00:00
01,1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,17,18,19,20,21,22,23,24,999
31,999
Jun-2020,00:00:00
2,60
""",
    "aqi_alpha_kolkata_z_resend.csv": "February-2020\n1,30,40\n",
    "aqi_beta_park_kolkata_hourly.csv": "Year,2019\nFebruary-2019,00:00:00,01:00:00\n28,0,0.25\n29,999\n",
    "weather.csv": "January-2020\n1,999\n",
}
GOLDEN_DAYS = [
    ("alpha", date(2019, 12, 31), 18.33, 10.0, 25.0, 3),
    ("alpha", date(2020, 2, 1), 40.17, 30.0, 50.5, 3),
    ("alpha", date(2020, 2, 29), 47.5, -5.0, 100.0, 2),
    ("alpha", date(2020, 4, 1), 12.5, 1.0, 24.0, 24),
    ("alpha", date(2020, 4, 2), 60.0, 60.0, 60.0, 1),
    ("alpha", date(2020, 12, 30), 7.0, 7.0, 7.0, 1),
    ("beta_park", date(2019, 2, 28), 0.13, 0.0, 0.25, 2),
]


def evaluate_expression(spark, expression: Column, texts) -> dict:
    return dict(
        make_df(spark, [(text,) for text in texts], TEXT_SCHEMA)
        .select("text", expression)
        .collect()
    )


def test_parses_golden_files_with_lf_and_crlf(spark):
    for line_ending in ("\n", "\r\n"):
        rows = [
            (f"kolkata/{name}", text.replace("\n", line_ending))
            for name, text in GOLDEN_FILES.items()
        ]
        files_df = filter_station_files(make_df(spark, rows, FILES_SCHEMA))
        assert_rows_equal(
            compute_daily_stats(parse_matrix_days(files_df)).drop(
                "year", "month", "day"
            ),
            GOLDEN_DAYS,
            tolerance=0,
        )
        assert parse_matrix_readings(files_df).count() == 37


def test_extracts_station_name_from_path(spark):
    expected = {
        "aqi_beta_park_kolkata_x.csv": "beta_park",
        "aqi_gamma.csv": "gamma",
        "aqi_gamma.v2.csv": "gamma.v2",
        "x/aqi_a b+c_kolkata_kolkata.csv": "a b+c",
        "AQI_Delta_kolkata.csv": "AQI_Delta",
        "old_aqi_eps_kolkata.csv": "old_aqi_eps",
        "aqi_kolkata_hourly.csv": "kolkata_hourly",
        "aqi__kolkata_x.csv": "_kolkata_x",
        "aqi_.csv": "",
    }
    assert (
        evaluate_expression(spark, FileNaming().station(F.col("text")), expected)
        == expected
    )


def test_prefix_may_be_empty_or_have_trailing_slashes(spark):
    paths = ["aqi_a.csv", "city/aqi_a.csv", "city/old/aqi_a.csv", "cityscape/aqi_a.csv"]
    for prefix, expected_path in [
        ("", paths[0]),
        ("city", paths[1]),
        ("city//", paths[1]),
    ]:
        statuses = evaluate_expression(
            spark, FileNaming(prefix).status(F.col("text")), paths
        )
        assert [path for path in paths if statuses[path] == "station_file"] == [
            expected_path
        ]


def test_accepts_only_top_level_csv_files(spark):
    expected = {
        "a.csv": True,
        "A.CsV": True,
        ".csv": True,
        "a.csv\n": False,
        "a.csv.part": False,
        "x/a.csv": False,
    }
    assert (
        evaluate_expression(spark, is_top_level_csv(F.col("text")), expected)
        == expected
    )


def test_cell_value_parses_only_finite_ascii_numbers(spark):
    valid_cells = {
        "1e2": 100.0,
        ".5": 0.5,
        "5.": 5.0,
        "+5": 5.0,
        "-5": -5.0,
        "007": 7.0,
        "1E-400": 0.0,
        "1e308": 1e308,
    }
    invalid_cells = [
        "",
        "NA",
        "-",
        ".",
        "e5",
        "NAN",
        "inf",
        "Infinity",
        "1e999",
        "9" * 400,
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        "٣",
    ]
    expected = valid_cells | dict.fromkeys(invalid_cells)
    assert evaluate_expression(spark, cell_value(F.col("text")), expected) == expected


def test_split_lines_handles_line_endings_and_bom(spark):
    expected = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\n": ["a"],
        "a\n\nb\rc\n\n": ["a", "", "b\rc", ""],
    }
    expected |= {"\ufeffa": ["a"], "\ufeff": []}
    assert evaluate_expression(spark, split_lines(F.col("text")), expected) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(alphabet='",1a \t é', min_size=1, max_size=14),
        min_size=100,
        max_size=200,
    )
)
def test_split_cells_matches_csv_module(spark, lines):
    expected = {
        line: [cell.strip() for cell in next(csv.reader([line]))] for line in lines
    }
    assert evaluate_expression(spark, split_cells(F.col("text")), lines) == expected


def test_resolves_dates_in_linear_time_for_file_with_many_headers(spark):
    content = "".join(f"Year,{1 + i % 9999}\nMay-xx\n1,5\n" for i in range(30_000))
    lines_df = parse_matrix_lines(make_df(spark, [("a", content)], FILES_SCHEMA))
    assert (
        lines_df.where(
            "kind = 'day' AND month = 5 AND year = 1 + (line_no DIV 3 - 1) % 9999"
        ).count()
        == 30_000
    )


def test_daily_mean_matches_exact_decimal_mean(spark):
    rng = random.Random(1)
    days = [
        [round(rng.uniform(-50, 500), 2) for _ in range(rng.choice([2, 4, 8, 24]))]
        for _ in range(2_000)
    ]
    days += [
        [1.005],
        [-1.005],
        [0.125],
        [0.01, 0.02],
        [0.004999999999],
        [1e15, 0.03, -1e15],
        [-0.001],
        [1e12 + 0.125],
    ]
    rows = [
        (str(i), date(2024, 1, 1), (values + [None] * 24)[:24])
        for i, values in enumerate(days)
    ]

    def compute_decimal_mean(values: list[float]) -> float:
        mean = sum(Decimal(repr(value)) for value in values) / len(values)
        return float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))

    expected = [(str(i), compute_decimal_mean(values)) for i, values in enumerate(days)]
    assert_rows_equal(
        compute_daily_stats(make_df(spark, rows, STATION_DAYS_SCHEMA)).select(
            "station", "avg_aqi"
        ),
        expected,
        tolerance=0,
    )


def test_daily_mean_of_huge_values_does_not_overflow(spark):
    days_df = make_df(
        spark,
        [
            ("a", date(2024, 1, 1), [1.5e308] * 24),
            ("b", date(2024, 1, 1), [1e30] + [None] * 23),
        ],
        STATION_DAYS_SCHEMA,
    )
    assert_rows_equal(
        compute_daily_stats(days_df).select("station", "avg_aqi"),
        [("a", 1.5e308), ("b", 1e30)],
    )
