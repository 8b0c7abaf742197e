"""Synthetic input tables covering the edge cases that the jobs must handle."""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import HOUR

STATIONS = [
    ("alpha", "north", "traffic", 0, 0),
    ("007", "north", "traffic", 0, 0),
    ("7", "north", None, 0, 0),
    ("Alpha", None, "unknown", 0, 0),
    ("süd 50%=a+b", "unknown", "background", 0, 0),
    ("a/b:c", "south", "background", -6_000, -8_000),
    ("old_kolkata_gate", "south", "industrial", -6_001, -8_000),
    ("😀", "south", "industrial", 1_000, 1_000),
    ("Ａ", "south", "industrial", 1_000, -1_000),
    ("lonely", "far", "background", 2_000_000_000, -2_000_000_000),
    ("nowhere", "far", "background", None, 5),
    ("silent", "north", "traffic", 300, 400),
]
UNKNOWN_STATIONS = ["alpha ", "ALPHA", "stranger"]
BANDS = [("heavy", 200), ("clear", 0), ("harsh", 300), ("hazy", 100)]
# Date ranges that span a year boundary, a leap day, both DST transitions, and the Unix epoch.
REPORTING_PERIODS = [
    (datetime(2023, 12, 10), 32),
    (datetime(2024, 2, 27), 13),
    (datetime(2024, 11, 2), 3),
    (datetime(2024, 12, 20), 7),
    (datetime(2020, 12, 29), 4),
    (datetime(1969, 12, 30), 3),
]
EDGE_CASE_VALUES = [
    0.0,
    -0.0,
    -1.0,
    999.0,
    1.005,
    0.125,
    200.0,
    300.0,
    1e9,
    None,
    math.nan,
    math.inf,
    -math.inf,
]

# A synthetic, deliberately corrupted station file.
MALFORMED_CSV = "\n".join(
    [
        "\ufeff3,1,2",
        "YEAR , 2019 ,x",
        "4,7",
        '"December-2019",00:00:00,1,03:00:00,,4 pm',
        '30, 1.5 ,"2",\t3\u00a0,"1,234","5"x,6"7,1e999,.5,5.,+5,1d,0x1p3,NAN,nan,٣,"a""b"',
        '31,"unclosed,1,2',
        "",
        " ,5,6",
        "Jan-2020,00:00:00",
        'Remark,"' + "very long, " * 3_000 + '"',
        "1,10,20",
        "1,11,,31",
        "002," + ",".join(str(hour) for hour in range(30)),
        "1,12",
        "Year,2020",
        " february - xx ",
        "29,-0.0,1e2,2E-1",
        "30,1",
        "0,1",
        "99999999999,1",
        "1.0,1",
        "Year,2021.0",
        "May-21",
        "5,0.01,0.02",
        "June-99999999999",
        "1,1",
        "Year,0",
        "1,1",
        "March-2024",
        "10,1,2,3,4",
        "7",
    ]
)
SIMPLE_CSV = "Year,2019\r\nDecember-2019\r\n30,NA,9,9,9\r\n29,1,2\r\n"


def _build_readings() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    station_names = [
        station for station, *_ in STATIONS if station != "silent"
    ] + UNKNOWN_STATIONS
    for station_idx, station in enumerate(station_names):
        for start, n_days in REPORTING_PERIODS[
            : len(REPORTING_PERIODS) if station_idx < 3 else 1 + station_idx % 3
        ]:
            aqi, gap_hours_left = 100.0, 0
            for hour_offset in range(n_days * 24 if station_idx < 8 else 60):
                day, hour = divmod(hour_offset, 24)
                if gap_hours_left == 0 and day % 3 and rng.random() < 0.02:
                    gap_hours_left = rng.choice([1, 2, 3, 6, 7, 30])
                if gap_hours_left:
                    gap_hours_left -= 1
                    continue
                baseline = (
                    230
                    + 90 * math.sin(day / 2 + station_idx / 4)
                    + 25 * math.sin(hour / 3.8 + station_idx)
                )
                if day == 3 and station_idx % 2:
                    aqi = float(hour)
                elif not (
                    day % 5 == 1 and 20 <= hour or day % 5 == 2 and hour < station_idx
                ):
                    aqi = round(baseline + rng.gauss(0, 12), rng.choice([0, 2]))
                ts = start + hour_offset * HOUR
                for _ in range(rng.choice([1] * 12 + [2, 2, 4]) if day % 3 else 1):
                    is_edge_case = day % 3 and rng.random() < 0.04
                    delay = rng.choice([1] * 20 + [-1, 24, 25, 26, 400]) * HOUR
                    event_ts = ts + rng.choice([0] * 9 + [1]) * timedelta(
                        minutes=59, microseconds=500_000
                    )
                    rows.append(
                        (
                            station,
                            event_ts,
                            rng.choice(EDGE_CASE_VALUES) if is_edge_case else aqi,
                            ts + delay,
                        )
                    )
    event_ts = datetime(2024, 1, 1)
    rows += [
        (None, event_ts, 1.0, event_ts),
        ("", event_ts, 1.0, event_ts),
        ("alpha", None, None, event_ts),
    ]
    rows += [
        ("alpha", event_ts, float(version % 3), event_ts + version // 2 * HOUR)
        for version in range(40)
    ]
    rng.shuffle(rows)
    readings = [(reading_id, *row) for reading_id, row in enumerate(rows, start=-10)]
    return readings + rng.choices(readings, k=300)


def _build_bronze_files() -> list[tuple]:
    contents = {
        "kolkata/aqi_alpha_kolkata_b.csv": MALFORMED_CSV,
        "kolkata/aqi_alpha_kolkata_a.csv": SIMPLE_CSV,
        "kolkata/aqi_007.csv": SIMPLE_CSV,
        "kolkata/AQI_c.v2.csv": SIMPLE_CSV,
        "kolkata/aqi__kolkata_x.csv": MALFORMED_CSV.replace("\n", "\r\n") + "\r\n\r\n",
        "kolkata/old_aqi_süd 50%=a+b_kolkata.csv": "March-2024\n10,5,6,7\n",
        "kolkata/aqi_empty.csv": "",
        "kolkata/aqi_empty_too.csv": "",
        "kolkata/aqi_mark.csv": "\ufeff",
        "kolkata/aqi_blank.csv": "\n",
        "kolkata/aqi_page.csv": "<html>\nExport failed\n</html>",
        "kolkata/aqi_semicolons.csv": "Year;2020\nMay-2020;0;1\n1;5;6\n",
        "kolkata/aqi_headless.csv": "1,5\n",
        "kolkata/aqi_undated.csv": "May-2020\n32,5\n",
        "kolkata/aqi_gaps.csv": "May-2020\n1,NA,x\n",
        "kolkata/aqi_prose.csv": "to follow\n",
    }
    ignored_names = [
        "aqi_.csv",
        ".aqi_a.csv",
        "_aqi_a.csv",
        "aqi_a.CSV",
        "weather.csv",
        "sub/aqi_a.csv",
    ]
    contents |= {f"kolkata/{name}": SIMPLE_CSV for name in ignored_names}
    contents |= {"aqi_top.csv": SIMPLE_CSV, "meta/stations.csv": "station\nalpha\n"}
    # These paths cannot all exist as regular files.
    conflicting_paths = [
        "meta/x",
        "meta/x/y.csv",
        "meta/z",
        "meta/z/../a.csv",
        "meta//b",
        "kolkata/aqi_dir.csv/old.csv",
    ]
    contents |= {
        path: SIMPLE_CSV
        for path in [*conflicting_paths, f"kolkata/aqi_tall_kolkata_{'é' * 130}.csv"]
    }
    return [(path, content, datetime(2022, 1, 1)) for path, content in contents.items()]


def _build_landing_files() -> list[tuple]:
    csv_bytes = SIMPLE_CSV.encode()
    batches = {
        18: {
            "aqi_007.csv": csv_bytes,
            "aqi_new.csv": b"May-2020\n1,1,\xff,3\n",
            "B.CSV": b"",
            "._a.csv": b"\x00\x05",
        },
        19: {"notes.txt": b"x", "done/aqi_007.csv": b"", "aqi_007.csv.part": b"May"},
        20: {
            "aqi_007.csv": csv_bytes.replace(b"\r\n", b"\n"),
            "aqi_alpha_kolkata_a.csv": b"",
            "😀.csv": b"1",
        },
        21: {
            "aqi_007.csv": b"December-2019\n30,1,9.0,8\nJanuary-2020\n1,5",
            "aqi_new.csv": b"June-2020\n1,1",
        },
        22: {
            "aqi_007.csv": csv_bytes,
            "Ａ.csv": b"2",
            "😀.csv": b"1",
            "aqi_empty.csv": csv_bytes,
        },
        23: {
            "aqi_dir.csv": csv_bytes,
            f"aqi_long_kolkata_{'n' * 283}.csv": csv_bytes,
            "n" * 300: b"",
            "aqi_007.csv": csv_bytes,
        },
    }
    return [
        (name, date(2022, 12, day), datetime(2022, 1, 30 - day), content)
        for day, files in batches.items()
        for name, content in files.items()
    ]


def _build_prior_records() -> list[tuple]:
    stations = ["alpha", "007", "7", "alpha ", "süd 50%=a+b", "a/b:c", "retired", ""]
    rows = [
        (
            station,
            datetime(2023, 11, 30) + hour_offset * HOUR,
            math.nan if hour_offset % 50 == 7 else float(hour_offset % 24),
        )
        for station in stations
        for hour_offset in range(360)
    ]
    return [
        *rows,
        ("alpha", datetime(2023, 12, 10, 5, 30), 77.0),
        ("retired", datetime(2023, 3, 12, 2), 5.0),
    ]


def _build_prior_daily() -> list[tuple]:
    """Return three daily aggregates: one consistent with the hourly table, one stale, and one with no hourly rows."""
    return [
        ("alpha", date(2023, 12, 1), 11.5, 0.0, 23.0, 24),
        ("007", date(2023, 12, 1), 11.0, 0.0, 22.0, 23),
        ("renamed", date(2023, 9, 30), math.nan, 1.0, math.nan, 2),
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "readings": _build_readings(),
        "bronze_files": _build_bronze_files(),
        "landing_files": _build_landing_files(),
        "prior_records": _build_prior_records(),
        "prior_daily": _build_prior_daily(),
        "stations": STATIONS,
        "aqi_bands": BANDS,
    }
