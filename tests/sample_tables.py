"""Small input tables for tests. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

from roadflow.schemas import DATASET_SCHEMA
from tests.support import HOUR, MONDAY, make_reading

EXPORT_HEADER = ",".join(DATASET_SCHEMA.names)
EXPORT_FIELDS = (
    "2021-03-14 02:00:00,P1,Quay,44.41,-25.05,510,5400,9.4,30.7,Free Flow,0.0944,0,None,2,6,Sunday,"
    "3,March,2021,10,1,0,1,Spring,Fog,fog,268.24,-4.91,0.00,0.00,27,48,9.2,0.54,0,3,55"
).split(",")
LEGACY_HEADER = "time,b,c,d,e,f,g,h,volume"

EDGE_CASE_TEXTS = [
    "",
    "None",
    " padded ",
    'say "hi", then go',
    '"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "back\\slash\\",
    "#not a comment",
    "吹雪 🚗",
    "tab\tand\x1fseparator",
    "long, " * 2000,
]


def export_line(**overrides):
    """Build an export CSV line from valid defaults and raw field overrides."""
    return ",".join(
        {**dict(zip(DATASET_SCHEMA.names, EXPORT_FIELDS)), **overrides}.values()
    )


def legacy_line(time="2021-03-08 08:00:00", volume="100", remark=""):
    """Build a legacy traffic counter CSV line from the given raw fields."""
    return f"{time},L1,{remark},1.0,0,0,5,sky,{volume}"


def make_archive_rows(lines_by_file):
    """Build archive table rows from a mapping of file name to lines."""
    rows = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def run_documents(*files):
    """Build document archive rows from (run, file name, text) tuples, given oldest first."""
    return [
        (n, run, f"{name}.json", MONDAY, text)
        for n, (run, name, text) in enumerate(files)
    ]


def _edge_case_readings(rng):
    offsets_by_site = {
        "A": [HOUR * n for n in range(330) if rng.random() > 0.1],
        "a": [timedelta(days=11 * n, minutes=n) for n in range(40)],
        "A ": [HOUR * n for n in range(25)],
        "hub": [timedelta(days=6, seconds=17.25 * n) for n in range(700)],
        "closed": [HOUR * n for n in range(30)],
        "unsized": [datetime(2020, 2, 28, 20) - MONDAY + HOUR * n for n in range(200)],
        "￮": [datetime(1969, 12, 31, 3) - MONDAY + HOUR * n for n in range(40)],
        "🚗": [datetime(1969, 12, 31, 3) - MONDAY + HOUR * n for n in range(40)],
        "": [HOUR],
    }
    weather_values = [
        "blue sky",
        "wet, windy",
        "showers",
        "blizzard",
        "smoke",
    ] * 20 + EDGE_CASE_TEXTS
    rows = []
    for site, offsets in offsets_by_site.items():
        correction_offsets = rng.sample(offsets, len(offsets) // 10)
        for offset in offsets + correction_offsets:
            volumes = [
                rng.randrange(4000),
                rng.randrange(2600, 5000),
                180 * rng.randrange(21),
            ]
            row = make_reading(
                len(rows) - 5,
                site,
                MONDAY + offset,
                rng.choice(volumes * 10 + [-1]),
                avg_speed_kmh=rng.randrange(8000) / 100,
                weather_desc=rng.choice(weather_values),
                temp_celsius=rng.randrange(-300_000, 35_000, 5) / 1000,
                rain_1h=0.0 if site == "closed" else rng.randrange(30) / 10,
                humidity=rng.choice([0, 50, 100, 101, 255]),
                incident_flag=int(rng.random() < 0.2),
                received_at=MONDAY
                + offset
                + HOUR * rng.choice([0, 1, 1, 1, 24, 25, 3000]),
            )
            null_columns = [name for name in list(row)[1:-1] if rng.random() < 0.02]
            rows.append(row | dict.fromkeys(null_columns))
    extremes = [2**31 - 1, -(2**31), 2**31 - 1, 2**31 - 1, 0]
    rows += [
        make_reading(2**62 + n, "wild", MONDAY + HOUR * n, v)
        for n, v in enumerate(extremes)
    ]
    rows += rng.sample(rows, 50) + [rows[7]] * 700
    return rng.sample(rows, len(rows))


def _edge_case_export(rng):
    valid_lines = [
        export_line(
            location_id=rng.choice(["P1", "P2", "p1", ""]),
            location_name=rng.choice(['"Quay, ""north"""', " Quay ", "é", '""']),
            traffic_volume=rng.choice(
                ["", "4500", "4501", "+2000", "-7", '"0012"', "4860"]
            ),
            capacity=rng.choice(["5400", "5400", "0", ""]),
            occupancy_pct=rng.choice(["", "0.05", "-1.25", "7", ".5", "5."]),
            hour=rng.choice(["2", "3", "25", ""]),
            day_of_week=rng.choice(["0", "6", "7", "-1", ""]),
            weather_main=rng.choice(["Fog", "fog", "None", ""]),
        )
        for _ in range(200)
    ]
    malformed_lines = [
        "",
        EXPORT_HEADER,
        export_line() + ",",
        export_line()[:-3],
        *(export_line(lanes=text) for text in ("2147483648", "3.0", " 3", "٣", "n/a")),
        *(
            export_line(rain_1h=text)
            for text in ("NaN", "Infinity", "1e999", "1d", '"1,5"')
        ),
        *(
            export_line(datetime=text)
            for text in ("2021-02-30 01:00:00", "2021-3-14 02:00:00")
        ),
        export_line(datetime="2021-03-14 24:00:00"),
    ]
    return make_archive_rows(
        {
            "one.csv": [EXPORT_HEADER, *valid_lines[:150]],
            "two words=%.csv": [EXPORT_HEADER, *malformed_lines, *valid_lines[150:]],
            "wide.csv": [
                EXPORT_HEADER,
                export_line(capacity="3000000000", lanes="9" * 20),
            ],
            "_long.csv": [
                EXPORT_HEADER,
                export_line(weather_desc='"' + 'a,""b' * 9000 + '"'),
            ],
            "bare.csv": [EXPORT_HEADER],
        }
    )


def _edge_case_legacy(rng):
    timestamps = [
        *(
            f"2021-03-{day:02d} {hour:02d}:00:00"
            for day in (8, 9, 14)
            for hour in (2, 8, 17)
        ),
        *(
            "2021-3-8 8:0:0",
            '"2021-03-08 08:30:00"',
            "2021-02-30 08:00:00",
            "2021-03-08 24:00:00",
        ),
        *(
            " 2021-03-08 08:00:00",
            "2021-03-08  08:00:00",
            "2021-03-08T08:00:00",
            "08/03/21 9",
            "",
        ),
    ]
    volumes = [
        "7",
        "+7",
        "007",
        "-1",
        " 12 ",
        '"30"',
        "46.5",
        "46.0",
        "",
        "many",
        "2147483648",
    ]
    lines = [
        legacy_line(
            rng.choice(timestamps),
            rng.choice(volumes),
            rng.choice(["", '"a, ""b"", c"']),
        )
        + rng.choice(["", ",", ",tenth"])
        for _ in range(400)
    ]
    malformed_lines = ["", "a,b", legacy_line().rsplit(",", 1)[0], LEGACY_HEADER]
    return make_archive_rows(
        {
            "1.csv": [LEGACY_HEADER, *lines[:300], *malformed_lines],
            "2.csv": [legacy_line(volume="999999"), *lines[300:]],
            "3.csv": [LEGACY_HEADER],
            "4.csv": ["", legacy_line(volume="2147483647")],
        }
    )


def _edge_case_requests(rng):
    hours = [
        "8",
        "23",
        "-1",
        "47",
        "-0.5",
        "7.9",
        '"17"',
        '"-3"',
        '"7.5"',
        "null",
        "true",
        "3e9",
    ]
    days = ["1", "6", "7", "0", "6.9", '"7"', '"Monday"', "[6]", "2147483647"]
    weather_values = [
        '"Snow"',
        '"Rain"',
        '"rain"',
        '"Sn\\u006fw"',
        '""',
        "null",
        "5",
        '{"a": 1}',
    ]
    payloads = [
        None,
        "",
        "{}",
        "[]",
        '[{"hour": 1}]',
        "hour=8",
        '{"hour": 1',
        '{"hour": 1} x',
        "7",
    ]
    for _ in range(300):
        choices = [
            ("hour", hours),
            ("hour", hours),
            ("day", days),
            ("weather", weather_values),
        ]
        fields = [f'"{name}": {rng.choice(values)}' for name, values in choices]
        fields += ['"trip": {"hour": "late"}', '"Hour": "x"']
        payloads.append("{" + ", ".join(rng.sample(fields, 3)) + "}")
    rows = [
        (n, MONDAY + HOUR * rng.randrange(3000), text)
        for n, text in enumerate(payloads)
    ]
    return rows + rng.sample(rows, 40)


def _edge_case_documents():
    metrics = {"rmse": 2.675, "mae": 1.5, "r2": -0.12345}
    peak_hours = [
        {"hour": 6, "day_name": "Sunday"},
        {"hour": 17, "avg_traffic": 5000.5, "day_name": "Friday"},
        {"hour": 8, "avg_traffic": 5000.5, "day_name": "Monday"},
    ]
    importances = [
        {"importance": 0.9},
        {"feature": "hour", "importance": 0.4},
        {"feature": "lanes", "importance": 0.4},
        {"feature": "month", "importance": None},
        None,
    ]
    return run_documents(
        (1, "dataset_summary", '{"total_records": 1}'),
        (
            1,
            "dataset_summary",
            '\n{\n "total_records": 5000000000,\n "locations": null\n}\n',
        ),
        (
            1,
            "hourly_traffic",
            json.dumps([{"avg_traffic": v} for v in (0.1, 0.7, 0.7, None)]),
        ),
        (1, "peak_hours", json.dumps(peak_hours)),
        (
            1,
            "heatmap",
            json.dumps([{"hour": 1, "congestion": "Low", "avg_traffic": 7}, {}]),
        ),
        (
            1,
            "model_comparison",
            json.dumps({"rf": metrics, "RF": {}, "dnn": None, "lstm": metrics}),
        ),
        (
            1,
            "model_metrics",
            json.dumps({"RMSE": 1, "mae": 2, "feature_importances": importances}),
        ),
        (2, "hourly_traffic", json.dumps([{"hour": 0, "avg_traffic": 10}])),
        (2, "hourly_traffic", '[{"hour": 0, "avg_traffic": 10}, {"hour": 1, "avg_tr'),
        (2, "dataset_summary", '{"total_records": 9, "locations": 2'),
        (2, "peak_hours", "{}"),
        (2, "weather_impact", "[ ]"),
        (2, "model_comparison", "{ }"),
        (2, "lstm_results", json.dumps({"metrics": None})),
        (2, "model_metrics", "[]"),
        (3, "model_comparison", json.dumps({"trial": metrics})),
        (3, "lstm_results", json.dumps({"metrics": metrics})),
        (3, "model_metrics", json.dumps(metrics) + " trailing"),
        (
            3,
            "weather_impact",
            json.dumps([{"weather_main": "Grêle", "avg_traffic": 1e-7}]),
        ),
        (3, "heatmap", None),
        (4, "notes", ""),
    )


def edge_case_tables():
    """Build tables with nulls, duplicates, corrections, outliers, unusual text, skew and gaps."""
    rng = random.Random(7)
    return {
        "readings": _edge_case_readings(rng),
        "sites": [
            ("A", 'Quay, "north"', 44.1234, -0.0001, 2, 65),
            ("a", 'Quay, "north"', None, None, 3, None),
            ("hub", "", 45.0, 1.0, 2, 55),
            ("closed", None, 45.0, 1.0, 0, 55),
            ("unsized", "Écluse", 45.0, 1.0, None, 55),
            ("wild", "Wide", 45.0, 1.0, 1000, 300),
            ("idle", "Idle", 45.0, 1.0, 4, 55),
        ],
        "export_lines": _edge_case_export(rng),
        "legacy_lines": _edge_case_legacy(rng),
        "prediction_requests": _edge_case_requests(rng),
        "run_documents": _edge_case_documents(),
    }


def training_tables():
    """Build three long series with daily seasonality and lower weekend volume, plus edge cases."""
    rng = random.Random(11)
    lengths = {"S2": 1100, "S3": 1100, "S4": 1100, "stuck": 60, "brief": 25, "tiny": 3}
    lanes = {"S2": 2, "S3": 3, "S4": 4, "stuck": 2, "tiny": 2}
    rows = []
    for site, length in lengths.items():
        for step in range(length):
            time = MONDAY + HOUR * step
            weather, weather_factor = rng.choice(
                [("blue sky", 1.0)] * 4 + [("showers", 0.9)]
            )
            seasonality = (1.1 - math.cos(math.tau * time.hour / 24)) * (
                0.6 if time.weekday() > 4 else 1
            )
            volume = int(
                700 * lanes.get(site, 1) * seasonality * weather_factor
                + rng.gauss(0, 30)
            )
            weather_fields = {
                "weather_desc": weather,
                "temp_celsius": (
                    None
                    if step % 97 == 50
                    else round(5 * seasonality + rng.random(), 2)
                ),
                "rain_1h": 0.0 if weather_factor == 1 else 1.5,
                "humidity": rng.randrange(30, 99),
                "wind_speed": rng.randrange(400) / 10,
            }
            volume = 800 if site == "stuck" else volume
            rows.append(make_reading(len(rows), site, time, volume, **weather_fields))
    rows += rows[:20] + [
        make_reading(-1, "S2", volume=-1),
        make_reading(-2, None),
        make_reading(-3, time=None),
    ]
    return {
        "readings": rows,
        "sites": [
            (site, f"Road {site}", 45.0, 1.0, count, 60)
            for site, count in lanes.items()
        ],
        "legacy_lines": make_archive_rows({"1.csv": [LEGACY_HEADER, legacy_line()]}),
        "prediction_requests": _edge_case_requests(rng),
    }
