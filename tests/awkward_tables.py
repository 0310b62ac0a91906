"""Small input tables covering the edge cases that the jobs must handle.

All data is synthetic, including the deliberately malformed timestamps, readings and files.
"""

import math
import random
from datetime import timedelta

from tests.support import (
    parse_ts,
    make_weather_report,
    make_hourly_row,
    trip,
    write_table,
)

NAN = math.nan
HEADER = ["Start date", "Member type"]

# System 1 is large. 2 shares its station, 3 has no wind data, 4 no routine reports, 5 no station,
# 6 a station without reports, 7 a bad header, 8 unmapped riders, 9 no files and 10 no rides.
STATIONS = {1: 1, 2: 1, 3: 2, 4: 3, 5: None, 6: 99, 7: 1, 8: 1, 9: 1, 10: 4}

EDGE_CASE_TIMES = [
    *(
        "2017-03-12 02:30:00",
        "2017-11-05 01:30",
        "2017-01-01T00:00",
        "12/31/2017 23:59:59",
    ),
    *(
        " 2017-07-04 08:15:00.1234567891\t",
        "3/12/2017 2:05\r\n",
        "2017-11-10 09:00:00.5",
    ),
    *("1969-12-31 23:59:59.9", "2021-12-31 10:00", "2016-12-31 23:59", "1/1/2018 0:00"),
    *(
        "2017-02-29 10:00",
        "2017-05-01 24:00",
        "2017-05-01 10:60",
        "2017-05-01 10:00:60",
    ),
    *(
        "2017-05-01",
        "2017",
        "2017-5-1 10:00",
        "2017-05-01 10:00Z",
        "2017-05-01 10:00:00+02:00",
    ),
    *(
        "5/1/17 10:00",
        "13/1/2017 1:00",
        "5/1/2017T10:00",
        "5/1/2017 10:00:00.5",
        "10:00",
    ),
    *(
        "2017-05-01 10:00\u2028",
        "\xa02017-05-01 10:00",
        "0000-01-01 00:00",
        "N/A",
        "",
        None,
    ),
]
KNOWN_LABELS = [
    "Member",
    "Casual",
    "SUBSCRIBER ",
    "casual member",
    "non-member",
    "casual " * 500,
]
UNKNOWN_LABELS = ["Customer", "mem ber", "会員", "Abonné", " ", "", None]
EDGE_CASE_READINGS = [
    "46s",
    " 7 ",
    ".5",
    "5.",
    "-3V",
    "140",
    "M",
    "-",
    "1.2.3",
    "10-20",
    "",
    None,
]

CSV_HEADER = "starttime,usertype\n"
MEMBER_LINE = "2017-06-01 08:00,Member\n"
UPLOADS = [
    (
        1,
        "a.csv",
        "Start date,Member type\n2017-03-12 02:30,Member\n2017-03-12 02:30,Member\n",
    ),
    (
        1,
        "a.csv",
        '\N{BOM}"USER TYPE",x,"started_at"\r\n"Casual ""A"", B",,"1/2/2018 3:04"\r\n\r\n',
    ),
    (1, "_hidden é+%20*.csv", f'\n\n{CSV_HEADER}junk, Member \n,\n"",""\n{CSV_HEADER}'),
    (
        1,
        "ragged.csv",
        "Member type,Start Date,Start-Time\nCasual\nMember,,2017-05-01 10:00,5,6\n",
    ),
    (
        1,
        "twice.csv",
        "user_type,starttime,User Type\nM,2017-05-01 10:59:59,#casual\\\n",
    ),
    (1, "../up.csv", CSV_HEADER + MEMBER_LINE),
    (1, "header only.csv", "Start date,Member type"),
    (2, "limit.csv", CSV_HEADER + MEMBER_LINE * 19 + "2017-06-01 09:00,?"),
    (3, "over.csv", CSV_HEADER + MEMBER_LINE * 18 + "2017-06-01 09:00,?"),
    (3, "fine.csv", CSV_HEADER + MEMBER_LINE * 100),
    (4, "empty.csv", ""),
    (4, "fine.csv", CSV_HEADER + MEMBER_LINE),
    (5, "new.csv", "started_at,member_casual\n" + MEMBER_LINE),
    (6, "LOUD.CSV", CSV_HEADER + MEMBER_LINE),
    (6, "notes.txt", CSV_HEADER),
    (
        -7,
        ".csv",
        '"Length, s", Rider_Type ,START TIME\n"1,5",subscriber,2017-06-01T08:00\n',
    ),
]


def write_edge_case_tables(output_dir) -> None:
    rng = random.Random(7)
    files = _make_trip_files()
    tables = {
        "systems": [
            {"system_id": s, "station_id": station} for s, station in STATIONS.items()
        ],
        "trip_files": files,
        "trips": _add_duplicates(_make_trips(rng), rng),
        "trip_uploads": [
            {
                "upload_id": upload_id,
                "system_id": system,
                "file_name": name,
                "content": content,
            }
            for upload_id, (system, name, content) in enumerate(UPLOADS)
        ],
        "weather_reports": _add_duplicates(_make_weather_reports(rng), rng),
        "hourly_history": _add_duplicates(_make_history(rng), rng),
        "score_requests": _add_duplicates(_make_requests(rng), rng),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)


def _add_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    """Duplicate 10% of the rows, skew the first to about a third of the result, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _add_line_numbers(rows: list[dict]) -> list[dict]:
    return [{**row, "line_no": line_no} for line_no, row in enumerate(rows)]


def _random_timestamp(rng: random.Random) -> str:
    return str(parse_ts("2017-01-01") + timedelta(minutes=rng.randrange(365 * 1440)))


def _make_trip_files() -> list[dict]:
    files = [(system * 10, system, HEADER) for system in STATIONS if system != 9]
    files += [
        (
            11,
            1,
            ["started_at", "Start Date", None, "USER-TYPE", "user_type", "Rider type"],
        ),
        (12, 1, HEADER),
        (71, 7, ["started_at", "member_casual"]),
        (72, 7, None),
        (73, 7, []),
        (81, 8, HEADER),
        (500, 50, HEADER),
    ]
    return [
        {
            "file_id": file_id,
            "system_id": system,
            "file_name": "trips.csv",
            "header": header,
            "delivered_at": parse_ts("2017-06-30")
            + timedelta(days=100 * (file_id % 3)),
        }
        for file_id, system, header in files
    ]


def _make_trips(rng: random.Random) -> list[dict]:
    def make_trip(file_id, system, start_date, labels):
        dock = rng.choice([1, 1, 2, 3, None])
        bike = rng.choice(["B1", "b1", "B2", None])
        ids = {
            "file_id": file_id,
            "system_id": system,
            "start_dock_id": dock,
            "bike_number": bike,
        }
        return trip(start_date, rng.choice(labels), **ids)

    rows = [make_trip(10, 1, _random_timestamp(rng), KNOWN_LABELS) for _ in range(600)]
    rows += [make_trip(10, 1, time, KNOWN_LABELS) for time in EDGE_CASE_TIMES]
    rows += [
        make_trip(10, 1, _random_timestamp(rng), [label]) for label in UNKNOWN_LABELS
    ]
    rows += [{**row, "file_id": 11} for row in rows[:80]]
    rows += [
        {**row, "file_id": 12, "start_date": row["start_date"].replace(" ", "T")}
        for row in rows[60:99]
    ]
    # The last three are an unlisted file, a file shared by two systems, and an unknown system.
    sources = [(system * 10, system) for system in range(2, 9)] + [
        (999, 2),
        (20, 3),
        (500, 50),
    ]
    rows += [
        make_trip(*ids, _random_timestamp(rng), KNOWN_LABELS)
        for ids in sources
        for _ in range(30)
    ]
    rows += [
        make_trip(81, 8, _random_timestamp(rng), UNKNOWN_LABELS),
        make_trip(600, 60, None, KNOWN_LABELS),
    ]
    return _add_line_numbers(rows)


def _make_weather_reports(rng: random.Random) -> list[dict]:
    def random_reading(upper_bound):
        is_edge_case = rng.random() < 0.2
        return (
            rng.choice(EDGE_CASE_READINGS)
            if is_edge_case
            else str(rng.randrange(upper_bound))
        )

    def make_report(station, time, **overrides):
        readings = random_reading(100), random_reading(100), random_reading(30)
        return make_weather_report(
            time, *readings, **{"station_id": station, **overrides}
        )

    report_types = ["FM-15", " FM-15\t", "FM-16", "fm-15", "SOD", None]
    rows = [make_report(1, _random_timestamp(rng)) for _ in range(400)]
    rows += [make_report(1, time) for time in EDGE_CASE_TIMES]
    rows += [
        make_report(1, row["report_date"], report_type=rng.choice(report_types))
        for row in rows[:90]
    ]
    rows += [make_report(2, _random_timestamp(rng), wind_speed=None) for _ in range(50)]
    rows += [
        make_report(3, "2017-06-01 00:00", report_type="SOD"),
        make_report(3, "2016-12-31 23:52"),
    ]
    rows += [
        make_weather_report(_random_timestamp(rng), "33", "0.1", "7", station_id=4)
        for _ in range(3)
    ]
    return _add_line_numbers(rows)


def _make_history(rng: random.Random) -> list[dict]:
    def inject_edge_case(value):
        edge_cases = [None, NAN, -50.0, 0.0, -0.0, 10.0, 30.0, 60.0, 100.0, 104.0]
        return rng.choice(edge_cases) if rng.random() < 0.1 else value

    def make_row(system, time, **overrides):
        temp = 14 - 12 * math.cos(time.month / 2) + rng.gauss(0, 3)
        base_demand = 150 if time.hour in (8, 17) else 10
        counts = max(0, round(temp + rng.gauss(0, 4))), base_demand + rng.randrange(20)
        columns = {
            "system_id": system,
            "temp": inject_edge_case(temp),
            "atemp": inject_edge_case(temp - rng.uniform(0, 9)),
            "rhum": inject_edge_case(float(rng.randrange(20, 100))),
            "wspd": inject_edge_case(rng.uniform(0, 40)),
            "weather_quality_flag": rng.choice([0, 0, 0, 1, 2, 3, 7]),
            "holiday": int(time.day == 4),
        }
        return make_hourly_row(time, *counts, **{**columns, **overrides})

    times = [
        parse_ts("2016-01-01") + timedelta(hours=rng.randrange(10_000))
        for _ in range(700)
    ]
    times += [
        parse_ts("2016-03-13 02:00"),
        parse_ts("2016-11-06 01:00"),
        parse_ts("2016-12-31 23:00"),
    ]
    times = list(dict.fromkeys(times))
    rows = [make_row(1, time) for time in times]
    rows += [
        make_row(1, t, run_generated_at="2017-03-12T02:30:00+00:00") for t in times[:60]
    ]
    rows += [
        make_row(1, t, run_generated_at="2017-03-20T00:00:00+00:00")
        for t in times[50:70]
    ]
    rows += [make_row(3, time, wspd=0.0, atemp=None) for time in times[:200]]
    rows += [make_hourly_row(time, 0, 0, system_id=4, temp=0.1) for time in times[:9]]
    rows += [make_row(5, times[0], temp=NAN, rhum=None)]
    invalid_labels = {"season": "Winter", "time_of_day": "dusk, late", "day_of_week": 9}
    rows += [make_row(50, time, **invalid_labels) for time in times[:2]]
    return rows


def _make_requests(rng: random.Random) -> list[dict]:
    rows = []
    for request_id in range(120):
        time = parse_ts("2018-01-01") + timedelta(hours=rng.randrange(8760))
        row = make_hourly_row(
            time, temp=rng.uniform(-5, 35), atemp=rng.choice([3.5, NAN])
        )
        row["season"] = rng.choice([row["season"]] * 4 + ["autumn", "summer ", ""])
        row["workingday"] = rng.choice([0, 1, 1, -1])
        row = {
            name: None if rng.random() < 0.15 else value for name, value in row.items()
        }
        rows.append({**row, "request_id": request_id, "requested_at": time})
    return rows
