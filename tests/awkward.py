"""Small input tables covering known edge cases.

All data is synthetic, and the reports and CSV lines are deliberately malformed.
"""

from __future__ import annotations

import hashlib
import itertools
import random
from datetime import date, datetime, timedelta

from obsflow.schemas import MARINE, STATIONS, SURFACE
from tests.builders import (
    NOON,
    make_response,
    make_csv_line,
    make_date_range,
    make_surface_obs,
    make_marine_report,
    make_fetch_run,
    make_marine_obs,
    make_station,
    make_station_report,
    make_surface_report,
)

VALID_NUMBERS = [
    "1",
    "-1.5",
    "+.5",
    "5.",
    "1e3",
    "1E-400",
    "-99",
    "999",
    '"2.5"',
    '""',
    "007",
]
INVALID_NUMBERS = [
    "1e400",
    "9" * 400,
    "NaN",
    "inf",
    "0x1p3",
    "1d",
    " 1",
    "1 ",
    ".",
    "1e",
    "--1",
    "１",
    '"1,5"',
    "1\r",
]
IDS = [
    "9223372036854775807",
    "9223372036854775808",
    "-5",
    "+5",
    "0005",
    "1.0",
    "1e3",
    "5L",
    " 5",
]
DAYS = [
    "20240229",
    "20230229",
    "00000101",
    "15821010",
    "99991231",
    "2024011",
    "202401011400",
    "2024-1-1",
]
DAYS += ["20240230", "20240430", "20240431", "20241231", "20241301"]
MINUTES = [
    "202402292359",
    "202401012400",
    "202401011360",
    "202302291400",
    "20240101",
    "2024010114000",
]
NAMES = [
    '"a,b"',
    '"say ""hi"""',
    '""""',
    'mid"quote',
    '"closed"tail',
    '"open',
    '"open"",',
    " padded ",
    "\\",
    "#",
]
NAMES += ["\0", " ", "a\uffffb", '"a\\""b"', '" ,"" "', '"a\r,b"']


def build_edge_case_tables() -> dict[str, list[dict]]:
    files = _snapshot_files()
    return {
        "surface_obs": _surface_obs(random.Random(1)),
        "marine_obs": _marine_obs(random.Random(2)),
        "surface_stations": _surface_stations(),
        "buoy_stations": _buoy_stations(),
        "fetch_runs": _fetch_runs(),
        "api_responses": _api_responses(),
        "snapshot_files": files,
        "store_objects": _store_objects(files),
        "stage_lines": _stage_lines(),
    }


def _surface_stations() -> list[dict]:
    return [
        make_station(1, 35.0, 127.0, stn_ko="가", fct_id="B"),
        make_station(1, 35.0, 127.0, stn_ko="가", fct_id="B"),
        make_station(2, 35.07, 127.02, stn_ko="😀", fct_id="a"),
        make_station(2, 35.05, 127.03, stn_ko="\uffee", fct_id="Z"),
        make_station(3, 35.0, 127.0),
        make_station(4, 35.13, 127.05, stn_ko="", fct_id="unknown"),
        make_station(5, None, 127.0, stn_ko="나 "),
        make_station(5, -99.0, -99.0),
        make_station(6, 10.0, 179.99, fct_id=""),
        make_station(7, 10.01, -179.98),
        make_station(20, 90.0, 0.0),
        make_station(21, 89.95, 123.0),
        make_station(-3, -35.0, -53.0),
        make_station(None, 35.0, 127.0, stn_ko="no id"),
    ]


def _buoy_stations() -> list[dict]:
    return [
        make_station(1, 35.1, 127.1),
        make_station(1, 35.1, 127.1, stn_ko="부이"),
        make_station(1, 35.1, 127.1, stn_ko="부이"),
        make_station(1, 36.0, 127.0, stn_ko="far"),
        make_station(2, None, None, stn_ko="부이"),
        make_station(3, -10.0, 0.01, stn_ko="----"),
        make_station(None, 35.0, 127.0),
    ]


def _surface_obs(rng: random.Random) -> list[dict]:
    def sample_measures() -> dict:
        edge_values = [None, -99.0, 999.0, -20.0, -20.1, 60.0, 60.1, -60.0]

        def sample_value(*typical_values: float) -> float | None:
            return (
                rng.choice(edge_values)
                if rng.random() < 0.08
                else rng.choice(typical_values)
            )

        return {
            "ta_avg": sample_value(
                18.0, *(round(rng.gauss(12, 4), 1) for _ in range(5))
            ),
            "ta_max": sample_value(32.9, 33.0, round(rng.uniform(25, 40), 1)),
            "ta_min": sample_value(-12.0, -13.5, 0.0, 25.0),
            "hm_avg": sample_value(0.0, 55.5, 100.0, 100.1),
            "hm_min": sample_value(20.0, 55.5),
            "rn_d99": rng.choice([0.0] * 16 + [0.1, 0.2, 0.9, 1.0, 80.0, -99.0, None]),
            "rn_day": sample_value(3.0),
            "ws_max_tm": rng.choice(["0005", "-99", None]),
        }

    winter_days = make_date_range(date(2023, 12, 1), 100)
    days_by_station = {stn: winter_days for stn in range(1, 9)}
    days_by_station[1] = (
        make_date_range(date(1969, 12, 20), 20)
        + make_date_range(date(2020, 12, 1), 70)
        + winter_days
    )
    days_by_station[9] = [date(2022, 3, 1), date(2024, 2, 29)]
    rows = []
    for stn, days in days_by_station.items():
        for day in days:
            if stn != 9 and rng.random() < 0.04:
                continue
            for delay in rng.sample([0, 1, 2, 40, 400], rng.choice([1, 1, 1, 2, 3])):
                fetched_at = datetime(day.year, day.month, day.day, 23, 59) + timedelta(
                    days=delay
                )
                rows += [
                    make_surface_obs(stn, day, fetched_at, **sample_measures())
                ] * rng.choice([1, 1, 2])
    # One station warms by exactly 0.1 degrees per day, so its daily change is constant up to floating-point error.
    rows += [
        make_surface_obs(20, day, ta_avg=round(i / 10, 1))
        for i, day in enumerate(winter_days)
    ]
    rows += [make_surface_obs(21, day, **sample_measures()) for day in winter_days]
    valid_temps = {"ta_avg": 1.0, "ta_max": 2.0, "ta_min": 0.0}
    rows += [
        make_surface_obs(None, winter_days[0], **valid_temps),
        make_surface_obs(1, None, **valid_temps),
        make_surface_obs(30, None),
        make_surface_obs(None, None),
    ]
    rng.shuffle(rows)
    return rows


def _marine_obs(rng: random.Random) -> list[dict]:
    gaps = [
        timedelta(minutes=minutes)
        for minutes in (1, 1, 7, 30, 60, 60, 60, 180, 181, 360, 361, 2880, 2881)
    ]
    initial_states = {
        1: (datetime(2024, 3, 1), 35.1, 127.1),
        2: (datetime(2023, 12, 20, 13), 35.01, 127.01),
        3: (datetime(2024, 1, 1, 0, 0, 30, 250), 10.0, -179.995),
        4: (datetime(1969, 12, 25), -0.2, -0.2),
    }
    rows = []
    for stn_id, (event_time, lat, lon) in initial_states.items():
        stable_measures = {"tw_c": 10.0, "ta_c": 0.0, "pa_hpa": 999.0}
        name = "부이"
        for _ in range(250):
            event_time += rng.choice(gaps)
            if rng.random() < 0.2 and stn_id != 3:
                event_time = event_time.replace(minute=0) + timedelta(hours=1)
            if rng.random() < 0.1:
                stable_measures[rng.choice(list(stable_measures))] += 0.5
            if rng.random() < 0.02:
                name = rng.choice(["부이", "새 부이"])
            if stn_id in (2, 4) and rng.random() < 0.5:
                lat = round(lat + rng.uniform(-0.02, 0.03), 4)
                lon = round(lon + rng.uniform(-0.02, 0.03), 4)
            for delay in rng.sample([0, 5, 1440, 1441, 50_000], rng.choice([1, 1, 2])):
                values = {
                    **stable_measures,
                    "lat_deg": lat,
                    "lon_deg": lon,
                    "wh_m": rng.choice([0.0, 2.9, 3.0, 3.0, 4.5, 30.0, 30.1]),
                    "wd_deg": rng.choice(
                        [0.0, 11.24, 11.25, 180.0, 348.74, 348.75, 360.0, 361.0]
                    ),
                    "ws_m_s": rng.choice([0.0, 0.49, 0.5, 5.0, 10.0, 100.0]),
                    "ws_gst": rng.choice([0.0, 12.5, 100.1]),
                    "hm_percent": rng.choice([50.0, 101.0]),
                }
                values |= {
                    key: rng.choice([None, -99.0, 999.0])
                    for key in values
                    if rng.random() < 0.05
                }
                stn_ko = None if rng.random() < 0.03 else name
                reading = make_marine_obs(
                    stn_id,
                    event_time,
                    event_time + timedelta(minutes=delay),
                    stn_ko=stn_ko,
                    **values,
                )
                rows += [reading] * rng.choice([1, 1, 2])
    # Half-hourly readings spanning both DST transitions (skipped and repeated hours) in the test session's time zone.
    for dst_day, step in itertools.product(
        [datetime(2024, 3, 10), datetime(2024, 11, 3)], range(30)
    ):
        event_time = dst_day + timedelta(minutes=30 * step + 10)
        rows.append(
            make_marine_obs(
                5,
                event_time,
                pa_hpa=1000.0 + step,
                wh_m=3.0,
                tw_c=-0.0 if step % 2 else 0.0,
            )
        )
    rows += [
        make_marine_obs(6, NOON + timedelta(hours=1, seconds=seconds))
        for seconds in (0, 1, 3601)
    ]
    rows += [
        make_marine_obs(None, NOON),
        make_marine_obs(7, None, NOON),
        make_marine_obs(None, None, NOON),
    ]
    rng.shuffle(rows)
    return rows


def _fetch_runs() -> list[dict]:
    invalid_ranges = [
        ("surface", "20240302", "20240301"),
        ("surface", "2024-03-01", "20240302"),
        ("surface", "20240301", "2024-03-02"),
        ("surface", "2024-3-1", "2024-3-2"),
        ("surface", "20230229", "20230301"),
        ("surface", "00000101", "00000102"),
        ("surface", "20240301\n", "20240302"),
        ("surface", "202403011400", "202403021400"),
        ("surface", None, "20240301"),
        ("marine", "202403011400", None),
        ("marine", "", ""),
        ("marine", "20240301", "20240302"),
        ("marine", "202403012460", "202403031400"),
        ("marine", "202403011400", "202403011359"),
    ]
    return [
        make_fetch_run(1, "surface", "2024-02-27", "2024-03-03", stn_list="1:2"),
        make_fetch_run(2, "surface", "20231231", "20240101", stn_list="0"),
        make_fetch_run(
            3, "marine", "2024-03-09-02-30", "2024-03-13-02-29", stn_list=""
        ),
        make_fetch_run(4, "marine", "202403100230", "202403110230"),
        make_fetch_run(-5, "surface", "20240227", "20240227"),
        make_fetch_run(6, "stations", "", network="SFC"),
        make_fetch_run(7, "stations", "2024-01-01", stn_list="0"),
        make_fetch_run(8, "stations", network="SFC", stn_list="1"),
        make_fetch_run(9, "radar", "20240101", "20240102"),
        *(
            make_fetch_run(20 + i, *run_args)
            for i, run_args in enumerate(invalid_ranges)
        ),
    ]


def _api_responses() -> list[dict]:
    surface_body = make_surface_report(
        "20240227,1,1.5,2.5,-20,=",
        "20240227,1,1.5,2.5,-20,=",
        ",2,1,1,1",
        '20240227,9, 3,"4,',
    )
    marine_body = make_marine_report(
        "B, 202403090230, 1, 부이, =",
        "\t",
        'B, 202403082359, 2, "새 부이, =',
        "B, x, 3, c, =",
    )
    descriptions = [
        "1. TP : type (M: moored) ",
        "1. TP : type (M: moored)",
        "2.X : tight",
        "3. A B : two words",
        "04. Y:",
    ]
    station_lines = [
        "1 127.0 35.0 가 Ga 7 F1",
        "2 127.1 35.1 나 Na Town 7 F2",
        "2 128.0 36.0 ---- ---- 7 F2",
    ]
    same_fetch_time = {"fetched_at": NOON}
    responses = [
        (1, "surface", "20240227", surface_body, same_fetch_time),
        (
            1,
            "surface",
            "20240227",
            make_surface_report("20240227,1,9,9,9"),
            same_fetch_time,
        ),
        (
            1,
            "surface",
            "20240228",
            make_surface_report("20240228,2,1,2,0").replace("\n", "\r\n"),
            {},
        ),
        (
            1,
            "surface",
            "20240229",
            make_surface_report("", "20240229", names=["TM"]).rstrip(),
            {},
        ),
        (1, "surface", "20240301", surface_body, {"status": 504}),
        (1, "surface", "20240301", make_surface_report("20240301,1,1"), {}),
        (
            1,
            "surface",
            "20240301",
            make_surface_report("x,1,20240301,y", names=["NEW", "STN", "TM", "tm"]),
            {},
        ),
        (1, "surface", "20240301", None, {"status": None}),
        (
            1,
            "surface",
            "20240302",
            make_surface_report("1,2,3", names=["TM", "STN", "TM"]),
            {},
        ),
        (
            1,
            "surface",
            "20240302",
            surface_body.replace("#  2. STN : about stn", "# lonely"),
            {},
        ),
        (1, "surface", "20240303", surface_body, {"status": 399}),
        (1, "surface", "20240303", surface_body + "\n", {}),
        (
            2,
            "surface",
            "20231231",
            make_surface_report("20231231,1,0.5,1,0", "20231231,1,***,1,0"),
            {},
        ),
        (2, "surface", "20240101", make_surface_report(), {}),
        (-5, "surface", "20240227", make_surface_report("20240227,3,5,6,4\r,x"), {}),
        (99, "surface", "../_odd slot", surface_body, {}),
        (99, "surface", "", surface_body, {}),
        (99, "surface", None, "<html>closed for upkeep</html>", {}),
        (99, "marine", None, marine_body, {}),
        (3, "marine", "202403090230", marine_body, {}),
        (3, "marine", "202403100230", make_marine_report(described=descriptions), {}),
        (
            3,
            "marine",
            "202403110230",
            make_marine_report("B, 202403110230,1, fused, ="),
            {},
        ),
        (
            3,
            "marine",
            "202403110230",
            make_marine_report("B 7 202403110230 =", names=["TA_C", "TM_KST"]),
            {},
        ),
        (
            4,
            "marine",
            "202403110230",
            make_marine_report(described=["1. TP : platform"]),
            {},
        ),
        (
            99,
            "marine",
            "0",
            make_marine_report(*(f"B, {timestamp}, 1, x, =" for timestamp in MINUTES)),
            {},
        ),
        (99, "marine", "1", make_marine_report(", ,"), {}),
        (99, "marine", "2", make_marine_report(names=["TM_KST", "TM_KST"]), {}),
        (99, "marine", "3", "# TM\n# KST", {}),
        (99, "marine", "4", "", {}),
        (99, "marine", "5", "## # TM STN EXTRA\n#\tKST ID\n B  a\tb\u3000c  = \n#", {}),
        (6, "stations", None, make_station_report(*station_lines), {"network": "SFC"}),
        (
            7,
            "stations",
            None,
            make_station_report(*reversed(station_lines), station_lines[0], " "),
            {"network": "SFC"},
        ),
        (
            8,
            "stations",
            None,
            make_station_report(station_lines[0]),
            {"network": "SFC"},
        ),
        (
            6,
            "stations",
            None,
            make_station_report(),
            {"network": "SFC", "fetched_at": NOON + timedelta(days=30)},
        ),
        (
            6,
            "stations",
            None,
            make_station_report(*station_lines[1:]),
            {"network": "SFC", "fetched_at": NOON + timedelta(days=60)},
        ),
        (
            6,
            "stations",
            None,
            make_station_report(*station_lines[:2]),
            {"network": "SFC", "fetched_at": NOON + timedelta(days=60)},
        ),
        (
            6,
            "stations",
            None,
            make_station_report("3 short"),
            {"network": "SFC", "fetched_at": NOON + timedelta(days=90)},
        ),
        (
            7,
            "stations",
            "1",
            "  # note\n" + make_station_report(*station_lines),
            {"network": "../BUOY"},
        ),
        (
            7,
            "stations",
            "2",
            make_station_report("4 127 35 #4 x 7 F"),
            {"network": "UV"},
        ),
        (7, "stations", "3", make_station_report(station_lines[0]), {}),
        (9, "radar", "20240101", None, {"status": 500}),
    ]
    return [
        make_response(response_id, *args, **overrides)
        for response_id, (*args, overrides) in enumerate(responses, start=1)
    ]


def _snapshot_files() -> list[dict]:
    marine_header = "TM_KST,STN_ID,STN_KO,WS_m/s\n"
    text_by_path = {
        "a/surface/1.csv": "\ufeffTM,STN,TA_AVG\r\n"
        + "".join(f"20240101,1,{n}\r\n" for n in VALID_NUMBERS + INVALID_NUMBERS),
        "a/surface/2.csv": '\n\nSTN,"TM",TM,tm,a.b`c,\n\n1,20230101,x,y,z,w,surplus\n1\n \n,\n1\n',
        "a/surface/3.csv": "TM,WS_MAX_TM\n" + "\n".join(f"{day},0005" for day in DAYS),
        "a/surface/empty.csv": "",
        "a/surface/mark only.csv": "\ufeff",
        "b/surface/header.csv": "ONLY_HERE,TM",
        "b/surface/upper.CSV": "TM\n20240101\n",
        "b/surface/1.csv.bak": "TM\n20240101\n",
        "b/surface/old/1.csv": "TM\n20240101\n",
        "b/Surface/1.csv": "TM\n20240101\n",
        "surface/1.csv": "TM\n20240101\n",
        "a/marine/names.csv": marine_header
        + "".join(f"202401011400,1,{name},2\n" for name in NAMES),
        "수집 1+1/marine/100% [x].csv": marine_header
        + "".join(f"20240101,{stn},부이\n" for stn in IDS),
        "b/marine/stamps.csv": "STN_ID,TM_KST\n1,2024\n2,\n3,202402301400\n4,20240101 14:00\n",
        "_c=1/marine/.14:00 %5F.csv": marine_header + "202401011400,8\n",
        "b/marine/short.csv": ",".join(MARINE.headers)
        + '\n202401011400,1,x,"1,5"'
        + ",1" * 8,
        "b/notes.txt.gz": "not compressed",
        "b/_hidden": "x",
    }
    return [
        {
            "file_path": path,
            "file_text": text,
            "modified_at": NOON - timedelta(days=i * 7 % 5),
        }
        for i, (path, text) in enumerate(text_by_path.items())
    ]


def _store_objects(files: list[dict]) -> list[dict]:
    objects = [
        ("raw/orphan.csv", 1, None),
        ("backup/a/surface/1.csv", 1, None),
        ("RAW/b/_hidden", 1, None),
    ]
    for i, file in enumerate(files[:12]):
        content = file["file_text"].encode()
        digest = hashlib.md5(content).hexdigest()
        etag = [digest, digest.upper(), None, f"{digest}-2", "0" * 32, f"{digest}\n"][
            i % 6
        ]
        objects.append((f"raw/{file['file_path']}", len(content) + (i > 8), etag))
    return [
        {"object_key": key, "size_bytes": size, "etag": etag, "last_modified": NOON}
        for key, size, etag in objects
    ]


def _stage_lines() -> list[dict]:
    valid_line = make_csv_line(
        SURFACE,
        tm="20240101",
        stn="1",
        ta_avg="1",
        ta_max="2",
        ta_min="0",
        ws_max_tm="0005",
    )
    files = {
        # The first line is always treated as the header, regardless of its content.
        (1, SURFACE.staged_name): [
            valid_line,
            valid_line,
            valid_line,
            "",
            " ",
            f"{valid_line},",
            valid_line[:-1],
            f"\ufeff{valid_line}",
            ",".join(SURFACE.headers),
            make_csv_line(SURFACE, ta_avg="1", ta_max="2", ta_min="0"),
            *(
                make_csv_line(SURFACE, tm=day, te_50="x" * (day == "2024011"))
                for day in DAYS
            ),
        ],
        (2, SURFACE.staged_name): ["", valid_line],
        (1, MARINE.staged_name): [
            "header",
            *(
                make_csv_line(MARINE, tm_kst="20240101", ta_c=number)
                for number in VALID_NUMBERS
            ),
            *(make_csv_line(MARINE, hm_percent=text) for text in INVALID_NUMBERS),
            *(make_csv_line(MARINE, stn_id=stn) for stn in IDS),
        ],
        (1, STATIONS.staged_name): [
            "header",
            *(make_csv_line(STATIONS, stn_id="1", stn_ko=name) for name in NAMES),
            *(
                make_csv_line(STATIONS, stn_id="2", law_id=name)
                for name in [*NAMES, "a\rb\r"]
            ),
        ],
        (1, "stn_BUOY_info.csv"): ["header", "never loaded"],
    }
    return [
        {
            "batch_id": batch_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for (batch_id, file_name), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
