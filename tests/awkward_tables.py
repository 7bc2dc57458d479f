"""A small dataset of edge cases. All data, including the corrupted text, is synthetic.

The timestamps cover 2024-03-10 02:00 to 03:00, the daylight saving gap in the test session's time zone.
"""

import json
import random
from datetime import date, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from gridtide.schema import DAILY_FILE_HEADER
from tests.builders import (
    VALID_LINE,
    arrow_table,
    at,
    daily_file_name,
    geojson_feature,
    geojson,
    square,
)

NAN, INFINITY = float("nan"), float("inf")
HISTORY_HOURS = 220
PATCH_CELL_IDS = range(1, 13)
CLUSTER_CELL_IDS = range(100, 122)
HUGE_ID = 2**40
_INVALID_HOURLY_FIELD_VALUES = (
    (1, -7, None),
    (at(0), at(146.5), None),
    (1.0, -1.0, NAN, INFINITY, None),
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "2024-03-10 02:30:00",
    "2024-02-29 23:59:59",
    "2023-02-29 10:00:00",
    "2024-03-12 24:00:00",
    "2024-03-12 10:00:60",
    "0000-01-01 00:00:00",
    "2024-03-12 10:00:00\n",
    " 2024-03-12 10:00:00",
    "2024-03-12T10:00:00",
    "2024-3-12 10:00:00",
    "2024-03-12 10:00:00.0",
    "2024-03-12",
    "２０２４-03-12 10:00:00",
)


def _history(rng: random.Random):
    def generate_noisy_series(baseline: int, gap_rate: float = 0.05) -> dict:
        return {
            hour: baseline + rng.randrange(baseline * 8) / 16
            for hour in range(HISTORY_HOURS)
            if rng.random() > gap_rate
        }

    totals_by_cell = {
        cell: generate_noisy_series(20 * cell) for cell in PATCH_CELL_IDS
    } | {cell: generate_noisy_series(30, gap_rate=0.5) for cell in CLUSTER_CELL_IDS}
    for offset, cell in enumerate(PATCH_CELL_IDS):
        totals_by_cell[cell] |= {140 + offset: 9000.0, 141 + offset: 9000.0}
    for cell in (1, 2, 4, 12, *CLUSTER_CELL_IDS[:6]):
        totals_by_cell[cell] |= {
            30: 7000.0,
            54: 7000.0,
            HISTORY_HOURS - 2: 8000.0,
            HISTORY_HOURS - 1: 8000.0,
        }
    totals_by_cell |= {
        20: dict.fromkeys(range(HISTORY_HOURS), 400.0),
        21: dict.fromkeys(range(HISTORY_HOURS), 400.0),
        22: dict.fromkeys(range(HISTORY_HOURS), 0.0),
        23: {HISTORY_HOURS - 1: 90000.0},
        24: {3: 10.0, 200: 50000.0},
        25: generate_noisy_series(300) | dict.fromkeys(range(180, HISTORY_HOURS), 0.0),
        26: generate_noisy_series(200)
        | {20.5: 9000.0, 21.5: 9000.0, 21: 9000.0, 146.5: 1.0, 170.25: 3.0, 195.5: 5.0},
        -7: generate_noisy_series(100) | {2: 2.0**44},
        HUGE_ID: {hour: 2.0**20 + hour % 3 for hour in range(0, HISTORY_HOURS - 30)},
    }
    for cell, totals in totals_by_cell.items():
        for hour, total in totals.items():
            internet = total * rng.choice((0, 0.25, 0.5, 0.75, 1))
            yield cell, at(hour), *[(total - internet) / 4] * 4, internet


def _cells():
    polygons = [
        (cell, "abc" if cell < 7 else "def", square((cell - 1) % 4, (cell - 1) // 4))
        for cell in PATCH_CELL_IDS
    ]
    # Two placeholder polygons shared by many cells; they touch each other and a corner of the PATCH_CELL_IDS grid.
    polygons += [(cell, "ghi", square(4 + cell % 2, 3)) for cell in CLUSTER_CELL_IDS]
    polygons += [
        (None, "abc", square(9, 9)),
        (20, "abc", None),
        (20, "def", square(7, 7)),
        (21, "abc", []),
    ]
    polygons += [
        (22, "abc", [[], square(0, 0)[0]]),
        (1, "def", square(30, 30)),
        (HUGE_ID, "idle", square(-1, -0.0)),
    ]
    return [
        (cell, area, index, polygon)
        for index, (cell, area, polygon) in enumerate(polygons)
    ]


def _records(rng: random.Random):
    def sample_measure():
        return rng.choice(
            (None, None, NAN, 0.0, -0.0, *(rng.randrange(400) / 16 for _ in range(8)))
        )

    rows = []
    for _ in range(900):
        hour = rng.randrange(HISTORY_HOURS - 10, HISTORY_HOURS + 30)
        ts = (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else str(at(hour + (rng.random() < 0.05) / 2))
        )
        cell = rng.choice(
            (1, 1, 1, 2, 3, 20, 21, 22, 50, -3, HUGE_ID, HUGE_ID + 1, None)
        )
        measures = [sample_measure() for _ in range(5)]
        if hour % 3 == 0 and rng.random() < 0.1:
            measures[rng.randrange(5)] = -0.5
        rows.append(
            (
                ts,
                cell,
                rng.choice((214, 0, 300, None)),
                *measures,
                daily_file_name(12 + hour % 3),
            )
        )
    null_measure_rows = [
        (str(at(hour)), 2, 214, None, None, None, None, None, "all null, 1.csv")
        for hour in range(240, 264)
    ]
    return (
        rows
        + rows[:40]
        + null_measure_rows
        + [(None, None, None, -1.0, None, None, None, None, "no keys.csv")]
    )


def _landing_lines():
    def replace_field(index: int, value: str) -> str:
        fields = VALID_LINE.split(",")
        return ",".join([*fields[:index], value, *fields[index + 1 :]])

    file_bodies = [
        [replace_field(0, ts)]
        for ts in EDGE_CASE_TIMESTAMPS
        if ts is not None and "\n" not in ts
    ]
    file_bodies += [
        [replace_field(1, cell)]
        for cell in ("", "c17", "+5", "-5", "1.0", " 1", "9" * 19, "0" * 30 + "7")
    ]
    file_bodies += [[replace_field(2, country)] for country in ("", "x", "3000000000")]
    numbers = (
        "",
        "NaN",
        "Infinity",
        "1.5d",
        "0x10",
        " 1",
        "1e",
        ".",
        "+.5",
        "5.",
        "1E+2",
        "-0",
        "-0.5",
        '"1"',
        "١",
    )
    file_bodies += [
        [replace_field(3 + index % 5, number)] * 2
        for index, number in enumerate(numbers)
    ]
    file_bodies += [
        [],
        [None, ""],
        [VALID_LINE + ","],
        [VALID_LINE[:21]],
        [" "],
        [DAILY_FILE_HEADER],
        ["," * 3000],
    ]
    file_bodies += [
        [replace_field(3, "-1"), replace_field(4, "x"), replace_field(4, "y")],
        [replace_field(3, "x"), replace_field(0, "x"), VALID_LINE],
    ]
    deliveries = [
        (
            daily_file_name(1 + index % 20, "abcd"[index // 20]),
            0,
            [DAILY_FILE_HEADER, *lines],
        )
        for index, lines in enumerate(file_bodies)
    ]
    valid_lines = [DAILY_FILE_HEADER, VALID_LINE]
    deliveries += [
        (daily_file_name(1, "again"), hour, lines)
        for hour, lines in enumerate(([None], valid_lines, valid_lines, ["x"]))
    ]
    deliveries += [
        (daily_file_name(2, "blank"), 146.5, ["", None, *valid_lines, ""]),
        (daily_file_name(3, "late"), 0, valid_lines[::-1]),
    ]
    deliveries += [
        (name, 0, valid_lines)
        for name in (
            daily_file_name(1),
            daily_file_name(12),
            daily_file_name(9) + "\n",
            "notes.txt",
        )
    ]
    deliveries += [
        ("sms-call-internet-x (copy).csv", 0, valid_lines),
        (daily_file_name(9).upper(), 0, valid_lines),
    ]
    return [
        (name, at(hour), 2 * n + 1, line)
        for name, hour, lines in deliveries
        for n, line in enumerate(lines)
    ]


def _uploads():
    polygon = square(5, 5)
    valid_body = geojson(geojson_feature(2, square(50, 50)))
    bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"features": {}}',
        geojson(),
        valid_body[:-1],
        valid_body[:-2],
        valid_body + " x",
        valid_body * 2,
    ]
    bodies += [
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        valid_body.replace("cellId", "cellid"),
        valid_body.replace("fea", "Fea"),
    ]
    bodies += [
        geojson(
            *(
                geojson_feature(cell, polygon)
                for cell in ("3", 3.5, True, None, [3], 2**70, -4, HUGE_ID)
            ),
            indent=2,
        )
    ]
    coordinate_cases = (
        None,
        [],
        [[]],
        [1, 2],
        [[1, 2]],
        [polygon],
        [[[1]]],
        [[[1, None]]],
        [[["1", "2"]]],
        [[[1, 2], None]],
        "x",
    )
    bodies += [
        geojson(
            *(geojson_feature(5, coordinates) for coordinates in coordinate_cases),
            geojson_feature(6, [*polygon, [[0, 0]], "bad hole"]),
        )
    ]
    bodies += [
        geojson(
            None,
            7,
            [],
            {},
            {"properties": 1, "geometry": []},
            geojson_feature(7, polygon),
            geojson_feature(7, square(6, 6)),
        )
    ]
    bodies += [
        geojson(geojson_feature(7, square(8, 8)), geojson_feature(900, [[[1e-3, -2]]])),
        f" \n{valid_body}\n",
    ]
    bodies += [
        valid_body + ',"x":1',
        valid_body + ',{"seal":true}]',
        geojson(json.dumps(geojson_feature(2, polygon))),
    ]
    bodies += [
        geojson(
            geojson_feature(2, [json.dumps(polygon[0])]),
            {**geojson_feature(8, polygon), "note": 'a "quote" \\'},
        )
    ]
    return [
        (index, "abc", at(-(index // 2)), body) for index, body in enumerate(bodies)
    ]


def _runs_and_log(rng: random.Random):
    states = ("success",) * 12 + ("skipped", "failed", "SUCCESS", None)
    as_of_values = (
        "2024-03-10T02:00:00",
        "2024-03-10T02:00:00Z",
        "2024-03-10 02:00:00",
        "2024-02-30T00:00:00",
        None,
    )
    runs = [
        (
            run_id,
            rng.choice(("def", "old")),
            at(run_id // 2),
            *rng.choices(states, k=4),
            5,
            rng.choice((9, 9, 0, None)),
        )
        + (rng.choice(as_of_values),)
        for run_id in range(60)
    ]
    for run_id, area, as_of in (
        (60, "abc", as_of_values[1]),
        (61, "ghi", "2024-03-09T01:00:00"),
        (62, "x", as_of_values[2]),
    ):
        runs.append((run_id, area, at(150.005), *["success"] * 4, 5, 9, as_of))
    statuses = ("VALID", "VALID", "REJECTED", "DUPLICATE")
    log = [
        (
            daily_file_name(rng.randrange(1, 4)),
            rng.choice(statuses),
            rng.randrange(3),
            "",
            at(rng.randrange(3)),
        )
        + (rng.choice((None, 999, *range(50))),)
        for _ in range(200)
    ]
    return runs, log + log[:10] + [
        (daily_file_name(5), "VALID", 7, "", at(0), run_id) for run_id in (60, 61, 62)
    ]


def _events(rng: random.Random):
    epsilon = timedelta(microseconds=1)
    max_lateness = timedelta(hours=2)
    delays = (
        timedelta(0),
        max_lateness,
        max_lateness,
        max_lateness + epsilon,
        -epsilon,
        timedelta(days=-3),
        timedelta(minutes=70),
        epsilon,
    )
    kinds = ("sms_in", "sms_out", "call_in", "call_out", "internet") * 4 + (
        "internet ",
        "internet_activity",
        None,
    )
    events = []
    for event_id in range(1200):
        occurred_at = at(140 + rng.randrange(14 * 4) / 4) - epsilon * rng.randrange(2)
        amount = rng.choice(
            (None, NAN, -1.0, 0.0, *(rng.randrange(800) / 16 for _ in range(12)))
        )
        cell = rng.choice((1, 1, 1, 1, 2, 3, 12, 22, 777, HUGE_ID, None))
        event_ts = occurred_at if rng.random() > 0.02 else None
        received_at = occurred_at + rng.choice(delays)
        events.append(
            (
                event_id,
                event_ts,
                received_at,
                cell,
                rng.choice((214, None)),
                rng.choice(kinds),
                amount,
            )
        )
    return [*events, *events[::9], (-1, at(141), at(141), 5, 214, "internet", INFINITY)]


def _requests(rng: random.Random):
    def sample_feature(scale: float):
        return rng.choice(
            (
                None,
                NAN,
                INFINITY,
                -INFINITY,
                1e300,
                -1e300,
                *(scale * rng.random() for _ in range(40)),
            )
        )

    return [
        (
            request_id,
            rng.choice((1, None)),
            rng.choice((at(146.5), None)),
            sample_feature(600),
            sample_feature(1),
        )
        + (
            rng.choice((None, -1, 0, 12, 20, 24, 24, 25)),
            sample_feature(3),
            sample_feature(90),
            sample_feature(1.3),
        )
        for request_id in range(300)
    ]


def _lookups(rng: random.Random):
    timestamps = (
        None,
        None,
        at(23),
        at(44.5),
        at(146.5),
        at(169),
        at(-5),
        at(HISTORY_HOURS + 10),
    )
    return [
        (lookup_id, rng.choice((1, 1, 1, 20, 26, 999, HUGE_ID)), rng.choice(timestamps))
        + (rng.choice((None, None, date(2024, 3, 10))), rng.choice((None, None, 2, 24)))
        for lookup_id in range(150)
    ]


def build_edge_case_rows() -> dict[str, list]:
    rng = random.Random(7)
    runs, log = _runs_and_log(rng)
    weights = (0.011, 0.44, 0.02, 0.12, 0.003, 0.35)
    history = list(_history(rng))
    invalid_hourly_rows = [
        (cell, ts, value, 1.0, 1.0, 1.0, 1.0)
        for cell, ts, value in product(*_INVALID_HOURLY_FIELD_VALUES)
    ]
    feature_values = (1.0, None, NAN, 0.0, INFINITY)
    return {
        "hourly_history": history,
        "hourly_backfill": [*history[:200], *history[:5], *invalid_hourly_rows],
        "stored_features": [
            (
                cell,
                at(cell / 7),
                feature_values[cell % 5],
                0.5,
                cell % 4 or None,
                1.0,
                1.0,
                feature_values[cell % 3],
                "OK",
            )
            for cell in (*PATCH_CELL_IDS[2:], *range(30, 120, 15))
        ],
        "grid_cells": _cells(),
        "raw_activity": _records(rng),
        "landing_lines": _landing_lines(),
        "grid_uploads": _uploads(),
        "job_runs": runs,
        "ingestion_log": log,
        "live_events": _events(rng),
        "risk_requests": _requests(rng),
        "grid_lookups": _lookups(rng),
        "risk_models": [
            ("9", at(-9), 1.0, *weights),
            ("10", at(-1), -2.0, *weights),
            ("2", at(-1), -4.0, *weights),
        ],
    }


def write_edge_case_tables(folder: Path) -> None:
    for name, rows in build_edge_case_rows().items():
        random.Random(0).shuffle(rows)
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
