"""A small fleet dataset covering the jobs' edge cases: thresholds, midnight, nulls, ties and duplicates.

All data is synthetic, including the deliberately corrupted timestamps and API responses.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from fleetlake import schemas
from tests.samples import (
    NAN,
    make_arrow_table,
    format_timestamp,
    body,
    page,
    position,
    offset_to_coordinates,
)

SCHEMAS = {
    "bronze_positions": schemas.RAW_POSITION,
    "silver_history": schemas.POSITION,
    "api_pages": schemas.API_PAGE,
    "timetable": schemas.TIMETABLE,
    "bus_stops": schemas.BUS_STOP,
    "line_stops": schemas.LINE_STOP,
}

# The last two sort differently by UTF-16 code unit than by code point.
VEHICLES = ["V1", "v1", " V1", "", "shared", "\uff36", "\U0001f68c"]
LINES = ["L1", "L1", "L1", "L2", "l2", "", None]
LINE_NAMES = ["Pra\u00e7a", "Prac\u0327a", "PRA\u00c7A ", 'two\nlines "quoted"', None]
GAPS_S = [
    1,
    20,
    30,
    30,
    30,
    45,
    60,
    60,
    60,
    120,
    299,
    300,
    301,
    600,
    601,
    1800,
    3600,
    3601,
]
SPEEDS = [
    0.0,
    0.0,
    3.0,
    3.1,
    5.0,
    6.55,
    12.3,
    14.9,
    15.0,
    1.005,
    33.3333335,
    60.0,
    61.0,
    100.0,
    -1.0,
    -2.345,
]
HEADINGS = [0.0, 45.0, 89.0, 90.0, 180.0, 359.0, 360.0, 361.0, -1.0, NAN, None]
BOUNDARY_COORDINATES = [
    (-20.05, -44.05),
    (-19.75, -43.85),
    (-19.92, -43.93),
    (-19.9, -43.95),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-03-17T10:00:00",
    "2025-03-17 24:00:00",
    "2025-03-17 10:00:00 ",
]
INVALID_FIELD_OVERRIDES = [
    {"id_veiculo": None},
    {"latitude": None},
    {"longitude": NAN},
    {"latitude": 0.0, "longitude": 0.0},
    {"latitude": -43.95, "longitude": -19.9},
    {"latitude": 19.9},
    {"latitude": -20.06},
    {"latitude": -20.07, "velocidade": 110.0},
    {"longitude": -46.6, "velocidade": None},
    {"velocidade": None},
    {"velocidade": NAN},
    {"velocidade": 100.01},
    {"velocidade": 120.0},
    {"velocidade": 400.0},
    *({"timestamp_posicao": text} for text in INVALID_TIMESTAMPS),
]
STOP_SPACING_M = 280
NUM_STOPS = 12


def _generate_track(rng, vehicle, event_time, num_positions):
    """Yield positions of a bus shuttling along one street, with occasional changes of line, speed and movement."""
    east_m, line, speed, step_m = 0, "L1", 20.0, 140
    for _ in range(num_positions):
        event_time += timedelta(
            seconds=rng.choice(GAPS_S if rng.random() < 0.3 else [30, 60])
        )
        line = rng.choice(LINES) if rng.random() < 0.08 else line
        speed = rng.choice(SPEEDS) if rng.random() < 0.3 else speed
        step_m = rng.choice([0, 140, 140, -140]) if rng.random() < 0.2 else step_m
        east_m = abs(east_m + step_m) % (NUM_STOPS * STOP_SPACING_M)
        coordinates = offset_to_coordinates(
            east_m, rng.choice([0, 0, 0, 90, 400]) if step_m else 0
        )
        if rng.random() < 0.03:
            coordinates = dict(zip(coordinates, rng.choice(BOUNDARY_COORDINATES)))
        lag_s = rng.choice([0, 60, 60, 60, 600, 601, -30, 2 * 86400])
        ingested_at = event_time.replace(
            second=0, minute=event_time.minute // 15 * 15
        ) + timedelta(seconds=lag_s + 0.25)
        fields = {
            "velocidade": speed,
            "direcao": rng.choice(HEADINGS),
            "id_linha": line,
        }
        yield position(
            vehicle,
            event_time,
            ingested_at,
            **coordinates,
            **fields,
            nome_linha=rng.choice(LINE_NAMES),
        )


def _with_duplicates(rng, rows):
    """Add exact duplicates, redeliveries, corrections, and conflicting rows with the same ingestion time."""
    duplicates = []
    for row in rng.choices(rows, k=len(rows) // 4):
        redelivery = {
            "data_ingestao": row["data_ingestao"] + timedelta(hours=rng.choice([1, 30]))
        }
        speed = {"velocidade": rng.choice(SPEEDS)}
        overrides = rng.choice(
            [
                speed,
                {"direcao": NAN},
                {"id_linha": None},
                {"nome_linha": "z"},
                offset_to_coordinates(5000),
            ]
        )
        duplicates.append(
            row
            | rng.choice(
                [
                    {},
                    redelivery,
                    redelivery | overrides,
                    overrides,
                    {"data_ingestao": None},
                ]
            )
        )
    rows = [*rows, *duplicates, *[rows[0]] * 30]
    rng.shuffle(rows)
    return rows


def _generate_fleet_positions(rng, first_evening):
    """Generate tracks on several evenings that cross midnight, plus two tracks with reset device clocks."""
    evenings = [first_evening + timedelta(days=days) for days in (0, 1, 7)]
    rows = [
        row
        for vehicle in VEHICLES
        for evening in evenings
        for row in _generate_track(rng, vehicle, evening, 45)
    ]
    for reset_time in (
        datetime(1969, 12, 31, 23, 55, tzinfo=UTC),
        datetime(2000, 1, 1, 1, tzinfo=UTC),
    ):
        rows += [
            row | {"data_ingestao": first_evening}
            for row in _generate_track(rng, "V1", reset_time, 10)
        ]
    return rows


def _generate_timetable(rng, history):
    calls = []
    for trip_id, row in enumerate(rng.sample(history, 60)):
        vehicle = rng.choice([row["id_veiculo"]] * 4 + [None, "never seen"])
        trip_start = row["timestamp_posicao"] + timedelta(
            seconds=rng.choice([-601, -600, 0, 15, 300, 301])
        )
        line = row["id_linha"] or "L1"
        first_stop = rng.randrange(NUM_STOPS)
        for call_seq in range(0, rng.choice([1, 8, 8]), 2):
            planned_at = (
                trip_start + timedelta(seconds=90 * call_seq)
                if rng.random() < 0.9
                else None
            )
            call = {
                "call_id": len(calls),
                "trip_id": trip_id,
                "call_seq": call_seq,
                "id_linha": line,
            }
            calls.append(
                call
                | {
                    "id_veiculo": vehicle,
                    "stop_id": first_stop + call_seq // 2,
                    "planned_at": planned_at,
                }
            )
    return calls


def _pages(rng, bronze):
    record_overrides = [
        {},
        {},
        {"latitude": "-19.91000", "velocidade": 12},
        {"latitude": "-19,91000"},
        {"velocidade": "n/d", "direcao": ""},
        {"velocidade": 1e-7, "direcao": True},
        {"id_linha": 9101},
        {"Latitude": 1, "extra": {"latitude": 5, "list": [1]}},
    ]
    pages = []
    for page_id in range(40):
        records = [
            {
                name: format_timestamp(value)
                for name, value in row.items()
                if name != "data_ingestao" and value is not NAN
            }
            | rng.choice(record_overrides)
            for row in rng.sample(bronze, rng.choice([0, 5, 5, 5]))
        ]
        valid_body = body(records, total=rng.choice([40, 45, "many"]))
        invalid_bodies = [
            None,
            "",
            "<html>busy</html>",
            valid_body[:-9],
            valid_body + "}",
            '{"success": false}',
            body([1]),
            body([None]),
        ]
        text = rng.choice(
            [
                valid_body,
                json.dumps(json.loads(valid_body), indent=1, ensure_ascii=False),
            ]
            * 8
            + invalid_bodies
        )
        fetched_at = datetime(2025, 3, 31, 23, 58, tzinfo=UTC) + timedelta(
            seconds=rng.choice([0, 0, 119.999999, 120])
        )
        request = {
            "poll_id": rng.randrange(3),
            "page_offset": 5 * rng.randrange(8),
            "page_limit": 5,
        }
        status = rng.choice([200] * 6 + [500, None])
        pages.append(
            page(page_id, text, fetched_at=fetched_at, http_status=status, **request)
        )
    return [*pages, page(40, None, poll_id=3, page_offset=50, http_status=None)]


def generate_edge_case_tables(seed=0):
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    history = _generate_fleet_positions(rng, datetime(2025, 3, 8, 23, tzinfo=UTC))
    new_positions = _generate_fleet_positions(
        rng, datetime(2025, 3, 16, 23, tzinfo=UTC)
    )
    corrections = [
        row | {"velocidade": 7.0, "data_ingestao": new_positions[0]["data_ingestao"]}
        for row in history[::9]
    ]
    bronze = [
        row | rng.choice(INVALID_FIELD_OVERRIDES) if rng.random() < 0.2 else row
        for row in _with_duplicates(rng, new_positions + corrections + history[::13])
    ]
    # One day's batch that overwrites some positions and adds others that appear in no other batch.
    bad_batch_overrides = {
        "data_ingestao": datetime(2025, 3, 20, tzinfo=UTC),
        "velocidade": 50.0,
    }
    bronze += [
        row | bad_batch_overrides for row in new_positions[:30:3] + history[1:40:9]
    ]
    bus_stops = [
        {
            "stop_id": stop_id,
            "stop_name": "Stop",
            **offset_to_coordinates(stop_id * STOP_SPACING_M),
        }
        for stop_id in range(NUM_STOPS)
    ]
    bus_stops += [
        bus_stops[3] | {"stop_id": NUM_STOPS},
        {"stop_id": NUM_STOPS + 1, "latitude": -19.9},
    ]
    stops_by_line = {
        "L1": [*range(NUM_STOPS + 3), 0],
        "L2": [3, NUM_STOPS, 9],
        "l2": [2],
        "no buses": [1, 2],
    }
    return {
        "bronze_positions": bronze,
        "silver_history": _with_duplicates(rng, history),
        "api_pages": _pages(rng, bronze),
        "timetable": _generate_timetable(rng, history),
        "bus_stops": bus_stops,
        "line_stops": [
            {"id_linha": line, "stop_seq": 3 * index, "stop_id": stop_id}
            for line, stop_ids in stops_by_line.items()
            for index, stop_id in enumerate(stop_ids)
        ],
    }


def write_tables(data_dir, tables):
    """Write each input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(data_dir)
