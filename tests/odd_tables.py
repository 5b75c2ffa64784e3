"""Generate a small dataset with many edge cases. All rows, including the malformed JSON, are synthetic.

Values are sampled from short lists so that ties, boundary values, nulls and NaN often occur together.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from obslake.schemas import READING_SCHEMA
from obslake.sources.datasets import SCHEMAS, table_path

# Two days before daylight saving time ends in the test session's time zone.
START = datetime(2025, 10, 31, tzinfo=timezone.utc)
NAN = math.nan

_NAMES = [
    "Alder",
    "ALDER",
    "alder ",
    "Żuraw",
    "Ёлка",
    "Birch's Ferry",
    'Quote"d',
    "",
    None,
    "Zed",
]
_COUNTRIES = ["XA", "XA", "XB", "xa", None]
# Clusters at the date line, a pole and the equator; a chain of points 40 km apart; and invalid coordinates.
_PLACES = [
    *[(10.0, longitude) for longitude in (179.9, -179.9, 180.0, -180.0, 179.7)],
    *[(90.0, 0.0), (90.0, 120.0), (89.8, -60.0), (89.9, 45.0)],
    *[(0.0, 0.1), (0.0, -0.1), (0.1, 0.0), (0.1, 0.0)],
    *[(0.36 * step, 0.0) for step in range(1, 12)],
    *[(None, 5.0), (91.0, 0.0), (NAN, 0.0)],
]
_TIME_STEPS = [
    timedelta(seconds=seconds)
    for seconds in (600, 1800, 3600, 3600, 3600, 7200, 10_800, 21_600, 86_400)
]
_MALFORMED_BODIES = [
    *["", " \n\xa0", '{"id": 3, "main": {"te', "<html>down</html>"],
    *['{"id": 3} trailing', '{"id": 3}]', "{'id': 3}"],
]
_EDGE_CASE_BODIES = [
    *["[]", "null", "7", '"text"', "[1]", '[{"id": 3}, null]'],
    *["{}", '{"a": [[1, 2.5], {"b": [true, null]}], "Id": {}}'],
]


def _generate_stored_readings(rng: random.Random) -> list[dict]:
    rows = []
    for city_id, (latitude, longitude) in enumerate(_PLACES, start=-2):
        time = START - timedelta(days=7 if city_id % 5 == 0 else 0)
        row = dict.fromkeys(READING_SCHEMA.names) | {
            "city_id": city_id,
            "latitude": latitude,
            "longitude": longitude,
        }
        temperatures = [None, 0.0, -0.0, 8.0, 8.01, 16.02, 3.25, 3.25, 4.5, 5.75] + [
            NAN
        ] * (city_id % 9 == 0)
        for index in range({3: 1, 5: 250}.get(city_id, 40)):
            if index == 0 or rng.random() < 0.04:
                row |= {
                    "city_name": rng.choice(_NAMES),
                    "country": rng.choice(_COUNTRIES),
                }
            if rng.random() < 0.55:
                row |= {
                    "temp_celsius": (
                        None
                        if city_id == 4
                        else rng.choice(temperatures * 5 + [-90.0, 60.0])
                    ),
                    "feels_like_celsius": rng.choice([None, 1.5, 2.0, 7.0, NAN]),
                    "humidity_pct": rng.choice([None, 0, 55, 55, 100]),
                    "pressure_hpa": rng.choice([None, 0, 1000, 1013]),
                    "wind_speed_m_s": rng.choice(
                        [None, -1.0, 0.0, 3.5, 1e-7] + [NAN] * (city_id == 6)
                    ),
                }
            if rng.random() < 0.3:
                row["weather_condition"] = rng.choice(
                    [None, "Rain", "Rain", "Snow", "Storm", "rain", "Fair"]
                )
                row["weather_description"] = rng.choice(
                    [None, "", 'say "hi"\r\nagain', "zażółć \N{SUN WITH FACE}"]
                )
            jitter = timedelta(microseconds=rng.choice([0] * 8 + [1, -1, 250_000]))
            processed_at = START + timedelta(days=30, microseconds=rng.choice([0, 120]))
            rows.append(
                row | {"reading_timestamp": time + jitter, "processed_at": processed_at}
            )
            time += rng.choice(
                _TIME_STEPS[:3] if city_id == 5 else _TIME_STEPS[:5] * 3 + _TIME_STEPS
            )
    before_epoch = datetime(1969, 12, 31, 21, 30, 0, 500_000, tzinfo=timezone.utc)
    epoch_overrides = [
        {"city_id": 99, "reading_timestamp": before_epoch + timedelta(hours=hour)}
        for hour in range(6)
    ]
    return rows + [
        row | overrides for row, overrides in zip(rows[50:], epoch_overrides)
    ]


def _payload(rng: random.Random, reference_time: datetime, faults: float) -> dict:
    latitude, longitude = rng.choice(
        _PLACES[:-3] + [(0.0, 0.0), (45.0, 45.0), (0.5, 0.85)]
    )
    hours_late = rng.choice([0, 0, 0, 1, 3, 6, 50, -1])
    payload = {
        "id": rng.choice([0, 0, 0, 1, 2, 5, 7, 70, 71]),
        "name": rng.choice(_NAMES + ["Untracked", "Elsewhere"]),
        "dt": (int(reference_time.timestamp()) // 3600 - hours_late) * 3600,
        "coord": {"lon": longitude, "lat": latitude},
        "sys": rng.choice([None, *({"country": country} for country in _COUNTRIES)]),
        "main": {
            "temp": rng.choice([-90.0, 60.0, 3.25, 8.0, 8.0, None]),
            "feels_like": rng.choice([2.0, 36.0]),
            "pressure": rng.choice([0, 1013]),
            "humidity": rng.choice([0, 55, 100]),
        },
        "wind": {
            "speed": rng.choice([None, -1.0, 0.0, 3.5, 7.25]),
            "deg": rng.choice([None, -1, 0, 22, 23, 180, 337, 338, 360, 361]),
        },
        "weather": rng.choice(
            [None, [], *[[{"main": "Rain", "description": None}, {"main": "Fog"}]] * 6]
        ),
    }
    if rng.random() < faults:
        payload |= rng.choice(
            [
                {"id": None},
                {"dt": None},
                {"dt": payload["dt"] * 1000},
                {
                    "dt": rng.choice(
                        [0, -1, -30_000_000_000, 253_402_300_799, 253_402_300_800]
                    )
                },
                {"main": {"temp": 60.01, "humidity": 101}},
                {"coord": {"lon": 180.5, "lat": -90.5}},
                dict.fromkeys(payload),
            ]
        )
    return payload


def _generate_body(
    rng: random.Random, reference_time: datetime, faults: float = 0.06
) -> str:
    payload = _payload(rng, reference_time, faults)
    random_value = rng.random()
    if random_value < 0.12:
        return rng.choice(_MALFORMED_BODIES + _EDGE_CASE_BODIES)
    if random_value < 0.18:
        payload |= rng.choice(
            [
                {"main": {"temp": "8", "humidity": 65.5, "pressure": 990}},
                {"wind": 5, "extra": 1e30},
            ]
        )
    if 0.15 < random_value < 0.22:
        return json.dumps(
            [
                payload,
                _payload(rng, reference_time, faults),
                payload | {"name": "Third"},
            ],
            indent=2,
        )
    return json.dumps(payload, indent=rng.choice([None, 2]))


def _generate_polling_tables(rng: random.Random) -> dict[str, list[dict]]:
    names = ["Alder", " Alder ", "\tŻuraw Dolny\xa0", "", " \t", "A/B", *["Alder"] * 8]
    states = ["set", None, "set", "set", "placeholder", *["set"] * 9]
    # Run IDs decrease over time, and each pair of runs shares a start time.
    runs = [
        {
            "run_id": 50 - index,
            "started_at": START + timedelta(hours=9 * (index // 2)),
            "key_state": state,
        }
        for index, state in enumerate(states)
    ]
    responses = []
    for index, run in enumerate([*runs, {"run_id": 99, "started_at": START}]):
        for location_id in range(len(names) + 1):
            statuses = [None, 429, 500, 502, 503, 504, 404, 401, 501] + [
                200,
                200,
                304,
            ] * (1 if location_id < 3 else 8)
            for attempt in rng.sample(range(5), 4):
                response = {
                    "responded_at": run["started_at"]
                    + timedelta(microseconds=rng.choice([0, 1_500_001])),
                    "http_status": None if index == 8 else rng.choice(statuses),
                    "elapsed_ms": rng.choice([0, 5, 5, 70_000, rng.randrange(200_000)]),
                    "body": rng.choice(
                        [None]
                        + [
                            _generate_body(
                                rng, run["started_at"], 0.9 if index == 2 else 0.02
                            )
                        ]
                        * 15
                    ),
                }
                responses.append(
                    {
                        "run_id": run["run_id"],
                        "location_id": location_id,
                        "attempt": attempt,
                    }
                    | response
                )
    locations = [
        {"location_id": index, "location_name": name}
        for index, name in enumerate(names)
    ]
    return {
        "extraction_runs": runs,
        "tracked_locations": locations,
        "provider_responses": responses + responses[::7],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_indexed_timestamps(count: int) -> list[tuple[int, datetime]]:
        offsets = [
            timedelta(
                minutes=30 * rng.randrange(150), microseconds=rng.choice([0, 0, 1])
            )
            for _ in range(count)
        ]
        return [(index, START + offset) for index, offset in enumerate(offsets)]

    stored_readings = _generate_stored_readings(rng)
    observations = []
    for index, time in sample_indexed_timestamps(700):
        payload = _payload(rng, time, faults=0.1)
        if index % 50 == 0:
            payload |= {"main": {"temp": NAN}, "wind": {"speed": NAN, "deg": 5}}
        # Shared names transitively link IDs 0, 1 and 2, and also link 70 with 71.
        name = (
            f"{rng.choice(['Ёлка', 'ёЛКА'])} {(payload['id'] or 0) + rng.randrange(2)}"
        )
        observations.append(
            {"fetch_id": index, "location_name": name, "fetched_at": time} | payload
        )
    observations += [
        row | {"fetch_id": row["fetch_id"] + 1000} for row in observations[::9]
    ] + observations[::11]

    overrides = [
        {},
        {"temp_celsius": 62.0},
        {"temp_celsius": 70.0},
        {"city_id": None},
        {"reading_timestamp": None},
    ]
    error_codes = ["A", "A, B", "B, , B", "", "A,B"]
    rejects = [
        row
        | {"city_id": row["city_id"] + id_offset}
        | rng.choice(overrides)
        | {"validation_errors": rng.choice(error_codes)}
        for row in rng.sample(stored_readings, 25)
        for id_offset in (0, 500, 500)
    ]
    rejects += [row | {"processed_at": START} for row in rejects[::2]] + rejects[::3]

    rules = [
        ("relaxed", "WARM", "temp_celsius", False, None, 65.0),
        ("relaxed", "UNKNOWN", "Temp_Celsius", True, 1.0, 0.0),
        ("strict", "NAME", "city_name", True, 1.0, 2.0),
        ("strict", "WIND", "wind_speed_m_s", True, 0.0, None),
        ("strict", "WIND", "humidity_pct", False, 0.5, 99.5),
        ("strict", "TIME", "reading_timestamp", False, 0.0, 1.0),
        ("idle", "NOTHING", "temp_celsius", False, None, None),
    ]
    query_texts = [
        None,
        " \t\xa0",
        "x" * 100,
        " " + "x" * 100,
        "Ё" * 100,
        *[" ALDER\xa0", "alder", "Żuraw"] * 6,
    ]
    searches = [
        {
            "request_id": index,
            "requested_at": time,
            "query_text": rng.choice(query_texts),
            "key_state": rng.choice([None, "placeholder", *["set"] * 20]),
            "http_status": rng.choice([None, 404, 400, 500, 399, *[200] * 20]),
            "body": rng.choice([None] + [_generate_body(rng, time)] * 20),
        }
        for index, time in sample_indexed_timestamps(300)
    ]
    request_params = [
        (city, limit)
        for city in (None, 0, 3, 5, 12345)
        for limit in (None, -1, 0, 1, 7, 500, 501)
    ]
    return _generate_polling_tables(rng) | {
        "stored_readings": stored_readings,
        "stored_rejects": rejects,
        "raw_observations": observations,
        "raw_documents": [
            {
                "document_id": index,
                "location_name": "Żuraw Dolny",
                "fetched_at": time,
                "body": _generate_body(rng, time),
            }
            for index, time in sample_indexed_timestamps(400)
        ],
        "quality_rules": [
            dict(zip(SCHEMAS["quality_rules"].names, (-index, *rule)))
            for index, rule in enumerate(rules)
        ],
        "search_requests": searches + searches[::10],
        "reading_requests": [
            {
                "request_id": index,
                "requested_at": START,
                "city_id": city,
                "row_limit": limit,
            }
            for index, (city, limit) in enumerate([*request_params, (1, 2), (2, 0)])
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to Parquet in shuffled row order. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        shuffled = random.Random(0).sample(rows, len(rows))
        pq.write_table(
            pa.Table.from_pylist(shuffled, to_arrow_schema(schema)),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
