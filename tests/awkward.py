"""A small synthetic test dataset that is deliberately dense, skewed and dirty.

About a third of the rows in each table share one key, location or text. The rest are clustered
closely enough to exercise the distance joins.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripwright.schemas import TRIP_COLUMNS

TAXI_STAND = (40.646913, -73.786524)
CITY_CENTRE = (40.74861, -73.98441)
LIVE_START = datetime(2023, 4, 3, 6)
NAN, INF = math.nan, math.inf

_POINT_TYPE = pa.struct([("lat", pa.float64()), ("lon", pa.float64())])
_TIMESTAMP_TYPE = pa.timestamp("us")
_DOCUMENT_FIELDS = [
    ("doc_id", pa.int64()),
    ("pick_location", _POINT_TYPE),
    ("drop_location", _POINT_TYPE),
]
_EVENT_FIELDS = [
    *_DOCUMENT_FIELDS,
    ("trip_distance", pa.float64()),
    ("event_time", _TIMESTAMP_TYPE),
]
_MESSAGE_FIELDS = [
    ("msg_offset", pa.int64()),
    ("topic", pa.string()),
    ("msg_partition", pa.int32()),
    ("message_ts", _TIMESTAMP_TYPE),
    ("payload", pa.string()),
]
SCHEMAS = {
    "trip_history": [
        ("trip_id", pa.int64()),
        *((name, pa.string()) for name in TRIP_COLUMNS),
    ],
    "trip_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("read_at", _TIMESTAMP_TYPE),
        ("line_text", pa.string()),
    ],
    "raw_messages": _MESSAGE_FIELDS,
    "clean_messages": _MESSAGE_FIELDS,
    "prediction_messages": _MESSAGE_FIELDS,
    "car_docs": [*_EVENT_FIELDS, ("seat_available", pa.int32())],
    "user_docs": [*_EVENT_FIELDS, ("user_name", pa.string())],
    "prediction_docs": [
        *_DOCUMENT_FIELDS,
        ("predicted_timedelta", pa.float64()),
        ("at_hour", pa.int32()),
    ],
    "car_doc_writes": [
        ("write_seq", pa.int64()),
        *_EVENT_FIELDS,
        ("seat_available", pa.int32()),
    ],
    "saved_searches": [
        ("search_id", pa.int64()),
        ("index_name", pa.string()),
        ("geo_field", pa.string()),
        ("center", _POINT_TYPE),
        ("radius", pa.float64()),
        ("radius_unit", pa.string()),
        ("max_hits", pa.int32()),
    ],
    "geofences": [
        ("fence_id", pa.int64()),
        ("fence_name", pa.string()),
        *(
            (name, pa.float64())
            for name in ("min_lat", "max_lat", "min_lon", "max_lon")
        ),
    ],
}

_EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "None",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "40.7f",
        "40.7d",
        "4 0",
        "--",
        ".",
    ),
    *(
        " 40.75 ",
        "+40.75",
        "4.075e1",
        "-7395e-2",
        ".5",
        "5.",
        "-74",
        "41",
        "0",
        "2147483648",
    ),
]
_EDGE_CASE_TIMES = [
    *(None, "None", "2023-03-21", "2023-02-30 08:15:00", "2023-03-09 24:00:00"),
    *(
        "2023-03-09 10:00:60",
        "2023-3-9 10:00:00",
        "2023-03-09T10:00:00",
        " 2023-03-09 10:00:00",
    ),
    *("2023-03-09 10:00:00.5", "2023-03-09 10:00"),
]
_EDGE_CASE_POINTS = [
    *(
        None,
        (None, None),
        (40.7, None),
        (None, -73.9),
        (NAN, -73.9),
        (40.7, INF),
        (91.0, 0.0),
    ),
    *(
        (0.0, 0.0),
        (-0.0, -0.0),
        (90.0, 12.0),
        (89.99, -170.0),
        (89.95, 10.0),
        (-90.0, 180.0),
    ),
    *(
        (10.0, 180.0),
        (10.0, -180.0),
        (10.01, 179.99),
        (10.0, -179.98),
        (45.0, -90.0),
        CITY_CENTRE,
    ),
]
_EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        "   ",
        "null",
        "{}",
        "5",
        '"text"',
        "[]",
        '[{"timestamp":"x"}]',
        "ping",
        "{",
    ),
    *(
        '{"timestamp":"x"} tail',
        '{"timestamp":"x"}{}',
        '{"timestamp":"x"},{}',
        '{"timestamp":"x"}]',
    ),
    "{'timestamp':'x','pickup_latitude':40.5,'pickup_longitude':-73.5}",
    '{"Timestamp":"x","pickup_latitude":40.5,"pickup_longitude":-73.5}',
    ' {"timestamp":"","pickup_latitude":" 40.5 ","pickup_longitude":"-7.35e1","z":[{"a":1}]} ',
    '{"timestamp":7,"pickup_latitude":40.5,"pickup_longitude":-73.5,"dropoff_latitude":true}',
    json.dumps(
        {
            "vendor_id": ' a,"b" \\ é ',
            "payment_type": "one\ntwo\r\nthree",
            "rate_code": "",
        }
    ),
    json.dumps({"vendor_id": "#1", "store_and_fwd_flag": '"', "payment_type": " "}),
    json.dumps({"vendor_id": "vendor_id", "passenger_count": 2.0, "rate_code": 1.5}),
]


def _place(rng: random.Random, std_dev: float = 0.012) -> tuple[float, float]:
    return round(rng.gauss(40.75, std_dev), 6), round(rng.gauss(-73.97, std_dev), 6)


def _make_trip(
    rng: random.Random, start: datetime, pickup=None, dropoff=None, seconds=None
) -> dict:
    pickup = pickup or _place(rng)
    dropoff = dropoff or _place(rng)
    distance_km = math.hypot(
        (pickup[0] - dropoff[0]) * 111, (pickup[1] - dropoff[1]) * 84
    )
    seconds = seconds or int((90 + 170 * distance_km) * rng.lognormvariate(0, 0.15))
    return dict.fromkeys(TRIP_COLUMNS, "1") | {
        "vendor_id": rng.choice(
            ["FL1", "FL1", " fl1 ", "FL2", "", "  ", None, "unknown"]
        ),
        "pickup_datetime": f"{start:%Y-%m-%d %H:%M:%S}",
        "dropoff_datetime": f"{start + timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S}",
        "passenger_count": rng.choice(
            ["1", "1", "2", "5", "0", "-1", " 3 ", "+2", "2.0", None]
        ),
        "trip_distance": f"{distance_km * 0.8:.2f}",
        "pickup_latitude": repr(pickup[0]),
        "pickup_longitude": repr(pickup[1]),
        "dropoff_latitude": repr(dropoff[0]),
        "dropoff_longitude": repr(dropoff[1]),
        "store_and_fwd_flag": rng.choice(["N", None, '"Y', "🚕🚕"]),
    }


def _corrupt_trip(rng: random.Random, trip: dict) -> dict:
    column = rng.choice(TRIP_COLUMNS[1:11])
    return trip | {
        column: rng.choice(
            _EDGE_CASE_TIMES if "datetime" in column else _EDGE_CASE_NUMBERS
        )
    }


def _make_trips(
    rng: random.Random, count: int, start_times: list[datetime]
) -> list[dict]:
    def random_start_time(seconds: int = 3_600) -> datetime:
        return rng.choice(start_times) + timedelta(seconds=rng.randrange(seconds))

    trips = [_make_trip(rng, random_start_time()) for _ in range(count)]
    trips += [
        _make_trip(rng, random_start_time(900), TAXI_STAND) for _ in range(count // 6)
    ]
    trips += [
        _corrupt_trip(rng, _make_trip(rng, random_start_time()))
        for _ in range(count // 6)
    ]
    trips += [
        _make_trip(rng, random_start_time(), seconds=seconds)
        for seconds in (60, 61, -30)
    ]
    return [*trips, *[dict.fromkeys(TRIP_COLUMNS)] * 3]


def _make_trip_history(rng: random.Random) -> list[dict]:
    start_times = [
        datetime(2023, 3, day, hour)
        for day in (2, 7, 12, 14, 21, 26, 28)
        for hour in (2, 23)
    ]
    trips = _make_trips(rng, 1_500, start_times)
    trips += [_make_trip(rng, start_times[3] + timedelta(minutes=5))] * 801
    # One heavily repeated route, plus near duplicates of another with pickups a fraction of a mm apart.
    hot_route = (TAXI_STAND, CITY_CENTRE)
    base_route = ((40.7, -73.9), (40.76, -73.95))
    trips += [
        _make_trip(
            rng, start_times[4] + timedelta(seconds=rng.randrange(4_000)), *hot_route
        )
        for _ in range(150)
    ]
    trips += [
        _make_trip(rng, start_times[5] + timedelta(seconds=300 * n), *hot_route)
        for n in range(5)
    ]
    trips += [
        _make_trip(rng, start_times[6], (40.7 + n % 3 * 2e-9, -73.9), base_route[1])
        for n in range(11)
    ]
    # Alternating trips between two locations, each starting exactly when the previous one ends.
    trips += [
        _make_trip(
            rng,
            start_times[7] + timedelta(minutes=20 * n),
            *base_route[:: (-1) ** n],
            1_200,
        )
        for n in range(40)
    ]
    trip_ids = rng.sample(range(-1_000, 3_000_000), len(trips) - 1) + [2**61]
    return [trip | {"trip_id": trip_id} for trip, trip_id in zip(trips, trip_ids)]


def _lines(rng: random.Random) -> list[dict]:
    header = ",".join(TRIP_COLUMNS)
    trips = _make_trips(rng, 500, [datetime(2023, 4, day, 23, 30) for day in (3, 4, 5)])
    csv_lines = [",".join(trip[name] or "" for name in TRIP_COLUMNS) for trip in trips]
    csv_lines += [csv_lines[0]] * 300 + [
        header,
        None,
        "",
        "\r",
        " ",
        "end of shift",
        "vendor_id",
    ]
    csv_lines += [
        csv_lines[1] + ",",
        csv_lines[2] + ",x,y",
        csv_lines[3][:70],
        csv_lines[4] + "\r",
        "," * 17,
        "," * 18,
    ]
    rng.shuffle(csv_lines)
    lines_by_file = {
        "a.csv": csv_lines[:600],
        "b c+d%1.csv": csv_lines[600:850],
        "é.csv": csv_lines[850:],
        "none.csv": [],
    }
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "read_at": datetime(2023, 3, 12, 2, 30)
            + timedelta(microseconds=line_no * 333_333),
            "line_text": text + "\r" if text and file_name == "é.csv" else text,
        }
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(
            [header if file_name != "a.csv" else csv_lines[0], *lines], start=1
        )
    ]


def _make_messages(
    rng: random.Random, topics: list[str], messages: list[tuple[datetime, str]]
) -> list[dict]:
    """Build message rows with offset gaps, producer retries and redeliveries."""
    messages = [*messages, *((LIVE_START, payload) for payload in _EDGE_CASE_PAYLOADS)]
    messages = [
        (message_ts, payload, rng.choice(topics)) for message_ts, payload in messages
    ]
    message_ts, payload, topic = messages[0]
    messages += [
        (message_ts + timedelta(seconds=s), payload, topic)
        for s in (0, 600, 1_200, 1_800.001, 2_500)
    ]
    messages += [
        (LIVE_START + timedelta(seconds=rng.randrange(30_000)), "ping", topics[0])
        for _ in range(80)
    ]
    offsets, rows = {}, []
    for message_ts, payload, topic in sorted(messages, key=lambda message: message[0]):
        topic_partition = topic, rng.choice([0, 0, 1, 7])
        offsets[topic_partition] = offsets.get(topic_partition, 65_500) + rng.choice(
            [1] * 20 + [2, 9, 70_000]
        )
        position = {
            "topic": topic,
            "msg_partition": topic_partition[1],
            "msg_offset": offsets[topic_partition],
        }
        rows.append(position | {"message_ts": message_ts, "payload": payload})
    hot_key_row = next(row for row in rows if row["payload"] == messages[1][1])
    return rows + rng.sample(rows, 40) + [hot_key_row] * (len(rows) // 3)


def _make_events(rng: random.Random, quoted: bool) -> list[tuple[datetime, str]]:
    def to_json_value(text: str | None):
        try:
            return (
                json.loads(text)
                if not quoted and math.isfinite(json.loads(text))
                else text
            )
        except (TypeError, ValueError):
            return text

    events = []
    for trip in _make_trips(rng, 600, [LIVE_START]) + [
        _make_trip(rng, LIVE_START, TAXI_STAND) for _ in range(300)
    ]:
        event_time = LIVE_START + timedelta(
            milliseconds=rng.choice([1, 1_000, 60_000]) * rng.randrange(60)
        )
        event_time += timedelta(minutes=rng.choice([0, 2, 4, 57]))
        timestamp = f"{event_time:%Y-%m-%d %H:%M:%S.%f}"[:-3]
        timestamp = rng.choice(
            [timestamp] * 30
            + [None, timestamp[:-4], "pending", "2023-03-12 02:30:00.000"]
        )
        record = {name: to_json_value(text) for name, text in trip.items()} | {
            "timestamp": timestamp
        }
        delay = timedelta(seconds=rng.choice([0.25, 1, 1, 3, -2, 600, 601, 30_000]))
        events.append((event_time + delay, json.dumps(record, ensure_ascii=False)))
    return events


def _make_predictions(rng: random.Random) -> list[tuple[datetime, str]]:
    def make_payload() -> str:
        (lat, lon), hour = (
            _place(rng),
            rng.choice([0, 7, 23, 24, "8", 8.0, " 9 ", "None", None, 2**31]),
        )
        minutes = rng.choice([rng.uniform(2, 40), "7.5", "NaN", None])
        record = {
            "prediction_mins": minutes,
            "pick_up_hour": hour,
            "pickup_latitude": lat,
        }
        return json.dumps(record | {"pickup_longitude": lon, "dropoff_latitude": 200})

    return [(LIVE_START + timedelta(seconds=n), make_payload()) for n in range(200)]


def _make_documents(rng: random.Random, count: int) -> list[dict]:
    def random_location(taxi_stand_fraction: float) -> dict | None:
        draw = rng.random()
        point = (
            TAXI_STAND
            if draw < taxi_stand_fraction
            else rng.choice(_EDGE_CASE_POINTS) if draw > 0.85 else _place(rng)
        )
        return point and {"lat": point[0], "lon": point[1]}

    def random_event_time() -> datetime | None:
        step = rng.choice(
            [
                timedelta(microseconds=999_983),
                timedelta(seconds=1),
                timedelta(minutes=30),
            ]
        )
        edge_case_times = [
            LIVE_START - timedelta(microseconds=1),
            datetime(2023, 4, 5, 18),
            None,
        ]
        return rng.choice(
            [LIVE_START + step * rng.randrange(600 if step.seconds < 60 else 20)] * 20
            + edge_case_times
        )

    return [
        {
            "doc_id": doc_id,
            "pick_location": random_location(0.33),
            "drop_location": random_location(0.2),
            "trip_distance": rng.choice(
                [round(rng.uniform(0, 9), 2)] * 6 + [None, NAN, INF, -2.0]
            ),
            "event_time": random_event_time(),
            "seat_available": rng.choice([None, -1, 0, 1, 2, 3, 4]),
            "user_name": rng.choice(
                [
                    "desk",
                    " Desk ",
                    "DESK",
                    None,
                    "",
                    "  ",
                    "Ñandú",
                    "ñandú",
                    *[f"u{rng.randrange(90)}"] * 4,
                ]
            ),
            "predicted_timedelta": rng.choice(
                [rng.uniform(2, 40)] * 6 + [None, NAN, -INF]
            ),
            "at_hour": rng.choice([6, 6, 7, 0, 23, 24, -1, None]),
        }
        for doc_id in rng.sample(range(-50, 5 * count), count)
    ]


def _make_writes(rng: random.Random, cars: list[dict]) -> list[dict]:
    target_ids = [
        car["doc_id"]
        for car in cars
        if car["pick_location"] == {"lat": CITY_CENTRE[0], "lon": CITY_CENTRE[1]}
    ]
    target_ids += (
        [cars[0]["doc_id"]] * 150
        + [car["doc_id"] for car in cars[:150]]
        + list(range(9_000, 9_050)) * 2
    )
    sequence_numbers = rng.sample(range(-100, 5_000), len(target_ids))
    writes = [
        document | {"doc_id": doc_id, "write_seq": seq}
        for document, doc_id, seq in zip(
            _make_documents(rng, len(target_ids)), target_ids, sequence_numbers
        )
    ]
    return writes + rng.sample(writes, 40)


def _make_searches(rng: random.Random) -> list[dict]:
    circles = [
        *(
            (_place(rng), rng.choice([0.3, 1.0, 2.5]), rng.choice(["km", "miles"]))
            for _ in range(24)
        ),
        *(
            (center, radius, "km")
            for center in _EDGE_CASE_POINTS
            for radius in (0.0, 12.0)
        ),
        *(
            (TAXI_STAND, radius, "m")
            for radius in (0.0, -0.0001, -1.0, NAN, INF, None, 1e300, 9e6)
        ),
        (TAXI_STAND, 5.0, "Miles"),
        (TAXI_STAND, 5.0, None),
    ]
    return [
        {
            "search_id": search_id,
            "index_name": rng.choice(
                ["stream_cars", "stream_users", "predictions"] * 5 + ["other", None]
            ),
            "geo_field": rng.choice(
                ["pick_location", "drop_location"] * 8 + ["Pick_location", None]
            ),
            "center": center and {"lat": center[0], "lon": center[1]},
            "radius": radius,
            "radius_unit": unit,
            "max_hits": rng.choice([None, 0, -1, 1, 5, 1_500]),
        }
        for search_id, (center, radius, unit) in enumerate(circles * 2)
    ]


def _make_geofences() -> list[dict]:
    bounding_boxes = [
        *[(40.0, 41.0, -74.0, -73.0)] * 2,
        *(
            (40.74, 40.76, -73.98, -73.96),
            (TAXI_STAND[0], 41.0, -74.0, -73.0),
            (40.6469, 40.647, -73.79, -73.78),
        ),
        *(
            (41.0, 40.0, -74.0, -73.0),
            (40.0, NAN, -74.0, -73.0),
            (NAN, 41.0, -74.0, -73.0),
        ),
        *(
            (40.0, 41.0, None, -73.0),
            (-INF, INF, -INF, INF),
            (400.0, INF, -INF, 0.0),
            (-1.0, 1.0, -80.0, 1.0),
        ),
    ]
    bound_columns = ("min_lat", "max_lat", "min_lon", "max_lon")
    return [
        dict(
            zip(bound_columns, box),
            fence_id=fence_id,
            fence_name=f"box {fence_id}" if fence_id else None,
        )
        for fence_id, box in enumerate(bounding_boxes)
    ]


def tables(seed: int = 0) -> dict[str, pa.Table]:
    """Return every table of the dataset, in shuffled row order."""
    rng = random.Random(seed)
    cars = _make_documents(rng, 900)
    rows_by_table = {
        "trip_history": _make_trip_history(rng),
        "trip_lines": _lines(rng),
        "raw_messages": _make_messages(
            rng,
            ["cars", "users"] * 8 + ["Cars", "a-1"],
            _make_events(rng, quoted=False),
        ),
        "clean_messages": _make_messages(
            rng,
            ["stream_cars", "stream_users"] * 4 + ["other"],
            _make_events(rng, quoted=True),
        ),
        "prediction_messages": _make_messages(
            rng, ["predictions"] * 9 + ["other"], _make_predictions(rng)
        ),
        "car_docs": cars,
        "user_docs": _make_documents(rng, 700),
        "prediction_docs": _make_documents(rng, 700),
        "car_doc_writes": _make_writes(rng, cars),
        "saved_searches": _make_searches(rng),
        "geofences": _make_geofences(),
    }
    return {
        name: pa.Table.from_pylist(
            rng.sample(rows, len(rows)), pa.schema(SCHEMAS[name])
        )
        for name, rows in rows_by_table.items()
    }


def with_regular_history(
    tables_by_name: dict[str, pa.Table], seed: int = 0
) -> dict[str, pa.Table]:
    """Replace ``trip_history`` with five weeks of training data with daily and weekly seasonality."""
    rng = random.Random(seed)
    hours = [datetime(2023, 2, 27) + timedelta(hours=n) for n in range(35 * 24)]
    hourly_weights = [
        (1 + 4 * (h.hour in (8, 18) if h.weekday() < 5 else h.hour >= 22))
        for h in hours
    ]
    trips = _make_trips(rng, 3_000, rng.choices(hours, hourly_weights, k=20_000))
    rows = [trip | {"trip_id": 3 * n} for n, trip in enumerate(trips + trips[:40])]
    return tables_by_name | {
        "trip_history": pa.Table.from_pylist(
            rows, tables_by_name["trip_history"].schema
        )
    }


def write(
    output_dir: Path, tables_by_name: dict[str, pa.Table], num_files: int = 3
) -> str:
    """Write each table as a directory of ``num_files`` Parquet part files."""
    for name, table in tables_by_name.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        rows_per_file = -(-table.num_rows // num_files)
        for part in range(num_files):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)
