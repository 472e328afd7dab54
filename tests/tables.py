"""Helpers for writing small input tables. All rows, including the corrupt ones, are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge import schemas

SCHEMAS = {
    "readings": schemas.READINGS,
    "accel_readings": schemas.ACCEL_READINGS,
    "device_export": schemas.DEVICE_EXPORT,
    "csv_uploads": schemas.CSV_UPLOADS,
    "counter_docs": schemas.COUNTER_DOCS,
    "vehicles": schemas.VEHICLES,
    "vehicle_classes": schemas.VEHICLE_CLASSES,
    "driver_shifts": schemas.DRIVER_SHIFTS,
    "workshop_visits": schemas.WORKSHOP_VISITS,
}

VEHICLE_IDS = [
    *["VH-000000", " ", " /", "007", "7", "a", "A", "A "],
    *['q"uote', "com,ma", "new\nline", "back\\", "#1", "ü", "😀", "ｚ"],
]
# Time steps and values on both sides of every threshold, interval and time slice boundary.
TIME_STEPS_SECONDS = [
    0,
    0,
    0.000001,
    0.4,
    1,
    1,
    2,
    2,
    5,
    15,
    15,
    29.999999,
    30,
    30.000001,
    599,
    600,
    600.000001,
    3600,
    90_000,
]
SPEEDS = [0.0, 4.9, 5.0, 18.0, 36.0, 80.0, 80.1, 120.0, 255.0]
RPMS = [-1.0, 0.0, 800.0, 2500.0, 2500.0, 4000.0, 4000.25]
ARRIVAL_DELAYS_SECONDS = [0, 1, 1, 2, 2, 30, 3600, 3600.000001, -1, 400_000, 1_500_000]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0]

TIMESTAMP_FORMATS = [
    *[
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%d %H:%M:%S.%f",
        "%d%m-%Y %H:%M:%S",
        "%Y%m-%d %H:%M:%S",
        "%d%m-%Y",
    ],
    *[
        "%m/%d/%Y %H:%M:%S",
        "%Y/%m/%d %H:%M:%S",
        "%d-%m-%Y %H:%M:%S",
        "%d-%m-%Y",
        "%d/%m/%Y %H:%M:%S",
    ],
    *[
        "%Y-%m-%dT%H:%M:%S",
        " %d-%m-%Y",
        "%d-%m-0000",
        "%Y-02-30 %H:%M:%S",
        "%Y-%m-%d 24:00:00",
        "no fix",
        "",
    ],
]
NUMBER_FORMATS = ["{}"] * 12 + [
    " {} ",
    "+{}",
    "{}e0",
    "{}d",
    "{} km/h",
    "1e999",
    ".5",
    "5.",
    "47,5",
    "0x1p3",
    "",
]

UPLOAD_BODIES = [
    None,
    "",
    "\n",
    "VehicleID,timestamp,gps_speed,rpm",
    "vehicleid,timestamp,GPS_Speed, rpm\nA,15-03-2024,1,2\n",
    "deviceID,gps_speed,rpm\nA,1,2\n\n",
    '\ufeff"VehicleID","timestamp",gps_speed,rpm\r\n"a,b",15-03-2024,"1",2\r\n'
    + "\r\n,15-03-2024,1,2\r\nB,15-03-2024,1\r\n",
    "deviceID,VehicleID,timestamp,timeStamp,rpm,gps_speed,rpm\nX, A ,01-01-2020,15-03-2024,900,3,x,surplus\n",
    "rpm,acceleration,gps_speed,timeStamp,deviceID\n1,2.5,3,15-03-2024,A\n"
    + '1,NaN,3,15-03-2024,"A"\n1,,"4,5",15-03-2024,A',
]
COUNTER_DOC_BODIES = [
    None,
    "",
    "null",
    '[{"VehicleID": "H"}]',
    '{"VehicleID": "H", "Idle_Count": 3',
    '{"VehicleID": "H"} and more',
    "{}",
    json.dumps({"VehicleID": "", "Total_Records": 4}),
    json.dumps({"VehicleID": 5, "vehicleid": "H", "Idle_Count": 1}),
    json.dumps(
        {"_id": "1", "VehicleID": "H", "OverSpeed_Count": 5, "Total_Records": 32}
    ),
    json.dumps(
        {
            "VehicleID": "H",
            "Idle_Count": 1,
            "Total_Records": 0,
            "unit": {"OverSpeed_Count": 9},
        }
    ),
    json.dumps(
        {
            "Idle_Count": "3",
            "HighRPM_Count": 2.0,
            "OverSpeed_Count": [1],
            "VehicleID": "é\n",
            "Total_Records": 7,
        }
    ),
    json.dumps(
        {
            "Idle_Count": {"n": 1},
            "HighRPM_Count": True,
            "Harsh_Accel_Count": "",
            "VehicleID": "H",
        }
    ),
    json.dumps(
        {
            "VehicleID": "H",
            "Idle_Count": 2**63,
            "HighRPM_Count": -3,
            "Total_Records": 2**63 - 1,
        }
    ),
]


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables with no rows provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_edge_case_readings(seed: int = 1) -> list[tuple]:
    """Generate raw readings with tied timestamps, duplicates, stuck sensors, late arrivals and invalid values."""
    rng = random.Random(seed)
    rows = []
    for vehicle_id in [*VEHICLE_IDS, *VEHICLE_IDS[:1] * 6, "", None]:
        event_time = datetime(2024, 2, 20, 23, 58, tzinfo=UTC) + timedelta(
            days=rng.randrange(24)
        )
        speed, rpm = 0.0, 800.0
        for _ in range(120):
            event_time += timedelta(seconds=rng.choice(TIME_STEPS_SECONDS))
            if rng.random() < 0.4:
                speed, rpm = rng.choice(SPEEDS), rng.choice(RPMS)
            row = [
                vehicle_id,
                event_time,
                speed,
                rpm,
                event_time + timedelta(seconds=rng.choice(ARRIVAL_DELAYS_SECONDS)),
            ]
            if rng.random() < 0.08:
                column_index = rng.randint(1, 3)
                row[column_index] = (
                    None if column_index == 1 else rng.choice(INVALID_NUMBERS)
                )
            rows += [tuple(row)] * rng.choice([1, 1, 1, 1, 2])
    fixed_time = datetime(2024, 3, 5, tzinfo=UTC)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    rows += [("stuck", fixed_time, 90.0, 2500.0, fixed_time)] * 400
    rows += [
        ("stuck", fixed_time, rng.choice(SPEEDS[:6]), 900.0, fixed_time)
        for _ in range(200)
    ]
    rows += [
        ("stuck", fixed_time + timedelta(seconds=second), 90.0, 2500.0, fixed_time)
        for second in range(-2, 5)
    ]
    rows += [
        (
            "old",
            epoch + timedelta(seconds=step * 0.7),
            step % 3 * 40.0,
            900.0,
            fixed_time,
        )
        for step in range(-6, 6)
    ]
    for day in range(-3, 10, 3):
        rows.append(
            (
                "rocket",
                fixed_time + timedelta(day),
                day % 2 * 1e8,
                900.0,
                fixed_time + timedelta(12 - day),
            )
        )
    return [
        *rows,
        ("once", fixed_time, 30.0, 16383.75, fixed_time),
        ("never valid", None, 1.0, 1.0, fixed_time),
    ]


def _to_export_row(row: tuple, rng: random.Random) -> tuple:
    vehicle_id, event_time, speed, rpm, _ = row
    formatted_numbers = [
        None if value is None else rng.choice(NUMBER_FORMATS).format(value)
        for value in (speed, rpm)
    ]
    return (
        vehicle_id,
        event_time and event_time.strftime(rng.choice(TIMESTAMP_FORMATS)),
        *formatted_numbers,
        None,
        'a "b",\r\nc\\',
    )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    readings = make_edge_case_readings(seed)
    timestamped_readings = [row for row in readings if row[1]]
    shift_durations = [timedelta(seconds=seconds) for seconds in (-5, 0, 30, 600, 9000)]
    shifts = [
        (
            shift_id,
            rng.choice([1, 2, 3, None]),
            vehicle_id,
            start_time,
            rng.choice([None, *[start_time + d for d in shift_durations]]),
        )
        for shift_id, (vehicle_id, start_time, *_) in enumerate(
            rng.sample(timestamped_readings, 150)
        )
    ]
    visit_dates = [None, *[date(2024, 2, 15) + timedelta(day) for day in range(45)]]
    visit_reasons = [
        "service",
        "service",
        "Service",
        "engine_fault",
        "brake_fault",
        None,
    ]
    return write_tables(
        data_dir,
        readings=readings,
        accel_readings=[
            (*row[:4], rng.choice([0.0, 2.5, 2.6, -2.5, -2.6, *INVALID_NUMBERS]))
            for row in readings
        ],
        device_export=[_to_export_row(row, rng) for row in readings] + [(None,) * 6],
        csv_uploads=[
            (upload_id, "upload.csv", timestamped_readings[0][1], body)
            for upload_id, body in enumerate(UPLOAD_BODIES)
        ],
        counter_docs=list(enumerate(COUNTER_DOC_BODIES)),
        vehicles=[
            (
                vehicle_id,
                rng.choice([1, 1, 1, 2, n, None]),
                [1, 2, 99, None][n % 4],
                rng.choice([2010, None]),
            )
            for n, vehicle_id in enumerate(
                [*VEHICLE_IDS[:-2], "stuck", "parked", "never valid", ""]
            )
        ],
        vehicle_classes=[
            (1, "van", 36.0, 18.0, 2500.0, 1.0, -1.0),
            (2, "car", math.nan, None, math.inf, None, -9.0),
        ],
        driver_shifts=[*shifts, *shifts[:20], (900, 1, "A", None, None)],
        workshop_visits=[
            (
                n,
                rng.choice([*VEHICLE_IDS, None]),
                rng.choice(visit_dates),
                rng.choice(visit_reasons),
                None,
            )
            for n in range(70)
        ],
    )
