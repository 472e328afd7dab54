"""Shared DuckDB SQL fragments that provide a simple, single-window implementation of each rule."""

from collections.abc import Iterable

READING_COLUMNS_SQL = 'VehicleID, "timestamp", gps_speed, rpm'
COUNT_COLUMNS_SQL = (
    "OverSpeed_Count, Idle_Count, HighRPM_Count, Harsh_Accel_Count, Harsh_Brake_Count"
)
VEHICLE_WINDOW = 'PARTITION BY VehicleID ORDER BY "timestamp", gps_speed, rpm'
IS_VALID = """VehicleID <> '' AND "timestamp" IS NOT NULL
    AND isfinite(rpm) AND isfinite(gps_speed) AND gps_speed >= 0"""

EVENT_COUNT_AGGREGATES = """
    count(*) FILTER (gps_speed > 80) AS OverSpeed_Count,
    count(*) FILTER (gps_speed < 5) AS Idle_Count,
    count(*) FILTER (rpm > 4000) AS HighRPM_Count,
    count(*) FILTER (acceleration > 2.5) AS Harsh_Accel_Count,
    count(*) FILTER (acceleration < -2.5) AS Harsh_Brake_Count"""

DAILY_AGGREGATES = """avg(gps_speed) AS Avg_Speed, max(gps_speed) AS Max_Speed,
    avg(rpm) AS Avg_RPM, max(rpm) AS Max_RPM, count(*) AS Records"""


def to_utc(expr: str) -> str:
    return f"make_timestamp(epoch_us({expr}))"


def seconds_between(start: str, end: str) -> str:
    return (
        f"(epoch(date_trunc('second', {end})) - epoch(date_trunc('second', {start})))"
    )


def run_number(continues_run: str, partition_by: str = "VehicleID") -> str:
    """Return SQL that numbers the runs in `steps` from 1, starting a new run where `continues_run` is false."""
    return f"sum((NOT {continues_run})::INT) OVER (PARTITION BY {partition_by} ORDER BY n ROWS UNBOUNDED PRECEDING)::BIGINT"


def coalesce_nan(expr: str, default: float | str) -> str:
    """Return SQL that replaces null or NaN with `default`."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} ELSE {default} END"


def score(record_count: str) -> str:
    penalty = f"""3e0 * (OverSpeed_Count / {record_count}) + 4e0 * (Harsh_Accel_Count / {record_count})
        + 4.5e0 * (Harsh_Brake_Count / {record_count}) + 2e0 * (HighRPM_Count / {record_count})
        + 0.8e0 * (Idle_Count / {record_count})"""
    return f"round_even(greatest(0e0, least(100e0, 100e0 - 20e0 * ({penalty}))) * 100, 0) / 100"


def parse_double(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def timestamp(expr: str) -> str:
    """Return SQL that normalises each supported format to year-month-day order and casts it to a timestamp."""
    time_pattern = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    replacements = {
        rf"(\d{{4}}-\d\d-\d\d{time_pattern}(?:\.\d{{1,6}})?)": r"\1",
        rf"(\d\d)-?(\d\d)-(\d{{4}})((?:{time_pattern})?)": r"\3-\2-\1\4",
        rf"(\d{{4}})(\d\d)-(\d\d)({time_pattern})": r"\1-\2-\3\4",
        rf"(\d\d)/(\d\d)/(\d{{4}})({time_pattern})": r"\3-\1-\2\4",
        rf"(\d{{4}})/(\d\d)/(\d\d)({time_pattern})": r"\1-\2-\3\4",
    }
    cases = "\n".join(
        f"WHEN regexp_full_match({expr}, '{pattern}') THEN regexp_replace({expr}, '{pattern}', '{replacement}')"
        for pattern, replacement in replacements.items()
    )
    return f"TRY_CAST(regexp_replace(CASE {cases} END, '^0000.*', '') AS TIMESTAMP)"


TYPED_READINGS = f"""SELECT VehicleID, {to_utc('"timestamp"')} AS "timestamp", gps_speed, rpm,
    {to_utc("received_at")} AS received_at FROM readings"""
TYPED_ACCEL = f"""SELECT VehicleID, {to_utc('"timestamp"')} AS "timestamp", gps_speed, rpm,
    {coalesce_nan("acceleration", "NULL")} AS supplied FROM accel_readings"""
TYPED_EXPORT = f"""SELECT deviceID AS VehicleID, {timestamp("e.timeStamp")} AS "timestamp",
    {parse_double("e.gps_speed")} AS gps_speed, {parse_double("e.rpm")} AS rpm FROM device_export e"""


def build_ctes(
    source_query: str = TYPED_READINGS, tiebreakers: Iterable[str] = ()
) -> str:
    """Build a WITH clause for `valid` readings, their deltas (`steps`), `daily` counts and `scored` vehicles."""
    return f"""
WITH typed AS ({source_query}),
valid AS (SELECT *, "timestamp"::DATE AS "Date" FROM typed WHERE {IS_VALID}),
paired AS (
    SELECT *, row_number() OVER w AS n, lag("timestamp") OVER w AS prev_ts, lag(gps_speed) OVER w AS prev_kmh,
        lag(rpm) OVER w AS prev_rpm
    FROM valid WINDOW w AS ({", ".join([VEHICLE_WINDOW, *tiebreakers])})),
steps AS (
    SELECT *, prev_kmh * (1000e0 / 3600e0) AS prev_speed, {seconds_between("prev_ts", '"timestamp"')} AS dt,
        (gps_speed * (1000e0 / 3600e0) - prev_speed) / nullif(dt, 0) AS acceleration,
        coalesce(epoch_us("timestamp") - epoch_us(prev_ts) <= 600000000, false) AS same_trip
    FROM paired),
daily AS (SELECT VehicleID, "Date", {EVENT_COUNT_AGGREGATES}, count(*) AS Records FROM steps GROUP BY ALL),
counted AS (SELECT VehicleID, {EVENT_COUNT_AGGREGATES}, count(*) AS Total_Records FROM steps GROUP BY ALL),
scored AS (SELECT *, {score("Total_Records")} AS Safety_Score FROM counted)"""


READINGS_CTES = build_ctes()
