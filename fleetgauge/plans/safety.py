"""Queries for unsafe driving events and safety scores."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import events, incidents, runs, scoring, shifts
from fleetgauge.plans import sql_fragments as sql
from fleetgauge.plans.inputs import (
    load_accel_readings,
    load_readings,
    load_scores,
    publish_report,
)
from fleetgauge.sources.reports import SAFETY_DAILY, SAFETY_SUMMARY
from fleetgauge.sources.tables import load_table


def derived_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each reading's acceleration from the speed change since the vehicle's previous valid reading."""
    return events.derive_acceleration(load_readings(spark, data_dir))


DERIVED_ACCELERATION_SQL = f"""{sql.READINGS_CTES}
SELECT {sql.READING_COLUMNS_SQL}, prev_ts, prev_speed, dt, acceleration FROM steps"""


def safety_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add overspeed, idling, high-rpm, harsh acceleration and harsh braking flags to each reading."""
    return events.flag_events(load_readings(spark, data_dir))


_FLAGS = """(gps_speed > 80)::INT AS is_overspeed, (gps_speed < 5)::INT AS is_idle,
    (rpm > 4000)::INT AS is_high_rpm, (acceleration > 2.5 IS TRUE)::INT AS is_harsh_accel,
    (acceleration < -2.5 IS TRUE)::INT AS is_harsh_brake"""

SAFETY_FLAGS_SQL = f"{sql.READINGS_CTES} SELECT {sql.READING_COLUMNS_SQL}, acceleration, {_FLAGS} FROM steps"


def accelerometer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add event flags to each accelerometer reading, using measured acceleration for harsh events."""
    return events.flag_events(load_accel_readings(spark, data_dir))


ACCELEROMETER_FLAGS_SQL = f"""{sql.build_ctes(sql.TYPED_ACCEL)}
SELECT {sql.READING_COLUMNS_SQL}, supplied AS acceleration, {_FLAGS} FROM valid"""


def safety_daily_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each vehicle's daily event counts."""
    return publish_report(
        SAFETY_DAILY, events.safety_daily(load_readings(spark, data_dir)), output
    )


SAFETY_DAILY_REPORT_SQL = f"{sql.READINGS_CTES} SELECT * FROM daily"


def safety_summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each vehicle's event counts and safety score."""
    return publish_report(SAFETY_SUMMARY, load_scores(spark, data_dir), output)


SAFETY_SUMMARY_REPORT_SQL = f"""{sql.READINGS_CTES}
SELECT VehicleID, {sql.COUNT_COLUMNS_SQL}, Total_Records, Total_Records AS Records, Safety_Score FROM scored"""


def event_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous episodes of overspeed, idling and high rpm, with their start and end times."""
    return runs.event_episodes(load_readings(spark, data_dir))


EVENT_EPISODES_SQL = f"""{sql.READINGS_CTES},
members AS (
    SELECT *, 'overspeed' AS Event, same_trip AND prev_kmh > 80 AS continues FROM steps WHERE gps_speed > 80
    UNION ALL SELECT *, 'idle', same_trip AND prev_kmh < 5 FROM steps WHERE gps_speed < 5
    UNION ALL SELECT *, 'high_rpm', same_trip AND prev_rpm > 4000 FROM steps WHERE rpm > 4000),
numbered AS (SELECT *, {sql.run_number("continues", "VehicleID, Event")} AS Episode FROM members)
SELECT VehicleID, Event, Episode, min("timestamp") AS Episode_Start, max("timestamp") AS Episode_End,
    count(*) AS Records, max(gps_speed) AS Max_Speed, max(rpm) AS Max_RPM
FROM numbered GROUP BY ALL"""


def harsh_brake_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the 30 seconds before and after each harsh braking event for incident review."""
    return incidents.harsh_brake_context(load_readings(spark, data_dir))


HARSH_BRAKE_CONTEXT_SQL = f"""{sql.READINGS_CTES}
SELECT b.VehicleID, b."timestamp", b.gps_speed, b.acceleration,
    count(*) FILTER (r."timestamp" < b."timestamp") AS Readings_Before,
    max(r.gps_speed) FILTER (r."timestamp" < b."timestamp") AS Max_Speed_Before,
    count(*) FILTER (r."timestamp" > b."timestamp") AS Readings_After,
    min(r.gps_speed) FILTER (r."timestamp" > b."timestamp") AS Min_Speed_After
FROM steps b JOIN valid r ON r.VehicleID = b.VehicleID
    AND r."timestamp" BETWEEN b."timestamp" - INTERVAL 30 SECOND AND b."timestamp" + INTERVAL 30 SECOND
WHERE b.acceleration < -2.5 GROUP BY ALL"""


def hourly_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fleet-wide events by day of week and hour."""
    return events.compute_hourly_profile(load_readings(spark, data_dir))


HOURLY_EVENT_PROFILE_SQL = f"""{sql.READINGS_CTES}
SELECT isodow("timestamp")::INT AS Weekday, hour("timestamp")::INT AS "Hour",
    count(DISTINCT VehicleID) AS Vehicles, count(*) AS Records, {sql.EVENT_COUNT_AGGREGATES}
FROM steps GROUP BY ALL"""


def rolling_safety_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily and trailing seven-day safety scores."""
    return scoring.compute_rolling_scores(
        events.safety_daily(load_readings(spark, data_dir))
    )


ROLLING_SAFETY_SCORE_SQL = f"""{sql.READINGS_CTES},
days AS (SELECT VehicleID, "Date" AS last_day, {sql.score("Records")} AS Day_Score FROM daily),
pooled AS (
    SELECT VehicleID, last_day, Day_Score, count(*) AS Window_Records, {sql.EVENT_COUNT_AGGREGATES}
    FROM days JOIN steps USING (VehicleID) WHERE "Date" BETWEEN last_day - 6 AND last_day GROUP BY ALL)
SELECT VehicleID, last_day AS "Date", Day_Score, Window_Records, {sql.score("Window_Records")} AS Rolling_Score
FROM pooled"""


def weekly_score_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's weekly score, rank and week-over-week score change."""
    return scoring.compute_weekly_changes(
        events.safety_daily(load_readings(spark, data_dir))
    )


WEEKLY_SCORE_CHANGE_SQL = f"""{sql.READINGS_CTES},
weekly AS (
    SELECT VehicleID, "Week", {sql.score("Records")} AS Safety_Score
    FROM (SELECT VehicleID, date_trunc('week', "Date")::DATE AS "Week", count(*) AS Records, {sql.EVENT_COUNT_AGGREGATES}
        FROM steps GROUP BY ALL))
SELECT w.*, rank() OVER (PARTITION BY w."Week" ORDER BY w.Safety_Score) AS Week_Rank,
    p.Safety_Score AS Previous_Score, w.Safety_Score - p.Safety_Score AS Score_Change
FROM weekly w LEFT JOIN weekly p ON p.VehicleID = w.VehicleID AND p."Week" = w."Week" - 7"""


def overspeed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overspeed counts and the mean score for candidate speed limits from 50 to 130 km/h."""
    return scoring.sweep_speed_limits(
        load_readings(spark, data_dir), range(50, 131, 10)
    )


OVERSPEED_LIMIT_SWEEP_SQL = f"""{sql.READINGS_CTES},
limits AS (SELECT unnest(range(50, 131, 10))::INT AS Speed_Limit),
above AS (
    SELECT Speed_Limit, VehicleID, count(*) FILTER (gps_speed > Speed_Limit) AS OverSpeed_Count
    FROM (SELECT *, unnest(range(50, 131, 10)) AS Speed_Limit FROM valid) GROUP BY ALL),
trials AS (SELECT * FROM above JOIN (SELECT * EXCLUDE (OverSpeed_Count) FROM counted) USING (VehicleID))
SELECT limits.Speed_Limit, coalesce(sum(OverSpeed_Count), 0)::BIGINT AS OverSpeed_Count,
    count(*) FILTER (OverSpeed_Count > 0) AS Vehicles_Over,
    avg({sql.score("Total_Records")}) FILTER (VehicleID IS NOT NULL) AS Avg_Safety_Score
FROM limits LEFT JOIN trials USING (Speed_Limit) GROUP BY ALL"""


def driver_safety_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's event counts and safety score across all their shifts and vehicles."""
    return shifts.compute_driver_scores(
        load_readings(spark, data_dir), load_table(spark, data_dir, "driver_shifts")
    )


DRIVER_SAFETY_SCORES_SQL = f"""{sql.READINGS_CTES},
shifts AS (
    SELECT VehicleID, driver_id, {sql.to_utc("started_at")} AS started, {sql.to_utc("ended_at")} AS ended
    FROM driver_shifts WHERE started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY VehicleID, started_at ORDER BY shift_id DESC) = 1),
people AS (
    SELECT CASE WHEN ended IS NULL OR ended >= "timestamp" THEN driver_id END AS driver_id,
        count(DISTINCT steps.VehicleID) AS Vehicles, {sql.EVENT_COUNT_AGGREGATES}, count(*) AS Total_Records
    FROM steps ASOF LEFT JOIN shifts ON steps.VehicleID = shifts.VehicleID AND "timestamp" >= started
    GROUP BY 1)
SELECT *, {sql.score("Total_Records")} AS Safety_Score FROM people"""
