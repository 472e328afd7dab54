"""Data quality queries for devices and their sensors."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import events, health, runs
from fleetgauge.plans import sql_fragments as sql
from fleetgauge.plans.inputs import load_accel_readings, load_readings
from fleetgauge.sources.tables import load_table


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's invalid, duplicate, late and future-dated readings, and find its longest reporting gap."""
    return health.sensor_health(load_table(spark, data_dir, "readings"))


SENSOR_HEALTH_SQL = f"""{sql.READINGS_CTES},
loaded AS (SELECT VehicleID, count(*) AS Loaded_Rows FROM typed WHERE VehicleID <> '' GROUP BY ALL)
SELECT VehicleID, Loaded_Rows, Loaded_Rows - count(n) AS Invalid_Rows,
    count(n) - count(DISTINCT ("timestamp", gps_speed, rpm)) FILTER (n IS NOT NULL) AS Repeated_Rows,
    count(*) FILTER (received_at > "timestamp" + INTERVAL 1 HOUR) AS Late_Rows,
    count(*) FILTER ("timestamp" > received_at) AS Future_Rows, max(dt)::BIGINT AS Longest_Gap_Seconds
FROM loaded LEFT JOIN steps USING (VehicleID) GROUP BY VehicleID, Loaded_Rows"""


def frozen_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a moving vehicle reports identical sensor values."""
    return runs.find_frozen_runs(load_readings(spark, data_dir))


FROZEN_SENSOR_RUNS_SQL = f"""{sql.READINGS_CTES},
numbered AS (
    SELECT *, n - row_number() OVER (PARTITION BY VehicleID, gps_speed, rpm ORDER BY n) AS run FROM steps),
instants AS (SELECT {sql.READING_COLUMNS_SQL}, run, count(*) AS copies FROM numbered WHERE gps_speed >= 5 GROUP BY ALL)
SELECT VehicleID, min("timestamp") AS Run_Start, max("timestamp") AS Run_End, gps_speed, rpm,
    count(*) AS Distinct_Times, sum(copies)::BIGINT AS Records
FROM instants GROUP BY VehicleID, run, gps_speed, rpm HAVING Distinct_Times >= 5"""


def acceleration_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare harsh event classifications from measured and speed-derived acceleration."""
    return events.compare_acceleration_sources(load_accel_readings(spark, data_dir))


_VERDICT = """CASE WHEN {0} IS NULL THEN 'missing' WHEN {0} > 2.5 THEN 'harsh_accel'
    WHEN {0} < -2.5 THEN 'harsh_brake' ELSE 'normal' END"""

ACCELERATION_SOURCE_AGREEMENT_SQL = f"""{sql.build_ctes(sql.TYPED_ACCEL, ["supplied NULLS LAST"])}
SELECT {_VERDICT.format("supplied")} AS Supplied_State, {_VERDICT.format("acceleration")} AS Derived_State,
    count(*) AS Records, count(DISTINCT VehicleID) AS Vehicles
FROM steps GROUP BY ALL"""
