"""Queries for vehicle utilisation, distance, speed and rpm."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import summaries, usage, views
from fleetgauge.operators.cleaning import valid_readings
from fleetgauge.plans import sql_fragments as sql
from fleetgauge.plans.inputs import load_readings, publish_report
from fleetgauge.schemas import READING
from fleetgauge.sources.reports import DAILY_SUMMARY, SPEED_TRENDS, ReportFolder
from fleetgauge.sources.tables import load_table
from fleetgauge.sources.workspace import generate_temp_path


def daily_summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each vehicle's daily mean and maximum speed and rpm."""
    return publish_report(
        DAILY_SUMMARY, summaries.daily_summary(load_readings(spark, data_dir)), output
    )


DAILY_SUMMARY_REPORT_SQL = f"""{sql.READINGS_CTES}
SELECT VehicleID, "Date", {sql.DAILY_AGGREGATES} FROM valid GROUP BY ALL"""


def first_vehicle_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily speed trends for the first three vehicles by ID, one file per vehicle."""
    readings = load_readings(spark, data_dir)
    folder = ReportFolder(spark, output or generate_temp_path(spark))
    folder.write_trends(
        views.speed_trends(
            summaries.daily_summary(readings), views.get_first_vehicle_ids(readings)
        )
    )
    return folder.read(SPEED_TRENDS)


FIRST_VEHICLE_TRENDS_SQL = f"""
SELECT VehicleID, "Date", translate(VehicleID, '/ ', '') AS Trend_Key, Avg_Speed, Max_Speed
FROM ({DAILY_SUMMARY_REPORT_SQL}) QUALIFY dense_rank() OVER (ORDER BY VehicleID) <= 3"""


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's readings into trips with distance, maximum speed and safety score."""
    return usage.sessionize_trips(load_readings(spark, data_dir))


TRIP_SUMMARY_SQL = f"""{sql.READINGS_CTES},
trips AS (
    SELECT VehicleID, min("timestamp") AS Trip_Start, max("timestamp") AS Trip_End, count(*) AS Records,
        max(gps_speed) AS Max_Speed, {sql.EVENT_COUNT_AGGREGATES},
        coalesce(sum((gps_speed + prev_kmh) / 2 * dt / 3600) FILTER (same_trip), 0) AS Distance_Km
    FROM (SELECT *, {sql.run_number("same_trip")} AS trip FROM steps)
    GROUP BY VehicleID, trip)
SELECT VehicleID, Trip_Start, Trip_End, Records, Max_Speed, Distance_Km, {sql.score("Records")} AS Safety_Score
FROM trips"""


def daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily distance and time spent running, idling and speeding."""
    return usage.compute_daily_utilisation(load_readings(spark, data_dir))


DAILY_UTILISATION_SQL = f"""{sql.READINGS_CTES}
SELECT VehicleID, "Date", sum(span)::BIGINT AS Running_Seconds,
    sum(span * (gps_speed < 5)::INT)::BIGINT AS Idle_Seconds,
    sum(span * (gps_speed > 80)::INT)::BIGINT AS OverSpeed_Seconds,
    coalesce(sum(span * (gps_speed + prev_kmh) / 2 / 3600), 0) AS Distance_Km,
    Distance_Km * 3600 / nullif(Running_Seconds, 0) AS Weighted_Speed
FROM (SELECT *, CASE WHEN dt <= 600 THEN dt ELSE 0 END AS span FROM steps) GROUP BY VehicleID, "Date" """


def speed_rpm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide correlation matrix of speed and rpm."""
    return summaries.compute_correlation_matrix(load_readings(spark, data_dir))


SPEED_RPM_CORRELATION_SQL = sql.READINGS_CTES + " UNION ALL ".join(
    f"""
SELECT '{x}' AS var_x, '{y}' AS var_y,
    CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS corr
FROM valid HAVING count(*) > 0"""
    for x in summaries.MEASURES
    for y in summaries.MEASURES
)


def speed_rpm_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and distinct vehicles per speed and rpm bin."""
    return summaries.compute_density_grid(load_readings(spark, data_dir))


SPEED_RPM_DENSITY_SQL = f"""{sql.READINGS_CTES}
SELECT floor(gps_speed / 5) * 5 AS Speed_From, floor(rpm / 250) * 250 AS RPM_From, count(*) AS Records,
    count(DISTINCT VehicleID) AS Vehicles, count(*) / (SELECT count(*) FROM valid) AS Share
FROM valid GROUP BY 1, 2"""


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of the readings, small enough for a scatter plot."""
    # File name and row index distinguish duplicate readings, so each is sampled independently.
    indexed_readings = load_table(spark, data_dir, "readings").select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    return summaries.sample_uniformly(
        valid_readings(indexed_readings, "file_name", "row_index"), size, seed
    ).select(READING.names)


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day counts of distinct active vehicles."""
    return summaries.estimate_active_vehicles(load_readings(spark, data_dir))
