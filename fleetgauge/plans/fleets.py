"""Queries that join the vehicle registry for fleet ownership and vehicle class."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import risk
from fleetgauge.operators import registry, summaries
from fleetgauge.plans import sql_fragments as sql
from fleetgauge.plans.inputs import load_readings, load_scores
from fleetgauge.sources.tables import load_table


def fleet_class_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate safety scores by fleet, by vehicle class, by both and overall."""
    return registry.build_scorecard(
        load_scores(spark, data_dir), load_table(spark, data_dir, "vehicles")
    )


FLEET_CLASS_SCORECARD_SQL = f"""{sql.READINGS_CTES}
SELECT CASE grouping(fleet_id, class_id) WHEN 0 THEN 'fleet_class' WHEN 1 THEN 'fleet' WHEN 2 THEN 'class'
    ELSE 'all' END AS "Level", fleet_id, class_id, count(*) AS Vehicles,
    sum(Total_Records)::BIGINT AS Total_Records, avg(Safety_Score) AS Avg_Safety_Score,
    min(Safety_Score) AS Min_Safety_Score
FROM scored LEFT JOIN vehicles USING (VehicleID) GROUP BY CUBE (fleet_id, class_id) HAVING count(*) > 0"""


def top_risky_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-scoring vehicles per fleet, with the fleet's average safety score."""
    return registry.top_risky_per_fleet(
        load_scores(spark, data_dir), load_table(spark, data_dir, "vehicles")
    )


TOP_RISKY_PER_FLEET_SQL = f"""{sql.READINGS_CTES}
SELECT fleet_id, row_number() OVER (PARTITION BY fleet_id ORDER BY Safety_Score, VehicleID) - 1 AS "Position",
    VehicleID, Safety_Score, avg(Safety_Score) OVER (PARTITION BY fleet_id) AS Fleet_Avg_Score
FROM scored JOIN vehicles USING (VehicleID) WHERE fleet_id IS NOT NULL QUALIFY "Position" < 10"""


def risk_buckets_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vehicle a risk label relative to its own fleet."""
    scores = registry.get_fleet_scores(
        load_scores(spark, data_dir), load_table(spark, data_dir, "vehicles")
    )
    return risk.label_risk_within(scores, "fleet_id")


def class_limit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's event counts and safety score using class-specific limits."""
    vehicles, classes = (
        load_table(spark, data_dir, name) for name in ("vehicles", "vehicle_classes")
    )
    return registry.class_limit_scores(
        load_readings(spark, data_dir), vehicles, classes
    )


CLASS_LIMIT_SCORES_SQL = f"""{sql.READINGS_CTES},
by_class AS (
    SELECT VehicleID, class_name,
        count(*) FILTER (gps_speed > {sql.coalesce_nan("overspeed_limit", 80)}) AS OverSpeed_Count,
        count(*) FILTER (gps_speed < {sql.coalesce_nan("idle_limit", 5)}) AS Idle_Count,
        count(*) FILTER (rpm > {sql.coalesce_nan("high_rpm_limit", 4000)}) AS HighRPM_Count,
        count(*) FILTER (acceleration > {sql.coalesce_nan("harsh_accel_limit", 2.5)}) AS Harsh_Accel_Count,
        count(*) FILTER (acceleration < {sql.coalesce_nan("harsh_brake_limit", -2.5)}) AS Harsh_Brake_Count,
        count(*) AS Total_Records
    FROM steps LEFT JOIN vehicles USING (VehicleID) LEFT JOIN vehicle_classes USING (class_id) GROUP BY ALL)
SELECT *, {sql.score("Total_Records")} AS Safety_Score FROM by_class"""


def registry_reconciliation(
    spark: SparkSession, data_dir: str, silent_before: date = date(2024, 3, 11)
) -> DataFrame:
    """Reconcile readings with the registry, marking vehicles as active, silent, never reported or unregistered."""
    return registry.reconcile_registry(
        load_readings(spark, data_dir),
        load_table(spark, data_dir, "vehicles"),
        silent_before,
    )


REGISTRY_RECONCILIATION_SQL = f"""{sql.READINGS_CTES},
seen AS (SELECT VehicleID, count(*) AS n, max("timestamp") AS Last_Seen FROM valid GROUP BY ALL)
SELECT VehicleID, fleet_id, coalesce(n, 0) AS Records, Last_Seen,
    CASE WHEN vehicles.VehicleID IS NULL THEN 'unregistered' WHEN n IS NULL THEN 'never_reported'
        WHEN Last_Seen < TIMESTAMP '2024-03-11' THEN 'silent' ELSE 'active' END AS Status
FROM vehicles FULL JOIN seen USING (VehicleID)"""


def approx_speed_rpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed and rpm percentiles per vehicle class, to help set class limits."""
    readings_with_class = registry.with_class(
        load_readings(spark, data_dir), load_table(spark, data_dir, "vehicles")
    )
    return summaries.estimate_quantiles_by_group(readings_with_class, "class_id")
