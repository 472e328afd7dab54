"""Queries for the dashboard views."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetgauge.jobs.dashboard import DASHBOARD_REPORTS, refresh_dashboard
from fleetgauge.jobs.reports import ReportJob
from fleetgauge.models import risk, styles
from fleetgauge.operators import events, scoring, summaries, views
from fleetgauge.plans import sql_fragments as sql
from fleetgauge.plans.inputs import load_readings, load_scores
from fleetgauge.plans.usage import DAILY_SUMMARY_REPORT_SQL
from fleetgauge.sources.tables import load_table
from fleetgauge.sources.workspace import checkpoint, generate_temp_path

# Factory default id reported by devices that have lost their configuration.
FACTORY_ID = "VH-000000"


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's vehicle count, vehicle-day count and average safety score."""
    safety_daily = checkpoint(events.safety_daily(load_readings(spark, data_dir)))
    return views.build_fleet_overview(
        safety_daily, scoring.with_scores(events.sum_counts_by_vehicle(safety_daily))
    )


FLEET_OVERVIEW_SQL = f"""{sql.READINGS_CTES}
SELECT count(*) AS Vehicles, (SELECT count(*) FROM daily) AS Daily_Rows, avg(Safety_Score) AS Avg_Safety_Score,
    coalesce(Avg_Safety_Score::DECIMAL(18, 2)::VARCHAR, 'N/A') AS Avg_Safety_Score_Text
FROM scored"""


def vehicle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles with valid readings, numbered in dashboard selector order."""
    return views.vehicle_list(load_readings(spark, data_dir))


VEHICLE_LIST_SQL = f"""{sql.READINGS_CTES}
SELECT VehicleID, row_number() OVER (ORDER BY VehicleID) - 1 AS "Position" FROM valid GROUP BY VehicleID"""


def vehicle_speed_trend(
    spark: SparkSession, data_dir: str, vehicle: str = FACTORY_ID
) -> DataFrame:
    """Return one vehicle's daily average and maximum speed."""
    return views.speed_trend(
        summaries.daily_summary(load_readings(spark, data_dir)), vehicle
    )


VEHICLE_SPEED_TREND_SQL = f"""
SELECT "Date", row_number() OVER (ORDER BY "Date") - 1 AS "Position", Avg_Speed, Max_Speed
FROM ({DAILY_SUMMARY_REPORT_SQL}) WHERE VehicleID = '{FACTORY_ID}'"""


def safety_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vehicles by ascending safety score."""
    return views.safety_ranking(load_scores(spark, data_dir))


SAFETY_RANKING_SQL = f"""{sql.READINGS_CTES}
SELECT VehicleID, row_number() OVER (ORDER BY Safety_Score, VehicleID) - 1 AS "Position", * EXCLUDE (VehicleID)
FROM scored"""


def top_risky_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vehicles that drive least safely."""
    return views.top_risky(load_scores(spark, data_dir))


TOP_RISKY_VEHICLES_SQL = f"""{sql.READINGS_CTES}
SELECT VehicleID, Safety_Score FROM scored ORDER BY Safety_Score, VehicleID LIMIT 10"""


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's five event counts, with one row per vehicle and event type."""
    return views.event_counts(load_scores(spark, data_dir))


EVENT_COUNTS_SQL = f"""{sql.READINGS_CTES}
SELECT VehicleID, Event, "Count" FROM counted UNPIVOT ("Count" FOR Event IN ({sql.COUNT_COLUMNS_SQL}))"""


def fleet_event_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide overspeed, harsh acceleration and harsh braking counts by date."""
    return views.event_trend(events.safety_daily(load_readings(spark, data_dir)))


FLEET_EVENT_TREND_SQL = f"""{sql.READINGS_CTES}
SELECT * EXCLUDE (Idle_Count, HighRPM_Count) FROM (SELECT "Date", {sql.EVENT_COUNT_AGGREGATES} FROM steps GROUP BY ALL)"""


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle count, percentage and score statistics per risk label."""
    return views.risk_distribution(
        risk.label_risk(load_scores(spark, data_dir).select("Safety_Score"))
    )


def cluster_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 readings with their driving cluster, using a model fitted on all readings."""
    return views.cluster_preview(
        styles.driving_clusters(load_readings(spark, data_dir))
    )


def cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per driving cluster and speed/rpm grid cell."""
    return views.cluster_scatter(
        styles.driving_clusters(load_readings(spark, data_dir))
    )


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the reports, build every view from those files, and return the view metrics in long format."""
    output = output or generate_temp_path(spark)
    ReportJob(f"{output}/reports", reports=DASHBOARD_REPORTS).run(
        load_table(spark, data_dir, "readings")
    )
    stored_views = refresh_dashboard(
        spark, f"{output}/reports", None, f"{output}/views"
    )

    def unpivot_view(
        view_name: str, item: Column, measures: tuple[str, ...]
    ) -> DataFrame:
        id_columns = [
            lit(view_name).alias("View_Name"),
            item.cast("string").alias("Item"),
        ]
        return stored_views[view_name].unpivot(
            id_columns, list(measures), "Measure", "Value"
        )

    metric_dfs = [
        unpivot_view(
            "overview", lit("fleet"), ("Vehicles", "Daily_Rows", "Avg_Safety_Score")
        ),
        unpivot_view("top_risky", col("VehicleID"), ("Safety_Score",)),
        unpivot_view("event_trend", col("Date"), views.TREND_COUNT_COLUMNS),
        unpivot_view("speed_trend", col("Date"), ("Avg_Speed", "Max_Speed")),
        stored_views["event_counts"].select(
            lit("event_counts"), "VehicleID", "Event", "Count"
        ),
    ]
    return reduce(DataFrame.union, metric_dfs)


DASHBOARD_REFRESH_JOB_SQL = f"""
SELECT 'overview' AS View_Name, 'fleet' AS Item, Measure, "Value"
FROM (SELECT Vehicles::DOUBLE AS Vehicles, Daily_Rows::DOUBLE AS Daily_Rows, Avg_Safety_Score
    FROM ({FLEET_OVERVIEW_SQL}))
    UNPIVOT INCLUDE NULLS ("Value" FOR Measure IN (Vehicles, Daily_Rows, Avg_Safety_Score))
UNION ALL SELECT 'top_risky', VehicleID, 'Safety_Score', Safety_Score FROM ({TOP_RISKY_VEHICLES_SQL})
UNION ALL SELECT 'event_counts', * FROM ({EVENT_COUNTS_SQL})
UNION ALL SELECT 'event_trend', "Date"::VARCHAR, Measure, "Value" FROM ({FLEET_EVENT_TREND_SQL})
    UNPIVOT ("Value" FOR Measure IN (OverSpeed_Count, Harsh_Accel_Count, Harsh_Brake_Count))
UNION ALL SELECT 'speed_trend', "Date"::VARCHAR, Measure, "Value"
FROM (SELECT * FROM ({DAILY_SUMMARY_REPORT_SQL}) QUALIFY VehicleID = min(VehicleID) OVER ())
    UNPIVOT ("Value" FOR Measure IN (Avg_Speed, Max_Speed))"""
