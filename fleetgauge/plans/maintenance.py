"""Queries for vehicle wear, engine behaviour and fault prediction."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.functions.times import start_of_day
from fleetgauge.models import backtest, engine, faults, risk
from fleetgauge.operators import events, registry, scoring
from fleetgauge.plans import sql_fragments as sql
from fleetgauge.plans.inputs import load_readings
from fleetgauge.sources import files
from fleetgauge.sources.tables import load_table
from fleetgauge.sources.workspace import checkpoint, generate_temp_path

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = date(2024, 3, 18)


def wear_since_service(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 17)
) -> DataFrame:
    """Count each registered vehicle's high-rpm and harsh braking events since its last service."""
    vehicles, visits = (
        load_table(spark, data_dir, name) for name in ("vehicles", "workshop_visits")
    )
    return registry.compute_wear_since_service(
        events.safety_daily(load_readings(spark, data_dir)), vehicles, visits, as_of
    )


WEAR_SINCE_SERVICE_SQL = f"""{sql.READINGS_CTES},
serviced AS (
    SELECT VehicleID,
        max(visit_date) FILTER (reason = 'service' AND visit_date <= DATE '2024-03-17') AS Last_Service
    FROM vehicles LEFT JOIN workshop_visits USING (VehicleID) GROUP BY ALL)
SELECT s.VehicleID, Last_Service, count(n) AS Records, count(*) FILTER (rpm > 4000) AS HighRPM_Count,
    count(*) FILTER (acceleration < -2.5) AS Harsh_Brake_Count
FROM serviced s LEFT JOIN steps ON steps.VehicleID = s.VehicleID AND "Date" <= DATE '2024-03-17'
    AND "Date" > coalesce(Last_Service, DATE '-infinity')
GROUP BY ALL"""


def vehicle_speed_rpm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of rpm on speed per vehicle to help identify outlier engines."""
    return engine.fit_rpm_regressions(load_readings(spark, data_dir), "VehicleID").drop(
        "Scatter"
    )


VEHICLE_SPEED_RPM_FIT_SQL = f"""{sql.READINGS_CTES}
SELECT VehicleID, count(*) AS Records,
    CASE WHEN min(gps_speed) < max(gps_speed) AND min(rpm) < max(rpm) THEN corr(rpm, gps_speed) END AS corr,
    CASE WHEN min(gps_speed) < max(gps_speed) THEN regr_slope(rpm, gps_speed) END AS Slope,
    CASE WHEN min(gps_speed) < max(gps_speed) THEN regr_intercept(rpm, gps_speed) END AS Intercept
FROM valid GROUP BY VehicleID"""


def rpm_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose rpm is far from the value predicted for their speed and vehicle class."""
    return engine.rpm_anomalies(
        load_readings(spark, data_dir), load_table(spark, data_dir, "vehicles")
    )


RPM_ANOMALIES_SQL = f"""{sql.READINGS_CTES},
fitted AS (
    SELECT {sql.READING_COLUMNS_SQL}, class_id,
        regr_intercept(rpm, gps_speed) OVER c + regr_slope(rpm, gps_speed) OVER c * gps_speed AS Expected_RPM
    FROM valid LEFT JOIN vehicles USING (VehicleID) WHERE gps_speed >= 5
    WINDOW c AS (PARTITION BY class_id) QUALIFY min(gps_speed) OVER c < max(gps_speed) OVER c),
scattered AS (SELECT *, sqrt(avg((rpm - Expected_RPM) ^ 2) OVER (PARTITION BY class_id)) AS rms FROM fitted)
SELECT * EXCLUDE (rms), (rpm - Expected_RPM) / rms AS Deviation
FROM scattered WHERE rms >= 1e-6 AND abs(Deviation) > 3"""


def _build_train_test_examples(
    spark: SparkSession, data_dir: str, cutoff: date, reasons: Sequence[str]
) -> list[DataFrame]:
    """Build a training set whose prediction horizon ends at the cutoff, and a test set as of the cutoff."""
    readings = load_readings(spark, data_dir, "received_at")
    vehicles, visits = (
        load_table(spark, data_dir, name) for name in ("vehicles", "workshop_visits")
    )
    cutoffs = (cutoff - timedelta(faults.HORIZON_DAYS), cutoff)
    examples = checkpoint(
        faults.build_examples(readings, vehicles, visits, cutoffs, reasons)
    )
    return [examples.filter(col("Cutoff") == cutoff_date) for cutoff_date in cutoffs]


def _report_model_metrics(
    predictions: DataFrame, risk_column: str, output: str | None
) -> None:
    spark = predictions.sparkSession
    metrics = faults.ranking_quality(predictions, risk_column)
    files.write_json(
        spark, f"{output or generate_temp_path(spark)}/quality.json", metrics
    )
    log.info("Quality of %s on later outcomes: %s", risk_column, metrics)


def engine_fault_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Return each active vehicle's engine fault probability and actual outcome for the two weeks from the cutoff."""
    train_df, test_df = _build_train_test_examples(
        spark, data_dir, cutoff, [faults.ENGINE_FAULT]
    )
    predictions = faults.fault_probabilities(
        train_df.filter("Records > 0"), test_df.filter("Records > 0")
    )
    _report_model_metrics(predictions, "Fault_Probability", output)
    return predictions.select("VehicleID", "Records", "Fault_Probability", "Had_Fault")


ENGINE_FAULT_OUTCOMES_SQL = f"""{sql.READINGS_CTES}
SELECT VehicleID, count(*) AS Records,
    EXISTS (FROM workshop_visits w WHERE w.VehicleID = valid.VehicleID AND reason = 'engine_fault'
        AND visit_date BETWEEN DATE '2024-03-18' AND DATE '2024-03-31') AS Had_Fault
FROM valid WHERE "Date" BETWEEN DATE '2024-03-04' AND DATE '2024-03-17' AND received_at < TIMESTAMP '2024-03-18'
GROUP BY VehicleID"""


def days_to_next_fault(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Estimate the days from the cutoff to each vehicle's next engine or brake fault, with the actual outcome."""
    reasons = [faults.ENGINE_FAULT, faults.BRAKE_FAULT]
    estimates = faults.days_to_fault(
        *_build_train_test_examples(spark, data_dir, cutoff, reasons)
    )
    _report_model_metrics(estimates, "Daily_Hazard", output)
    return estimates.select(
        "VehicleID",
        "Records",
        "Daily_Hazard",
        "Book_Within_Days",
        "Median_Days",
        "Fault_Day",
    )


def risk_label_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Backtest the scores and risk labels as of the cutoff against repairs in the next two weeks."""
    available_readings = load_readings(spark, data_dir, "received_at").filter(
        col("received_at") < start_of_day(cutoff)
    )
    labelled = risk.label_risk(
        scoring.safety_summary(
            available_readings.filter(col("timestamp") < start_of_day(cutoff))
        )
    )
    visits = load_table(spark, data_dir, "workshop_visits")
    return backtest.backtest_labels(
        labelled, visits, cutoff, cutoff + timedelta(faults.HORIZON_DAYS - 1)
    )
