"""Queries that cluster vehicles by risk and readings by driving style."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import risk, styles
from fleetgauge.models.kmeans import ClusterModel
from fleetgauge.plans import sql_fragments as sql
from fleetgauge.plans.inputs import (
    load_accel_readings,
    load_readings,
    load_scores,
    publish_report,
)
from fleetgauge.sources.reports import DRIVING_CLUSTERS
from fleetgauge.sources.tables import repartition_small_table
from fleetgauge.sources.workspace import generate_temp_path


def risk_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's safety score and risk label (high, medium or low)."""
    return risk.label_risk(
        load_scores(spark, data_dir).select("VehicleID", "Safety_Score")
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed and rpm z-scores for each reading using fleet-wide statistics."""
    return styles.standardise_features(load_readings(spark, data_dir))


_STANDARD_SCORE = """CASE WHEN min({0}) OVER () = max({0}) OVER () THEN 0
    ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END"""

STANDARDIZED_FEATURES_SQL = f"""{sql.READINGS_CTES}
SELECT {sql.READING_COLUMNS_SQL}, {_STANDARD_SCORE.format("gps_speed")} AS z_speed, {_STANDARD_SCORE.format("rpm")} AS z_rpm
FROM valid"""


def driving_clusters_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster readings into four driving styles by speed and rpm, and write the report."""
    readings = load_readings(spark, data_dir)
    return publish_report(
        DRIVING_CLUSTERS,
        styles.driving_clusters(
            repartition_small_table(readings), styles.fit_styles(readings)
        ),
        output,
    )


def driving_centres_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four driving-style centroids after 20 k-means iterations from fixed initial centroids."""
    return styles.centres_from_fixed_start(load_readings(spark, data_dir))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driving clusters and their costs for k from 2 to 8, to check whether k=4 suits the fleet."""
    return styles.sweep_cluster_counts(load_readings(spark, data_dir))


def driving_model_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a driving-style model on the main feed, then reload it to label the accelerometer feed."""
    model_path = f"{output or generate_temp_path(spark)}/driving_styles.json"
    styles.fit_styles(load_readings(spark, data_dir)).save(spark, model_path)
    readings = load_accel_readings(spark, data_dir).drop("acceleration")
    return styles.apply_styles(readings, ClusterModel.load(spark, model_path))


def vehicle_driving_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each vehicle's readings across the fleet's driving styles."""
    readings = load_readings(spark, data_dir)
    return styles.driving_mix(readings, styles.fit_styles(readings))


def vehicle_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment vehicles by their five event rates, to distinguish speeding from idling when scores are equal."""
    return styles.behaviour_segments(load_scores(spark, data_dir))
