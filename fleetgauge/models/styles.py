"""Driving styles: clusters of readings by speed and rpm, and of vehicles by their event rates."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode, sqrt

from fleetgauge import schemas
from fleetgauge.models.kmeans import ClusterModel, fit_kmeans, run_lloyd_iterations
from fleetgauge.models.scaling import Scaling, fit_scaling
from fleetgauge.rules import EVENTS
from fleetgauge.sources.tables import create_literal_table
from fleetgauge.sources.workspace import cached, checkpoint

FEATURES = ("gps_speed", "rpm")
NUM_STYLES = 4

CENTRE_SCHEMA = schemas.columns(Centre_Speed=schemas.DOUBLE, Centre_RPM=schemas.DOUBLE)
_FIXED_START_SCHEMA = schemas.columns(
    schemas.columns(Cluster=schemas.INT, Records=schemas.LONG), CENTRE_SCHEMA
)
_SWEEP_SCHEMA = schemas.columns(
    schemas.columns(K=schemas.INT, Cluster=schemas.INT),
    CENTRE_SCHEMA,
    Records=schemas.LONG,
    Cost=schemas.DOUBLE,
)


def standardise_features(readings: DataFrame) -> DataFrame:
    """Add `z_speed` and `z_rpm`, the z-scores computed over all readings."""
    z_speed, z_rpm = fit_scaling(readings, FEATURES).scores()
    return readings.withColumns({"z_speed": z_speed, "z_rpm": z_rpm})


def fit_styles(
    readings: DataFrame, k: int = NUM_STYLES, scaling: Scaling | None = None
) -> ClusterModel:
    """Fit `k` driving styles, numbered by ascending speed. With fewer than `k` readings the model has no centres.

    Pass a precomputed `scaling` to save one pass over the readings.
    """
    scaling = scaling or fit_scaling(readings, FEATURES)
    return (
        fit_kmeans(readings, scaling, [k])[0].model
        if scaling.rows >= k
        else ClusterModel(scaling, [])
    )


def _centre_columns(model: ClusterModel) -> dict[str, Column]:
    return {
        name: model.centre_of(feature, col("Cluster")).cast("double")
        for name, feature in zip(CENTRE_SCHEMA.names, FEATURES, strict=True)
    }


def apply_styles(readings: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the nearest `Cluster`, its centre and the standardised `Distance` to it. An empty model yields no rows."""
    if model.centres:
        assigned = model.assign(readings)
    else:
        assigned = readings.limit(0).withColumns({"Cost": lit(0.0), "Cluster": lit(0)})
    return assigned.withColumns(
        {**_centre_columns(model), "Distance": sqrt("Cost")}
    ).drop("Cost")


def driving_clusters(
    readings: DataFrame, model: ClusterModel | None = None
) -> DataFrame:
    """Assign each reading a `Cluster` using `model`, which by default is fitted to these readings."""
    return apply_styles(readings, model or fit_styles(readings)).select(
        schemas.DRIVING_CLUSTERS.names
    )


def driving_mix(readings: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the count and share of each vehicle's readings in each style, including zero counts."""
    counts = [
        count_if(col("Cluster") == cluster_id)
        for cluster_id in range(len(model.centres))
    ]
    by_vehicle = apply_styles(readings, model).groupBy("VehicleID")
    style_counts = by_vehicle.agg(
        array(*counts).cast("array<bigint>").alias("counts"),
        count("*").alias("Total_Records"),
    )
    return (
        style_counts.select("*", posexplode("counts").alias("Cluster", "Records"))
        .withColumns(
            {**_centre_columns(model), "Share": col("Records") / col("Total_Records")}
        )
        .select(
            "VehicleID",
            "Cluster",
            *CENTRE_SCHEMA.names,
            "Records",
            "Total_Records",
            "Share"
        )
    )


def centres_from_fixed_start(
    readings: DataFrame, k: int = NUM_STYLES, iterations: int = 20
) -> DataFrame:
    """Compute centres with Lloyd's algorithm, initialised one standard deviation apart along the diagonal.

    Sensors have a finite resolution, so the algorithm runs on the distinct (speed, rpm) pairs, whose
    cardinality levels off as the number of readings grows.
    """
    spark = readings.sparkSession
    scaling = fit_scaling(readings, FEATURES)
    if scaling.rows < k:
        return create_literal_table(spark, [], _FIXED_START_SCHEMA)
    initial_centres = np.arange(k)[:, None] - (k - 1) / 2 + np.zeros(len(FEATURES))
    with cached(readings.groupBy(*FEATURES).count()) as points:
        scaled = points.withColumns(dict(zip(FEATURES, scaling.scores(), strict=True)))
        fit = run_lloyd_iterations(
            scaled,
            ClusterModel(scaling.unit(), initial_centres.tolist()),
            iterations,
            col("count"),
        )
    centres = scaling.restore(np.array(fit.means)).tolist()
    return create_literal_table(
        spark,
        [(i, fit.clusters[i].size, *centres[i]) for i in range(k)],
        _FIXED_START_SCHEMA,
    )


def sweep_cluster_counts(
    readings: DataFrame, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Return cluster centres, sizes and costs for each of `k_values`, skipping any above the distinct point count."""
    scaling = fit_scaling(readings, FEATURES)
    # A looser tolerance is enough: costs barely change once centres are this close to their means.
    fits = (
        fit_kmeans(readings, scaling, k_values, tolerance=0.02) if scaling.rows else []
    )
    rows = [
        (k, cluster_id, *fit.model.centres[cluster_id], cluster.size, cluster.cost)
        for k, fit in zip(k_values, fits, strict=False)
        if len(fit.clusters) == k
        for cluster_id, cluster in enumerate(fit.clusters)
    ]
    return create_literal_table(readings.sparkSession, rows, _SWEEP_SCHEMA)


def behaviour_segments(vehicle_totals: DataFrame, k: int = 4) -> DataFrame:
    """Return each vehicle's five event rates and the `Segment` assigned by k-means on those rates."""
    rates = {event.rate: col(event.count) / col("Total_Records") for event in EVENTS}
    vehicle_rates = checkpoint(
        vehicle_totals.withColumns(rates).select("VehicleID", *rates)
    )
    scaling = fit_scaling(vehicle_rates, list(rates))
    if not scaling.rows:
        return vehicle_rates.withColumn("Segment", lit(0))
    model = fit_kmeans(vehicle_rates, scaling, [k], restarts=50, tolerance=0.03)[
        0
    ].model
    return model.assign(vehicle_rates, cluster="Segment").drop("Cost")
