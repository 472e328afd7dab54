"""Driver safety scores, with readings attributed to drivers by shift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from fleetgauge.functions.safety import safety_score, event_indicators
from fleetgauge.operators.events import (
    get_acceleration_column,
    aggregate_with_vehicle_count,
)
from fleetgauge.operators.timeline import with_running_max
from fleetgauge.rules import DEFAULT_LIMITS, DEFAULT_WEIGHTS, Limits, Weights


def with_drivers(readings: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add `driver_id`, and the previous reading's `prev_timestamp` and `prev_gps_speed`.

    Each reading is matched to the vehicle's most recently started shift, with ties broken by highest `shift_id`.
    If that shift has ended, the reading has no driver; an earlier shift does not resume. This as-of join is
    implemented with a union and a running max, so overlapping shifts never duplicate readings.
    """
    shift_starts = shifts.dropna(subset=["VehicleID", "started_at"]).select(
        "VehicleID",
        col("started_at").alias("timestamp"),
        struct("started_at", "shift_id", "driver_id", "ended_at").alias("sign_on"),
    )
    is_reading = col("sign_on").isNull()
    # Shift starts have a null speed, so they sort before readings with the same timestamp.
    timeline = with_running_max(
        readings.unionByName(shift_starts, allowMissingColumns=True),
        {
            "shift": col("sign_on"),
            "previous": when(is_reading, struct("timestamp", "gps_speed")),
        },
    )
    has_shift_ended = col("shift.ended_at") < col("timestamp")
    return timeline.filter(is_reading).select(
        *readings.columns,
        when(has_shift_ended, None)
        .otherwise(col("shift.driver_id"))
        .alias("driver_id"),
        col("previous.timestamp").alias("prev_timestamp"),
        col("previous.gps_speed").alias("prev_gps_speed"),
    )


def compute_driver_scores(
    readings: DataFrame,
    shifts: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute event counts and a score per `driver_id` across vehicles. Unassigned readings share a null ID."""
    sum_exprs = event_indicators(limits, get_acceleration_column(readings))
    counts = aggregate_with_vehicle_count(
        with_drivers(readings, shifts).withColumns(sum_exprs), ["driver_id"], *sum_exprs
    )
    scored = counts.withColumn("Safety_Score", safety_score(col("Records"), weights))
    return scored.withColumnRenamed("Records", "Total_Records")
