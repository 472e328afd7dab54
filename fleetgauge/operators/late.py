"""Daily event counts that can be updated incrementally for late-arriving readings.

A vehicle-day depends on other days only through the acceleration between the previous reading and the day's
first. Storing each day's first and last reading with its counts allows those boundary events to be
recomputed from the daily rows alone.
"""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, min_by, struct

from fleetgauge import schemas
from fleetgauge.functions.numbers import indicator, sum_columns
from fleetgauge.functions.safety import (
    MPS_PER_KMH,
    mean_acceleration,
    triggers_event,
    acceleration_since_previous,
    event_indicators,
)
from fleetgauge.functions.times import (
    SECONDS_PER_DAY,
    start_of_day,
    seconds_between,
    utc_date,
)
from fleetgauge.operators.events import safety_daily
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.operators.timeline import (
    READING_ORDER,
    SLICE,
    aggregate_slices,
    with_slices,
)
from fleetgauge.rules import DEFAULT_LIMITS, HARSH_ACCEL, HARSH_BRAKE, Limits
from fleetgauge.sources.workspace import checkpoint_to_parquet

DAILY_BOUNDARIES_SCHEMA = schemas.columns(
    schemas.SAFETY_DAILY,
    First_At=schemas.TIME,
    First_Speed=schemas.DOUBLE,
    First_Acceleration=schemas.DOUBLE,
    Last_At=schemas.TIME,
    Last_Speed=schemas.DOUBLE,
)


def aggregate_daily_with_boundaries(
    readings: DataFrame, limits: Limits = DEFAULT_LIMITS, group_bound: float = math.inf
) -> DataFrame:
    """Compute daily event counts from derived acceleration, with each vehicle-day's first and last reading.

    `group_bound` is an upper bound on the number of readings per vehicle-day.
    """
    sum_exprs = event_indicators(limits, acceleration_since_previous())
    return (
        aggregate_slices(with_slices(readings, group_bound=group_bound), sum_exprs)
        .groupBy("VehicleID", utc_date().alias("Date"))
        .agg(
            *sum_columns(*sum_exprs),
            F.min("timestamp").alias("First_At"),
            min_by("gps_speed", SLICE).alias("First_Speed"),
            min_by(acceleration_since_previous(), SLICE).alias("First_Acceleration"),
            F.max("last_timestamp").alias("Last_At"),
            max_by("last_gps_speed", SLICE).alias("Last_Speed"),
        )
    )


def recompute_boundary_events(
    daily_counts: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Recompute day-boundary events from each vehicle's previous daily row. `Relinked` flags changed counts."""
    date_window = Window.partitionBy("VehicleID").orderBy("Date")
    elapsed_seconds = seconds_between(lag("Last_At").over(date_window), "First_At")
    boundary_accel = mean_acceleration(
        elapsed_seconds, lag("Last_Speed").over(date_window), col("First_Speed")
    )
    old_accel = col("First_Acceleration")
    new_accel = col("step")
    accel_count_delta, brake_count_delta = (
        indicator(triggers_event(event, limits, new_accel))
        - indicator(triggers_event(event, limits, old_accel))
        for event in (HARSH_ACCEL, HARSH_BRAKE)
    )
    updates = {
        HARSH_ACCEL.count: col(HARSH_ACCEL.count) + accel_count_delta,
        HARSH_BRAKE.count: col(HARSH_BRAKE.count) + brake_count_delta,
        "First_Acceleration": new_accel,
        "Relinked": (accel_count_delta != 0) | (brake_count_delta != 0),
    }
    return (
        daily_counts.withColumn("step", boundary_accel)
        .withColumns(updates)
        .drop("step")
    )


def get_outlier_speed_threshold(limits: Limits = DEFAULT_LIMITS) -> float:
    """Return the highest speed that cannot cause a harsh event over a full-day gap. Only corrupt data exceeds it."""
    return min(limits.harsh_accel, -limits.harsh_brake) * SECONDS_PER_DAY / MPS_PER_KMH


def compute_safety_daily_between(
    readings: DataFrame,
    start_date: date,
    end_date: date,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute `safety_daily` for an inclusive date range, using a one-day lookback.

    Older readings are needed only for vehicles with a speed above `get_outlier_speed_threshold`. Parquet
    statistics normally rule these out without scanning any rows.
    """
    timestamp = col("timestamp")
    lookback_start = start_of_day(start_date - timedelta(1))
    history = readings.filter(timestamp < start_of_day(end_date + timedelta(1)))
    required_readings = history.filter(timestamp >= lookback_start)
    outlier_ids = history.filter(
        col("gps_speed") > get_outlier_speed_threshold(limits)
    ).select("VehicleID")
    if not outlier_ids.isEmpty():
        older_readings = skew_aware_join(
            readings.filter(timestamp < lookback_start),
            checkpoint_to_parquet(outlier_ids.distinct()),
            ["VehicleID"],
            "left_semi",
        )
        latest = older_readings.groupBy("VehicleID").agg(
            F.max(struct(*READING_ORDER)).alias("reading")
        )
        required_readings = required_readings.unionByName(
            latest.select("VehicleID", "reading.*"), allowMissingColumns=True
        )
    return safety_daily(required_readings, limits).filter(col("Date") >= start_date)
