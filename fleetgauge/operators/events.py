"""Unsafe driving events: acceleration, event flags, and event counts by day and by vehicle.

If the input has an `acceleration` column, it is used as is, including nulls. Otherwise, acceleration is
derived from the vehicle's previous reading.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    weekday,
    when,
)

from fleetgauge.functions.numbers import indicator, sum_columns
from fleetgauge.functions.safety import (
    first_triggered_event,
    kmh_to_mps,
    triggers_event,
    acceleration_since_previous,
    seconds_since_previous,
    event_indicators,
)
from fleetgauge.functions.times import utc_date, utc_hour
from fleetgauge.operators.timeline import (
    READING_ORDER,
    aggregate_slices,
    with_previous,
    with_slices,
)
from fleetgauge.rules import (
    COUNT_COLUMNS,
    DEFAULT_LIMITS,
    EVENTS,
    HARSH_ACCEL,
    HARSH_BRAKE,
    Limits,
)


def get_acceleration_column(readings: DataFrame) -> Column:
    """Return the `acceleration` column if present, otherwise derive it using the `prev_` columns."""
    return (
        col("acceleration")
        if "acceleration" in readings.columns
        else acceleration_since_previous()
    )


def derive_acceleration(readings: DataFrame) -> DataFrame:
    """Add `acceleration` and its inputs: `prev_ts`, `prev_speed` in m/s and `dt` in whole seconds."""
    return with_previous(readings).select(
        *readings.columns,
        col("prev_timestamp").alias("prev_ts"),
        kmh_to_mps(col("prev_gps_speed")).alias("prev_speed"),
        seconds_since_previous().cast("double").alias("dt"),
        acceleration_since_previous().alias("acceleration"),
    )


def with_acceleration(readings: DataFrame) -> DataFrame:
    """Add a derived `acceleration` column unless the input already has one."""
    if "acceleration" in readings.columns:
        return readings
    return derive_acceleration(readings).select(*readings.columns, "acceleration")


def flag_events(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add `acceleration` and a 0/1 flag for each event. A reading can trigger multiple events."""
    flags = {event.flag: indicator(triggers_event(event, limits)) for event in EVENTS}
    return with_acceleration(readings).withColumns(flags)


def compute_partial_event_counts(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    more: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute partial event counts and `Records` that can be summed by vehicle, hour, day or week.

    Each row covers readings from a single vehicle within the hour containing its `timestamp`.
    `more` maps output column names to additional expressions to sum over the same readings.
    """
    sum_exprs = event_indicators(limits, get_acceleration_column(readings)) | dict(
        more or {}
    )
    if "acceleration" in readings.columns:
        partial_counts = readings.withColumns(sum_exprs)
    else:
        partial_counts = aggregate_slices(with_slices(readings), sum_exprs)
    return partial_counts.select("VehicleID", "timestamp", *sum_exprs)


def safety_daily(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Count events and `Records` per vehicle and date. Events spanning two readings use the later one's date."""
    partial_counts = compute_partial_event_counts(readings, limits)
    return partial_counts.groupBy("VehicleID", utc_date().alias("Date")).agg(
        *sum_columns(*COUNT_COLUMNS, "Records")
    )


def sum_counts_by_vehicle(partial_counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum `compute_partial_event_counts` or `safety_daily` output into per-vehicle counts and `Total_Records`."""
    return partial_counts.groupBy("VehicleID", *extra_keys).agg(
        *sum_columns(*COUNT_COLUMNS), F.sum("Records").alias("Total_Records")
    )


def aggregate_with_vehicle_count(
    df: DataFrame, keys: list[str], *value_columns: str
) -> DataFrame:
    """Sum `value_columns` per group and add the exact distinct vehicle count as `Vehicles`.

    Pre-aggregating by vehicle avoids both a distinct count and shuffling large groups.
    """
    per_vehicle = df.groupBy("VehicleID", *keys).agg(*sum_columns(*value_columns))
    return per_vehicle.groupBy(*keys).agg(
        count("*").alias("Vehicles"), *sum_columns(*value_columns)
    )


def compute_hourly_profile(
    readings: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count vehicles, readings and events by `Weekday` (1 is Monday) and `Hour`."""
    partial_counts = compute_partial_event_counts(readings, limits).withColumns(
        {"Weekday": weekday(utc_date()) + 1, "Hour": utc_hour()}
    )
    return aggregate_with_vehicle_count(
        partial_counts, ["Weekday", "Hour"], "Records", *COUNT_COLUMNS
    )


def compare_acceleration_sources(
    readings: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count readings and vehicles for each pair of accelerometer and speed-derived classifications."""

    def classify_acceleration(acceleration: Column) -> Column:
        harsh_event = first_triggered_event(
            (HARSH_ACCEL, HARSH_BRAKE), limits, acceleration
        )
        return coalesce(
            harsh_event, when(acceleration.isNull(), "missing").otherwise("normal")
        )

    states = {
        "Supplied_State": classify_acceleration(col("acceleration")),
        "Derived_State": classify_acceleration(acceleration_since_previous()),
    }
    lagged = with_previous(readings, (*READING_ORDER, asc_nulls_last("acceleration")))
    classified = lagged.withColumns({**states, "Records": lit(1)})
    return aggregate_with_vehicle_count(classified, list(states), "Records").select(
        *states, "Records", "Vehicles"
    )
