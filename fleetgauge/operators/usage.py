"""Vehicle usage metrics: trips, running time and distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from fleetgauge.functions.numbers import indicator, sum_columns
from fleetgauge.functions.safety import (
    triggers_event,
    safety_score,
    seconds_since_previous,
    event_indicators,
)
from fleetgauge.functions.times import SECONDS_PER_HOUR, follows_within, utc_date
from fleetgauge.operators.events import get_acceleration_column
from fleetgauge.operators.timeline import (
    cross_slice_window,
    aggregate_slices,
    with_slices,
)
from fleetgauge.rules import (
    DEFAULT_LIMITS,
    DEFAULT_WEIGHTS,
    IDLE,
    OVERSPEED,
    TRIP_GAP_SECONDS,
    Limits,
    Weights,
)


def _step_distance_km() -> Column:
    """Estimate the distance travelled since the previous reading from the average of the two speeds."""
    return (
        (col("prev_gps_speed") + col("gps_speed"))
        / 2
        * seconds_since_previous()
        / SECONDS_PER_HOUR
    )


def sessionize_trips(
    readings: DataFrame,
    gap_seconds: int = TRIP_GAP_SECONDS,
    limits: Limits = DEFAULT_LIMITS,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Sessionize each vehicle's readings into trips, with maximum speed, distance and safety score.

    A gap longer than `gap_seconds` ends a trip. A slice no longer than `gap_seconds` cannot span two trips,
    so trips are aggregated from whole slices.
    """
    is_same_trip = follows_within("prev_timestamp", "timestamp", gap_seconds)
    sum_exprs = {
        **event_indicators(limits, get_acceleration_column(readings)),
        "Distance_Km": when(is_same_trip, _step_distance_km()),
    }
    slice_aggregates = aggregate_slices(
        with_slices(readings, seconds=gap_seconds),
        sum_exprs,
        {"Max_Speed": col("gps_speed")},
    )
    return (
        slice_aggregates.withColumn(
            "trip", F.sum(1 - indicator(is_same_trip)).over(cross_slice_window())
        )
        .groupBy("VehicleID", "trip")
        .agg(
            F.min("timestamp").alias("Trip_Start"),
            F.max("last_timestamp").alias("Trip_End"),
            F.max("Max_Speed").alias("Max_Speed"),
            *sum_columns(*sum_exprs),
        )
        .withColumn("Safety_Score", safety_score(col("Records"), weights))
        .select(
            "VehicleID",
            "Trip_Start",
            "Trip_End",
            "Records",
            "Max_Speed",
            "Distance_Km",
            "Safety_Score",
        )
    )


def compute_daily_utilisation(
    readings: DataFrame,
    gap_seconds: int = TRIP_GAP_SECONDS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute running, idle and overspeed seconds, distance and time-weighted speed per vehicle and date.

    The interval between two readings is attributed to the later one. Intervals over `gap_seconds` are excluded.
    """
    elapsed_seconds = seconds_since_previous()
    is_running = elapsed_seconds.between(1, gap_seconds)
    sum_exprs = {
        "Running_Seconds": when(is_running, elapsed_seconds),
        "Idle_Seconds": when(
            is_running & triggers_event(IDLE, limits), elapsed_seconds
        ),
        "OverSpeed_Seconds": when(
            is_running & triggers_event(OVERSPEED, limits), elapsed_seconds
        ),
        "Distance_Km": when(is_running, _step_distance_km()),
    }
    daily_totals = (
        aggregate_slices(with_slices(readings), sum_exprs)
        .groupBy("VehicleID", utc_date().alias("Date"))
        .agg(*sum_columns(*sum_exprs))
    )
    return daily_totals.withColumn(
        "Weighted_Speed",
        try_divide(col("Distance_Km") * SECONDS_PER_HOUR, "Running_Seconds"),
    )
